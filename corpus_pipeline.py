"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from apronlog.llm.mixing import mix_sources
from apronlog.llm.near_duplicates import drop_near_duplicates
from apronlog.llm.packing import pack_documents
from apronlog.llm.quality import fit_line_model, filter_by_quality
from apronlog.llm.queries import SOURCE_WEIGHTS, table
from apronlog.llm.repeated_spans import remove_repeats
from apronlog.llm.tasks import stored_steps
from apronlog.sources.logs import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or mostly boilerplate, using a model trained on ``labels``."""
    return filter_by_quality(docs, fit_line_model(docs, table(spark, sf_dir, "labels")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group. Rows with a null ID are dropped."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans found in earlier documents, drop documents left empty, and recompute ``n_chars``."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their ``doc_id``."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including copies, and pack the token IDs into sequences of length 4096."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared storage and reading it back."""
    docs = table(spark, sf_dir, "documents")
    with stored_steps(spark, "corpus") as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir), "packed-corpus")
