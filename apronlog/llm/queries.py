"""Reports that run each operator with production settings on a directory of ``<name>.parquet`` tables."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from apronlog.llm.arrays import from_list_array
from apronlog.llm.language import fit_language_model, identify_language
from apronlog.llm.mixing import plan_mix
from apronlog.llm.near_duplicates import near_duplicate_groups
from apronlog.llm.packing import pack_documents
from apronlog.llm.quality import fit_line_model, assess_quality
from apronlog.llm.repeated_spans import compute_repeat_removal
from apronlog.llm.tasks import Columns, map_partitions
from apronlog.llm.token_counts import token_budget
from apronlog.llm.toxicity import fit_toxicity_model, toxicity_score
from apronlog.llm.vector_duplicates import vector_duplicate_groups
from apronlog.queries.dataset import location

TOKEN_LIMIT = 2048
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = 5, 2, 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(location(data_dir, name))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word statistics, boilerplate lines and the quality filter result for each document."""
    docs = table(spark, data_dir, "documents")
    model = fit_line_model(docs, table(spark, data_dir, "labels"))
    return docs.select("doc_id", assess_quality("text", model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of one of five folds from training."""
    docs = table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        toxicity_score("text", model).alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of bytes and spans repeated from earlier documents, and a digest of the rest."""
    return compute_repeat_removal(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "BIGINT(size(spans)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
    )


def vector_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate count and group for each embedding."""
    return vector_duplicate_groups(table(spark, data_dir, "embeddings"))


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the number of characters that fit within the token limit."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    token_stats = token_budget("text", TOKEN_LIMIT).alias("tokens")
    counts_df = table(spark, data_dir, "documents").select(
        "doc_id", n_bytes, token_stats
    )
    over_limit = (col("tokens.n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "tokens.n_tokens",
        over_limit,
        "tokens.fit_chars",
        "tokens.fit_tokens",
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    return plan_mix(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum instead of its token IDs."""
    schema = """doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT,
        sequence_id BIGINT, offset BIGINT"""
    return map_partitions(
        pack_documents(table(spark, data_dir, "documents")), _with_checksums, schema
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    prediction = identify_language(
        "text", fit_language_model(docs.filter(~is_held_out))
    )
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select("doc_id", "held_out", "guess.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained after deduplication."""
    return near_duplicate_groups(table(spark, data_dir, "documents")).drop("text_key")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        token_ids, offsets = from_list_array(batch["ids"])
        checksums = [
            zlib.crc32(token_ids[start:end].astype("<u4"))
            for start, end in pairwise(offsets.tolist())
        ]
        yield batch.append_column("ids_crc32", pa.array(checksums, pa.int64()))
