"""Helpers for running NumPy code over text columns in bounded slices and for checkpointing intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count, islice, pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import apronlog
from apronlog.llm.arrays import change_mask, lengths_to_offsets, run_offsets
from apronlog.session import session_settings
from apronlog.sources.folders import Folder, scratch, new_scratch_path
from apronlog.sources.logs import write_and_reload

# Sized so that arrays holding a few values per input byte still fit in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 12
BATCH_BYTES = 8 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]
Store = Callable[[DataFrame], DataFrame]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_CHUNK_SIZE = 128
_shipped_to = WeakSet()


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors, and cap the Arrow batch size unless the session already sets a limit."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. If it runs from an archive, it was already submitted with the job."""
    package_dir = Path(apronlog.__file__).parent
    if spark.sparkContext in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "code")).create()
    folder.write_bytes("apronlog-sources.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/apronlog-sources.zip")
    _shipped_to.add(spark.sparkContext)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column on row boundaries into slices of at most ``SLICE_ROWS`` rows and about ``slice_bytes`` bytes."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = run_offsets(
        change_mask(starts // slice_bytes, np.arange(len(texts)) // SLICE_ROWS)
    )
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def map_texts(
    func: Callable[[pa.Array], Columns],
    text: Column | str,
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a ``schema_ddl`` struct for each text. ``func`` maps a slice of texts to the output columns."""
    _prepare_workers(SparkSession.active())
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def map_slices(texts: pa.Array) -> pa.Array:
        chunks = [
            _to_batch(func(texts[rows]), arrow_schema).to_struct_array()
            for rows in iter_slices(texts, slice_bytes)
        ]
        return pa.concat_arrays([pa.array([], pa.struct(arrow_schema)), *chunks])

    # Mark the UDF nondeterministic, or Spark would inline it into downstream filters and evaluate it twice.
    return map_slices.asNondeterministic()(text)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column mappings instead of record batches."""
    _prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (_to_batch(columns, arrow_schema) for columns in func(batches)),
        spark_schema,
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition sorted by numeric ``keys`` so that no group spans two batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        if last_group_start := np.flatnonzero(
            change_mask(*(batch[key].to_numpy() for key in keys))
        )[-1]:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's rows as dictionaries, converting in small chunks to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_CHUNK_SIZE):
            yield from batch[start : start + _ROW_CHUNK_SIZE].to_pylist()


def rows_to_columns(rows: Iterator[dict]) -> Iterator[Columns]:
    """Convert row dictionaries to columnar chunks. The inverse of ``batches_to_rows``."""
    while chunk := list(islice(rows, _ROW_CHUNK_SIZE)):
        yield {name: [row[name] for row in chunk] for name in chunk[0]}


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


@contextmanager
def stored_steps(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that checkpoints DataFrames to shared scratch storage, which is cleaned up on exit.

    Losing an executor then only recomputes part of one step, and each step's shuffle files are
    deleted as soon as its output is written.
    """
    step_ids = count()
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with scratch(spark, purpose) as folder:

        def checkpoint(df: DataFrame) -> DataFrame:
            with session_settings(spark, shuffle_cleanup_conf):
                return write_and_reload(df, f"{folder}/step-{next(step_ids)}")

        yield checkpoint


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per ``key``, for joining back to data that may have skewed keys.

    Spark only splits a skewed join if both sides are shuffled for that join. Emitting the key as an
    aggregate too stops the join from reusing the aggregation's partitioning.
    """
    return (
        df.groupBy(col(key).alias("_group"))
        .agg(F.min(key).alias(key), *aggregates)
        .drop("_group")
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a pseudorandom number in [0, 1), so that task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / 2.0**53


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` labelled documents, returning ``draw``, ``text`` and ``label``.

    Sampling is deterministic on ``doc_id``, and sorting by ``draw`` gives a pseudorandom order. Rows are
    deduplicated by id, taking the maximum text and label.
    """
    labelled = labels.where(col(label_col).isNotNull()).select(
        "doc_id", col(label_col).alias("label")
    )
    # Downsample first so that the final top-k stays small regardless of the number of labels.
    downsampled = labelled.where(
        deterministic_uniform("doc_id") < 2 * max_examples / max(labelled.count(), 1)
    )
    candidates = (
        downsampled.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", deterministic_uniform("doc_id"))
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(candidates.orderBy("draw").limit(max_examples)), "doc_id"
    )
    return (
        sampled.groupBy("doc_id", "draw", "label")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )
