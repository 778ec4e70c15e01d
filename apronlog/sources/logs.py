"""Logs stored as Parquet: a single file, a folder of files, or a folder of appended segments."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from apronlog.sources.folders import Folder, FolderTracker, scratch, new_scratch_path


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all records of a log."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def read_segments(
    log_folder: Folder, segment_names: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given segments of a log."""
    if not segment_names:
        return create_empty_df(log_folder.spark, schema)
    return log_folder.spark.read.schema(schema).parquet(
        *[f"{log_folder.path}/{name}" for name in segment_names]
    )


def stream_log(
    spark: SparkSession, path: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Stream a log folder from its earliest record, with a soft limit of ``max_bytes`` per micro-batch."""
    # By default, Spark would skip backfilled files that are over a week older than the newest file.
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    if max_bytes is not None:
        options["maxBytesPerTrigger"] = max_bytes
    return spark.readStream.schema(schema).options(**options).parquet(path)


def create_logs(spark: SparkSession, *paths: str) -> None:
    """Create any missing log folders so that readers can start before the first append."""
    for path in paths:
        Folder(spark, path).create()


def get_parquet_options(schema: StructType) -> dict[str, str]:
    """Return writer options that enable dictionary encoding for string columns only.

    IDs, timestamps and binary payloads have high cardinality. Dictionary encoding them would take
    a third of the write time and save no space.
    """
    string_options = {
        f"parquet.enable.dictionary#{field.name}": "true"
        for field in schema
        if field.dataType == StringType()
    }
    return {"parquet.enable.dictionary": "false", **string_options}


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``rows`` as Parquet, failing if ``path`` already exists."""
    rows.write.options(**get_parquet_options(rows.schema)).parquet(
        path, mode="errorifexists", partitionBy=partition_by
    )


def write_compactly(rows: DataFrame, path: str) -> None:
    """Like ``write_parquet``, but with zstd compression, for records that the pipeline writes several times."""
    rows.write.options(**get_parquet_options(rows.schema)).parquet(
        path, mode="errorifexists", compression="zstd"
    )


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` with ``write_parquet`` and read them back."""
    write_parquet(rows, path)
    return read_log(rows.sparkSession, path, rows.schema)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared folder so that it survives executor loss."""
    return write_and_reload(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def stored_meanwhile(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the writes inside the ``with`` block, and delete the files on exit."""
    with scratch(rows.sparkSession, purpose) as scratch_dir:
        write_compactly(rows, f"{scratch_dir}/rows")
        yield read_log(rows.sparkSession, f"{scratch_dir}/rows", rows.schema)


def append_segment(
    rows: DataFrame, log_path: str, label: str, tracker: FolderTracker | None = None
) -> DataFrame:
    """Append ``rows`` to a log exactly once per ``label``, and return the segment read back from storage.

    The segment is written to a hidden staging folder and then renamed, so the append is atomic.
    A retry skips the write if the segment exists. New segments are registered with ``tracker``.
    """
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", label):
        raise ValueError(
            f"{label!r} cannot name a segment; use letters, digits, dots, dashes and underscores"
        )
    log_folder = Folder(rows.sparkSession, log_path)
    segment = log_folder / label
    if not segment.exists():
        staging_folder = log_folder.draft()
        write_compactly(rows, staging_folder.path)
        staging_folder.move_to(segment)
        if tracker:
            tracker.add(segment.path)
    return read_log(rows.sparkSession, segment.path, rows.schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_columns).limit(0)
