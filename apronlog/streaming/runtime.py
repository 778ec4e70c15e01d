"""Shared streaming utilities: triggers, state store settings and fault-tolerant sinks.

Each service stores its progress in its ``checkpoint`` directory. With a new checkpoint it reads
from the earliest record; with an existing one it resumes where it stopped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from apronlog.session import is_local, session_settings
from apronlog.sources.keyed_table import KeyedTable
from apronlog.sources.logs import get_parquet_options

# Fixed for the lifetime of a checkpoint. On a cluster it defaults to the number of shuffle partitions.
STATE_PARTITIONS_SETTING = "spark.apronlog.statePartitions"

# State never expires, so it is kept on disk, and only each batch's changes are uploaded.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, the default manager spawns several processes for every checkpoint file.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Serialize startup so one query cannot mistake another's temporary overrides for the session's settings.
_start_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming service.

    A micro-batch starts every ``interval``. With ``catch_up``, the service processes all available
    input and stops. ``max_bytes`` limits the batch size, by input file or, for services that need
    ordered input, by position range.
    """

    interval: str = "10 seconds"
    catch_up: bool = False
    max_bytes: int | None = None


CONTINUOUS = Pace()
CATCH_UP = Pace(catch_up=True)


def _get_state_partitions(spark: SparkSession) -> str | None:
    """Return the state partition count, or ``None`` to use the session's shuffle partitions.

    Every batch commits one state store per partition, so local mode defaults to one per core.
    """
    default = str(spark.sparkContext.defaultParallelism) if is_local(spark) else None
    return spark.conf.get(STATE_PARTITIONS_SETTING, default)


@contextmanager
def _configure_writer(
    stream: DataFrame, checkpoint: str, pace: Pace
) -> Iterator[DataStreamWriter]:
    """Yield a writer with no sink set, applying the query's session settings for the duration of the block."""
    spark = stream.sparkSession
    defaults = _STATE_SETTINGS | (_LOCAL_SETTINGS if is_local(spark) else {})
    trigger = (
        {"availableNow": True} if pace.catch_up else {"processingTime": pace.interval}
    )
    with _start_lock:
        settings = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        if num_partitions := _get_state_partitions(spark):
            settings["spark.sql.shuffle.partitions"] = num_partitions
        with session_settings(spark, settings):
            yield stream.writeStream.option("checkpointLocation", checkpoint).trigger(
                **trigger
            )


def append_to_log(
    stream: DataFrame,
    log_path: str,
    checkpoint: str,
    pace: Pace,
    name: str | None = None,
) -> StreamingQuery:
    """Append each row of a stream to a log exactly once. If ``name`` is set, register the log as a catalog table."""
    with _configure_writer(stream, checkpoint, pace) as writer:
        parquet_writer = writer.format("parquet").options(
            path=log_path, **get_parquet_options(stream.schema)
        )
        return parquet_writer.toTable(name) if name else parquet_writer.start()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], object],
    checkpoint: str,
    pace: Pace,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each batch of new or changed rows and its label.

    A batch retried after a failure has the same rows and label. Labels are unique across batches
    and queries, so they can be used as idempotency keys for writes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"batch-{batch_id:010d}-{query_id}")

    with _configure_writer(stream, checkpoint, pace) as writer:
        return writer.outputMode("update").foreachBatch(process_batch).start()


def parse_batch_number(label: str) -> int:
    """Extract the zero-based batch number from a batch label."""
    return int(label.split("-")[1])


def start_stages(
    pace: Pace, *start_fns: Callable[[], StreamingQuery]
) -> list[StreamingQuery]:
    """Start pipeline stages in order. In catch-up mode, each finishes before the next starts."""
    queries = []
    for start_fn in start_fns:
        queries.append(start_fn())
        if pace.catch_up:
            queries[-1].awaitTermination()
    return queries


def advance_state(batch_df: DataFrame) -> None:
    """Write an aggregation's batch to the no-op sink. State advances only when the batch is evaluated,
    so a retry must call this if its output has already been written."""
    batch_df.write.format("noop").mode("append").save()


def maintain_table(
    changes_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    pace: Pace,
    remove: Column | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, deleting rows that match ``remove``.

    If ``name`` is set, the table is also registered in the catalog.
    """

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.has_commit(label):
            advance_state(batch_df)
        else:
            table.upsert(batch_df, label, remove)
        if name:
            table.publish_as(name)

    if name:
        table.publish_as(name)
    return for_each_batch(changes_df, upsert_batch, checkpoint, pace)


def get_or_create_table(
    template_df: DataFrame, path: str, keys: Sequence[str]
) -> KeyedTable:
    """Return the table at ``path``, creating an empty one with the schema of ``template_df`` if needed."""
    return KeyedTable.ensure(template_df.sparkSession, path, keys, template_df.schema)
