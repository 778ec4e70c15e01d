"""Size-limited micro-batches for services that require ordered input.

Rate limiting the file source could deliver records out of order. Instead, when ``Pace.max_bytes``
is set, incoming records are first range-partitioned into chunks of that size, without updating state.
Each batch then releases the next chunk into a folder that the service reads, so progress is committed
one chunk at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from apronlog.sources.folders import Folder, FolderTracker, scratch
from apronlog.sources.logs import read_log, stream_log, write_compactly, write_parquet
from apronlog.streaming.runtime import Pace, for_each_batch

# Per-batch overhead dominates below this size, so smaller chunks are allowed only when there are few of them.
MIN_CHUNK_BYTES = 1 << 20
CHUNK_COUNT_THRESHOLD = 3


@dataclass(frozen=True)
class ArrivalOrder:
    """The ``columns`` to sort records by, and a ``prepare`` function that adds any that are missing."""

    columns: tuple[str, ...]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df


BY_SEQ = ArrivalOrder(("seq",))


class StreamInput:
    """Input to a streaming service. Build the query on ``records`` and start it with ``for_each_batch``."""

    def __init__(
        self,
        source_df: DataFrame,
        checkpoint: str,
        pace: Pace,
        order: ArrivalOrder | None = None,
    ):
        """Without an ``order``, records pass through unchanged and the source must limit the batch size."""
        self._spark = source_df.sparkSession
        self._arriving = source_df
        self._checkpoint, self._pace = checkpoint, pace
        self._order = order if pace.max_bytes else None
        self._waiting, self._released = (
            Folder(self._spark, checkpoint) / name for name in ("waiting", "released")
        )
        if (Folder(self._spark, checkpoint) / "offsets").names() and bool(
            self._order
        ) != self._released.exists():
            raise ValueError(
                f"{checkpoint} must go on as it began, with or without a bound on bytes"
            )
        self.records = source_df
        if self._order:
            self.records = stream_log(
                self._spark, self._released.create().path, source_df.schema
            )
        self._queue = [
            chunk
            for name in self._waiting.names()
            for chunk in self._stretches_of(name)
        ]
        self._made = FolderTracker(self._spark)
        self._in_use = []
        self._consumed = []

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch of ``stream_df`` and its label.

        Evaluating a batch updates the streaming state, so each batch is evaluated exactly once
        and ``handler`` receives a materialized copy.
        """
        columns = stream_df.columns
        if self._order:
            stream_df = stream_df.unionByName(
                self._arriving.selectExpr("struct(*) AS _arrival"),
                allowMissingColumns=True,
            )

        def process_batch(batch_df: DataFrame, label: str) -> None:
            with scratch(self._spark, "batch") as scratch_dir:
                write_compactly(batch_df, f"{scratch_dir}/rows")
                materialized_df = read_log(
                    self._spark, f"{scratch_dir}/rows", batch_df.schema
                )
                if not self._order:
                    handler(materialized_df, label)
                    return
                handler(
                    materialized_df.filter("_arrival IS NULL").select(columns), label
                )
                incoming_df = materialized_df.filter("_arrival IS NOT NULL").select(
                    "_arrival.*"
                )
                self._enqueue(
                    incoming_df,
                    Folder(self._spark, scratch_dir).size()
                    / max(materialized_df.count(), 1),
                    label,
                )
            self._release_next()

        if not (self._order and self._pace.catch_up):
            return for_each_batch(
                stream_df, process_batch, self._checkpoint, self._pace
            )
        # Spark's availableNow trigger would miss chunks released while the query is running.
        query = for_each_batch(
            stream_df, process_batch, self._checkpoint, Pace(interval="0 seconds")
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query

    def _enqueue(
        self, incoming_df: DataFrame, avg_row_bytes: float, label: str
    ) -> None:
        total_bytes = (
            0
            if (self._waiting / label).exists()
            else ceil(incoming_df.count() * avg_row_bytes)
        )
        if not total_bytes:
            return
        num_chunks = min(
            ceil(total_bytes / self._pace.max_bytes),
            max(CHUNK_COUNT_THRESHOLD, total_bytes // MIN_CHUNK_BYTES),
        )
        partitioned_df = self._order.prepare(incoming_df).repartitionByRange(
            num_chunks, *self._order.columns
        )
        chunk_id = format_string("%010d", spark_partition_id()).alias("stretch")
        staging_folder = self._waiting.draft()
        write_parquet(
            partitioned_df.select(*incoming_df.columns, chunk_id),
            staging_folder.path,
            partition_by="stretch",
        )
        staging_folder.move_to(self._waiting / label)
        chunks = self._stretches_of(label)
        self._queue += chunks
        for folder in [
            self._waiting / label,
            *(released_folder for _, released_folder in chunks),
        ]:
            self._made.add(folder.path)

    def _stretches_of(self, label: str) -> list[tuple[Folder, Folder]]:
        """Return the (pending, released) folder pair for each chunk of the batch ``label``."""
        batch_folder = self._waiting / label
        return [
            (batch_folder / name, self._released / f"{label}-{name.replace('=', '-')}")
            for name in batch_folder.names()
        ]

    def _release_next(self) -> None:
        """Release the next queued chunk and mark committed chunks for cleanup.

        A chunk released in batch N is read in batch N+1, and is known to be committed once batch N+2 runs.
        """
        self._made.outgrow(self._consumed)
        self._consumed, self._in_use = self._in_use, []
        if self._queue:
            pending_folder, released_folder = self._queue.pop(0)
            pending_folder.move_to(released_folder)
            batch_path = pending_folder.path.rpartition("/")[0]
            is_last_chunk = not (
                self._queue and self._queue[0][0].path.startswith(f"{batch_path}/")
            )
            self._in_use = (
                [released_folder.path, batch_path]
                if is_last_chunk
                else [released_folder.path]
            )
