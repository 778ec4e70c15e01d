"""Per-key state that gives each micro-batch access to summaries of all previous batches.

Applying an order requires the state of its flight *before* the batch. A streaming aggregation only
emits the state after the batch, and a stateful Python operator would send all rows of a hot key through
one task. The aggregation here therefore lags by one batch: each batch appends its per-key summaries to
a journal, which the service reads back as a stream. An incoming record contributes only its key, which
triggers a state lookup for that key.

State is kept in Spark's state store, and the cost of a batch depends on its own keys rather than the
total number of keys. The batch itself is then processed with regular DataFrame operators.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from apronlog.session import meanwhile
from apronlog.sources.folders import Folder, FolderTracker
from apronlog.sources.logs import append_segment, read_segments, stream_log
from apronlog.streaming.inbox import StreamInput
from apronlog.streaming.runtime import parse_batch_number

# A journal segment's name ends with the last batch known to be merged into the state at write time.
_MERGED_MARKER = "-absorbed_"


@dataclass(frozen=True)
class StatefulBatch:
    """A micro-batch of new ``records``, with the prior state of the requested keys in ``earlier``.

    ``remember`` persists this batch's summaries for later batches and returns them read back from storage.
    A batch retried after a failure has the same records, state, summaries and ``label``.
    """

    records: DataFrame
    earlier: DataFrame
    label: str
    remember: Callable[[DataFrame], DataFrame]

    @property
    def number(self) -> int:
        """The sequence number of this batch within its service."""
        return parse_batch_number(self.label)

    def remembering(self, summaries_df: DataFrame) -> AbstractContextManager[None]:
        """Persist ``summaries_df`` via ``remember``, concurrently with the writes in the ``with`` block."""
        return meanwhile(summaries_df.sparkSession, lambda: self.remember(summaries_df))


class KeyedState:
    """Streaming state with one summary per key, aggregated over all records that a service has processed."""

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        checkpoint: str,
        merge: Callable[[str], Column] = F.max,
    ):
        """``like`` provides the summary schema. The aggregate function ``merge`` combines summaries per column,
        and must be insensitive to nulls, ordering and duplicates. The default suits versioned values.
        """
        self._spark = like.sparkSession
        self._keys, self._absorbed = keys, -1
        self._merge = [
            merge(name).alias(name) for name in like.columns if name not in keys
        ]
        self._schema = StructType([*like.schema, StructField("_batch", LongType())])
        self._journal, self._made = _get_journal_folder(
            self._spark, checkpoint
        ).create(), FolderTracker(self._spark)

    def for_each_batch(
        self,
        stream_input: StreamInput,
        handler: Callable[[StatefulBatch], object],
        records: DataFrame | None = None,
        needs_earlier: Column | str | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch of ``records`` (default: ``stream_input.records``).

        State is fetched for the keys of all input records, or only of those matching ``needs_earlier`` if given.
        """
        if needs_earlier is None:
            state_df = self.fetch(stream_input.records, also_changed=True)
        else:
            state_df = self.fetch(stream_input.records.filter(needs_earlier))
        return start_stateful_query(
            stream_input,
            stream_input.records if records is None else records,
            {self: state_df},
            handler,
        )

    def fetch(self, keys_df: DataFrame, also_changed: bool = False) -> DataFrame:
        """Return a stream with the ``_summary`` and latest ``_batch`` of each key in the stream ``keys_df``.

        Keys that are updated by the journal but not requested emit only ``_batch``, unless ``also_changed`` is set.
        """
        journal_df = stream_log(self._spark, self._journal.path, self._schema)
        # In a streaming query this is the batch timestamp, which is stable across retries.
        batch_ts = current_timestamp()
        entries_df = journal_df.unionByName(
            keys_df.select(*self._keys, batch_ts.alias("_wanted_at")),
            allowMissingColumns=True,
        )
        updated_df = self._merged(
            entries_df, F.max("_wanted_at").alias("_wanted_at")
        ).filter("_batch IS NOT NULL")
        include_summary = lit(also_changed) | (col("_wanted_at") >= batch_ts)
        return updated_df.select(
            when(include_summary, struct(self._schema.names)).alias("_summary"),
            "_batch",
        )

    def _merged(self, entries_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return entries_df.groupBy(*self._keys).agg(
            *self._merge, F.max("_batch").alias("_batch"), *extra_aggs
        )

    def _note_absorbed(self, batch_number: int | None) -> None:
        self._absorbed = max(
            self._absorbed, -1 if batch_number is None else batch_number
        )

    def _as_batch(
        self, records: DataFrame, prior_state_df: DataFrame, label: str
    ) -> StatefulBatch:
        segments = [
            name
            for name in self._journal.names()
            if parse_batch_number(name) < parse_batch_number(label)
        ]
        last_merged_batch = max(_get_last_merged_batch(segments), self._absorbed)
        # Spark does not discover new files in catch-up mode, so the state may be missing the latest segments.
        if unmerged_segments := [
            name for name in segments if parse_batch_number(name) > last_merged_batch
        ]:
            prior_state_df = self._merged(
                prior_state_df.unionByName(
                    read_segments(self._journal, unmerged_segments, self._schema)
                )
            )
        self._made.outgrow(
            f"{self._journal.path}/{name}" for name in _filter_durably_merged(segments)
        )

        def save_summaries(summaries_df: DataFrame) -> DataFrame:
            entries_df = summaries_df.withColumn(
                "_batch", lit(parse_batch_number(label)).cast("long")
            )
            return append_segment(
                entries_df,
                self._journal.path,
                f"{label}{_MERGED_MARKER}{last_merged_batch}",
                self._made,
            )

        return StatefulBatch(
            records, prior_state_df.drop("_batch"), label, save_summaries
        )


def start_stateful_query(
    stream_input: StreamInput,
    records: DataFrame,
    state_streams: Mapping[KeyedState, DataFrame],
    handler: Callable[..., object],
) -> StreamingQuery:
    """Start a query that calls ``handler`` with one ``StatefulBatch`` of ``records`` per state.

    ``state_streams`` maps each ``KeyedState`` to the stream returned by its ``fetch`` method.
    """
    state_columns = {
        state: (f"_summary_{index}", f"_batch_{index}")
        for index, state in enumerate(state_streams)
    }
    is_record = " AND ".join(
        f"{batch_column} IS NULL" for _, batch_column in state_columns.values()
    )
    stream_df = records
    for state, summaries_df in state_streams.items():
        stream_df = stream_df.unionByName(
            summaries_df.toDF(*state_columns[state]), allowMissingColumns=True
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        max_batch_exprs = [
            f"max({batch_column}) AS {batch_column}"
            for _, batch_column in state_columns.values()
        ]
        stats = batch_df.selectExpr(
            f"count_if({is_record}) AS n_records", *max_batch_exprs
        ).first()
        incoming_df = batch_df.filter(is_record).select(records.columns)
        batches = []
        for state, (summary_column, batch_column) in state_columns.items():
            state._note_absorbed(stats[batch_column])
            if stats["n_records"]:
                prior_state_df = batch_df.filter(isnotnull(summary_column)).select(
                    f"{summary_column}.*"
                )
                batches.append(state._as_batch(incoming_df, prior_state_df, label))
        if batches:
            handler(*batches)

    return stream_input.for_each_batch(stream_df, process_batch)


def list_merged_segments(spark: SparkSession, checkpoint: str) -> list[str]:
    """List the journal segments durably merged into the state, which a retention job may delete."""
    journal = _get_journal_folder(spark, checkpoint)
    # Exclude the last segment, since the batch that wrote it may still be retried.
    return [
        f"{journal.path}/{name}"
        for name in _filter_durably_merged(journal.names()[:-1])
    ]


def _filter_durably_merged(committed_segments: Sequence[str]) -> list[str]:
    return [
        name
        for name in committed_segments
        if parse_batch_number(name) <= _get_last_merged_batch(committed_segments)
    ]


def _get_journal_folder(spark: SparkSession, checkpoint: str) -> Folder:
    return Folder(spark, f"{checkpoint}/journal")


def _get_last_merged_batch(segments: Sequence[str]) -> int:
    return int(segments[-1].rpartition(_MERGED_MARKER)[2]) if segments else -1
