"""Streaming services that read and write encoded raw logs in Parquet or Kafka.

Undecodable records are quarantined without failing the query. Schemas are reloaded for every
micro-batch, so registering a new one does not require a restart.

Records are applied in log-time order (per-partition clocks), regardless of batch boundaries. The exception
is a late order from a lagging partition, which is applied to its flight's current state. If no partition
lags, the results match the batch job. Redelivered records have no effect.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from apronlog.functions.wire import decode_key
from apronlog.jobs.raw_logs import readable_records
from apronlog.jobs.read_model import open_pair_table
from apronlog.model import FLIGHT, FLIGHTS_TOPIC, ORDERS_TOPIC
from apronlog.operators.addresses import Addresses
from apronlog.operators.arrivals import IncrementalBatch
from apronlog.operators.history import IS_FULL_RECORD, PATCH, RECORD, RESULT
from apronlog.operators.tables import merge_stamped
from apronlog.plans import legs, orders, raw_log
from apronlog.plans.raw_log import (
    OFFSET_COLUMNS,
    ARRIVAL_ORDER,
    EVENT_ORDER,
    PARTITION_COLUMNS,
    WRITE_ORDER,
)
from apronlog.session import meanwhile
from apronlog.sources.kafka import append_raw_log, create_raw_logs, stream_raw_log
from apronlog.sources.keyed_table import KeyedTable
from apronlog.sources.logs import create_logs, stored_meanwhile
from apronlog.streaming.inbox import ArrivalOrder, StreamInput
from apronlog.streaming.memory import StatefulBatch, KeyedState
from apronlog.streaming.redelivery import RedeliveryFilter
from apronlog.streaming.relay import StageBuffer
from apronlog.streaming.runtime import (
    CONTINUOUS,
    Pace,
    for_each_batch,
    maintain_table,
    get_or_create_table,
)
from apronlog.streaming.updating import applying

_BY_LOG_TIME = ArrivalOrder(ARRIVAL_ORDER, raw_log.with_log_time)
_IN_EVENT_ORDER = IncrementalBatch(FLIGHT, EVENT_ORDER)

# Offsets within a partition are mostly contiguous, so small blocks are usually full.
_OFFSET_BLOCK_BITS = 12


class _DeduplicatedInput:
    """Deduplicates input records and adds ``log_time``. Partition clocks persist across batches."""

    def __init__(
        self,
        records: DataFrame,
        schemas: str,
        quarantine: str,
        checkpoint: str,
        pace: Pace,
    ):
        create_logs(records.sparkSession, quarantine)
        self._schemas = schemas
        self._quarantine = quarantine
        self._checkpoint = checkpoint
        self._clocks = get_or_create_table(
            raw_log.clocks(records), f"{checkpoint}/clocks", PARTITION_COLUMNS
        )
        self._inbox = StreamInput(
            records.withColumn("rec_key", decode_key("key_bytes")),
            checkpoint,
            pace,
            _BY_LOG_TIME,
        )
        addresses = Addresses(
            raw_log.kind(),
            raw_log.source_offset_columns(),
            _OFFSET_BLOCK_BITS,
            [RECORD, PATCH, RESULT],
        )
        self._unseen = RedeliveryFilter(self._inbox, addresses, checkpoint)
        self.like_events = raw_log.extract_events(
            raw_log.decode(records.withColumn("log_time", col("rec_ts")), registry=[])
        )

    def start_decoding(
        self, handler: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each batch's decoded records and label."""

        def decode_batch(batch_df: DataFrame, label: str) -> None:
            with self._readable(batch_df, label) as decoded_df:
                handler(decoded_df, label)

        return self._unseen.for_each_batch(decode_batch)

    def start_applying(
        self, handler: Callable[[DataFrame, DataFrame, str], object]
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each batch's decoded records, order results and label."""

        def apply_orders(batch: StatefulBatch) -> None:
            with (
                self._readable(batch.records, batch.label) as decoded_df,
                applying(
                    batch, raw_log.extract_events(decoded_df), _IN_EVENT_ORDER
                ) as results_df,
            ):
                handler(decoded_df, results_df, batch.label)

        state = KeyedState(
            _IN_EVENT_ORDER.digest(self.like_events), ["rec_key"], self._checkpoint
        )
        return self._unseen.for_each_batch_with(
            state, apply_orders, needs_earlier=col("topic") == ORDERS_TOPIC
        )

    @contextmanager
    def _readable(self, batch_df: DataFrame, label: str) -> Iterator[DataFrame]:
        previous_clocks_df = self._clocks.read(before=label)
        updated_clocks_df = raw_log.clocks(
            batch_df.filter("result_at IS NULL")
            .select(*previous_clocks_df.columns)
            .unionByName(previous_clocks_df)
        )
        with (
            meanwhile(
                batch_df.sparkSession,
                lambda: self._clocks.upsert(updated_clocks_df, label),
            ),
            readable_records(
                raw_log.with_log_time(batch_df, previous_clocks_df),
                self._schemas,
                self._quarantine,
                label,
            ) as decoded_df,
        ):
            yield decoded_df


class _PairTableStage:
    """Stage that maintains the pair table from one input row per aircraft per batch."""

    def __init__(self, template_df: DataFrame, pair_table: str, checkpoint: str):
        self._relay = StageBuffer(
            legs.build_versioned_slots(template_df, order=WRITE_ORDER),
            f"{checkpoint}/writes",
        )
        self._table = open_pair_table(template_df.sparkSession, pair_table)
        self._checkpoint = checkpoint

    def feed(self, writes_df: DataFrame, label: str) -> None:
        self._relay.append(
            legs.build_versioned_slots(writes_df, order=WRITE_ORDER), label
        )

    def start_behind(
        self, start_upstream: Callable[[], StreamingQuery], pace: Pace
    ) -> list[StreamingQuery]:
        pairs_df = legs.select_pair_columns(
            legs.drop_slot_versions(merge_stamped(self._relay.stream, ["kkn"])).filter(
                legs.IS_PAIRED
            )
        )
        checkpoint = f"{self._checkpoint}/read_model"
        return self._relay.start(
            pace,
            start_upstream,
            lambda: maintain_table(pairs_df, self._table, checkpoint, pace),
        )


def _append_valid_orders(decoded_df: DataFrame, valid_log: str, label: str) -> None:
    valid_df = orders.valid(raw_log.filter_by_topics(decoded_df, ORDERS_TOPIC))
    append_raw_log(
        raw_log.encode_orders(valid_df, *OFFSET_COLUMNS, "rec_ts"),
        valid_log,
        label,
        OFFSET_COLUMNS,
    )


def _append_results(results_df: DataFrame, result_log: str, label: str) -> None:
    append_raw_log(
        raw_log.to_raw_flight_log(results_df), result_log, label, ["result_at"]
    )


def start_raw_validation(
    spark: SparkSession,
    raw: str,
    schemas: str,
    valid_log: str,
    quarantine: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Start a query that decodes raw orders and writes the valid ones in the standard schema."""
    create_raw_logs(spark, valid_log, quarantine)
    raw_orders_df = raw_log.filter_by_topics(
        stream_raw_log(spark, raw, pace.max_bytes), ORDERS_TOPIC
    )

    def validate_batch(records: DataFrame, label: str) -> None:
        with readable_records(records, schemas, quarantine, label) as decoded_df:
            _append_valid_orders(decoded_df, valid_log, label)

    return for_each_batch(raw_orders_df, validate_batch, checkpoint, pace)


def start_raw_updates(
    spark: SparkSession,
    raw: str,
    schemas: str,
    result_log: str,
    quarantine: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Start a query that applies valid raw orders to raw flights and appends the encoded results.

    ``result_log`` may be the source log or topic of the flights. Results that are read back are treated
    as flights and never re-emitted, so a new service can bootstrap from that log after compaction.
    """
    create_raw_logs(spark, result_log)
    source = _DeduplicatedInput(
        raw_log.filter_by_topics(stream_raw_log(spark, raw)),
        schemas,
        quarantine,
        checkpoint,
        pace,
    )
    return source.start_applying(
        lambda _, results_df, label: _append_results(results_df, result_log, label)
    )


def start_raw_leg_pairs(
    spark: SparkSession,
    raw: str,
    schemas: str,
    pair_table: str,
    quarantine: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> list[StreamingQuery]:
    """Start the queries that maintain the pair table from raw flights."""
    raw_flights_df = raw_log.filter_by_topics(stream_raw_log(spark, raw), FLIGHTS_TOPIC)
    source = _DeduplicatedInput(
        raw_flights_df, schemas, quarantine, f"{checkpoint}/decoding", pace
    )
    pair_stage = _PairTableStage(source.like_events, pair_table, checkpoint)

    def forward_events(decoded_df: DataFrame, label: str) -> None:
        pair_stage.feed(raw_log.extract_events(decoded_df), label)

    return pair_stage.start_behind(lambda: source.start_decoding(forward_events), pace)


def start_raw_system(
    spark: SparkSession,
    raw: str,
    schemas: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    valid_log: str | None = None,
    result_log: str | None = None,
    pace: Pace = CONTINUOUS,
) -> list[StreamingQuery]:
    """Start all stages on raw flights and orders, maintaining the ``pairs`` table under ``output``.

    Valid orders and updated flights are encoded and appended, by default to ``valid_orders`` and
    ``updated_flights`` under ``output``.
    """
    valid_log, result_log = (
        valid_log or f"{output}/valid_orders",
        result_log or f"{output}/updated_flights",
    )
    create_raw_logs(spark, valid_log, result_log)
    source = _DeduplicatedInput(
        raw_log.filter_by_topics(stream_raw_log(spark, raw)),
        schemas,
        quarantine,
        f"{checkpoint}/commands",
        pace,
    )
    pair_stage = _PairTableStage(source.like_events, f"{output}/pairs", checkpoint)

    def handle_commands(
        decoded_df: DataFrame, results_df: DataFrame, label: str
    ) -> None:
        with (
            meanwhile(
                spark, lambda: _append_valid_orders(decoded_df, valid_log, label)
            ),
            stored_meanwhile(results_df, "results") as materialized_df,
            meanwhile(
                spark, lambda: _append_results(materialized_df, result_log, label)
            ),
        ):
            pair_stage.feed(
                raw_log.extract_events(decoded_df)
                .filter(IS_FULL_RECORD)
                .unionByName(materialized_df),
                label,
            )

    return pair_stage.start_behind(lambda: source.start_applying(handle_commands), pace)


def start_pair_export(
    spark: SparkSession,
    pair_table: str,
    pair_log: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Start a query that appends a pair table's change feed to a raw log keyed by aircraft."""
    create_raw_logs(spark, pair_log)

    def export_changes(changes_df: DataFrame, label: str) -> None:
        append_raw_log(
            raw_log.encode_pair_changes(changes_df, "commit"),
            pair_log,
            label,
            ("commit",),
        )

    return for_each_batch(
        KeyedTable(spark, pair_table).stream_changes(), export_changes, checkpoint, pace
    )
