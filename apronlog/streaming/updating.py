"""Streaming services that apply orders to flights."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from apronlog.model import FLIGHT, FLIGHT_STATE, LIVE_LOG, LOG
from apronlog.operators.addresses import Addresses
from apronlog.operators.arrivals import IncrementalBatch
from apronlog.operators.history import IS_PATCH, IS_FULL_RECORD, PATCH
from apronlog.plans import updates
from apronlog.sources.keyed_table import KeyedTable
from apronlog.sources.logs import (
    append_segment,
    create_logs,
    stored_meanwhile,
    stream_log,
)
from apronlog.streaming.inbox import BY_SEQ, StreamInput
from apronlog.streaming.memory import StatefulBatch, KeyedState
from apronlog.streaming.redelivery import RedeliveryFilter
from apronlog.streaming.runtime import CONTINUOUS, Pace, maintain_table

_IN_SEQ_ORDER = IncrementalBatch(FLIGHT, ["seq"])

# Sequence numbers may be sparse. Even when they are contiguous, a block holds at most 4 MB of them.
_SEQ_BLOCK_BITS = 20


@contextmanager
def applying(
    batch: StatefulBatch, events: DataFrame, steps: IncrementalBatch
) -> Iterator[DataFrame]:
    """Yield the result of each order in a batch's ``events`` while saving flight state concurrently."""
    with ExitStack() as stack:
        previous_state_df = batch.earlier
        orders_df = events.filter(IS_PATCH)
        has_orders = not orders_df.isEmpty()
        if has_orders and steps.may_overlap(previous_state_df, orders_df):
            resequenced_df = stack.enter_context(
                stored_meanwhile(steps.place(previous_state_df, orders_df), "placed")
            )
            events = events.filter(IS_FULL_RECORD).unionByName(resequenced_df)
        stack.enter_context(batch.remembering(steps.digest(events)))
        yield (
            steps.results(previous_state_df, events) if has_orders else events.limit(0)
        )


def append_results(batch: StatefulBatch, result_log: str) -> None:
    """Append the updated flight or tombstone produced by each order in a batch."""
    with applying(batch, batch.records, _IN_SEQ_ORDER) as results_df:
        append_segment(
            updates.to_flight_log(results_df, "late"), result_log, batch.label
        )


def for_each_event_batch(
    spark: SparkSession,
    flight_log: str,
    order_log: str,
    handle: Callable[[StatefulBatch], object],
    checkpoint: str,
    pace: Pace,
) -> StreamingQuery:
    """Start a query that calls ``handle`` with flights, new valid orders and the state of the orders' flights.

    Flights need no deduplication: a redelivered flight has the same position and changes nothing.
    """
    events_df = updates.build_live_events(
        stream_log(spark, flight_log, LIVE_LOG), stream_log(spark, order_log, LOG)
    )
    source = StreamInput(events_df, checkpoint, pace, BY_SEQ)
    addresses = Addresses(
        col("kind"), [coalesce("late.seq", "seq")], _SEQ_BLOCK_BITS, [PATCH]
    )
    state = KeyedState(_IN_SEQ_ORDER.digest(events_df), ["rec_key"], checkpoint)
    return RedeliveryFilter(source, addresses, checkpoint).for_each_batch_with(
        state, handle, needs_earlier=IS_PATCH
    )


def start_updates(
    spark: SparkSession,
    flight_log: str,
    order_log: str,
    result_log: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Start a query that applies valid orders and appends the updated flights, including tombstones.

    If records arrive in ``seq`` order across both logs, the results match the batch job. A late order
    is applied to its flight's current state, and the result supersedes that state. Redelivered records
    have no effect. ``result_log`` may be the flight log itself: results that are read back are
    detected and never re-emitted.
    """
    create_logs(spark, result_log)
    return for_each_event_batch(
        spark,
        flight_log,
        order_log,
        lambda batch: append_results(batch, result_log),
        checkpoint,
        pace,
    )


def start_unordered_updates(
    spark: SparkSession,
    flight_log: str,
    order_log: str,
    flight_table: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Maintain a table of updated flights that is correct regardless of record arrival order.

    No records are buffered. A flight's state holds its latest full record and the latest patch value for
    each field, so an order received before its flight takes effect once the flight record arrives.
    """
    states_df = updates.compute_final_states(
        stream_log(spark, flight_log, LOG, pace.max_bytes),
        stream_log(spark, order_log, LOG, pace.max_bytes),
    )
    table = KeyedTable.ensure(spark, flight_table, ["rec_key"], FLIGHT_STATE)
    return maintain_table(states_df, table, checkpoint, pace, remove=col("deleted"))
