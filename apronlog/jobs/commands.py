"""Command-side jobs on stored logs: publish flights, and issue, validate and apply orders."""

import random
from collections.abc import Mapping
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from apronlog.jobs.read_model import write_pairs
from apronlog.model import FEED, FLIGHT_STATE, MAX_SEQ, LIVE_LOG, LOG
from apronlog.operators.timeline import number_rows
from apronlog.plans import flights, legs, orders, updates
from apronlog.session import meanwhile
from apronlog.sources.folders import Folder
from apronlog.sources.keyed_table import KeyedTable
from apronlog.sources.logs import (
    append_segment,
    create_logs,
    create_empty_df,
    read_log,
    stored_meanwhile,
    write_and_reload,
)

_APPLIED_THROUGH_PREFIX = "through_"


def publish_flights(
    spark: SparkSession,
    feed: str,
    flight_log: str,
    rejects: str,
    order_log: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append a feed's complete flight records to the flight log, keyed by flight id.

    They are also sequenced after all records in ``order_log``, so earlier orders do not apply to them.
    Invalid lines are appended to ``rejects``. Retries with the same ``run_id`` are idempotent.
    """
    label = f"delivery-{run_id or uuid4().hex}"
    feed_df = read_log(spark, feed, FEED)
    with meanwhile(
        spark,
        lambda: append_segment(flights.get_invalid_feed_lines(feed_df), rejects, label),
    ):
        first_seq = _next_seq(spark, flight_log, order_log)
        sequenced_df = number_rows(
            flights.feed_to_flight_records(feed_df),
            ["feed_id"],
            "seq",
            first_seq,
            like=feed_df,
        )
        return _append_with_timestamp(sequenced_df, flight_log, label)


def issue_orders(
    spark: SparkSession,
    flight_log: str,
    flight_table: str,
    order_log: str,
    assignments: Mapping[str, Column],
    rate: float = 0.03,
    seed: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Store the table of current flights and append an order for a random share of them.

    ``assignments`` gives the fields to set as expressions over the flight. Without a ``seed``
    every run chooses other flights. A retry with the same ``run_id`` adds nothing twice.
    """
    current_df = write_and_reload(
        flights.current(read_log(spark, flight_log, LIVE_LOG)), flight_table
    )
    sampled_df = flights.sample(
        current_df, rate, random.getrandbits(31) if seed is None else seed
    )
    with stored_meanwhile(
        orders.derive_orders(sampled_df, assignments), "issued"
    ) as orders_df:
        sequenced_df = number_rows(
            orders_df, ["rec_key"], "seq", _next_seq(spark, order_log, flight_log)
        )
        return _append_with_timestamp(
            sequenced_df, order_log, f"issued-{run_id or uuid4().hex}"
        )


def _append_with_timestamp(df: DataFrame, log_path: str, label: str) -> DataFrame:
    return append_segment(df.withColumn("rec_ts", current_timestamp()), log_path, label)


def _next_seq(spark: SparkSession, log_path: str, related_log_path: str | None) -> int:
    """Return the next sequence number across both logs, either of which may not exist yet."""
    create_logs(spark, log_path)
    paths = [
        path
        for path in (log_path, related_log_path)
        if path and Folder(spark, path).exists()
    ]
    records_df = reduce(
        DataFrame.unionByName, [read_log(spark, path, LOG) for path in paths]
    )
    last_seq = records_df.agg(F.max("seq")).first()[0] or 0
    if last_seq == MAX_SEQ:
        raise ValueError(f"no position is left for appending to {log_path}")
    return last_seq + 1


def validate_orders(spark: SparkSession, order_log: str, valid_log: str) -> DataFrame:
    """Write the orders that neither modify the flight id nor specify an unknown side."""
    return write_and_reload(orders.valid(read_log(spark, order_log, LOG)), valid_log)


def update_flights(
    spark: SparkSession, flight_log: str, order_log: str, updated_log: str
) -> DataFrame:
    """Apply each valid order to its flight and write the flight log with the results added."""
    updated_df = updates.build_updated_log(
        read_log(spark, flight_log, LOG), read_log(spark, order_log, LOG)
    )
    return write_and_reload(updated_df, updated_log)


def run_all_stages(
    spark: SparkSession, flight_log: str, order_log: str, output: str
) -> DataFrame:
    """Validate orders, apply them and pair the flights.

    Writes ``valid_orders``, ``updated_flights`` and ``pairs`` under ``output``.
    """
    validate_orders(spark, order_log, f"{output}/valid_orders")
    updated_df = update_flights(
        spark, flight_log, f"{output}/valid_orders", f"{output}/updated_flights"
    )
    return write_pairs(legs.pairs(updated_df), f"{output}/pairs")


def apply_new_records(
    spark: SparkSession,
    flight_log: str,
    order_log: str,
    flight_table: str,
    through_seq: int | None = None,
) -> DataFrame:
    """Bring a stored table of current flights up to a position, by default the end of both logs.

    Only records after the last run's position are read, and only their flights are rewritten. The
    position is the label of the commit, so that it and the rows change together or not at all.
    """
    logs = [read_log(spark, path, LOG) for path in (flight_log, order_log)]
    table = KeyedTable.ensure(spark, flight_table, ["rec_key"], FLIGHT_STATE)
    label = table.last_label()
    last_applied_seq = (
        None if label is None else int(label.removeprefix(_APPLIED_THROUGH_PREFIX))
    )
    if last_applied_seq is not None:
        logs = [log.filter(col("seq") > last_applied_seq) for log in logs]
    if through_seq is None:
        through_seq = logs[0].unionByName(logs[1]).agg(F.max("seq")).first()[0]
    if through_seq is None or (
        last_applied_seq is not None and through_seq <= last_applied_seq
    ):
        return create_empty_df(spark, FLIGHT_STATE)

    new_flights_df, new_orders_df = (
        log.filter(col("seq") <= through_seq).drop("rec_ts") for log in logs
    )
    existing_df = table.lookup(new_flights_df.unionByName(new_orders_df)).withColumn(
        "deleted", lit(False)
    )
    states_df = updates.compute_final_states(
        new_flights_df.unionByName(existing_df), new_orders_df
    )
    return table.upsert(
        states_df, f"{_APPLIED_THROUGH_PREFIX}{through_seq}", remove=col("deleted")
    )


def compact_flights(
    spark: SparkSession, flight_log: str, compacted_log: str
) -> DataFrame:
    """Write a copy of the flight log without superseded records."""
    return write_and_reload(
        flights.compacted(read_log(spark, flight_log, LIVE_LOG)), compacted_log
    )
