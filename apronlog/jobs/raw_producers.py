"""Jobs that publish flights and issue orders to the raw logs. Only new records are encoded and sent."""

import random
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
)

from apronlog.jobs.raw_logs import current_raw_flights
from apronlog.model import FEED, FLIGHTS_TOPIC, ORDERS_TOPIC, RAW_LOG
from apronlog.operators.skew import make_joiner, salted_join
from apronlog.operators.timeline import Timeline, sum_before
from apronlog.plans import flights, orders, raw_log
from apronlog.plans.raw_log import PARTITION_COLUMNS
from apronlog.session import meanwhile
from apronlog.sources.kafka import SCHEME, create_raw_logs, read_raw_log, send
from apronlog.sources.logs import (
    append_segment,
    read_log,
    materialize,
    stored_meanwhile,
)


def publish_raw_flights(
    spark: SparkSession,
    feed: str,
    raw: str,
    rejects: str,
    flight_log: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append a feed's complete flight records to the raw flight log, encoded and keyed by flight id.

    Records are written to ``flight_log`` (default: ``raw``) and ordered after all records in ``raw``. An
    existing flight keeps its most recent partition. Invalid lines are appended to ``rejects``. Retries
    with the same ``run_id`` are idempotent for Parquet logs.
    """
    create_raw_logs(spark, raw)
    label = f"delivery-{run_id or uuid4().hex}"
    feed_df = read_log(spark, feed, FEED)
    existing_df = read_raw_log(spark, raw)
    with (
        meanwhile(
            spark,
            lambda: append_segment(
                flights.get_invalid_feed_lines(feed_df), rejects, label
            ),
        ),
        stored_meanwhile(raw_log.clocks(existing_df), "log-ends") as last_offsets_df,
    ):
        encoded_df = raw_log.encode_flights(
            flights.feed_to_flight_records(feed_df), "feed_id"
        )
        routed_df = _with_flight_partitions(
            encoded_df, existing_df, last_offsets_df
        ).withColumn("topic", lit(FLIGHTS_TOPIC))
        return _append_with_offsets(
            routed_df, "feed_id", last_offsets_df, flight_log or raw, label
        )


def issue_raw_orders(
    spark: SparkSession,
    raw: str,
    schemas: str,
    flight_table: str,
    quarantine: str,
    assignments: Mapping[str, Column],
    rate: float = 0.03,
    order_log: str | None = None,
    seed: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Store the current flights of the raw log, and append an encoded order for a random share of them.

    The orders go to ``order_log``, by default ``raw`` itself, each to the partition of its flight.
    ``assignments`` gives the fields to set as expressions over the flight. Without a ``seed`` every run
    chooses other flights. A retry with the same ``run_id`` adds nothing twice to a Parquet log.
    """
    current_df = current_raw_flights(spark, raw, schemas, flight_table, quarantine)
    sampled_df = flights.sample(
        current_df, rate, random.getrandbits(31) if seed is None else seed
    )
    encoded_df = raw_log.encode_orders(
        orders.derive_orders(sampled_df, assignments, "partition_id"),
        "rec_key",
        "partition_id",
    )
    with stored_meanwhile(
        raw_log.clocks(read_raw_log(spark, raw)), "log-ends"
    ) as last_offsets_df:
        routed_df = encoded_df.withColumn("topic", lit(ORDERS_TOPIC))
        return _append_with_offsets(
            routed_df,
            "rec_key",
            last_offsets_df,
            order_log or raw,
            f"issued-{run_id or uuid4().hex}",
        )


def _with_flight_partitions(
    encoded_df: DataFrame, existing_df: DataFrame, last_offsets_df: DataFrame
) -> DataFrame:
    """Assign each key its most recent partition. Hash new keys across the topic's partitions, or use 0 if it has none."""
    grouped_by_key = raw_log.filter_by_topics(existing_df, FLIGHTS_TOPIC).groupBy(
        "key_bytes"
    )
    key_partitions_df = grouped_by_key.agg(
        expr("max(struct(rec_ts, partition_id)).partition_id AS home")
    )
    bucket = (
        row_number().over(Window.partitionBy("topic").orderBy("partition_id")) - 1
    ).alias("slot")
    buckets_df = raw_log.filter_by_topics(last_offsets_df, FLIGHTS_TOPIC).select(
        bucket, "partition_id"
    )
    hashed_df = encoded_df.withColumn(
        "slot", pmod(F.hash("key_bytes"), max(buckets_df.count(), 1))
    )
    assigned_df = make_joiner(buckets_df, ["slot"], ["feed_id"], "left")(hashed_df)
    joined_df = salted_join(
        assigned_df, key_partitions_df, ["key_bytes"], ["feed_id"], "left"
    )
    return joined_df.selectExpr(
        *encoded_df.columns, "coalesce(home, partition_id, 0L) AS partition_id"
    )


def _append_with_offsets(
    df: DataFrame,
    order_col: str,
    last_offsets_df: DataFrame,
    destination: str,
    label: str,
) -> DataFrame:
    """Append records after each partition's last offset, ordered by ``order_col``.

    Record timestamps are later than all those in ``last_offsets_df``. Kafka assigns its own offsets,
    partitions and timestamps, so the returned values are only provisional for a Kafka destination.
    """
    next_ts = last_offsets_df.agg(
        expr("timestamp_micros(unix_micros(max(rec_ts)) + 1)")
    ).scalar()
    with stored_meanwhile(df, "outgoing") as staged_df:
        numbered_df = Timeline(staged_df, PARTITION_COLUMNS, [order_col]).scan(
            staged_df, {"n_before": sum_before(lit(1))}, distinct=True
        )
        joined_df = make_joiner(
            last_offsets_df.drop("rec_ts"), PARTITION_COLUMNS, [order_col], "left"
        )(numbered_df)
        position_columns = {
            "log_offset": expr("coalesce(log_offset + 1, 0) + n_before"),
            "rec_ts": greatest(current_timestamp(), next_ts),
        }
        output_df = joined_df.withColumns(position_columns).select(
            order_col, *RAW_LOG.names
        )
        if not destination.startswith(SCHEME):
            return append_segment(output_df, destination, label)
        materialized_df = materialize(output_df, "sent")
    send(materialized_df, destination, [order_col])
    return materialized_df
