"""Streaming order validation and rejection rate monitoring. Records may arrive in any order."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from apronlog.model import LOG
from apronlog.plans import orders
from apronlog.sources.logs import stream_log
from apronlog.streaming.runtime import (
    CONTINUOUS,
    Pace,
    append_to_log,
    maintain_table,
    get_or_create_table,
)


def start_validation(
    spark: SparkSession,
    order_log: str,
    valid_log: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Start a query that appends valid orders to ``valid_log``."""
    return append_to_log(
        orders.valid(stream_log(spark, order_log, LOG, pace.max_bytes)),
        valid_log,
        checkpoint,
        pace,
    )


def start_order_rates(
    spark: SparkSession,
    order_log: str,
    rate_table: str,
    checkpoint: str,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Maintain a table of hourly order counts and rejection rates, based on send time.

    There is no watermark: late orders are always counted, at the cost of one state row per hour.
    """
    rates_df = orders.compute_hourly_rates(
        stream_log(spark, order_log, LOG, pace.max_bytes)
    )
    return maintain_table(
        rates_df,
        get_or_create_table(rates_df, rate_table, ["hour_start"]),
        checkpoint,
        pace,
    )
