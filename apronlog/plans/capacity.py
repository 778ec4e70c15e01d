"""Capacity planning estimates, computed from fixed-size sketches merged across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    spark_partition_id,
)

from apronlog.functions.times import micros_between, utc_date
from apronlog.operators.timeline import max_before, scan_in_order
from apronlog.plans import legs, punctuality
from apronlog.plans.raw_log import OFFSET_COLUMNS, PARTITION_COLUMNS

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# The rank error of a quantile is at most 1/2,000 of the row count.
QUANTILE_ACCURACY = 2_000

# Merge sketches in this many groups first, so that no single task has to merge them all.
MERGE_GROUPS = 128


def daily_activity(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Count rows per send date and estimate the daily and cumulative distinct flights and aircraft."""
    sketch_cols = {"flights": "rec_key", "aircraft": "kkn"}
    daily_sketches = (
        flight_log.unionByName(order_log)
        .groupBy(
            utc_date("rec_ts").alias("log_day"), spark_partition_id() % MERGE_GROUPS
        )
        .agg(
            count("*").alias("n_rows"),
            *[
                hll_sketch_agg(column, HLL_REGISTER_BITS).alias(name)
                for name, column in sketch_cols.items()
            ],
        )
        .groupBy("log_day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[hll_union_agg(name).alias(name) for name in sketch_cols],
        )
    )
    # An unpartitioned window is safe here: there is one row per calendar day, regardless of log size.
    window = Window.orderBy("log_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "log_day",
        "n_rows",
        *[hll_sketch_estimate(name).alias(f"est_{name}") for name in sketch_cols],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(window)).alias(
                f"est_{name}_to_date"
            )
            for name in sketch_cols
        ],
    )


def find_hot_keys(
    flight_log: DataFrame, order_log: DataFrame, min_share: float
) -> DataFrame:
    """Find all flights with at least ``min_share`` of the orders and aircraft with that share of the flights.

    Keys below half that share are never reported, and the count error is less than a quarter of it.
    """
    top_k = int(2 / min_share)
    max_items_tracked = 8 * top_k
    flight_keys = order_log.selectExpr("'flight' AS key_kind", "rec_key AS id")
    aircraft_keys = flight_log.selectExpr("'aircraft' AS key_kind", "kkn AS id")
    return (
        flight_keys.unionByName(aircraft_keys)
        .filter("id IS NOT NULL")
        .groupBy("key_kind", spark_partition_id() % MERGE_GROUPS)
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(id, {max_items_tracked}) AS sketch"),
        )
        .groupBy("key_kind")
        .agg(
            F.sum("n").alias("n"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "key_kind",
            "n",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (hot_id, est_rows)",
        )
        .filter(col("est_rows") >= 0.75 * min_share * col("n"))
        .drop("n")
    )


def _quantiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Aggregate the ``micros`` column into ``n``, ``max_micros`` and ``p<percent>_micros`` per group."""
    stats_df = df.groupBy(*keys).agg(
        count("*").alias("n"),
        F.min("micros").alias("min_micros"),
        F.max("micros").alias("max_micros"),
        percentile_approx(
            "micros", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    # Clamp the estimates: the sketch stores doubles, so a duration of centuries can round outside the true range.
    estimates = [
        f"greatest(min_micros, least(max_micros, estimates[{index}])) AS p{percent}_micros"
        for index, percent in enumerate(percentiles)
    ]
    return stats_df.selectExpr(*keys, "n", "max_micros", *estimates)


def lateness_quantiles(raw_df: DataFrame) -> DataFrame:
    """Estimate lateness quantiles per topic and day, relative to each partition's running maximum timestamp."""
    aggregates = {"clock": max_before(col("rec_ts"))}
    late_df = scan_in_order(
        raw_df.select(*OFFSET_COLUMNS, "rec_ts"),
        PARTITION_COLUMNS,
        ["log_offset"],
        aggregates,
    ).filter("rec_ts < clock")
    lateness_df = late_df.withColumns(
        {"log_day": utc_date("rec_ts"), "micros": micros_between("rec_ts", "clock")}
    )
    return _quantiles(
        lateness_df, ["topic", "log_day"], [50, 90, 99]
    ).withColumnRenamed("n", "n_late")


def delay_quantiles(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Estimate delay quantiles per service type and side, relative to the first published gate time."""
    delays = punctuality.compute_delays(flight_log, order_log).filter(
        isnotnull("fla") & legs.has_valid_side()
    )
    quantiles_df = _quantiles(
        delays.withColumnRenamed("delay_micros", "micros"), ["fla", "lsk"], [50, 90]
    )
    return quantiles_df.withColumnRenamed("n", "n_flights").drop("max_micros")
