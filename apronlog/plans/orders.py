"""Validation, derivation and merging of update orders."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from apronlog.functions.times import (
    DAY,
    HOUR,
    micros_between,
    micros_since_start_of,
    truncate_timestamp,
)
from apronlog.model import FIELDS, FLIGHT, ORDER, RESERVED_KEY
from apronlog.operators import patches, tables
from apronlog.operators.timeline import last_before, scan_in_order
from apronlog.plans import flights

# Bulk orders never set the flight id or the aircraft.
ASSIGNABLE_FIELDS = ("fla", "lsk", "saa", "stt")

_MICROSECOND = timedelta(microseconds=1)


def valid(orders: DataFrame) -> DataFrame:
    """Return orders that have a value and set neither the flight id nor an unknown side. Supports streaming."""
    return orders.filter(patches.is_valid(FLIGHT))


def rejected(orders: DataFrame) -> DataFrame:
    """Return invalid orders, with one flag per validation rule. Supports streaming."""
    return orders.filter(~patches.is_valid(FLIGHT)).select(
        "seq",
        "rec_ts",
        "rec_key",
        *FIELDS,
        col("deleted").alias("no_value"),
        FLIGHT.has_bad_value().alias("bad_side"),
        FLIGHT.sets_immutable().alias("sets_flight_id"),
    )


def compute_hourly_rates(orders: DataFrame) -> DataFrame:
    """Compute the order count and rejection rate per send hour. Supports streaming."""
    return (
        orders.groupBy(truncate_timestamp("rec_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_orders"),
            count_if(~patches.is_valid(FLIGHT)).alias("n_rejected"),
        )
        .withColumn("rejected_share", expr("n_rejected / n_orders"))
    )


def merge_orders_per_flight(orders: DataFrame) -> DataFrame:
    """Merge each flight's valid orders into one order equivalent to applying them in sequence."""
    deduplicated_df = valid(orders).select("rec_key", "seq", *FLIGHT.mutable).distinct()
    column_renames = {"n_patches": "n_orders", "last_at": "last_seq"}
    return patches.squash_patches(deduplicated_df, FLIGHT, ["seq"]).withColumnsRenamed(
        column_renames
    )


def derive_orders(
    current_flights: DataFrame,
    assignments: Mapping[str, Column],
    *passthrough_cols: str,
) -> DataFrame:
    """Build one order per flight from ``assignments``, which are expressions over the flight's columns.

    The flight's ``passthrough_cols`` are appended after the order's columns.
    """
    invalid_fields = set(assignments) - set(ASSIGNABLE_FIELDS)
    if invalid_fields:
        raise ValueError(
            f"bulk orders can set only {ASSIGNABLE_FIELDS}, not {sorted(invalid_fields)}"
        )
    target_flights = current_flights.filter(col("rec_key") != RESERVED_KEY)
    copied_cols = {name: col(name) for name in ("rec_key", *passthrough_cols)}
    schema = StructType(
        [*ORDER, *(target_flights.schema[name] for name in passthrough_cols)]
    )
    return tables.project(
        target_flights, schema, {**copied_cols, "deleted": lit(False), **assignments}
    )


def retime_for_closure(
    current_flights: DataFrame, closure_start: timedelta, closure_end: timedelta
) -> DataFrame:
    """Build orders that delay flights scheduled during a daily closure until it ends.

    ``closure_start`` and ``closure_end`` are times of day in UTC; the closure may span midnight.
    """
    duration_micros = (closure_end - closure_start) // _MICROSECOND % DAY
    elapsed_micros = pmod(
        micros_since_start_of("stt", DAY) - closure_start // _MICROSECOND, lit(DAY)
    )
    assignments = {
        "stt": timestamp_micros(unix_micros("stt") - elapsed_micros + duration_micros),
        "saa": expr("IF(saa <=> 'del', NULL, 'del')"),
    }
    return derive_orders(
        current_flights.filter(elapsed_micros < duration_micros), assignments
    )


def derive_orders_from_feed(feed: DataFrame, current_flights: DataFrame) -> DataFrame:
    """Build the minimal order that updates each existing flight to its latest feed line."""
    keyed_df = flights.parse_feed_lines(feed).filter(col("knr") != RESERVED_KEY)
    latest_lines = tables.latest_rows(
        keyed_df.selectExpr("knr AS rec_key", "feed_id", *FLIGHT.mutable),
        ["rec_key"],
        ["feed_id"],
    )
    diff_exprs = [
        f"IF(line.{name} <=> flight.{name}, NULL, line.{name}) AS {name}"
        for name in FLIGHT.mutable
    ]
    return (
        latest_lines.alias("line")
        .join(current_flights.alias("flight"), "rec_key")
        .selectExpr("rec_key", "feed_id", *diff_exprs)
        .dropna("all", subset=list(FLIGHT.mutable))
    )


def find_racing_orders(orders: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find consecutive orders for a flight, sent within ``max_gap``, where only the first sets some field.

    A service that sees its own writes only by reading them back would lose the updates to those fields.
    """
    field_bits = {name: 1 << index for index, name in enumerate(FLIGHT.mutable)}
    bitmask_sql = " + ".join(
        f"IF({name} IS NULL, 0, {bit})" for name, bit in field_bits.items()
    )
    keyed_df = (
        valid(orders)
        .filter("rec_key IS NOT NULL")
        .selectExpr("rec_key", "seq", "rec_ts", f"{bitmask_sql} AS sets")
    )
    aggregates = {
        f"first_{name}": last_before(col(name)) for name in ("seq", "rec_ts", "sets")
    }
    at_risk_names_sql = ", ".join(
        f"IF(at_risk & {bit} = 0, NULL, '{name}')" for name, bit in field_bits.items()
    )
    return (
        scan_in_order(keyed_df, ["rec_key"], ["seq"], aggregates)
        .withColumns(
            {
                "gap_micros": micros_between("first_rec_ts", "rec_ts"),
                "at_risk": expr("first_sets & ~sets"),
            }
        )
        .filter(f"at_risk != 0 AND abs(gap_micros) <= {max_gap // _MICROSECOND}")
        .selectExpr(
            "first_seq",
            "seq AS second_seq",
            "rec_key",
            "gap_micros",
            f"concat_ws(',', {at_risk_names_sql}) AS fields_at_risk",
        )
    )
