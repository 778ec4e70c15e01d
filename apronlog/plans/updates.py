"""Apply update orders to flights to produce the updated log, the final state and audit reports.

Flights and orders are applied in ``seq`` order, with flights first on ties. Each order is
applied to the state produced by all earlier ones.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from apronlog.model import FIELDS, FLIGHT, LOG
from apronlog.operators import history, patches
from apronlog.operators.history import (
    IS_PATCH,
    IS_FULL_RECORD,
    PATCH,
    RECORD,
    RESULT,
    last_full_record_value,
)
from apronlog.operators.timeline import RunningAggregate, last_before, max_overall
from apronlog.plans import flights


def build_events(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Combine flights and valid orders into one event sequence. Supports streaming."""
    return history.as_events(flight_log, order_log, FLIGHT)


def build_live_events(live_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Like ``build_events``, for a flight log that may contain earlier order results. Keeps orders with null keys."""
    full_records = live_log.withColumn(
        "kind", expr(f"IF(origin <=> 'order', {RESULT}, {RECORD})")
    ).drop("origin")
    valid_orders = order_log.filter(patches.is_valid(FLIGHT)).withColumn(
        "kind", lit(PATCH)
    )
    return full_records.unionByName(valid_orders, allowMissingColumns=True)


def to_flight_log(writes: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert write events to updated flight log records, appending ``extra_columns``."""
    return writes.selectExpr(
        f"IF(kind = {RECORD}, 'flight', 'order') AS origin", *LOG.names, *extra_columns
    )


def build_updated_log(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Return the deduplicated flight records plus a new record or tombstone for each order that matched a flight."""
    return to_flight_log(
        history.writes(
            history.with_prior_state(
                build_events(flight_log, order_log), FLIGHT, ["seq"]
            ),
            FLIGHT,
        )
    )


def compute_final_states(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Compute each key's final state, marked ``deleted`` if it has none. Supports streaming and out-of-order input."""
    digests = history.digest(build_events(flight_log, order_log), FLIGHT, ["seq"])
    return history.resolve_digests(digests, FLIGHT, ["seq"]).drop("kind")


def updated_flights(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Return the flights that exist after all events are applied, with the position of their last write."""
    return (
        compute_final_states(flight_log, order_log)
        .filter("NOT deleted")
        .drop("deleted")
    )


def get_flights_as_of(
    flight_log: DataFrame, order_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of all flights, using only records sent before ``as_of``."""
    if as_of.tzinfo is None:
        raise ValueError("the moment needs a time zone")
    is_before_cutoff = col("rec_ts") < lit(as_of)
    return updated_flights(
        flight_log.filter(is_before_cutoff), order_log.filter(is_before_cutoff)
    )


def preview_orders(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Preview the result of applying each valid order independently to the current flight."""
    snapshot = flights.current(flight_log).select("rec_key", *FIELDS)
    return patches.patch_separately(snapshot, order_log, FLIGHT, ["seq"])


def _build_keyed_events(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    return build_events(flight_log, order_log).filter("rec_key IS NOT NULL")


def _scan(
    flight_log: DataFrame, order_log: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    keyed_events = _build_keyed_events(flight_log, order_log)
    return history.build_event_timeline(keyed_events, FLIGHT, ["seq"]).scan(
        keyed_events, aggregates
    )


def _trace_flight_history(
    flight_log: DataFrame, order_log: DataFrame, **extra_aggregates: RunningAggregate
) -> DataFrame:
    return history.with_prior_state(
        _build_keyed_events(flight_log, order_log), FLIGHT, ["seq"], **extra_aggregates
    )


def match_as_of(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """As-of join each valid order to its flight's latest log record at the time the order arrived."""
    return (
        _scan(
            flight_log,
            order_log,
            flight=last_full_record_value(struct("seq", "deleted", *FIELDS)),
        )
        .filter(f"{IS_PATCH} AND NOT flight.deleted")
        .selectExpr(
            "seq AS order_seq",
            "rec_key",
            "flight.seq AS flight_seq",
            *[f"flight.{name} AS {name}" for name in FIELDS],
            *[f"{name} AS order_{name}" for name in FLIGHT.mutable],
        )
    )


def find_sentinel_deletions(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Find flight records with the sentinel ID 0 that an order deleted, and count the later orders dropped."""
    is_sentinel = ~col("deleted") & FLIGHT.holds_sentinel()
    return (
        _scan(
            flight_log,
            order_log,
            flight_seq=last_full_record_value(col("seq")),
            met_sentinel=last_full_record_value(is_sentinel),
        )
        .filter(f"{IS_PATCH} AND met_sentinel")
        .groupBy("flight_seq", "rec_key")
        .agg(expr("min(seq) AS tombstone_seq"), expr("count(*) - 1 AS n_dropped"))
    )


def _field_changed_sql(name: str) -> str:
    return f"({name} IS NOT NULL AND {name} IS DISTINCT FROM old_{name})"


def classify_order_outcomes(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Classify the outcome of each distinct order."""
    is_valid = patches.is_valid(FLIGHT)
    dropped_orders = order_log.filter(~is_valid | isnull("rec_key")).select(
        "seq",
        "rec_key",
        when(is_valid, "no_key").otherwise("rejected").alias("outcome"),
    )
    outcome_sql = f"""
        CASE WHEN NOT ever_published THEN 'unknown_flight'
             WHEN already_published IS NULL THEN 'too_early'
             WHEN NOT existed THEN 'flight_gone'
             WHEN clears THEN 'deleted_flight'
             WHEN {" OR ".join(map(_field_changed_sql, FLIGHT.mutable))} THEN 'changed'
             ELSE 'unchanged' END AS outcome"""
    flight_history = _trace_flight_history(
        flight_log,
        order_log,
        ever_published=max_overall(expr(IS_FULL_RECORD)),
        already_published=last_full_record_value(lit(True)),
    )
    return (
        flight_history.filter(IS_PATCH)
        .selectExpr("seq", "rec_key", outcome_sql)
        .unionByName(dropped_orders.distinct())
    )


def get_field_changes(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Return one row per field changed by an order, with the old and new values as strings."""

    def to_string_sql(column: str, name: str) -> str:
        return (
            f"CAST(unix_micros({column}) AS STRING)"
            if name == "stt"
            else f"CAST({column} AS STRING)"
        )

    field_exprs = [
        f"{_field_changed_sql(n)}, '{n}', {to_string_sql(f'old_{n}', n)}, {to_string_sql(n, n)}"
        for n in FLIGHT.mutable
    ]
    unpivot_sql = f"stack({len(field_exprs)}, {', '.join(field_exprs)}) AS (changed, field_name, old_value, new_value)"
    applied_orders = _trace_flight_history(flight_log, order_log).filter(
        f"{IS_PATCH} AND existed AND NOT clears"
    )
    return (
        applied_orders.selectExpr("seq", "rec_key", unpivot_sql)
        .filter("changed")
        .drop("changed")
    )


def find_overwritten_patches(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Find fields that an order changed and the producer then reverted by republishing the old value."""
    last_patch_seqs = {
        f"set_{name}": last_before(
            expr(f"IF({IS_PATCH} AND {name} IS NOT NULL, seq, NULL)")
        )
        for name in FLIGHT.mutable
    }
    flight_history = _trace_flight_history(
        flight_log,
        order_log,
        published=last_full_record_value(struct(*FLIGHT.mutable)),
        **last_patch_seqs,
    )
    field_exprs = [
        f"{n} <=> published.{n} AND {n} IS DISTINCT FROM old_{n}, '{n}', set_{n}"
        for n in FLIGHT.mutable
    ]
    unpivot_sql = f"stack({len(field_exprs)}, {', '.join(field_exprs)}) AS (reverted, field_name, order_seq)"
    republished = flight_history.filter(f"{IS_FULL_RECORD} AND NOT deleted AND existed")
    return (
        republished.selectExpr("seq AS flight_seq", "rec_key", unpivot_sql)
        .filter("reverted")
        .drop("reverted")
    )


def count_status_transitions(flight_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Count flight status transitions, split by whether an order or a full record caused them."""
    return (
        _trace_flight_history(flight_log, order_log)
        .filter("existed AND NOT deleted AND NOT clears AND saa != old_saa")
        .groupBy(col("old_saa").alias("saa_from"), col("saa").alias("saa_to"))
        .agg(
            expr(f"count_if({IS_PATCH}) AS n_by_order"),
            expr(f"count_if({IS_FULL_RECORD}) AS n_by_flight"),
            expr("count(DISTINCT rec_key) AS n_keys"),
        )
    )
