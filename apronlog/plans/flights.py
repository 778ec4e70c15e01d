"""The flight log by itself: current flights, their versions, new deliveries and defects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, equal_null, expr, isnull, struct, when

from apronlog.functions.times import from_epoch_micros, utc_date
from apronlog.model import FIELDS, FLIGHT, REQUIRED_FIELDS, RESERVED_KEY
from apronlog.operators import tables
from apronlog.operators.timeline import Timeline, last_before, next_value, sum_before


def with_write_order(log: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the log with its sort columns, and the names of those columns. Supports streaming.

    For equal ``seq``, a flight record sorts first, then the result of an order, then those of late orders.
    """
    if "origin" not in log.columns:
        return log, ["seq"]
    lateness = "late" if "late" in log.columns else "0"
    return log.withColumn(
        "by_order", expr(f"IF(origin = 'order', struct({lateness}), NULL)")
    ), ["seq", "by_order"]


def compacted(log: DataFrame) -> DataFrame:
    """Return each flight's latest record, including tombstones, at its original position. Supports streaming."""
    sortable_df, order = with_write_order(log)
    return tables.compact(sortable_df, "rec_key", order).select(log.columns)


def drop_tombstones(compacted_log: DataFrame) -> DataFrame:
    """Convert a compacted log to a table by dropping its tombstones."""
    return compacted_log.filter("NOT deleted").select(
        "rec_key", "seq", "rec_ts", *FIELDS
    )


def current(log: DataFrame) -> DataFrame:
    """Return the latest full record of each non-deleted flight."""
    return drop_tombstones(compacted(log))


def sample(flights: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each flight with probability ``fraction``, excluding the reserved key.

    Rows with the same key are kept or dropped together, so a log can be sampled before compaction.
    """
    return tables.sample_by_key(
        flights.filter(col("rec_key") != RESERVED_KEY), "rec_key", fraction, seed
    )


def key_by_aircraft(log: DataFrame) -> DataFrame:
    """Rekey the log by aircraft, dropping tombstones because they have no aircraft. Supports streaming."""
    return log.filter("NOT deleted").selectExpr(
        "seq", "rec_ts", "kkn AS aircraft_key", *FIELDS
    )


def missing_fields() -> Column:
    """Return a flight's missing required fields as a comma-separated string, or null if there are none."""
    missing_names_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in REQUIRED_FIELDS
    )
    return when(is_incomplete(), expr(f"concat_ws(',', {missing_names_sql})"))


def is_incomplete() -> Column:
    """Check whether a flight is missing a required field."""
    return expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS))


def parse_feed_lines(feed: DataFrame) -> DataFrame:
    """Parse each feed line's gate time as a timestamp, or null if it is out of range."""
    return feed.withColumn("stt", from_epoch_micros(col("stt_micros")))


def feed_to_flight_records(feed: DataFrame) -> DataFrame:
    """Convert complete feed lines to deduplicated flight records, keyed by flight id."""
    complete_df = parse_feed_lines(feed).filter(~is_incomplete())
    return complete_df.selectExpr(
        "feed_id", "knr AS rec_key", "false AS deleted", *FIELDS
    ).distinct()


def get_invalid_feed_lines(feed: DataFrame) -> DataFrame:
    """Return the distinct incomplete feed lines, with their missing fields listed in ``missing``."""
    return (
        parse_feed_lines(feed)
        .filter(is_incomplete())
        .withColumn("missing", missing_fields())
        .drop("stt")
        .distinct()
    )


def build_version_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per flight version, valid over ``[from_seq, to_seq)``.

    A record with the same values as its predecessor does not start a new version.
    """
    keyed_df = log.filter("rec_key IS NOT NULL")
    timeline = Timeline(keyed_df, ["rec_key"], ["seq"])
    payload = struct("deleted", *FIELDS)
    with_previous_df = timeline.scan(keyed_df, {"previous": last_before(payload)})
    changes_df = with_previous_df.filter(
        col("deleted") | ~equal_null(payload, "previous")
    ).drop("previous")
    aggregates = {
        "n_earlier": sum_before(expr("int(NOT deleted)")),
        "to_seq": next_value(col("seq")),
    }
    return (
        timeline.scan(changes_df, aggregates, distinct=True)
        .filter("NOT deleted")
        .selectExpr(
            "rec_key",
            "n_earlier + 1 AS version_no",
            "seq AS from_seq",
            "to_seq",
            "rec_ts AS from_ts",
            *FIELDS,
        )
    )


def count_daily_defects(log: DataFrame) -> DataFrame:
    """Count distinct flight records per send date, in total and by defect type."""
    is_live = ~col("deleted")
    defects = {
        "n_tombstones": col("deleted"),
        "n_no_key": isnull("rec_key"),
        "n_incomplete": is_live & is_incomplete(),
        "n_no_aircraft": is_live & isnull("kkn"),
        "n_bad_side": is_live & FLIGHT.has_bad_value(),
        "n_sentinel": is_live & FLIGHT.holds_sentinel(),
        "n_key_mismatch": is_live & expr("rec_key != knr"),
    }
    # Reduce each record to a few flags to keep the deduplication shuffle small.
    flagged_df = log.withColumns({"log_day": utc_date("rec_ts"), **defects})
    deduplicated_df = flagged_df.groupBy("seq", "log_day", *defects).agg(
        count("*").alias("n_copies")
    )
    return deduplicated_df.groupBy("log_day").agg(
        count("*").alias("n_records"),
        expr("sum(n_copies - 1) AS n_repeats"),
        *[expr(f"count_if({name}) AS {name}") for name in defects],
    )
