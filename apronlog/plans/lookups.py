"""Client lookups of an aircraft's arrival and departure times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from apronlog.functions.times import format_labelled_timestamp
from apronlog.model import ARRIVAL, DEPARTURE, PAIR_RECORD
from apronlog.operators.skew import salted_join
from apronlog.operators.tables import conform_to_schema
from apronlog.operators.timeline import Timeline, last_before
from apronlog.plans import legs


def get_aircraft_times(pairs: DataFrame, aircraft_id: int) -> DataFrame:
    """Return an aircraft's arrival and departure as timestamps and labelled text; empty if it has no pair."""
    return _select_labelled_times(pairs.filter(col("kkn_l") == aircraft_id))


def get_flight_times(pairs: DataFrame, flight_id: int) -> DataFrame:
    """Return the same columns as ``get_aircraft_times`` for every pair that contains the flight."""
    return _select_labelled_times(
        pairs.filter((col("knr_l") == flight_id) | (col("knr_s") == flight_id))
    )


def _select_labelled_times(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        col("kkn_l").alias("kkn"),
        "stt_l",
        "stt_s",
        format_labelled_timestamp("STT_L", "stt_l").alias("line_l"),
        format_labelled_timestamp("STT_S", "stt_s").alias("line_s"),
    )


def to_pair_records(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert pairs to the full record schema, populating only ``columns``. Times are epoch microseconds."""
    return conform_to_schema(pairs.select(*columns), PAIR_RECORD)


def lookup_by_aircraft(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return a response for every request that specifies an aircraft."""
    aircraft_requests = requests.filter("kkn IS NOT NULL").select("request_id", "kkn")
    pair_times = pairs.selectExpr("kkn_l AS kkn", "true AS found", "stt_l", "stt_s")
    responses = salted_join(
        aircraft_requests, pair_times, ["kkn"], ["request_id"], "left"
    )
    return responses.selectExpr(
        "request_id", "kkn", "found IS NOT NULL AS found", "stt_l", "stt_s"
    )


def by_flight(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each request that specifies a flight to every pair that contains that flight."""
    flight_requests = requests.filter("knr IS NOT NULL").select("request_id", "knr")
    # Indexing a pair under each of its flights makes this an equi-join.
    unpivot_sql = f"""stack(2, knr_l, IF(knr_l = knr_s, 'both', '{ARRIVAL}'),
                           nullif(knr_s, knr_l), '{DEPARTURE}') AS (knr, matched)"""
    pairs_by_flight = pairs.selectExpr(
        "kkn_l AS kkn", unpivot_sql, "stt_l", "stt_s"
    ).filter("knr IS NOT NULL")
    responses = salted_join(flight_requests, pairs_by_flight, ["knr"], ["request_id"])
    return responses.select("request_id", "knr", "kkn", "matched", "stt_l", "stt_s")


def union_writes_and_requests(flight_log: DataFrame, requests: DataFrame) -> DataFrame:
    """Union leg writes and aircraft requests into one event log. Supports streaming."""
    request_events = requests.filter("kkn IS NOT NULL").selectExpr(
        "kkn", "seq", "true AS is_request", "request_id"
    )
    return _to_write_events(legs.writes(flight_log)).unionByName(
        request_events, allowMissingColumns=True
    )


def _to_write_events(writes_df: DataFrame) -> DataFrame:
    return writes_df.selectExpr(
        "kkn", "seq", "false AS is_request", "0L AS request_id", "lsk", "stt"
    )


def get_latest_slot_times(events: DataFrame) -> DataFrame:
    """Build versioned slots, with gate times only, from the write events of ``union_writes_and_requests``."""
    return legs.build_versioned_slots(
        events.withColumn("deleted", lit(False)), fields=["stt"]
    )


def lookup_as_of_request(
    events: DataFrame, prior_slots: DataFrame | None = None
) -> DataFrame:
    """Look up the pair for each request from ``union_writes_and_requests``, as of the request's ``seq``.

    ``prior_slots`` is the ``get_latest_slot_times`` state before ``events``. Each leg is replayed as one write.
    """
    timeline = Timeline(events, ["kkn"], ["seq", "is_request", "request_id"])
    if prior_slots is not None:
        unpivot_sql = f"""stack(2, '{ARRIVAL}', coalesce(stt_l.at, has_l.at), stt_l.value,
                                 '{DEPARTURE}', coalesce(stt_s.at, has_s.at), stt_s.value) AS (lsk, seq, stt)"""
        events = events.unionByName(
            _to_write_events(
                prior_slots.selectExpr("kkn", unpivot_sql).filter("seq IS NOT NULL")
            )
        )
    aggregates = {
        name: last_before(value)
        for name, value in legs.build_side_columns(["stt"]).items()
    }
    return (
        timeline.scan(events, aggregates)
        .filter("is_request")
        .withColumn("found", expr(f"coalesce({legs.IS_PAIRED}, false)"))
        .selectExpr(
            "request_id",
            "seq",
            "kkn",
            "found",
            "IF(found, stt_l, NULL) AS stt_l",
            "IF(found, stt_s, NULL) AS stt_s",
        )
    )
