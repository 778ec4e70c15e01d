"""Queries that build the read model, serve lookups from it and audit it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from apronlog.jobs import commands, read_model
from apronlog.model import ARRIVAL, DEPARTURE
from apronlog.plans import leg_audits, legs, lookups
from apronlog.queries.dataset import location, table, get_typed_log_locations
from apronlog.queries.flights import COMPACTED_LOG_SQL, ISO_TEXT_SQL
from apronlog.queries.updates import UPDATED_LOG_SQL
from apronlog.sources.folders import new_scratch_path
from apronlog.sources.keyed_table import KeyedTable

IS_WRITE_SQL = "(NOT deleted AND kkn IS NOT NULL AND lsk IN ('L', 'S'))"

_LEGS_SQL_TEMPLATE = f"""
SELECT kkn AS kkn_key, arg_max(fla, seq) AS fla_agg, arg_max(knr, seq) AS knr_agg, lsk AS lsk_agg,
       arg_max(saa, seq) AS saa_agg, arg_max(stt, seq) AS stt_agg
FROM ({{0}}) WHERE {IS_WRITE_SQL} GROUP BY kkn, lsk
"""

_PAIRS_SQL_TEMPLATE = f"""
WITH legs AS ({_LEGS_SQL_TEMPLATE})
SELECT * FROM legs l(kkn_l, fla_l, knr_l, lsk_l, saa_l, stt_l)
JOIN legs s(kkn_s, fla_s, knr_s, lsk_s, saa_s, stt_s) ON kkn_l = kkn_s AND lsk_l = 'L' AND lsk_s = 'S'
"""

LEGS_SQL = _LEGS_SQL_TEMPLATE.format("FROM flight_log")
LATEST_ARRIVALS_SQL = f"SELECT * FROM ({LEGS_SQL}) WHERE lsk_agg = 'L'"
LATEST_DEPARTURES_SQL = f"SELECT * FROM ({LEGS_SQL}) WHERE lsk_agg = 'S'"


def latest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently written arrival for each aircraft."""
    return legs.latest_legs(
        legs.filter_by_side(table(spark, data_dir, "flight_log"), ARRIVAL)
    )


def latest_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently written departure for each aircraft."""
    return legs.latest_legs(
        legs.filter_by_side(table(spark, data_dir, "flight_log"), DEPARTURE)
    )


PAIRS_SQL = _PAIRS_SQL_TEMPLATE.format("FROM flight_log")


def build_leg_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the pair table, joining each aircraft's most recently written arrival and departure."""
    return read_model.build_read_model(
        spark, location(data_dir, "flight_log"), new_scratch_path(spark, "read-model")
    )


def incremental_leg_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pair table in three incremental loads: early records, recent records, then a backfill of the gap."""
    is_early = expr("rec_ts < TIMESTAMP '2025-03-20 00:00:00Z'")
    is_recent = expr("rec_ts >= TIMESTAMP '2025-04-10 00:00:00Z'")
    output_dir = new_scratch_path(spark, "read-model")
    for load_filter in (is_early, is_recent, ~is_early & ~is_recent):
        read_model.load_into_read_model(
            spark, location(data_dir, "flight_log"), output_dir, where=load_filter
        )
    return KeyedTable(spark, f"{output_dir}/pairs").read()


UPDATED_PAIRS_SQL = _PAIRS_SQL_TEMPLATE.format(
    f"SELECT * REPLACE (row_number() OVER (ORDER BY seq, origin) AS seq) FROM ({UPDATED_LOG_SQL})"
)


def command_to_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all orders, apply them to their flights and return the resulting pair table."""
    return commands.run_all_stages(
        spark, *get_typed_log_locations(data_dir), new_scratch_path(spark, "system")
    )


FLIGHTS_BY_SIDE_SQL = """
SELECT CASE lsk WHEN 'L' THEN 'arrival' ELSE 'departure' END AS side, * EXCLUDE (deleted)
FROM flight_log WHERE NOT deleted AND lsk IN ('L', 'S')
"""


def split_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flight log into an arrival log and a departure log and return the records of both."""
    work_dir = new_scratch_path(spark, "sides")
    routed = read_model.split_by_side(
        spark,
        location(data_dir, "flight_log"),
        f"{work_dir}/arrivals",
        f"{work_dir}/departures",
    )
    return routed.drop("deleted")


LEG_CHANGES_SQL = f"""
SELECT seq, kkn AS kkn_key, last(fla IGNORE NULLS) OVER so_far AS fla_agg,
       last(knr IGNORE NULLS) OVER so_far AS knr_agg, lsk AS lsk_agg,
       last(saa IGNORE NULLS) OVER so_far AS saa_agg, last(stt IGNORE NULLS) OVER so_far AS stt_agg
FROM (SELECT DISTINCT * FROM flight_log WHERE {IS_WRITE_SQL})
WINDOW so_far AS (PARTITION BY kkn, lsk ORDER BY seq)
"""


def leg_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full changelog of latest arrivals and departures."""
    return legs.build_leg_changelog(table(spark, data_dir, "flight_log"))


PAIR_CHANGES_SQL = f"""
WITH changes AS ({LEG_CHANGES_SQL})
SELECT w.seq, l.* EXCLUDE (seq), s.* EXCLUDE (seq) FROM changes w
ASOF JOIN (FROM changes WHERE lsk_agg = 'L') l(seq, kkn_l, fla_l, knr_l, lsk_l, saa_l, stt_l)
     ON kkn_l = w.kkn_key AND l.seq <= w.seq
ASOF JOIN (FROM changes WHERE lsk_agg = 'S') s(seq, kkn_s, fla_s, knr_s, lsk_s, saa_s, stt_s)
     ON kkn_s = w.kkn_key AND s.seq <= w.seq
"""


def pair_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full changelog of the pair table."""
    return legs.build_pair_changelog(table(spark, data_dir, "flight_log"))


LIVE_PAIRS_SQL = _PAIRS_SQL_TEMPLATE.format(
    f"""SELECT * FROM ({COMPACTED_LOG_SQL}) WHERE NOT deleted
        QUALIFY row_number() OVER (PARTITION BY kkn, lsk ORDER BY seq DESC) = 1"""
)


def live_leg_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build leg pairs from current, non-deleted flights only."""
    return legs.live_pairs(table(spark, data_dir, "flight_log"))


AIRCRAFT_ONE_TIMES_SQL = f"""
SELECT kkn_l AS kkn, stt_l, stt_s,
       'STT_L: ' || {ISO_TEXT_SQL.format("stt_l")} AS line_l, 'STT_S: ' || {ISO_TEXT_SQL.format("stt_s")} AS line_s,
       EXISTS (FROM wire_schemas WHERE schema_id = 100056) AS schema_known
FROM ({PAIRS_SQL}) WHERE kkn_l = 1
"""


def lookup_aircraft_times(
    spark: SparkSession, data_dir: str, aircraft: int = 1
) -> DataFrame:
    """Materialize the full pair table and look up one aircraft's arrival and departure times."""
    pairs_path = new_scratch_path(spark, "pairs")
    read_model.write_pairs(legs.pairs(table(spark, data_dir, "flight_log")), pairs_path)
    return read_model.look_up_aircraft(
        spark, pairs_path, location(data_dir, "wire_schemas"), aircraft
    )


LOOKUP_BY_AIRCRAFT_SQL = f"""
SELECT request_id, kkn, kkn_l IS NOT NULL AS found, stt_l, stt_s
FROM lookup_requests LEFT JOIN ({PAIRS_SQL}) ON kkn_l = kkn WHERE kkn IS NOT NULL
"""


def lookup_aircraft_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all aircraft lookup requests against the final pair table."""
    pairs = legs.pairs(table(spark, data_dir, "flight_log"))
    return lookups.lookup_by_aircraft(table(spark, data_dir, "lookup_requests"), pairs)


LOOKUP_AS_OF_REQUEST_SQL = f"""
SELECT request_id, kkn, kkn_l IS NOT NULL AS found, stt_l, stt_s
FROM (FROM lookup_requests WHERE kkn IS NOT NULL) r ASOF LEFT JOIN ({PAIR_CHANGES_SQL}) p
     ON p.kkn_l = r.kkn AND p.seq <= r.seq
"""


def lookup_aircraft_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each aircraft lookup as of when it was received, to audit or backfill the lookup service."""
    events = lookups.union_writes_and_requests(
        table(spark, data_dir, "flight_log"), table(spark, data_dir, "lookup_requests")
    )
    return lookups.lookup_as_of_request(events).drop("seq")


LOOKUP_BY_FLIGHT_SQL = f"""
SELECT request_id, knr, kkn_l AS kkn,
       CASE WHEN knr_l = knr_s THEN 'both' WHEN knr = knr_l THEN 'L' ELSE 'S' END AS matched, stt_l, stt_s
FROM lookup_requests JOIN (SELECT *, unnest(list_distinct([knr_l, knr_s])) AS knr FROM ({PAIRS_SQL})) USING (knr)
"""


def lookup_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all lookup requests by flight id, returning the pairs that contain each flight."""
    pairs = legs.pairs(table(spark, data_dir, "flight_log"))
    return lookups.by_flight(table(spark, data_dir, "lookup_requests"), pairs)


PAIR_TIME_RECORDS_SQL = f"""
SELECT kkn_l, NULL::VARCHAR AS fla_l, NULL::BIGINT AS knr_l, NULL::VARCHAR AS lsk_l, NULL::VARCHAR AS saa_l,
       epoch_us(stt_l) AS stt_l, NULL::BIGINT AS kkn_s, NULL::VARCHAR AS fla_s, NULL::BIGINT AS knr_s,
       NULL::VARCHAR AS lsk_s, NULL::VARCHAR AS saa_s, epoch_us(stt_s) AS stt_s
FROM ({PAIRS_SQL})
"""


def conform_to_pair_schema(
    spark: SparkSession,
    data_dir: str,
    selection: Sequence[str] = ("kkn_l", "stt_l", "stt_s"),
) -> DataFrame:
    """Map the selected columns by name onto the full pair schema, leaving the other fields null."""
    return lookups.to_pair_records(
        legs.pairs(table(spark, data_dir, "flight_log")), selection
    )


PAIR_HEALTH_SQL = f"""
SELECT kkn_key AS kkn,
       CASE WHEN s.lsk_agg IS NULL THEN 'arrival_only' WHEN l.lsk_agg IS NULL THEN 'departure_only'
            WHEN l.knr_agg = s.knr_agg THEN 'same_flight' WHEN s.stt_agg < l.stt_agg THEN 'departure_first'
            WHEN s.stt_agg >= l.stt_agg THEN 'ok' ELSE 'no_time' END AS verdict,
       epoch_us(s.stt_agg) - epoch_us(l.stt_agg) AS ground_micros
FROM ({LATEST_ARRIVALS_SQL}) l FULL JOIN ({LATEST_DEPARTURES_SQL}) s USING (kkn_key)
"""


def pair_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each aircraft's latest legs form a plausible turnaround."""
    return leg_audits.pair_health(table(spark, data_dir, "flight_log"))


STALE_LEGS_SQL = f"""
WITH holders AS (
    SELECT * FROM flight_log WHERE {IS_WRITE_SQL}
    QUALIFY row_number() OVER (PARTITION BY kkn, lsk ORDER BY seq DESC) = 1
)
SELECT h.kkn, h.lsk, rec_key, h.seq AS leg_seq, n.seq AS newest_seq,
       CASE WHEN n.deleted THEN 'deleted' WHEN n.kkn IS DISTINCT FROM h.kkn THEN 'other_aircraft'
            WHEN n.lsk IS DISTINCT FROM h.lsk THEN 'other_side' END AS reason
FROM holders h JOIN ({COMPACTED_LOG_SQL}) n USING (rec_key) WHERE reason IS NOT NULL
"""


def stale_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs whose flight has since been deleted or reassigned to another aircraft or side."""
    return leg_audits.find_stale_legs(table(spark, data_dir, "flight_log"))


REBUILD_DIFFERENCES_SQL = f"""
SELECT kkn_l AS kkn, CASE WHEN r.kkn_s IS NULL THEN 'lost' ELSE 'changed' END AS verdict,
       p.stt_l, p.stt_s, r.stt_l AS rebuilt_stt_l, r.stt_s AS rebuilt_stt_s
FROM ({PAIRS_SQL}) p LEFT JOIN ({_PAIRS_SQL_TEMPLATE.format(COMPACTED_LOG_SQL)}) r USING (kkn_l)
WHERE r.kkn_s IS NULL OR (p.stt_l, p.stt_s) IS DISTINCT FROM (r.stt_l, r.stt_s)
"""


def reconcile_rebuilt_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup results that would change if the pair table were rebuilt from the compacted log."""
    return leg_audits.find_rebuild_differences(table(spark, data_dir, "flight_log"))
