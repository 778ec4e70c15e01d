"""Queries that apply orders to flights and audit their effects."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from apronlog.jobs import commands
from apronlog.plans import updates
from apronlog.queries.dataset import get_typed_log_locations, read_typed_logs
from apronlog.queries.flights import CURRENT_FLIGHTS_SQL
from apronlog.queries.orders import IS_VALID_SQL, VALID_ORDERS_SQL
from apronlog.sources.folders import new_scratch_path
from apronlog.sources.keyed_table import KeyedTable
from apronlog.streaming.replay import compute_split_points

# Each flight record starts a new version of its key (the `era` column), which subsequent orders patch.
_UPDATED_LOG_SQL_TEMPLATE = f"""
WITH arrived AS (
    SELECT DISTINCT 'flight' AS origin, * FROM flight_log WHERE {{0}}
    UNION ALL
    SELECT DISTINCT 'order', * FROM order_log WHERE {{0}} AND {IS_VALID_SQL} AND rec_key IS NOT NULL
), eras AS (
    SELECT *, count(*) FILTER (origin = 'flight') OVER (PARTITION BY rec_key ORDER BY seq, origin) AS era FROM arrived
), states AS (
    SELECT origin, seq, rec_ts, rec_key, first(deleted) OVER so_far AS deleted,
           last(fla IGNORE NULLS) OVER so_far AS fla, last(kkn IGNORE NULLS) OVER so_far AS kkn,
           last(knr IGNORE NULLS) OVER so_far AS knr, last(lsk IGNORE NULLS) OVER so_far AS lsk,
           last(saa IGNORE NULLS) OVER so_far AS saa, last(stt IGNORE NULLS) OVER so_far AS stt,
           row_number() OVER so_far - 1 AS nth_order
    FROM eras WHERE era > 0
    WINDOW so_far AS (PARTITION BY rec_key, era ORDER BY seq, origin)
)
SELECT * EXCLUDE (nth_order) FROM states WHERE nth_order = 0 OR (NOT deleted AND knr IS DISTINCT FROM 0)
UNION ALL
SELECT origin, seq, rec_ts, rec_key, true, NULL, NULL, NULL, NULL, NULL, NULL
FROM states WHERE nth_order = 1 AND NOT deleted AND knr = 0
"""

UPDATED_LOG_SQL = _UPDATED_LOG_SQL_TEMPLATE.format("true")


def update_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all valid orders and return the flight log with their results added."""
    return commands.update_flights(
        spark,
        *get_typed_log_locations(data_dir),
        new_scratch_path(spark, "updated-flights"),
    )


_FINAL_FLIGHTS_SQL_TEMPLATE = """
SELECT rec_key, seq, fla, kkn, knr, lsk, saa, stt FROM ({0}) WHERE rec_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY seq DESC, origin DESC) = 1 AND NOT deleted
"""

UPDATED_FLIGHTS_SQL = _FINAL_FLIGHTS_SQL_TEMPLATE.format(UPDATED_LOG_SQL)


def updated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with all its orders applied, without computing intermediate states."""
    return updates.updated_flights(*read_typed_logs(spark, data_dir))


def incremental_update_flights(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Merge the logs into the table of updated flights in incremental batches and return the table."""
    flight_log, order_log = read_typed_logs(spark, data_dir)
    table_path = new_scratch_path(spark, "flights")
    for through_seq in [
        *compute_split_points(flight_log.union(order_log).select("seq"), runs),
        None,
    ]:
        commands.apply_new_records(
            spark, *get_typed_log_locations(data_dir), table_path, through_seq
        )
    return KeyedTable(spark, table_path).read()


FLIGHTS_BEFORE_APRIL_SQL = _FINAL_FLIGHTS_SQL_TEMPLATE.format(
    _UPDATED_LOG_SQL_TEMPLATE.format("rec_ts < TIMESTAMPTZ '2025-04-01 00:00:00+00'")
)


def flights_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 4, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Return a snapshot of all flights with orders applied, using only records sent before ``moment``."""
    return updates.get_flights_as_of(*read_typed_logs(spark, data_dir), moment)


ORDERS_AS_OF_JOIN_SQL = f"""
SELECT o.seq AS order_seq, o.rec_key, f.seq AS flight_seq, f.fla, f.kkn, f.knr, f.lsk, f.saa, f.stt,
       o.fla AS order_fla, o.kkn AS order_kkn, o.lsk AS order_lsk, o.saa AS order_saa, o.stt AS order_stt
FROM (SELECT DISTINCT * FROM ({VALID_ORDERS_SQL})) o
ASOF JOIN flight_log f ON f.rec_key = o.rec_key AND f.seq <= o.seq
WHERE NOT f.deleted
"""


def join_orders_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid order to the flight record that was current when the order arrived."""
    return updates.match_as_of(*read_typed_logs(spark, data_dir))


SENTINEL_DELETIONS_SQL = f"""
SELECT flight_seq, rec_key, min(order_seq) AS tombstone_seq, count(*) - 1 AS n_dropped
FROM ({ORDERS_AS_OF_JOIN_SQL}) WHERE knr = 0 GROUP BY flight_seq, rec_key
"""


def sentinel_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights deleted by an order because their stored id was 0, and count the later orders dropped as a result."""
    return updates.find_sentinel_deletions(*read_typed_logs(spark, data_dir))


ORDER_PREVIEWS_SQL = f"""
WITH merged AS (
    SELECT DISTINCT o.seq, rec_key, coalesce(f.knr = 0, false) AS deleted, coalesce(o.fla, f.fla) AS fla,
           coalesce(o.kkn, f.kkn) AS kkn, f.knr, coalesce(o.lsk, f.lsk) AS lsk,
           coalesce(o.saa, f.saa) AS saa, coalesce(o.stt, f.stt) AS stt
    FROM ({VALID_ORDERS_SQL}) o JOIN ({CURRENT_FLIGHTS_SQL}) f USING (rec_key)
)
SELECT * FROM merged WHERE NOT deleted
UNION ALL BY NAME
SELECT seq, rec_key, deleted FROM merged WHERE deleted
"""


def preview_orders_on_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each valid order independently against the current state of its flight."""
    return updates.preview_orders(*read_typed_logs(spark, data_dir))


_STATE_CHANGES_SQL = f"""
SELECT *, lag(written) OVER (PARTITION BY rec_key ORDER BY seq, origin) AS was
FROM ({UPDATED_LOG_SQL}) written WHERE rec_key IS NOT NULL
"""

ORDER_OUTCOMES_SQL = f"""
WITH sent AS (SELECT DISTINCT seq, rec_key, {IS_VALID_SQL} AS is_valid FROM order_log),
published AS (SELECT rec_key, min(seq) AS first_seq FROM flight_log GROUP BY rec_key),
applied AS (
    SELECT seq, deleted,
           (fla, kkn, lsk, saa, stt) IS DISTINCT FROM (was.fla, was.kkn, was.lsk, was.saa, was.stt) AS differs
    FROM ({_STATE_CHANGES_SQL}) WHERE origin = 'order'
)
SELECT seq, rec_key,
       CASE WHEN NOT is_valid THEN 'rejected' WHEN rec_key IS NULL THEN 'no_key'
            WHEN first_seq IS NULL THEN 'unknown_flight' WHEN seq < first_seq THEN 'too_early'
            WHEN deleted IS NULL THEN 'flight_gone' WHEN deleted THEN 'deleted_flight'
            WHEN differs THEN 'changed' ELSE 'unchanged' END AS outcome
FROM sent LEFT JOIN published USING (rec_key) LEFT JOIN applied USING (seq)
"""


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as rejected, applied, a no-op, or dropped (with the reason)."""
    return updates.classify_order_outcomes(*read_typed_logs(spark, data_dir))


FIELD_CHANGES_SQL = f"""
SELECT * FROM (
    SELECT seq, rec_key, unnest(['fla', 'kkn', 'lsk', 'saa', 'stt']) AS field_name,
           unnest([was.fla, was.kkn::VARCHAR, was.lsk, was.saa, epoch_us(was.stt)::VARCHAR]) AS old_value,
           unnest([fla, kkn::VARCHAR, lsk, saa, epoch_us(stt)::VARCHAR]) AS new_value
    FROM ({_STATE_CHANGES_SQL}) WHERE origin = 'order' AND NOT deleted
) WHERE old_value IS DISTINCT FROM new_value
"""


def order_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each field changed by an order, excluding no-op updates."""
    return updates.get_field_changes(*read_typed_logs(spark, data_dir))


REVERTED_FIELDS_SQL = f"""
WITH republished AS (
    SELECT *, lag(flight) OVER (PARTITION BY rec_key ORDER BY seq) AS sent
    FROM ({_STATE_CHANGES_SQL}) flight WHERE origin = 'flight'
), compared AS (
    SELECT seq, rec_key, unnest(['fla', 'kkn', 'lsk', 'saa', 'stt']) AS field_name,
           unnest([fla, kkn::VARCHAR, lsk, saa, epoch_us(stt)::VARCHAR]) AS new_value,
           unnest([was.fla, was.kkn::VARCHAR, was.lsk, was.saa, epoch_us(was.stt)::VARCHAR]) AS state_value,
           unnest([sent.fla, sent.kkn::VARCHAR, sent.lsk, sent.saa, epoch_us(sent.stt)::VARCHAR]) AS sent_value
    FROM republished WHERE NOT deleted AND NOT was.deleted
), ordered AS (
    SELECT seq, rec_key, unnest(['fla', 'kkn', 'lsk', 'saa', 'stt']) AS field_name,
           unnest([fla, kkn::VARCHAR, lsk, saa, epoch_us(stt)::VARCHAR]) AS ordered_value
    FROM ({VALID_ORDERS_SQL})
)
SELECT c.seq AS flight_seq, c.rec_key, c.field_name, o.seq AS order_seq
FROM compared c ASOF JOIN (SELECT * FROM ordered WHERE ordered_value IS NOT NULL) o
     ON o.rec_key = c.rec_key AND o.field_name = c.field_name AND o.seq < c.seq
WHERE new_value IS NOT DISTINCT FROM sent_value AND new_value IS DISTINCT FROM state_value
"""


def overwritten_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes made by orders that were reverted when a producer republished the full flight record."""
    return updates.find_overwritten_patches(*read_typed_logs(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""
SELECT was.saa AS saa_from, saa AS saa_to, count(*) FILTER (origin = 'order') AS n_by_order,
       count(*) FILTER (origin = 'flight') AS n_by_flight, count(DISTINCT rec_key) AS n_keys
FROM ({_STATE_CHANGES_SQL}) WHERE NOT deleted AND NOT was.deleted AND saa <> was.saa
GROUP BY saa_from, saa_to
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight status transitions, split by whether an order or a full flight record caused them."""
    return updates.count_status_transitions(*read_typed_logs(spark, data_dir))
