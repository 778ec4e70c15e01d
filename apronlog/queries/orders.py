"""Queries that validate, issue and merge update orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from apronlog.jobs import commands
from apronlog.model import ORDER
from apronlog.plans import orders
from apronlog.queries.dataset import location, table
from apronlog.queries.flights import (
    CURRENT_FLIGHTS_SQL,
    FEED_LINES_SQL,
    current_flights,
)
from apronlog.sources.folders import new_scratch_path

IS_VALID_SQL = "(NOT deleted AND knr IS NULL AND (lsk IS NULL OR lsk IN ('L', 'S')))"

VALID_ORDERS_SQL = f"SELECT * FROM order_log WHERE {IS_VALID_SQL}"


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of valid orders, which set neither the flight ID nor an unknown side."""
    return commands.validate_orders(
        spark, location(data_dir, "order_log"), new_scratch_path(spark, "valid-orders")
    )


REJECTED_ORDERS_SQL = f"""
SELECT * EXCLUDE (deleted), deleted AS no_value,
       coalesce(lsk NOT IN ('L', 'S'), false) AS bad_side, knr IS NOT NULL AS sets_flight_id
FROM order_log WHERE NOT {IS_VALID_SQL}
"""


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that fail validation, flagging each rule they violate."""
    return orders.rejected(table(spark, data_dir, "order_log"))


SQUASHED_ORDERS_SQL = f"""
SELECT rec_key, arg_max(fla, seq) AS fla, arg_max(kkn, seq) AS kkn, arg_max(lsk, seq) AS lsk,
       arg_max(saa, seq) AS saa, arg_max(stt, seq) AS stt, count(DISTINCT seq) AS n_orders, max(seq) AS last_seq
FROM ({VALID_ORDERS_SQL}) WHERE rec_key IS NOT NULL GROUP BY rec_key
"""


def squash_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each flight's valid orders into a single equivalent order."""
    return orders.merge_orders_per_flight(table(spark, data_dir, "order_log"))


RACING_ORDERS_SQL = f"""
WITH keyed AS (SELECT DISTINCT * FROM ({VALID_ORDERS_SQL}) WHERE rec_key IS NOT NULL),
neighbours AS (SELECT *, lead(keyed) OVER (PARTITION BY rec_key ORDER BY seq) AS later FROM keyed)
SELECT seq AS first_seq, later.seq AS second_seq, rec_key, epoch_us(later.rec_ts) - epoch_us(rec_ts) AS gap_micros,
       concat_ws(',', CASE WHEN fla IS NOT NULL AND later.fla IS NULL THEN 'fla' END,
                      CASE WHEN kkn IS NOT NULL AND later.kkn IS NULL THEN 'kkn' END,
                      CASE WHEN lsk IS NOT NULL AND later.lsk IS NULL THEN 'lsk' END,
                      CASE WHEN saa IS NOT NULL AND later.saa IS NULL THEN 'saa' END,
                      CASE WHEN stt IS NOT NULL AND later.stt IS NULL THEN 'stt' END) AS fields_at_risk
FROM neighbours WHERE abs(gap_micros) <= 1000000 AND fields_at_risk <> ''
"""


def racing_orders(
    spark: SparkSession, data_dir: str, lag: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Find orders close enough in time to cause lost updates in a service that reads back its own output."""
    return orders.find_racing_orders(table(spark, data_dir, "order_log"), lag)


# Field assignments for an order that delays a flight by 15 minutes.
DELAY_ASSIGNMENTS = {"lsk": "lsk", "saa": "'del'", "stt": "stt + INTERVAL 15 MINUTES"}


def issue_update_orders(
    spark: SparkSession, data_dir: str, rate: float = 0.03, seed: int | None = 7
) -> DataFrame:
    """The orders published to delay a random share of the current flights by 15 minutes."""
    scratch_dir = new_scratch_path(spark, "issue")
    assignments = {name: expr(value) for name, value in DELAY_ASSIGNMENTS.items()}
    issued = commands.issue_orders(
        spark,
        location(data_dir, "flight_log"),
        f"{scratch_dir}/flights",
        f"{scratch_dir}/order_log",
        assignments,
        rate,
        seed,
    )
    return issued.select(*ORDER.names)


NIGHT_CLOSURE_ORDERS_SQL = f"""
SELECT rec_key, false AS deleted, NULL::VARCHAR AS fla, NULL::BIGINT AS kkn, NULL::BIGINT AS knr,
       NULL::VARCHAR AS lsk, nullif('del', saa) AS saa,
       make_timestamptz(epoch_us(CAST(clock AS DATE) + TIME '05:00')) AS stt
FROM (SELECT *, make_timestamp(epoch_us(stt)) AS clock FROM ({CURRENT_FLIGHTS_SQL}))
WHERE rec_key <> 0 AND hour(clock) < 5
"""


def bulk_retime_orders(
    spark: SparkSession,
    data_dir: str,
    closes: timedelta = timedelta(hours=0),
    opens: timedelta = timedelta(hours=5),
) -> DataFrame:
    """Generate orders that reschedule flights within a nightly closure to the reopening time."""
    return orders.retime_for_closure(current_flights(spark, data_dir), closes, opens)


FEED_DIFFERENCES_SQL = f"""
WITH lines AS (
    SELECT * FROM ({FEED_LINES_SQL}) WHERE knr <> 0
    QUALIFY row_number() OVER (PARTITION BY knr ORDER BY feed_id DESC) = 1
), differences AS (
    SELECT f.rec_key, l.feed_id, nullif(l.fla, f.fla) AS fla, nullif(l.kkn, f.kkn) AS kkn,
           nullif(l.lsk, f.lsk) AS lsk, nullif(l.saa, f.saa) AS saa, nullif(l.stt, f.stt) AS stt
    FROM lines l JOIN ({CURRENT_FLIGHTS_SQL}) f ON f.rec_key = l.knr
)
SELECT * FROM differences
WHERE fla IS NOT NULL OR kkn IS NOT NULL OR lsk IS NOT NULL OR saa IS NOT NULL OR stt IS NOT NULL
"""


def orders_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the minimal orders needed to sync existing flights with the planners' feed."""
    return orders.derive_orders_from_feed(
        table(spark, data_dir, "flight_feed"), current_flights(spark, data_dir)
    )
