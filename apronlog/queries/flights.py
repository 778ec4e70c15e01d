"""Queries on the flight log and the incoming flight feed."""

from pyspark.sql import DataFrame, SparkSession

from apronlog.functions.times import format_labelled_timestamp
from apronlog.jobs import commands
from apronlog.model import FIELDS, LOG
from apronlog.plans import flights
from apronlog.queries.dataset import location, table
from apronlog.sources.folders import new_scratch_path
from apronlog.sources.logs import append_segment

COMPACTED_LOG_SQL = """
SELECT * FROM flight_log WHERE rec_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY seq DESC) = 1
"""


def compact_flight_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the flight log, dropping superseded records while preserving sequence numbers and tombstones."""
    compacted = commands.compact_flights(
        spark, location(data_dir, "flight_log"), new_scratch_path(spark, "compacted")
    )
    return compacted.select(LOG.names)


CURRENT_FLIGHTS_SQL = f"""
SELECT rec_key, seq, rec_ts, fla, kkn, knr, lsk, saa, stt FROM ({COMPACTED_LOG_SQL}) WHERE NOT deleted
"""


def current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full record for each flight, excluding deleted flights."""
    return flights.current(table(spark, data_dir, "flight_log"))


def sample_flights(
    spark: SparkSession, data_dir: str, rate: float = 0.03, seed: int = 42
) -> DataFrame:
    """A repeatable sample of current flights for spot checks."""
    return flights.current(
        flights.sample(table(spark, data_dir, "flight_log"), rate, seed)
    ).drop("rec_ts")


FLIGHT_VERSIONS_SQL = """
WITH compared AS (
    SELECT *, (deleted, fla, kkn, knr, lsk, saa, stt) AS content,
           lag(content) OVER (PARTITION BY rec_key ORDER BY seq) AS previous
    FROM (SELECT DISTINCT * FROM flight_log WHERE rec_key IS NOT NULL)
), ranges AS (
    SELECT *, lead(seq) OVER (PARTITION BY rec_key ORDER BY seq) AS to_seq
    FROM compared WHERE deleted OR content IS DISTINCT FROM previous
)
SELECT rec_key, row_number() OVER (PARTITION BY rec_key ORDER BY seq) AS version_no,
       seq AS from_seq, to_seq, rec_ts AS from_ts, fla, kkn, knr, lsk, saa, stt
FROM ranges WHERE NOT deleted
"""


def flight_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's version history (SCD Type 2), with validity ranges as sequence numbers."""
    return flights.build_version_history(table(spark, data_dir, "flight_log"))


DAILY_DEFECTS_SQL = """
SELECT CAST(make_timestamp(epoch_us(rec_ts)) AS DATE) AS log_day,
       count(DISTINCT seq) AS n_records,
       count(*) - count(DISTINCT seq) AS n_repeats,
       count(DISTINCT seq) FILTER (deleted) AS n_tombstones,
       count(DISTINCT seq) FILTER (rec_key IS NULL) AS n_no_key,
       count(DISTINCT seq) FILTER (
           NOT deleted AND (fla IS NULL OR knr IS NULL OR lsk IS NULL OR saa IS NULL OR stt IS NULL)) AS n_incomplete,
       count(DISTINCT seq) FILTER (NOT deleted AND kkn IS NULL) AS n_no_aircraft,
       count(DISTINCT seq) FILTER (NOT deleted AND lsk NOT IN ('L', 'S')) AS n_bad_side,
       count(DISTINCT seq) FILTER (NOT deleted AND knr = 0) AS n_sentinel,
       count(DISTINCT seq) FILTER (NOT deleted AND knr <> rec_key) AS n_key_mismatch
FROM flight_log GROUP BY log_day
"""


def flight_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per day in flight records, which are not validated on ingestion."""
    return flights.count_daily_defects(table(spark, data_dir, "flight_log"))


def publish_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the planners' feed to a scratch copy of the flight log and return the appended records."""
    scratch_dir = new_scratch_path(spark, "publish")
    append_segment(
        table(spark, data_dir, "flight_log"), f"{scratch_dir}/flight_log", "earlier"
    )
    published = commands.publish_flights(
        spark,
        location(data_dir, "flight_feed"),
        f"{scratch_dir}/flight_log",
        f"{scratch_dir}/rejects",
    )
    return published.select("feed_id", "seq", "rec_key", "deleted", *FIELDS)


FEED_LINES_SQL = """
SELECT *, make_timestamptz(
    CASE WHEN stt_micros BETWEEN -62135596800000000 AND 253402300799999999 THEN stt_micros END) AS stt
FROM flight_feed
"""

ISO_TEXT_SQL = r"""
regexp_replace(strftime(make_timestamp(epoch_us({0})), '%Y-%m-%dT%H:%M:%S.%f'), '(\.000000|000)$', '') || 'Z'
"""

LABELLED_FEED_TIMES_SQL = f"""
SELECT feed_id, stt, 'STT: ' || {ISO_TEXT_SQL.format("stt")} AS stt_text FROM ({FEED_LINES_SQL})
"""


def format_epoch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed's epoch times to timestamps and to the display strings used by the lookup."""
    feed_lines = flights.parse_feed_lines(table(spark, data_dir, "flight_feed"))
    return feed_lines.select(
        "feed_id", "stt", format_labelled_timestamp("STT", "stt").alias("stt_text")
    )
