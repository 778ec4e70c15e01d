"""Queries that decode, encode and validate raw logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from apronlog.jobs import raw_logs, raw_producers, read_model
from apronlog.model import FLIGHTS_TOPIC, ORDERS_TOPIC
from apronlog.plans import legs, partitions, raw_log
from apronlog.queries.dataset import location, get_raw_log_locations, table
from apronlog.queries.orders import DELAY_ASSIGNMENTS
from apronlog.sources.folders import new_scratch_path
from apronlog.sources.logs import append_segment
from apronlog.sources.registry import parse_registry


def _decode_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    records = raw_log.filter_by_topics(table(spark, data_dir, "wire_log"), topic)
    decoded = raw_log.decode(
        records, parse_registry(table(spark, data_dir, "wire_schemas"))
    )
    return raw_log.to_typed_log(raw_log.filter_readable(decoded), topic)


def decode_flight_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw flights across schema versions into a typed log, skipping unreadable records."""
    return _decode_topic(spark, data_dir, FLIGHTS_TOPIC)


def decode_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw orders across schema versions into a typed log, skipping unreadable records."""
    return _decode_topic(spark, data_dir, ORDERS_TOPIC)


def wire_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw records that would make a consumer fail and return the quarantine table."""
    return raw_logs.quarantine_faults(
        spark, *get_raw_log_locations(data_dir), new_scratch_path(spark, "quarantine")
    )


def encode_flight_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the flight log as raw records."""
    work_dir = new_scratch_path(spark, "encode")
    return raw_logs.encode_flights(
        spark,
        location(data_dir, "flight_log"),
        f"{work_dir}/flights",
        f"{work_dir}/rejects",
    )


def encode_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the order log as raw records."""
    return raw_logs.encode_orders(
        spark,
        location(data_dir, "order_log"),
        new_scratch_path(spark, "encoded-orders"),
    )


def encode_leg_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pair table as raw records keyed by aircraft."""
    work_dir = new_scratch_path(spark, "encoded-pairs")
    read_model.write_pairs(
        legs.pairs(table(spark, data_dir, "flight_log")), f"{work_dir}/pairs"
    )
    return raw_logs.encode_pairs(spark, f"{work_dir}/pairs", f"{work_dir}/log")


def migrate_wire_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the raw logs to the standard schemas."""
    work_dir = new_scratch_path(spark, "migrate")
    migrated = raw_logs.migrate_schemas(
        spark,
        *get_raw_log_locations(data_dir),
        f"{work_dir}/log",
        f"{work_dir}/quarantine",
    )
    return migrated.drop("rec_ts", "result_at")


def import_wire_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the raw logs as typed logs with a global arrival order, so downstream jobs can read them."""
    work_dir = new_scratch_path(spark, "import")
    return raw_logs.import_raw_logs(
        spark,
        *get_raw_log_locations(data_dir),
        f"{work_dir}/logs",
        f"{work_dir}/quarantine",
    )


def wire_publish_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the planners' feed to a working copy of the raw log and return the appended records."""
    work_dir = new_scratch_path(spark, "raw-publish")
    append_segment(table(spark, data_dir, "wire_log"), f"{work_dir}/raw", "earlier")
    feed_path = location(data_dir, "flight_feed")
    return raw_producers.publish_raw_flights(
        spark, feed_path, f"{work_dir}/raw", f"{work_dir}/rejects"
    ).drop("topic")


def wire_issue_update_orders(
    spark: SparkSession, data_dir: str, rate: float = 0.03, seed: int | None = 7
) -> DataFrame:
    """Append delay orders for a random sample of flights to a working copy of the raw log and return them."""
    work_dir = new_scratch_path(spark, "raw-issue")
    append_segment(table(spark, data_dir, "wire_log"), f"{work_dir}/raw", "earlier")
    locations = (
        f"{work_dir}/raw",
        location(data_dir, "wire_schemas"),
        f"{work_dir}/flights",
        f"{work_dir}/quarantine",
    )
    delay_exprs = {name: expr(sql_expr) for name, sql_expr in DELAY_ASSIGNMENTS.items()}
    return raw_producers.issue_raw_orders(
        spark, *locations, delay_exprs, rate, seed=seed
    ).drop("topic")


def wire_update_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded result of each raw order that matched a flight."""
    work_dir = new_scratch_path(spark, "raw-update")
    results = raw_logs.update_raw_flights(
        spark,
        *get_raw_log_locations(data_dir),
        f"{work_dir}/results",
        f"{work_dir}/quarantine",
    )
    return results.select("partition_id", "log_offset", "key_bytes", "value_bytes")


def wire_leg_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pair table directly from the raw flight log."""
    work_dir = new_scratch_path(spark, "raw-pairs")
    return raw_logs.pair_raw_flights(
        spark,
        *get_raw_log_locations(data_dir),
        f"{work_dir}/pairs",
        f"{work_dir}/quarantine",
    )


def resume_wire_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume validation from the stopped service's committed offsets and return the valid orders."""
    commits_path = location(data_dir, "offset_commits")
    return raw_logs.resume_validation(
        spark,
        *get_raw_log_locations(data_dir),
        commits_path,
        new_scratch_path(spark, "take-over"),
    )


COMPACTED_RAW_FLIGHTS_SQL = """
WITH flights AS (
    SELECT *, max(epoch_us(rec_ts)) OVER () - epoch_us(rec_ts) AS age FROM wire_log WHERE topic = 'flights'
)
SELECT partition_id, log_offset, rec_ts, key_bytes, value_bytes FROM flights WHERE key_bytes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partition_id, key_bytes ORDER BY log_offset DESC) = 1
    AND (value_bytes IS NOT NULL OR age <= 86400000000)
"""


def compact_wire_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw flight log, dropping superseded records and tombstones older than one day."""
    compacted = raw_logs.compact_raw_log(
        spark, location(data_dir, "wire_log"), new_scratch_path(spark, "compacted")
    )
    return compacted.drop("topic", "result_at")


RAW_RECORDS_SQL = """
SELECT *, count(*) AS n_copies, lag(log_offset) OVER earlier AS previous_offset, max(rec_ts) OVER earlier AS clock
FROM wire_log GROUP BY topic, partition_id, log_offset, rec_ts, key_bytes, value_bytes
WINDOW earlier AS (
    PARTITION BY topic, partition_id ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""

ARRIVAL_ORDER_SQL = f"""
SELECT *, row_number() OVER (ORDER BY log_time, topic, partition_id, log_offset) AS seq
FROM (SELECT topic, partition_id, log_offset, greatest(clock, rec_ts) AS log_time FROM ({RAW_RECORDS_SQL}))
"""


def sequence_wire_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global sequence numbers to raw records, preserving offset order within each partition."""
    return raw_log.assign_sequence_numbers(table(spark, data_dir, "wire_log"))


PARTITION_HEALTH_SQL = f"""
SELECT topic, partition_id, count(*) AS n_records, sum(n_copies - 1)::BIGINT AS n_repeats,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       last_offset - first_offset + 1 - n_records AS n_missing,
       coalesce(max(log_offset - previous_offset - 1), 0) AS longest_gap, count(*) FILTER (rec_ts < clock) AS n_late,
       sum(coalesce(octet_length(key_bytes), 0) + coalesce(octet_length(value_bytes), 0))::BIGINT AS n_bytes
FROM ({RAW_RECORDS_SQL}) GROUP BY topic, partition_id
"""


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, duplicates, late records and data volume per partition."""
    return partitions.health(table(spark, data_dir, "wire_log"))


SCHEMA_USAGE_SQL = """
WITH headed AS (
    SELECT DISTINCT topic, partition_id, log_offset, rec_ts, value_bytes[2:5]::BIT::INTEGER::BIGINT AS schema_id
    FROM wire_log WHERE octet_length(value_bytes) >= 5 AND hex(value_bytes[1:1]) = '00'
)
SELECT topic, schema_id, count(*) AS n_records, min(rec_ts) AS first_ts, max(rec_ts) AS last_ts,
       subject IS NOT NULL AS registered, subject IS NOT DISTINCT FROM topic AS fits_topic
FROM headed LEFT JOIN wire_schemas USING (schema_id) GROUP BY topic, schema_id, subject
"""


def audit_schema_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records per schema id, flagging ids that are unregistered or belong to another topic."""
    return partitions.count_schema_usage(
        table(spark, data_dir, "wire_log"), table(spark, data_dir, "wire_schemas")
    )


MULTI_PARTITION_KEYS_SQL = """
WITH records AS (
    SELECT DISTINCT topic, partition_id, log_offset, key_bytes::BIT::BIGINT AS rec_key,
           bool_or(topic = 'flights') OVER (PARTITION BY key_bytes, partition_id) AS beside_flight
    FROM wire_log WHERE topic IN ('flights', 'orders') AND octet_length(key_bytes) = 8
)
SELECT rec_key, count(DISTINCT partition_id) AS n_partitions, count(*) FILTER (topic = 'flights') AS n_flights,
       count(*) FILTER (topic = 'orders') AS n_orders, count(*) FILTER (NOT beside_flight) AS n_stranded
FROM records GROUP BY rec_key HAVING n_partitions > 1
"""


def copartition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions, whose orders a partition-local join would miss."""
    return partitions.find_multi_partition_keys(table(spark, data_dir, "wire_log"))


CONSUMER_LAG_SQL = """
WITH committed AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY service, topic, partition_id ORDER BY committed_at DESC, next_offset DESC
    ) = 1
)
SELECT service, topic, partition_id, coalesce(next_offset, min(log_offset)) AS resume_offset,
       count(DISTINCT log_offset) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS n_unread,
       min(rec_ts) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS oldest_unread_ts
FROM (SELECT DISTINCT service, topic FROM offset_commits)
JOIN wire_log USING (topic) LEFT JOIN committed USING (service, topic, partition_id)
GROUP BY service, topic, partition_id, next_offset
"""


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's resume offset and consumer lag per partition."""
    return partitions.compute_consumer_lag(
        table(spark, data_dir, "wire_log"), table(spark, data_dir, "offset_commits")
    )
