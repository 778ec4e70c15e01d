"""Jobs that read or write encoded records. Unreadable records are quarantined without failing the job."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from apronlog.jobs.read_model import write_pairs
from apronlog.model import (
    COMMITS,
    ENCODED_LOG,
    FIELDS,
    FLIGHT,
    FLIGHTS_TOPIC,
    LIVE_RAW_LOG,
    LOG,
    ORDERS_TOPIC,
    PAIR,
)
from apronlog.operators import history
from apronlog.operators.timeline import number_rows
from apronlog.plans import legs, orders, partitions, raw_log
from apronlog.session import meanwhile
from apronlog.sources.folders import Folder
from apronlog.sources.kafka import read_raw_log, send
from apronlog.sources.keyed_table import read_table
from apronlog.sources.logs import (
    append_segment,
    create_logs,
    read_log,
    stored_meanwhile,
    write_and_reload,
    write_parquet,
)
from apronlog.sources.registry import read_registry


def encode_flights(
    spark: SparkSession, flight_log: str, encoded_log: str, rejects: str
) -> DataFrame:
    """Encode flights as raw records. Flights missing a required field are written to ``rejects``."""
    flights_df = read_log(spark, flight_log, LOG)
    with meanwhile(
        spark,
        lambda: write_and_reload(raw_log.find_unencodable_flights(flights_df), rejects),
    ):
        return write_and_reload(raw_log.encode_flights(flights_df, "seq"), encoded_log)


def encode_orders(spark: SparkSession, order_log: str, encoded_log: str) -> DataFrame:
    """Encode all orders as raw records, including invalid ones."""
    return write_and_reload(
        raw_log.encode_orders(read_log(spark, order_log, LOG), "seq"), encoded_log
    )


def encode_pairs(spark: SparkSession, pair_table: str, encoded_log: str) -> DataFrame:
    """Export a stored pair table as raw records keyed by aircraft."""
    return write_and_reload(
        raw_log.encode_pairs(read_table(spark, pair_table, PAIR)), encoded_log
    )


def send_encoded(spark: SparkSession, encoded_log: str, topic: str) -> DataFrame:
    """Send encoded flights, orders or pairs to a Kafka topic, preserving log order per key."""
    encoded_df = read_log(spark, encoded_log, ENCODED_LOG)
    send(encoded_df, topic, ["seq"])
    return encoded_df


def quarantine_faults(
    spark: SparkSession, raw: str, schemas: str, quarantine: str
) -> DataFrame:
    """Quarantine each distinct record that would fail a consumer, along with the failure reason."""
    decoded_df = raw_log.decode(read_raw_log(spark, raw), read_registry(spark, schemas))
    return write_and_reload(raw_log.get_dead_letters(decoded_df).distinct(), quarantine)


def compact_raw_log(
    spark: SparkSession,
    raw: str,
    compacted_log: str,
    topic: str = FLIGHTS_TOPIC,
    retention_hours: float = 24,
) -> DataFrame:
    """Write a compacted copy of a topic, dropping superseded records and expired tombstones."""
    compacted_df = raw_log.compacted(
        read_raw_log(spark, raw), topic, timedelta(hours=retention_hours)
    )
    return write_and_reload(compacted_df, compacted_log)


@contextmanager
def readable_records(
    records: DataFrame, schemas: str, quarantine: str, label: str | None = None
) -> Iterator[DataFrame]:
    """Decode ``records`` once for all writes in the ``with`` block and yield the readable ones.

    Unreadable records are appended to ``quarantine`` concurrently. The append is idempotent per ``label``, if given.
    """
    spark = records.sparkSession
    decoded_df = raw_log.drop_decoded_bytes(
        raw_log.decode(records, read_registry(spark, schemas))
    )
    with stored_meanwhile(decoded_df, "decoded") as staged_df:
        dead_letters_df = raw_log.get_dead_letters(staged_df)
        with meanwhile(
            spark,
            lambda: append_segment(
                dead_letters_df, quarantine, label or f"run-{uuid4().hex}"
            ),
        ):
            yield raw_log.filter_readable(staged_df)


def migrate_schemas(
    spark: SparkSession, raw: str, schemas: str, migrated_log: str, quarantine: str
) -> DataFrame:
    """Re-encode raw flights and orders with the standard schemas so that other schemas can be retired."""
    with readable_records(
        raw_log.filter_by_topics(read_raw_log(spark, raw)), schemas, quarantine
    ) as decoded_df:
        return write_and_reload(
            raw_log.reencode_with_standard_schemas(decoded_df), migrated_log
        )


def import_raw_logs(
    spark: SparkSession, raw: str, schemas: str, output: str, quarantine: str
) -> DataFrame:
    """Convert the raw logs to typed logs that every other job can read.

    Writes the ``topic=flights`` and ``topic=orders`` partitions under ``output``. ``seq`` numbers the distinct
    readable records of both in arrival order. Results that the update service wrote back to the flight log
    are imported as flights directly after their orders, since compaction may have left no other record of them.
    """
    raw_df = raw_log.with_log_time(raw_log.filter_by_topics(read_raw_log(spark, raw)))
    with readable_records(raw_df, schemas, quarantine) as decoded_df:
        position = raw_log.event_position_columns()
        sequenced_df = number_rows(
            decoded_df.withColumns(position), list(position), "seq"
        ).select(*LOG.names, "topic")
        write_parquet(sequenced_df, output, partition_by="topic")
    create_logs(
        spark, *[f"{output}/topic={topic}" for topic in (FLIGHTS_TOPIC, ORDERS_TOPIC)]
    )
    return (
        spark.read.schema(sequenced_df.schema)
        .parquet(output)
        .select("topic", *LOG.names)
    )


def update_raw_flights(
    spark: SparkSession, raw: str, schemas: str, result_log: str, quarantine: str
) -> DataFrame:
    """Apply the valid raw orders to the raw flights and write the encoded results."""
    raw_df = raw_log.with_log_time(raw_log.filter_by_topics(read_raw_log(spark, raw)))
    with readable_records(raw_df, schemas, quarantine) as decoded_df:
        history_df = history.with_prior_state(
            raw_log.extract_events(decoded_df).filter("rec_key IS NOT NULL"),
            FLIGHT,
            raw_log.WRITE_ORDER,
        )
        results_df = history.writes(history_df.filter(history.IS_PATCH), FLIGHT)
        return write_and_reload(raw_log.to_raw_flight_log(results_df), result_log)


def pair_raw_flights(
    spark: SparkSession, raw: str, schemas: str, pair_table: str, quarantine: str
) -> DataFrame:
    """Build the pair table directly from the raw flight log."""
    raw_df = raw_log.with_log_time(
        raw_log.filter_by_topics(read_raw_log(spark, raw), FLIGHTS_TOPIC)
    )
    with readable_records(raw_df, schemas, quarantine) as flights_df:
        return write_pairs(
            legs.pairs(raw_log.extract_events(flights_df), raw_log.WRITE_ORDER),
            pair_table,
        )


def current_raw_flights(
    spark: SparkSession, raw: str, schemas: str, flight_table: str, quarantine: str
) -> DataFrame:
    """Write a snapshot of the current flights in the raw log, each with the partition of its latest record."""
    raw_df = raw_log.with_log_time(
        raw_log.filter_by_topics(read_raw_log(spark, raw), FLIGHTS_TOPIC)
    )
    with readable_records(raw_df, schemas, quarantine) as flights_df:
        latest_df = raw_log.get_latest_flights(
            flights_df.drop("key_bytes", "value_bytes", "fault")
        )
        return write_and_reload(
            latest_df.filter("NOT deleted").select("rec_key", "partition_id", *FIELDS),
            flight_table,
        )


def compact_raw_flights(
    spark: SparkSession, raw: str, schemas: str, compacted_log: str, quarantine: str
) -> DataFrame:
    """Write each flight's latest raw record, unchanged, to a log that can bootstrap a new update service.

    That record may be an update result or a tombstone. Unlike broker compaction, this works across
    partitions and never lets an unreadable record supersede a readable one.
    """
    raw_df = raw_log.with_log_time(
        raw_log.filter_by_topics(read_raw_log(spark, raw), FLIGHTS_TOPIC)
    )
    with readable_records(
        raw_df.withColumn("as_sent", col("value_bytes")), schemas, quarantine
    ) as flights_df:
        restored_df = flights_df.withColumn("value_bytes", col("as_sent")).select(
            *raw_df.columns, "rec_key"
        )
        return write_and_reload(
            raw_log.get_latest_flights(restored_df).select(LIVE_RAW_LOG.names),
            compacted_log,
        )


def resume_validation(
    spark: SparkSession,
    raw: str,
    schemas: str,
    commits: str,
    output: str,
    service: str = "validator",
) -> DataFrame:
    """Validate the raw orders not yet consumed by a stopped service or by earlier runs of this job.

    Appends to ``valid_orders``, ``quarantine`` and ``commits`` under ``output``, and returns the
    orders added by this run. The offset ranges to read are written to ``claims`` first, so retrying
    an interrupted run processes the same records even if the log has since grown.
    """
    job_commits_dir = Folder(spark, f"{output}/commits").create()
    label = f"run-{len(job_commits_dir.names()):010d}"
    raw_df = raw_log.filter_by_topics(read_raw_log(spark, raw), ORDERS_TOPIC)
    commits_df = read_log(spark, commits, COMMITS).unionByName(
        read_log(spark, job_commits_dir.path, COMMITS)
    )
    offset_ranges_df = append_segment(
        partitions.get_unread_offset_ranges(raw_df, commits_df, service),
        f"{output}/claims",
        label,
    )

    with readable_records(
        partitions.filter_by_offset_ranges(raw_df, offset_ranges_df),
        schemas,
        f"{output}/quarantine",
        label,
    ) as unread_df:
        valid_df = orders.valid(unread_df).select(
            "partition_id", "log_offset", "rec_ts", "rec_key", *FIELDS
        )
        appended_df = append_segment(valid_df, f"{output}/valid_orders", label)

    # New commits must have the latest timestamp, even if the stopped service's clock was ahead of ours.
    new_commits_df = offset_ranges_df.withColumn("service", lit(service)).selectExpr(
        "service",
        *raw_log.PARTITION_COLUMNS,
        "last_offset + 1 AS next_offset",
        "greatest(current_timestamp(), timestamp_micros(unix_micros(committed_at) + 1)) AS committed_at",
    )
    append_segment(new_commits_df, job_commits_dir.path, label)
    return appended_df
