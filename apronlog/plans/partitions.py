"""Partition health and consumer progress checks for a raw log. Message payloads are not decoded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    length,
    lit,
    struct,
)

from apronlog.functions.wire import KEY_BYTES, decode_key, header_schema_id
from apronlog.model import FLIGHTS_TOPIC, ORDERS_TOPIC
from apronlog.operators.skew import make_joiner
from apronlog.operators.timeline import Timeline, last_before, max_before, scan_in_order
from apronlog.plans.raw_log import OFFSET_COLUMNS, PARTITION_COLUMNS, filter_by_topics

MAX_FILTERED_EXTENTS = 64


def offset_word() -> Column:
    """Return the word index of a record's offset. Sets of offsets are stored as bitmaps of 64-bit words."""
    return expr("shiftright(log_offset, 6)")


def offset_bit() -> Column:
    """Return the bitmask of a record's offset within its ``offset_word``."""
    return expr("shiftleft(1L, CAST(log_offset & 63 AS INT))")


def count_schema_usage(raw_df: DataFrame, schemas: DataFrame) -> DataFrame:
    """Count distinct records per topic and schema id, and check whether the id is registered for that topic."""
    with_schema_id_df = raw_df.withColumn("schema_id", header_schema_id("value_bytes"))
    # Duplicates set the same bit, so counts are exact while only bitmap words are shuffled.
    bitmaps = with_schema_id_df.groupBy(
        *PARTITION_COLUMNS, "schema_id", offset_word()
    ).agg(
        bit_or(offset_bit()).alias("offsets"),
        F.min("rec_ts").alias("first_ts"),
        F.max("rec_ts").alias("last_ts"),
    )
    usage_df = (
        bitmaps.filter("schema_id IS NOT NULL")
        .groupBy("topic", "schema_id")
        .agg(
            F.sum(bit_count("offsets")).alias("n_records"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    return usage_df.join(
        schemas.select("schema_id", "subject"), "schema_id", "left"
    ).selectExpr(
        *usage_df.columns,
        "subject IS NOT NULL AS registered",
        "subject <=> topic AS fits_topic",
    )


def health(raw_df: DataFrame) -> DataFrame:
    """Summarize the records, duplicates, offset gaps, late records and bytes of each partition."""
    record_sizes = raw_df.selectExpr(
        *OFFSET_COLUMNS,
        "rec_ts",
        "CAST(zeroifnull(length(key_bytes)) AS BIGINT) + zeroifnull(length(value_bytes)) AS size",
    )
    aggregates = {
        "previous_offset": max_before(col("log_offset")),
        "clock": max_before(col("rec_ts")),
    }
    stats_df = (
        scan_in_order(record_sizes, PARTITION_COLUMNS, ["log_offset"], aggregates)
        .withColumn("gap", expr("coalesce(log_offset - previous_offset - 1, 0)"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("n_records"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.sum("gap").alias("n_missing"),
            F.max("gap").alias("longest_gap"),
            expr("count_if(rec_ts < clock) AS n_late"),
            F.sum("size").alias("n_bytes"),
        )
    )
    row_counts = raw_df.groupBy(*PARTITION_COLUMNS).agg(count("*").alias("n_rows"))
    return stats_df.join(row_counts, list(PARTITION_COLUMNS)).selectExpr(
        *PARTITION_COLUMNS,
        "n_records",
        "n_rows - n_records AS n_repeats",
        *stats_df.columns[3:],
    )


def find_multi_partition_keys(raw_df: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions and count their orders in partitions with no matching flight."""
    keyed_df = filter_by_topics(raw_df).filter(length("key_bytes") == KEY_BYTES)
    records = keyed_df.select(
        decode_key("key_bytes").alias("rec_key"), *OFFSET_COLUMNS
    ).distinct()
    partition_counts = records.groupBy("rec_key", "partition_id").agg(
        count_if(col("topic") == FLIGHTS_TOPIC).alias("flights"),
        count_if(col("topic") == ORDERS_TOPIC).alias("orders"),
    )
    return (
        partition_counts.groupBy("rec_key")
        .agg(
            count("*").alias("n_partitions"),
            F.sum("flights").alias("n_flights"),
            F.sum("orders").alias("n_orders"),
            expr("sum(IF(flights = 0, orders, 0)) AS n_stranded"),
        )
        .filter("n_partitions > 1")
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each service's latest commit per partition by commit time, even if it rewinds the offset."""
    latest_commit = F.max(struct("committed_at", "next_offset")).alias("last")
    return (
        commits.groupBy("service", *PARTITION_COLUMNS)
        .agg(latest_commit)
        .select("service", *PARTITION_COLUMNS, "last.*")
    )


def get_offset_ranges(raw_df: DataFrame) -> DataFrame:
    """Return the minimum and maximum offset of each partition."""
    return raw_df.groupBy(*PARTITION_COLUMNS).agg(
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )


def get_unread_offset_ranges(
    raw_df: DataFrame, commits: DataFrame, service: str
) -> DataFrame:
    """Return the offset ranges that ``service`` has not yet read, with its last commit time per partition."""
    latest_commits = get_latest_commits(commits.filter(col("service") == service))
    return (
        get_offset_ranges(raw_df)
        .join(latest_commits, list(PARTITION_COLUMNS), "left")
        .selectExpr(
            *PARTITION_COLUMNS,
            "coalesce(next_offset, first_offset) AS first_offset",
            "last_offset",
            "committed_at",
        )
        .filter("first_offset <= last_offset")
    )


def filter_by_offset_ranges(raw_df: DataFrame, offset_ranges: DataFrame) -> DataFrame:
    """Return the records within ``offset_ranges``.

    A small number of ranges is pushed down as a predicate, so the scan skips data that was already read.
    """
    bounds = offset_ranges.select(*PARTITION_COLUMNS, "first_offset", "last_offset")
    collected_bounds = bounds.take(MAX_FILTERED_EXTENTS + 1)
    if len(collected_bounds) > MAX_FILTERED_EXTENTS:
        joined_df = make_joiner(bounds, PARTITION_COLUMNS, ["log_offset"])(raw_df)
        return joined_df.filter(
            "log_offset BETWEEN first_offset AND last_offset"
        ).select(*raw_df.columns)
    predicate = lit(False)
    for topic, partition_id, first, last in collected_bounds:
        is_in_range = expr(
            f"partition_id = {partition_id}L AND log_offset >= {first}L AND log_offset <= {last}L"
        )
        predicate |= (col("topic") == topic) & is_in_range
    return raw_df.filter(predicate)


def compute_consumer_lag(raw_df: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each service's resume offset and backlog for every partition of its topics.

    To avoid comparing every record with every service, each partition is split into segments at the
    resume offsets. Segments are counted once, and a service's backlog is their sum from its offset on.
    """
    latest_commits = get_latest_commits(commits)
    consumer_partitions = (
        latest_commits.select("service", "topic")
        .distinct()
        .join(get_offset_ranges(raw_df), "topic")
    )
    resume_offsets = consumer_partitions.join(
        latest_commits, ["service", *PARTITION_COLUMNS], "left"
    ).selectExpr(
        "service",
        *PARTITION_COLUMNS,
        "coalesce(next_offset, first_offset) AS resume_offset",
    )
    records = raw_df.selectExpr(*OFFSET_COLUMNS, "true AS is_record", "rec_ts")
    boundaries = resume_offsets.selectExpr(
        *PARTITION_COLUMNS, "resume_offset AS log_offset", "false AS is_record"
    )
    boundary_offset = expr("IF(is_record, NULL, log_offset)")
    segments = (
        Timeline(records, PARTITION_COLUMNS, ["log_offset", "is_record"])
        .scan(
            records.unionByName(boundaries, allowMissingColumns=True),
            {"mark": last_before(boundary_offset)},
        )
        .groupBy(
            *PARTITION_COLUMNS, coalesce(boundary_offset, "mark").alias("resume_offset")
        )
        .agg(count_if("is_record").alias("n_records"), F.min("rec_ts").alias("oldest"))
    )
    backlog_window = Window.partitionBy(*PARTITION_COLUMNS).orderBy(
        desc("resume_offset")
    )
    backlog_df = segments.select(
        *PARTITION_COLUMNS,
        "resume_offset",
        F.sum("n_records").over(backlog_window).alias("n_unread"),
        F.min("oldest").over(backlog_window).alias("oldest_unread_ts"),
    )
    return resume_offsets.join(
        backlog_df, [*PARTITION_COLUMNS, "resume_offset"]
    ).select(*resume_offsets.columns, "n_unread", "oldest_unread_ts")
