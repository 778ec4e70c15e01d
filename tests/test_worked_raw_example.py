"""Worked example of seven raw records, with hand-computed results for the partition and consumer checks."""

from datetime import timedelta

import pytest

from apronlog.model import COMMITS, LIVE_RAW_LOG, REGISTERED_SCHEMAS
from apronlog.plans import partitions, raw_log
from tests.support.by_hand import encode_header, key_bytes
from tests.support.rows import create_df
from tests.test_worked_example import assert_rows_match_listing

# Topic, partition, offset, producer timestamp, key and schema ID. A schema ID of None marks a tombstone.
RECORDS = [
    ("flights", 0, 1, 10, 1, 51),
    ("flights", 0, 1, 10, 1, 51),
    ("flights", 0, 2, 40, 2, None),
    ("flights", 0, 6, 20, 1, 51),
    ("orders", 0, 0, 40, 1, 52),
    ("orders", 1, 3, 30, 1, 51),
    ("orders", 1, 4, 50, 3, 99),
]


@pytest.fixture
def raw(spark):
    records = [
        (*metadata, key_bytes(key), schema_id and encode_header(schema_id))
        for *metadata, key, schema_id in RECORDS
    ]
    return create_df(
        spark,
        [dict(zip(LIVE_RAW_LOG.names, record)) for record in records],
        LIVE_RAW_LOG,
    )


def test_late_record_keeps_offset_order_within_partition(raw):
    expected = (
        "1 flights 1; 2 orders 3; 3 flights 2; 4 flights 6; 5 orders 0; 6 orders 4"
    )
    assert_rows_match_listing(
        raw_log.assign_sequence_numbers(raw), "seq topic log_offset", expected
    )


def test_compaction_keeps_a_recent_tombstone(raw):
    assert_rows_match_listing(
        raw_log.compacted(raw, "flights", timedelta(0)), "log_offset", "2; 6"
    )


def test_partition_health(raw):
    columns = "topic partition_id n_records n_repeats n_missing n_late"
    assert_rows_match_listing(
        partitions.health(raw),
        columns,
        "flights 0 3 1 3 1; orders 0 1 0 0 0; orders 1 2 0 0 0",
    )


def test_detects_order_not_copartitioned_with_its_flight(raw):
    assert_rows_match_listing(
        partitions.find_multi_partition_keys(raw),
        "rec_key n_partitions n_flights n_orders n_stranded",
        "1 2 2 2 1",
    )


def test_counts_schema_usage(spark, raw):
    schemas = [
        {"schema_id": 51, "subject": "flights"},
        {"schema_id": 52, "subject": "orders"},
    ]
    usage_df = partitions.count_schema_usage(
        raw, create_df(spark, schemas, REGISTERED_SCHEMAS)
    )
    expected = "flights 51 2 1 1; orders 51 1 1 0; orders 52 1 1 1; orders 99 1 0 0"
    assert_rows_match_listing(
        usage_df, "topic schema_id n_records registered fits_topic", expected
    )


def test_consumer_lag_after_offset_rewind(spark, raw):
    commits = [
        dict(zip(COMMITS.names, ("updater", "orders", 1, offset, commit_ts)))
        for offset, commit_ts in [(5, 1), (4, 2)]
    ]
    lag_df = partitions.compute_consumer_lag(raw, create_df(spark, commits, COMMITS))
    assert_rows_match_listing(
        lag_df,
        "partition_id resume_offset n_unread oldest_unread_ts",
        "0 0 1 40; 1 4 1 50",
    )
