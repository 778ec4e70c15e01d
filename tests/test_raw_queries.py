"""Queries on encoded records match a record-by-record reference implementation."""

import math
from collections import defaultdict

import pytest

from apronlog.model import DEAD_LETTERS, DECODED_LOG, LOG
from apronlog.queries import raw_logs, services
from tests.support import by_hand
from tests.support.by_hand import FIELDS
from tests.support.rows import (
    assert_same_rows,
    distinct,
    select_fields,
    rows_of,
    read_table_rows,
)
from tests.test_jobs import make_delay_order


@pytest.fixture
def decoded(data_dir):
    schemas = read_table_rows(data_dir, "wire_schemas")
    return [
        by_hand.decode(record, schemas)
        for record in read_table_rows(data_dir, "wire_log")
    ]


def filter_readable(decoded, *topics):
    return [row for row in decoded if row["fault"] is None and row["topic"] in topics]


@pytest.mark.parametrize(
    ("query", "topic"),
    [(raw_logs.decode_flight_log, "flights"), (raw_logs.decode_order_log, "orders")],
)
def test_decode_log(spark, data_dir, decoded, query, topic):
    assert_same_rows(
        query(spark, data_dir),
        select_fields(filter_readable(decoded, topic), *DECODED_LOG.names),
    )


def test_dead_letters(spark, data_dir, decoded):
    expected = distinct(
        select_fields([row for row in decoded if row["fault"]], *DEAD_LETTERS.names)
    )
    assert len({row["fault"] for row in expected}) >= 3
    assert_same_rows(raw_logs.wire_dead_letters(spark, data_dir), expected)


def test_encode_flight_log(spark, data_dir):
    expected = [
        {
            "seq": row["seq"],
            "key_bytes": by_hand.key_bytes(row["rec_key"]),
            "value_bytes": by_hand.flight_bytes(row),
        }
        for row in read_table_rows(data_dir, "flight_log")
        if row["deleted"] or by_hand.is_complete(row)
    ]
    assert_same_rows(raw_logs.encode_flight_log(spark, data_dir), expected)


def test_encode_order_log(spark, data_dir):
    expected = [
        {
            "seq": row["seq"],
            "key_bytes": by_hand.key_bytes(row["rec_key"]),
            "value_bytes": by_hand.order_bytes(row),
        }
        for row in read_table_rows(data_dir, "order_log")
    ]
    assert_same_rows(raw_logs.encode_order_log(spark, data_dir), expected)


@pytest.fixture
def encoded_pairs(data_dir):
    return [
        {
            "kkn_l": pair["kkn_l"],
            "key_bytes": by_hand.key_bytes(pair["kkn_l"]),
            "value_bytes": by_hand.encode_pair(pair),
        }
        for pair in by_hand.pairs(
            by_hand.merge_by_seq(read_table_rows(data_dir, "flight_log"), [])
        )
    ]


def test_encode_leg_pairs(spark, data_dir, encoded_pairs):
    assert_same_rows(raw_logs.encode_leg_pairs(spark, data_dir), encoded_pairs)


def test_pair_changelog_final_state_matches_pairs(spark, data_dir, encoded_pairs):
    assert_same_rows(
        services.stream_pair_changelog(spark, data_dir),
        select_fields(encoded_pairs, "key_bytes", "value_bytes"),
    )


def test_schema_migration(spark, data_dir, decoded):
    encoders = {"flights": by_hand.flight_bytes, "orders": by_hand.order_bytes}
    migrated = [
        {
            **row,
            "old_schema_id": row["schema_id"],
            "value_bytes": encoders[row["topic"]](row),
        }
        for row in filter_readable(decoded, *encoders)
    ]
    expected = select_fields(
        migrated,
        "topic",
        "partition_id",
        "log_offset",
        "old_schema_id",
        "key_bytes",
        "value_bytes",
    )
    assert_same_rows(raw_logs.migrate_wire_schemas(spark, data_dir), expected)


def test_import_wire_logs(spark, data_dir, decoded):
    numbered_events = [
        {**row, "seq": seq}
        for seq, row in enumerate(by_hand.extract_raw_events(decoded), start=1)
    ]
    assert_same_rows(
        raw_logs.import_wire_logs(spark, data_dir),
        select_fields(numbered_events, "topic", *LOG.names),
    )


@pytest.mark.parametrize(
    "query", [raw_logs.wire_update_flights, services.stream_wire_update_flights]
)
def test_update_flights(spark, data_dir, decoded, query):
    updated_log = by_hand.apply_orders(by_hand.extract_raw_events(decoded))
    results = [
        {**row, "value_bytes": by_hand.flight_bytes(row)}
        for row in updated_log
        if row["origin"] == "order"
    ]
    expected = select_fields(
        results, "partition_id", "log_offset", "key_bytes", "value_bytes"
    )
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [raw_logs.wire_leg_pairs, services.stream_wire_leg_pairs]
)
def test_leg_pairs(spark, data_dir, decoded, query):
    expected = by_hand.pairs(
        [
            row
            for row in by_hand.extract_raw_events(decoded)
            if row["origin"] == "flight"
        ]
    )
    assert_same_rows(query(spark, data_dir), expected)


def test_validation_resumes_from_committed_offsets(spark, data_dir, decoded):
    commits = sorted(
        read_table_rows(data_dir, "offset_commits"),
        key=lambda c: (c["committed_at"], c["next_offset"]),
    )
    validator_commits = [
        commit
        for commit in commits
        if (commit["service"], commit["topic"]) == ("validator", "orders")
    ]
    start_offsets = defaultdict(
        lambda: -math.inf,
        {commit["partition_id"]: commit["next_offset"] for commit in validator_commits},
    )
    pending_orders = [
        row
        for row in filter_readable(decoded, "orders")
        if row["log_offset"] >= start_offsets[row["partition_id"]]
    ]
    expected = select_fields(
        filter(by_hand.is_valid, pending_orders),
        "partition_id",
        "log_offset",
        "rec_ts",
        "rec_key",
        *FIELDS
    )
    assert_same_rows(raw_logs.resume_wire_validation(spark, data_dir), expected)


def test_validation_service(spark, data_dir, decoded):
    valid_orders = filter(by_hand.is_valid, filter_readable(decoded, "orders"))
    encoded_orders = [
        {**row, "value_bytes": by_hand.order_bytes(row)} for row in valid_orders
    ]
    expected = select_fields(
        encoded_orders,
        "partition_id",
        "log_offset",
        "rec_ts",
        "key_bytes",
        "value_bytes",
    )
    assert_same_rows(services.stream_wire_validate_orders(spark, data_dir), expected)


def test_ingest_service(spark, data_dir, decoded):
    ingested = [
        {
            **row,
            "outcome": (
                "unreadable"
                if row["fault"]
                else "tombstone" if row["deleted"] else "record"
            ),
        }
        for row in distinct(decoded)
        if row["topic"] in ("flights", "orders")
    ]
    expected = select_fields(
        ingested,
        "topic",
        "partition_id",
        "log_offset",
        "rec_ts",
        "outcome",
        "rec_key",
        *FIELDS
    )
    assert_same_rows(services.stream_wire_ingest(spark, data_dir), expected)


def test_end_to_end_on_raw_logs(spark, data_dir, decoded):
    pairs = by_hand.pairs(by_hand.apply_orders(by_hand.extract_raw_events(decoded)))
    expected = select_fields(
        [{**pair, "kkn": pair["kkn_l"]} for pair in pairs],
        "kkn",
        "knr_l",
        "stt_l",
        "knr_s",
        "stt_s",
    )
    assert_same_rows(services.stream_wire_command_to_query(spark, data_dir), expected)


def test_recovery_from_compacted_log_matches_uninterrupted_run(
    spark, data_dir, decoded
):
    expected = by_hand.current(
        by_hand.apply_orders(by_hand.extract_raw_events(decoded))
    )
    assert_same_rows(
        services.recover_from_compacted_log(spark, data_dir),
        select_fields(expected, "rec_key", *FIELDS),
    )


def assert_appended_after(new_records, existing_records, topic):
    """Assert that ``new_records`` are later than all ``existing_records`` and offsets keep increasing per partition."""
    last_offsets = defaultdict(lambda: -math.inf)
    for record in existing_records:
        if record["topic"] == topic:
            last_offsets[record["partition_id"]] = max(
                last_offsets[record["partition_id"]], record["log_offset"]
            )
    assert min(record["rec_ts"] for record in new_records) > max(
        record["rec_ts"] for record in existing_records
    )
    for record in new_records:
        assert record["log_offset"] > last_offsets[record["partition_id"]]
        last_offsets[record["partition_id"]] = record["log_offset"]


def test_publish_raw_flights(spark, data_dir, decoded):
    feed_rows = sorted(
        distinct(read_table_rows(data_dir, "flight_feed")),
        key=lambda row: row["feed_id"],
    )
    flights = [{**row, "deleted": False, "stt": row["stt_micros"]} for row in feed_rows]
    valid_flights = [
        row
        for row in flights
        if by_hand.is_complete(row) and row["stt"] in by_hand.VALID_TIMESTAMP_RANGE
    ]
    published = sorted(
        rows_of(raw_logs.wire_publish_flights(spark, data_dir)),
        key=lambda row: row["feed_id"],
    )
    expected = [
        (row["feed_id"], by_hand.key_bytes(row["knr"]), by_hand.flight_bytes(row))
        for row in valid_flights
    ]
    assert [
        (row["feed_id"], row["key_bytes"], row["value_bytes"]) for row in published
    ] == expected
    assert_appended_after(published, decoded, "flights")

    existing_assignments = {
        (row["key_bytes"], row["partition_id"])
        for row in decoded
        if row["topic"] == "flights"
    }
    new_assignments = {(row["key_bytes"], row["partition_id"]) for row in published}
    assert len(new_assignments) == len(dict(new_assignments))
    assert {partition for _, partition in new_assignments} <= {
        partition for _, partition in existing_assignments
    }
    assert {
        assignment
        for assignment in new_assignments
        if assignment[0] in dict(existing_assignments)
    } <= existing_assignments


def test_issue_raw_orders(spark, data_dir, decoded):
    current_flights = by_hand.current(
        [
            row
            for row in by_hand.extract_raw_events(decoded)
            if row["origin"] == "flight"
        ]
    )
    delay_orders = [{**row, **make_delay_order(row)} for row in current_flights]
    expected = [
        {**row, "value_bytes": by_hand.order_bytes(row)}
        for row in delay_orders
        if row["rec_key"] != 0
    ]
    issued = rows_of(raw_logs.wire_issue_update_orders(spark, data_dir, rate=1))
    columns = "rec_key", "partition_id", "key_bytes", "value_bytes"
    assert_same_rows(select_fields(issued, *columns), select_fields(expected, *columns))
    assert_appended_after(
        sorted(issued, key=lambda row: row["log_offset"]), decoded, "orders"
    )
