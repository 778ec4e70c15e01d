"""Tests for batch job side outputs, idempotency and failure recovery."""

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, lit

from apronlog.jobs import commands, raw_logs, read_model
from apronlog.model import (
    COMMITS,
    DEAD_LETTERS,
    FEED,
    FLIGHT_STATE,
    LOG,
    PAIR,
    RAW_LOG,
    UPDATED_LOG,
)
from apronlog.plans import flights, orders
from apronlog.queries import flights as flight_queries
from apronlog.queries import orders as order_queries
from apronlog.queries.dataset import (
    location,
    get_raw_log_locations,
    get_typed_log_locations,
)
from apronlog.queries.read_model import LATEST_ARRIVALS_SQL, LATEST_DEPARTURES_SQL
from apronlog.sources.keyed_table import KeyedTable
from apronlog.sources.logs import append_segment, read_log
from tests.support import awkward, by_hand
from tests.support.by_hand import FIELDS
from tests.support.rows import (
    assert_same_rows,
    deliver,
    distinct,
    create_df,
    select_fields,
    rows_of,
    run_sql,
    read_table_rows,
)


def read_events(data_dir):
    return by_hand.merge_by_seq(
        read_table_rows(data_dir, "flight_log"), read_table_rows(data_dir, "order_log")
    )


def get_eligible_flights(data_dir):
    current = by_hand.current(
        by_hand.merge_by_seq(read_table_rows(data_dir, "flight_log"), [])
    )
    return {row["rec_key"]: row for row in current if row["rec_key"] != 0}


def read_flights_below_max_seq(data_dir):
    return [
        row
        for row in read_table_rows(data_dir, "flight_log")
        if row["seq"] < awkward.GREATEST
    ]


def assert_about_three_percent(n_sampled, n_total):
    assert abs(n_sampled - 0.03 * n_total) <= 5 * math.sqrt(0.03 * n_total) + 1


def test_publish_appends_complete_rows_in_order_and_rejects_incomplete_rows(
    spark, data_dir, tmp_path
):
    existing = read_flights_below_max_seq(data_dir)
    log_path = deliver(tmp_path / "log", existing, LOG)
    rejects_path = str(tmp_path / "rejects")
    feed_rows = [
        {
            **row,
            "stt": (
                row["stt_micros"]
                if (row["stt_micros"] or 0) in by_hand.VALID_TIMESTAMP_RANGE
                else None
            ),
        }
        for row in sorted(
            distinct(read_table_rows(data_dir, "flight_feed")),
            key=lambda row: row["feed_id"],
        )
    ]
    expected = [
        {**row, "rec_key": row["knr"], "deleted": False}
        for row in feed_rows
        if by_hand.is_complete(row)
    ]

    for _ in range(2):
        appended_df = commands.publish_flights(
            spark,
            location(data_dir, "flight_feed"),
            log_path,
            rejects_path,
            run_id="monday",
        )
        published = sorted(rows_of(appended_df), key=lambda row: row["feed_id"])
        columns = ["feed_id", "rec_key", "deleted", *FIELDS]
        assert select_fields(published, *columns) == select_fields(expected, *columns)
        seqs = [max(row["seq"] for row in existing), *[row["seq"] for row in published]]
        assert seqs == sorted(set(seqs))
        assert_same_rows(
            read_log(spark, log_path, LOG),
            existing + select_fields(published, *LOG.names),
        )
    rejected_df = spark.read.parquet(rejects_path, recursiveFileLookup=True).select(
        "feed_id", "missing"
    )
    missing = {
        row["feed_id"]: ",".join(n for n in FIELDS if n != "kkn" and row[n] is None)
        for row in feed_rows
    }
    assert sorted(rejected_df.collect()) == [
        (feed_id, names) for feed_id, names in missing.items() if names
    ]


def test_sample_is_unbiased_and_depends_only_on_seed(spark, medium_data):
    eligible = get_eligible_flights(medium_data)
    sampled = rows_of(flight_queries.sample_flights(spark, medium_data))
    keys = {row["rec_key"] for row in sampled}
    assert_same_rows(
        sampled,
        select_fields([eligible[key] for key in keys], "rec_key", "seq", *FIELDS),
    )
    for side in "LS":
        assert_about_three_percent(
            *[
                sum(row["lsk"] == side for row in rows)
                for rows in (sampled, eligible.values())
            ]
        )
    repartitioned_df = flight_queries.current_flights(spark, medium_data).repartition(5)
    assert {
        row.rec_key for row in flights.sample(repartitioned_df, 0.03, seed=42).collect()
    } == keys
    assert (
        len(
            {
                row.rec_key
                for row in flights.sample(repartitioned_df, 0.03, seed=43).collect()
            }
            & keys
        )
        < len(keys) / 5
    )


def test_full_sample_returns_all_current_flights_except_reserved_key(
    spark, awkward_data
):
    expected = select_fields(
        get_eligible_flights(awkward_data).values(), "rec_key", "seq", *FIELDS
    )
    assert_same_rows(
        flight_queries.sample_flights(spark, awkward_data, rate=1), expected
    )
    assert flight_queries.sample_flights(spark, awkward_data, rate=0).isEmpty()


def make_delay_order(flight):
    delayed_stt = None if flight["stt"] is None else flight["stt"] + 900_000_000
    changes = {"lsk": flight["lsk"], "saa": "del", "stt": delayed_stt}
    return {
        **by_hand.NULL_FIELDS,
        **changes,
        "rec_key": flight["rec_key"],
        "deleted": False,
    }


def test_issues_orders_for_edge_case_flights(spark, awkward_data, tmp_path):
    data_dir = awkward.write_tables(
        tmp_path, {"flight_log": read_flights_below_max_seq(awkward_data)}
    )
    expected = [
        make_delay_order(flight) for flight in get_eligible_flights(data_dir).values()
    ]
    assert_same_rows(
        order_queries.issue_update_orders(spark, data_dir, rate=1), expected
    )


def test_issuing_orders_raises_on_seq_overflow(spark, awkward_data):
    with pytest.raises(ValueError, match="no position is left"):
        order_queries.issue_update_orders(spark, awkward_data)


def test_issued_orders_delay_about_three_percent_of_flights(spark, medium_data):
    eligible = get_eligible_flights(medium_data)
    issued = rows_of(order_queries.issue_update_orders(spark, medium_data))
    assert_about_three_percent(len(issued), len(eligible))
    assert_same_rows(
        issued,
        [make_delay_order(eligible[key]) for key in {row["rec_key"] for row in issued}],
    )


def test_issued_orders_are_sequenced_after_both_logs_and_applied(
    spark, small_data, tmp_path
):
    flight_log = location(small_data, "flight_log")
    order_log = deliver(
        tmp_path / "orders", [{"seq": 10**15, "rec_ts": 0, "deleted": True}], LOG
    )
    issued_df = commands.issue_orders(
        spark, flight_log, str(tmp_path / "table"), order_log, {"saa": lit("x")}, rate=1
    )
    assert sorted(row.seq - 10**15 - 1 for row in issued_df.collect()) == list(
        range(len(get_eligible_flights(small_data)))
    )
    updated_df = commands.update_flights(
        spark, flight_log, order_log, str(tmp_path / "updated")
    )
    assert (
        updated_df.filter("origin = 'order' AND (deleted OR saa = 'x')").count()
        == issued_df.count()
    )


@pytest.mark.parametrize("last_line", [1999, 2**62])
def test_order_does_not_affect_flight_published_later(spark, tmp_path, last_line):
    flight = {"fla": "pax", "kkn": 1, "knr": 1, "lsk": "L", "saa": "sch"}
    flight_log = deliver(
        tmp_path / "flights",
        [{**flight, "seq": 1, "rec_key": 1, "deleted": False}],
        LOG,
    )
    order_log = f"{tmp_path}/orders"
    commands.issue_orders(
        spark, flight_log, f"{tmp_path}/table", order_log, {"saa": lit("del")}, rate=1
    )
    feed_rows = [
        {**flight, "feed_id": feed_id, "saa": "arr", "stt_micros": 0}
        for feed_id in (0, last_line)
    ]
    feed_path = deliver(tmp_path / "feed", feed_rows, FEED)
    commands.publish_flights(
        spark, feed_path, flight_log, f"{tmp_path}/rejects", order_log
    )
    updated_df = commands.update_flights(
        spark, flight_log, order_log, f"{tmp_path}/updated"
    )
    assert sorted(updated_df.select("seq", "saa").collect()) == [
        (1, "sch"),
        (2, "del"),
        (3, "arr"),
        (4, "arr"),
    ]


def test_order_result_supersedes_flight_with_same_seq(spark, tmp_path):
    tied = [
        {"origin": origin, "seq": 5, "deleted": False, "saa": origin}
        for origin in ("flight", "order")
    ]
    log = [{**row, "rec_key": 1} for row in tied] + [
        {**row, "rec_key": 2} for row in reversed(tied)
    ]
    compacted_df = commands.compact_flights(
        spark, deliver(tmp_path / "log", log, UPDATED_LOG), f"{tmp_path}/compacted"
    )
    assert compacted_df.select("origin", "saa").collect() == [("order", "order")] * 2


def test_bulk_orders_reject_immutable_fields(spark):
    with pytest.raises(ValueError, match="knr"):
        orders.derive_orders(create_df(spark, [], LOG), {"knr": lit(1)})


def test_closure_can_span_midnight(spark):
    hours = {1: 22.99, 2: 23, 3: 24, 4: 28.99, 5: 29, 6: -0.5}
    flights_df = create_df(
        spark,
        [
            {"rec_key": key, "stt": int(hour * awkward.MICROS_PER_HOUR)}
            for key, hour in hours.items()
        ],
        LOG,
    )
    retimed = rows_of(
        orders.retime_for_closure(flights_df, timedelta(hours=23), timedelta(hours=5))
    )
    assert {
        row["rec_key"]: row["stt"] / awkward.MICROS_PER_HOUR for row in retimed
    } == {2: 29, 3: 29, 4: 29, 6: 5}


def test_run_all_stages_writes_intermediate_logs(spark, awkward_data, tmp_path):
    commands.run_all_stages(
        spark, *get_typed_log_locations(awkward_data), str(tmp_path)
    )
    valid_orders = list(
        filter(by_hand.is_valid, read_table_rows(awkward_data, "order_log"))
    )
    expected_log = by_hand.apply_orders(read_events(awkward_data))
    assert_same_rows(read_log(spark, f"{tmp_path}/valid_orders", LOG), valid_orders)
    assert_same_rows(
        read_log(spark, f"{tmp_path}/updated_flights", UPDATED_LOG), expected_log
    )
    rebuilt_df = read_model.build_read_model(
        spark, f"{tmp_path}/updated_flights", f"{tmp_path}/rebuilt"
    )
    assert_same_rows(rebuilt_df, by_hand.pairs(expected_log))


def test_read_model_includes_arrival_and_departure_tables(
    spark, awkward_data, tmp_path
):
    read_model.build_read_model(
        spark, location(awkward_data, "flight_log"), str(tmp_path)
    )
    for side, sql in [("L", LATEST_ARRIVALS_SQL), ("S", LATEST_DEPARTURES_SQL)]:
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/legs/side={side}"),
            rows_of(run_sql(awkward_data, sql)),
        )


def test_each_seq_range_is_applied_exactly_once(
    spark, awkward_data, tmp_path, as_if_large
):
    events, high_watermark = read_events(awkward_data), awkward.LEAST
    for through_seq in [-200, -199, 0, 0, -100, 150, None, None]:
        commands.apply_new_records(
            spark, *get_typed_log_locations(awkward_data), str(tmp_path), through_seq
        )
        high_watermark = max(
            high_watermark, awkward.GREATEST if through_seq is None else through_seq
        )
        expected = by_hand.current(
            by_hand.apply_orders(
                [row for row in events if row["seq"] <= high_watermark]
            )
        )
        assert_same_rows(
            KeyedTable(spark, str(tmp_path)).read(),
            select_fields(expected, *FLIGHT_STATE.names),
        )


def test_read_model_handles_overlapping_and_out_of_order_loads(
    spark, awkward_data, tmp_path
):
    flight_log = location(awkward_data, "flight_log")
    for predicate in ["seq > 100", "hash(seq) > 0", "seq > 100", "seq <= 100"]:
        read_model.load_into_read_model(
            spark, flight_log, str(tmp_path), expr(predicate)
        )
    pairs_df = KeyedTable(spark, f"{tmp_path}/pairs").read()
    assert_same_rows(
        pairs_df,
        by_hand.pairs(
            by_hand.merge_by_seq(read_table_rows(awkward_data, "flight_log"), [])
        ),
    )


def test_lookup_succeeds_with_unregistered_pair_schema(
    spark, small_data, empty_data, tmp_path
):
    read_model.load_into_read_model(
        spark, location(small_data, "flight_log"), str(tmp_path)
    )
    result_df = read_model.look_up_aircraft(
        spark, f"{tmp_path}/pairs", location(empty_data, "wire_schemas"), 1
    )
    assert result_df.select("kkn", "schema_known").collect() == [(1, False)]


def test_flight_lookup_matches_arrival_or_departure(spark, tmp_path):
    legs = {1: (5, 6), 2: (None, 5), 3: (5, 5), 4: (6, None)}
    pairs = [
        {"kkn_l": aircraft, "knr_l": arrival, "knr_s": departure, "stt_l": 0}
        for aircraft, (arrival, departure) in legs.items()
    ]
    result_df = read_model.look_up_flight(
        spark, deliver(tmp_path, pairs, PAIR), 5
    ).select("kkn", "line_l", "line_s")
    assert sorted(result_df.collect()) == [
        (aircraft, "STT_L: 1970-01-01T00:00:00Z", None) for aircraft in (1, 2, 3)
    ]


def test_unencodable_flights_are_written_to_rejects(spark, awkward_data, tmp_path):
    raw_logs.encode_flights(
        spark,
        location(awkward_data, "flight_log"),
        f"{tmp_path}/log",
        f"{tmp_path}/rejects",
    )
    expected = [
        r
        for r in read_table_rows(awkward_data, "flight_log")
        if not r["deleted"] and not by_hand.is_complete(r)
    ]
    assert_same_rows(read_log(spark, f"{tmp_path}/rejects", LOG), expected)


def test_schema_migration_is_lossless_and_idempotent(spark, awkward_data, tmp_path):
    raw_path, schemas_path = get_raw_log_locations(awkward_data)
    first_run_df = raw_logs.migrate_schemas(
        spark, raw_path, schemas_path, f"{tmp_path}/once", f"{tmp_path}/faults"
    )
    second_run_df = raw_logs.migrate_schemas(
        spark,
        f"{tmp_path}/once",
        schemas_path,
        f"{tmp_path}/twice",
        f"{tmp_path}/no_faults",
    )
    n_dead_letters = read_log(spark, f"{tmp_path}/faults", DEAD_LETTERS).count()
    n_records = sum(
        record["topic"] in ("flights", "orders")
        for record in read_table_rows(awkward_data, "wire_log")
    )
    assert first_run_df.count() + n_dead_letters == n_records
    assert_same_rows(
        second_run_df.select(*RAW_LOG.names),
        rows_of(first_run_df.select(*RAW_LOG.names)),
    )


def test_imported_raw_logs_preserve_history_for_typed_jobs(
    spark, awkward_data, tmp_path
):
    raw_logs.import_raw_logs(
        spark,
        *get_raw_log_locations(awkward_data),
        f"{tmp_path}/logs",
        f"{tmp_path}/faults",
    )
    log_paths = f"{tmp_path}/logs/topic=flights", f"{tmp_path}/logs/topic=orders"
    decoded = [
        by_hand.decode(record, awkward.schemas())
        for record in read_table_rows(awkward_data, "wire_log")
    ]
    expected = by_hand.pairs(by_hand.apply_orders(by_hand.extract_raw_events(decoded)))
    assert_same_rows(
        commands.run_all_stages(spark, *log_paths, f"{tmp_path}/out"), expected
    )


def make_raw_orders(offsets):
    payload = by_hand.order_bytes({**by_hand.NULL_FIELDS, "deleted": False})
    record = {"topic": "orders", "partition_id": 0, "rec_ts": 0, "value_bytes": payload}
    return [{**record, "log_offset": offset} for offset in offsets]


def test_resume_validation_processes_each_order_exactly_once(
    spark, awkward_data, tmp_path, monkeypatch
):
    future_timestamp = by_hand.VALID_TIMESTAMP_RANGE[-1] - awkward.MICROS_PER_HOUR
    commit = {
        "service": "validator",
        "topic": "orders",
        "partition_id": 0,
        "next_offset": 3,
    }
    commits_path = deliver(
        tmp_path / "commits", [{**commit, "committed_at": future_timestamp}], COMMITS
    )
    raw_path = deliver(tmp_path / "raw", make_raw_orders(range(5)), RAW_LOG)

    def run_validation():
        schemas_path = location(awkward_data, "wire_schemas")
        appended_df = raw_logs.resume_validation(
            spark, raw_path, schemas_path, commits_path, f"{tmp_path}/out"
        )
        return sorted(row.log_offset for row in appended_df.collect())

    def fail_on_commit(rows, log, label):
        if log.endswith("commits"):
            raise OSError("connection lost")
        return append_segment(rows, log, label)

    assert run_validation() == [3, 4]
    assert run_validation() == []
    deliver(tmp_path / "raw", make_raw_orders([5, 7]), RAW_LOG)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(raw_logs, "append_segment", fail_on_commit)
        run_validation()
    deliver(tmp_path / "raw", make_raw_orders([8]), RAW_LOG)
    assert run_validation() + run_validation() == [5, 7, 8]
    valid_df = spark.read.parquet(
        f"{tmp_path}/out/valid_orders", recursiveFileLookup=True
    )
    assert sorted(row.log_offset for row in valid_df.collect()) == [3, 4, 5, 7, 8]
