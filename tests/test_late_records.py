"""Tests that services lose no data when inputs advance independently and can bootstrap from a compacted log."""

import pytest

from apronlog.model import LIVE_LOG, LIVE_RAW_LOG, RAW_LOG, UPDATED_LOG
from apronlog.plans import flights
from apronlog.queries import services
from apronlog.queries.dataset import read_typed_logs
from apronlog.sources.keyed_table import KeyedTable
from apronlog.sources.logs import read_log
from apronlog.streaming import raw_services, system, updating
from apronlog.streaming.replay import catch_up, split_by_seq
from apronlog.streaming.runtime import CATCH_UP, Pace, start_stages
from tests.support import by_hand
from tests.support.by_hand import FIELDS, NULL_FIELDS
from tests.support.rows import (
    assert_same_rows,
    deliver,
    select_fields,
    rows_of,
    read_table_rows,
)
from tests.test_services import (
    INPUT_EVENTS,
    EXPECTED_RESULTS,
    TABLES,
    write_arrivals,
    bind_flight_and_order_stream,
    bind_raw_stream,
    split_into_thirds,
)

APRIL_FIRST_MICROS = int(services.START_OF_APRIL.timestamp()) * 1_000_000
BOUNDED_TRIGGER = Pace(catch_up=True, max_bytes=1)


def flight(seq, key, **fields):
    payload = {
        "fla": "pax",
        "kkn": 1,
        "knr": key,
        "lsk": "S",
        "saa": "sch",
        "stt": 0,
        **fields,
    }
    return {
        "origin": "flight",
        "seq": seq,
        "rec_ts": 0,
        "rec_key": key,
        "deleted": False,
        **payload,
    }


def order(seq, key, **fields):
    return {**flight(seq, key), "origin": "order", **NULL_FIELDS, **fields}


def make_raw_flight(partition, offset, timestamp, key, **fields):
    value = by_hand.flight_bytes(flight(0, key, **fields))
    return dict(
        zip(
            RAW_LOG.names,
            ["flights", partition, offset, timestamp, by_hand.key_bytes(key), value],
        )
    )


def read_pairs(spark, path, *columns):
    return KeyedTable(spark, str(path)).read().select(*columns).collect()


def test_late_orders_apply_to_current_flight_state(spark, data_dir):
    flight_rows = read_table_rows(data_dir, "flight_log")
    order_rows = read_table_rows(data_dir, "order_log")
    on_time_orders, late_orders = (
        [row for row in order_rows if (row["rec_ts"] >= APRIL_FIRST_MICROS) == is_late]
        for is_late in (False, True)
    )
    expected_log = by_hand.apply_orders(
        by_hand.merge_by_seq(flight_rows, on_time_orders)
        + by_hand.merge_by_seq([], late_orders)
    )
    expected = select_fields(
        [row for row in expected_log if row["origin"] == "order"],
        "seq",
        "rec_key",
        "deleted",
        *FIELDS,
    )
    assert on_time_orders and late_orders
    assert_same_rows(services.stream_apply_late_orders(spark, data_dir), expected)


def test_separate_services_handle_orders_lagging_behind_flights(spark, data_dir):
    (first_flights, second_flights), (on_time_orders, late_orders) = (
        map(rows_of, log) for log in split_by_seq(*read_typed_logs(spark, data_dir))
    )
    events = by_hand.merge_by_seq(
        first_flights + second_flights, on_time_orders
    ) + by_hand.merge_by_seq([], late_orders)
    expected = by_hand.pairs(
        sorted(
            by_hand.apply_orders_with_positions(events), key=lambda row: row["position"]
        )
    )
    assert_same_rows(services.stream_services_with_feedback(spark, data_dir), expected)


def test_order_is_not_lost_when_update_service_polls_before_validator(spark, tmp_path):
    write_arrivals(
        tmp_path,
        [
            flight(1, 1, lsk="L"),
            flight(2, 2, kkn=2),
            order(3, 2, kkn=1),
            flight(4, 2, kkn=2),
        ],
    )
    validate, update, pair = bind_flight_and_order_stream(
        system.separate_services, spark, tmp_path
    )(CATCH_UP)
    start_stages(CATCH_UP, update, validate, update, pair)
    assert read_pairs(spark, tmp_path / "out/pairs", "kkn_l", "knr_l", "knr_s") == [
        (1, 1, 2)
    ]


def test_late_records_apply_cumulatively_and_redelivery_is_idempotent(spark, tmp_path):
    batches = [
        [flight(9, 1)],
        [order(7, 1, saa="del")],
        [order(5, 1, saa="cnx"), order(7, 1, saa="del")],
    ]
    batches[0] += [flight(10, 2), order(12, 2, saa="brd")]
    batches[1] += [flight(11, 2, fla="cgo"), order(13, 2, stt=5)]
    for batch in batches:
        write_arrivals(tmp_path, batch)
        catch_up(bind_flight_and_order_stream(updating.start_updates, spark, tmp_path))
    results_df = read_log(spark, f"{tmp_path}/out", LIVE_LOG)
    assert sorted(results_df.selectExpr("seq", "nvl(late.seq, seq)").collect()) == [
        (9, 5),
        (9, 7),
        (12, 12),
        (13, 13),
    ]
    current_df = flights.current(
        results_df.union(read_log(spark, f"{tmp_path}/flights", LIVE_LOG))
    )
    assert sorted(current_df.select("rec_key", "fla", "saa").collect()) == [
        (1, "pax", "cnx"),
        (2, "cgo", "brd"),
    ]


def test_order_arriving_after_its_result_is_not_reapplied(spark, tmp_path):
    result = {**flight(3, 1, saa="del"), "origin": "order"}
    deliver(tmp_path / "flights", [result, flight(4, 1, saa="dep")], UPDATED_LOG)
    for batch in ([], [order(3, 1, saa="del")]):
        write_arrivals(tmp_path, batch)
        catch_up(bind_flight_and_order_stream(updating.start_updates, spark, tmp_path))
    assert read_log(spark, f"{tmp_path}/out", LIVE_LOG).isEmpty()


def test_raw_flights_are_ordered_correctly_across_batches(spark, tmp_path):
    first_batch = [
        make_raw_flight(0, 0, 10, 1, lsk="L"),
        make_raw_flight(0, 5, 200, 2),
        make_raw_flight(2, 0, 10, 5, kkn=2, lsk="L"),
    ]
    lagging_partition_record = make_raw_flight(1, 0, 100, 3)
    earlier_offset_record = make_raw_flight(0, 4, 150, 4, kkn=2)
    start = bind_raw_stream(
        raw_services.start_raw_system, spark, tmp_path, "out", "quarantine"
    )
    for batch in (first_batch, [lagging_partition_record, earlier_offset_record]):
        deliver(tmp_path / "raw", batch, RAW_LOG)
        catch_up(start)
    assert sorted(read_pairs(spark, tmp_path / "out/pairs", "kkn_l", "knr_s")) == [
        (1, 2),
        (2, 4),
    ]


def test_max_bytes_splits_batches_without_changing_results(spark, tmp_path):
    start = bind_flight_and_order_stream(updating.start_updates, spark, tmp_path)
    first_chunk, *remaining_chunks = split_into_thirds(INPUT_EVENTS)
    for chunks in ([first_chunk], reversed(remaining_chunks)):
        for chunk in chunks:
            write_arrivals(tmp_path, chunk)
        assert len(start(pace=BOUNDED_TRIGGER).recentProgress) > 3
    assert len(list((tmp_path / "out").glob("batch-*"))) == 6
    assert_same_rows(read_log(spark, f"{tmp_path}/out", UPDATED_LOG), EXPECTED_RESULTS)
    with pytest.raises(ValueError, match="as it began"):
        start(pace=CATCH_UP)


def test_max_bytes_does_not_change_pairs_from_raw_logs(spark, tmp_path):
    deliver(tmp_path / "raw", TABLES["wire_log"], RAW_LOG)
    bind_raw_stream(
        raw_services.start_raw_system, spark, tmp_path, "out", "quarantine"
    )(pace=BOUNDED_TRIGGER)
    decoded = [
        by_hand.decode(record, TABLES["wire_schemas"]) for record in TABLES["wire_log"]
    ]
    expected_log = by_hand.apply_orders(by_hand.extract_raw_events(decoded))
    assert len(list((tmp_path / "out/updated_flights").glob("batch-*"))) == 3
    results_df = read_log(spark, f"{tmp_path}/out/updated_flights", LIVE_RAW_LOG)
    assert results_df.filter("result_at.late IS NOT NULL").isEmpty()
    assert_same_rows(
        KeyedTable(spark, f"{tmp_path}/out/pairs").read(), by_hand.pairs(expected_log)
    )
