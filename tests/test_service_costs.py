"""The update services keep their state small and only move and store the data each batch needs."""

import pyarrow.parquet as pq
from pyspark.sql.functions import coalesce

from apronlog.model import FLIGHT, LIVE_LOG, LOG, RAW_LOG, UPDATED_LOG
from apronlog.operators import history
from apronlog.plans import updates
from apronlog.sources.logs import read_log
from apronlog.streaming import raw_services, system, updating
from apronlog.streaming.replay import catch_up, replay
from apronlog.streaming.runtime import CATCH_UP
from tests.support import by_hand
from tests.support.rows import assert_same_rows, deliver, create_df
from tests.test_late_records import flight, order, make_raw_flight
from tests.test_services import (
    write_arrivals,
    bind_flight_and_order_stream,
    bind_raw_stream,
)


def count_state_rows_written(start):
    query = start(pace=CATCH_UP)
    query.awaitTermination()
    return sum(
        operator["numRowsUpdated"]
        for progress in query.recentProgress
        for operator in progress["stateOperators"]
    )


def test_service_consuming_own_output_keeps_no_per_record_state(
    spark, tmp_path, as_if_huge
):
    start = bind_flight_and_order_stream(
        updating.start_updates, spark, tmp_path, output="flights"
    )
    orders = [order(1000 * n, 1, stt=n) for n in range(-300, 300)]
    first_batch = [flight(-(2**63), 1), *orders[:300], *orders[301::2]]
    late_orders = orders[300::2]
    for batch in (first_batch, orders):
        write_arrivals(tmp_path, batch)
        assert count_state_rows_written(start) <= 3
    results_df = read_log(spark, f"{tmp_path}/flights", LIVE_LOG).withColumn(
        "seq", coalesce("late.seq", "seq")
    )
    assert_same_rows(
        results_df.filter("origin = 'order'").drop("late"),
        by_hand.apply_orders(first_batch + late_orders)[1:],
    )


def test_batch_loads_state_only_for_flights_with_orders(spark, tmp_path):
    def record_fetched_keys(batch):
        with updating.applying(batch, batch.records, updating._IN_SEQ_ORDER):
            fetched_keys.append([row.rec_key for row in batch.earlier.collect()])

    fetched_keys = []
    log_paths = (f"{tmp_path}/flights", f"{tmp_path}/orders")
    for events in (
        [flight(n, n) for n in range(1, 50)],
        [order(60, 7)],
        [order(61, 8)],
    ):
        write_arrivals(tmp_path, events)
        updating.for_each_event_batch(
            spark, *log_paths, record_fetched_keys, f"{tmp_path}/checkpoint", CATCH_UP
        ).awaitTermination()
    assert fetched_keys == [[], [7], [8]]


def test_late_batch_materializes_only_orders(spark, tmp_path, monkeypatch):
    row_counts = []
    original_store = updating.stored_meanwhile
    monkeypatch.setattr(
        updating,
        "stored_meanwhile",
        lambda df, purpose: row_counts.append(df.count())
        or original_store(df, purpose),
    )
    first_batch = [flight(10, 1), order(12, 1, saa="del", kkn=4), order(14, 1, kkn=5)]
    second_batch = [
        flight(11, 1, fla="cgo"),
        order(13, 1, stt=9),
        *(flight(n, n) for n in range(20, 120)),
    ]
    for batch in (first_batch, second_batch):
        write_arrivals(tmp_path, batch)
        catch_up(bind_flight_and_order_stream(updating.start_updates, spark, tmp_path))
    late_df = (
        read_log(spark, f"{tmp_path}/out", LIVE_LOG)
        .filter("late.seq = 13")
        .select(UPDATED_LOG.names)
    )
    assert_same_rows(
        late_df,
        [{**flight(14, 1, fla="cgo", saa="del", kkn=5, stt=9), "origin": "order"}],
    )
    assert row_counts == [1]


def test_raw_service_keeps_no_per_record_state(spark, tmp_path):
    deliver(
        tmp_path / "raw",
        [make_raw_flight(0, offset, offset, 1) for offset in range(500)],
        RAW_LOG,
    )
    assert (
        count_state_rows_written(
            bind_raw_stream(
                raw_services.start_raw_updates, spark, tmp_path, "out", "quarantine"
            )
        )
        == 1
    )


def test_digest_builds_no_structs_before_first_sort(spark, tmp_path, capsys):
    log_df = read_log(spark, deliver(tmp_path, [flight(1, 1)], LOG), LOG)
    history.digest(updates.build_events(log_df, log_df), FLIGHT, ["seq"]).explain()
    plan_before_first_sort = capsys.readouterr().out.rpartition("Sort [")[2]
    assert (
        "FileScan" in plan_before_first_sort and "struct(" not in plan_before_first_sort
    )


def test_system_writes_zstd_compressed_files(spark, tmp_path):
    flights = [flight(1, 1, lsk="L"), flight(2, 2)]
    orders = [order(3, 2, saa="del")]
    feeds = {
        f"{tmp_path}/flights": [create_df(spark, flights, LOG)],
        f"{tmp_path}/orders": [create_df(spark, orders, LOG)],
    }
    replay(bind_flight_and_order_stream(system.start_system, spark, tmp_path), feeds)
    file_metadata = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}
