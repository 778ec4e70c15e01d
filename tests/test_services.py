"""Services produce the same output regardless of batch boundaries, redeliveries or crashes."""

import time
from functools import partial
from itertools import count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from apronlog.jobs.read_model import open_pair_table
from apronlog.model import (
    ANSWERS,
    DEAD_LETTERS,
    ENCODED_CHANGES,
    FLIGHT_STATE,
    LOG,
    PAIR,
    RAW_LOG,
    REGISTERED_SCHEMAS,
    REQUESTS,
    UPDATED_LOG,
)
from apronlog.plans import shortlists
from apronlog.queries.flights import CURRENT_FLIGHTS_SQL
from apronlog.queries.read_model import (
    LOOKUP_AS_OF_REQUEST_SQL,
    LATEST_ARRIVALS_SQL,
    LIVE_PAIRS_SQL,
    PAIRS_SQL,
)
from apronlog.queries.services import (
    HOURLY_MOVEMENTS_SQL,
    HOURLY_ORDER_RATES_SQL,
    stream_live_leg_pairs,
)
from apronlog.session import session_settings
from apronlog.sources.folders import CLEANUP_DELAY_SETTING, Folder
from apronlog.sources.keyed_table import MAX_PARTS, KeyedTable
from apronlog.sources.logs import read_log
from apronlog.streaming import (
    answering,
    ingest,
    raw_services,
    retracting,
    system,
    tables,
    updating,
    validation,
)
from apronlog.streaming.replay import catch_up
from apronlog.streaming.runtime import Pace
from tests.support import awkward, by_hand
from tests.support.rows import (
    assert_same_rows,
    deliver,
    distinct,
    create_df,
    select_fields,
    rows_of,
    run_sql,
)

TABLES = awkward.generate_tables(seed=2)
INPUT_EVENTS = by_hand.merge_by_seq(TABLES["flight_log"], TABLES["order_log"])
EXPECTED_LOG = by_hand.apply_orders(INPUT_EVENTS)
EXPECTED_RESULTS = [row for row in EXPECTED_LOG if row["origin"] == "order"]


@pytest.fixture
def crash(monkeypatch):
    """Run a service and inject a failure just before or after it publishes a batch to the given folder."""

    def run_with_failure(start, folder, published):
        original_move = Folder.move_to

        def move_and_fail(source, target):
            should_fail = (
                target.path.split("/")[-2] == folder and "batch-" in target.path
            )
            if published or not should_fail:
                original_move(source, target)
            if should_fail:
                raise OSError("power cut")

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patched.setattr(Folder, "move_to", move_and_fail)
            catch_up(start)

    return run_with_failure


def split_into_thirds(rows):
    return [
        rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3] for part in range(3)
    ]


def add_redeliveries(batches):
    """Yield each batch plus a random half of all previous rows to simulate redelivery."""
    rng, previous_rows = Random(0), []
    for batch in batches:
        yield batch + rng.sample(previous_rows, len(previous_rows) // 2)
        previous_rows += batch


def write_arrivals(tmp_path, events):
    for origin in ("flight", "order"):
        deliver(
            tmp_path / f"{origin}s",
            [row for row in events if row["origin"] == origin],
            LOG,
        )


def bind_flight_and_order_stream(
    start, spark, tmp_path, checkpoint="checkpoint", output="out"
):
    return partial(
        start,
        spark,
        *[str(tmp_path / name) for name in ("flights", "orders", output, checkpoint)],
    )


@pytest.mark.parametrize(
    ("service", "log", "table", "sql"),
    [
        (tables.start_current_flights, "flight_log", "out", CURRENT_FLIGHTS_SQL),
        (tables.start_latest_legs, "flight_log", "out/arrivals", LATEST_ARRIVALS_SQL),
        (tables.start_leg_pairs, "flight_log", "out", PAIRS_SQL),
        (retracting.start_live_pairs, "flight_log", "out", LIVE_PAIRS_SQL),
        (retracting.start_hourly_movements, "flight_log", "out", HOURLY_MOVEMENTS_SQL),
        (validation.start_order_rates, "order_log", "out", HOURLY_ORDER_RATES_SQL),
    ],
    ids=[
        "current flights",
        "latest legs",
        "pairs",
        "live pairs",
        "hourly movements",
        "order rates",
    ],
)
def test_table_matches_reference_sql_after_each_batch(
    spark, tmp_path, crash, as_if_large, service, log, table, sql
):
    start = partial(
        service, spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    )
    rows, delivered = TABLES[log], []
    for batch, published in [
        (rows[:3], None),
        (rows[3:200], False),
        (rows[200:215], True),
        (rows[215:], None),
    ]:
        deliver(tmp_path / "in", batch, LOG)
        if published is not None:
            crash(start, table.split("/")[-1], published)
        catch_up(start)
        delivered += batch
        expected = run_sql(awkward.write_tables(tmp_path, {log: delivered}), sql)
        assert_same_rows(
            KeyedTable(spark, f"{tmp_path}/{table}").read(), rows_of(expected)
        )


def test_flight_log_is_scanned_only_when_shortlist_is_exhausted(
    spark, tmp_path, monkeypatch
):
    refill_calls = []
    original_refill = retracting._refilled
    monkeypatch.setattr(
        retracting,
        "_refilled",
        lambda shortlists_df, log: refill_calls.append(log)
        or original_refill(shortlists_df, log),
    )
    start = partial(
        retracting.start_live_pairs,
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        f"{tmp_path}/checkpoint",
    )
    seq_counter = count()
    shortlist_keys = list(range(3, 3 + shortlists.LENGTH))

    def apply_changes(keys, **changes):
        flight = {"rec_ts": 0, "deleted": False, "kkn": 1, **changes}
        log = [
            {
                **flight,
                "seq": next(seq_counter),
                "rec_key": n,
                "knr": n,
                "lsk": "L" if n else "S",
            }
            for n in keys
        ]
        deliver(tmp_path / "in", log, LOG)
        catch_up(start)
        return [
            pair.knr_l for pair in KeyedTable(spark, f"{tmp_path}/out").read().collect()
        ], len(refill_calls)

    assert apply_changes([0, 1, 2, *shortlist_keys]) == (shortlist_keys[-1:], 0)
    assert apply_changes([2, *shortlist_keys[1:]], deleted=True) == (
        shortlist_keys[:1],
        0,
    )
    assert apply_changes(shortlist_keys[:1], kkn=2) == ([1], 1)
    assert apply_changes([1], kkn=None) == ([], 1)


def test_live_pairs_are_independent_of_shortlist_length(
    spark, awkward_data, as_if_huge, monkeypatch
):
    monkeypatch.setattr(shortlists, "LENGTH", 1)
    assert_same_rows(
        stream_live_leg_pairs(spark, awkward_data),
        rows_of(run_sql(awkward_data, LIVE_PAIRS_SQL)),
    )


def test_pair_table_can_be_queried_by_name(spark, tmp_path):
    paths = (
        deliver(tmp_path / "in", [], LOG),
        f"{tmp_path}/out",
        f"{tmp_path}/checkpoint",
    )
    lookup_sql = "SELECT STT_L, STT_S FROM served_pairs WHERE KKN_L = 1"
    for batch in ([], EXPECTED_LOG):
        deliver(tmp_path / "in", batch, UPDATED_LOG)
        catch_up(partial(tables.start_leg_pairs, spark, *paths, name="served_pairs"))
        expected = [
            {"STT_L": p["stt_l"], "STT_S": p["stt_s"]}
            for p in by_hand.pairs(batch)
            if p["kkn_l"] == 1
        ]
        assert_same_rows(spark.sql(lookup_sql), expected)


def test_resuming_counts_with_new_checkpoint_raises(spark, tmp_path):
    start = partial(
        retracting.start_hourly_movements,
        spark,
        deliver(tmp_path / "in", EXPECTED_LOG, LOG),
        f"{tmp_path}/out",
    )
    catch_up(partial(start, f"{tmp_path}/first"))
    with pytest.raises(ValueError, match="count twice"):
        start(f"{tmp_path}/second")


def test_pair_export_emits_each_change_exactly_once(spark, tmp_path):
    pair_table = open_pair_table(spark, f"{tmp_path}/pairs")
    start_export = partial(
        raw_services.start_pair_export,
        spark,
        f"{tmp_path}/pairs",
        f"{tmp_path}/out",
        f"{tmp_path}/cp",
    )
    catch_up(start_export)
    for commit in range(MAX_PARTS + 2):
        pair_table.upsert(
            create_df(spark, [{"kkn_l": 1, "knr_l": commit}], PAIR),
            f"change-{commit}",
            expr("knr_l = 3"),
        )
        if commit in (1, MAX_PARTS + 1):
            catch_up(start_export)
    encoded_values = {
        n: by_hand.encode_pair({"knr_l": n}) for n in range(MAX_PARTS + 2)
    }
    exported = read_log(spark, f"{tmp_path}/out", ENCODED_CHANGES).collect()
    assert sorted(exported) == [
        (n, by_hand.key_bytes(1), None if n == 3 else value)
        for n, value in encoded_values.items()
    ]


def test_updates_are_appended_exactly_once(spark, tmp_path, crash, as_if_large):
    start = bind_flight_and_order_stream(updating.start_updates, spark, tmp_path)
    for batch, crash_folder in zip(
        add_redeliveries(split_into_thirds(INPUT_EVENTS)), ["journal", "out", "journal"]
    ):
        write_arrivals(tmp_path, batch)
        crash(start, crash_folder, published=False)
        catch_up(start)
    assert_same_rows(read_log(spark, f"{tmp_path}/out", UPDATED_LOG), EXPECTED_RESULTS)


def test_order_applies_to_flight_with_same_seq_from_earlier_batch(spark, tmp_path):
    common_fields = {
        **by_hand.NULL_FIELDS,
        "seq": 5,
        "rec_ts": 0,
        "rec_key": 1,
        "deleted": False,
    }
    flight = {**common_fields, "origin": "flight", "fla": "pax"}
    order = {**common_fields, "origin": "order", "saa": "del"}
    for batch in ([flight], [order], [flight, order]):
        write_arrivals(tmp_path, batch)
        catch_up(bind_flight_and_order_stream(updating.start_updates, spark, tmp_path))
    assert_same_rows(
        read_log(spark, f"{tmp_path}/out", UPDATED_LOG), [{**order, "fla": "pax"}]
    )


def test_orders_arriving_before_all_flights_are_applied(spark, tmp_path):
    reversed_events = sorted(
        INPUT_EVENTS, key=lambda row: (row["origin"], row["seq"]), reverse=True
    )
    for batch in add_redeliveries(split_into_thirds(reversed_events)):
        write_arrivals(tmp_path, batch)
        catch_up(
            bind_flight_and_order_stream(
                updating.start_unordered_updates, spark, tmp_path
            )
        )
    assert_same_rows(
        KeyedTable(spark, f"{tmp_path}/out").read(),
        select_fields(by_hand.current(EXPECTED_LOG), *FLIGHT_STATE.names),
    )


def test_system_recovers_from_crash_at_each_stage(spark, tmp_path, crash):
    start = bind_flight_and_order_stream(system.start_system, spark, tmp_path)
    for batch, crash_folder in zip(
        split_into_thirds(INPUT_EVENTS), ["valid_orders", "updated_flights", "pairs"]
    ):
        write_arrivals(tmp_path, batch)
        crash(start, crash_folder, published=False)
        catch_up(start)
    valid_orders = [
        row
        for row in INPUT_EVENTS
        if row["origin"] == "order" and by_hand.is_valid(row)
    ]
    assert_same_rows(
        read_log(spark, f"{tmp_path}/out/valid_orders", LOG),
        select_fields(valid_orders, *LOG.names),
    )
    assert_same_rows(
        read_log(spark, f"{tmp_path}/out/updated_flights", UPDATED_LOG),
        EXPECTED_RESULTS,
    )
    assert_same_rows(
        KeyedTable(spark, f"{tmp_path}/out/pairs").read(), by_hand.pairs(EXPECTED_LOG)
    )


def test_service_consuming_own_output_emits_no_duplicates_after_checkpoint_loss(
    spark, tmp_path
):
    for batch, checkpoint in zip(
        [*split_into_thirds(INPUT_EVENTS), []], ["first", "first", "second", "second"]
    ):
        write_arrivals(tmp_path, batch)
        catch_up(
            bind_flight_and_order_stream(
                updating.start_updates, spark, tmp_path, checkpoint, output="flights"
            )
        )
    assert_same_rows(
        read_log(spark, f"{tmp_path}/flights", UPDATED_LOG).filter("origin = 'order'"),
        EXPECTED_RESULTS,
    )


def test_separate_services_stay_active_and_propagate_order_to_pair_table(
    spark, tmp_path
):
    def wait_for_status(status):
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and all(query.isActive for query in queries):
            if KeyedTable(spark, f"{tmp_path}/out/pairs").read().select(
                "saa_s"
            ).collect() == [(status,)]:
                return True
            time.sleep(0.5)
        return False

    flight = {"origin": "flight", "rec_ts": 0, "deleted": False, "kkn": 1, "saa": "sch"}
    write_arrivals(
        tmp_path,
        [
            {**flight, "seq": n, "rec_key": n, "knr": n, "lsk": "LS"[n - 1]}
            for n in (1, 2)
        ],
    )
    queries = bind_flight_and_order_stream(
        system.start_separate_services, spark, tmp_path
    )(pace=Pace(interval="200 milliseconds"))
    try:
        assert wait_for_status("sch")
        deliver(
            tmp_path / "orders",
            [{"seq": 3, "rec_ts": 0, "rec_key": 2, "deleted": False, "saa": "del"}],
            LOG,
        )
        assert wait_for_status("del")
    finally:
        for query in queries:
            query.stop()


def test_cleanup_bounds_folder_count_of_running_service(spark, tmp_path):
    start = partial(
        retracting.start_live_pairs,
        spark,
        deliver(tmp_path / "in", [], LOG),
        f"{tmp_path}/out",
    )
    with session_settings(spark, {CLEANUP_DELAY_SETTING: "0"}):
        queries = start(f"{tmp_path}/checkpoint", Pace(interval="0 seconds"))
    try:
        for n in range(6):
            record = {
                "seq": n,
                "rec_ts": 0,
                "rec_key": n,
                "deleted": False,
                "kkn": 1,
                "knr": n,
                "lsk": "LS"[n % 2],
            }
            deliver(tmp_path / "in", [record], LOG)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert KeyedTable(spark, f"{tmp_path}/out").read().select(
        "knr_l", "knr_s"
    ).collect() == [(4, 5)]
    for log in ("notices", "flights/journal", "aircraft/journal"):
        assert len(Folder(spark, f"{tmp_path}/checkpoint/{log}").names()) <= 3


def test_max_bytes_limits_batch_size(spark, tmp_path):
    for batch in split_into_thirds(TABLES["order_log"]):
        deliver(tmp_path / "in", batch, LOG)
    trigger = Pace(catch_up=True, max_bytes=1)
    query = validation.start_validation(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint", trigger
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert_same_rows(
        read_log(spark, f"{tmp_path}/out", LOG),
        list(filter(by_hand.is_valid, TABLES["order_log"])),
    )


def test_each_request_is_answered_exactly_once(spark, tmp_path, crash, as_if_large):
    events = sorted(
        TABLES["flight_log"] + TABLES["lookup_requests"],
        key=lambda r: (r["seq"], "request_id" in r),
    )
    paths = [
        f"{tmp_path}/{name}" for name in ("flights", "requests", "out", "checkpoint")
    ]
    start = partial(answering.start_answering, spark, *paths)
    for batch, published in zip(
        add_redeliveries(split_into_thirds(events)), [False, True, False]
    ):
        deliver(
            tmp_path / "flights", [row for row in batch if "request_id" not in row], LOG
        )
        deliver(
            tmp_path / "requests",
            [row for row in batch if "request_id" in row],
            REQUESTS,
        )
        crash(start, "out", published)
        catch_up(start)
    expected = run_sql(awkward.write_tables(tmp_path, TABLES), LOOKUP_AS_OF_REQUEST_SQL)
    assert_same_rows(
        read_log(spark, f"{tmp_path}/out", ANSWERS).drop("seq"), rows_of(expected)
    )


def bind_raw_stream(start, spark, tmp_path, *outputs):
    schemas_path = deliver(
        tmp_path / "schemas", TABLES["wire_schemas"], REGISTERED_SCHEMAS
    )
    return partial(
        start,
        spark,
        f"{tmp_path}/raw",
        schemas_path,
        *[f"{tmp_path}/{name}" for name in (*outputs, "cp")],
    )


def test_each_raw_record_is_ingested_exactly_once(spark, tmp_path, crash, as_if_large):
    start = bind_raw_stream(ingest.start_ingest, spark, tmp_path, "out")
    records = [record for record in TABLES["wire_log"] if record["topic"] != "pairs"]
    for batch, crash_folder in zip(
        add_redeliveries(split_into_thirds(records)),
        ["orders", "journal", "quarantine"],
    ):
        deliver(tmp_path / "raw", batch, RAW_LOG)
        crash(start, crash_folder, published=False)
        catch_up(start)
    key_columns = ["topic", "partition_id", "log_offset"]
    assert_same_rows(
        ingest.read_ingested_records(spark, f"{tmp_path}/out").select(key_columns),
        distinct(select_fields(records, *key_columns)),
    )


def test_order_from_lagging_partition_is_applied_on_arrival(spark, tmp_path):
    def make_record(topic, offset, timestamp, key, value):
        return dict(
            zip(
                RAW_LOG.names,
                [topic, 0, offset, timestamp, by_hand.key_bytes(key), value],
            )
        )

    flight = {"deleted": False, "fla": "pax", "kkn": 1, "saa": "sch", "stt": 0}
    encoded = {
        n: by_hand.flight_bytes({**flight, "knr": n, "lsk": leg_type})
        for n, leg_type in [(1, "L"), (2, "S")]
    }
    order = make_record(
        "orders",
        0,
        99,
        2,
        by_hand.order_bytes({**by_hand.NULL_FIELDS, "deleted": False, "saa": "del"}),
    )
    start = bind_raw_stream(
        raw_services.start_raw_system, spark, tmp_path, "out", "quarantine"
    )
    for batch in (
        [make_record("flights", n, 100, n, value) for n, value in encoded.items()],
        [order],
    ):
        deliver(tmp_path / "raw", batch, RAW_LOG)
        catch_up(start)
    assert KeyedTable(spark, f"{tmp_path}/out/pairs").read().select(
        "saa_l", "saa_s"
    ).collect() == [("sch", "del")]


def test_raw_system_recovers_from_crash_at_each_stage(spark, tmp_path, crash):
    start = bind_raw_stream(
        raw_services.start_raw_system, spark, tmp_path, "out", "quarantine"
    )
    decoded = by_hand.sort_by_log_time(
        [by_hand.decode(r, TABLES["wire_schemas"]) for r in TABLES["wire_log"]]
    )
    for batch, crash_folder in zip(
        add_redeliveries(split_into_thirds(decoded)),
        ["clocks", "updated_flights", "writes"],
    ):
        deliver(tmp_path / "raw", batch, RAW_LOG)
        crash(start, crash_folder, published=False)
        catch_up(start)

    def assert_encoded(log, rows, encode):
        columns = ["partition_id", "log_offset", "key_bytes", "value_bytes"]
        expected = [
            {**row, "value_bytes": encode(row)}
            for row in rows
            if row["origin"] == "order"
        ]
        assert_same_rows(
            read_log(spark, f"{tmp_path}/out/{log}", RAW_LOG).select(columns),
            select_fields(expected, *columns),
        )

    events = by_hand.extract_raw_events(decoded)
    assert_encoded(
        "valid_orders", filter(by_hand.is_valid, events), by_hand.order_bytes
    )
    assert_encoded(
        "updated_flights", by_hand.apply_orders(events), by_hand.flight_bytes
    )
    dead_letters = [row for row in decoded if row["fault"] and row["topic"] != "pairs"]
    assert_same_rows(
        read_log(spark, f"{tmp_path}/quarantine", DEAD_LETTERS),
        select_fields(dead_letters, *DEAD_LETTERS.names),
    )
    assert_same_rows(
        KeyedTable(spark, f"{tmp_path}/out/pairs").read(),
        by_hand.pairs(by_hand.apply_orders(events)),
    )
