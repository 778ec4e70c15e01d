"""Worked example of 22 records, each covering one rule, with hand-computed expected results."""

from datetime import timedelta

import pytest

from apronlog.model import FEED, LOG, PAIR, REQUESTS, UPDATED_LOG
from apronlog.plans import (
    flights,
    leg_audits,
    legs,
    lookups,
    orders,
    rotations,
    updates,
)
from tests.support.by_hand import FIELDS
from tests.support.rows import assert_same_rows, create_df, rows_of

NEW_YEAR_MICROS = 1_735_689_600_000_000

# F is a flight, T a tombstone and O an order, followed by the key and the six fields.
ARRIVALS = """
     1 F 1 pax 1 1 L sch 10:00  one leg makes no pair
     2 F 2 pax 1 2 S sch 11:00  the first pair
     3 F 3 cgo 0 3 L sch 12:00  aircraft 0 is ordinary
     4 F 4 pax - 4 S sch 13:00  without an aircraft it reaches no leg
     5 F 0 pax 2 0 L sch 14:00  flight id 0
     6 O 1 -   - - - del -      a sparse order
     7 O 1 -   - - - -   10:30  builds on the one before
     8 O 2 -   - - N -   -      an unknown side
     9 O 2 -   - 2 - del -      sets the flight id, if only to the key
    10 O 9 -   - - - del -      comes before its flight
    11 F 9 pax 1 9 S sch 09:00  wins despite its earlier time
    12 O 3 -   - - S -   -      one flight becomes both legs
    13 O 0 -   - - - del -      deletes the flight with id 0
    14 O 0 -   - - - arr -      finds it gone
    15 O 4 -   2 - - -   -      pairs with the deleted flight
    16 O 2 -   - - - -   -      an empty order makes the flight the latest again
    17 T 9 -   - - - -   -      a tombstone
    18 O 9 -   - - - del -      finds it gone
    19 F 1 pax - 1 L new 15:00  a whole record takes the aircraft away
    20 O 1 cgo - - - -   -      must not bring it back
    21 O 2 -   - - l -   -      the wrong case
    22 O - -   - - - del -      has no key
"""

EXPECTED_ORDER_RESULTS = """
     6 F 1 pax 1 1 L del 10:00
     7 F 1 pax 1 1 L del 10:30
    12 F 3 cgo 0 3 S sch 12:00
    13 T 0 -   - - - -   -
    15 F 4 pax 2 4 S sch 13:00
    16 F 2 pax 1 2 S sch 11:00
    20 F 1 cgo - 1 L new 15:00
"""

EXPECTED_PAIRS = """
    0 cgo 3 L sch 12:00  0 cgo 3 S sch 12:00
    1 pax 1 L del 10:30  1 pax 2 S sch 11:00
    2 pax 0 L sch 14:00  2 pax 4 S sch 13:00
"""


def cell(text):
    if ":" in text:
        hours, minutes = map(int, text.split(":"))
        return NEW_YEAR_MICROS + (60 * hours + minutes) * 60_000_000
    return None if text == "-" else int(text) if text.isdigit() else text


def records(listing, record_types):
    parsed_rows = [
        [cell(text) for text in line.split()[:9]]
        for line in listing.strip().splitlines()
    ]
    return [
        {
            "seq": seq,
            "rec_ts": NEW_YEAR_MICROS - seq,
            "rec_key": key,
            "deleted": record_type == "T",
            **dict(zip(FIELDS, values)),
        }
        for seq, record_type, key, *values in parsed_rows
        if record_type in record_types
    ]


@pytest.fixture
def logs(spark):
    return create_df(spark, records(ARRIVALS, "FT"), LOG), create_df(
        spark, records(ARRIVALS, "O"), LOG
    )


@pytest.fixture
def updated(spark):
    flight_rows = [{**row, "origin": "flight"} for row in records(ARRIVALS, "FT")]
    return create_df(
        spark,
        flight_rows
        + [{**row, "origin": "order"} for row in records(EXPECTED_ORDER_RESULTS, "FT")],
        UPDATED_LOG,
    )


def collect_sorted_seqs(df):
    return sorted(row.seq for row in df.collect())


def test_invalid_orders_are_rejected(logs):
    assert collect_sorted_seqs(orders.rejected(logs[1])) == [8, 9, 21]
    assert orders.valid(logs[1]).count() == 11


def test_updated_log(logs, updated, at_any_size):
    assert_same_rows(updates.build_updated_log(*logs), rows_of(updated))


def test_classifies_order_outcomes(logs, at_any_size):
    expected = {
        "changed": [6, 7, 12, 15, 20],
        "unchanged": [16],
        "rejected": [8, 9, 21],
        "too_early": [10],
        "deleted_flight": [13],
        "flight_gone": [14, 18],
        "no_key": [22],
    }
    actual = {
        row.seq: row.outcome for row in updates.classify_order_outcomes(*logs).collect()
    }
    assert actual == {
        seq: outcome for outcome, seqs in expected.items() for seq in seqs
    }


def test_current_flights_and_compaction(logs, updated):
    assert collect_sorted_seqs(flights.current(updated)) == [12, 15, 16, 20]
    assert collect_sorted_seqs(flights.compacted(updated)) == [12, 13, 15, 16, 17, 20]
    assert collect_sorted_seqs(
        updates.compute_final_states(*logs).filter("NOT deleted")
    ) == [12, 15, 16, 20]


def test_leg_pairs(updated):
    expected = [
        dict(zip(PAIR.names, map(cell, line.split())))
        for line in EXPECTED_PAIRS.strip().splitlines()
    ]
    assert_same_rows(legs.pairs(updated), expected)
    leg_dfs = [legs.latest_legs(legs.filter_by_side(updated, side)) for side in "LS"]
    assert_same_rows(legs.join_legs(*leg_dfs), expected)


def test_pair_changelog(updated, at_any_size):
    changes = {
        row.seq: (row.knr_l, row.knr_s)
        for row in legs.build_pair_changelog(updated).collect()
    }
    assert changes == {
        2: (1, 2),
        6: (1, 2),
        7: (1, 2),
        11: (1, 9),
        12: (3, 3),
        15: (0, 4),
        16: (1, 2),
    }
    assert [
        row.kkn_l for row in legs.build_pair_changelog(updated).orderBy("seq").collect()
    ] == [1, 1, 1, 1, 0, 2, 1]


def test_current_flights_have_no_live_pairs(updated):
    assert legs.live_pairs(updated).collect() == []


def test_aircraft_times_lookup(updated):
    (result,) = lookups.get_aircraft_times(legs.pairs(updated), 1).collect()
    assert (result.line_l, result.line_s) == (
        "STT_L: 2025-01-01T10:30:00Z",
        "STT_S: 2025-01-01T11:00:00Z",
    )
    assert lookups.get_aircraft_times(legs.pairs(updated), 5).collect() == []


def assert_rows_match_listing(df, columns, listing):
    """Assert that the given ``columns`` of ``df`` match the semicolon-separated rows in ``listing``."""
    expected = [
        dict(zip(columns.split(), map(cell, entry.split()), strict=True))
        for entry in listing.split(";")
    ]
    assert_same_rows(df.select(columns.split()), expected)


def test_as_of_matches_and_sentinel_deletions(logs):
    expected_matches = "6 1; 7 1; 12 3; 13 5; 14 5; 15 4; 16 2; 20 19"
    assert_rows_match_listing(
        updates.match_as_of(*logs), "order_seq flight_seq", expected_matches
    )
    assert_rows_match_listing(
        updates.find_sentinel_deletions(*logs),
        "flight_seq rec_key tombstone_seq n_dropped",
        "5 0 13 1",
    )


def test_field_changes_and_status_transitions(logs):
    changes_df = updates.get_field_changes(*logs)
    assert_rows_match_listing(
        changes_df, "seq field_name", "6 saa; 7 stt; 12 lsk; 15 kkn; 20 fla"
    )
    assert_rows_match_listing(
        changes_df.filter("seq IN (6, 12, 20)"),
        "old_value new_value",
        "sch del; L S; pax cgo",
    )
    expected_transitions = "sch del 1 0 1; del new 0 1 1"
    assert_rows_match_listing(
        updates.count_status_transitions(*logs),
        "saa_from saa_to n_by_order n_by_flight n_keys",
        expected_transitions,
    )


def test_republished_flight_overwrites_patches(spark, logs):
    republished_df = create_df(spark, records("8 F 1 pax 1 1 L sch 10:30", "F"), LOG)
    overwritten_df = updates.find_overwritten_patches(
        logs[0].union(republished_df), logs[1]
    )
    assert_rows_match_listing(
        overwritten_df, "flight_seq field_name order_seq", "8 saa 6"
    )


def test_order_merging_race_detection_and_hourly_rates(logs):
    expected_merged = "0 2 14 - arr -; 1 3 20 cgo del 10:30; 2 1 16 - - -; 3 1 12 - - -; 4 1 15 - - -; 9 2 18 - del -"
    assert_rows_match_listing(
        orders.merge_orders_per_flight(logs[1]),
        "rec_key n_orders last_seq fla saa stt",
        expected_merged,
    )
    racing_df = orders.find_racing_orders(logs[1], timedelta(microseconds=5))
    assert_rows_match_listing(
        racing_df, "first_seq second_seq fields_at_risk", "6 7 saa"
    )
    assert_rows_match_listing(
        orders.compute_hourly_rates(logs[1]), "n_orders n_rejected", "14 3"
    )


def test_derives_orders_from_feed(spark, logs):
    feed_rows = [(1, 2, "cnx"), (2, 2, "del"), (3, 3, "sch"), (4, 9, "del")]
    feed_df = create_df(
        spark, [dict(zip(("feed_id", "knr", "saa"), row)) for row in feed_rows], FEED
    )
    assert_rows_match_listing(
        orders.derive_orders_from_feed(feed_df, flights.current(logs[0])),
        "rec_key feed_id fla saa",
        "2 2 - del",
    )


def test_flight_version_history_and_daily_defects(logs):
    expected_versions = (
        "0 1 5 -; 1 1 1 19; 1 2 19 -; 2 1 2 -; 3 1 3 -; 4 1 4 -; 9 1 11 17"
    )
    assert_rows_match_listing(
        flights.build_version_history(logs[0]),
        "rec_key version_no from_seq to_seq",
        expected_versions,
    )
    assert_rows_match_listing(
        flights.count_daily_defects(logs[0]),
        "n_records n_tombstones n_no_aircraft n_sentinel",
        "8 1 2 1",
    )


def test_leg_changelog(logs):
    expected = "1 1 L 1; 2 1 S 2; 3 0 L 3; 5 2 L 0; 11 1 S 9"
    assert_rows_match_listing(
        legs.build_leg_changelog(logs[0]), "seq kkn_key lsk_agg knr_agg", expected
    )


def test_audits_detect_read_model_inconsistencies(updated):
    assert_rows_match_listing(
        leg_audits.pair_health(updated),
        "kkn verdict",
        "0 same_flight; 1 ok; 2 departure_first",
    )
    expected_stale = "0 L 3 other_side; 1 L 1 other_aircraft; 2 L 0 deleted"
    assert_rows_match_listing(
        leg_audits.find_stale_legs(updated), "kkn lsk rec_key reason", expected_stale
    )
    assert_rows_match_listing(
        leg_audits.find_rebuild_differences(updated.filter("seq <= 16")),
        "kkn verdict",
        "0 lost; 2 lost",
    )


def test_finds_single_turnaround_before_aircraft_is_unassigned(updated):
    turnarounds_df = rotations.find_turnarounds(updated.filter("seq <= 16"))
    assert_rows_match_listing(
        turnarounds_df,
        "kkn arrival_key departure_key ground_micros",
        "1 1 2 1800000000",
    )


def test_lookup_requests(spark, updated):
    request_rows = [
        (1, 1, 1, None),
        (2, 11, 1, None),
        (3, 30, 5, None),
        (4, 30, None, 3),
        (5, 30, None, 2),
        (6, 30, None, 9),
    ]
    requests_df = create_df(
        spark,
        [
            dict(zip(("request_id", "seq", "kkn", "knr"), request))
            for request in request_rows
        ],
        REQUESTS,
    )
    columns = "request_id stt_l stt_s"
    pairs_df = legs.pairs(updated)
    assert_rows_match_listing(
        lookups.lookup_by_aircraft(requests_df, pairs_df),
        columns,
        "1 10:30 11:00; 2 10:30 11:00; 3 - -",
    )
    assert_rows_match_listing(
        lookups.lookup_as_of_request(
            lookups.union_writes_and_requests(updated, requests_df)
        ),
        columns,
        "1 - -; 2 10:30 09:00; 3 - -",
    )
    assert_rows_match_listing(
        lookups.by_flight(requests_df, pairs_df),
        "request_id kkn matched",
        "4 0 both; 5 1 S",
    )
