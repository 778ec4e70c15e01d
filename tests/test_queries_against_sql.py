"""Tests that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from apronlog.queries import (
    analyses,
    flights,
    orders,
    raw_logs,
    read_model,
    services,
    updates,
)
from apronlog.queries.catalog import get_all_queries
from tests.support.rows import assert_same_rows, rows_of, run_sql

CASES = [
    (flights.compact_flight_log, flights.COMPACTED_LOG_SQL),
    (flights.current_flights, flights.CURRENT_FLIGHTS_SQL),
    (flights.flight_versions, flights.FLIGHT_VERSIONS_SQL),
    (flights.flight_log_quality, flights.DAILY_DEFECTS_SQL),
    (flights.format_epoch_times, flights.LABELLED_FEED_TIMES_SQL),
    (orders.validate_orders, orders.VALID_ORDERS_SQL),
    (orders.rejected_orders, orders.REJECTED_ORDERS_SQL),
    (orders.squash_orders, orders.SQUASHED_ORDERS_SQL),
    (orders.racing_orders, orders.RACING_ORDERS_SQL),
    (orders.bulk_retime_orders, orders.NIGHT_CLOSURE_ORDERS_SQL),
    (orders.orders_from_feed, orders.FEED_DIFFERENCES_SQL),
    (updates.update_flights, updates.UPDATED_LOG_SQL),
    (updates.updated_flights, updates.UPDATED_FLIGHTS_SQL),
    (updates.incremental_update_flights, updates.UPDATED_FLIGHTS_SQL),
    (updates.flights_as_of, updates.FLIGHTS_BEFORE_APRIL_SQL),
    (updates.join_orders_asof, updates.ORDERS_AS_OF_JOIN_SQL),
    (updates.sentinel_tombstones, updates.SENTINEL_DELETIONS_SQL),
    (updates.preview_orders_on_snapshot, updates.ORDER_PREVIEWS_SQL),
    (updates.order_outcomes, updates.ORDER_OUTCOMES_SQL),
    (updates.order_field_changes, updates.FIELD_CHANGES_SQL),
    (updates.overwritten_patches, updates.REVERTED_FIELDS_SQL),
    (updates.status_transitions, updates.STATUS_TRANSITIONS_SQL),
    (read_model.latest_arrivals, read_model.LATEST_ARRIVALS_SQL),
    (read_model.latest_departures, read_model.LATEST_DEPARTURES_SQL),
    (read_model.build_leg_pairs, read_model.PAIRS_SQL),
    (read_model.incremental_leg_pairs, read_model.PAIRS_SQL),
    (read_model.command_to_query, read_model.UPDATED_PAIRS_SQL),
    (read_model.split_legs, read_model.FLIGHTS_BY_SIDE_SQL),
    (read_model.leg_changes, read_model.LEG_CHANGES_SQL),
    (read_model.pair_changes, read_model.PAIR_CHANGES_SQL),
    (read_model.live_leg_pairs, read_model.LIVE_PAIRS_SQL),
    (read_model.lookup_aircraft_times, read_model.AIRCRAFT_ONE_TIMES_SQL),
    (read_model.lookup_aircraft_bulk, read_model.LOOKUP_BY_AIRCRAFT_SQL),
    (read_model.lookup_aircraft_as_of, read_model.LOOKUP_AS_OF_REQUEST_SQL),
    (read_model.lookup_by_flight, read_model.LOOKUP_BY_FLIGHT_SQL),
    (read_model.conform_to_pair_schema, read_model.PAIR_TIME_RECORDS_SQL),
    (read_model.pair_health, read_model.PAIR_HEALTH_SQL),
    (read_model.stale_legs, read_model.STALE_LEGS_SQL),
    (read_model.reconcile_rebuilt_pairs, read_model.REBUILD_DIFFERENCES_SQL),
    (raw_logs.compact_wire_log, raw_logs.COMPACTED_RAW_FLIGHTS_SQL),
    (raw_logs.sequence_wire_log, raw_logs.ARRIVAL_ORDER_SQL),
    (raw_logs.partition_health, raw_logs.PARTITION_HEALTH_SQL),
    (raw_logs.audit_schema_ids, raw_logs.SCHEMA_USAGE_SQL),
    (raw_logs.copartition_check, raw_logs.MULTI_PARTITION_KEYS_SQL),
    (raw_logs.consumer_backlog, raw_logs.CONSUMER_LAG_SQL),
    (analyses.aircraft_turnarounds, analyses.TURNAROUNDS_SQL),
    (services.stream_validate_orders, orders.VALID_ORDERS_SQL),
    (services.stream_order_rates, services.HOURLY_ORDER_RATES_SQL),
    (services.stream_update_flights, services.ORDER_RESULTS_SQL),
    (services.stream_update_out_of_order, updates.UPDATED_FLIGHTS_SQL),
    (services.stream_current_flights, flights.CURRENT_FLIGHTS_SQL),
    (services.stream_flights_by_aircraft, services.FLIGHTS_BY_AIRCRAFT_SQL),
    (services.stream_latest_legs, read_model.LEGS_SQL),
    (services.stream_leg_pairs, read_model.PAIRS_SQL),
    (services.stream_live_leg_pairs, read_model.LIVE_PAIRS_SQL),
    (services.stream_hourly_movements, services.HOURLY_MOVEMENTS_SQL),
    (services.stream_lookup_answers, read_model.LOOKUP_AS_OF_REQUEST_SQL),
    (services.stream_command_to_query, read_model.UPDATED_PAIRS_SQL),
    (services.lookup_maintained_pairs, services.TIMES_AFTER_EACH_DELIVERY_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_sql(data_dir, sql)
    result_df = query(spark, data_dir)
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, rows_of(expected))


@pytest.mark.parametrize(
    "query",
    [
        services.stream_live_leg_pairs,
        raw_logs.resume_wire_validation,
        analyses.predict_flight_delay,
    ],
)
def test_results_are_unchanged_above_all_size_thresholds(
    spark, awkward_data, request, query
):
    expected = rows_of(query(spark, awkward_data))
    request.getfixturevalue("as_if_huge")
    assert expected
    assert_same_rows(query(spark, awkward_data), expected)


@pytest.mark.parametrize("name", get_all_queries())
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert get_all_queries()[name](spark, empty_data).collect() == []
