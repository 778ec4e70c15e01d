"""Test connected components against a reference, estimates against exact results, and models on held-out flights."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random
from statistics import median

import pytest

from apronlog.operators import effects
from apronlog.operators.components import component_roots
from apronlog.plans import capacity
from apronlog.queries import analyses
from tests.support import awkward, by_hand
from tests.support.rows import (
    assert_same_rows,
    select_fields,
    rows_of,
    run_sql,
    read_table_rows,
)

DAY, MINUTE = 86_400_000_000, 60_000_000
CUTOFF_MICROS = int(analyses.TRAINING_CUTOFF.timestamp()) * 1_000_000


def micros_to_date(micros):
    return date(1970, 1, 1) + timedelta(days=micros // DAY)


def test_swap_groups(spark, data_dir):
    assignments = [
        row
        for row in read_table_rows(data_dir, "flight_log")
        if not row["deleted"] and row["kkn"] is not None
    ]
    aircraft_by_flight = {
        row["rec_key"]: row["kkn"] for row in assignments if row["rec_key"]
    }
    roots = by_hand.find_connected_components(
        {
            (row["kkn"], aircraft_by_flight.get(row["rec_key"], row["kkn"]))
            for row in assignments
        }
    )
    sizes = Counter(roots.values())
    expected = [
        {"kkn": aircraft, "group_id": root, "group_size": sizes[root]}
        for aircraft, root in roots.items()
    ]
    assert_same_rows(analyses.aircraft_swap_groups(spark, data_dir), expected)


def test_connected_components_of_long_chains_and_hubs(spark):
    shuffled_nodes = Random(0).sample(range(300), 300)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(node, node + 1) for node in range(1000, 1300)],
    ]
    edges += [(9999, leaf) for leaf in range(2000, 2200)] + [
        (-1, -2),
        (-2, -1),
        (-7, -7),
    ]
    roots_df = component_roots(
        spark.createDataFrame(edges, "one BIGINT, other BIGINT"), "one", "other"
    )
    assert sorted(roots_df.collect()) == sorted(
        (n, root)
        for n, root in by_hand.find_connected_components(edges).items()
        if n != root
    )


@pytest.fixture(params=["medium_data", "awkward_data"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_daily_activity(spark, tables):
    rows_by_day = defaultdict(list)
    for row in read_table_rows(tables, "flight_log") + read_table_rows(
        tables, "order_log"
    ):
        rows_by_day[micros_to_date(row["rec_ts"])].append(row)
    estimates = sorted(
        rows_of(analyses.approx_daily_activity(spark, tables)),
        key=lambda row: row["log_day"],
    )
    assert [(row["log_day"], row["n_rows"]) for row in estimates] == [
        (day, len(rows_by_day[day])) for day in sorted(rows_by_day)
    ]
    for metric, column in [("est_flights", "rec_key"), ("est_aircraft", "kkn")]:
        cumulative_ids = set()
        for estimate in estimates:
            daily_ids = {row[column] for row in rows_by_day[estimate["log_day"]]} - {
                None
            }
            cumulative_ids |= daily_ids
            assert estimate[metric] == pytest.approx(len(daily_ids), rel=0.05, abs=2)
            assert estimate[f"{metric}_to_date"] == pytest.approx(
                len(cumulative_ids), rel=0.05, abs=2
            )


def assert_hot_keys(estimates, exact_counts, min_fraction):
    total = sum(exact_counts.values())
    assert {key for key, n in exact_counts.items() if n >= min_fraction * total} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact_counts[key] >= min_fraction * total / 2
        assert abs(estimate - exact_counts[key]) <= min_fraction * total / 4


def test_hot_keys(spark, tables):
    estimates = analyses.approx_hot_keys(spark, tables).collect()
    for kind, table_name, column in [
        ("flight", "order_log", "rec_key"),
        ("aircraft", "flight_log", "kkn"),
    ]:
        exact_counts = Counter(
            row[column]
            for row in read_table_rows(tables, table_name)
            if row[column] is not None
        )
        assert_hot_keys(
            {row.hot_id: row.est_rows for row in estimates if row.key_kind == kind},
            exact_counts,
            0.002,
        )


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1001 = 1 THEN -2 WHEN id > 390000 THEN -3 ELSE id END"
    log_df = spark.range(0, 400_000, 1, 5).selectExpr(
        f"{key_expr} AS rec_key", "CAST(NULL AS BIGINT) AS kkn"
    )
    estimates = {
        row.hot_id: row.est_rows
        for row in capacity.find_hot_keys(log_df, log_df, 0.002).collect()
    }
    assert_hot_keys(estimates, Counter(log_df.toArrow()["rec_key"].to_pylist()), 0.002)


def assert_quantile(estimate, values, quantile):
    sorted_values, n = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - 0.005) * n))
    max_rank = min(n, math.ceil((quantile + 0.005) * n) + 1)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_lateness_quantiles(spark, tables):
    groups = defaultdict(list)
    for record in by_hand.sort_by_log_time(read_table_rows(tables, "wire_log")):
        if record["rec_ts"] < record["log_time"]:
            groups[record["topic"], micros_to_date(record["rec_ts"])].append(
                record["log_time"] - record["rec_ts"]
            )
    estimates = analyses.approx_lateness_quantiles(spark, tables).collect()
    assert sorted(row[:4] for row in estimates) == sorted(
        (*key, len(v), max(v)) for key, v in groups.items()
    )
    for row in estimates:
        for percentile in (50, 90, 99):
            assert_quantile(
                row[f"p{percentile}_micros"], groups[row[:2]], percentile / 100
            )


def compute_expected_delays(data_dir):
    return by_hand.compute_delays(
        read_table_rows(data_dir, "flight_log"), read_table_rows(data_dir, "order_log")
    )


def test_delay_quantiles(spark, tables):
    groups = defaultdict(list)
    for flight in compute_expected_delays(tables):
        if flight["fla"] is not None and flight["lsk"] in ("L", "S"):
            groups[flight["fla"], flight["lsk"]].append(flight["delay"])
    estimates = analyses.approx_delay_quantiles(spark, tables).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in estimates:
        for percentile in (50, 90):
            assert_quantile(
                row[f"p{percentile}_micros"], groups[row[:2]], percentile / 100
            )


def test_predicts_delay_probability_for_every_holdout_flight(spark, tables):
    predictions = rows_of(analyses.predict_flight_delay(spark, tables))
    holdout_rows = [
        {**row, "is_late": row["delay"] >= 15 * MINUTE}
        for row in compute_expected_delays(tables)
        if row["stt"] >= CUTOFF_MICROS
    ]
    assert_same_rows(
        select_fields(predictions, "rec_key", "is_late"),
        select_fields(holdout_rows, "rec_key", "is_late"),
    )
    assert all(0 <= row["p_late"] <= 1 for row in predictions)


def test_delay_model_meets_minimum_auc(spark, medium_data):
    predictions = analyses.predict_flight_delay(spark, medium_data).collect()
    late_scores = [row.p_late for row in predictions if row.is_late]
    on_time_scores = sorted(row.p_late for row in predictions if not row.is_late)
    u_statistic = (
        sum(
            bisect_left(on_time_scores, score) + bisect_right(on_time_scores, score)
            for score in late_scores
        )
        / 2
    )
    assert u_statistic / (len(late_scores) * len(on_time_scores)) >= 0.66


def test_delay_model_does_not_leak_holdout_labels(spark, small_data, tmp_path):
    holdout_keys = {
        row["rec_key"]
        for row in compute_expected_delays(small_data)
        if row["stt"] >= CUTOFF_MICROS
    }
    orders = [
        row
        for row in read_table_rows(small_data, "order_log")
        if row["rec_key"] not in holdout_keys
    ]
    masked_dir = awkward.write_tables(
        tmp_path,
        {"flight_log": read_table_rows(small_data, "flight_log"), "order_log": orders},
    )
    prediction_dfs = [
        analyses.predict_flight_delay(spark, data_dir).drop("is_late")
        for data_dir in (small_data, masked_dir)
    ]
    assert dict(prediction_dfs[0].collect()) == pytest.approx(
        dict(prediction_dfs[1].collect())
    )


def test_predicts_ground_time_for_every_holdout_turnaround(spark, tables):
    predictions = rows_of(analyses.predict_ground_time(spark, tables))
    holdout_rows = [
        row
        for row in rows_of(run_sql(tables, analyses.TURNAROUNDS_SQL))
        if row["stt_l"] >= CUTOFF_MICROS
    ]
    assert len(predictions) == len(holdout_rows)
    expected = {
        (row["arrival_key"], row["kkn"]): row["ground_micros"] / MINUTE
        for row in holdout_rows
    }
    assert {
        (row["arrival_key"], row["kkn"]): row["ground_minutes"] for row in predictions
    } == pytest.approx(expected)
    assert all(0 <= row["predicted_minutes"] < math.inf for row in predictions)


def test_ground_time_model_does_not_leak_holdout_labels(spark, small_data, tmp_path):
    turnarounds = rows_of(run_sql(small_data, analyses.TURNAROUNDS_SQL))
    immediate_departures = {
        row["departure_key"]: row["stt_l"] + 1
        for row in turnarounds
        if row["stt_s"] > row["stt_l"] >= CUTOFF_MICROS
    }
    masked_flights = [
        {**row, "stt": immediate_departures.get(row["rec_key"], row["stt"])}
        for row in read_table_rows(small_data, "flight_log")
    ]
    data_dirs = small_data, awkward.write_tables(
        tmp_path, {"flight_log": masked_flights}
    )
    original, masked = (
        sorted(analyses.predict_ground_time(spark, data_dir).collect())
        for data_dir in data_dirs
    )
    assert [row.ground_minutes for row in original] != [
        row.ground_minutes for row in masked
    ]
    assert [row.predicted_minutes for row in original] == pytest.approx(
        [row.predicted_minutes for row in masked]
    )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [effects.MAX_BROADCAST_BYTES, 0],
    ids=["small model", "large model"],
)
def test_ground_time_model_outperforms_median_baseline(
    spark, medium_data, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(effects, "MAX_BROADCAST_BYTES", broadcast_bytes)
    training_rows = [
        row
        for row in rows_of(run_sql(medium_data, analyses.TURNAROUNDS_SQL))
        if row["stt_l"] < CUTOFF_MICROS
    ]
    baseline_minutes = median(row["ground_micros"] / MINUTE for row in training_rows)
    predictions = analyses.predict_ground_time(spark, medium_data).collect()
    median_abs_error = median(
        abs(row.predicted_minutes - row.ground_minutes) for row in predictions
    )
    assert median_abs_error <= 0.7 * median(
        abs(baseline_minutes - row.ground_minutes) for row in predictions
    )
