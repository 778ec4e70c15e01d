"""Regression tests for the physical plan properties that affect scalability."""

import re

import pytest

from apronlog.jobs.read_model import look_up_by_name, open_pair_table
from apronlog.model import PAIR
from apronlog.plans import legs, raw_log, updates
from apronlog.queries import flights, raw_logs, read_model
from apronlog.queries.dataset import table, read_typed_logs
from tests.support.rows import create_df, rows_of


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_applying_orders_uses_one_shuffle_and_one_window(spark, small_data, plan_of):
    plan = plan_of(updates.build_updated_log(*read_typed_logs(spark, small_data)))
    assert (
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "Window"),
    ) == (1, 1)
    assert "Python" not in plan


def test_pairing_uses_one_scan_and_partial_aggregation_before_one_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(legs.pairs(table(spark, small_data, "flight_log")))
    assert (
        count_plan_operators(plan, "Scan parquet"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 1)
    assert "partial_max_by" in plan
    assert "In(lsk, [L,S])" in plan


def test_flight_versions_uses_one_shuffle_and_one_sort(spark, small_data, plan_of):
    plan = plan_of(flights.flight_versions(spark, small_data))
    assert (
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "Sort"),
    ) == (1, 1)


def test_unselected_pair_columns_are_pruned(spark, small_data, plan_of):
    plan = plan_of(read_model.conform_to_pair_schema(spark, small_data))
    assert (
        "ReadSchema: struct<seq:bigint,deleted:boolean,kkn:bigint,lsk:string,stt:timestamp>"
        in plan
    )


def test_lookup_filter_is_pushed_down(spark, small_data, plan_of):
    plan = plan_of(read_model.lookup_aircraft_times(spark, small_data))
    assert "EqualTo(kkn_l,1)" in plan
    assert count_plan_operators(plan, "Exchange") == 0


def test_lookup_by_name_pushes_filter_to_every_scan_of_multi_commit_table(
    spark, tmp_path, plan_of
):
    pair_table = open_pair_table(spark, str(tmp_path))
    for commit in range(3):
        pair_table.upsert(
            create_df(spark, [{"kkn_l": kkn, "stt_l": commit} for kkn in (1, 2)], PAIR),
            f"commit-{commit}",
        )
        pair_table.publish_as("planned_pairs")
        result_df = look_up_by_name(spark, "planned_pairs", 1)
        plan = plan_of(result_df)
        assert (
            count_plan_operators(plan, "Scan parquet")
            == plan.count("EqualTo(kkn_l,1)")
            == commit + 1
        )
        assert count_plan_operators(plan, "Exchange") == min(commit, 1)
        assert "saa_l" not in plan
        assert rows_of(result_df) == [{"kkn_l": 1, "stt_l": commit, "stt_s": None}]


def test_payloads_are_decoded_once_and_only_for_requested_topic(
    spark, small_data, plan_of
):
    plan = plan_of(raw_logs.decode_order_log(spark, small_data).filter("lsk = 'L'"))
    assert (
        count_plan_operators(plan, "ArrowEvalPython"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 0)
    assert "EqualTo(topic,orders)" in plan


def test_encoding_uses_no_python_udfs(spark, small_data, plan_of):
    assert "Python" not in plan_of(
        raw_log.encode_orders(table(spark, small_data, "order_log"))
    )
