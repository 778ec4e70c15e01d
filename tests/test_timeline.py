"""Running aggregates match a sequential loop over each key's rows, regardless of how hot keys are split."""

from itertools import groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from apronlog.operators.skew import HOT_ROWS_SETTING, HotKeys, salted_join
from apronlog.operators.timeline import (
    last_before,
    max_before,
    max_overall,
    next_value,
    number_rows,
    scan_in_order,
    sum_before,
)
from apronlog.session import session_settings
from tests.support.rows import assert_same_rows, distinct, create_df, rows_of

SCHEMA = "name STRING, major BIGINT, minor BOOLEAN, value BIGINT"

places = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "", "貨"]),
    st.integers(-20, 20),
    st.booleans(),
)
histories = st.dictionaries(
    places, st.tuples(st.none() | st.integers(-9, 9), st.integers(1, 3)), max_size=70
).map(
    lambda entries: [
        {"name": name, "major": major, "minor": minor, "value": value}
        for (name, major, minor), (value, num_copies) in entries.items()
        for _ in range(num_copies)
    ]
)


def compute_expected_with_loop(rows):
    sorted_rows = sorted(
        distinct(rows), key=lambda row: (row["name"], row["major"], row["minor"])
    )
    for _, group in groupby(sorted_rows, key=lambda row: row["name"]):
        history = list(group)
        for index, row in enumerate(history):
            previous_values = [
                other["value"]
                for other in history[:index]
                if other["value"] is not None
            ]
            yield {
                **row,
                "last": previous_values[-1] if previous_values else None,
                "greatest": max(previous_values, default=None),
                "overall": max(
                    (other["value"] for other in history if other["value"] is not None),
                    default=None,
                ),
                "following": (
                    history[index + 1]["major"] if row is not history[-1] else None
                ),
                "total": sum(previous_values),
            }


@pytest.mark.parametrize(
    "names", [["last", "greatest", "overall", "following"], ["total"]]
)
@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rows=histories)
def test_running_aggregates(spark, at_any_size, names, rows):
    value = col("value")
    aggregates = {
        "last": last_before(value),
        "greatest": max_before(value),
        "overall": max_overall(value),
        "following": next_value(col("major")),
        "total": sum_before(value),
    }
    source_df = create_df(spark, rows, SCHEMA)
    result_df = scan_in_order(
        source_df,
        ["name"],
        ["major", "minor"],
        {name: aggregates[name] for name in names},
    )
    columns = [*source_df.columns, *names]
    assert_same_rows(
        result_df.select(*columns),
        [
            {name: row[name] for name in columns}
            for row in compute_expected_with_loop(rows)
        ],
    )


@pytest.fixture
def unmerged_tasks(spark):
    """Disable AQE partition coalescing and auto-broadcast joins so that shuffle partition sizes are observable."""
    overrides = {
        HOT_ROWS_SETTING: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, overrides):
        yield


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "major", ["id", "id * id * id", "0L"], ids=["even", "uneven", "all tied"]
)
def test_hot_key_is_split_across_partitions(spark, unmerged_tasks, major):
    df = spark.range(120_000).selectExpr(
        "IF(id % 5 < 4, 7, id) AS key", f"{major} AS major", "id"
    )
    result_df = scan_in_order(
        df, ["key"], ["major", "id"], {"previous": last_before(col("id"))}
    )
    assert get_max_partition_fraction(result_df) < 0.25
    assert result_df.filter(
        "key = 7 AND id > 0 AND NOT previous <=> id - IF(id % 5 = 0, 2, 1)"
    ).isEmpty()


def test_detects_skew_from_duplicate_rows(spark, unmerged_tasks):
    df = (
        spark.range(90_000)
        .selectExpr("IF(id % 3 = 0, 5, id) AS seq")
        .selectExpr("seq % 1000 AS key", "seq")
    )
    assert HotKeys.find(df, ["key"], ["seq"]).has_hot_copies
    assert not HotKeys.find(df.distinct(), ["key"], ["seq"])
    assert (
        scan_in_order(
            df, ["key"], ["seq"], {"previous": last_before(col("seq"))}
        ).count()
        == 60_000
    )


def test_row_numbers_are_dense_and_partitions_are_balanced(spark, unmerged_tasks):
    numbered_df = number_rows(
        spark.range(50_000).selectExpr("-id AS place"), ["place"], "number", first=10
    )
    assert get_max_partition_fraction(numbered_df) < 0.25
    assert numbered_df.filter("NOT number <=> place + 50009").isEmpty()


def test_row_numbers_are_dense_with_partition_bounds_from_another_df(
    spark, unmerged_tasks
):
    reference_df = spark.range(100_000).selectExpr("id DIV 2 AS place")
    numbered_df = number_rows(
        reference_df.filter("place % 2 = 0").distinct(),
        ["place"],
        "number",
        like=reference_df,
    )
    assert get_max_partition_fraction(numbered_df) < 0.25
    assert (
        numbered_df.filter("number = place / 2 + 1").count()
        == numbered_df.count()
        == 25_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, how):
    keys = [7] * 30 + [None] * 20 + [8] * 10 + [1, 2, 3]
    left_df = create_df(
        spark,
        [{"key": key, "id": index} for index, key in enumerate(keys)],
        "key BIGINT, id BIGINT",
    )
    right_df = spark.createDataFrame(
        enumerate([7, 7, None, 1, 4]), "tag INT, key BIGINT"
    )
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], ["id"], how),
        rows_of(left_df.join(right_df, "key", how)),
    )


def test_salted_join_splits_hot_key(spark, unmerged_tasks):
    left_df = spark.range(120_000).selectExpr("IF(id % 5 < 4, 7, id) AS key", "id")
    right_df = left_df.groupBy("key").count()
    assert (
        get_max_partition_fraction(salted_join(left_df, right_df, ["key"], ["id"]))
        < 0.25
    )
