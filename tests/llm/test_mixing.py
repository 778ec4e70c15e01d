"""Tests for source mixing: targets match an iterative redistribution, and rounding preserves its invariants."""

from collections import defaultdict
from itertools import cycle
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from apronlog.llm import mixing, queries
from apronlog.session import session_settings
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.rows import assert_same_rows, rows_of, read_table_rows

CHANCES = st.floats(0.001, 0.999)
SIZES = st.integers(1, 1000)


def compute_expected_targets(sizes, weights):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_meets_targets(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = compute_expected_targets(
        sizes,
        dict(
            zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
        ),
    )
    for source, rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.taken == row.size * row.copies
            assert (
                abs(row.copies - targets[source] / max(sizes[source], 1)) < 1
                and row.copies <= 3
            )


@given(CHANCES, SIZES, CHANCES, SIZES)
def test_pivot_rounds_one_probability_and_preserves_weighted_sum_and_expectations(
    prob_a, size_a, prob_b, size_b
):
    outcomes = np.array(
        [
            mixing.pivot(prob_a, size_a, prob_b, size_b, (n + 0.5) / 500)
            for n in range(500)
        ]
    )
    assert np.isin(outcomes, [0, 1]).any(axis=1).all()
    assert np.allclose(outcomes @ [size_a, size_b], prob_a * size_a + prob_b * size_b)
    assert np.allclose(outcomes.mean(axis=0), [prob_a, prob_b], atol=0.003)


def test_deep_reduction_tree_meets_targets_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 6)
    rng = Random(0)
    sources = [
        *rng.choices(
            ["hot", "b", "é", "😀", "\uffff", None], [8, 1, 1, 1, 1, 1], k=600
        ),
        "A tiny",
        "",
        "",
    ]
    texts = [
        *(rng.choice([None, "word " * rng.randrange(40)]) for _ in range(600)),
        "one",
        None,
        " ",
    ]
    docs = with_conflicting_columns(documents(spark, texts, sources=sources))
    plan_df = mixing.plan_mix(docs, [5, 2, 1])
    assert_meets_targets(plan_df.collect())
    overrides = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with session_settings(spark, overrides):
        assert_same_rows(
            mixing.plan_mix(docs.repartition(5), [5, 2, 1]), rows_of(plan_df)
        )


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = documents(spark, ["word", "word " * 30] * 2000, sources=["only"] * 4000)
    rates = dict(
        mixing.plan_mix(docs, [1], share=0.3).groupBy("size").avg("copies").collect()
    )
    assert rates == {1: pytest.approx(0.3, abs=0.04), 30: pytest.approx(0.3, abs=0.01)}


def test_named_weights_handle_nulls_and_duplicate_rows(spark):
    texts = ["a b", "a b", "c d", "e f g h", "i j k l m n"]
    sources = ["x", "x", "x", None, "unlisted"]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, None, 2, 3], sources=sources)
    )
    assert_same_rows(
        mixing.mix_sources(docs, {"x": 3, None: 1}),
        2 * rows_of(docs)[:3] + rows_of(docs)[3:4],
    )


def test_mix_report_covers_every_document_and_meets_targets(spark, medium_data):
    plan_rows = queries.mix_report(spark, medium_data).collect()
    expected_sizes = [
        (doc["doc_id"], len(doc["text"].encode().split()))
        for doc in read_table_rows(medium_data, "documents")
    ]
    assert sorted(row[:2] for row in plan_rows) == sorted(expected_sizes)
    assert_meets_targets(plan_rows)


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix_sources(documents(spark, []), [1]).collect() == []
