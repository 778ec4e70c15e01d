"""Tests for text and vector near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from apronlog.llm import queries
from apronlog.llm.minhash import CirculantMinHash
from apronlog.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from apronlog.llm.texts import WORD_PATTERN
from apronlog.llm.vector_duplicates import QuantisedVectors, vector_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, create_df, rows_of, read_table_rows


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def compute_expected_groups(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= 75 * len(shingles[a] | shingles[b])
        > 0
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    ]


def assert_duplicate_groups(spark, texts):
    ids = Random(1).sample(range(-5000, 5000), len(texts))
    actual_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts, ids))
    ).drop("text_key")
    assert_same_rows(actual_df, compute_expected_groups(dict(zip(ids, texts))))


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash(bands=250)
    texts = pa.array(
        [make_numbered_words("w", 0, 3004), make_numbered_words("w", 1000, 4004)]
    )
    signature_a, signature_b = minhash.signatures(*minhash.shingle_sets(texts))
    assert np.mean(signature_a == signature_b) == pytest.approx(0.5, abs=0.05)


def test_grouping_handles_threshold_boundary_transitive_matches_and_extreme_lengths(
    spark,
):
    at_threshold = [make_numbered_words("a", 0, 104), make_numbered_words("a", 0, 79)]
    below_threshold = [
        make_numbered_words("b", 0, 104),
        make_numbered_words("b", 0, 78),
    ]
    transitive_chain = [
        make_numbered_words("c", start, start + 104) for start in range(0, 300, 12)
    ]
    short_texts = ["Two Words", "two\n\twords ", "two words more", "ÉCOLE", "école"]
    long_text = generate_text(1, 40_000)
    assert_duplicate_groups(
        spark,
        [
            *at_threshold,
            *below_threshold,
            *transitive_chain,
            *short_texts,
            *EDGE_CASE_TEXTS * 2,
            long_text,
            long_text[5_000:],
        ],
    )


def test_grouping_handles_large_lsh_buckets_with_false_positives(spark, monkeypatch):
    monkeypatch.setattr("apronlog.llm.set_tiles.SHINGLES_PER_BLOCK", 1_000)
    rng = Random(0)
    base_words = generate_text(1, 100).split()
    edited_texts = []
    for variant in range(150):
        edit_positions = rng.sample(range(100), rng.randint(2, 4))
        edited_texts.append(
            " ".join(
                f"new{variant % 7}" if i in edit_positions else word
                for i, word in enumerate(base_words)
            )
        )
    shared_prefix_texts = [
        f"{generate_text(2, 60)} {make_numbered_words(f'own{variant}_', 0, rng.randint(7, 25))}"
        for variant in range(120)
    ]
    assert_duplicate_groups(
        spark, [*edited_texts, *shared_prefix_texts, *[generate_text(3, 50)] * 100]
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    texts = [
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(1, 51),
        None,
        None,
        generate_text(2, 50),
        "this",
        "that",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, 2, 3, 4, None, 5, 5])
    )
    deduped_rows = rows_of(drop_near_duplicates(docs))
    input_rows = rows_of(docs)
    assert sorted(row["doc_id"] for row in deduped_rows) == [1, 3, 4, 5]
    assert all(row in input_rows for row in deduped_rows)


def test_near_duplicate_report_matches_brute_force(spark, small_data):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(small_data, "documents")
    }
    assert_same_rows(
        queries.near_duplicate_report(spark, small_data), compute_expected_groups(texts)
    )


def vector_groups(vectors):
    arrays = {
        vec_id: np.array(vector or [], float) for vec_id, vector in vectors.items()
    }
    finite = {
        vec_id: array for vec_id, array in arrays.items() if np.isfinite(array).all()
    }
    scaled = {
        vec_id: array / np.abs(array).max()
        for vec_id, array in finite.items()
        if array.any()
    }
    unit_vectors = {
        vec_id: array / np.linalg.norm(array) for vec_id, array in scaled.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.9
    ]
    endpoints = [node for edge in edges for node in edge]
    return [
        {
            "vec_id": vec_id,
            "n_links": endpoints.count(vec_id),
            "component_id": component_id,
            "kept": vec_id == component_id,
        }
        for vec_id, component_id in find_connected_components(vectors, edges).items()
    ]


def embeddings(spark, id_vector_pairs):
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in id_vector_pairs
    ]
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )


@pytest.mark.parametrize("dimensions", [1, 2, 64, 1500])
def test_quantised_cosine_bound_holds_and_is_tight(dimensions):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.normal(size=(60, dimensions)), rng.standard_cauchy((60, dimensions))]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    for threshold in [0.9, *rng.choice(cosines.ravel(), 30)]:
        is_candidate = np.zeros(cosines.shape, bool)
        is_candidate[
            QuantisedVectors(vectors).possible_pairs(
                slice(None), slice(None), threshold
            )
        ] = True
        assert is_candidate[cosines >= threshold].all()
        assert not (is_candidate & (cosines < threshold - 0.03))[:60, :60].any()


def test_tiles_cover_every_pair_once(monkeypatch):
    monkeypatch.setattr("apronlog.llm.vector_duplicates.TILE_ROWS", 4)
    vectors = QuantisedVectors(np.ones((11, 2)))
    for left, right in [(range(11), range(11)), (range(6), range(6, 11))]:
        actual_pairs = sorted(
            pair for tile in vectors.links(left, right, 0.9) for pair in zip(*tile)
        )
        assert actual_pairs == [(i, j) for i in left for j in right if i < j]


def test_vector_grouping_handles_threshold_boundary_dense_clusters_and_edge_cases(
    spark,
):
    rng = np.random.default_rng(0)
    threshold_angle = np.arccos(0.9)
    cluster = (rng.normal(size=16) + 0.4 * rng.normal(size=(250, 16))).tolist()
    boundary_vectors = [
        [np.cos(angle), np.sin(angle)]
        for angle in (0, threshold_angle - 1e-9, -threshold_angle - 1e-9)
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 0.0],
        [1e300, 0, 1e300],
        [1e-320, 0, 1e-320],
    ]
    random_vectors = rng.normal(size=(100, 16)).tolist()
    vectors = dict(
        enumerate(
            [
                *cluster,
                *random_vectors,
                *[cluster[0]] * 50,
                *boundary_vectors,
                *edge_cases * 2,
            ]
        )
    )
    assert_same_rows(
        vector_duplicate_groups(embeddings(spark, vectors.items())),
        vector_groups(vectors),
    )


def test_vector_grouping_handles_null_and_duplicate_ids(spark):
    actual_df = vector_duplicate_groups(
        embeddings(
            spark, [(None, [1.0]), (1, [1.0]), (1, [1.0]), (1, None), (2, [2.0])]
        )
    )
    assert sorted(actual_df.collect()) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_vector_duplicate_report_matches_brute_force(spark, small_data):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(small_data, "embeddings")
    }
    assert_same_rows(
        queries.vector_duplicate_report(spark, small_data), vector_groups(vectors)
    )


def test_empty_input_returns_no_rows(spark):
    assert_duplicate_groups(spark, [])
    assert vector_duplicate_groups(embeddings(spark, [])).count() == 0
