"""Tests for word statistics against a reference implementation, and the line CRF against brute-force enumeration."""

import re
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from apronlog.llm import queries
from apronlog.llm.chain_crf import ChainCrf
from apronlog.llm.quality import (
    PRIOR_MODEL,
    fit_line_model,
    filter_by_quality,
    assess_quality,
)
from apronlog.llm.texts import WORD_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import create_df, rows_of, read_table_rows

# Synthetic navigation bar text.
NAV_MENU_TEXT = (
    "Home | News | Sport | Weather | Shop | About | Contact | Jobs | Help | Login"
)


def compute_expected_stats(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def get_quality_verdicts(spark, texts):
    assessed_df = documents(spark, texts).select(
        "doc_id", assess_quality("text").alias("verdict")
    )
    return [
        row["verdict"]
        for row in sorted(rows_of(assessed_df), key=lambda row: row["doc_id"])
    ]


def test_statistics_match_reference_for_edge_case_random_and_long_texts(spark):
    rng = Random(0)
    fragments = ["a ", "b ", "é", "#", "\n", "\r", " "]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *EDGE_CASE_TEXTS,
        generate_text(1, 150_000),
        "x" * 700_000,
        "a b c d e f\n" * 20_000,
    ]
    for text, verdict in zip(texts, get_quality_verdicts(spark, texts)):
        assert compute_expected_stats(text).items() <= verdict.items()
        assert not (verdict["kept"] and verdict["base_failed"])


def test_content_ratio_determines_whether_document_is_kept(spark):
    mostly_prose = "\n".join(
        [
            NAV_MENU_TEXT,
            "",
            generate_text(1, 60),
            generate_text(2, 60),
            "All rights reserved.",
        ]
    )
    mostly_menus = "\n".join(
        [NAV_MENU_TEXT, generate_text(3, 12), generate_text(4, 40).replace(" ", " | ")]
    )
    prose_verdict, menu_verdict = get_quality_verdicts(
        spark, [mostly_prose, mostly_menus]
    )
    assert (prose_verdict["boilerplate_lines"], prose_verdict["kept"]) == ([0, 4], True)
    assert (
        menu_verdict["boilerplate_lines"],
        menu_verdict["base_failed"],
        menu_verdict["kept"],
    ) == ([0, 2], False, False)


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = ChainCrf(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    labellings = np.array(list(product([0, 1], repeat=7)))
    transition_scores = [
        sum(model.transitions[pair] for pair in pairwise(labels))
        for labels in labellings
    ]
    scores = labellings @ features @ model.weights + transition_scores
    assert (
        model.decode(features, np.array([0, 0, 7])).tolist()
        == labellings[scores.argmax()].tolist()
    )
    assert np.allclose(
        model.marginals(features[None])[0],
        np.exp(scores) @ labellings / np.exp(scores).sum(),
    )


def test_crf_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random((200, 32)) < 0.05, axis=1) % 2
    features = np.stack(
        [np.ones(labels.shape), labels + rng.normal(0, 0.8, labels.shape)], axis=-1
    )
    model = ChainCrf(np.zeros(2), np.zeros((2, 2))).fitted(features[:100], labels[:100])
    decoded = model.decode(features[100:].reshape(-1, 2), 32 * np.arange(101))
    assert (
        (decoded == labels[100:].ravel()).mean()
        > 0.87
        > 0.77
        > ((features[..., 1] > 0.5) == labels).mean()
    )


def test_quality_verdicts_match_held_out_labels(spark, medium_data):
    docs, labels = (
        queries.table(spark, medium_data, name) for name in ("documents", "labels")
    )
    model = fit_line_model(docs, labels.filter("doc_id % 2 = 0"))
    assessed_df = docs.join(labels.filter("doc_id % 2 = 1"), "doc_id").select(
        "quality", assess_quality("text", model)
    )
    confusion_matrix = Counter(
        (quality, verdict.kept)
        for quality, verdict in assessed_df.collect()
        if not verdict.base_failed
    )
    assert confusion_matrix[1, False] == 0 < confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_quality_report_covers_every_document(spark, small_data):
    report = {
        row["doc_id"]: row for row in rows_of(queries.quality_report(spark, small_data))
    }
    for doc in read_table_rows(small_data, "documents"):
        assert (
            compute_expected_stats(doc["text"]).items() <= report[doc["doc_id"]].items()
        )


def test_filter_preserves_passing_rows_regardless_of_other_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [generate_text(1, 40)] * 3 + [None], ids=[None, 5, 5, 6])
    )
    assert rows_of(filter_by_quality(docs)) == rows_of(docs)[:3]


def test_falls_back_to_prior_model_without_documents_or_labels(spark):
    labels = create_df(
        spark, [{"doc_id": 0}, {"quality": 1}], "doc_id BIGINT, quality INT"
    )
    assert np.array_equal(
        fit_line_model(documents(spark, [generate_text(1, 40)]), labels).weights,
        PRIOR_MODEL.weights,
    )
    assert filter_by_quality(documents(spark, [])).count() == 0
