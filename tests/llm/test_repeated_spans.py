"""Test suffix-array deduplication against a brute-force index of all byte windows."""

import hashlib
import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from apronlog.llm import queries, repeated_spans
from apronlog.llm.burrows_wheeler import build_bounded_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, rows_of, read_table_rows


def compute_expected_span_removal(ids, texts, width=50):
    """Yield the expected removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    first_doc_by_window = {}
    for doc_id, data in sorted(
        pair for pair in zip(ids, encoded) if pair[0] is not None
    ):
        for start in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in zip(ids, encoded):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"x" * width
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": spans,
            "remaining": remaining,
        }


def assert_matches_reference(spark, ids, texts, width=50):
    actual = rows_of(
        repeated_spans.compute_repeat_removal(
            with_conflicting_columns(documents(spark, texts, ids)), width
        )
    )
    for row in actual:
        row["spans"] = tuple((span["start"], span["end"]) for span in row["spans"])
    assert_same_rows(actual, list(compute_expected_span_removal(ids, texts, width)))


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60).map(bytes),
    st.integers(1, 20),
)
def test_bounded_lcp_array_matches_brute_force(data, threshold):
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), threshold)
    rotations = [
        (data * (threshold + 1))[start : start + threshold] for start in suffix_array
    ]
    assert rotations == sorted(rotations)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(rotations, rotations[1:]))]
    assert (
        build_bounded_lcp_array(
            np.frombuffer(data, np.uint8)[suffix_array - 1], threshold
        ).tolist()
        == expected
    )


def test_handles_edge_cases_and_long_texts(spark):
    min_length_span = "".join(chr(65 + i % 57) for i in range(50))
    long_text = generate_text(1, 30_000)
    rows = [
        (-(2**63), f"<{min_length_span}>"),
        (1, f"({min_length_span})"),
        (2, f"[{min_length_span[:49]}]"),
        (3, generate_text(2, 20) * 3),
        *[
            (4, generate_text(3, 4)),
            (5, generate_text(4, 4)),
            (6, generate_text(3, 4) + generate_text(4, 4)),
        ],
        *[
            (7, generate_text(5, 30)),
            (7, generate_text(5, 30)),
            (7, generate_text(5, 30) + min_length_span),
            (8, generate_text(5, 30)),
            (8, generate_text(5, 30)),
        ],
        *[
            (None, generate_text(6, 30)),
            (None, min_length_span),
            (9, generate_text(6, 30)),
        ],
        *[
            (10, long_text),
            (11, long_text[:90_000] + "!" + long_text[90_000:]),
            (12, "é" * 60_000),
            (2**63 - 1, "a" + "é" * 70_000),
        ],
        *enumerate(EDGE_CASE_TEXTS * 2, 100),
    ]
    assert_matches_reference(spark, *zip(*rows))


@pytest.mark.parametrize(
    ("width", "route_bytes"), [(50, 1 << 21), (50, 400), (17, 1 << 21)]
)
def test_handles_many_duplicates_and_shared_passages(
    spark, monkeypatch, width, route_bytes
):
    monkeypatch.setattr(repeated_spans, "MAX_ROUTE_BYTES", route_bytes)
    monkeypatch.setattr("apronlog.llm.anchors.TEXT_BYTES_PER_BUCKET", 10_000)
    random = Random(0)
    shared_passages = [
        generate_text(seed, n_words) for seed, n_words in enumerate([5, 8, 12, 30, 100])
    ]
    texts = []
    for seed in range(300):
        passage = random.choice(shared_passages)
        suffix = passage[random.randrange(len(passage)) :]
        parts = [
            generate_text(100 + seed, random.randrange(6)),
            random.choice(shared_passages),
            suffix,
        ]
        texts.append(" ".join(random.sample(parts, random.randint(1, 3))))
    assert_matches_reference(spark, random.sample(range(1000), 300), texts, width)


@pytest.mark.parametrize(
    "ending", ["", " number {}"], ids=["exact copies", "near copies"]
)
def test_passage_count_is_bounded_for_duplicate_documents(spark, monkeypatch, ending):
    counts = []
    original_search = repeated_spans._search

    def search_spy(passages_df, width):
        matches_df = original_search(passages_df, width)
        counts.append(
            (passages_df.count(), passages_df.join(matches_df, "digest").count())
        )
        return matches_df

    monkeypatch.setattr(repeated_spans, "_search", search_spy)
    texts = [generate_text(1, 2_000) + ending.format(number) for number in range(100)]
    assert_matches_reference(spark, range(100), texts)
    [(n_passages, n_joined)] = counts
    assert n_joined == n_passages < sum(map(len, texts)) / 200


def test_span_count_is_bounded_for_frequently_repeated_phrase(spark, monkeypatch):
    counts = []
    original_merge = repeated_spans._merged

    def merge_spy(spans_df):
        counts.append(spans_df.selectExpr("sum(size(spans))").first()[0])
        return original_merge(spans_df)

    monkeypatch.setattr(repeated_spans, "_merged", merge_spy)
    # Synthetic spam: every run has a different length, and together they exceed the size limit of one index.
    texts = [
        f"{generate_text(seed, 3)} {'Ba defi. ' * (100 + seed)}{generate_text(-seed, 3)}"
        for seed in range(700)
    ]
    n_bytes = sum(map(len, texts))
    assert n_bytes > repeated_spans.MAX_ROUTE_BYTES
    assert_matches_reference(spark, Random(0).sample(range(700), 700), texts)
    [n_spans] = counts
    assert n_spans < n_bytes / 100


@pytest.mark.parametrize("route_bytes", [300, 3_000])
def test_split_routes_handle_duplicate_doc_ids(spark, monkeypatch, route_bytes):
    monkeypatch.setattr(repeated_spans, "MAX_ROUTE_BYTES", route_bytes)
    random = Random(1)
    # Synthetic repetitive texts in which first-seen windows are closely interleaved with duplicate ones.
    repetitive_texts = [
        "".join(random.choices(["ba ", "de "], [12, 1], k=random.randrange(15, 90)))
        for _ in range(300)
    ]
    assert_matches_reference(spark, random.choices(range(200), k=300), repetitive_texts)


def test_passage_on_two_routes_is_kept_in_first_document(spark):
    text = generate_text(1, 30).encode()
    rows = [(1, 10, text[:100]), (1, 20, text), (2, 20, text[:100])]
    passages_df = spark.createDataFrame(
        rows, "doc_id BIGINT, route BIGINT, content BINARY"
    )
    passages_df = passages_df.selectExpr("*", "0 AS text_key", "0 AS start")
    passages_df = passages_df.withColumn("digest", repeated_spans._digest("content"))
    removed_df = repeated_spans._resolve_removed_spans(
        passages_df, repeated_spans._search(passages_df, 50)
    )
    assert_same_rows(
        removed_df.distinct(), [{"doc_id": 2, "text_key": 0, "start": 0, "end": 100}]
    )


def test_repeat_report_matches_reference(spark, small_data):
    docs = read_table_rows(small_data, "documents")
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["remaining"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["remaining"]).hexdigest(),
        }
        for row in compute_expected_span_removal(
            [doc["doc_id"] for doc in docs], [doc["text"] for doc in docs]
        )
    ]
    assert_same_rows(queries.repeat_report(spark, small_data), expected)


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    # The characters on either side of the passage differ, but their UTF-8 bytes adjacent to it are identical.
    passage = generate_text(1, 20)
    texts = [f"á{passage}漢", f"before š{passage}漣 after", passage, None, ""]
    docs_df = with_conflicting_columns(documents(spark, texts))
    first, second, _, *blank_rows = rows_of(docs_df)
    assert_same_rows(
        repeated_spans.remove_repeats(docs_df),
        [first, {**second, "text": "before  after"}, *blank_rows],
    )


def test_handles_empty_table(spark):
    assert_matches_reference(spark, [], [])
