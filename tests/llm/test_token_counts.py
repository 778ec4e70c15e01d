"""Test prefix token counts against encoding each prefix with the tokenizer library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from apronlog.llm import prefix_counter, queries, vocabulary
from apronlog.llm.texts import Texts, Words
from apronlog.llm.token_counts import (
    prefix_token_counts,
    token_budget,
    truncate_to_budget,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, read_table_rows

# Contractions, special tokens, characters that combine or change length when normalized, and unusual whitespace.
EDGE_CASE_FRAGMENTS = [
    *"a e s r l T the ing aaa ' 're 'LL ! ... 7 ² < | = <|endoftext|> <|startoftext|> endoftext".split(),
    *"é ß İ Σ 漢 😀 \u0301 \u0323 \u0338 \u0344 \u1100 \u1161 \u11a8 \u0958 \u212b \u0b47 \u0b3e \u0f73".split(
        " "
    ),
    *"\u00a0\u2000\x85\x1f\x00\u200d",
]


@pytest.fixture(scope="module")
def counter(tokenizer):
    return prefix_counter.PrefixCounter(tokenizer.to_str())


def count_prefix_tokens(encode, text):
    return [len(encode((text or "")[:end])) for end in range(len(text or "") + 1)]


@settings(max_examples=1500, deadline=None)
@given(
    word=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=10).map("".join)
    | st.text(max_size=12)
)
def test_prefix_counts_match_tokenizer(counter, encode, word):
    assert [0, *counter.counts(word)] == count_prefix_tokens(encode, word)


def test_counts_match_tokenizer_for_vocabulary_words(counter, tokenizer, encode):
    for token in sorted(tokenizer.get_vocab())[::5]:
        word = token.removesuffix("</w>")
        assert counter.counts(word)[-1] == len(encode(word))


def test_cache_overflow_does_not_change_counts(counter, encode, monkeypatch):
    monkeypatch.setattr(prefix_counter, "MAX_STEPS", 5)
    monkeypatch.setattr(vocabulary, "WORD_SLOTS", 8)
    monkeypatch.setattr(vocabulary, "MAX_REMEMBERED_NUMBERS", 50)

    def count_word_tokens(words):
        return np.array(
            [counter.counts(word)[-1] for word in words], np.int32
        ), np.arange(len(words) + 1)

    cache = vocabulary.WordCache(count_word_tokens)
    for text in [generate_text(seed % 3, 20) for seed in range(9)]:
        counts, offsets, _ = cache.look_up(Words.of(Texts.of(pa.array([text]))))
        assert counts[offsets].tolist() == [len(encode(word)) for word in text.split()]


@pytest.mark.parametrize("budget", [0, 7])
def test_prefix_counts_budget_and_truncation(spark, encode, budget):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(EDGE_CASE_FRAGMENTS),
        "  Internationalization isn't,.  Easy.A <|ENDOFTEXT|>",
    ]
    texts += [generate_text(seed, 8) for seed in range(30)] * 2
    docs_df = with_conflicting_columns(documents(spark, texts))
    result_columns = (
        prefix_token_counts("text"),
        token_budget("text", budget),
        truncate_to_budget("text", budget),
    )
    for text, prefix_counts, budget_stats, truncated in docs_df.select(
        "text", *result_columns
    ).collect():
        assert prefix_counts == count_prefix_tokens(encode, text)
        max_prefix_length = max(
            end for end, count in enumerate(prefix_counts) if count <= budget
        )
        assert budget_stats == (
            prefix_counts[-1],
            max_prefix_length,
            prefix_counts[max_prefix_length],
        )
        assert truncated == (text and text[:max_prefix_length])


def test_handles_long_texts_and_empty_table(spark, encode):
    texts = [
        generate_text(1, 60_000),
        "ab" * 100_000,
        "e\u0301" * 50_000,
        "e" + "\u0301" * 50_000,
        "e\u0301漢, " * 5_000,
    ]
    counts_df = documents(spark, texts).select(token_budget("text", 2048)["n_tokens"])
    assert counts_df.collect() == [(len(encode(text)),) for text in texts]
    assert documents(spark, []).select(prefix_token_counts("text")).collect() == []


def test_token_report_matches_tokenizer(spark, small_data, encode):
    expected = []
    for doc in read_table_rows(small_data, "documents"):
        counts = {
            "n_bytes": len(doc["text"].encode()),
            "n_tokens": len(encode(doc["text"])),
        }
        expected.append(
            {"doc_id": doc["doc_id"], **counts, "over_limit": counts["n_tokens"] > 2048}
        )
    assert_same_rows(
        queries.token_report(spark, small_data).select(*expected[0]), expected
    )
