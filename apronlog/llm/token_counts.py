"""Token counts for every prefix of a text, used to apply token budgets without re-encoding.

Each text has a two-level lookup table: the cumulative count before each word, and the prefix counts
of each distinct word, computed by ``prefix_counter``. Counts match the ``tokenizers`` library without
BOS and EOS tokens. Null texts are treated as empty. Each text is processed independently, so no
shuffle is needed.
"""

from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import left

from apronlog.llm.arrays import lengths_to_offsets, concat_ranges, to_list_array
from apronlog.llm.prefix_counter import PrefixCounter
from apronlog.llm.tasks import Columns, map_texts
from apronlog.llm.texts import Texts
from apronlog.llm.vocabulary import WordCache, broadcast_vocabulary, pretokenize


def token_budget(
    text: Column | str, budget: int, vocabulary: str | None = None
) -> Column:
    """Return a struct of ``n_tokens``, plus ``fit_chars`` and ``fit_tokens`` of the longest prefix within budget."""
    if budget < 0:
        raise ValueError("a budget cannot be negative")
    compute = partial(
        _compute_budget_columns,
        budget=budget,
        vocabulary=broadcast_vocabulary(vocabulary),
    )
    return map_texts(
        compute, text, "n_tokens BIGINT, fit_chars BIGINT, fit_tokens BIGINT"
    )


def truncate_to_budget(
    text: Column | str, budget: int, vocabulary: str | None = None
) -> Column:
    """Truncate a text to its longest prefix with at most ``budget`` tokens. Nulls are preserved."""
    return left(text, token_budget(text, budget, vocabulary)["fit_chars"].cast("int"))


def prefix_token_counts(text: Column | str, vocabulary: str | None = None) -> Column:
    """Return an array whose zero-based element ``i`` is the token count of the first ``i`` characters."""
    compute = partial(
        _compute_prefix_counts, vocabulary=broadcast_vocabulary(vocabulary)
    )
    return map_texts(compute, text, "counts ARRAY<INT>")["counts"]


@lru_cache(maxsize=1)
def _get_prefix_table_cache(definition: str) -> WordCache:
    counter = PrefixCounter(definition)

    def count_prefix_tokens(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts = np.fromiter(chain.from_iterable(map(counter.counts, words)), np.int32)
        return counts, lengths_to_offsets(np.fromiter(map(len, words), np.int64))

    return WordCache(count_prefix_tokens)


class _PrefixTables:
    """Prefix token count tables for a slice of texts. Positions are character offsets from the start of the slice."""

    def __init__(self, column: pa.Array, vocabulary: Broadcast):
        texts = Texts.of(column)
        words = pretokenize(texts)
        self._within, self._entries, self._lengths = _get_prefix_table_cache(
            vocabulary.value
        ).look_up(words)
        self._before = lengths_to_offsets(
            self._within[self._entries + self._lengths - 1]
        )
        continuation_positions = np.flatnonzero(texts.data >> 6 == 2)
        self._starts = words.starts - np.searchsorted(
            continuation_positions, words.starts
        )
        self._texts = texts.offsets - np.searchsorted(
            continuation_positions, texts.offsets
        )
        self._words = words.offsets
        self.n_chars, self.n_tokens = np.diff(self._texts), np.diff(
            self._before[words.offsets]
        )

    def table(self, text_idx: int) -> np.ndarray:
        """Return the token count of every prefix of a text. Trailing whitespace adds no tokens."""
        word_slice = slice(self._words[text_idx], self._words[text_idx + 1])
        lengths = self._lengths[word_slice]
        prefix_ends = concat_ranges(
            self._starts[word_slice] - self._texts[text_idx] + 1, lengths
        )
        preceding_counts = np.repeat(
            self._before[word_slice] - self._before[word_slice.start], lengths
        )
        counts = np.append(
            0,
            preceding_counts
            + self._within[concat_ranges(self._entries[word_slice], lengths)],
        )
        return np.repeat(
            counts, np.diff(prefix_ends, prepend=0, append=self.n_chars[text_idx] + 1)
        )

    def longest_prefix(self, text_idx: int, budget: int) -> tuple[int, int]:
        """Return the character and token counts of the longest prefix within ``budget``, which the text must exceed.

        Counts never decrease from word to word, but can within a word when a longer token replaces shorter ones.
        """
        token_offset = self._before[self._words[text_idx]]
        word_idx = np.searchsorted(self._before, token_offset + budget, "right") - 1
        word_prefix_counts = self._within[
            self._entries[word_idx] : self._entries[word_idx] + self._lengths[word_idx]
        ]
        counts = (
            self._before[word_idx] - token_offset + np.append(0, word_prefix_counts)
        )
        word_prefix_length = np.flatnonzero(counts <= budget)[-1]
        return (
            self._starts[word_idx] - self._texts[text_idx] + word_prefix_length,
            counts[word_prefix_length],
        )


def _compute_budget_columns(
    column: pa.Array, budget: int, vocabulary: Broadcast
) -> Columns:
    tables = _PrefixTables(column, vocabulary)
    fit_chars = tables.n_chars.copy()
    fit_tokens = tables.n_tokens.copy()
    for text_idx in np.flatnonzero(tables.n_tokens > budget):
        fit_chars[text_idx], fit_tokens[text_idx] = tables.longest_prefix(
            text_idx, budget
        )
    return {
        "n_tokens": tables.n_tokens,
        "fit_chars": fit_chars,
        "fit_tokens": fit_tokens,
    }


def _compute_prefix_counts(column: pa.Array, vocabulary: Broadcast) -> Columns:
    tables = _PrefixTables(column, vocabulary)
    counts = np.concatenate([tables.table(text_idx) for text_idx in range(len(column))])
    return {"counts": to_list_array(counts, lengths_to_offsets(tables.n_chars + 1))}
