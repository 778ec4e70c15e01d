"""BPE vocabularies with end-of-word suffixes, and a cache of per-word results.

These tokenizers are uncased, discard whitespace and never produce a token that spans it. A text's
tokens are the concatenation of its words' tokens, so each distinct word is tokenized only once.
"""

import json
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from apronlog.llm.texts import Texts, Words

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Together, these limits cap the cache at about 200 MB per Python worker.
WORD_SLOTS = 1 << 22
MAX_REMEMBERED_NUMBERS = 1 << 25


def broadcast_vocabulary(path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file, defaulting to the vocabulary in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    tokenizer_json = json.dumps({**config, "truncation": None, "padding": None})
    encode = partial(
        Tokenizer.from_str(tokenizer_json).encode, add_special_tokens=False
    )
    if (
        not config["model"].get("end_of_word_suffix")
        or encode("Ab,\n Cd.").ids != encode("ab , cd .").ids
    ):
        raise ValueError(
            f"{path} is not an uncased byte-pair vocabulary with word ends"
        )
    return SparkSession.active().sparkContext.broadcast(tokenizer_json)


def pretokenize(texts: Texts) -> Words:
    """Split texts into words, cheaply normalized to fewer distinct forms without changing their tokens.

    A leading capital is lowercased, and a period or comma after a letter starts a new word.
    """
    data = texts.data.copy()
    punct_indices = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    words = Words.of(
        Texts(data, texts.offsets),
        cuts=punct_indices[(data[punct_indices - 1] | 32) - ord("a") < 26],
    )
    data[words.starts[data[words.starts] - ord("A") < 26]] += 32
    return words


class WordCache:
    """A direct-mapped cache of one integer list per word, keyed by the word's 64-bit hash.

    ``compute_values`` returns the concatenated values of uncached words and the offsets that delimit
    them. Each hash maps to one slot, and a new word evicts that slot's previous entry.
    """

    def __init__(
        self, compute_values: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    ):
        self._work_out = compute_values
        self._forget()

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the value buffer and each word's start and length in it, computing any cache misses."""
        if self._used > MAX_REMEMBERED_NUMBERS:
            self._forget()
        hashes = words.hashes()
        slots = (hashes % WORD_SLOTS).view(np.int64)
        cached = self._slots.take(slots)
        misses = np.flatnonzero(cached["hash"] != hashes)
        _, first_idx, inverse_idx = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        values, offsets = self._work_out(words.spelled_out(misses[first_idx]))
        entries = np.rec.fromarrays(
            [hashes[misses[first_idx]], self._used + offsets[:-1], np.diff(offsets)],
            cached.dtype,
        )
        cached[misses], self._slots[slots[misses[first_idx]]] = (
            entries[inverse_idx],
            entries,
        )
        if self._used + len(values) > len(self._numbers):
            self._numbers = np.append(self._numbers[: self._used], values)
        self._numbers[self._used : self._used + len(values)] = values
        self._used += len(values)
        return (
            self._numbers,
            cached["start"].astype(np.int64),
            cached["length"].astype(np.int64),
        )

    def _forget(self) -> None:
        self._slots = np.zeros(
            WORD_SLOTS,
            [("hash", np.uint64), ("start", np.uint32), ("length", np.uint32)],
        )
        self._numbers, self._used = np.empty(MAX_REMEMBERED_NUMBERS, np.int32), 0
