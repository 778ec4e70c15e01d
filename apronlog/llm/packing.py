"""Pack documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (JACM 2006). An array counts the
open sequences at each fill level, and each piece goes to the level that minimizes the sum of squared
counts. This keeps gap sizes varied, so the next piece is likely to fit one exactly.

The algorithm is online, so each task tokenizes and packs its documents as it reads them, without a
shuffle. A task's output depends only on its own input, so retries produce the same sequences.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from apronlog.llm.arrays import lengths_to_offsets, concat_ranges, to_list_array
from apronlog.llm.tasks import Columns, map_partitions, iter_slices
from apronlog.llm.texts import Texts
from apronlog.llm.vocabulary import WordCache, broadcast_vocabulary, pretokenize

MAX_OPEN_TOKENS = 16_000_000

_WORDS_PER_CALL = 128
_PIECE_SCHEMA = "start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids ARRAY<INT>"


def pack_documents(
    docs: DataFrame,
    capacity: int = 4096,
    end_id: int = 2,
    min_fragment: int | None = 16,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ``ids`` and sequence position.

    Each document is encoded as the tokens of its ``text`` followed by ``end_id``, ``doc_tokens`` in
    total; a null text yields only ``end_id``. A piece covers ``length`` tokens from ``start`` and is
    placed at ``offset`` in sequence ``sequence_id``, which holds at most ``capacity`` contiguous tokens.
    Every row is packed, including rows with a null or duplicate ``doc_id``.

    A long document is split into full sequences, and its remainder is packed like a short document. At
    the end of a partition, the emptiest sequences are split to fill gaps of at least ``min_fragment``
    tokens in the others. Pass ``min_fragment=None`` to skip this step and split only long documents.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    settings = {"capacity": capacity, "end_id": end_id, "min_fragment": min_fragment}
    pack_fn = partial(
        _pack_partition, vocabulary=broadcast_vocabulary(vocabulary), **settings
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_PIECE_SCHEMA}"
    pieces = map_partitions(docs.select("doc_id", "text"), pack_fn, schema)
    return pieces.withColumn(
        "sequence_id", expr("shiftleft(BIGINT(spark_partition_id()), 32) + sequence_id")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens``, piece ``offsets`` and ``input_ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    input_ids = concat(
        flatten("pieces.ids"), array_repeat(lit(pad_id), pad_length)
    ).alias("input_ids")
    return sequences.select(
        "sequence_id", "n_tokens", col("pieces.offset").alias("offsets"), input_ids
    )


class Piece(NamedTuple):
    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Online bin packer that indexes open sequences (lists of pieces) by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)
        self._n_open = 0

    def __len__(self) -> int:
        return self._n_open

    def best_level(self, size: int) -> int:
        """Return the fill level that minimizes the sum of squares, or 0 for a new sequence. Ties go to the fullest."""
        levels = np.flatnonzero(self.counts[: self.capacity - size + 1] > 0)[::-1]
        levels = np.append(levels, 0)
        cost_increase = np.where(
            levels + size < self.capacity, 2 * self.counts[levels + size] + 1, 0
        )
        cost_decrease = np.where(levels > 0, 2 * self.counts[levels] - 1, 0)
        return int(levels[np.argmin(cost_increase - cost_decrease)])

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Add a piece. Return a list containing its sequence if it is now full, or an empty list otherwise."""
        level = self.best_level(len(piece.ids))
        sequence = self._take(level) if level else []
        sequence.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return [sequence]
        self._open[level].append(sequence)
        self.counts[level] += 1
        self._n_open += 1
        return []

    def close(self, min_fragment: int | None) -> list[list[Piece]]:
        """Flush all open sequences.

        Gaps of at least ``min_fragment`` in the fullest sequences are first filled with tokens from the emptiest.
        """
        levels = np.repeat(np.arange(len(self.counts)), self.counts).tolist()
        sequences = [self._take(level) for level in levels]
        emptiest = 0
        for fullest in reversed(range(len(sequences))):
            gap = self.capacity - levels[fullest]
            while min_fragment and gap >= min_fragment and emptiest < fullest:
                fragment, remainder = sequences[emptiest].pop().cut(gap)
                sequences[fullest].append(fragment)
                gap -= len(fragment.ids)
                if len(remainder.ids):
                    sequences[emptiest].append(remainder)
                elif not sequences[emptiest]:
                    emptiest += 1
        return sequences[emptiest:]

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self._n_open -= 1
        return self._open[level].pop()


@lru_cache(maxsize=1)
def _get_token_id_cache(definition: str) -> WordCache:
    tokenizer = Tokenizer.from_str(definition)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets.append(
                len(ids)
                + np.searchsorted(encoding.word_ids, np.arange(len(word_batch)))
            )
            ids += encoding.ids
        return np.array(ids, np.int32), np.concatenate([*offsets, [len(ids)]])

    return WordCache(encode)


def _tokenize_documents(
    batch: pa.RecordBatch, vocabulary: Broadcast, end_id: int
) -> Iterator[Piece]:
    words = pretokenize(Texts.of(batch["text"]))
    cached_ids, starts, lengths = _get_token_id_cache(vocabulary.value).look_up(words)
    doc_offsets = lengths_to_offsets(lengths)[words.offsets]
    ids = np.insert(cached_ids[concat_ranges(starts, lengths)], doc_offsets[1:], end_id)
    for doc_id, (start, end) in zip(
        batch["doc_id"].to_pylist(),
        pairwise((doc_offsets + np.arange(len(doc_offsets))).tolist()),
    ):
        # Copy the ids, since a view buffered in an open sequence would keep the whole array in memory.
        yield Piece(doc_id, end - start, 0, ids[start:end].copy())


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    capacity: int,
    end_id: int,
    min_fragment: int | None,
) -> Iterator[Columns]:
    packer, next_id = SumOfSquaresPacker(capacity), 0
    for batch_slice in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        finished = []
        for remainder in _tokenize_documents(batch_slice, vocabulary, end_id):
            while len(remainder.ids):
                piece, remainder = remainder.cut(capacity)
                finished += packer.place(piece)
        # Flush to bound memory: pieces that fit no gap (e.g. many over half the capacity) would keep accumulating.
        if len(packer) * capacity > MAX_OPEN_TOKENS:
            finished += packer.close(min_fragment)
        yield _sequences_to_columns(finished, next_id)
        next_id += len(finished)
    if len(packer):
        yield _sequences_to_columns(packer.close(min_fragment), next_id)


def _sequences_to_columns(sequences: list[list[Piece]], first_id: int) -> Columns:
    pieces = [piece for sequence in sequences for piece in sequence]
    piece_counts = np.array([len(sequence) for sequence in sequences], int)
    offsets = lengths_to_offsets(np.array([len(piece.ids) for piece in pieces], int))
    return {
        "doc_id": [piece.doc_id for piece in pieces],
        "start": [piece.start for piece in pieces],
        "length": np.diff(offsets),
        "doc_tokens": [piece.doc_tokens for piece in pieces],
        "sequence_id": first_id + np.repeat(np.arange(len(sequences)), piece_counts),
        "offset": offsets[:-1]
        - np.repeat(offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts),
        "ids": to_list_array(
            np.concatenate([np.zeros(0, np.int32), *(piece.ids for piece in pieces)]),
            offsets,
        ),
    }
