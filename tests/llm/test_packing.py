"""Tests that packing preserves every document's tokens and places pieces by the sum-of-squares heuristic."""

import struct
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from apronlog.llm import queries
from apronlog.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import read_table_rows


def get_sequence_lengths(pieces, capacity):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within ``capacity``."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and 0 < piece.length <= capacity - piece.offset
        )
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_placement_minimises_sum_of_squares():
    rng, packer = Random(0), SumOfSquaresPacker(20)

    def compute_placement_cost(level, size):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for size in [rng.randint(1, 20) for _ in range(2000)]:
        candidate_levels = [
            level for level in range(21 - size) if level == 0 or packer.counts[level]
        ]
        assert packer.best_level(size) == min(
            reversed(candidate_levels),
            key=lambda level: compute_placement_cost(level, size),
        )
        packer.place(Piece(0, size, 0, np.zeros(size)))
    # For perfectly packable sizes, the heuristic leaves at most about sqrt(pieces * capacity) sequences open.
    assert len(packer) == packer.counts.sum() < (2000 * 20) ** 0.5


@pytest.mark.parametrize("min_fragment", [None, 1])
def test_every_token_is_packed_exactly_once(spark, encode, min_fragment):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "x<|endoftext|>y",
        generate_text(0, 20_000),
    ]
    texts += [generate_text(seed, seed % 30) for seed in range(200)]
    doc_ids = [*range(len(texts)), None, 20, 20]
    texts += ["no id", texts[20], "the same id"]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, texts, doc_ids)),
        64,
        min_fragment=min_fragment,
    )
    pieces = packed_df.collect()
    actual_tokens = [
        (p.doc_id, p.doc_tokens, p.start + i, token)
        for p in pieces
        for i, token in enumerate(p.ids)
    ]
    encoded_docs = [[*encode(text), 2] for text in texts]
    assert Counter(actual_tokens) == Counter(
        (doc_id, len(tokens), *pair)
        for doc_id, tokens in zip(doc_ids, encoded_docs)
        for pair in enumerate(tokens)
    )
    lengths = get_sequence_lengths(pieces, 64)
    if min_fragment:
        assert (
            sum(length < 64 for length in lengths.values())
            <= packed_df.rdd.getNumPartitions()
        )
    else:
        assert len(pieces) == sum(-(-len(tokens) // 64) for tokens in encoded_docs)


def test_sequences_are_padded_unless_length_is_power_of_two(spark, encode):
    packed_df = pack_documents(
        documents(spark, ["a b c", "a b c d e"]), 8, min_fragment=None
    )
    sequences = sorted(
        row[1:] for row in assemble_sequences(packed_df, 8, pad_id=-1).collect()
    )
    assert sequences == [
        (4, [0], [*encode("a b c"), 2]),
        (6, [0], [*encode("a b c d e"), 2, -1, -1]),
    ]


def test_packing_report_covers_all_tokens_with_high_fill_rate(
    spark, medium_data, encode
):
    tokens_by_doc = {
        doc["doc_id"]: [*encode(doc["text"]), 2]
        for doc in read_table_rows(medium_data, "documents")
    }
    pieces = queries.packing_report(spark, medium_data).collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *token_ids)
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.99 * 4096 * len(get_sequence_lengths(pieces, 4096))


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).collect() == []
