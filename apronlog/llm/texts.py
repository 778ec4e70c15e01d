"""Flat array representations of the bytes and words in a batch of texts.

Words are delimited by spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns.
Null texts are treated as empty.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from apronlog.llm.arrays import (
    GOLDEN_RATIO_64,
    offsets_to_group_ids,
    group_sums,
    mix,
    lengths_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, with text ``i`` stored in ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def ascii_lower(self) -> "Texts":
        return Texts(
            self.data + (self.data - ord("A") < 26).view(np.uint8) * 32, self.offsets
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
        n_blocks = (ends - starts + 7) // 8
        block_starts = np.repeat(starts, n_blocks) + 8 * concat_ranges(0, n_blocks)
        remaining_bytes = (np.repeat(ends, n_blocks) - block_starts).astype(np.uint64)
        blocks = eight_byte_blocks(self.data)[block_starts] << 8 * (
            8 - np.minimum(remaining_bytes, 8)
        )
        return mix(
            group_sums(
                mix(blocks + remaining_bytes * GOLDEN_RATIO_64).view(np.int64),
                lengths_to_offsets(n_blocks),
            ).view(np.uint64)
        )


@dataclass(frozen=True)
class Words:
    """Word boundaries: word ``j`` spans bytes ``starts[j]`` to ``ends[j]``. ``offsets`` groups the words by text."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, cuts: np.ndarray | None = None) -> "Words":
        """Split texts into words on whitespace and at the optional byte positions in ``cuts``."""
        in_word = (texts.data != 0x20) & (texts.data - 0x09 > 4)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[
            texts.offsets if cuts is None else np.append(texts.offsets, cuts)
        ] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    def spelled_out(self, indices: np.ndarray) -> list[str]:
        data = self.texts.data.tobytes()
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [data[start:end].decode(errors="replace") for start, end in spans]


def eight_byte_blocks(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte position, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ``width``-word shingle, and offsets that group the hashes by text.

    A text shorter than ``width`` words produces a single shingle, and a text without words produces none.
    """
    n_words = np.diff(offsets)
    padding_offsets = (width - 1) * np.arange(len(offsets))
    padded_size = len(word_hashes) + padding_offsets[-1]
    padded_hashes = np.zeros(padded_size + width, np.uint64)
    padded_hashes[
        np.arange(len(word_hashes)) + padding_offsets[offsets_to_group_ids(offsets)]
    ] = word_hashes
    rolling_hashes = padded_hashes[:padded_size].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded_hashes[shift : shift + padded_size]
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return mix(
        rolling_hashes[concat_ranges((offsets + padding_offsets)[:-1], n_shingles)]
    ), lengths_to_offsets(n_shingles)
