"""Shingle sets and their circulant MinHash signatures.

See Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (ICML 2022). An
initial permutation breaks up the structure of the data. Circular shifts of a second permutation, one
per signature coordinate, replace the independent permutations of classic MinHash.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from apronlog.llm.arrays import GOLDEN_RATIO_64, change_mask, offsets_to_group_ids, mix
from apronlog.llm.texts import Texts, Words, shingle_hashes

_SHINGLE_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash LSH with signatures of length ``bands * rows``, over shingles hashed to ``2 ** universe_bits`` values.

    Two sets with Jaccard similarity ``s`` match in no band with probability ``(1 - s ** rows) ** bands``.
    With the defaults, this false negative rate is 5e-6 at 0.75 and 5e-8 at 0.8.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 4
    universe_bits: int = 22
    seed: int = 0

    def shingle_sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the offsets that group them by text."""
        words = Words.of(Texts.of(column).ascii_lower())
        hashes, offsets = shingle_hashes(
            words.hashes(), words.offsets, self.shingle_words
        )
        shingles = hashes.view(np.int64)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_indices = np.flatnonzero(
            change_mask(shingles, offsets_to_group_ids(offsets))
        )
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row per shingle set.

        Coordinate ``k`` is the minimum of ``circulant_perm[initial_perm[shingle] + k]`` over the set.
        """
        initial_perm, shifted_perms = _build_permutations(
            self.universe_bits, self.bands * self.rows, self.seed
        )
        positions = initial_perm[shingles & len(initial_perm) - 1]
        signatures = np.full(
            (len(offsets) - 1, self.bands * self.rows), len(initial_perm), np.uint32
        )
        for signature, (start, end) in zip(signatures, pairwise(offsets.tolist())):
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                values = shifted_perms[
                    positions[batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)]
                ]
                np.minimum(signature, values.min(axis=0), out=signature)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per signature and band: a 64-bit hash of the band's index and values."""
        banded = signatures.reshape(len(signatures), self.bands, self.rows)
        buckets = np.arange(self.bands, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(self.rows):
            buckets = mix(buckets + banded[:, :, row])
        return buckets.view(np.int64)


@lru_cache(maxsize=1)
def _build_permutations(
    universe_bits: int, shifts: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and a sliding-window view of the circulant one, with one column per shift."""
    rng = np.random.RandomState(seed)
    initial_perm, circulant_perm = (
        rng.permutation(np.arange(1 << universe_bits, dtype=np.uint32))
        for _ in range(2)
    )
    return initial_perm, sliding_window_view(
        np.resize(circulant_perm, len(circulant_perm) + shifts - 1).copy(), shifts
    )
