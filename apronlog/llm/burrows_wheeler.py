"""Find duplicate byte windows with a Burrows-Wheeler transform (BWT).

The longest common prefixes (LCP) of adjacent suffixes are derived from the BWT in increasing order of
length, by breadth-first backward extension of intervals; see Beller, Gog, Ohlebusch and Schnattinger,
"Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013). Stopping
at a threshold leaves unresolved exactly those adjacent suffixes that share at least that many bytes.

The data is treated as cyclic, so no byte value has to be reserved as a sentinel.
"""

import numpy as np

from apronlog.llm.arrays import (
    change_mask,
    offsets_to_group_ids,
    concat_ranges,
    run_offsets,
)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by at least their first ``depth`` bytes.

    Each pass sorts by as many ranks from the previous pass as fit into one 64-bit key.
    """
    rank, prefix_length = data.astype(np.uint64), 1
    while True:
        rank_bits = max(int(rank.max()).bit_length(), 1)
        ranks_per_key = min(64 // rank_bits, -(-depth // prefix_length))
        keys = rank.copy()
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(rank, -i * prefix_length)
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        rank[order] = np.cumsum(change_mask(keys[order])) - 1


def build_bounded_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``threshold``; 0 for the first.

    Level ``n`` holds intervals of suffixes that share ``n`` bytes. Extending one by a preceding byte
    gives an interval of level ``n + 1``. If the LCP at its end is still unset, the suffixes on either side
    of that boundary share exactly ``n`` bytes, and the interval is queued for further extension.
    """
    size = len(bwt)
    last_to_first = np.empty(size, np.int32)
    last_to_first[np.argsort(bwt, kind="stable")] = np.arange(size, dtype=np.int32)
    lcp = np.full(size + 1, threshold, np.int32)
    starts, ends = np.array([0]), np.array([size])
    for level in range(threshold):
        rows = concat_ranges(starts, ends - starts)
        preceding_bytes = bwt[rows]
        order = np.argsort(preceding_bytes, kind="stable")
        interval_ids = np.repeat(np.arange(len(starts), dtype=np.int32), ends - starts)
        extension_offsets = run_offsets(
            change_mask(preceding_bytes[order], interval_ids[order])
        )
        ends = last_to_first[rows[order[extension_offsets[1:] - 1]]] + 1
        unvisited = np.flatnonzero(lcp[ends] == threshold)
        starts = last_to_first[rows[order[extension_offsets[unvisited]]]]
        ends = ends[unvisited]
        lcp[ends] = level
    lcp[0] = 0
    return lcp[:-1]


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the spans covered by windows that also occur in a passage with a lower owner id.

    Passage ``i`` is ``data[offsets[i]:offsets[i + 1]]``, and windows never cross passage boundaries. Returns
    each span's passage index, and its start and end within that passage.
    """
    suffixes = build_suffix_array(data, width)
    window_ids = np.cumsum(
        build_bounded_lcp_array(data[suffixes - 1], width) < width, dtype=np.int32
    )
    passage_ids = offsets_to_group_ids(offsets)
    in_bounds = suffixes + width <= offsets[1:][passage_ids[suffixes]]
    suffixes = suffixes[in_bounds]
    group_offsets = run_offsets(change_mask(window_ids[in_bounds]))
    window_owner_ids = owner_ids[passage_ids[suffixes]]
    min_owner_ids = np.repeat(
        np.minimum.reduceat(window_owner_ids, group_offsets[:-1]),
        np.diff(group_offsets),
    )
    duplicate_starts = np.sort(suffixes[window_owner_ids > min_owner_ids])
    span_offsets = run_offsets(
        change_mask(
            duplicate_starts - np.arange(len(duplicate_starts)),
            passage_ids[duplicate_starts],
        )
    )
    starts = duplicate_starts[span_offsets[:-1]]
    ends = duplicate_starts[span_offsets[1:] - 1] + width
    span_passage_ids = passage_ids[starts]
    return (
        span_passage_ids,
        starts - offsets[span_passage_ids],
        ends - offsets[span_passage_ids],
    )
