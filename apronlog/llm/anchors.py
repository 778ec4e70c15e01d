"""Split a corpus into passages and assign routes (partition keys), so that identical byte windows share a route.

A window's anchor is the minimum hash over its substrings of about half its width (a minimizer;
Roberts et al., Bioinformatics 2004). Identical windows have the same anchor, and adjacent windows usually
share one. Windows whose anchor occurs in only one document cannot be duplicates and are pruned.

An anchor's route is derived from its first occurrence, so a duplicated passage stays contiguous and is
co-located with its original. A hot anchor, one that occurs in many documents, gets its own route instead, which
spreads a large duplicate cluster over many tasks. Hash collisions only add false-positive candidates.

Text with hot anchors fragments into one passage every few bytes, so adjacent passages are grouped into chains
with route-defined boundaries. Identical text yields identical chains, which can be combined before being split.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from apronlog.llm.arrays import (
    GOLDEN_RATIO_64,
    change_mask,
    offsets_to_group_ids,
    group_sums,
    mix,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    stable_argsort,
    to_list_array,
)
from apronlog.llm.tasks import Columns, map_partitions, iter_slices
from apronlog.llm.texts import Texts, eight_byte_blocks
from apronlog.session import estimate_num_partitions

MIN_WIDTH = 16
# An anchor that occurs in more documents than this is treated as a hot key.
HOT_ANCHOR_THRESHOLD = 12
# Anchors are loaded into memory one bucket at a time.
TEXT_BYTES_PER_BUCKET = 24 << 20
TEXT_BYTES_PER_PARTITION = 1 << 30
# Bytes of an original document that map to one route; also the maximum number of windows per passage.
ROUTE_BYTES = 1 << 14
# One route in this many starts a new chain. Larger values give fewer chains, but near-duplicates share fewer of them.
PASSAGES_PER_CHAIN = 12

_COMBINE_SLICE_BYTES = 4 << 20
_HASH_CHUNK_BYTES = 1 << 15

# A run is a sequence of consecutive windows in a text, keyed by anchor and later by route. The layout
# keeps the mostly-zero bytes adjacent to improve shuffle compression.
_LOCATION_FIELDS = [("start", "<i4"), ("doc_id", "<i8"), ("windows", ">u2")]
_ANCHOR_RUN_DTYPE = np.dtype([("anchor", "<u4"), *_LOCATION_FIELDS])
_ROUTED_RUN_DTYPE = np.dtype([*_LOCATION_FIELDS, ("route", "<u8")])
_BUCKET_PAYLOAD_SCHEMA = "bucket INT, content BINARY"
_LOCATIONS_TYPE = "ARRAY<STRUCT<route: BIGINT, start: INT, length: INT>>"
_CHAINS_SCHEMA = f"doc_id BIGINT, chains ARRAY<STRUCT<places: {_LOCATIONS_TYPE}, start: INT, length: INT>>"


def find_candidate_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return the candidate duplicate ``chains`` for each ``doc_id``, with ``start`` and ``length`` in bytes.

    A chain's ``places`` lists its passages: their ``route``, ``start`` within the chain and ``length``.
    If two documents contain the same window of ``width`` bytes, every occurrence lies within such a
    passage, and those passages share a route. Only anchors are shuffled, packed into one payload per
    input slice and target bucket. Texts with the same id share their chains.
    """
    if width < MIN_WIDTH:
        raise ValueError(f"windows must have at least {MIN_WIDTH} bytes")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = estimate_num_partitions(
        texts.sparkSession, text_bytes, TEXT_BYTES_PER_PARTITION
    )
    buckets = n_partitions * max(
        1, -(-text_bytes // (n_partitions * TEXT_BYTES_PER_BUCKET))
    )

    def shuffle_and_reduce(
        payloads: DataFrame,
        reducer: Callable[[list[pa.RecordBatch]], Iterator],
        schema: str,
    ) -> DataFrame:
        shuffled = payloads.repartitionById(
            n_partitions, "bucket"
        ).sortWithinPartitions("bucket")
        return map_partitions(
            shuffled,
            lambda batches: chain.from_iterable(
                map(reducer, _group_by_bucket(batches))
            ),
            schema,
        )

    anchor_runs = map_partitions(
        texts,
        partial(_partition_anchor_runs, width=width, buckets=buckets),
        f"{_BUCKET_PAYLOAD_SCHEMA}, routed BOOLEAN",
    )
    routed_runs = shuffle_and_reduce(
        anchor_runs, partial(_route_anchors, buckets=buckets), _BUCKET_PAYLOAD_SCHEMA
    )
    return shuffle_and_reduce(
        routed_runs, partial(_merge_routed_runs, width=width), _CHAINS_SCHEMA
    )


def compute_window_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor of every complete sliding window of ``width`` bytes."""
    n_blocks = width // 16
    blocks = eight_byte_blocks(data).copy()
    n_hashes = len(data) - 8 * n_blocks + 1
    hashes = np.zeros(n_hashes, np.uint64)
    for block_idx in range(n_blocks):
        hashes ^= hashes >> 29
        hashes += blocks[8 * block_idx : 8 * block_idx + n_hashes]
        hashes *= GOLDEN_RATIO_64
    n_covered = 1
    hashes_per_window = width - 8 * n_blocks + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _iter_anchor_runs(texts: Texts, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of anchor, row index, start and window count for the runs of windows that share an anchor."""
    start_limits = np.maximum(texts.offsets[1:] - width + 1, texts.offsets[:-1])
    boundaries = np.union1d(texts.offsets, start_limits)
    for chunk_start in range(0, len(texts.data) - width + 1, _HASH_CHUNK_BYTES):
        anchors = compute_window_anchors(
            texts.data[chunk_start : chunk_start + _HASH_CHUNK_BYTES + width - 1], width
        )
        is_run_start = change_mask(anchors)
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(anchors)]
                    )
                )
            ]
            - chunk_start
        ] = True
        offsets = chunk_start + run_offsets(is_run_start)
        row_ids = np.searchsorted(texts.offsets, offsets[:-1], "right") - 1
        in_bounds = offsets[:-1] < start_limits[row_ids]
        starts = offsets[:-1][in_bounds]
        row_ids = row_ids[in_bounds]
        yield mix(anchors[starts - chunk_start]), row_ids, starts - texts.offsets[
            row_ids
        ], np.diff(offsets)[in_bounds]


def _partition_anchor_runs(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[Columns]:
    """Partition runs into buckets by anchor.

    If an anchor is already hot within the slice, its bucket receives only a sentinel run with zero
    windows. The actual runs are assigned a route immediately and bucketed by document instead.
    """
    for batch_slice in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], _COMBINE_SLICE_BYTES)
    ):
        run_chunks = list(_iter_anchor_runs(Texts.of(batch_slice["text"]), width))
        if not run_chunks:
            continue
        hashes, row_ids, starts, window_counts = map(np.concatenate, zip(*run_chunks))
        # From here on, an anchor holds its bucket id in the high bits and 32 hash bits in the low bits.
        anchors = (hashes >> 32) * np.uint64(buckets) >> 32 << 32 | hashes & 0xFFFFFFFF
        locations = {
            "start": starts,
            "doc_id": batch_slice["doc_id"].to_numpy()[row_ids],
            "windows": window_counts,
        }

        anchor_row_keys = np.sort(anchors << 32 | row_ids.view(np.uint64))
        doc_anchors = anchor_row_keys[change_mask(anchor_row_keys)] >> 32
        hot_indices = np.flatnonzero(
            pc.is_in(
                anchors & 0xFFFFFFFF,
                pa.array(
                    doc_anchors[HOT_ANCHOR_THRESHOLD:][
                        doc_anchors[HOT_ANCHOR_THRESHOLD:]
                        == doc_anchors[:-HOT_ANCHOR_THRESHOLD]
                    ]
                ),
            )
        )
        routed_runs = _build_records(
            _ROUTED_RUN_DTYPE, {**locations, "route": anchors}, hot_indices
        )
        yield _pack_by_bucket(
            routed_runs, _assign_buckets(routed_runs["doc_id"], buckets), routed=True
        )

        emit_mask = np.ones(len(anchors), bool)
        emit_mask[hot_indices] = window_counts[hot_indices] = 0
        emit_mask[
            hot_indices[np.unique(anchors[hot_indices], return_index=True)[1]]
        ] = True
        yield _pack_by_bucket(
            _build_records(
                _ANCHOR_RUN_DTYPE, {**locations, "anchor": anchors}, emit_mask
            ),
            anchors[emit_mask] >> 32,
            routed=False,
        )


def _group_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    batches_with_offsets = (
        (batch, run_offsets(change_mask(batch["bucket"].to_numpy())))
        for batch in batches
    )
    bucket_slices = (
        batch[start:end]
        for batch, offsets in batches_with_offsets
        for start, end in pairwise(offsets)
    )
    return (
        list(group)
        for _, group in groupby(
            bucket_slices, lambda batch_slice: batch_slice["bucket"][0].as_py()
        )
    )


def _route_anchors(batches: list[pa.RecordBatch], buckets: int) -> Iterator[Columns]:
    """Assign a route to the runs of every anchor found in multiple documents, and bucket them by document."""
    unrouted_batches = []
    for batch in batches:
        yield batch.filter(batch["routed"])
        unrouted_batches.append(batch.filter(pc.invert(batch["routed"])))
    runs = _unpack_records(unrouted_batches, _ANCHOR_RUN_DTYPE)
    order = stable_argsort(runs["anchor"])
    group_sizes = np.diff(run_offsets(change_mask(runs["anchor"][order])))
    runs, group_offsets = runs.take(
        order[np.repeat(group_sizes > 1, group_sizes)]
    ), lengths_to_offsets(group_sizes[group_sizes > 1])
    if not len(runs):
        return
    bucket_id = batches[0]["bucket"][0].as_py()
    # The sort is stable, so within an anchor the runs of one text remain adjacent and ordered by start.
    n_docs = group_sums(change_mask(runs["anchor"], runs["doc_id"]), group_offsets)
    is_hot = (n_docs > HOT_ANCHOR_THRESHOLD) | (
        group_sums(runs["windows"] == 0, group_offsets) > 0
    )

    group_ids = offsets_to_group_ids(group_offsets)
    original_doc_ids = np.minimum.reduceat(runs["doc_id"], group_offsets[:-1])
    original_starts = np.where(
        runs["doc_id"] == original_doc_ids[group_ids],
        runs["start"],
        np.iinfo(np.int32).max,
    )
    segment_ids = (
        np.minimum.reduceat(original_starts, group_offsets[:-1]) // ROUTE_BYTES
    ).astype(np.uint64)
    origin_routes = mix(mix(original_doc_ids.view(np.uint64)) + segment_ids)
    routes = np.where(
        is_hot,
        runs["anchor"][group_offsets[:-1]].astype(np.uint64) | bucket_id << 32,
        origin_routes,
    )
    is_candidate = (is_hot | (n_docs > 1))[group_ids] & (runs["windows"] > 0)
    routed_runs = _build_records(
        _ROUTED_RUN_DTYPE,
        {
            "route": routes[group_ids],
            **{name: runs[name] for name, _ in _LOCATION_FIELDS},
        },
        is_candidate,
    )
    yield _pack_by_bucket(routed_runs, _assign_buckets(routed_runs["doc_id"], buckets))


def _merge_routed_runs(batches: list[pa.RecordBatch], width: int) -> Iterator[Columns]:
    """Merge adjacent runs with the same route into passages of at most ``ROUTE_BYTES`` windows, then build chains."""
    runs = _unpack_records(batches, _ROUTED_RUN_DTYPE)
    doc_indices = pa.array(runs["doc_id"].copy()).dictionary_encode().indices.to_numpy()
    runs = runs.take(np.argsort(doc_indices.astype(np.int64) << 32 | runs["start"]))
    ends = runs["start"].astype(np.int64) + runs["windows"]
    is_span_start = change_mask(runs["doc_id"], runs["route"])
    is_span_start[1:] |= runs["start"][1:] > ends[:-1]
    ends = np.maximum.reduceat(ends, np.flatnonzero(is_span_start))
    runs = runs[is_span_start]
    n_passages = -((runs["start"] - ends) // ROUTE_BYTES)
    runs = np.repeat(runs, n_passages)
    ends = np.repeat(ends, n_passages)
    starts = runs["start"] + ROUTE_BYTES * concat_ranges(0, n_passages)
    yield _build_chains(
        runs["doc_id"],
        runs["route"],
        starts,
        np.minimum(ends - starts, ROUTE_BYTES),
        width,
    )


def _build_chains(
    doc_ids: np.ndarray,
    routes: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    width: int,
) -> Columns:
    is_chain_start = change_mask(doc_ids) | (
        mix(routes) % np.uint64(PASSAGES_PER_CHAIN) == 0
    )
    is_chain_start[1:] |= starts[1:] != (starts + window_counts)[:-1]
    chain_offsets = run_offsets(is_chain_start)
    doc_offsets = run_offsets(change_mask(doc_ids[is_chain_start]))
    location_columns = (
        routes.astype(np.int64),
        starts - np.repeat(starts[is_chain_start], np.diff(chain_offsets)),
        window_counts + width - 1,
    )
    location_lists = to_list_array(
        pa.StructArray.from_arrays(location_columns, ["route", "start", "length"]),
        chain_offsets,
    )
    chain_columns = (
        location_lists,
        starts[is_chain_start],
        group_sums(window_counts, chain_offsets) + width - 1,
    )
    return {
        "doc_id": doc_ids[is_chain_start][doc_offsets[:-1]],
        "chains": to_list_array(
            pa.StructArray.from_arrays(chain_columns, ["places", "start", "length"]),
            doc_offsets,
        ),
    }


def _assign_buckets(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return mix(doc_ids.astype(np.uint64)) % np.uint64(buckets)


def _build_records(
    dtype: np.dtype, columns: dict[str, np.ndarray], selection: np.ndarray
) -> np.ndarray:
    return np.rec.fromarrays(
        [columns[name][selection] for name in dtype.names], dtype
    ).view(np.ndarray)


def _pack_by_bucket(
    records: np.ndarray, buckets: np.ndarray, routed: bool = True
) -> Columns:
    """Serialize records into one binary payload row per bucket, preserving their order."""
    order = stable_argsort(buckets)
    bucket_offsets = run_offsets(change_mask(buckets[order]))
    buffers = (bucket_offsets * records.itemsize).astype(np.int32), records.take(
        order
    ).view(np.uint8)
    payloads = pa.Array.from_buffers(
        pa.binary(), len(bucket_offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return {
        "bucket": buckets[order[bucket_offsets[:-1]]],
        "content": payloads,
        "routed": np.full(len(payloads), routed),
    }


def _unpack_records(batches: list[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    payloads = [Texts.of(batch["content"]).data for batch in batches]
    return np.concatenate([np.zeros(0, np.uint8), *payloads]).view(dtype)
