"""Exact Jaccard comparisons within groups of sets, tiled to fit in a task regardless of group size."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest

from apronlog.llm.arrays import (
    change_mask,
    from_list_array,
    group_sums,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from apronlog.llm.tasks import (
    Columns,
    aggregate_by_key,
    map_partitions,
    rebatch_by_group,
)

SHINGLES_PER_BLOCK = 1 << 16

_TILE_KEYS = "arena", "low", "high"


def find_verified_links(
    members_df: DataFrame, sets_df: DataFrame, least: Fraction
) -> DataFrame:
    """Return enough edges (``one``, ``other``) to connect every candidate pair with Jaccard similarity >= ``least``.

    ``sets_df`` holds the sorted ``shingles`` of each ``doc_id``. Each row of ``members_df`` assigns a set to a
    candidate group (``arena``), with its ``n_shingles``, current ``component`` and ``reach`` (the size of the
    largest set it could match). Probe sets, flagged by ``challenges``, are compared with all others in the group.

    Each group's probe and non-probe sets are hash-partitioned into separate blocks. A tile pairs a
    probe block with any block in the same group.
    """
    block_counts = [
        expr(
            f"ceil(sum(IF({condition}, n_shingles, 0)) / {SHINGLES_PER_BLOCK}) AS {name}"
        )
        for condition, name in [
            ("challenges", "n_challenging"),
            ("NOT challenges", "n_other"),
        ]
    ]
    joined_df = members_df.join(
        aggregate_by_key(members_df, "arena", *block_counts), "arena"
    ).join(sets_df, "doc_id")
    replicated_df = joined_df.selectExpr(
        "arena",
        "doc_id",
        "component",
        "reach",
        "shingles",
        "IF(challenges, pmod(hash(doc_id), n_challenging), n_challenging + pmod(hash(doc_id), n_other)) AS block",
        "explode(sequence(0, n_challenging + IF(challenges, n_other, 0) - 1)) AS opposite",
    )
    tiles_df = replicated_df.withColumns(
        {"low": F.least("block", "opposite"), "high": greatest("block", "opposite")}
    )
    sorted_df = tiles_df.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "doc_id"
    )
    return map_partitions(
        sorted_df, partial(_compare_tiles, least=least), "one BIGINT, other BIGINT"
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], least: Fraction
) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        shingles, offsets = from_list_array(batch["shingles"])
        columns = {
            name: batch[name].to_numpy()
            for name in (*_TILE_KEYS, "doc_id", "component", "reach", "block")
        }
        sizes = np.diff(offsets)
        max_sizes = columns["reach"]
        components = columns["component"].copy()
        edges = []
        is_low = columns["block"] == columns["low"]
        is_high = columns["block"] == columns["high"]
        for start, end in pairwise(
            run_offsets(change_mask(*(columns[name] for name in _TILE_KEYS)))
        ):
            high_indices = start + np.flatnonzero(is_high[start:end])
            for src in start + np.flatnonzero(is_low[start:end]):
                candidates = (
                    high_indices[high_indices > src] if is_high[src] else high_indices
                )
                candidates = candidates[
                    (components[candidates] != components[src])
                    & (sizes[candidates] <= max_sizes[src])
                ]
                if not len(
                    candidates := candidates[sizes[src] <= max_sizes[candidates]]
                ):
                    continue
                intersection_sizes = _count_shared_shingles(
                    shingles, offsets, src, candidates
                )
                union_sizes = sizes[src] + sizes[candidates] - intersection_sizes
                matches = candidates[
                    intersection_sizes * least.denominator
                    >= union_sizes * least.numerator
                ]
                # One edge per component is enough. Merge the components to skip further comparisons between them.
                matched_components, first_indices = np.unique(
                    components[matches], return_index=True
                )
                components[start:end][
                    np.isin(components[start:end], matched_components)
                ] = components[src]
                edges += [(src, dst) for dst in matches[first_indices]]
        src_ids, candidates = columns["doc_id"][np.array(edges, int).reshape(-1, 2).T]
        yield {"one": src_ids, "other": candidates}


def _count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, src: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the intersection size between the set at index ``src`` and each candidate set."""
    sizes = offsets[candidates + 1] - offsets[candidates]
    src_set = shingles[offsets[src] : offsets[src + 1]]
    dst_sets = shingles[concat_ranges(offsets[candidates], sizes)]
    return group_sums(
        src_set.take(src_set.searchsorted(dst_sets), mode="clip") == dst_sets,
        lengths_to_offsets(sizes),
    )
