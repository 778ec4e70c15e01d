"""Exact near-duplicate detection for embeddings, using int8 dot products with a quantisation error bound.

A unit vector ``x`` is ``scale * codes + residual``, with codes from -127 to 127. If ``a`` and ``b`` are
the residual norms of two vectors, their cosine similarity differs from their quantised dot product
by at most ``a + b + a * b``. Only candidate pairs that this bound cannot prune are recomputed in double
precision, so there are no false negatives.

Identical vectors are deduplicated first. The distinct vectors are hash-partitioned into blocks, and each
task multiplies two blocks tile by tile. Tasks emit neighbour counts and a spanning forest instead of pairs,
so a dense cluster produces no more rows than it has vectors. The number of dot products is still quadratic
in the number of distinct vectors.
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from apronlog.functions.forests import find_component_roots
from apronlog.llm.arrays import from_list_array
from apronlog.llm.tasks import Columns, map_partitions, stored_steps
from apronlog.operators.components import component_roots
from apronlog.sources.logs import materialize

COMPONENTS_PER_BLOCK = 4_000_000
TILE_ROWS = 512

# Allows for rounding error in the bound itself, which is evaluated in single precision.
_SIMILARITY_TOLERANCE = 1e-5
# Also rejects NaN and null elements: NaN sorts highest, and array_contains returns null on a miss if there are nulls.
_IS_VALID_EMBEDDING = """array_max(embedding) < FLOAT('Infinity') AND NOT array_contains(embedding, FLOAT('-Infinity'))
             AND (array_max(embedding) != 0 OR array_min(embedding) != 0)"""


def vector_duplicate_groups(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` (its duplicate group's minimum id) and ``kept``.

    Two rows are linked if the cosine similarity of their ``embedding`` is at least ``threshold``; identical
    vectors always are. Vectors that are null, empty or zero, or contain a null or non-finite value, are never
    linked, nor are vectors of different dimensions. Rows with a null id are dropped. Duplicate ids are
    resolved by taking the maximum valid vector.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    grouped_by_id = vectors.filter("vec_id IS NOT NULL").groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    with stored_steps(vectors.sparkSession, "vector-duplicates") as checkpoint:
        embeddings = checkpoint(
            grouped_by_id.agg(
                expr(f"max(IF({_IS_VALID_EMBEDDING}, embedding, NULL)) AS embedding")
            )
        )
        grouped_by_embedding = embeddings.filter("embedding IS NOT NULL").groupBy(
            "embedding"
        )
        distinct_vectors = checkpoint(
            grouped_by_embedding.agg(
                F.min("vec_id").alias("node"), count("*").alias("copies")
            )
        )
        matches = checkpoint(_compare_blocks(distinct_vectors, threshold))
        neighbour_counts = matches.groupBy("node").agg(
            F.sum("neighbours").alias("neighbours")
        )
        roots = component_roots(matches, "node", "least")
        enriched_vectors = distinct_vectors.join(neighbour_counts, "node", "left").join(
            roots, "node", "left"
        )
        groups = embeddings.join(enriched_vectors, "embedding", "left").selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(neighbours, 0) AS n_links",
            "coalesce(root, node, vec_id) AS component_id",
        )
        return materialize(
            groups.withColumn("kept", expr("vec_id = component_id")), "vector-groups"
        )


def _compare_blocks(distinct_vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the ``neighbours`` count and local component root (``least``) of each linked ``node`` per block pair."""
    n_elements = distinct_vectors.agg(F.sum(size("embedding"))).first()[0] or 0
    n_partitions = int(
        distinct_vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_blocks = max(isqrt(2 * n_partitions), -(-n_elements // COMPONENTS_PER_BLOCK))
    with_block = distinct_vectors.withColumn("block", pmod(xxhash64("node"), n_blocks))
    replicated = with_block.withColumn(
        "other", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    partition_id = expr(
        "INT(greatest(block, other) * (greatest(block, other) + 1) DIV 2 + least(block, other))"
    )
    partitioned = replicated.repartitionById(
        n_blocks * (n_blocks + 1) // 2, partition_id
    )
    return map_partitions(
        partitioned,
        partial(_compare_partition, threshold=threshold),
        "node BIGINT, neighbours BIGINT, least BIGINT",
    )


class QuantisedVectors:
    """L2-normalised vectors quantised to int8 ``codes``, with per-vector ``scales`` and quantisation ``errors``."""

    def __init__(self, vectors: np.ndarray):
        # Dividing by a power of two is exact, and keeps the squares from overflowing or underflowing.
        self.exact = np.ldexp(
            vectors.astype(float),
            -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
        )
        self.squares = np.einsum("ij,ij->i", self.exact, self.exact)
        unit_vectors = self.exact / np.sqrt(self.squares)[:, None]
        self.scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        self.codes = np.rint(unit_vectors / self.scales[:, None]).astype(np.int8)
        unit_vectors -= self.codes * self.scales[:, None].astype(float)
        self.errors = np.linalg.norm(unit_vectors, axis=1).astype(np.float32)

    def possible_pairs(
        self, left: slice, right: slice, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return tile-relative indices of candidate pairs whose similarity upper bound reaches ``threshold``."""
        # The codes are multiplied in floating point, which is exact as long as every sum fits in the mantissa.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        products = self.codes[left].astype(dtype) @ self.codes[right].astype(dtype).T
        products *= self.scales[right]
        scales = self.scales[left, None]
        errors = self.errors[left, None]
        cutoff = threshold - _SIMILARITY_TOLERANCE

        def compute_upper_bounds(
            rows: np.ndarray | slice,
            scaled_products: np.ndarray,
            right_errors: np.ndarray,
        ) -> np.ndarray:
            return (
                scales[rows] * scaled_products
                + errors[rows]
                + right_errors * (1 + errors[rows])
            )

        # Most rows can be pruned entirely using their maximum dot product and the maximum error.
        rows = np.flatnonzero(
            compute_upper_bounds(
                slice(None), products.max(axis=1)[:, None], self.errors[right].max()
            )
            >= cutoff
        )
        left_idx, right_idx = np.nonzero(
            compute_upper_bounds(rows, products[rows], self.errors[right]) >= cutoff
        )
        return rows[left_idx], right_idx

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity of each pair of rows in double precision."""
        products = np.empty(len(left))
        chunk_size = 1 + 2**18 // self.exact.shape[1]
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(left), chunk_size)
        ):
            products[chunk] = np.einsum(
                "ij,ij->i", self.exact[left[chunk]], self.exact[right[chunk]]
            )
        return products / np.sqrt(self.squares[left] * self.squares[right])

    def links(
        self, left: range, right: range, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tile's matching pairs ``(i, j)``, with ``i`` in ``left``, ``j`` in ``right`` and ``i < j``."""
        for row_start in left[::TILE_ROWS]:
            for col_start in range(max(right.start, row_start), right.stop, TILE_ROWS):
                tile = slice(row_start, min(row_start + TILE_ROWS, left.stop)), slice(
                    col_start, col_start + TILE_ROWS
                )
                left_idx, right_idx = np.add(
                    self.possible_pairs(*tile, threshold), [[row_start], [col_start]]
                )
                left_idx, right_idx = (
                    left_idx[left_idx < right_idx],
                    right_idx[left_idx < right_idx],
                )
                if len(left_idx):
                    is_match = self.cosines(left_idx, right_idx) >= threshold
                    yield left_idx[is_match], right_idx[is_match]


def _compare_partition(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[Columns]:
    if batches := list(batches):
        table = pa.Table.from_batches(batches).sort_by("block")
        dimensions = pc.list_value_length(table["embedding"])
        for dimension in pc.unique(dimensions):
            yield _compare_same_dimension(
                table.filter(pc.equal(dimensions, dimension)), threshold
            )


def _compare_same_dimension(table: pa.Table, threshold: float) -> Columns:
    """Compare vectors of the same dimension, either within one block or across two blocks."""
    nodes, copies, blocks, other_blocks = (
        table[name].to_numpy() for name in ("node", "copies", "block", "other")
    )
    vectors = QuantisedVectors(
        from_list_array(table["embedding"])[0].reshape(len(table), -1)
    )
    left = range(np.count_nonzero(blocks <= other_blocks))
    right = range(np.count_nonzero(blocks < other_blocks), len(table))
    neighbour_counts = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    for left_idx, right_idx in vectors.links(left, right, threshold):
        np.add.at(neighbour_counts, left_idx, copies[right_idx])
        np.add.at(neighbour_counts, right_idx, copies[left_idx])
        if (roots[left_idx] != roots[right_idx]).any():
            roots = find_component_roots(len(table), roots[left_idx], roots[right_idx])[
                roots
            ]
    is_linked = neighbour_counts > 0
    return {
        "node": nodes[is_linked],
        "neighbours": neighbour_counts[is_linked],
        "least": nodes[roots[is_linked]],
    }
