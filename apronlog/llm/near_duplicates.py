"""Near-duplicate detection with circulant MinHash candidates verified by exact Jaccard similarity.

Documents are linked if their word shingle sets meet the similarity threshold, and each connected
component forms a group. Any two sets that share an LSH bucket end up connected or proven dissimilar,
without enumerating all pairs in the bucket:

1. Deduplicate identical sets, so exact duplicates add no comparisons.
2. Compare each bucket's members with its most central member, the pivot. This resolves most buckets.
3. In buckets that still span several components, prune members with too many unique shingles to match
   any other. Then merge the buckets that have the same largest component, and compare the members
   outside that component with the rest.

Comparisons run in tiles of bounded size (``set_tiles``), so a hot bucket is spread over many tasks.
"""

import hashlib
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    struct,
)

from apronlog.llm.arrays import to_list_array
from apronlog.llm.minhash import CirculantMinHash
from apronlog.llm.set_tiles import find_verified_links
from apronlog.llm.tasks import Columns, Store, aggregate_by_key, map_texts, stored_steps
from apronlog.operators.components import component_roots
from apronlog.sources.logs import materialize


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return one row per ``doc_id``, with ``n_shingles``, ``component_id`` (its group's minimum id) and ``kept``.

    Words are compared after ASCII lowercasing. A text shorter than a shingle counts as one shingle. A
    null or blank text has no shingles and forms its own group. Rows with a null id are dropped. If rows
    share an id, one is chosen as the representative; ``text_key`` is the ``xxhash64`` of its text.
    """
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    if not 0 < min_similarity <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    valid_docs = docs.filter("doc_id IS NOT NULL")
    texts = valid_docs.selectExpr(
        "BIGINT(doc_id) AS doc_id", "xxhash64(text) AS text_key", "text"
    )
    with stored_steps(docs.sparkSession, "near-duplicates") as store:
        sketches = store(_min_row_per_key(_compute_sketches(texts, minhash), "doc_id"))
        distinct_sketches = store(
            _min_row_per_key(sketches.filter("n_shingles > 0"), "digest")
        )
        roots = _find_duplicate_roots(
            texts, distinct_sketches, min_similarity, minhash, store
        )

        with_nodes = sketches.join(
            distinct_sketches.select("digest", col("doc_id").alias("node")),
            "digest",
            "left",
        )
        with_roots = with_nodes.withColumn("node", coalesce("node", "doc_id")).join(
            roots, "node", "left"
        )
        groups = with_roots.withColumn("component_id", coalesce("root", "node"))
        columns = (
            "doc_id",
            "n_shingles",
            "component_id",
            "doc_id = component_id AS kept",
            "text_key",
        )
        return materialize(groups.selectExpr(*columns), "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Deduplicate ``docs``, keeping the unchanged row with the minimum id in each ``near_duplicate_groups`` group."""
    representatives = near_duplicate_groups(docs, threshold, minhash).filter("kept")
    rows = docs.selectExpr(
        "BIGINT(doc_id) AS doc_id", "xxhash64(text) AS text_key", "struct(*) AS doc"
    )
    join_keys = ["doc_id", "text_key"]
    return (
        rows.join(representatives, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("doc.*")
    )


def _min_row_per_key(df: DataFrame, key: str) -> DataFrame:
    value_cols = [name for name in df.columns if name != key]
    return (
        df.groupBy(key)
        .agg(F.min(struct(value_cols)).alias("least"))
        .select(key, "least.*")
    )


def _compute_sketches(texts: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    schema = "n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
    sketch = map_texts(partial(_sketch_batch, minhash=minhash), "text", schema)
    return texts.select("doc_id", "text_key", sketch.alias("sketch")).select(
        "doc_id", "text_key", "sketch.*"
    )


def _sketch_batch(column: pa.Array, minhash: CirculantMinHash) -> Columns:
    shingles, offsets = minhash.shingle_sets(column)
    buckets = minhash.buckets(minhash.signatures(shingles, offsets))
    return {
        "n_shingles": np.diff(offsets),
        "digest": [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(offsets.tolist())
        ],
        "buckets": to_list_array(
            buckets.ravel(), minhash.bands * np.arange(len(offsets))
        ),
    }


def _extract_shingle_columns(column: pa.Array, minhash: CirculantMinHash) -> Columns:
    return {"shingles": to_list_array(*minhash.shingle_sets(column))}


def _find_duplicate_roots(
    texts: DataFrame,
    sketches: DataFrame,
    least: Fraction,
    minhash: CirculantMinHash,
    store: Store,
) -> DataFrame:
    """Return ``node`` and component ``root`` for documents in ``sketches`` linked at similarity ``least`` or higher."""
    doc_buckets = sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = aggregate_by_key(
        doc_buckets, "bucket", count("*").alias("count")
    ).filter("count > 1")
    collision_aggs = F.sum("count").alias("centrality"), collect_set("bucket").alias(
        "buckets"
    )
    colliding_docs = (
        doc_buckets.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(*collision_aggs)
    )
    candidates = store(
        colliding_docs.join(
            sketches.select("doc_id", "text_key", "n_shingles"), "doc_id"
        )
    )
    shingles = map_texts(
        partial(_extract_shingle_columns, minhash=minhash),
        "text",
        "shingles ARRAY<BIGINT>",
    )["shingles"]
    candidate_texts = texts.join(
        candidates, ["doc_id", "text_key"], "left_semi"
    ).dropDuplicates(["doc_id", "text_key"])
    shingle_sets = store(candidate_texts.select("doc_id", shingles.alias("shingles")))

    members = candidates.select(
        "doc_id", "n_shingles", "centrality", explode("buckets").alias("bucket")
    )
    pivots = aggregate_by_key(
        members,
        "bucket",
        expr("min(struct(-centrality, n_shingles, doc_id)).doc_id AS pivot"),
    )
    members = members.join(pivots, "bucket")
    pivot_assignments = members.selectExpr(
        "pivot AS arena",
        "doc_id",
        "n_shingles",
        "doc_id AS component",
        f"n_shingles * {least.denominator} DIV {least.numerator} AS reach",
        "doc_id = pivot AS challenges",
    )
    roots = component_roots(
        find_verified_links(pivot_assignments.distinct(), shingle_sets, least),
        "one",
        "other",
    )

    labelled = members.filter("doc_id != pivot").join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = store(
        labelled.selectExpr(
            "bucket", "doc_id", "n_shingles", "coalesce(root, doc_id) AS component"
        )
    )
    new_links = store(
        find_verified_links(
            _plan_bucket_comparisons(labelled, shingle_sets, least, store),
            shingle_sets,
            least,
        )
    )
    return (
        roots
        if new_links.isEmpty()
        else component_roots(new_links.union(roots), "one", "other")
    )


def _plan_bucket_comparisons(
    members: DataFrame, shingle_sets: DataFrame, least: Fraction, store: Store
) -> DataFrame:
    """Assign the ``members`` of buckets that span multiple components to comparison groups (``arena``)."""
    bucket_status = aggregate_by_key(
        members, "bucket", (F.min("component") != F.max("component")).alias("open")
    )
    unresolved = members.join(bucket_status.filter("open"), "bucket", "left_semi")
    candidates = store(
        unresolved.join(
            _compute_max_match_sizes(
                shingle_sets.join(unresolved, "doc_id", "left_semi"), least
            ),
            "doc_id",
        )
    )
    sizes = candidates.groupBy("bucket", "component").count()
    largest = aggregate_by_key(
        sizes,
        "bucket",
        expr("max(struct(count, component)).component arena"),
        expr("count(*) n"),
    )
    assignments = candidates.join(largest.filter("n > 1"), "bucket").drop("bucket", "n")
    return assignments.distinct().withColumn("challenges", expr("component != arena"))


def _compute_max_match_sizes(shingle_sets: DataFrame, least: Fraction) -> DataFrame:
    """Compute the maximum size (``reach``) of a possible match for each set, dropping sets that cannot match.

    Jaccard similarity ``t`` requires an overlap of ``t / (1 + t)`` times the sum of both set sizes, and
    shingles unique to one set cannot contribute to any overlap.
    """
    by_shingle = shingle_sets.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    ).filter("holders = 1")
    sizes = shingle_sets.selectExpr("doc_id", "size(shingles) AS size", "0 AS own")
    partial_counts = sizes.union(unshared_shingles.selectExpr("doc_id", "0", "1"))
    totals = partial_counts.groupBy("doc_id").agg(
        F.sum("size").alias("size"), F.sum("own").alias("own")
    )
    numerator = least.numerator
    denominator = least.denominator
    size_bounds = totals.withColumn(
        "reach",
        expr(f"(size - own) * {numerator + denominator} DIV {numerator} - size"),
    )
    return size_bounds.filter(f"reach * {denominator} >= size * {numerator}").select(
        "doc_id", "reach"
    )
