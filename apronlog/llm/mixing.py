"""Mix sources to target weights using pivotal dependent rounding.

If a source has a sampling rate of 1.3, each of its documents gets one copy, plus a second with
probability 0.3. Independent Bernoulli draws would miss the target by a random amount. The pivotal
method (Deville and Tillé, Biometrika 1998) instead moves probability mass between two documents until
one reaches 0 or 1. Each step preserves both expected values and the size-weighted sum of probabilities.

Rounding runs as a tree reduction. Each leaf processes up to a few hundred documents from one source and
passes at most one fractional count to the next level, so no task handles much of even the largest
source. Each source ends up within half a document of its target.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from apronlog.llm.tasks import (
    Columns,
    Store,
    map_partitions,
    stored_steps,
    deterministic_uniform,
)
from apronlog.llm.texts import WORD_PATTERN
from apronlog.sources.logs import materialize

FAN_IN = 128

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.
    ``size`` is the word count of ``text`` (0 for null), and ``taken`` is ``size * copies``. A budget of
    ``share`` times the total word count is split across sources by weight. Each ``target`` is capped at
    ``max_epochs * source_size``, and the excess is redistributed to the other sources by weight.

    If ``weights`` is a mapping, unlisted sources get weight 0. If it is a sequence, its values are
    assigned round-robin to the sources in code point order. Null is a separate source and sorts last.
    Rows with the same id, source and text get the same number of copies. The result is deterministic
    for a given input and ``seed``, regardless of partitioning.
    """
    copy_counts = _compute_copy_counts(docs, weights, share, max_epochs, seed)
    exploded = copy_counts.withColumn("row", explode(sequence(lit(1), "n_rows")))
    return exploded.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, replicated by their ``plan_mix`` copy counts, in shuffled order."""
    copy_counts = _compute_copy_counts(docs, weights, share, max_epochs, seed).filter(
        "copies > 0"
    )
    rows = docs.select("doc_id", _row_key(), struct("*").alias("doc"))
    sampled = rows.join(
        copy_counts,
        rows["doc_id"].eqNullSafe(copy_counts["doc_id"])
        & (rows["row_key"] == copy_counts["row_key"]),
    )
    copies = sampled.select(
        "doc", rows["row_key"], explode(sequence(lit(1), "copies")).alias("copy")
    )
    with_sort_key = copies.select(
        "doc", xxhash64(lit(seed), "row_key", "copy").alias("place")
    )
    return (
        with_sort_key.repartition("place").sortWithinPartitions("place").select("doc.*")
    )


def compute_source_targets(
    sources: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column to ``sources``, which has one row per ``source`` with its ``source_size``.

    Targets are ``min(limit, level * weight)``, with the level found by water-filling. Sources are
    ordered by how soon they reach their limit. Capping each prefix and splitting the remaining budget
    among the other sources gives a candidate level; the actual level is the maximum of these.
    The unpartitioned windows process only one row per source, never the documents.
    """
    if (
        any(
            weight < 0
            for weight in (
                weights.values() if isinstance(weights, Mapping) else weights
            )
        )
        or not weights
    ):
        raise ValueError("there must be weights, and none of them negative")
    if isinstance(weights, Mapping):
        map_args = [
            lit(item)
            for name, value in weights.items()
            if name is not None
            for item in (name, float(value))
        ]
        mapped_weight = try_element_at(
            create_map(*map_args).cast("map<string, double>"), col("source")
        )
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            coalesce(mapped_weight, lit(0.0))
        )
    else:
        source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        weight = get(
            lit([float(value) for value in weights]), source_index % len(weights)
        )
    weighted = sources.withColumns(
        {"weight": weight, "limit": max_epochs * col("source_size")}
    )
    asc_window = Window.orderBy(
        try_divide("limit", "weight").asc_nulls_last(), "source"
    )
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = F.sum("limit").over(
        asc_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("limit")
    remaining = share * F.sum("source_size").over(full_window) - allocated
    desc_window = Window.orderBy(
        try_divide("limit", "weight").desc_nulls_first(), desc("source")
    )
    levels = weighted.withColumn(
        "level", try_divide(remaining, F.sum("weight").over(desc_window))
    )
    level = coalesce(F.max("level").over(full_window), lit(0.0))
    return levels.select(
        *sources.columns, least("limit", level * col("weight")).alias("target")
    )


def _row_key() -> Column:
    return xxhash64(
        isnull("doc_id"), "doc_id", isnull("source"), "source", "text"
    ).alias("row_key")


def _compute_copy_counts(
    docs: DataFrame, weights: Weights, share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Compute ``copies`` for each distinct row. ``n_rows`` counts the row's occurrences in the input."""
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    with stored_steps(docs.sparkSession, "mix") as store:
        distinct_docs = store(
            docs.groupBy("doc_id", "source", _row_key(), size).agg(
                count("*").alias("n_rows")
            )
        )
        source_sizes = distinct_docs.groupBy("source").agg(
            expr("sum(size * n_rows) AS source_size"), expr("count(*) AS n_units")
        )
        sources = store(
            compute_source_targets(source_sizes, weights, share, max_epochs)
        )
        n_leaves = ceil(col("n_units") / FAN_IN)
        expected_counts = distinct_docs.join(
            sources, distinct_docs["source"].eqNullSafe(sources["source"])
        ).select(
            distinct_docs["*"],
            "source_size",
            "target",
            coalesce(try_divide("target", "source_size"), lit(0.0)).alias("copies"),
            pmod(xxhash64(lit(seed), "row_key"), n_leaves).alias("node"),
        )
        rounded = _round_in_tree(
            expected_counts, sources.agg(F.max(n_leaves)).first()[0] or 1, seed, store
        )
        return materialize(
            rounded.withColumn("copies", F.round("copies").cast("int")).drop("node"),
            "mix-plan",
        )


def _round_in_tree(rows: DataFrame, n_nodes: int, seed: int, store: Store) -> DataFrame:
    """Round ``copies`` to integers by tree reduction, leaving at most one fractional row per source."""
    schema = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in rows.schema
    )
    is_integer = col("copies") == floor("copies")
    level_results = []
    while True:
        hash_cols = lit(seed), lit(len(level_results)), "row_key"
        partitioned = rows.withColumn(
            "coin", deterministic_uniform(lit("coin"), *hash_cols)
        ).repartition("source", "node")
        rounded = store(
            map_partitions(
                partitioned.sortWithinPartitions(
                    "source", "node", xxhash64(*hash_cols)
                ),
                _round_pairwise,
                schema,
            )
        )
        if n_nodes == 1:
            return reduce(DataFrame.union, level_results, rounded)
        level_results.append(rounded.filter(is_integer))
        rows, n_nodes = rounded.filter(~is_integer).withColumn(
            "node", expr(f"node DIV {FAN_IN}")
        ), -(-n_nodes // FAN_IN)


def pivot(
    prob: float, size: int, other_prob: float, other_size: int, draw: float
) -> tuple[float, float]:
    """Apply one pivotal rounding step and return both updated probabilities, at least one of which is 0 or 1."""
    slack, mass = (1 - prob) * size, prob * size
    other_slack = (1 - other_prob) * other_size
    other_mass = other_prob * other_size
    gain = min(slack, other_mass)
    loss = min(mass, other_slack)
    if draw * (gain + loss) < loss:
        return (
            (1.0, (other_mass - slack) / other_size)
            if slack <= other_mass
            else ((mass + other_mass) / size, 0.0)
        )
    return (
        ((mass - other_slack) / size, 1.0)
        if other_slack <= mass
        else (0.0, (mass + other_mass) / other_size)
    )


def _round_pairwise(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Round each fractional row against the fractional row carried forward within its source and tree node."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        columns = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in ("source", "node", "coin", "copies")
        )
        sources, nodes, draws, copies = columns
        sizes = (batch["size"].to_numpy() * batch["n_rows"].to_numpy()).tolist()
        carry_row = None
        for row, draw in enumerate(draws):
            base_copies, prob = divmod(copies[row], 1)
            if not prob or not sizes[row]:
                # A document with no words has no mass to transfer, so round it independently.
                copies[row] = base_copies + (draw < prob)
            elif carry_row is None or (sources[carry_row], nodes[carry_row]) != (
                sources[row],
                nodes[row],
            ):
                carry_row = row
            else:
                carry_base_copies, carry_prob = divmod(copies[carry_row], 1)
                carry_prob, prob = pivot(
                    carry_prob, sizes[carry_row], prob, sizes[row], draw
                )
                copies[carry_row], copies[row] = carry_base_copies + min(
                    carry_prob, 1.0
                ), base_copies + min(prob, 1.0)
                carry_row = (
                    carry_row
                    if copies[carry_row] % 1
                    else row if copies[row] % 1 else None
                )
        batch = batch.set_column(
            batch.schema.get_field_index("copies"),
            batch.field("copies"),
            pa.array(copies),
        )
        # Carry over the last fractional row, since its node may continue in the next batch.
        pending = [] if carry_row is None else [batch[carry_row : carry_row + 1]]
        yield from (
            [batch]
            if carry_row is None
            else [batch[:carry_row], batch[carry_row + 1 :]]
        )
    yield from pending
