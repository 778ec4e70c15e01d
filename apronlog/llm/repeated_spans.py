"""Suffix-array deduplication: remove text that already appears in an earlier document.

A byte is removed if it falls in a ``min_bytes``-byte window that also occurs in a document with a lower
``doc_id``. Windows are matched against the input, so the first occurrence is always kept. The result is exact.

1. ``anchors`` finds candidate passages and gives identical windows the same ``route`` (partition key).
2. A chain of passages that also appears in an earlier document is removed entirely. Only the rest are split.
3. Identical passages are deduplicated to their lowest ``doc_id``, regardless of the number of copies.
4. Each task processes a few routes at a time and finds matching windows with ``burrows_wheeler``.
   Oversized routes are salted into buckets, and each window's first occurrences are compared across buckets.
5. Results are joined back as one row per passage occurrence and merged per document.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from apronlog.llm.anchors import find_candidate_passages
from apronlog.llm.arrays import change_mask, lengths_to_offsets, to_list_array
from apronlog.llm.burrows_wheeler import find_repeated_windows
from apronlog.llm.tasks import (
    Columns,
    Store,
    aggregate_by_key,
    map_partitions,
    stored_steps,
    rebatch_by_group,
)
from apronlog.llm.texts import Texts
from apronlog.session import estimate_num_partitions
from apronlog.sources.logs import materialize

# An index uses about 80 bytes of memory per input byte and is fastest when it fits in the CPU caches.
INDEX_BYTES = 1 << 17
MAX_ROUTE_BYTES = 2 << 20
PASSAGE_BYTES_PER_TASK = 16 << 20


def repeated_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and the ``spans`` to remove for each text that contains repeats.

    ``spans`` are sorted, maximal UTF-8 byte ranges with a zero-based ``start`` and an exclusive ``end``.
    ``text_key`` is ``hash(text)`` and distinguishes rows that share an ID. Such rows are not
    deduplicated against each other. Rows with a null ID or text are ignored.
    """
    eligible_df = docs.filter(isnotnull("doc_id") & (octet_length("text") >= min_bytes))
    texts = eligible_df.select(col("doc_id").cast("long"), "text")
    with stored_steps(docs.sparkSession, "repeats") as store:
        chains = store(
            _extract_chains(
                texts, store(find_candidate_passages(texts, min_bytes)), min_bytes
            )
        )
        passages = store(_split_original_chains(chains, min_bytes))
        repeats_df = _find_passage_repeats(
            passages.filter("route IS NOT NULL").drop("length"), min_bytes, store
        )
        copies_df = passages.filter("route IS NULL").selectExpr(
            "doc_id", "text_key", "start", "start + length AS end"
        )
        spans = collect_set(struct("start", "end"))
        overlapping = (
            repeats_df.unionByName(copies_df)
            .groupBy("doc_id", "text_key")
            .agg(spans.alias("spans"))
        )
        return materialize(_merged(overlapping), "repeated-spans")


def compute_repeat_removal(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``remaining`` bytes for every row.

    Null text is treated as empty. Spans are removed at exact byte offsets and may split a multi-byte character.
    """
    joined_df, spans = _with_spans(docs, min_bytes)
    text_bytes = coalesce(docs["text"], lit("")).cast("binary")
    df = joined_df.select(
        docs["doc_id"],
        text_bytes.alias("data"),
        coalesce(spans, array()).alias("spans"),
    )
    remaining = _remove_spans(col("data"), col("spans")).cast("binary")
    return df.select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        "spans",
        remaining.alias("remaining"),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove repeated spans from ``text`` and drop rows that become empty as a result.

    A character is removed if any of its bytes is, so the text remains valid UTF-8. Texts without repeats
    (including null and empty ones) and all other columns are unchanged.
    """
    joined_df, spans = _with_spans(docs, min_bytes)
    df = joined_df.select(
        struct(docs["*"]).alias("doc"), docs["text"].cast("binary").alias("data"), spans
    )
    spans = col("spans")
    text = when(spans.isNull(), col("doc.text")).otherwise(
        _remove_spans(col("data"), spans, whole_characters=True)
    )
    deduplicated_df = df.select(
        col("doc").withField("text", text).alias("doc"),
        spans.isNull().alias("untouched"),
    )
    return deduplicated_df.filter("untouched OR doc.text != ''").select("doc.*")


def _with_spans(docs: DataFrame, min_bytes: int) -> tuple[DataFrame, Column]:
    spans_df = repeated_spans(docs, min_bytes)
    join_condition = (docs["doc_id"] == spans_df["doc_id"]) & (
        F.hash(docs["text"]) == spans_df["text_key"]
    )
    return docs.join(spans_df, join_condition, "left"), spans_df["spans"]


def _remove_spans(
    data: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes outside ``spans`` into a string, dropping split characters if ``whole_characters``."""

    def extract_gaps(bound_data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _snap_to_char_boundary(bound_data, start, 1)
                end = _snap_to_char_boundary(bound_data, end, -1)
            return substring(bound_data, start + 1, end - start).cast("string")

        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], length(bound_data)),
            extract_gap,
        )

    return array_join(_bind_once(data, extract_gaps), "")


def _bind_once(data: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``data`` via a lambda variable, so Spark does not copy the binary column on every read."""
    return transform(array(data), func)[0]


def _snap_to_char_boundary(data: Column, position: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary in the direction of ``step``, at most three bytes away."""

    def advance(pos: Column, _: Column) -> Column:
        return when(
            substring(data, pos + 1, 1).between(lit(b"\x80"), lit(b"\xbf")), pos + step
        ).otherwise(pos)

    return aggregate(array_repeat(lit(0), 3), position, advance)


def _digest(content: str) -> Column:
    return unhex(substring(sha2(content, 256), 1, 32))


def _with_content(spans_col: str, data_col: str) -> Column:
    """Add a ``content`` field to each span by slicing ``data_col`` with the span's ``start`` and ``length``."""

    def add_content(data: Column) -> Column:
        return transform(
            spans_col,
            lambda s: s.withField(
                "content", substring(data, s["start"] + 1, s["length"])
            ),
        )

    return _bind_once(col(data_col), add_content)


def _extract_chains(texts: DataFrame, routed: DataFrame, width: int) -> DataFrame:
    joined_df = texts.selectExpr(
        "doc_id", "hash(text) AS text_key", "BINARY(text) AS data"
    ).join(routed, "doc_id")
    chains = joined_df.select(
        "doc_id", "text_key", inline(_with_content("chains", "data"))
    ).drop("length")
    return chains.filter(length("content") >= width).withColumn(
        "digest", _digest("content")
    )


def _with_owner(rows: DataFrame) -> DataFrame:
    """Add ``owner``, the lowest ``doc_id`` with the same ``digest``."""
    return rows.join(
        aggregate_by_key(rows, "digest", F.min("doc_id").alias("owner")), "digest"
    )


def _split_original_chains(chains: DataFrame, width: int) -> DataFrame:
    """Explode each chain into passages in its earliest document. Each later copy is one row with a null ``route``."""
    with_owner_df = _with_owner(chains)
    passage = explode_outer(
        when(col("doc_id") == col("owner"), _with_content("places", "content"))
    )
    passages = (
        with_owner_df.withColumn("length", length("content"))
        .withColumn("passage", passage)
        .selectExpr(
            "doc_id",
            "text_key",
            "passage.route",
            "start + coalesce(passage.start, 0) AS start",
            "coalesce(length(passage.content), length) AS length",
            "passage.content",
        )
    )
    return passages.filter(col("length") >= width).withColumn(
        "digest", _digest("content")
    )


def _find_passage_repeats(passages: DataFrame, width: int, store: Store) -> DataFrame:
    """Return the spans to remove from the passages, salting routes that are too large for a single index.

    This skew occurs when many documents repeat a common phrase or embed it in different surrounding text.
    Each salt bucket is deduplicated locally, so only first occurrences of windows are compared across buckets.
    """
    sizes_df = passages.select(
        "route", "digest", length("content").alias("length")
    ).distinct()
    skewed_df = store(
        sizes_df.groupBy("route")
        .agg(F.sum("length").alias("load"))
        .filter(col("load") > MAX_ROUTE_BYTES)
    )
    if skewed_df.isEmpty():
        return _resolve_removed_spans(passages, store(_search(passages, width)))
    # Target half the size limit per bucket to allow for an uneven hash distribution.
    salt = pmod(xxhash64("digest"), ceil(2 * col("load") / MAX_ROUTE_BYTES))
    salted_route = when(isnull("load"), col("route")).otherwise(xxhash64("route", salt))
    salted_df = passages.join(skewed_df, "route", "left").withColumn(
        "route", salted_route
    )
    repeats_df = store(_search(salted_df, width))
    windows_df = store(
        _find_first_seen_windows(salted_df.filter(isnotnull("load")), repeats_df, width)
    )
    duplicates_df = _with_owner(windows_df).filter("doc_id > owner")
    cross_bucket_df = duplicates_df.select(
        "doc_id", "text_key", "start", (col("start") + width).alias("end")
    )
    return _resolve_removed_spans(passages, repeats_df).unionByName(cross_bucket_df)


def _find_first_seen_windows(
    passages: DataFrame, repeats_df: DataFrame, width: int
) -> DataFrame:
    """Return the ``start`` and ``digest`` of each window not seen in an earlier document in the same index.

    These windows start between runs of repeated windows and are included even if those runs cover all their bytes.
    """

    def get_gap_offsets(previous_end: Column, next_start: Column) -> Column:
        first_start = previous_end - width + 1
        return when(
            first_start < next_start, sequence(first_start, next_start - 1)
        ).otherwise(array())

    originals_df = passages.join(
        repeats_df.withColumnRenamed("owner", "doc_id"), ["digest", "doc_id"]
    )
    ends = array_prepend("repeats.end_byte", width - 1)
    starts = array_append("repeats.first_byte", length("content") - width + 1)
    exploded_df = originals_df.withColumn(
        "shift", explode(flatten(zip_with(ends, starts, get_gap_offsets)))
    )
    windows_df = exploded_df.selectExpr(
        "doc_id",
        "text_key",
        "start + shift AS start",
        f"substring(content, shift + 1, {width}) AS content",
    )
    return windows_df.withColumn("digest", _digest("content")).drop("content")


def _search(passages: DataFrame, width: int) -> DataFrame:
    """Return each distinct passage's earliest document (``owner``) and the ``repeats`` to remove from that copy."""
    total_bytes = passages.agg(F.sum(length("content"))).first()[0] or 0
    n_partitions = estimate_num_partitions(
        passages.sparkSession, total_bytes, PASSAGE_BYTES_PER_TASK
    )
    distinct_df = passages.groupBy("route", "content").agg(
        F.min("doc_id").alias("owner")
    )
    sorted_df = distinct_df.repartition(n_partitions, "route").sortWithinPartitions(
        "route"
    )
    schema = "digest BINARY, owner BIGINT, repeats ARRAY<STRUCT<first_byte: INT, end_byte: INT>>"
    return map_partitions(
        sorted_df.withColumn("digest", _digest("content")),
        partial(_find_repeats_in_partition, width=width),
        schema,
    )


def _find_repeats_in_partition(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    for shard in _shard_by_route(batches):
        contents = Texts.of(shard["content"])
        owners = shard["owner"].to_numpy()
        passage_indices, starts, ends = find_repeated_windows(
            contents.data, contents.offsets, owners, width
        )
        repeats = pa.StructArray.from_arrays([starts, ends], ["first_byte", "end_byte"])
        repeat_offsets = lengths_to_offsets(
            np.bincount(passage_indices, minlength=len(shard))
        )
        yield {
            "digest": shard["digest"],
            "owner": owners,
            "repeats": to_list_array(repeats, repeat_offsets),
        }


def _resolve_removed_spans(passages: DataFrame, repeats_df: DataFrame) -> DataFrame:
    """Return the spans to remove from each passage occurrence. Later copies of a passage are removed in full."""
    occurrences_df = passages.selectExpr(
        "doc_id", "text_key", "start", "digest", "length(content) AS length"
    )
    removed_spans_expr = "inline(IF(doc_id > owner, array(struct(0 AS first_byte, length AS end_byte)), repeats))"
    # Texts that share an ID can send the same passage to several routes, some of which only see a later owner.
    matched_df = occurrences_df.join(repeats_df, "digest").filter("doc_id >= owner")
    spans = matched_df.selectExpr("doc_id", "text_key", "start", removed_spans_expr)
    return spans.selectExpr(
        "doc_id", "text_key", "start + end_byte AS end", "start + first_byte AS start"
    )


def _shard_by_route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup passages, already sorted by route, into shards of about ``INDEX_BYTES``."""
    for batch in rebatch_by_group(batches, ["route"]):
        route_starts = np.flatnonzero(change_mask(batch["route"].to_numpy()))
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["content"]).to_numpy()
        )[route_starts]
        shard_bounds = [
            *route_starts[change_mask(byte_offsets // INDEX_BYTES)],
            len(batch),
        ]
        yield from (batch[start:end] for start, end in pairwise(shard_bounds))


def _merged(overlapping: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """
    bounds_df = overlapping.withColumns(
        {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
    )
    return bounds_df.selectExpr(
        "doc_id",
        "text_key",
        """zip_with(filter(starts, (start, i) -> coalesce(start > get(ends, i - 1), true)),
                    filter(ends, (stop, i) -> coalesce(get(starts, i + 1) > stop, true)),
                    (start, stop) -> named_struct('start', start, 'end', stop)) AS spans""",
    )
