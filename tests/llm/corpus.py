"""Helpers for building small document DataFrames in tests. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support.rows import create_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "12345 !!! ???",
    "no\u00a0break\u2003and\x85other\x1fspaces, NUL\x00 too",
    "Straße İstanbul ΟΔΟΣ e\u0301 漢字かな 👩\u200d👩\u200d👧 \ufffd",
    "line\r\nline\r\nline\n\n\nline",
]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = "kept score size doc data spans place copy copies row_key text_key task count node target start".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words."""
    rng = Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu pä ré si to vu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)) + "."


def documents(spark, texts, ids=None, sources=None, langs=None) -> DataFrame:
    """Create a DataFrame with one row per text. By default, IDs start at 0 and source and language are null."""
    nulls = [None] * len(texts)
    columns = (
        range(len(texts)) if ids is None else ids,
        texts,
        langs or nulls,
        sources or nulls,
    )
    rows = [
        dict(zip(("doc_id", "text", "lang", "source"), values))
        for values in zip(*columns, strict=True)
    ]
    return create_df(
        spark,
        [{**row, "n_chars": row["text"] and len(row["text"]) or None} for row in rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
