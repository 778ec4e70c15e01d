"""Tests that each pipeline stage correctly transforms the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import create_df


def write_tables(spark, output_dir, docs):
    docs.write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, [], "doc_id BIGINT, quality INT, toxic INT").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, encode):
    clean_texts = [generate_text(seed, 100) for seed in range(30)]
    shared_passage = generate_text(100, 60)
    low_quality_text = generate_text(101, 50).replace(" ", "$$$ ")
    duplicates = [clean_texts[0], clean_texts[1] + " More."]
    texts = [
        *clean_texts,
        f"{generate_text(102, 80)}\n{shared_passage}",
        f"{shared_passage} {generate_text(103, 80)}",
        low_quality_text,
        *duplicates,
        *EDGE_CASE_TEXTS,
    ]
    input_df = with_conflicting_columns(
        documents(
            spark, texts, sources=[["a", "b", None][n % 3] for n in range(len(texts))]
        )
    )
    sf_dir = write_tables(
        spark, tmp_path, input_df.union(input_df.filter("doc_id = 3"))
    )

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, sf_dir).write.parquet(f"{sf_dir}/{name}")
        docs = spark.read.parquet(f"{sf_dir}/{name}")
        results.append(docs.collect())
    filtered, near_deduped, span_deduped, mixed, pieces = results

    assert sorted(row.doc_id for row in filtered) == sorted([*range(32), 3, 33, 34])
    assert sorted(row.doc_id for row in near_deduped) == list(range(32))
    assert {row.doc_id: row.text for row in span_deduped} == {
        **dict(enumerate(texts[:31])),
        31: f" {generate_text(103, 80)}",
    }
    assert all(row.n_chars == len(row.text) for row in span_deduped)
    assert set(mixed) < set(span_deduped)
    source_counts = Counter(row.source for row in mixed)
    assert source_counts["a"] > 2 * source_counts["b"] > 2 * source_counts[None] > 0
    expected_token_counts = Counter(
        token for row in mixed for token in [*encode(row.text), 2]
    )
    assert (
        Counter(token for piece in pieces for token in piece.ids)
        == expected_token_counts
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []))
    )
    assert "sequence_id" in packed_df.columns and packed_df.count() == 0
