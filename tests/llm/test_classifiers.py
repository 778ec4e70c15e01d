"""Tests for the toxicity and language classifiers, evaluated on held-out documents."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from apronlog.llm import language, queries, toxicity
from apronlog.llm.tasks import sample_labelled_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, create_df, rows_of, read_table_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def create_labels_df(spark, flags):
    return create_df(
        spark,
        [{"doc_id": doc_id, "toxic": flag} for doc_id, flag in enumerate(flags)],
        LABELS_SCHEMA,
    )


def copy_with_modified_holdout(
    spark, data_dir, output_dir, name, column, value_expr, holdout_condition
):
    """Copy the documents and labels tables, overwriting `column` in the held-out rows of table `name`."""
    for table in ("documents", "labels"):
        source_df = queries.table(spark, data_dir, table)
        output_df = (
            source_df.withColumn(
                column, expr(f"IF({holdout_condition}, {value_expr}, {column})")
            )
            if table == name
            else source_df
        )
        output_df.repartition(3).write.parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


def test_toxicity_f1_on_held_out_documents(spark, large_data):
    report = queries.toxicity_report(spark, large_data).collect()
    assert [row.held_out for row in report] == [
        zlib.crc32(b"%d" % row.doc_id) % 5 == 0 for row in report
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in report
    )
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_data, "labels")
    }
    predictions_and_labels = [
        (row.predicted, true_labels[row.doc_id])
        for row in report
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        2 * predictions_and_labels.count((1, 1)) / sum(map(sum, predictions_and_labels))
        > 0.9
    )


def test_held_out_labels_do_not_affect_toxicity_scores(spark, medium_data, tmp_path):
    holdout_condition = "crc32(string(doc_id)) % 5 = 0"
    flipped_dir = copy_with_modified_holdout(
        spark, medium_data, tmp_path, "labels", "toxic", "1 - toxic", holdout_condition
    )
    assert_same_rows(
        queries.toxicity_report(spark, flipped_dir),
        rows_of(queries.toxicity_report(spark, medium_data)),
    )


@pytest.mark.parametrize(("rank", "is_learned"), [(8, True), (0, False)])
def test_learning_term_interactions_requires_latent_factors(spark, rank, is_learned):
    # Synthetic data: each adjective is toxic with one of two fictional groups and non-toxic with the other.
    rng = Random(0)
    insults = ["slimy", "rusty", ""]
    groups = ["martians", "robots", ""]
    pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(2000)]
    texts = [
        f"{insults[insult_idx]} {generate_text(seed, 15)} {groups[group_idx]}"
        for seed, (insult_idx, group_idx) in enumerate(pairs)
    ]
    labels = [int(insult_idx == group_idx < 2) for insult_idx, group_idx in pairs]
    docs_df = documents(spark, texts)
    model = toxicity.fit_toxicity_model(
        docs_df,
        create_labels_df(spark, labels[:1500]),
        training=toxicity.Training(rank=rank),
    )
    scores = (
        docs_df.filter("doc_id >= 1500")
        .select("doc_id", toxicity.toxicity_score("text", model))
        .collect()
    )
    accuracy = np.mean([(score >= 0.5) == labels[doc_id] for doc_id, score in scores])
    assert accuracy > 0.95 if is_learned else accuracy < 0.92


def test_logits_sum_bias_linear_and_pairwise_terms():
    rng = np.random.default_rng(0)
    term_indices = np.array([0, 2, 3])
    model = toxicity.FactorizationMachine(
        np.arange(5), 0.5, rng.normal(size=5), rng.normal(size=(5, 2))
    )
    pairwise_sum = sum(
        model.factors[i] @ model.factors[j]
        for i in term_indices
        for j in term_indices
        if i < j
    )
    assert np.allclose(
        model.logits(term_indices, np.array([0, 0, 3]))[0],
        [0.5, 0.5 + model.weights[term_indices].sum() + pairwise_sum],
    )


def test_detects_toxic_term_at_end_of_long_text(spark):
    texts = [
        generate_text(seed, 30) + " Nincompoop!" * (seed % 4 == 0)
        for seed in range(200)
    ]
    model = toxicity.fit_toxicity_model(
        documents(spark, texts), create_labels_df(spark, [1, 0, 0, 0] * 50)
    )
    long_text = generate_text(999, 120_000)
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text} nincompoops"])
    )
    scores = [
        score
        for (score,) in docs_df.select(toxicity.toxicity_score("text", model)).collect()
    ]
    assert [score >= 0.5 for score in scores] == [False] * (
        len(EDGE_CASE_TEXTS) + 1
    ) + [True]


def test_sample_is_bounded_and_excludes_duplicates_and_nulls(spark):
    docs_df = documents(spark, ["a", "b"] * 101, ids=[*range(100), None] * 2)
    labels_df = create_labels_df(spark, [1, None] * 50)
    assert (
        sample_labelled_documents(
            docs_df, labels_df.union(labels_df), "toxic", 1_000
        ).count()
        == 50
    )
    assert sample_labelled_documents(docs_df, labels_df, "toxic", 10).count() == 10


def test_models_handle_empty_training_set(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, ["some words"])
    score_col = toxicity.toxicity_score(
        "text", toxicity.fit_toxicity_model(empty_df, create_labels_df(spark, []))
    )
    language_col = language.identify_language(
        "text", language.fit_language_model(empty_df)
    )
    assert docs_df.select(score_col < 0.5, language_col).collect() == [
        (True, ("und", 0.0))
    ]
    assert empty_df.select(score_col, language_col).collect() == []


def test_held_out_language_predictions_are_accurate_without_label_leakage(
    spark, medium_data, tmp_path
):
    report = sorted(queries.language_report(spark, medium_data).collect())
    assert [row.held_out for row in report] == [
        zlib.crc32(b"%d" % row.doc_id) % 4 == 2 for row in report
    ]
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_data, "documents")
    }
    is_correct, scores = zip(
        *[
            (row.lang_pred == true_labels[row.doc_id], row.score)
            for row in report
            if row.held_out
        ]
    )
    assert np.mean(is_correct) > 0.98
    assert abs(np.mean(is_correct) - np.mean(scores)) < 0.03

    holdout_condition = "crc32(string(doc_id)) % 4 = 2"
    relabelled_dir = copy_with_modified_holdout(
        spark, medium_data, tmp_path, "documents", "lang", "'xx'", holdout_condition
    )
    assert [
        row[:3]
        for row in sorted(queries.language_report(spark, relabelled_dir).collect())
    ] == [r[:3] for r in report]


def test_identify_language_handles_edge_cases_long_texts_and_rare_languages(spark):
    # Generate a synthetic second language by character substitution.
    translation_table = str.maketrans("abdefgilmo", "абдефгилмо")
    texts = [generate_text(seed, 30) for seed in range(300)] + [
        generate_text(seed, 30).translate(translation_table) for seed in range(4)
    ]
    train_df = documents(
        spark,
        [*texts, None, "x"],
        langs=["common"] * 300 + ["rare"] * 4 + ["ghost", None],
    )
    model = language.fit_language_model(
        with_conflicting_columns(train_df), language.TrainingConfig(max_examples=40)
    )
    assert model.languages == ["common", "rare"]
    assert len(model.slots) < np.count_nonzero(model.idf < model.idf.max())

    mostly_rare_text = generate_text(7, 2_000) + generate_text(8, 100_000).translate(
        translation_table
    )
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, generate_text(500, 20), mostly_rare_text]
    )
    predictions = [
        row["guess"]
        for row in rows_of(
            docs_df.select(language.identify_language("text", model).alias("guess"))
        )
    ]
    for text, prediction in zip(EDGE_CASE_TEXTS, predictions):
        assert (
            (prediction["lang_pred"] != "und")
            == any(map(str.isalpha, text or ""))
            == (0 < prediction["score"] <= 1)
        )
    assert [prediction["lang_pred"] for prediction in predictions[-2:]] == [
        "common",
        "rare",
    ]
