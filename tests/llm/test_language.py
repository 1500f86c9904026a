"""Tests for language identification: held-out accuracy and low-confidence rejection."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from gantryflow.llm import language, queries
from tests.llm.corpus import (
    collect_multiset,
    documents,
    recorded,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark, small_dir) -> language.LanguageModel:
    return language.train_language_model(queries.read_corpus_table(spark, small_dir))


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in recorded(medium_dir)}
    rows = queries.document_languages(spark, medium_dir).collect()
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_single_word_scores_are_calibrated(spark, model, medium_dir):
    word_rows = [
        (0, row["text"].split()[-1], row["lang"], "") for row in recorded(medium_dir)
    ]
    rows = language.identify_language(documents(spark, word_rows), model).collect()
    is_correct = np.array([row.lang_pred == row.lang for row in rows])
    is_rejected = np.array([row.rejected for row in rows])
    assert np.mean([row.score for row in rows]) == pytest.approx(
        is_correct.mean(), abs=0.07
    )
    assert is_correct[is_rejected].mean() < 0.7 < 0.88 < is_correct[~is_rejected].mean()


def test_rejection_rate_stays_low_with_label_noise(spark, medium_dir):
    docs_df = queries.read_corpus_table(spark, medium_dir)
    noisy_df = docs_df.withColumn(
        "lang", when(col("doc_id") % 15 == 0, "es").otherwise(docs_df.lang)
    )
    predictions_df = language.identify_language(
        docs_df, language.train_language_model(noisy_df)
    )
    assert (
        predictions_df.filter("lang_pred = lang AND NOT rejected").count()
        > 0.97 * docs_df.count()
    )


def test_handles_edge_case_texts_and_conflicting_columns(spark, model, small_dir):
    german_text = next(
        row["text"] for row in recorded(small_dir) if row["lang"] == "de"
    )
    texts = [
        None,
        "",
        "12 + 34 😀",
        "12 + 34 😀",
        "中文没有学过的句子",
        "0 " * 100_000 + german_text,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    result_df = language.identify_language(docs_df, model)
    assert set(result_df.columns) == {*docs_df.columns, "lang_pred", "rejected"}

    predictions = {
        row.text: (row.lang_pred, row.score, row.rejected)
        for row in result_df.collect()
    }
    assert {predictions[text] for text in texts[:4]} == {("und", 0.0, True)}
    assert predictions[texts[4]][2]
    assert predictions[texts[5]] == ("de", pytest.approx(1, abs=0.02), False)


def test_training_is_independent_of_partitioning(spark, model, small_dir):
    retrained_model = language.train_language_model(
        queries.read_corpus_table(spark, small_dir).repartition(5)
    )
    np.testing.assert_array_equal(retrained_model.embeddings, model.embeddings)


@pytest.mark.parametrize(
    ("rows", "guess"),
    [
        ([], "und"),
        (
            [(1, "words", None, None), (2, None, "en", None), (3, "42", "en", None)],
            "und",
        ),
        ([(1, "only one", "xx", None)], "xx"),
        ([(1, "aaa", "xx", None), (2, "words", "yy", None)], "yy"),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, rows, guess):
    trained_model = language.train_language_model(documents(spark, rows))
    result_df = language.identify_language(
        documents(spark, [(1, "words")]), trained_model
    )
    assert collect_multiset(result_df, "lang_pred") == {(guess,): 1}
