"""Tests that text counts match brute force and outlier thresholds adapt to language and source."""

import random

from gantryflow.llm import quality, queries
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    generate_text,
    recorded,
    load_document_texts,
)


def generate_text_with_symbols(seed: int) -> str:
    return generate_text(seed, 60 + seed % 50).replace("a ", "a | ")


def test_sample_documents_match_reference_counts_and_labels(spark, medium_dir):
    texts = load_document_texts(medium_dir)
    labels = {row["doc_id"]: row["quality"] for row in recorded(medium_dir, "labels")}
    rows = queries.quality_verdicts(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            plain.compute_text_counts(texts[row.doc_id]).items() <= row.asDict().items()
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and labels.get(row.doc_id, row.kept))


def test_counts_match_reference_for_edge_case_repetitive_and_long_texts(spark, capsys):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "#", "<é>", " ", " ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(1, 70_000) * 2,
        "same line\n" * 50_000,
    ]
    counts_df = documents(spark, enumerate(texts)).select(
        "doc_id", quality.text_counts()
    )
    for doc_id, counts in counts_df.collect():
        assert (
            plain.compute_text_counts(texts[doc_id]).items() <= counts.asDict().items()
        )

    counts_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_outlier_thresholds_are_computed_per_source(spark):
    prose_rows = [(n, generate_text(n, 60 + n % 50), "en", "books") for n in range(200)]
    symbol_rows = [
        (n, generate_text_with_symbols(n), "en", None) for n in range(200, 240)
    ]
    groups = [("en", "books"), ("en", None), ("en", "rare"), (None, None)]
    test_rows = [(None, generate_text_with_symbols(1), *group) for group in groups]

    filtered_df = quality.drop_low_quality(
        documents(spark, prose_rows + symbol_rows + test_rows), min_group=30
    )
    assert collect_multiset(filtered_df) == collect_multiset(
        documents(spark, [*prose_rows, *symbol_rows, test_rows[1]])
    )


def test_repetition_thresholds_are_per_source_when_iqr_is_zero(spark):
    def make_text_with_duplicate_lines(
        seed: int, num_distinct: int, num_duplicates: int
    ) -> str:
        lines = [generate_text(100 * seed + i, 60) for i in range(num_distinct - 1)]
        return "\n".join(lines + ["refrain"] * (num_duplicates + 1))

    def make_text_with_repeated_passage(seed: int) -> str:
        return " ".join(
            [
                generate_text(seed, 100),
                generate_text(seed + 1000, 400),
                generate_text(seed, 100),
            ]
        )

    books = [
        (n, make_text_with_duplicate_lines(n, 8, 0), "en", "books") for n in range(200)
    ]
    songs = [
        (n, make_text_with_duplicate_lines(n, 8, 4 * (n % 10 == 0)), "en", "songs")
        for n in range(200, 380)
    ]
    songs += [
        (n, make_text_with_repeated_passage(n), "en", "songs") for n in range(380, 400)
    ]
    texts = [
        make_text_with_duplicate_lines(400, 8, 4),
        make_text_with_repeated_passage(401),
        make_text_with_duplicate_lines(402, 2, 1),
    ]
    test_rows = [(n, text, "en", "books") for n, text in enumerate(texts, 400)]
    test_rows += [(n, text, "en", "songs") for n, text in enumerate(texts, 500)]

    rejected_df = quality.evaluate_quality(
        documents(spark, books + songs + test_rows)
    ).filter("not kept")
    assert collect_multiset(
        rejected_df.selectExpr("doc_id", "concat_ws(',', broken)")
    ) == {
        (400, "duplicate_lines"): 1,
        (401, "repeated_words"): 1,
    }


def test_duplicates_do_not_skew_outlier_thresholds(spark):
    prose_rows = [(n, generate_text(n, 60 + n)) for n in range(40)]
    duplicate_rows = [(n % 500, generate_text_with_symbols(1)) for n in range(1000)]
    result_df = quality.evaluate_quality(documents(spark, prose_rows + duplicate_rows))
    assert collect_multiset(result_df.selectExpr("kept", "concat_ws(',', broken)")) == {
        (True, ""): 40,
        (False, "symbols"): 1000,
    }


def test_base_check_boundary_values(spark):
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 30) + " x" * 30,
        generate_text(2, 30) + " x" * 31,
    ]
    result_df = quality.evaluate_quality(documents(spark, enumerate([*texts, None])))
    failed = [
        failed
        for _, failed in sorted(collect_multiset(result_df, "doc_id", "base_failed"))
    ]
    assert failed == [True, False, False, True, True]
