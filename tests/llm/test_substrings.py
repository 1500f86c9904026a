"""Tests that substring deduplication removes exactly the words in previously seen windows."""

import random

import duckdb
import pytest

from gantryflow.llm import queries, queries_sql, substrings
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_multiset, documents, generate_text


def assert_dedup_matches_brute_force(
    spark, texts: dict[int, str | None], window: int
) -> None:
    expected_words = plain.remove_repeated_passages(texts, window)
    rows = substrings.remove_repeated_spans(
        documents(spark, texts.items()), window
    ).collect()
    assert {row.doc_id: plain.words(row.text) for row in rows} == expected_words
    for row in rows:
        assert row.n_words == len(plain.words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(expected_words[row.doc_id])
        assert row.n_removed or row.text == texts[row.doc_id]


def test_dedup_matches_reference_sql_for_sample_documents(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.REPEATED_PASSAGES).fetchall()
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert collect_multiset(
        queries.repeated_passages(spark, medium_dir)
    ) == dict.fromkeys(expected, 1)


@pytest.mark.parametrize("window", [2, 11])
def test_handles_graph_with_many_branches_and_cycles(spark, window):
    rng = random.Random(window)
    vocabulary = "ab" if window > 2 else [f"w{n}" for n in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(80))) for _ in range(60)]
    assert_dedup_matches_brute_force(spark, dict(enumerate(texts)), window)


def test_handles_spliced_periodic_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    source_words = generate_text(1, 300).split()

    def sample_excerpt() -> str:
        start = rng.randrange(280)
        return "\n ".join(source_words[start : start + rng.choice([5, 19, 20, 21, 45])])

    spliced = [
        " ".join(sample_excerpt() for _ in range(rng.randint(1, 4))) for _ in range(40)
    ]
    periodic = ["x " * 19, "x " * 20, "x " * 21, "y " * 500, "p q r " * 40]
    long_text = f"{generate_text(2, 70_000)} {generate_text(2, 100)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *spliced,
        *periodic,
        long_text,
        " ".join(source_words).upper(),
    ]
    assert_dedup_matches_brute_force(
        spark, dict(zip(rng.sample(range(-99, 99), 99), texts)), 20
    )


def test_repeated_span_references_source_document_and_offset(spark):
    passage = generate_text(1, 30)
    rows = [
        (4, f"{generate_text(2, 7)} {passage}"),
        (9, f"{generate_text(3, 2)} {passage} {generate_text(4, 5)}"),
    ]
    spans_df = substrings.find_repeated_spans(documents(spark, rows)).drop("doc_key")
    assert collect_multiset(spans_df) == {(9, 2, 32, 4, 7): 1}


def test_drops_fully_repeated_documents_and_preserves_line_breaks(spark):
    passage = generate_text(1, 25)
    rows = [
        (1, passage),
        (1, passage),
        (2, passage),
        (None, f"a\n\nb {passage}\nc"),
        (3, None),
    ]
    deduplicated_df = substrings.drop_repeats(documents(spark, rows))
    assert collect_multiset(deduplicated_df, "doc_id", "text", "n_chars") == {
        (1, passage, len(passage)): 2,
        (None, "a\n\nb c", 6): 1,
        (3, None, 0): 1,
    }
