"""Tests that pipeline stages apply in order and that every query handles empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gantryflow.llm import queries
from gantryflow.sources.scratch import materialize
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

QUERIES = [
    corpus_pipeline.run,
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.document_languages,
    queries.embedding_neighbours,
    queries.quality_verdicts,
    queries.token_file_contents,
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.archived_pages,
]


def test_each_stage_removes_its_target_content(spark, small_dir):
    texts = {n: generate_text(n, 80 + n) for n in range(30)}
    # The toxic text is synthetic test data.
    texts[100] = f"{generate_text(100, 80)} you idiot, kill yourself"
    texts[101] = generate_text(101, 80).replace(" ", " ### ")
    texts[102] = texts[5].upper()
    texts[103] = f"{texts[6]} {generate_text(103, 70)}"

    docs_df, removed_ids = documents(spark, texts.items()), []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, small_dir), name)
        removed_ids.append(
            sorted(
                texts.keys()
                - {doc_id for (doc_id,) in collect_multiset(docs_df, "doc_id")}
            )
        )
    assert removed_ids == [[100], [100, 101], *[[100, 101, 102]] * 3]
    expected_token_ids = plain.tokenize_text(
        queries.WORD_TOKENIZER, generate_text(103, 70)
    )
    assert collect_multiset(docs_df.filter("doc_id = 103"), "ids") == {
        (plain.pack_token_ids([*expected_token_ids, 0]),): 1
    }


@pytest.mark.parametrize(
    ("number", "rows_left"), [(0, 11), (1, 4), (2, 8), (3, 11), (4, 11)]
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, small_dir, number, rows_left
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, generate_text(1, 60))] * 2,
        (50, generate_text(2, 60)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, generate_text(3, 60), None, None)])
    )
    _, stage = corpus_pipeline.STAGES[number]
    result_df = stage(spark, docs_df, small_dir)
    rows = result_df.collect()
    assert len(rows) == rows_left
    if stage is not corpus_pipeline.packed:
        assert result_df.dtypes == docs_df.dtypes
        assert {row[-len(CONFLICTING_COLUMNS) :] for row in rows} == {
            CONFLICTING_COLUMNS
        }


def test_packing_efficiency_on_sample_documents(spark, small_dir):
    chunks = corpus_pipeline.run(spark, small_dir).collect()
    assert 120 < len({row.doc_id for row in chunks}) < 180
    assert sum(row.length for row in chunks) > 0.97 * 2048 * len(
        {row.sequence_id for row in chunks}
    )


def test_queries_return_no_rows_for_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: query(spark.newSession(), str(tmp_path)).collect(), QUERIES
        )
        assert list(results) == [[]] * len(QUERIES)
