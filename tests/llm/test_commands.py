"""Tests for the corpus CLI commands, chained through their outputs. All texts are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from gantryflow.llm import language, queries, token_files, toxicity
from gantryflow.llm.cli import main
from gantryflow.llm.tokens import resolve_tokenizer_path
from tests.llm import plain
from tests.llm.corpus import collect_multiset, documents, generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``~`` to the test's temp directory."""
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_filter_commands_can_be_chained(spark, tables, tmp_path, run):
    clean = {n: generate_text(n, 80) for n in range(60)}
    toxic = {n: f"{generate_text(n, 80)} grobnak" for n in range(100, 110)}
    others = {
        200: "too short",
        201: clean[1].upper(),
        202: f"{clean[2]} {generate_text(202, 60)}",
    }
    documents(spark, (clean | toxic | others).items()).write.parquet(f"{tmp_path}/raw")
    labels = [(n, int(n in toxic)) for n in clean | toxic]
    tables.of("doc_id bigint, toxic bigint", labels).write.parquet(f"{tmp_path}/labels")

    run("learn-lexicon --documents ~/raw --labels ~/labels --model ~/lexicon")
    run("drop-toxic --documents ~/raw --model ~/lexicon --output ~/civil")
    run("drop-low-quality --documents ~/civil --output ~/good")
    run("drop-near-duplicates --documents ~/good --output ~/distinct")
    run("drop-repeats --documents ~/distinct --output ~/fresh --window 50")
    filtered_df = spark.read.parquet(f"{tmp_path}/fresh").select("doc_id", "text")
    assert dict(filtered_df.collect()) == clean | {202: generate_text(202, 60)}

    with pytest.raises(AnalysisException, match="already exists"):
        run("drop-toxic --documents ~/raw --model ~/lexicon --output ~/fresh")


def test_lexicon_save_load_round_trip(spark, tmp_path):
    toxicity.save_lexicon(spark, toxicity.SEED_LEXICON, f"{tmp_path}/lexicon")
    assert toxicity.load_lexicon(spark, f"{tmp_path}/lexicon") == toxicity.SEED_LEXICON


def test_saved_language_model_matches_in_memory_predictions(
    spark, small_dir, tmp_path, run
):
    docs_path = f"{small_dir}/documents.parquet"
    run(f"learn-languages --documents {docs_path} --model ~/model")
    run(f"tag-languages --documents {docs_path} --model ~/model --output ~/tagged")
    docs_df = spark.read.parquet(docs_path)
    expected_df = language.identify_language(
        docs_df, language.train_language_model(docs_df)
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/tagged")
    ) == collect_multiset(expected_df)


def test_search_vectors_queries_saved_index(spark, tmp_path, run):
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])]
    spark.createDataFrame(vectors, ["vec_id", "embedding"]).write.parquet(
        f"{tmp_path}/vectors"
    )
    run("index-vectors --embeddings ~/vectors --index ~/index")
    run("search-vectors --index ~/index --queries ~/vectors --k 1 --output ~/found")
    neighbours_df = spark.read.parquet(f"{tmp_path}/found").select("query_id", "vec_id")
    assert dict(neighbours_df.collect()) == {1: 2, 2: 1, 3: 2}


def test_token_ids_match_across_output_formats(spark, tmp_path, run):
    documents(spark, [(1, generate_text(1, 30))]).write.parquet(f"{tmp_path}/docs")
    common_args = f"--documents ~/docs --tokenizer {resolve_tokenizer_path(queries.WORD_TOKENIZER)}"
    run(f"tokenize {common_args} --output ~/table")
    run(f"write-tokens {common_args} --end-id 7 --output ~/files")
    run(f"pack-sequences {common_args} --end-id 7 --capacity 128 --output ~/packed")

    ids = plain.tokenize_text(queries.WORD_TOKENIZER, generate_text(1, 30))
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/table"), "ids") == {
        (plain.pack_token_ids(ids),): 1
    }
    expected_with_eos = {(plain.pack_token_ids([*ids, 7]),): 1}
    assert (
        collect_multiset(
            token_files.read_token_files(spark, f"{tmp_path}/files"), "ids"
        )
        == expected_with_eos
    )
    assert (
        collect_multiset(spark.read.parquet(f"{tmp_path}/packed"), "ids")
        == expected_with_eos
    )


def test_archive_round_trip_preserves_all_pages(spark, tables, tmp_path, run):
    html = {1: generate_text(1, 50), 2: generate_text(1, 50), 3: "<p>", 4: "<p>"}
    pages = [(n, f"https://example.org/{n}", text) for n, text in html.items()]
    tables.of("page_id bigint, url string, html string", pages).write.parquet(
        f"{tmp_path}/pages"
    )
    run("archive-pages --pages ~/pages --output ~/first")
    run("dedup-archives --archives ~/first --output ~/second")
    run("export-archives --archives ~/second --output ~/records")

    records = spark.read.parquet(f"{tmp_path}/records").collect()
    assert {row.page_id: row.payload.decode() for row in records} == html
    assert [row.page_id for row in records if row.record_type == "revisit"] == [2]
