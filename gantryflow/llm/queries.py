"""Queries that apply each corpus operator to a directory of tables and return a compact report.

The input tables are ``documents``, ``labels``, ``embeddings`` and ``pages``. Tokenizer files are
loaded from ``TOKENIZER_DIR``. Models are trained on two thirds of the documents; the rest are
marked ``held_out`` for evaluation.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    octet_length,
    sha2,
    substring_index,
)

from gantryflow.llm import bpe, toxicity
from gantryflow.llm.language import identify_language, train_language_model
from gantryflow.llm.neighbours import nearest_neighbours, write_index
from gantryflow.llm.packing import split_into_pieces, assign_pieces
from gantryflow.llm.quality import evaluate_quality
from gantryflow.llm.revisits import (
    deduplicate,
    build_response_records,
    resolve_revisits,
)
from gantryflow.llm.simhash import near_duplicate_groups
from gantryflow.llm.substrings import remove_repeated_spans
from gantryflow.llm.text import normalize_whitespace
from gantryflow.llm.token_files import read_token_files, write_token_files
from gantryflow.llm.tokens import token_count, resolve_tokenizer_path
from gantryflow.llm.warc import read_archives, write_archives
from gantryflow.plans.inputs import new_output_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
PACKING_END_ID = 0


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the third of the documents excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def train_corpus_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train the toxicity lexicon on the labelled documents in the training split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.learn_lexicon(read_corpus_table(spark, data_dir), labels)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the threshold."""
    score = toxicity.toxicity_score(train_corpus_lexicon(spark, data_dir))
    scored = read_corpus_table(spark, data_dir).select(
        "doc_id", held_out(), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate words removed per document and a digest of the rest."""
    retained_digest = sha2(normalize_whitespace(), 256)
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select("doc_id", "n_words", "n_removed", retained_digest.alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability and a low-confidence flag."""
    docs = read_corpus_table(spark, data_dir)
    model = train_language_model(docs.filter(~held_out()))
    return identify_language(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score", "rejected"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = write_index(embeddings, new_output_path(spark, "index"))
    return nearest_neighbours(index, embeddings.filter(col("vec_id") % 50 == 0), k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and violated rules."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        concat_ws(",", "broken").alias("broken_rules"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and report each document's offset and checksum."""
    output_dir = new_output_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir)
    write_token_files(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), FILE_END_ID, output_dir
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        token_count().alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER)
    encoded = read_corpus_table(spark, data_dir).select(
        "doc_id", bpe.encode(tokenizer).alias("ids")
    )
    return encoded.select(
        "doc_id",
        token_count().alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode(tokenizer), 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    docs = read_corpus_table(spark, data_dir)
    pieces = split_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID
    )
    return assign_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through deduplicated archives and report how each one is stored."""
    output_dir = new_output_path(spark, "archives")
    responses = build_response_records(
        read_corpus_table(spark, data_dir, "pages"), dt.datetime.now(dt.UTC)
    )
    write_archives(deduplicate(responses), output_dir)
    records = read_archives(spark, output_dir).withColumn(
        "bytes", octet_length("payload")
    )
    return resolve_revisits(
        records.drop("http_head", "payload"), ["page_id", "bytes"]
    ).select(
        "page_id",
        coalesce("original_bytes", "bytes").cast("long").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original_page_id").alias("refers_to"),
    )
