"""Jobs that run the corpus operators, reading from and writing to storage.

``documents``, ``labels``, ``embeddings``, ``queries`` and ``pages`` are Parquet tables.
``output``, and any ``model`` or ``index`` being created, is a directory that must not exist yet.
"""

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from gantryflow.llm import (
    bpe,
    language,
    neighbours,
    packing,
    quality,
    revisits,
    simhash,
    substrings,
    token_files,
    toxicity,
    warc,
)


def learn_lexicon(spark: SparkSession, documents: str, labels: str, model: str) -> None:
    """Learn a toxicity lexicon from labelled documents and save it."""
    lexicon = toxicity.learn_lexicon(
        spark.read.parquet(documents), spark.read.parquet(labels)
    )
    toxicity.save_lexicon(spark, lexicon, model)


def drop_toxic(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    threshold: float = toxicity.THRESHOLD,
) -> None:
    """Score documents with a saved toxicity lexicon and keep those below the threshold."""
    lexicon = toxicity.load_lexicon(spark, model)
    toxicity.drop_toxic(
        spark.read.parquet(documents), lexicon, threshold
    ).write.parquet(output)


def drop_low_quality(
    spark: SparkSession,
    documents: str,
    output: str,
    spreads: float = quality.FENCE_SPREADS,
) -> None:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    quality.drop_low_quality(
        spark.read.parquet(documents), spreads=spreads
    ).write.parquet(output)


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> None:
    """Drop exact and near duplicates, keeping the first document of each group."""
    docs = spark.read.parquet(documents)
    simhash.drop_near_duplicates(docs, shingle_words, max_distance).write.parquet(
        output
    )


def drop_repeats(
    spark: SparkSession,
    documents: str,
    output: str,
    window: int = substrings.WINDOW_WORDS,
) -> None:
    """Remove substrings of at least ``window`` words that occur earlier in the corpus."""
    substrings.drop_repeats(spark.read.parquet(documents), window).write.parquet(output)


def learn_languages(spark: SparkSession, documents: str, model: str) -> None:
    """Train a language identification model on documents labelled with ``lang`` and save it."""
    classifier = language.train_language_model(spark.read.parquet(documents))
    language.save_language_model(spark, classifier, model)


def tag_languages(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    min_probability: float = language.MIN_PROBABILITY,
) -> None:
    """Tag each document with the language a saved model predicts, flagging rejected predictions."""
    docs = spark.read.parquet(documents)
    classifier = language.load_language_model(spark, model)
    language.identify_language(docs, classifier, min_probability).write.parquet(output)


def index_vectors(spark: SparkSession, embeddings: str, index: str) -> None:
    """Build the vector index used by ``search-vectors``."""
    neighbours.write_index(spark.read.parquet(embeddings), index)


def search_vectors(
    spark: SparkSession,
    index: str,
    queries: str,
    output: str,
    k: int,
    beam: int = neighbours.BEAM_WIDTH,
) -> None:
    """Search an index for the ``k`` nearest neighbours of each query vector."""
    shards = neighbours.read_index(spark, index)
    queries_df = spark.read.parquet(queries)
    neighbours.nearest_neighbours(shards, queries_df, k, beam).write.parquet(output)


def tokenize(spark: SparkSession, documents: str, tokenizer: str, output: str) -> None:
    """Tokenize documents with a BPE tokenizer file and write a table of packed token ids."""
    ids = bpe.encode(tokenizer).alias("ids")
    spark.read.parquet(documents).select("doc_id", ids).write.parquet(output)


def write_tokens(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, output: str
) -> None:
    """Write a corpus as entropy-coded token files, ordered by ``doc_id``."""
    token_files.write_token_files(
        spark.read.parquet(documents), tokenizer, end_id, output
    )


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    capacity: int = packing.SEQUENCE_TOKENS,
) -> None:
    """Pack documents into training sequences of at most ``capacity`` tokens, one per row."""
    pieces = packing.split_into_pieces(
        spark.read.parquet(documents), tokenizer, end_id, capacity
    )
    packing.assemble_sequences(packing.assign_pieces(pieces, capacity)).write.parquet(
        output
    )


def archive_pages(spark: SparkSession, pages: str, output: str) -> None:
    """Write pages to WARC archives, deduplicating payloads."""
    responses = revisits.build_response_records(
        spark.read.parquet(pages), dt.datetime.now(dt.UTC)
    )
    warc.write_archives(revisits.deduplicate(responses), output)


def dedup_archives(spark: SparkSession, archives: str, output: str) -> None:
    """Rewrite a directory of WARC archives, replacing duplicate payloads with revisit records.

    Only response and revisit records are kept; request and metadata records are dropped.
    """
    warc.write_archives(
        revisits.deduplicate(warc.read_archives(spark, archives)), output
    )


def export_archives(spark: SparkSession, archives: str, output: str) -> None:
    """Export WARC records to a table, restoring the payloads of revisit records.

    A revisit whose original record is missing from the archives gets a null payload.
    """
    records = revisits.resolve_revisits(warc.read_archives(spark, archives))
    restored_payload = when(col("record_type") == "revisit", col("original_payload"))
    records = records.withColumn("payload", restored_payload.otherwise(col("payload")))
    records.drop("original_payload").write.parquet(output)
