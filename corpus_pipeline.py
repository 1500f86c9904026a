"""Clean, deduplicate and pack raw documents into training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the input columns.
Empty input yields empty output; see each stage for how it handles nulls and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from gantryflow.llm.packing import assemble_sequences, split_into_pieces, assign_pieces
from gantryflow.llm.quality import drop_low_quality
from gantryflow.llm.queries import (
    PACKING_END_ID,
    WORD_TOKENIZER,
    train_corpus_lexicon,
    read_corpus_table,
)
from gantryflow.llm.simhash import drop_near_duplicates
from gantryflow.llm.substrings import drop_repeats
from gantryflow.llm.tokens import resolve_tokenizer_path
from gantryflow.llm.toxicity import drop_toxic
from gantryflow.session import build_session
from gantryflow.sources.scratch import ScratchWorkspace, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a lexicon trained on the labels in ``sf_dir``; nulls are kept."""
    return drop_toxic(docs, train_corpus_lexicon(spark, sf_dir))


def without_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, short, repetitive or an outlier for its language and source."""
    return drop_low_quality(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings and drop rows left empty; nulls are kept."""
    return drop_repeats(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into pieces and assign sequence positions; null text is treated as empty."""
    pieces = split_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID
    )
    return assign_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", without_low_quality),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    *filters, (last_name, last_stage) = STAGES
    with ScratchWorkspace(spark) as workspace:
        for name, stage in filters:
            previous_docs, docs = docs, workspace.store(
                stage(spark, docs, sf_dir), name
            )
            workspace.release(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
