"""Builders for small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "doc_key",
        "fingerprint",
        "uses",
        "start",
        "spans",
        "cut",
        "copy",
        "counts",
        "group",
    ),
    *(
        "kept",
        "score",
        "ids",
        "part",
        "row",
        "n_words",
        "_key",
        "_id",
        "_hot",
        "a.b",
        "a b",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\xa0break em\x1cseparator\x85next  ÀÉ İstanbul ΟΔΟΣ 中文 😀 é\x00",
    "it's <|endoftext|> 12345 <|startoftext|>.\n\n\nend ~ ~ </w> ",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate words from random syllables, giving a distinct text for each seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgkmnprstv" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, language, source) tuples."""
    full_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    return spark.createDataFrame(
        make_arrow_table(DOCUMENTS_SCHEMA, full_rows)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def recorded(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def load_document_texts(data_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in recorded(data_dir)}


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as an unordered multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
