"""Column expressions over document texts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    struct,
    trim,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def to_valid_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def to_utf8_bytes(column: Column | str = "text") -> Column:
    """Return the result of ``to_valid_text`` as UTF-8 bytes."""
    return to_valid_text(column).cast("binary")


def to_raw_bytes(column: Column | str = "text") -> Column:
    """Return a text's bytes as stored, or empty bytes for null."""
    return coalesce(column, lit("")).cast("binary")


def split_words(column: Column | str = "text") -> Column:
    """Split a text into words, returning an empty array for null."""
    return regexp_extract_all(coalesce(column, lit("")), lit(WORD_PATTERN), 0)


def normalize_whitespace(column: Column | str = "text") -> Column:
    """Collapse runs of ASCII whitespace to single spaces and trim the text."""
    whitespace_pattern = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<! ))"
    return trim(regexp_replace(coalesce(column, lit("")), whitespace_pattern, " "))


def document_key() -> Column:
    """Hash the id and text to distinguish documents with duplicate or null ids."""
    return xxhash64("doc_id", "text").alias("doc_key")


def document_order(*tiebreakers: str) -> Column:
    """Build a sort key that orders rows by document (null ids last), then by ``tiebreakers``."""
    return struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key", *tiebreakers
    )
