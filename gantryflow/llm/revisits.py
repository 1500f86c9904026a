"""Web archive deduplication: store each payload once and write later captures as revisit records.

Only headers are shuffled by payload digest, so a hot payload shared by a third of all pages costs
no more than any other. Records follow ``warc.RECORDS_SCHEMA``.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    lit,
    min_by,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from gantryflow.llm.joins import skew_aware_lookup
from gantryflow.llm.text import to_raw_bytes, to_valid_text
from gantryflow.llm.warc import RECORDS_SCHEMA
from gantryflow.sources.scratch import ScratchWorkspace, materialize

# Below this size a revisit's longer header outweighs the payload that it saves.
MIN_PAYLOAD_BYTES = 100

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REFERENCE_COLUMNS = {
    "refers_to": "record_id",
    "refers_to_url": "url",
    "refers_to_date": "date",
}


def build_response_records(pages: DataFrame, captured_at: dt.datetime) -> DataFrame:
    """Build a response record from each row's ``page_id``, ``url`` and ``html``.

    Null html becomes an empty payload and a missing url becomes ``about:blank``. Record ids are
    derived from the content, so they are stable across task retries, and rows that match on all
    three columns share an id.
    """
    date = lit(captured_at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    payload = to_raw_bytes("html")
    captures = pages.select(
        lit("response").alias("record_type"),
        date.alias("date"),
        coalesce(nullif(to_valid_text("url"), lit("")), lit("about:blank")).alias(
            "url"
        ),
        col("page_id").cast("long"),
        concat(lit("sha256:"), sha2(payload, 256)).alias("payload_digest"),
        *(lit(None).cast("string").alias(name) for name in _REFERENCE_COLUMNS),
        format_string(_HTTP_HEADER_TEMPLATE, octet_length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )
    return captures.withColumn(
        "record_id", _record_id("date", "url", "page_id", "payload_digest")
    )


def deduplicate(records: DataFrame, min_bytes: int = MIN_PAYLOAD_BYTES) -> DataFrame:
    """Convert responses with a duplicate payload of at least ``min_bytes`` to revisit records.

    The original is the first response by date, page id (nulls last) and record id; rows that
    share its record id also remain responses. A new revisit has a new record id and no payload.
    Existing revisits are updated to reference the same original, in case theirs is missing.
    """
    is_response = col("record_type") == "response"
    is_eligible = ~is_response | (octet_length("payload") >= min_bytes)
    with ScratchWorkspace(records.sparkSession) as workspace:
        headers = records.filter(is_eligible).drop(
            "http_head", "payload", *_REFERENCE_COLUMNS
        )
        headers = workspace.store(headers, "headers")
        originals = workspace.store(
            _find_originals(headers, list(_REFERENCE_COLUMNS.values())), "originals"
        )
        duplicates = (
            skew_aware_lookup(
                headers.select("record_id", "payload_digest"),
                originals,
                "payload_digest",
            )
            .filter(col("record_id") != col("original_record_id"))
            .drop("uses")
        )
        duplicates = materialize(duplicates.distinct(), "repeats")

    revisit_values = {
        "record_type": lit("revisit"),
        "record_id": when(is_response, _record_id("record_id")).otherwise(
            col("record_id")
        ),
        "payload": lit(b""),
        **{
            name: col(f"original_{source}")
            for name, source in _REFERENCE_COLUMNS.items()
        },
    }
    is_duplicate = col("original_record_id").isNotNull()
    columns = StructType.fromDDL(RECORDS_SCHEMA).names
    return (
        records.select(columns)
        .join(duplicates, ["record_id", "payload_digest"], "left")
        .withColumns(
            {
                name: when(is_duplicate, value).otherwise(col(name))
                for name, value in revisit_values.items()
            }
        )
        .select(columns)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join each revisit to the ``columns`` of the first response with the same payload digest.

    They are added as ``original_<column>``, and are null for responses and for revisits whose
    original is missing from the input. The records are materialized once, so drop the payload
    beforehand unless it is needed.
    """
    records = materialize(
        records.drop(*(f"original_{name}" for name in columns)), "records"
    )
    originals = materialize(_find_originals(records, columns), "originals")
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).select(
        "payload_digest", struct("*").alias("record")
    )
    resolved = skew_aware_lookup(revisits, originals, "payload_digest").select(
        "record.*", *(f"original_{name}" for name in columns)
    )
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_originals(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the first response for each duplicated payload digest."""
    sort_key = struct("date", col("page_id").isNull(), "page_id", "record_id")
    original_fields = struct(*(col(name).alias(f"original_{name}") for name in columns))
    first_response = min_by(
        original_fields, when(col("record_type") == "response", sort_key)
    )
    return (
        records.groupBy("payload_digest")
        .agg(count("*").alias("uses"), first_response.alias("first"))
        .filter(col("uses") > 1)
        .select("payload_digest", "uses", "first.*")
    )


def _record_id(*columns: str) -> Column:
    """Build a name-based UUID from the given columns, formatted as a WARC record id."""
    digest = sha2(to_json(struct(*columns)), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
