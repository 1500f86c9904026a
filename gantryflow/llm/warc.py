"""Read and write the response and revisit records of WARC 1.1 archives.

Archives are written with one gzip member per record, as replay tools expect, and can be read
gzipped or uncompressed. Rows follow ``RECORDS_SCHEMA``: ``http_head`` holds the status line and
headers of the HTTP response, and ``payload_digest`` is prefixed with its algorithm, as in
``sha256:<hex>``. The page ID is stored in the extension field ``WARC-Page-ID``.
"""

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gantryflow import __version__
from gantryflow.llm.workers import BATCH_BYTES, batch_by_size, map_partitions
from gantryflow.sources.filesystem import make_folder, create_staging_folder, rename

ARCHIVE_BYTES = 32 << 20
RECORDS_SCHEMA = (
    "record_type string, record_id string, date string, url string, page_id long, "
    "payload_digest string, refers_to string, refers_to_url string, refers_to_date string, "
    "http_head binary, payload binary"
)

# Maps column names to WARC header fields.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"
_HTTP_HEADER_PATTERN = re.compile(rb"HTTP/.*?(?:\r?\n\r?\n|\Z)", re.DOTALL)
_HEX_SHA256 = re.compile(r"sha256:[0-9a-f]{64}")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_compress = partial(gzip.compress, compresslevel=4, mtime=0)


def write_archives(
    records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write records to ``*.warc.gz`` files of about ``archive_bytes`` in a new folder.

    Each file starts with a warcinfo record. Lengths and block digests are recomputed, and spaces
    and control characters in header values are percent-encoded. The folder is published only once
    all its files are complete, regardless of task retries.
    """
    spark = records.sparkSession
    archives = map_partitions(
        records, partial(_build_archives, size=archive_bytes), "content binary"
    )
    with create_staging_folder(
        spark, folder.rstrip("/").rpartition("/")[0] or "."
    ) as staging_folder:
        # The text writer passes bytes through on any file system and commits each task once. It
        # appends a line separator to each row, which here supplies the archive's final zero byte.
        writer = archives.select(col("content").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(
            f"{staging_folder}/parts", "none", lineSep="\0"
        )
        make_folder(spark, f"{staging_folder}/named")
        for index, name in enumerate(
            _list_non_empty_parts(spark, f"{staging_folder}/parts")
        ):
            rename(
                spark,
                f"{staging_folder}/parts/{name}",
                f"{staging_folder}/named/{index:08d}.warc.gz",
            )
        rename(spark, f"{staging_folder}/named", folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from the ``*.warc`` and ``*.warc.gz`` files in a folder.

    Each task holds one compressed file in memory at a time. A truncated record or a SHA-256 block
    digest mismatch fails the job.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )

    def parse_partition(files: Iterator[dict]) -> Iterator[list[dict]]:
        records = (
            record for file in files for record in parse_archive(file["content"])
        )
        return batch_by_size(
            records, lambda row: len(row["http_head"] + row["payload"]), BATCH_BYTES
        )

    return map_partitions(
        reader.load(folder).select("content"), parse_partition, RECORDS_SCHEMA
    )


def parse_archive(content: bytes) -> Iterator[dict]:
    """Yield the response and revisit records of one archive as rows."""
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.open(stream)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields = _read_header(stream)
        block = stream.read(int(fields["content-length"]))
        expected_digest = fields.get("warc-block-digest", "")
        digest_mismatch = _HEX_SHA256.fullmatch(
            expected_digest
        ) and expected_digest != _digest(block)
        if digest_mismatch or stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(f"record {fields.get('warc-record-id')} is damaged")

        row = {
            column: fields.get(name.lower()) for column, name in _HEADER_FIELDS.items()
        }
        if row["record_type"] in ("response", "revisit"):
            header_match = _HTTP_HEADER_PATTERN.match(block)
            payload_start = header_match.end() if header_match else 0
            row |= {
                "http_head": block[:payload_start],
                "payload": block[payload_start:],
            }
            row["page_id"] = int(row["page_id"]) if row["page_id"] else None
            if row["record_type"] == "response" and not row["payload_digest"]:
                row["payload_digest"] = _digest(row["payload"])
            yield row


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Read header fields, keyed by lowercase name. Leading whitespace marks a continuation line."""
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _build_archives(rows: Iterator[dict], size: int) -> Iterator[list[dict]]:
    """Yield archives of about ``size`` bytes, each without its final zero byte."""
    members = (
        (row["date"] or "", _compress(_serialize_capture_record(row))) for row in rows
    )
    for batch in batch_by_size(members, lambda member: len(member[1]), size):
        dates, parts = zip(*batch)
        content = b"".join(
            [_compress(_serialize_warcinfo_record(max(dates), parts[0])), *parts]
        )
        # A gzip member ends with its uncompressed size, whose high byte is zero below 16 MB.
        if content[-1]:
            content += _compress(b"")
        yield [{"content": content[:-1]}]


def _serialize_capture_record(row: dict) -> bytes:
    fields = {
        name: _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), str(row[column]))
        for column, name in _HEADER_FIELDS.items()
        if row[column] is not None
    }
    if row["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
    if row["http_head"]:
        fields["Content-Type"] = "application/http; msgtype=response"
    return _serialize_record(
        fields, (row["http_head"] or b"") + (row["payload"] or b"")
    )


def _serialize_warcinfo_record(date: str, first_member: bytes) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, _digest(first_member)).urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    metadata = f"software: gantryflow/{__version__}\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(fields, metadata.encode())


def _serialize_record(fields: dict[str, str], block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_END


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _list_non_empty_parts(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted file names, skipping the empty file the first task may write."""
    files = spark.read.format("binaryFile").load(folder).filter(col("length") > 0)
    return sorted(name for (name,) in files.select("_metadata.file_name").collect())
