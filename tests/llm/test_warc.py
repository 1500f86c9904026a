"""Test WARC validity, deduplication and payload round trips. All pages are synthetic."""

import datetime as dt
import gzip
import zlib

import duckdb
import pytest
from pyspark.sql.functions import coalesce, crc32

from gantryflow.llm import queries, queries_sql, revisits, warc
from tests.llm.corpus import collect_multiset, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
NEW_YEAR = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)
DUPLICATE_HTML = "<p>é\r\n\r\nWARC/1.1\r\n\0</p>" * 10
ROWS = [
    *[(n, f"http://example.com/{n}", DUPLICATE_HTML) for n in (7, 3, None, 7)],
    *[(n, None, "x" * 99) for n in (10, 11)],
    *[(n, "http://example.com/a b\r\nWARC-Type: forged", "é" * 50) for n in (20, 21)],
    *[
        (30, "", None),
        (31, "http://example.com/ü", ""),
        (32, None, "HTTP/1.1 404\r\n\r\nbody"),
    ],
    *[(n, None, generate_text(n, 2000)) for n in range(40, 50)],
    (50, None, "long " * 3_500_000),
]


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("crawl") / "archives"
    pages = with_conflicting_columns(tables.of(PAGES_SCHEMA, ROWS))
    records = revisits.deduplicate(revisits.build_response_records(pages, NEW_YEAR))
    warc.write_archives(records, str(folder), archive_bytes=10_000)
    return folder


def split_gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    return list(filter(None, members))


def test_all_payloads_round_trip(spark, folder):
    resolved = revisits.resolve_revisits(warc.read_archives(spark, str(folder)))
    checksums = resolved.select(
        "page_id", crc32(coalesce("original_payload", "payload"))
    )
    expected = [(n, zlib.crc32((html or "").encode())) for n, _, html in ROWS]
    assert collect_multiset(checksums) == {row: expected.count(row) for row in expected}


def test_revisits_refer_to_the_first_response(spark, folder):
    records = (
        warc.read_archives(spark, str(folder))
        .filter("page_id IS DISTINCT FROM 50")
        .collect()
    )
    responses = {row.record_id: row for row in records if row.record_type == "response"}
    revisit_records = [row for row in records if row.record_type == "revisit"]
    assert {
        (row.page_id, responses[row.refers_to].page_id) for row in revisit_records
    } == {
        (7, 3),
        (None, 3),
        (21, 20),
    }
    for row in revisit_records:
        assert (row.payload, row.refers_to_url) == (b"", responses[row.refers_to].url)


def test_files_have_a_gzip_member_per_record(folder):
    files = [split_gzip_members(path.read_bytes()) for path in folder.glob("*.warc.gz")]
    assert len(files) > 3
    assert sum(map(len, files)) == len(ROWS) + len(files)
    for records in files:
        assert b"WARC-Type: warcinfo" in records[0]
        for record in records:
            header, _, block = record.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (version, len(fields)) == ("WARC/1.1", len(lines))
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            assert fields["WARC-Date"] == "2025-01-01T00:00:00Z"
            assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")


def test_merging_an_earlier_crawl_updates_revisit_references(spark, tables, folder):
    earlier_crawl = revisits.build_response_records(
        tables.of(PAGES_SCHEMA, [(99, "http://example.org/", DUPLICATE_HTML)]),
        NEW_YEAR - dt.timedelta(days=1),
    )
    later_crawl = warc.read_archives(spark, str(folder)).filter("page_id < 10")
    merged = revisits.deduplicate(later_crawl.unionByName(earlier_crawl))
    assert set(collect_multiset(merged, "page_id", "record_type", "refers_to_url")) == {
        (99, "response", None),
        (3, "revisit", "http://example.org/"),
        (7, "revisit", "http://example.org/"),
    }


def test_orphaned_revisits_stay_unresolved(spark, folder):
    orphaned_revisits = warc.read_archives(spark, str(folder)).filter("page_id = 7")
    assert collect_multiset(
        revisits.resolve_revisits(orphaned_revisits), "page_id", "original_payload"
    ) == {(7, None): 2}


def test_parser_accepts_third_party_records_and_rejects_corrupt_ones(folder):
    request = b"WARC/1.0\r\nWARC-Type: request\r\nContent-Length: 3\r\n\r\nGET\r\n\r\n"
    response = (
        b"WARC/1.0\r\nwarc-type:\r\n response\r\ncontent-length: 4\r\n\r\nbare\r\n\r\n"
    )
    (record,) = warc.parse_archive(request + response)
    assert (record["http_head"], record["payload"], record["page_id"]) == (
        b"",
        b"bare",
        None,
    )

    valid_archive = gzip.decompress(min(folder.glob("*.warc.gz")).read_bytes())
    # These corruption cases are synthetic.
    for corrupt_archive in (
        response[:-6],
        b"<html>",
        valid_archive.replace(b"software", b"hardware"),
    ):
        with pytest.raises(ValueError):
            list(warc.parse_archive(corrupt_archive))


def test_recorded_and_duplicated_pages_match_reference_sql(spark, medium_dir, tmp_path):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/pages.parquet").create_view("recorded")
    with_duplicates_sql = "FROM recorded UNION SELECT -page_id, url, html FROM recorded WHERE page_id > 200"
    connection.sql(with_duplicates_sql).create_view("pages").to_parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = connection.sql(queries_sql.ARCHIVED_PAGES).fetchall()
    assert collect_multiset(
        queries.archived_pages(spark, str(tmp_path))
    ) == dict.fromkeys(expected, 1)
