"""Tests that token files round-trip losslessly and that corruption is detected."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from gantryflow.llm import queries, rans
from gantryflow.llm.token_files import read_token_files, write_token_files
from gantryflow.llm.tokens import resolve_tokenizer_path
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    generate_text,
    load_document_texts,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 70_000
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 30_000),
            *(generate_text(n, 3 * n) for n in range(40)),
        ],
        -5,
    ),
    *[(99, "twice")] * 2,
    (None, "last"),
]


def build_coder(symbols: np.ndarray) -> rans.RansCoder:
    return rans.RansCoder(rans.scale_frequencies(np.bincount(symbols, minlength=1)))


def get_packed_documents(rows, end_id: int) -> list[tuple]:
    """Return the ID, start offset and packed token IDs of each document."""
    packed_docs, offset = [], 0
    for doc_id, text in rows:
        ids = [*plain.tokenize_text(queries.BYTE_TOKENIZER, text), end_id]
        packed_docs.append((doc_id, offset, plain.pack_token_ids(ids)))
        offset += len(ids)
    return packed_docs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = tmp_path_factory.mktemp("corpus") / "tokens"
    docs_df = with_conflicting_columns(documents(session, reversed(ROWS)))
    write_token_files(
        docs_df,
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        EOS_TOKEN_ID,
        str(output_dir),
        500,
    )
    return output_dir


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 100_001])
@pytest.mark.parametrize("vocabulary", [1, 2, 200_000])
def test_rans_coder_round_trip(count, vocabulary):
    symbols = np.random.default_rng(count).zipf(1.2, count) % vocabulary
    coder = build_coder(symbols)
    np.testing.assert_array_equal(coder.decode(*coder.encode(symbols), count), symbols)


def test_encoded_size_is_within_two_percent_of_entropy():
    symbols = np.random.default_rng(1).zipf(1.2, 500_000) % 5000
    probabilities = np.bincount(symbols)[symbols] / len(symbols)
    assert (
        8 * sum(map(len, build_coder(symbols).encode(symbols)))
        < -1.02 * np.log2(probabilities).sum()
    )


def test_decode_rejects_truncated_stream():
    symbols = np.arange(5000) % 100
    states, stream = build_coder(symbols).encode(symbols)
    with pytest.raises(ValueError, match="damaged"):
        build_coder(symbols).decode(states, stream[:-4], len(symbols))


def test_edge_case_rows_round_trip(spark, folder):
    assert collect_multiset(read_token_files(spark, str(folder))) == dict.fromkeys(
        get_packed_documents(ROWS, EOS_TOKEN_ID), 1
    )


def test_files_and_blocks_are_in_document_order(folder):
    files = sorted(folder.glob("blocks/*.parquet"))
    blocks = [
        ids for file in files for ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(blocks) > len(files) > 1
    assert [doc_id for ids in blocks for doc_id in ids] == [
        doc_id for doc_id, _ in ROWS
    ]


def test_reads_only_documents_in_token_range(spark, folder):
    expected = get_packed_documents(ROWS, EOS_TOKEN_ID)[20:31]
    result_df = read_token_files(spark, str(folder), expected[0][1], expected.pop()[1])
    assert collect_multiset(result_df) == dict.fromkeys(expected, 1)


def test_reader_raises_on_corrupt_block(spark, folder, tmp_path):
    block = pq.read_table(folder / "blocks").to_pylist()[0]
    # Simulate corruption: the tokens are intact but mapped to the wrong document IDs.
    block["doc_ids"].reverse()
    (tmp_path / "blocks").mkdir()
    pq.write_table(pa.Table.from_pylist([block]), tmp_path / "blocks" / "part.parquet")
    (tmp_path / "frequencies.json").write_bytes(
        (folder / "frequencies.json").read_bytes()
    )
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_sample_documents_round_trip(spark, small_dir):
    packed_docs = get_packed_documents(
        sorted(load_document_texts(small_dir).items()), queries.FILE_END_ID
    )
    expected = {
        (doc_id, offset, len(ids) // 4, zlib.crc32(ids)): 1
        for doc_id, offset, ids in packed_docs
    }
    assert collect_multiset(queries.token_file_contents(spark, small_dir)) == expected
