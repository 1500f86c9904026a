"""Store a corpus as entropy-coded token ids, in blocks that can be decoded in parallel.

A token directory contains:

``frequencies.json``
    The corpus-wide frequency of every token id, used to encode all blocks. It is written last,
    so it also serves as the completion marker.
``blocks/``
    Parquet files used only as containers, with names that sort in document order. Each row is a
    block of whole documents: its rANS ``stream``, its ``crc32``, and the checkpoint needed to
    start decoding there. The checkpoint consists of the lane ``states``, the block's ``start`` and
    ``end`` offsets in the corpus, and the ``doc_ids`` and ``lengths`` of its documents.
"""

import json
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from gantryflow.llm.rans import RansCoder, scale_frequencies
from gantryflow.llm.text import to_utf8_bytes
from gantryflow.llm.tokens import ID_BYTES, Encode, encode_documents, build_text_encoder
from gantryflow.llm.workers import (
    LARGE_ROW_WRITE_OPTIONS,
    PerWorker,
    batch_by_size,
    map_partitions,
)
from gantryflow.sources.filesystem import read_text, write_text
from gantryflow.sources.scratch import ScratchWorkspace, checkpoint_partitions

BLOCK_TOKENS = 1 << 19

_LAYOUT_SCHEMA = "start long, end long, doc_ids array<long>, lengths array<long>"
BLOCKS_SCHEMA = f"{_LAYOUT_SCHEMA}, crc32 long, states binary, stream binary"
_RAW_BLOCKS_SCHEMA = f"{_LAYOUT_SCHEMA}, ids binary"
_FREQUENCIES_FILE = "frequencies.json"


def write_token_files(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    output_dir: str,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Write each row's token ids, followed by ``end_id``, to a new directory in document order.

    A null or empty text produces only the end id. Rows with duplicate or null ids are all
    written. A block ends at the first document boundary at or after ``block_tokens`` tokens.
    """
    spark = docs.sparkSession
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("doc_id", "text")]
    # Sort before tokenizing, because texts are smaller than their token ids.
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenize = partial(
        _build_raw_blocks,
        encode=build_text_encoder(tokenizer),
        end_id=end_id,
        block_tokens=block_tokens,
    )
    with ScratchWorkspace(spark):
        raw_blocks = map_partitions(
            sorted_docs.withColumn("text", to_utf8_bytes()),
            tokenize,
            _RAW_BLOCKS_SCHEMA,
        )
        # Range bounds are sampled; the counts and the files must come from the same partitions.
        raw_blocks = checkpoint_partitions(
            raw_blocks.withColumn("part", spark_partition_id())
        )

    partition_sizes = dict(
        sorted(raw_blocks.groupBy("part").agg(F.max("end")).collect())
    )
    partition_offsets = PerWorker(
        dict,
        list(zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))),
    )
    frequencies = scale_frequencies(_token_counts(raw_blocks))
    encode = partial(
        _encode_blocks,
        coder=PerWorker(RansCoder, frequencies),
        shifts=partition_offsets,
    )
    writer = map_partitions(raw_blocks, encode, BLOCKS_SCHEMA).write.options(
        **LARGE_ROW_WRITE_OPTIONS
    )
    writer.parquet(f"{output_dir}/blocks", compression="none")
    write_text(spark, output_dir, _FREQUENCIES_FILE, json.dumps(frequencies.tolist()))


def read_token_files(
    spark: SparkSession, input_dir: str, start: int = 0, end: int | None = None
) -> DataFrame:
    """Read a token directory as rows of ``doc_id``, corpus offset ``start`` and packed ``ids``.

    With ``start`` and ``end``, only documents that start in that range of token offsets are
    returned, and only their blocks are decoded. A corrupt block fails the job.
    """
    coder = PerWorker(
        RansCoder, json.loads(read_text(spark, f"{input_dir}/{_FREQUENCIES_FILE}"))
    )
    before_end = lit(True) if end is None else col("start") < end
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{input_dir}/blocks")
    documents = map_partitions(
        blocks.filter((col("end") > start) & before_end),
        partial(_decode_documents, coder=coder),
        "doc_id long, start long, ids binary",
    )
    return documents.filter((col("start") >= start) & before_end)


def _token_counts(raw_blocks: DataFrame) -> np.ndarray:
    """Count occurrences of each token id. Each task emits at most one row per vocabulary id."""

    def count_partition_tokens(blocks: Iterator[dict]) -> Iterator[list[dict]]:
        totals = np.zeros(1, np.int64)
        for block in blocks:
            updated_totals = np.bincount(
                _unpack_block_ids(block), minlength=len(totals)
            )
            updated_totals[: len(totals)] += totals
            totals = updated_totals
        yield [
            {"id": token, "count": totals[token]} for token in np.flatnonzero(totals)
        ]

    partial_counts = map_partitions(
        raw_blocks, count_partition_tokens, "id long, count long"
    )
    totals = dict(partial_counts.groupBy("id").sum("count").collect())
    counts = np.zeros(max(totals, default=0) + 1, np.int64)
    counts[list(totals)] = list(totals.values())
    return counts


def _build_raw_blocks(
    docs: Iterator[dict], encode: Encode, end_id: int, block_tokens: int
) -> Iterator[list[dict]]:
    """Yield blocks with partition-relative offsets and ids in the smallest dtype that fits."""
    encoded = encode_documents(docs, encode, end_id)
    start = 0
    for batch in batch_by_size(
        encoded, lambda doc: len(doc[1]), block_tokens * ID_BYTES
    ):
        doc_ids, packed_docs = zip(*batch)
        ids = np.frombuffer(b"".join(packed_docs), "<u4")
        block = {
            "start": start,
            "end": start + len(ids),
            "doc_ids": doc_ids,
            "lengths": [len(packed_doc) // ID_BYTES for packed_doc in packed_docs],
            "ids": ids.astype(np.min_scalar_type(ids.max())).tobytes(),
        }
        yield [block]
        start += len(ids)


def _encode_blocks(
    blocks: Iterator[dict], coder: PerWorker, shifts: PerWorker
) -> Iterator[list[dict]]:
    for block in blocks:
        ids = _unpack_block_ids(block)
        states, stream = coder.get().encode(ids)
        offset = shifts.get()[block["part"]]
        rebased = block | {
            "start": block["start"] + offset,
            "end": block["end"] + offset,
        }
        yield [
            rebased
            | {"crc32": _checksum(rebased, ids), "states": states, "stream": stream}
        ]


def _decode_documents(blocks: Iterator[dict], coder: PerWorker) -> Iterator[list[dict]]:
    for block in blocks:
        ids = coder.get().decode(
            block["states"], block["stream"], block["end"] - block["start"]
        )
        if _checksum(block, ids) != block["crc32"]:
            raise ValueError(f"the block at token {block['start']} is damaged")
        bounds = list(accumulate(block["lengths"], initial=0))
        yield [
            {
                "doc_id": doc_id,
                "start": block["start"] + start,
                "ids": ids[start:end].tobytes(),
            }
            for doc_id, start, end in zip(block["doc_ids"], bounds, bounds[1:])
        ]


def _unpack_block_ids(block: dict) -> np.ndarray:
    return np.frombuffer(
        block["ids"], f"u{len(block['ids']) // (block['end'] - block['start'])}"
    )


def _checksum(block: dict, ids: np.ndarray) -> int:
    """Compute the CRC32 of a block's token ids and the metadata that maps them to documents."""
    layout = json.dumps([block["start"], block["doc_ids"], block["lengths"]]).encode()
    return zlib.crc32(ids.astype("<u4", copy=False), zlib.crc32(layout))
