"""Pack documents into training sequences, splitting only those longer than a sequence.

Only the histogram of piece lengths is collected to the driver. The packing plan built from it has
a slot for every piece, and the n-th piece of a given length takes the n-th slot for that length.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gantryflow.llm.packing_plan import Layout, plan_layouts
from gantryflow.llm.text import to_utf8_bytes
from gantryflow.llm.tokens import (
    ID_BYTES,
    encode_documents,
    build_text_encoder,
    token_count,
)
from gantryflow.llm.workers import (
    BATCH_BYTES,
    PerWorker,
    batch_by_size,
    map_partitions,
    map_values,
)
from gantryflow.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

# A length with n pieces gets n ** _SALT_EXPONENT salts, limiting both salt count and rows per salt.
_SALT_EXPONENT = 2 / 3


def split_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the ids into pieces of at most ``capacity``.

    The output columns are ``doc_id``, ``piece`` (0-based), ``start`` (offset in the document),
    ``length`` and ``ids``. A null or empty text yields one piece containing only the end id. Rows
    with a duplicate or null id are treated as separate documents.
    """
    encode = build_text_encoder(tokenizer)
    piece_bytes = capacity * ID_BYTES

    def split_partition(texts: Iterator[dict]) -> Iterator[list[dict]]:
        pieces = (
            {
                "doc_id": doc_id,
                "piece": start // piece_bytes,
                "ids": ids[start : start + piece_bytes],
            }
            for doc_id, ids in encode_documents(texts, encode, end_id)
            for start in range(0, len(ids), piece_bytes)
        )
        return batch_by_size(pieces, lambda _: piece_bytes, BATCH_BYTES)

    texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
    return map_partitions(
        texts, split_partition, "doc_id long, piece int, ids binary"
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        token_count().alias("length"),
        "ids",
    )


def assign_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Pieces must have a ``length`` from 1 to ``capacity``. Their other columns break ties, so the
    result is deterministic regardless of partitioning or task retries.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = _length_histogram(pieces, capacity)
    salt = pmod(xxhash64("*"), _lookup_by_length(np.ceil(histogram**_SALT_EXPONENT)))
    salted = pieces.select("length", salt.alias("salt"), struct("*").alias("row"))

    # Number pieces by length, then salt, so that no single task sorts all pieces of one length.
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    base = _lookup_by_length(np.cumsum(histogram) - histogram) + salt_offset
    bases = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", base.alias("base"))
    )
    local_index = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("row")) - 1
    )
    numbered = salted.join(materialize(bases, "bases"), ["length", "salt"]).select(
        "row", (col("base") + local_index).alias("number")
    )
    slots = PerWorker(tuple, _build_slot_runs(plan_layouts(histogram)))
    assignment = map_values(
        partial(_locate_slot, slots=slots),
        "struct<sequence_id: long, offset: long>",
        "number",
    )
    return numbered.select("row", assignment.alias("place")).select("row.*", "place.*")


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with packed ``ids``, ``doc_ids`` and their ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    return histogram


def _lookup_by_length(values: np.ndarray) -> Column:
    """Return an expression that indexes ``values`` by the ``length`` column."""
    table = from_json(lit(json.dumps(values.astype(np.int64).tolist())), "array<long>")
    return get(table, col("length").cast("int"))


def _build_slot_runs(layouts: list[Layout]) -> np.ndarray:
    """Run-length encode the slots in order of piece length, as five rows with one entry per run.

    The rows hold each run's first piece number, first sequence id, starting offset within each
    sequence, pieces per sequence and piece length.
    """
    runs, sequence_id = [], 0
    for contents, repeats in layouts:
        offset = 0
        for length, count in contents:
            runs.append((length, sequence_id, offset, count, count * repeats))
            offset += length * count
        sequence_id += repeats
    length, sequence_id, offset, count, run_size = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    return np.array(
        [np.cumsum(run_size) - run_size, sequence_id, offset, count, length]
    )


def _locate_slot(number: int, slots: PerWorker) -> tuple[int, int]:
    first_piece, sequence_id, offset, count, length = slots.get()
    run = first_piece.searchsorted(number, side="right") - 1
    repeat, position = divmod(number - first_piece[run], count[run])
    return sequence_id[run] + repeat, offset[run] + position * length[run]
