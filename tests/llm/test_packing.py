"""Tests that sequence packing assigns each chunk exactly once and leaves little unused capacity."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from gantryflow.llm import packing, packing_plan, queries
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


def count_chunks(rows, capacity: int) -> Counter:
    chunk_counts = Counter()
    for doc_id, text in rows:
        ids = [*plain.tokenize_text(queries.WORD_TOKENIZER, text), 0]
        for start in range(0, len(ids), capacity):
            chunk = plain.pack_token_ids(ids[start : start + capacity])
            chunk_counts[doc_id, start // capacity, start, chunk] += 1
    return chunk_counts


def assert_gapless(rows: list, capacity: int) -> Counter:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def count_sequences(layouts: list[packing_plan.Layout]) -> int:
    return sum(layout.repeats for layout in layouts)


@pytest.mark.parametrize(
    ("capacity", "scale"), [(1, 5), (7, 0), (64, 3), (300, 10**9), (4096, 2)]
)
def test_plan_allocates_one_slot_per_chunk(capacity, scale):
    histogram = np.random.default_rng(1).integers(0, scale + 1, capacity + 1)
    histogram[0] = 0
    slot_counts = np.zeros_like(histogram)
    for contents, repeats in packing_plan.plan_layouts(histogram):
        assert sum(length * count for length, count in contents) <= capacity
        for length, count in contents:
            slot_counts[length] += count * repeats
    np.testing.assert_array_equal(slot_counts, histogram)


def test_fit_repeats_reconstructs_histogram():
    histogram = np.bincount(
        [50, 30, 20] * 700 + [60, 40] * 200 + [100] * 5, minlength=101
    )
    patterns = packing_plan.exact_patterns(histogram)
    fitted_histogram = np.bincount(
        patterns.ravel(), packing_plan.fit_repeats(patterns, histogram).repeat(3)
    )
    np.testing.assert_allclose(fitted_histogram[1:], histogram[1:], rtol=0.02)


def test_pattern_packing_outperforms_best_fit_on_three_chunk_sequences():
    histogram = np.zeros(513, np.int64)
    histogram[125:250] = 400
    num_sequences = count_sequences(packing_plan.plan_layouts(histogram))
    assert num_sequences < 0.96 * count_sequences(
        packing_plan.best_fit_decreasing(histogram)
    )


def test_edge_case_rows_are_packed_without_data_loss(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(1, 9000)]),
        *[(None, "twice")] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    chunks_df = packing.split_into_pieces(
        docs_df, resolve_tokenizer_path(queries.WORD_TOKENIZER), 0, 64
    )
    assigned_df = packing.assign_pieces(chunks_df, 64)
    assert collect_multiset(
        assigned_df, "doc_id", "piece", "start", "ids"
    ) == count_chunks(rows, 64)

    sequence_lengths = assert_gapless(assigned_df.collect(), 64)
    sequences = dict(
        packing.assemble_sequences(assigned_df).select("sequence_id", "ids").collect()
    )
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == sequence_lengths
    for row in assigned_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_equal_length_chunks_are_assigned_deterministically_without_skew(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", "8")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chunks_df = spark.range(9000).withColumn("length", lit(30))
    assigned_df = packing.assign_pieces(chunks_df, 100)
    assert len(assert_gapless(assigned_df.collect(), 100)) == 3000
    partition_sizes = Counter(
        row.task
        for row in assigned_df.withColumn("task", spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 3000
    assert collect_multiset(
        packing.assign_pieces(chunks_df.repartition(5), 100)
    ) == collect_multiset(assigned_df)


def test_rejects_chunks_with_out_of_range_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.assign_pieces(spark.range(12).toDF("length"), 10)


def test_sample_documents_are_packed_near_optimally(spark, medium_dir):
    rows = queries.packed_pieces(spark, medium_dir).collect()
    chunk_counts = count_chunks(load_document_texts(medium_dir).items(), 2048)
    expected = [
        (*chunk_key, len(ids) // 4, zlib.crc32(ids)) for *chunk_key, ids in chunk_counts
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = assert_gapless(rows, 2048)
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 2048) + 1
