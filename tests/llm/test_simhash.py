"""Tests that SimHash fingerprints, near-duplicate pairs and groups match brute force."""

import random
import re

import pytest
from pyspark.sql.functions import col, least, lit, pmod, shiftright, xxhash64

from gantryflow.llm import queries, simhash
from gantryflow.sources import scratch
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    generate_text,
    load_document_texts,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_groups_match_reference_for_sample_documents(spark, medium_dir):
    fingerprints = {
        n: plain.fingerprint(text)
        for n, text in load_document_texts(medium_dir).items()
    }
    components = plain.find_connected_components(fingerprints)
    assert len(set(components.values())) < len(fingerprints)
    expected = {
        (n, f"{value:016x}", components[n]): 1 for n, value in fingerprints.items()
    }
    assert collect_multiset(queries.simhash_groups(spark, medium_dir)) == expected


def test_groups_match_reference_for_edge_case_long_and_near_duplicate_texts(spark):
    words = generate_text(1, 3000).split()
    near_duplicates = [
        " ".join(words[:n] + ["changed"] + words[n + 1 :]) for n in range(0, 3000, 150)
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "two words", generate_text(2, 70_000), *near_duplicates],
            -3,
        )
    )
    fingerprints = {n: plain.fingerprint(text) for n, text in texts.items()}
    components = plain.find_connected_components(fingerprints)
    assert len(set(components.values())) < len(set(fingerprints.values()))

    groups_df = simhash.near_duplicate_groups(documents(spark, texts.items()))
    expected = {
        (n, to_signed_int64(value), components[n]): 1
        for n, value in fingerprints.items()
    }
    assert (
        collect_multiset(groups_df, "doc_id", "fingerprint", "component_id") == expected
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 256), (2, 256), (2, 1), (3, 4), (5, 20)]
)
def test_near_pairs_are_independent_of_bucket_size(tables, distance, bucket_size):
    rng = random.Random(distance)
    fingerprints = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        )
        for centre in (0, 2**64 - 1, rng.getrandbits(64))
        for bits in (range(64), range(28, 36), range(56, 64))
        for _ in range(30)
    }
    fingerprints_df = tables.of(
        "fingerprint bigint", [(value,) for value in fingerprints]
    )
    pairs_df = simhash.find_near_pairs(fingerprints_df, distance, bucket_size)
    assert collect_multiset(pairs_df) == dict.fromkeys(
        plain.links(fingerprints, distance), 1
    )


def test_segment_shared_by_all_fingerprints_does_not_cause_join_explosion(spark):
    # Joining on the identical upper 32 bits would compare ten billion pairs.
    low_bits = pmod(xxhash64("id"), 2**32)
    fingerprints_df = (
        spark.range(100_000).select(low_bits.alias("fingerprint")).distinct()
    )
    fingerprints = {value for (value,) in fingerprints_df.collect()}
    flip_masks = {1 << i | 1 << j for i in range(32) for j in range(32)}
    sample = sorted(fingerprints)[:2000]
    expected = {
        (a, a ^ mask)
        for a in sample
        for mask in flip_masks
        if a < a ^ mask in fingerprints
    }

    pairs_df = simhash.find_near_pairs(fingerprints_df).filter(col("a") <= sample[-1])
    assert set(collect_multiset(pairs_df)) == expected != set()


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 60) for seed in range(4))
    rows = [
        (5, a),
        (2, a.upper()),
        (2, a.upper()),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
    ]
    rows += [(None, d), (8, None), (9, " ")]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    expected = [(2, a.upper()), (2, b), (None, c), (None, d), (8, None)]
    assert collect_multiset(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        expected, 1
    )


@pytest.fixture
def variant_joins(configure, monkeypatch) -> list[str]:
    """Capture the physical plan line of each join between segment variants and original segments."""
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    join_lines = []
    original_write_table = scratch.write_table

    def spy_write_table(df, path):
        plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
        join_lines.extend(
            line for line in plan if "Join" in line and "bit_count" in line
        )
        return original_write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    return join_lines


def test_deduplication_does_not_broadcast_variants(spark, variant_joins):
    docs_df = documents(spark, [(n, generate_text(n % 3, 60)) for n in range(6)])
    assert simhash.drop_near_duplicates(docs_df).count() == 3
    assert variant_joins and not any("Broadcast" in line for line in variant_joins)


def test_oversized_bucket_search_does_not_broadcast_variants(spark, variant_joins):
    fingerprints_df = scratch.materialize(
        spark.range(8).toDF("fingerprint"), "fingerprints"
    )
    pairs_df = simhash.find_near_pairs(fingerprints_df, bucket_size=4)
    assert collect_multiset(pairs_df) == dict.fromkeys(plain.links(set(range(8)), 2), 1)
    assert len(variant_joins) > 1 and not any(
        "Broadcast" in line for line in variant_joins
    )


def get_broadcast_row_counts(spark, after_id: int) -> list[int]:
    """Return the row count of each broadcast in SQL executions with IDs above ``after_id``."""
    store, counts = spark._jsparkSession.sharedState().statusStore(), []
    for execution_id in range(after_id + 1, get_last_execution_id(spark) + 1):
        plan = store.planGraph(execution_id).makeDotFile(
            store.executionMetrics(execution_id)
        )
        counts += re.findall(
            r"<b>BroadcastExchange</b>.*?number of output rows: ([\d,]+)", plan
        )
    return [int(count.replace(",", "")) for count in counts]


def get_last_execution_id(spark) -> int:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .executionId()
    )


def test_tables_that_scale_with_near_duplicate_count_are_not_broadcast(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    # Parse each text as its own fingerprint; those for IDs 2n and 2n + 1 differ by one bit.
    monkeypatch.setattr(
        simhash, "fingerprint", lambda text_col, _: col(text_col).cast("long")
    )
    num_pairs, num_duplicates = 60_000, 1000
    source_id = least("id", lit(2 * num_pairs - 1))
    text = xxhash64(shiftright(source_id, 1)).bitwiseXOR(source_id % 2).cast("string")
    docs_df = spark.range(2 * num_pairs + num_duplicates).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    docs_df = scratch.materialize(docs_df, "documents")
    baseline_execution_id = get_last_execution_id(spark)

    retained_ids = collect_multiset(simhash.drop_near_duplicates(docs_df), "doc_id")
    assert retained_ids == {(2 * n,): 1 for n in range(num_pairs)}
    assert max(get_broadcast_row_counts(spark, baseline_execution_id)) < num_pairs // 10
