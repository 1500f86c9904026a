"""SimHash near-duplicate detection using single-wildcard variants of fingerprint segments.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment
differs in at most one bit, so they share a variant of that segment with one wildcard bit.
Encoding the wildcard as 0 gives one variant per set bit, plus the segment itself, and makes the
shared variant equal to the unmodified segment of one of the two. Candidate pairs therefore come
from an equi-join of variants with unmodified segments, and are verified by Hamming distance.
"""

from functools import partial, reduce
from itertools import islice, pairwise, repeat
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    row_number,
    xxhash64,
)
from xxhash import xxh64_intdigest

from gantryflow.llm.joins import skew_aware_lookup, join_document_results
from gantryflow.llm.text import to_raw_bytes, document_key, document_order
from gantryflow.llm.workers import map_values
from gantryflow.operators.graphs import connected_components
from gantryflow.sources.scratch import ScratchWorkspace, materialize
from gantryflow.sources.sizing import limit_auto_broadcast

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 256

_BITS = 64
_ALL = (1 << _BITS) - 1
_WILDCARDS = (0, *(1 << bit for bit in range(_BITS)))
_HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16
_CUTS = 4


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in over half its shingles' XXH64.

    ASCII letters are lowercased and each shingle's words are joined by spaces. A text shorter
    than a shingle counts as one shingle, and a text without words has fingerprint 0.
    """
    return map_values(
        partial(_compute_fingerprint, shingle_words=shingle_words),
        "long",
        to_raw_bytes(text),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate group.

    Returns ``doc_id``, ``doc_key``, ``fingerprint``, ``component_id`` and ``leads``. Fingerprints
    within ``max_distance`` bits share an edge. ``component_id`` is the minimum id in the connected
    component, or null if all its ids are null, and ``leads`` flags its first document. Texts
    without words are duplicates of each other. Duplicate rows get the same result.

    Only distinct fingerprints are searched, so any number of exact duplicates counts once. Edges,
    labels and groups grow with the corpus, so they use shuffle joins unless they are tiny.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    with limit_auto_broadcast(docs.sparkSession), ScratchWorkspace(
        docs.sparkSession
    ) as workspace:
        fingerprints = workspace.store(
            docs.select("doc_id", document_key(), fingerprint_col), "fingerprints"
        )
        distinct = workspace.store(
            _first_and_count_by_key(fingerprints, "fingerprint", document_order()),
            "distinct",
        )
        edges = find_near_pairs(distinct.select("fingerprint"), max_distance)
        labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
        labelled = workspace.store(
            distinct.join(labels, "fingerprint", "left"), "labelled"
        )

        connected = labelled.filter(col("component").isNotNull())
        representatives = workspace.store(
            _first_and_count_by_key(connected, "component", col("first")), "leaders"
        )
        members = connected.select(
            "fingerprint", col("uses").alias("copies"), "component"
        )
        near_matches = skew_aware_lookup(members, representatives, "component").select(
            "fingerprint", col("copies").alias("uses"), "first"
        )
        exact_matches = labelled.filter(col("component").isNull() & (col("uses") > 1))
        groups = workspace.store(
            near_matches.unionByName(exact_matches.drop("component")), "groups"
        )

        representative = coalesce("first", document_order())
        grouped = skew_aware_lookup(fingerprints, groups, "fingerprint").select(
            *fingerprints.columns,
            representative["doc_id"].alias("component_id"),
            representative.eqNullSafe(document_order()).alias("leads"),
        )
        return materialize(grouped, "grouped")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, taken from its first document."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    # Without the hint, Spark may collect and broadcast the key of every retained document.
    representatives = join_document_results(
        docs, document_key(), groups.filter("leads").hint("merge"), "left_semi"
    )
    # Partition by the keys of the null-safe join above so the window can reuse its shuffle.
    doc_id = col("doc.doc_id")
    doc_window = Window.partitionBy(
        "doc_key", coalesce(doc_id, lit(0)), doc_id.isNull()
    )
    numbered = representatives.withColumn(
        "copy", row_number().over(doc_window.orderBy("doc_key"))
    )
    return numbered.filter(col("copy") == 1).select("doc.*")


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs ``a`` < ``b`` of distinct ``fingerprint`` values within ``max_distance``.

    A segment shared by more than ``bucket_size`` fingerprints is not expanded into pairs. The
    fingerprints that match it form a block, which is searched again on the bits not yet compared.
    The last round joins all remaining candidates, so ``bucket_size`` never changes the result.
    """
    if not 0 <= max_distance < _BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {_BITS // 4 - 1}")
    members = fingerprints.select(
        "fingerprint", lit(0).alias("block"), _mask_literal(_ALL).alias("free")
    )
    remaining_masks = {_ALL}
    pair_dfs = []
    with ScratchWorkspace(fingerprints.sparkSession) as workspace:
        for rounds_left in reversed(range(_CUTS)):
            segments_by_mask = {
                mask: _split_mask(mask, max_distance // 2 + 1)
                for mask in remaining_masks
            }
            matches, counts = workspace.store_with(
                _join_candidates(
                    members,
                    segments_by_mask,
                    max_distance,
                    bucket_size if rounds_left else inf,
                    workspace,
                ),
                "meetings",
                open=count_if(col("partner").isNull()),
            )
            pair_dfs.append(matches.filter(col("partner").isNotNull()))
            if not counts["open"]:
                break
            members = matches.filter(col("partner").isNull())
            remaining_masks = {
                mask & ~segment
                for mask in remaining_masks
                for segment in segments_by_mask[mask]
            }
        pair_columns = ("fingerprint", "partner")
        pairs = reduce(DataFrame.unionByName, pair_dfs).select(
            least(*pair_columns).alias("a"), greatest(*pair_columns).alias("b")
        )
        return materialize(pairs.distinct(), "links")


def _join_candidates(
    members: DataFrame,
    segments_by_mask: dict[int, list[int]],
    max_distance: int,
    bucket_size: float,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Join variants to segments. ``partner`` is a verified match, or null for oversized buckets."""
    segment_map = map_from_arrays(
        array(*map(_mask_literal, segments_by_mask)),
        array(
            *(array(*map(_mask_literal, masks)) for masks in segments_by_mask.values())
        ),
    )
    segments = members.select(
        "fingerprint",
        "block",
        "free",
        explode(segment_map[col("free")]).alias("segment"),
    ).withColumn("value", col("fingerprint").bitwiseAND(col("segment")))

    bucketed = segments.select(
        xxhash64("block", "segment", "value").alias("bucket"),
        col("fingerprint").alias("partner"),
    )
    bucket_counts = bucketed.groupBy("bucket").agg(F.count("*").alias("uses"))
    oversized_buckets = workspace.store(
        bucket_counts.filter(col("uses") > bucket_size), "crowded"
    )
    small_bucket_rows = skew_aware_lookup(bucketed, oversized_buckets, "bucket").filter(
        col("uses").isNull()
    )
    candidates = small_bucket_rows.unionByName(
        oversized_buckets, allowMissingColumns=True
    ).drop("uses")

    wildcard = col("wildcard")
    variants = (
        segments.withColumn("wildcard", explode(array(*map(_mask_literal, _WILDCARDS))))
        .filter(col("value").bitwiseAND(wildcard) == wildcard)
        .select(
            xxhash64("block", "segment", col("value").bitwiseXOR(wildcard)).alias(
                "bucket"
            ),
            "fingerprint",
            col("free").bitwiseXOR(col("segment")).alias("free"),
        )
    )
    # Each variant matches at most one bucket of candidates. When many variants share a bucket,
    # adaptive execution splits their side of the join. Spark's size estimate ignores that each
    # fingerprint explodes into dozens of variants, so without the hint it would broadcast them all.
    distance = bit_count(col("fingerprint").bitwiseXOR(col("partner")))
    return (
        variants.join(candidates.hint("merge"), "bucket")
        .filter(col("partner").isNull() | distance.between(1, max_distance))
        .withColumnRenamed("bucket", "block")
    )


def _first_and_count_by_key(rows: DataFrame, key: str, sort_key: Column) -> DataFrame:
    return rows.groupBy(key).agg(
        F.count("*").alias("uses"), F.min(sort_key).alias("first")
    )


def _split_mask(mask: int, count: int) -> list[int]:
    """Split the set bits of a mask into ``count`` masks of nearly equal size."""
    bits = [1 << bit for bit in range(_BITS) if mask >> bit & 1]
    bounds = [i * len(bits) // count for i in range(count + 1)]
    return [sum(bits[start:end]) for start, end in pairwise(bounds)]


def _mask_literal(bits: int) -> Column:
    """Convert a 64-bit mask to a signed long literal."""
    return lit(int.from_bytes(bits.to_bytes(8), signed=True)).cast("long")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
