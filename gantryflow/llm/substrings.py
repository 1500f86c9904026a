"""Substring deduplication using a compacted de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, and a document
is a walk along these edges. A junction is a node that walks enter or leave in more than one way.
The graph does not branch between junctions, so a walk that uses one edge of such a path uses all
of them, and the first walk along the path contains the first occurrence of each of its edges.
Splitting the walks at junctions therefore compacts the graph without iteration (Minkin, Pham and
Medvedev, 2017):

1. Equal nodes share a minimizer, their word n-gram with the smallest hash. Only candidate spans,
   whose minimizers repeat, are added to the graph.
2. Their nodes are aggregated to find the junctions, which are joined back to the candidate spans.
3. Each path's words are read from its source offsets. A path counts as a duplicate only if the
   cryptographic digest of its words matches that of an earlier path.

The short hashes in the first two steps only select candidates, so collisions cannot remove a word.
"""

import re
from functools import cache, partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    monotonically_increasing_id,
    when,
)
from xxhash import xxh3_64_intdigest

from gantryflow.llm.joins import (
    prefer_shuffled_hash_join,
    skew_aware_lookup,
    join_document_results,
)
from gantryflow.llm.text import WORD_PATTERN, to_raw_bytes, document_key, document_order
from gantryflow.llm.workers import flat_map_rows, map_values
from gantryflow.sources.scratch import ScratchWorkspace, materialize

WINDOW_WORDS = 20
MINIMIZER_WORDS = 8

_BOUNDARY_SENTINEL = 0
_DIGEST_BYTES = 16
_NODE_BATCH_SIZE = 1 << 16
_WORD_AND_WHITESPACE = re.compile(WORD_PATTERN.encode() + rb"\s*")


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find spans of at least ``window`` words that also start earlier in the corpus.

    Returns ``doc_id``, ``doc_key``, the word offsets ``start`` and ``end`` (exclusive), and the
    first occurrence's ``source_id`` and ``source_start``. Spans may overlap. Together they cover
    exactly the windows that occur earlier, in the same document or another. Rows with the same
    id and text count as one document, not as duplicates of each other.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    node_words = window - 1
    with ScratchWorkspace(docs.sparkSession) as workspace, prefer_shuffled_hash_join(
        docs.sparkSession
    ):
        candidate_spans = _find_candidate_spans(docs, node_words, workspace)
        paths = _build_compacted_paths(candidate_spans, node_words, workspace)
        sort_key = document_order("start")
        path_stats = paths.groupBy("digest").agg(
            F.count("*").alias("uses"), F.min(sort_key).alias("first")
        )
        first_occurrences = workspace.store(
            path_stats.filter(col("uses") > 1), "firsts"
        )
        duplicates = skew_aware_lookup(paths, first_occurrences, "digest").filter(
            sort_key > col("first")
        )
        spans = duplicates.select(
            "doc_id",
            "doc_key",
            "start",
            "end",
            col("first.doc_id").alias("source_id"),
            col("first.start").alias("source_start"),
        )
        return materialize(spans, "spans")


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``.

    Adds ``n_words`` (before removal) and ``n_removed``. Retained words keep the whitespace that
    follows them. Null texts and texts without repeated spans are returned unchanged.
    """
    doc = col("doc")
    for name in ("text", "n_words", "n_removed"):
        doc = doc.withField(name, col(name))
    return (
        _with_deduplicated_text(docs, window).select(doc.alias("doc")).select("doc.*")
    )


def drop_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeated spans and drop documents that lose all their words.

    Unlike ``remove_repeated_spans``, this adds no columns. An existing ``n_chars`` column is
    recomputed where the text has changed.
    """
    is_changed = col("n_removed") > 0
    deduplicated = _with_deduplicated_text(docs, window).filter(
        ~is_changed | (col("n_removed") < col("n_words"))
    )
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars", when(is_changed, length).otherwise(col("doc.n_chars"))
        )
    return deduplicated.select(doc.alias("doc")).select("doc.*")


def _with_deduplicated_text(docs: DataFrame, window: int) -> DataFrame:
    spans = (
        find_repeated_spans(docs, window)
        .groupBy("doc_id", "doc_key")
        .agg(flatten(collect_set(array("start", "end"))).alias("spans"))
    )
    result_schema = "struct<text: binary, n_words: long, n_removed: long>"
    return (
        join_document_results(docs, document_key(), spans, "left")
        .withColumn(
            "cut",
            map_values(_remove_spans, result_schema, to_raw_bytes("doc.text"), "spans"),
        )
        .select(
            "doc",
            coalesce(col("cut.text").cast("string"), "doc.text").alias("text"),
            "cut.n_words",
            "cut.n_removed",
        )
    )


def _find_candidate_spans(
    docs: DataFrame, node_words: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Return maximal runs of nodes whose minimizers occur at least twice, with their ``words``."""
    texts = docs.select("doc_id", document_key(), to_raw_bytes().alias("text"))
    runs = flat_map_rows(
        texts.drop("doc_id"),
        partial(_minimizer_runs, node_words=node_words),
        ["text"],
        "minimizer long, start int, end int",
    )
    runs = workspace.store(runs, "minimizers")
    counts = runs.groupBy("minimizer").agg(F.count("*").alias("uses"))
    repeated_minimizers = workspace.store(counts.filter(col("uses") > 1), "repeated")
    candidate_runs = workspace.store(
        skew_aware_lookup(runs, repeated_minimizers, "minimizer")
        .filter(col("uses").isNotNull())
        .groupBy("doc_key")
        .agg(flatten(collect_set(array("start", "end"))).alias("runs")),
        "suspects",
    )
    workspace.release(runs, repeated_minimizers)
    candidate_spans = flat_map_rows(
        texts.join(candidate_runs, "doc_key"),
        partial(_extract_candidate_spans, node_words=node_words),
        ["text", "runs"],
        "offset int, words binary",
    )
    return workspace.store(
        candidate_spans.withColumn("stretch", monotonically_increasing_id()),
        "stretches",
    )


def _build_compacted_paths(
    candidate_spans: DataFrame, node_words: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Split candidate spans at junctions into paths with word offsets and a content ``digest``."""
    nodes = flat_map_rows(
        candidate_spans.select("stretch", "words"),
        partial(_extract_nodes, node_words=node_words),
        ["words"],
        "position int, node long, way long",
    )
    node_stats = nodes.groupBy("node").agg(
        F.count("*").alias("uses"),
        F.min("way").alias("least"),
        F.max("way").alias("most"),
    )
    is_junction = (col("least") != col("most")) | (col("least") == _BOUNDARY_SENTINEL)
    junctions = node_stats.filter((col("uses") > 1) & is_junction).select(
        "node", "uses"
    )
    split_points = (
        skew_aware_lookup(
            nodes.drop("way"), workspace.store(junctions, "junctions"), "node"
        )
        .filter(col("uses").isNotNull())
        .groupBy("stretch")
        .agg(collect_list("position").alias("cuts"))
    )
    paths = flat_map_rows(
        candidate_spans.join(split_points, "stretch").drop("stretch"),
        partial(_extract_paths, node_words=node_words),
        ["words", "offset", "cuts"],
        "start int, end int, digest binary",
    )
    return workspace.store(paths, "paths")


def _minimizer_runs(text: bytes, node_words: int) -> tuple[np.ndarray, ...]:
    """Return the hash, start and end of each run of nodes sharing a minimizer occurrence."""
    hashes = _word_hashes(text)
    if len(hashes) <= node_words:
        return (np.empty(0, np.int64),) * 3
    length = min(MINIMIZER_WORDS, node_words)
    candidates = _ngram_hashes(hashes, length)
    node_windows = sliding_window_view(candidates, node_words - length + 1)
    min_positions = np.arange(len(node_windows))
    for start in range(0, len(node_windows), _NODE_BATCH_SIZE):
        batch = slice(start, start + _NODE_BATCH_SIZE)
        min_positions[batch] += node_windows[batch].argmin(axis=1)
    bounds = np.flatnonzero(
        np.concatenate(([True], min_positions[1:] != min_positions[:-1], [True]))
    )
    return candidates[min_positions[bounds[:-1]]], bounds[:-1], bounds[1:]


def _extract_candidate_spans(
    text: bytes, runs: list[int], node_words: int
) -> tuple[np.ndarray, ...]:
    """Return the start offset and words of each merged run of nodes that contains an edge."""
    words = text.split()
    slices = (
        (start, words[start : end + node_words - 1])
        for start, end in _merge_intervals(runs)
    )
    spans = {
        start: b" ".join(span_words)
        for start, span_words in slices
        if len(span_words) > node_words
    }
    return np.fromiter(spans, np.int32), np.array(list(spans.values()), object)


def _extract_nodes(words: bytes, node_words: int) -> tuple[np.ndarray, ...]:
    """Return each node's position, its hash, and a hash of the preceding and following words."""
    hashes = _word_hashes(words)
    nodes = _ngram_hashes(hashes, node_words)
    context_hashes = np.full(len(nodes), _BOUNDARY_SENTINEL)
    context_hashes[1:-1] = (
        hashes[: -node_words - 1] * _hash_multipliers(1) + hashes[node_words + 1 :]
    )
    return np.arange(len(nodes)), nodes, context_hashes


def _extract_paths(
    words: bytes, offset: int, cuts: list[int], node_words: int
) -> tuple[np.ndarray, ...]:
    """Return the paths between junctions. Text before the first or after the last is unique."""
    word_list = words.split()
    cuts = sorted(cuts)
    digests = [
        blake2b(
            b" ".join(word_list[start : end + node_words]), digest_size=_DIGEST_BYTES
        ).digest()
        for start, end in pairwise(cuts)
    ]
    positions = np.array(cuts) + offset
    return positions[:-1], positions[1:] + node_words, np.array(digests, object)


def _remove_spans(
    text: bytes, spans: list[int] | None
) -> tuple[bytes | None, int, int]:
    if not spans:
        return None, len(text.split()), 0
    words = _WORD_AND_WHITESPACE.findall(text)
    retained_words, position = [], 0
    for start, end in _merge_intervals(spans):
        retained_words += words[position:start]
        position = end
    retained_words += words[position:]
    return (
        b"".join(retained_words).rstrip(),
        len(words),
        len(words) - len(retained_words),
    )


def _merge_intervals(bounds: list[int]) -> list[list[int]]:
    """Merge overlapping or adjacent intervals given as a flat ``[start, end, ...]`` list."""
    merged: list[list[int]] = []
    for start, end in sorted(zip(bounds[::2], bounds[1::2])):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64).view(np.int64)


def _ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words. Sums and products wrap on overflow."""
    return np.correlate(word_hashes, _hash_multipliers(length))


@cache
def _hash_multipliers(count: int) -> np.ndarray:
    return _word_hashes(b" ".join(b"\xff%d" % i for i in range(count))) | 1
