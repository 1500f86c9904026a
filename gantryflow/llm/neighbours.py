"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Vectors are hash-partitioned by id, so shards stay balanced however the vectors cluster. Queries
are packed into blocks, each block is searched against each shard, and the per-shard top-k results
are merged.

Inputs have ``vec_id`` and ``embedding`` columns. A row is dropped if its id is null, or its vector
is null, zero, or has a null or non-finite component. Rows are deduplicated by id, keeping the
lexicographically smallest vector. Only vectors of the same dimension are compared.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from gantryflow.llm.hnsw import build_graph, search_graph
from gantryflow.llm.workers import (
    LARGE_ROW_WRITE_OPTIONS,
    flat_map_rows,
    prepare_workers,
)

SHARD_ROWS = 16_384
BLOCK_ROWS = 4096
LINKS_PER_NODE = 24
BUILD_CANDIDATES = 96
BEAM_WIDTH = 128
# Approximate cap on vector components per shard or block, so high-dimensional ones get fewer rows.
SHARD_VALUES = 1 << 22

# Identical vectors share one node. The ids of node n are ids[id_starts[n]:id_starts[n + 1]].
# Vectors are stored in single precision when the conversion is lossless.
INDEX_SCHEMA = (
    "dimension int, shard long, links long, "
    "vectors binary, ids binary, id_starts binary, neighbours binary"
)

_VALUES_PER_BATCH = 1 << 21
_QUERY_BATCH_SIZE = 512


def write_index(
    embeddings: DataFrame,
    path: str,
    shard_rows: int = SHARD_ROWS,
    links: int = LINKS_PER_NODE,
    candidates: int = BUILD_CANDIDATES,
) -> DataFrame:
    """Write an index of all valid vectors to a new directory, one row per shard, and return it."""
    if links < 2:
        raise ValueError("a node needs at least two links")

    def build_shard_index(table: pa.Table) -> pa.Table:
        ids, vectors = _to_arrays(table)
        unique_vectors, inverse_indices = np.unique(
            vectors, axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        nodes = np.argsort(order)[inverse_indices]
        sort_indices = np.lexsort((ids, nodes))
        return _build_group_row(
            table,
            links=links,
            vectors=_serialize_vectors(unique_vectors[order]),
            ids=ids[sort_indices].tobytes(),
            id_starts=np.searchsorted(
                nodes[sort_indices], np.arange(len(order) + 1)
            ).tobytes(),
            neighbours=build_graph(
                _l2_normalize(unique_vectors[order]), links, candidates
            ).tobytes(),
        )

    sharded_df, _ = _assign_shards(embeddings, shard_rows)
    index = sharded_df.groupBy("dimension", "shard").applyInArrow(
        build_shard_index, INDEX_SCHEMA
    )
    index.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return read_index(embeddings.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by ``write_index``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = BEAM_WIDTH,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the cosine similarity of the original vectors in double precision, with ties
    broken by ascending id. A query's own id is excluded from its results. A wider ``beam``
    improves recall but takes longer.
    """

    def pack_block(table: pa.Table) -> pa.Table:
        ids, vectors = _to_arrays(table)
        return _build_group_row(
            table, query_ids=ids.tobytes(), queries=_serialize_vectors(vectors)
        )

    sharded_df, block_count = _assign_shards(queries, block_rows)
    blocks_df = (
        sharded_df.groupBy("dimension", "shard")
        .applyInArrow(
            pack_block, "dimension int, shard long, query_ids binary, queries binary"
        )
        .withColumnRenamed("shard", "block")
    )
    max_shard = index.select(F.max("shard")).first()[0] or 0
    tiles_df = (
        _explode_range(index, "block", block_count - 1)
        .join(
            _explode_range(blocks_df, "shard", max_shard).hint("merge"),
            ["dimension", "shard", "block"],
        )
        .drop("shard", "block")
    )
    candidates_df = flat_map_rows(
        tiles_df,
        partial(_search_tile, k=k, beam=max(beam, k + 1)),
        tiles_df.columns,
        "query_id long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return candidates_df.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_shards(embeddings: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Return valid, deduplicated rows in shards of about ``size`` rows, and the shard count."""
    prepare_workers(embeddings.sparkSession)
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    required_shards = greatest(
        lit(1), F.count("*") / size, F.sum(F.size(vector)) / SHARD_VALUES
    )
    (shard_count,) = embeddings.agg(ceil(required_shards)).first()
    deduplicated_df = (
        embeddings.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min(vector).alias("embedding"))
    )
    sharded_df = deduplicated_df.select(
        F.size(vector).alias("dimension"),
        pmod(xxhash64("vec_id"), shard_count).alias("shard"),
        col("vec_id").cast("long"),
        vector,
    )
    return sharded_df, shard_count


def _explode_range(df: DataFrame, column_name: str, max_value: int) -> DataFrame:
    return df.withColumn(
        column_name, explode(sequence(lit(0).cast("long"), lit(max_value)))
    )


def _search_tile(
    dimension: int, links: int, *arrays: bytes, k: int, beam: int
) -> tuple[np.ndarray, ...]:
    """Search one shard for the top ``k`` matches of each query in one block."""
    dtypes = ("u1", "<i8", "<i8", "<i4", "<i8", "u1")
    vectors, ids, id_starts, graph, query_ids, queries = map(
        np.frombuffer, arrays, dtypes
    )
    vectors = _deserialize_vectors(vectors, len(id_starts) - 1, dimension)
    queries = _deserialize_vectors(queries, len(query_ids), dimension)
    unit_vectors = _l2_normalize(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    batch_size = max(
        1, min(_QUERY_BATCH_SIZE, _VALUES_PER_BATCH // (beam * max(dimension, k)))
    )
    results = []
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        batch_ids = query_ids[start : start + batch_size, None]
        nodes = search_graph(unit_vectors, graph, links, _l2_normalize(batch), beam)
        dot_products = (vectors[nodes] * batch[:, None]).sum(axis=2)
        similarities = dot_products / (
            norms[nodes] * np.linalg.norm(batch, axis=1, keepdims=True)
        )

        # Only a node's k smallest ids, excluding the query's own id, can reach the top k.
        id_offsets = id_starts[nodes][:, :, None] + np.arange(k + 1)
        in_bounds = (nodes >= 0)[:, :, None] & (
            id_offsets < id_starts[nodes + 1][:, :, None]
        )
        match_ids = ids.take(id_offsets, mode="clip").reshape(len(batch), -1)
        scores = np.where(in_bounds, similarities[:, :, None], -np.inf).reshape(
            match_ids.shape
        )
        scores[match_ids == batch_ids] = -np.inf
        top_k = np.lexsort((match_ids, -scores))[:, :k]
        match_ids = np.take_along_axis(match_ids, top_k, 1)
        scores = np.take_along_axis(scores, top_k, 1)
        is_valid = np.isfinite(scores)
        results.append(
            (
                np.broadcast_to(batch_ids, is_valid.shape)[is_valid],
                match_ids[is_valid],
                scores[is_valid],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and rescaled vectors as NumPy arrays.

    Scaling by a power of two preserves cosine similarity and keeps squared norms from
    overflowing or underflowing.
    """
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype("<f8").reshape(len(table), -1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return table["vec_id"].to_numpy(), np.ldexp(vectors, -exponents)


def _serialize_vectors(vectors: np.ndarray) -> bytes:
    vectors_f32 = vectors.astype("<f4")
    return (vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors).tobytes()


def _deserialize_vectors(buffer: np.ndarray, count: int, dimension: int) -> np.ndarray:
    values = buffer.view(f"<f{len(buffer) // (count * dimension)}")
    return values.astype(np.float64).reshape(count, dimension)


def _build_group_row(table: pa.Table, **values) -> pa.Table:
    """Build a single-row table from the grouping key of ``table`` and the given values."""
    group_key = {name: table[name][:1] for name in ("dimension", "shard")}
    return pa.table(group_key | {name: [value] for name, value in values.items()})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
