"""Exact top-k maximum inner product search.

Queries are hash-partitioned into blocks and vectors into shards, both of bounded size, so neither
side has to be small enough to broadcast. Each task multiplies one block by one shard, tile by tile,
and keeps each query's top k by partial selection. Per-shard results are merged by tree aggregation.

Vectors have integer components, so scores and ties do not depend on summation order. Use
``quantise`` to convert floating-point vectors.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bitwise_not,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from armlog.llm.corpus import deduplicate_by_key
from armlog.llm.ragged import Ragged
from armlog.llm.tasks import prepare_session

_TILE_QUERIES, _TILE_VECTORS = 256, 2048
_INT64_INFO = np.iinfo(np.int64)


def quantise(vector: Column | str, scale: int = 1024) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null, infinite or NaN."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    skip_same_id: bool = False,
    block_components: int = 2**21,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Rows with a
    null in either are dropped, and duplicate ids keep the greatest vector. Ties are broken by the
    smaller id. Missing components are treated as 0, and scores are clamped to the int64 range.
    With ``skip_same_id``, a query never matches the vector with the same id.

    Each block or shard holds about ``block_components`` vector components, and each merge step
    combines ``fan_in`` result lists per query.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    spark = vectors.sparkSession
    prepare_session(spark)
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    n_blocks = _count_partitions(queries, block_components)
    min_shards = math.ceil(spark.sparkContext.defaultParallelism / n_blocks)
    n_shards = max(_count_partitions(vectors, block_components), min_shards)

    blocks = queries.withColumns(
        {
            "block": _hash_partition_id(n_blocks),
            "shard": _explode_partition_ids(n_shards),
        }
    )
    shards = vectors.withColumns(
        {
            "block": _explode_partition_ids(n_blocks),
            "shard": _hash_partition_id(n_shards),
        }
    )
    shard_results = (
        blocks.groupBy("block", "shard")
        .cogroup(shards.groupBy("block", "shard"))
        .applyInArrow(
            partial(_search_shard, k, skip_same_id),
            "query_id long, shard long, score array<long>, inverted_id array<long>",
        )
    )
    hit_lists = shard_results.select(
        "query_id", "shard", arrays_zip("score", "inverted_id").alias("best")
    )
    hits = _merge(hit_lists, n_shards, k, fan_in).select("query_id", posexplode("best"))
    return hits.select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        bitwise_not("col.inverted_id").alias("vec_id"),
        "col.score",
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<long>").alias("vector")
    df = df.select(col("vec_id").cast("long").alias("vec_id"), vector).dropna()
    return deduplicate_by_key(df, "vec_id", "vector")


def _count_partitions(df: DataFrame, components_per_partition: int) -> int:
    total = df.agg(F.sum(size("vector") + 1)).first()[0]
    return math.ceil((total or 1) / components_per_partition)


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1).cast("long")))


def _merge(hit_lists: DataFrame, n_lists: int, k: int, fan_in: int) -> DataFrame:
    """Tree-merge the per-shard lists into one top-``k`` list per query.

    Ids are bitwise inverted, so a single descending sort puts high scores and low ids first.
    """
    top_hits = F.slice(sort_array(flatten(collect_list("best")), asc=False), 1, k)
    parent_shard = floor(col("shard") / fan_in).alias("shard")
    merged = hit_lists.groupBy("query_id", parent_shard).agg(top_hits.alias("best"))
    return (
        merged
        if n_lists <= fan_in
        else _merge(merged, math.ceil(n_lists / fan_in), k, fan_in)
    )


def _search_shard(
    k: int, skip_same_id: bool, block: pa.Table, shard: pa.Table
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    n_dims = min(_vector_lengths(table).max(initial=0) for table in (block, shard))
    queries = _to_matrix(block, n_dims)
    vectors = _to_matrix(shard, n_dims)

    # Keep one extra candidate when a self-match may have to be filtered out of the top k.
    n_candidates = min(k + skip_same_id, len(vec_ids))
    scores, indices = np.empty((2, len(queries), n_candidates), np.int64)
    for start in range(0, len(queries), _TILE_QUERIES):
        rows = slice(start, start + _TILE_QUERIES)
        scores[rows], indices[rows] = _top_k_matches(
            queries[rows], vectors, n_candidates
        )
    keep_mask = ((vec_ids[indices] != query_ids[:, None]) | (not skip_same_id)).ravel()
    offsets = np.arange(len(queries) + 1) * n_candidates
    return pa.table(
        {
            "query_id": block["vec_id"],
            "shard": block["shard"],
            "score": Ragged(scores.ravel(), offsets).where(keep_mask).to_lists(),
            "inverted_id": Ragged(~vec_ids[indices].ravel(), offsets)
            .where(keep_mask)
            .to_lists(),
        }
    )


def _vector_lengths(table: pa.Table) -> np.ndarray:
    return pc.list_value_length(table["vector"]).to_numpy()


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(table), n_dims), np.int64)
    if n_dims:
        components = pc.list_flatten(
            pc.list_slice(table["vector"], 0, n_dims)
        ).fill_null(0)
        matrix[np.arange(n_dims) < _vector_lengths(table)[:, None]] = (
            components.to_numpy()
        )
    return matrix


def _top_k_matches(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's top ``k`` scores and the corresponding row indices in ``vectors``."""
    scores = indices = np.empty((len(queries), 0), np.int64)
    for start in range(0, len(vectors), _TILE_VECTORS):
        tile_scores = _dot_products(queries, vectors[start : start + _TILE_VECTORS])
        tile_indices = np.broadcast_to(
            np.arange(start, start + tile_scores.shape[1]), tile_scores.shape
        )
        scores = np.hstack([scores, tile_scores])
        indices = np.hstack([indices, tile_indices])
        if scores.shape[1] > k:
            mask = _top_k_mask(scores, k)
            scores = scores[mask].reshape(-1, k)
            indices = indices[mask].reshape(-1, k)
    return scores, indices


def _dot_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute all pairwise dot products, clamped to the int64 range.

    The float64 fast path is exact as long as no sum can exceed 2**53.
    """
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return exact.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top ``k`` scores in each row, breaking ties by lowest column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    n_remaining = k - above.sum(axis=1, keepdims=True)
    return above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining))
