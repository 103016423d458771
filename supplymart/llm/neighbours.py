"""Exact top-k search by inner product, as a Voronoi kNN join (Lu et al., VLDB 2012).

An extra coordinate projects all data vectors onto a sphere, and queries are scaled onto the same sphere; the highest
inner product is then the shortest distance. Both sides are partitioned by nearest pivot. Per-cell statistics bound the
distance from a cell's queries to their k-th neighbour, and a data row is replicated only to the query groups for which
it is a candidate. Distances are used only for pruning: scores are exact integers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplymart.llm.frames import sample_stratified
from supplymart.sources.literals import create_literal_df
from supplymart.sources.scratch import materialize

MAX_PIVOTS = 512
BLOCK_QUERIES = 8192
BLOCK_ROWS = 16_384

_MAX_SCORES_PER_CHUNK = 2**21
# Fastest dtype first, each with a bound on the product of two norms below which every partial sum of a score is exact.
_EXACT_LIMIT_BY_DTYPE = {np.float32: 2**23, np.float64: 2**52, np.int64: 2**62}
# Rounding error in unit-sphere distances is far below this, so widening a bound by it preserves all ties.
_ROUNDING_TOLERANCE = 1e-5
_QUERY_ROUTE_SCHEMA = "cell bigint, group bigint, parts bigint, slices bigint"
_DATA_ROUTE_SCHEMA = (
    f"{_QUERY_ROUTE_SCHEMA}, least_distance double, greatest_distance double"
)
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(embedding: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null for a vector with a null or non-finite component."""
    doubles = embedding.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    block_queries: int = BLOCK_QUERIES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` highest-scoring data rows per query: `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. The row with a query's own id is
    excluded, and ties go to the smaller id. Rows with a null id, vector or component are dropped. Rows are deduplicated
    by id, keeping the smallest vector. Shorter vectors are zero-padded. The result is empty if either input is empty.
    Raises ValueError if the norms are so large that a score could overflow 64 bits.

    A task compares about `block_queries` queries with about `block_rows` rows at a time, regardless of cell skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = data.sparkSession
    queries = _filter_valid_vectors(queries)
    data = _filter_valid_vectors(data)
    (num_queries, query_width, query_norm), (num_rows, data_width, data_norm) = (
        _compute_vector_stats(queries),
        _compute_vector_stats(data),
    )
    if not num_queries or not num_rows:
        return create_literal_df(spark, [], _RESULT_SCHEMA)
    if query_norm * data_norm >= _EXACT_LIMIT_BY_DTYPE[np.int64]:
        raise ValueError(
            "the vectors are too long for their inner products to fit 64 bits"
        )

    sphere = _SphereProjection(max(query_width, data_width), data_norm or 1.0)
    sample = sample_stratified(
        data, "vec_id", F.lit(num_rows), min(math.isqrt(num_rows), MAX_PIVOTS)
    ).toArrow()
    pivots = np.unique(sphere.lift(sample["vector"], are_queries=False), axis=0)
    queries = _assign_cells(queries, sphere, pivots, True)
    data = _assign_cells(data, sphere, pivots, False)
    query_routes, data_routes = _routes(
        queries, data, pivots, k, block_queries, block_rows
    )

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    # Both route tables are safe to broadcast: at most MAX_PIVOTS query routes and MAX_PIVOTS**2 data routes.
    query_blocks = queries.join(F.broadcast(query_routes), "cell")
    query_blocks = query_blocks.select(
        "group",
        hash_bucket("parts").alias("part"),
        explode_buckets("slices").alias("slice"),
        "vec_id",
        "vector",
    )
    in_range = F.col("distance").between(
        F.col("least_distance"), F.col("greatest_distance")
    )
    data_blocks = data.join(F.broadcast(data_routes), "cell").filter(in_range)
    data_blocks = data_blocks.select(
        "group",
        explode_buckets("parts").alias("part"),
        hash_bucket("slices").alias("slice"),
        "vec_id",
        "vector",
    )
    score_dtype = next(
        dtype
        for dtype, limit in _EXACT_LIMIT_BY_DTYPE.items()
        if query_norm * data_norm < limit
    )

    def search_block(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        return _top_k_in_block(query_block, data_block, k, sphere.width, score_dtype)

    block_keys = ["group", "part", "slice"]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    query_blocks, data_blocks = (
        df.repartition(num_partitions, *block_keys).groupBy(*block_keys)
        for df in (query_blocks, data_blocks)
    )
    candidates = query_blocks.cogroup(data_blocks).applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _SphereProjection:
    """Projection onto the unit sphere in `width` + 1 dimensions; `longest` is the maximum data vector norm."""

    width: int
    longest: float

    def lift(
        self, vectors: pa.Array | pa.ChunkedArray, are_queries: bool
    ) -> np.ndarray:
        points = _to_matrix(vectors, self.width, np.float64)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        if are_queries:
            return np.hstack([points / np.maximum(norms, 1), np.zeros_like(norms)])
        return np.hstack(
            [
                points / self.longest,
                np.sqrt(np.maximum(1 - (norms / self.longest) ** 2, 0)),
            ]
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the approximate distinct id count, the maximum dimension and the maximum norm."""
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    return tuple(
        df.agg(
            F.approx_count_distinct("vec_id"),
            F.max(F.size("vector")),
            F.sqrt(F.max(squared_norm)),
        ).first()
    )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _assign_cells(
    df: DataFrame, sphere: _SphereProjection, pivots: np.ndarray, are_queries: bool
) -> DataFrame:
    """Deduplicate by id, then add the `cell` of each row's nearest pivot and the `distance` to that pivot."""

    def assign_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_size = _MAX_SCORES_PER_CHUNK // len(pivots)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, batch.num_rows, chunk_size)
        ):
            distances = _pairwise_distances(
                sphere.lift(chunk["vector"], are_queries), pivots
            )
            with_cell = chunk.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield with_cell.append_column("distance", pa.array(distances.min(axis=1)))

    deduplicated = df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    assigned = deduplicated.mapInArrow(
        assign_nearest_pivot,
        "vec_id bigint, vector array<bigint>, cell bigint, distance double",
    )
    return materialize(assigned, "cells")


def _compute_cell_stats(df: DataFrame, num_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's row count and radius (the maximum distance from its pivot)."""
    counts = np.zeros(num_cells, np.int64)
    radii = np.zeros(num_cells)
    for cell, count, radius in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _compute_search_radii(
    data: DataFrame, pivot_distances: np.ndarray, k: int
) -> np.ndarray:
    """Return a radius per pivot that contains k + 1 data rows, so that k remain after excluding a self-match."""
    distance_rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        data.select("cell", "distance", distance_rank.alias("nearness"))
        .filter(F.col("nearness") <= k + 1)
        .toArrow()
    )
    if nearest.num_rows <= k:
        return np.full(len(pivot_distances), np.inf)
    cell = nearest["cell"].to_numpy()
    distance = nearest["distance"].to_numpy()
    return np.array(
        [
            np.partition(pivot_row[cell] + distance, k)[k]
            for pivot_row in pivot_distances
        ]
    )


def _group_query_cells(
    counts: np.ndarray, pivot_distances: np.ndarray, block_queries: int
) -> Iterator[np.ndarray]:
    """Greedily group non-empty query cells: take a seed cell, then add its nearest cells while they fit one block."""
    remaining = np.flatnonzero(counts)
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
        ]
        group_size = max(
            np.searchsorted(np.cumsum(counts[remaining]), block_queries, side="right"),
            1,
        )
        yield remaining[:group_size]
        remaining = remaining[group_size:]


def _routes(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    k: int,
    block_queries: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Map each query cell to its group, and each data cell to the groups that need its rows in a pivot distance range.

    A group's queries are hashed into `parts` and its data rows into `slices`; every part is compared with every slice.
    """
    spark = data.sparkSession
    pivot_distances = _pairwise_distances(pivots, pivots)
    (query_counts, query_radii), (data_counts, data_radii) = _compute_cell_stats(
        queries, len(pivots)
    ), _compute_cell_stats(data, len(pivots))
    kth_distance = query_radii + _compute_search_radii(data, pivot_distances, k)
    # A candidate for a query in cell i lies within limit[i] of pivot i. If it is at distance d from its own pivot j,
    # its distance from pivot i is at least pivot_distances[i, j] - d, and at least d, since j is its nearest pivot.
    limit = (query_radii + kth_distance + _ROUNDING_TOLERANCE)[:, None]
    may_overlap = pivot_distances <= 2 * limit
    lower_bounds = np.where(may_overlap, pivot_distances - limit, np.inf)
    upper_bounds = np.where(may_overlap, limit, 0)

    groups = list(_group_query_cells(query_counts, pivot_distances, block_queries))
    query_routes, data_routes = [], []
    for group, cells in enumerate(groups):
        min_distances, max_distances = (
            lower_bounds[cells].min(axis=0).tolist(),
            upper_bounds[cells].max(axis=0).tolist(),
        )
        candidate_cells = np.flatnonzero(
            (data_counts > 0) & (data_radii >= min_distances)
        )
        num_parts = math.ceil(query_counts[cells].sum() / block_queries)
        min_slices = math.ceil(
            spark.sparkContext.defaultParallelism / (len(groups) * num_parts)
        )
        num_slices = max(
            math.ceil(data_counts[candidate_cells].sum() / block_rows), min_slices
        )
        query_routes += [
            (cell, group, num_parts, num_slices) for cell in cells.tolist()
        ]
        data_routes += [
            (
                cell,
                group,
                num_parts,
                num_slices,
                min_distances[cell],
                max_distances[cell],
            )
            for cell in candidate_cells.tolist()
        ]
    return create_literal_df(
        spark, query_routes, _QUERY_ROUTE_SCHEMA
    ), create_literal_df(spark, data_routes, _DATA_ROUTE_SCHEMA)


def _top_k_in_block(
    queries: pa.Table, data: pa.Table, k: int, width: int, dtype: type
) -> pa.Table:
    """Find each query's top k + 1 rows in the block, then drop self-matches."""
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["vector"], width, dtype)
    data_matrix = _to_matrix(data["vector"], width, dtype)
    num_candidates = min(k + 1, len(data_matrix))
    chunk_size = _MAX_SCORES_PER_CHUNK // max(len(data_matrix), 1) + 1
    chunk_results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_matrix) if num_candidates else 0, chunk_size):
        scores = query_matrix[start : start + chunk_size] @ data_matrix.T
        row, column = _top_k_indices(scores, num_candidates)
        chunk_results.append(
            np.stack(
                [
                    query_ids[start + row],
                    data_ids[column],
                    scores[row, column].astype(np.int64),
                ]
            )
        )
    candidates = np.hstack(chunk_results)
    return pa.table(
        list(candidates[:, candidates[0] != candidates[1]]),
        ["query_id", "vec_id", "score"],
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the `k` highest scores in each row. Ties go to the lowest column index."""
    kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
    mask = scores >= kth_scores
    for row in np.flatnonzero([np.count_nonzero(row_mask) > k for row_mask in mask]):
        tied_columns = np.flatnonzero(scores[row] == kth_scores[row])
        mask[row, tied_columns[k - np.count_nonzero(mask[row]) :]] = False
    return np.divmod(np.flatnonzero(mask), scores.shape[1])
