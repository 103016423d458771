"""Test top-k inner product search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplymart.llm import neighbours, queries
from supplymart.llm.neighbours import quantize, top_inner_products
from tests.building import make_df
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import run_duckdb_query


def vectors(spark, rows):
    return make_df(spark, "vec_id bigint, vector array<bigint>", list(rows))


def brute_force_knn(query_rows, corpus_rows, k):
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(12, size=count)] + rng.normal(0, 2, (count, 8))
    ).astype(int)


def make_vectors_with_outliers(count):
    outliers = np.random.default_rng(5).normal(size=(count, 8))
    outliers *= 1000 / np.linalg.norm(outliers, axis=1, keepdims=True)
    return np.where(
        np.arange(count)[:, None] % 7 == 1,
        outliers.astype(int),
        make_clustered_vectors(count),
    )


VECTOR_DISTRIBUTIONS = {
    "clusters": make_clustered_vectors(600),
    "clusters and strays": make_vectors_with_outliers(600),
    "lengths far apart": np.random.default_rng(2).integers(-9, 10, (600, 3))
    * np.arange(600)[:, None],
    "ties and zeros": np.random.default_rng(3).integers(-1, 2, (600, 2)),
    "a third alike": np.where(
        np.arange(600)[:, None] % 3, make_clustered_vectors(600), 7
    ),
    "at the edge of floats": 1440 + np.random.default_rng(4).integers(0, 3, (600, 4)),
    "beyond floats": 2**12 + np.random.default_rng(4).integers(0, 3, (600, 4)),
    "beyond doubles": 2**29 + np.random.default_rng(4).integers(0, 3, (600, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_search_with_small_blocks_matches_brute_force(spark, shape):
    corpus_rows = list(enumerate(VECTOR_DISTRIBUTIONS[shape].tolist()))
    result_df = top_inner_products(
        vectors(spark, corpus_rows[::7]),
        vectors(spark, corpus_rows),
        5,
        block_queries=8,
        block_rows=100,
    )
    assert_rows(result_df, list(brute_force_knn(corpus_rows[::7], corpus_rows, 5)))


def test_routing_prunes_cells_far_from_query_group(spark, monkeypatch):
    routes = []
    original_routes_fn = neighbours._routes
    monkeypatch.setattr(
        neighbours,
        "_routes",
        lambda *args: routes.extend(original_routes_fn(*args)) or routes,
    )
    corpus_df = vectors(spark, enumerate(make_clustered_vectors(3000).tolist()))
    top_inner_products(corpus_df, corpus_df, 3, block_queries=60)
    pairs = collect_sorted_rows(routes[1], "cell", "group")
    cells, groups = map(set, zip(*pairs))
    assert len(pairs) < 0.3 * len(cells) * len(groups)


def test_routing_prunes_outliers_far_from_their_pivot_for_clustered_queries(
    spark, monkeypatch
):
    routed_ids = []
    original_routes_fn = neighbours._routes

    def spy_on_routes(queries_df, assigned_df, *args):
        routes = original_routes_fn(queries_df, assigned_df, *args)
        replicated_df = assigned_df.join(routes[1], "cell").filter(
            "distance BETWEEN least_distance AND greatest_distance"
        )
        routed_ids.extend(row.vec_id for row in replicated_df.collect())
        return routes

    monkeypatch.setattr(neighbours, "_routes", spy_on_routes)
    corpus_df = vectors(spark, enumerate(make_vectors_with_outliers(2800).tolist()))
    top_inner_products(
        corpus_df.filter("vec_id % 7 = 0"), corpus_df, 3, block_queries=40
    )
    assert routed_ids and sum(vec_id % 7 == 1 for vec_id in routed_ids) < 40


def test_nearest_embeddings_query_matches_reference_sql(spark, sample_dir):
    assert_rows(
        queries.nearest_embeddings(spark, sample_dir),
        run_duckdb_query(queries.NEAREST_EMBEDDINGS_SQL, sample_dir),
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized_df = make_df(
        spark, "embedding array<float>", [(embedding,) for embedding in embeddings]
    ).select(quantize(F.col("embedding"), 1024))
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_handles_edge_case_rows(spark):
    edge_case_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [9, 9]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [5, 5]),
    ]
    vectors_df = vectors(spark, edge_case_rows).withColumns(
        dict.fromkeys(("cell", "distance", "group", "score"), F.lit("own"))
    )
    assert_rows(
        top_inner_products(vectors_df.filter("vec_id IN (1, 4)"), vectors_df),
        [(1, 1, 2, 3), (1, 2, 3, 0)],
    )


def test_returns_no_neighbours_for_self_match_or_empty_input(spark):
    single_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert [
        top_inner_products(*inputs).count()
        for inputs in (
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        )
    ] == [0, 0, 0]


def test_rejects_vectors_whose_scores_could_overflow(spark):
    large_values_df = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(large_values_df, large_values_df)
