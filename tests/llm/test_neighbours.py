"""Test nearest neighbour search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from termloom.llm.kd_tree import KdTree, assign_leaves
from termloom.llm.neighbours import (
    CellIndex,
    chi_square_quantile,
    find_nearest_neighbours,
)
from termloom.llm.queries import nearest_embeddings
from tests.llm.corpus import read_rows, make_arrow_table
from tests.support import assert_same_rows, rows


def recall(result: list[tuple], embeddings: list[tuple], query_ids: list[int]) -> float:
    """Return recall@5, and assert that the scores and their order are correct."""
    ids = np.array([vec_id for vec_id, _ in embeddings])
    vectors = np.array([vector for _, vector in embeddings])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = dict(zip(ids, (vectors * vectors[ids == query_id]).sum(axis=1)))
        del cosines[query_id]
        _, ranks, neighbours, scores = zip(
            *sorted(row for row in result if row[0] == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and scores == pytest.approx(
            [cosines[vec_id] for vec_id in neighbours], abs=1e-12
        )
        assert list(zip(scores, neighbours)) == sorted(
            zip(scores, neighbours), key=lambda pair: (-pair[0], pair[1])
        )
        hits += len(
            set(neighbours)
            & set(sorted(cosines, key=lambda vec_id: (-cosines[vec_id], vec_id))[:5])
        )
    assert len(result) == 5 * len(query_ids)
    return hits / len(result)


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.5, 2), (0.99, 7), (0.95, 12)]
    ]
    assert quantiles == pytest.approx(
        [3.841, 2 * math.log(2), 18.475, 21.026], abs=1e-3
    )


@pytest.mark.parametrize("size", [1, 3, 1_000])
def test_kd_tree_yields_all_points_in_distance_order(size):
    points = np.random.default_rng(size).standard_normal((size, 3))
    tree = KdTree(points, leaf_size=8)
    indices, distances = map(np.concatenate, zip(*tree.neighbours(np.ones(3))))
    assert indices.tolist() == np.argsort(np.square(points - 1).sum(axis=1)).tolist()
    assert distances == pytest.approx(np.square(points[indices] - 1).sum(axis=1))
    assert np.bincount(assign_leaves(tree.splits, points)).max() <= 8


def test_early_termination_skips_most_vectors_for_well_separated_clusters():
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.standard_normal((200, 64)), 10, axis=0
    ) + 0.2 * rng.standard_normal((2_000, 64))
    points = (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True)
        @ rng.standard_normal((64, 12))
    )
    index = CellIndex(np.arange(2_000), vectors, points)
    for query_id in range(0, 2_000, 100):
        neighbours, _ = index.search(
            query_id,
            vectors[query_id],
            points[query_id],
            5,
            4.0,
            chi_square_quantile(0.97, 12),
        )
        assert (neighbours // 10).tolist() == [query_id // 10] * 5
    assert index.verified < 0.05 * 20 * 2_000


def test_recall_across_many_cells_with_duplicate_vectors(large_data_plans, spark):
    vectors = np.random.default_rng(2).standard_normal((1_500, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame(make_arrow_table("embeddings", embeddings))
    queries = df.filter("vec_id % 20 = 0")
    result = rows(
        find_nearest_neighbours(
            df, queries, 5, cell_rows=200, block_queries=30, sample_rows=400
        )
    )
    assert recall(result, embeddings, list(range(0, 1_500, 20))) >= 0.95
    assert [row[2] for row in sorted(result) if row[0] == 60] == [0, 3, 6, 9, 12]


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    embeddings = [
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    embeddings += [
        (1, [1e-300, 0.0]),
        (2, [3e300, 4e300]),
        (2, [3e300, 4e300]),
        (3, [-1.0, 0.0]),
        (3, [5.0, 5.0]),
    ]
    df = spark.createDataFrame(embeddings, "vec_id long, embedding array<double>")
    df = df.withColumns(
        {name: F.lit(name) for name in ("cell", "point", "score", "rank", "query_id")}
    )
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.6),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1.0),
    ]
    assert_same_rows(rows(find_nearest_neighbours(df, df, 5)), expected)


def test_query_recall_is_at_least_90_percent(spark, medium_tables):
    embeddings = read_rows(medium_tables, "embeddings", "vec_id", "embedding")
    query_ids = [vec_id for vec_id, _ in embeddings if vec_id % 50 == 0]
    assert (
        recall(rows(nearest_embeddings(spark, medium_tables)), embeddings, query_ids)
        >= 0.9
    )
