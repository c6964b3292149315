"""Tests for cosine and inner-product search against brute force, using synthetic vectors."""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from loanloom.llm.columnar_search import ColumnarIndex, top_by_inner_product
from loanloom.llm.kd_tree import KdTree
from loanloom.llm.projected_search import (
    ProjectedIndex,
    chi_square_quantile,
    nearest_by_cosine,
)
from loanloom.llm.queries import cosine_neighbours, top_inner_products
from loanloom.sources.literal import create_local_dataframe
from tests.llm.support import (
    assert_agrees_with_sql,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import get_physical_plan

SCHEMA = "vec_id long, embedding array<double>"
EMPTY_SLICE = slice(0, 0)
SEARCH_FUNCTIONS = [nearest_by_cosine, partial(top_by_inner_product, scale=256)]


def cosine(a, b) -> float:
    return np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b))


def integer_product(a, b) -> int:
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))


def brute_force(vectors: dict, score_fn, query_stride: int) -> dict[int, list[int]]:
    def get_top_neighbors(query_id: int) -> list[int]:
        candidate_ids = set(vectors) - {query_id}
        return sorted(
            candidate_ids, key=lambda n: (-score_fn(vectors[query_id], vectors[n]), n)
        )[:5]

    return {
        query_id: get_top_neighbors(query_id)
        for query_id in vectors
        if query_id % query_stride == 0
    }


def get_neighbors_by_query(rows) -> dict[int, list[int]]:
    neighbors = defaultdict(list)
    for row in sorted(rows):
        neighbors[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbors[row.query_id])
    return neighbors


def recall(actual: dict, expected: dict) -> float:
    return np.mean(
        [
            n in actual[query_id]
            for query_id, neighbor_ids in expected.items()
            for n in neighbor_ids
        ]
    )


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(1).normal(size=(1000, 4)).round(1)
    rows, distances = map(
        np.concatenate, zip(*KdTree(points, 8).nearest_first(points[7] + 0.05))
    )
    assert sorted(rows) == list(range(1000))
    assert (np.diff(distances) > -1e-12).all()
    np.testing.assert_allclose(
        distances, ((points[rows] - points[7] - 0.05) ** 2).sum(axis=1)
    )


@pytest.mark.parametrize("share, degrees, value", [(0.95, 1, 3.841), (0.95, 8, 15.507)])
def test_chi_square_quantile_matches_tabulated_values(share, degrees, value):
    assert chi_square_quantile(share, degrees) == pytest.approx(value, abs=1e-3)


def test_projected_search_stops_early_on_clustered_data(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(400, 32)), 25, axis=0)
    matrix += 0.05 * rng.normal(size=matrix.shape)
    visited_rows = []
    original_nearest_first = KdTree.nearest_first

    def spy_nearest_first(tree, query):
        for rows, distances in original_nearest_first(tree, query):
            visited_rows.extend(rows)
            yield rows, distances

    monkeypatch.setattr(KdTree, "nearest_first", spy_nearest_first)
    rows, _ = ProjectedIndex(matrix, 8, 15.5, seed=0).search(
        matrix[30], 5, slice(30, 31)
    )
    assert set(rows) < set(range(25, 50)) - {30}
    assert len(visited_rows) < len(matrix) / 20


def test_bounds_prune_most_candidates_before_last_block():
    matrix = (
        np.random.default_rng(3).normal(size=(5000, 64)) * 0.9 ** np.arange(64)[::-1]
    )
    candidates_per_block = ColumnarIndex(matrix, 256, 16).candidates(
        matrix[0], 5, EMPTY_SLICE
    )
    assert len(candidates_per_block[0]) == 5000
    assert len(candidates_per_block[1]) < 100
    assert len(candidates_per_block[-1]) == 5


def test_sample_neighbors_have_exact_scores_and_high_recall(spark, small_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(small_dir, "embeddings")
    }
    rows = cosine_neighbours(spark, small_dir).collect()
    expected = brute_force(vectors, cosine, 50)
    assert len(rows) == 5 * len(expected)
    assert recall(get_neighbors_by_query(rows), expected) >= 0.9
    for row in rows:
        assert row.score == pytest.approx(
            cosine(vectors[row.query_id], vectors[row.vec_id]), 1e-13
        )


def test_sample_inner_products_match_sql(spark, small_dir):
    assert_agrees_with_sql(spark, top_inner_products, small_dir, "embeddings")


def test_search_handles_multiple_blocks_and_duplicate_vectors(spark):
    matrix = np.random.default_rng(4).normal(size=(300, 20))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_local_dataframe(spark, vectors.items(), SCHEMA)
    queries_df = vectors_df.where("vec_id % 5 = 0")

    exact_df = top_by_inner_product(
        queries_df, vectors_df, 5, 256, block_dimensions=6, block_components=900
    )
    assert get_neighbors_by_query(exact_df.collect()) == brute_force(
        vectors, integer_product, 5
    )
    assert "Cartesian" not in get_physical_plan(
        exact_df
    ) and "Broadcast" not in get_physical_plan(exact_df)

    approx_neighbors = get_neighbors_by_query(
        nearest_by_cosine(queries_df, vectors_df, 5, block_components=900).collect()
    )
    assert approx_neighbors[0] == [3, 6, 9, 12, 15] and approx_neighbors[15] == [
        0,
        3,
        6,
        9,
        12,
    ]
    assert recall(approx_neighbors, brute_force(vectors, cosine, 5)) >= 0.9


def test_search_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [1.0, 0.0]),
        (5, [0.0, 0.0]),
        (6, []),
        (7, [-2.0]),
        (8, [3.0, 4.0]),
        (8, [3.0, 4.0]),
        (9, [1e300, 0.0]),
    ]
    vectors_df = with_extra_columns(
        create_local_dataframe(spark, rows, SCHEMA), "rank", "score", "block", "asks"
    )
    cosine_rows, inner_product_rows = (
        [
            tuple(row)
            for row in sorted(
                search(vectors_df.where("vec_id < 5"), vectors_df, 9).collect()
            )
        ]
        for search in SEARCH_FUNCTIONS
    )
    assert cosine_rows == [
        (0, 1, 9, 1.0),
        (0, 2, 8, 0.6),
        (0, 3, 8, 0.6),
        (0, 4, 7, -1.0),
    ]
    expected_scores = [
        (9, 2**63 - 1),
        (8, 196608),
        (8, 196608),
        (5, 0),
        (6, 0),
        (7, -131072),
    ]
    assert [row[2:] for row in inner_product_rows] == expected_scores


def test_inner_products_are_exact_beyond_double_precision():
    matrix = np.array([[2.0**30, 0], [2.0**30, 1], [2.0**30, -1]])
    rows, scores = ColumnarIndex(matrix, 1, 1).search(matrix[1], 2, EMPTY_SLICE)
    assert (rows.tolist(), scores.tolist()) == ([1, 0], [2**60 + 1, 2**60])


@pytest.mark.parametrize("search", SEARCH_FUNCTIONS)
@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, search, rows):
    vectors_df = create_local_dataframe(spark, rows, SCHEMA)
    result_df = search(vectors_df, vectors_df, 5)
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert result_df.collect() == []
