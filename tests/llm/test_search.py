"""Test exact and approximate vector search against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from garimpo.llm import queries
from garimpo.llm.curve_search import (
    Curves,
    compute_curve_positions,
    fit_search_radius,
    hilbert_keys,
    nearest_neighbours,
    plan_search,
)
from garimpo.llm.pivot_search import (
    PivotIndex,
    Pivots,
    search_top_k,
    exact_top_k,
    quantise_vector,
)
from garimpo.llm.vectors import SearchSpace, select_finite_vectors
from garimpo.plans.scratch import materialize
from tests.llm.brute_force import top_k
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, connect_duckdb, collect_rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [
    (900, None),
    (903, [1.0, None]),
    (906, [math.nan, 1.0]),
    (909, [-math.inf]),
    (None, [9.0, 9.0, 9.0]),
]


def odd_vectors() -> dict[int, list[float]]:
    """Return unnormalised vectors by ID, including many duplicates and short, empty, zero and large-norm edge cases."""
    random_vectors = (
        np.random.default_rng(0).standard_normal((60, 3)).astype(np.float32).tolist()
    )
    return dict(
        enumerate(
            [
                [0.0] * 3,
                [4096.0, 0.5, -1.0],
                [2.0],
                [],
                *[[1.5, 1.0, 1.0]] * 30,
                *random_vectors,
            ]
        )
    )


def odd_table(spark):
    rows = list(odd_vectors().items())
    return with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, [*rows, *rows[1::3], *INVALID_VECTORS])
    )


def make_clustered_vectors(num_rows: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.standard_normal((40, dim))[
        rng.integers(40, size=num_rows)
    ] + rng.normal(0, 0.02, (num_rows, dim))
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def test_pivot_pruning_scores_few_candidates_and_stays_exact():
    vectors = np.floor(256 * make_clustered_vectors(4000, 16)).astype(np.int64)
    ids = np.arange(4000)
    pivots = Pivots.farthest_first(
        vectors[:500], np.linalg.norm(vectors, axis=1).max(), 32
    )
    for query in vectors[:40]:
        top_ids, _, num_scored = search_top_k(
            query, vectors, ids, pivots.table(vectors).T, pivots, 5
        )
        assert (
            top_ids.tolist() == np.lexsort((ids, -vectors @ query))[:5].tolist()
            and num_scored < 400
        )


def test_overflowing_scores_are_clamped_to_int64_range():
    vectors = np.array([[2**40], [1], [-(2**40)]])
    pivots = Pivots.farthest_first(vectors, 2.0**40, 2)
    _, scores, _ = search_top_k(
        vectors[0], vectors, np.arange(3), pivots.table(vectors).T, pivots, 3
    )
    assert scores.tolist() == [2**63 - 1, 2**40, -(2**63)]


def test_exact_search_handles_edge_case_vectors_across_many_blocks(spark):
    quantised = {
        vec_id: [math.floor(256 * value) for value in vector]
        for vec_id, vector in odd_vectors().items()
    }
    vectors_df = odd_table(spark).withColumn(
        "embedding", quantise_vector("embedding", 256)
    )
    result_df = exact_top_k(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k=5, block_rows=20
    )
    assert_same_rows(
        result_df,
        top_k(
            {vec_id: quantised[vec_id] for vec_id in quantised if vec_id % 3 == 0},
            quantised,
            5,
        ),
    )


@pytest.mark.parametrize("most_regions", [1000, 5])
def test_queries_skip_most_blocks_for_clustered_vectors(spark, most_regions):
    points = np.floor(64 * make_clustered_vectors(4000, 16)).astype(np.int64)
    vectors_df = select_finite_vectors(
        table(spark, "vec_id long, embedding array<long>", enumerate(points.tolist()))
    )
    space = SearchSpace.of(vectors_df.filter("vec_id % 50 = 0"), vectors_df, 5)
    index = PivotIndex.of(space, 32, 50, most_regions)
    initial_matches_df = materialize(index.search(index.visits()))
    visits_df = index.visits(initial_matches_df)
    assert visits_df.count() < 0.1 * 80 * index.rows.select("block").distinct().count()

    quantised = dict(enumerate(points.tolist()))
    expected = top_k(
        {vec_id: quantised[vec_id] for vec_id in range(0, 4000, 50)}, quantised, 5
    )
    assert_same_rows(
        space.answers(initial_matches_df.union(index.search(visits_df))), expected
    )


def test_exact_search_matches_reference_sql_on_sample_data(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        expected = connection.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    assert_same_rows(queries.top_inner_products(spark, sample_dir), expected)


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_search_radius_is_small_for_clustered_vectors(spark):
    vectors_df = select_finite_vectors(
        table(
            spark, VECTORS_SCHEMA, enumerate(make_clustered_vectors(4000, 32).tolist())
        )
    )
    space = SearchSpace.of(vectors_df.filter("vec_id % 20 = 0"), vectors_df, 10)
    positions = compute_curve_positions(
        space, Curves.around(space.sample(space.candidates, 500)[1], 8, seed=0)
    )
    assert sorted(collect_rows(positions[1], "curve", "position")) == list(
        product(range(8), range(4000))
    )
    assert fit_search_radius(space, *positions, target_recall=0.96).positions < 100


def recall_at_k(result_df, vectors: dict[int, np.ndarray], k: int) -> float:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    retrieved = set(collect_rows(result_df, "query_id", "vec_id"))
    ground_truth = set()
    for query_id in ids[ids % 20 == 0]:
        ranked_ids = ids[np.lexsort((ids, -matrix @ vectors[query_id]))]
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:k]
        }
    return len(retrieved & ground_truth) / len(ground_truth)


def test_search_windows_stay_small_for_clustered_vectors_with_varying_norms(spark):
    points = make_clustered_vectors(8000, 32) * np.random.default_rng(3).lognormal(
        size=(8000, 1)
    ).astype(np.float32)
    vectors_df = select_finite_vectors(
        table(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    )
    space = SearchSpace.of(vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20)
    windows_df, matches_df = plan_search(
        space, Curves.around(space.sample(space.candidates, 500)[1], 8, seed=0), 0.96
    )
    assert windows_df.selectExpr("sum(last - first + 1)").first()[0] < 0.25 * 400 * 8000
    assert recall_at_k(space.answers(matches_df), dict(enumerate(points)), 20) > 0.93


def test_approximate_search_recall_on_sample_data(spark, sample_dir):
    vectors = dict(
        collect_rows(
            select_finite_vectors(queries.read_table(spark, sample_dir, "embeddings"))
        )
    )
    assert (
        recall_at_k(queries.approximate_neighbours(spark, sample_dir), vectors, 20)
        >= 0.9
    )


def test_recall_on_unclustered_vectors_generalises_beyond_calibration_queries(
    spark, as_if_large
):
    vectors = np.random.default_rng(2).standard_normal((3000, 32)).astype(np.float32)
    inner_products = vectors.astype(float) @ vectors.astype(float).T - 1e9 * np.eye(
        3000
    )
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    actual = sorted(
        collect_rows(
            nearest_neighbours(
                vectors_df.filter("vec_id < 1000"), vectors_df, k=10, segment_rows=700
            )
        )
    )

    assert [row[:2] for row in actual] == list(product(range(1000), range(1, 11)))
    assert all(
        math.isclose(score, inner_products[query_id, vec_id])
        for query_id, _, vec_id, score in actual
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(1000)
        for vec_id in np.argsort(-inner_products[query_id])[:10]
    }
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) > 0.93 * len(ground_truth)


@pytest.mark.parametrize("k", [4, 200])
def test_full_recall_matches_brute_force_on_edge_case_vectors(spark, k):
    nonzero = {
        vec_id: vector for vec_id, vector in odd_vectors().items() if any(vector)
    }
    vectors_df = odd_table(spark)
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k, target_recall=1
    )
    assert sorted(collect_rows(result_df)) == top_k(
        {vec_id: nonzero[vec_id] for vec_id in nonzero if vec_id % 3 == 0}, nonzero, k
    )


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_handles_duplicate_queries_and_empty_inputs(spark, search):
    df = table(spark, "vec_id long, embedding array<long>", [(1, [1, 2]), (2, [3, 4])])
    assert (
        sorted(collect_rows(search(df.union(df), df, 3)))
        == [(1, 1, 2, 11)] * 2 + [(2, 1, 1, 11)] * 2
    )
    assert (
        search(df.limit(0), df, 3).collect()
        == search(df, df.limit(0), 3).collect()
        == []
    )
