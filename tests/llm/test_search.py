"""Test top-k search against a brute-force sort of all scores."""

import math
import random

import pytest

from tallywire.llm.search import top_k_search
from tests.llm.corpus import frame
from tests.support import assert_same_rows, collect_tuples


def _expected(rows, k, skip_own=True):
    valid_rows = (
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    )
    vectors = dict(sorted(valid_rows))
    for query_id in (vec_id for vec_id in vectors if vec_id % 4 == 0):
        candidate_ids = (
            vec_id for vec_id in vectors if vec_id != query_id or not skip_own
        )
        dot_products = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in candidate_ids
        }
        scores = {
            vec_id: max(min(score, 2**63 - 1), 1 - 2**63)
            for vec_id, score in dot_products.items()
        }
        for rank, neighbor_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, neighbor_id, scores[neighbor_id]


def _search(spark, rows, number, k, **options):
    vectors = frame(spark, rows, f"vec_id long, embedding array<{number}>")
    return collect_tuples(
        top_k_search(vectors.where("vec_id % 4 = 0"), vectors, k, **options)
    )


@pytest.mark.parametrize("sizes", [{}, {"side_components": 100, "fan_in": 2}])
def test_handles_ties_duplicates_and_malformed_vectors_across_tile_size_and_fan_in(
    spark, sizes
):
    rng = random.Random(2)
    rows = [
        (i, [1, 1, 1] if i % 3 == 0 else [rng.randint(-2, 2) for _ in range(3)])
        for i in range(-20, 140)
    ]
    rows += [
        (200, None),
        (204, [1, None, 2]),
        (None, [9, 9, 9]),
        (208, []),
        (212, [3]),
        rows[0],
        (1, [5, 0, 0]),
    ]
    assert_same_rows(_search(spark, rows, "long", 7, **sizes), _expected(rows, 7))


@pytest.mark.parametrize("size", [2**13, 2**30, 2**62])
def test_large_integers_do_not_lose_precision(spark, size):
    rows = [(i, [size - i, (-1) ** i * size, i]) for i in range(12)]
    assert_same_rows(_search(spark, rows, "long", 20), _expected(rows, 20))


def test_float_vectors_with_self_matches_included(spark):
    rows = [
        (0, [0.5, 1.5]),
        (1, [math.nan, 1.0]),
        (2, [-0.25, 4.0]),
        (4, [math.inf, 0.0]),
        (8, [0.0, -0.0]),
    ]
    assert_same_rows(
        _search(spark, rows, "float", 2, skip_own=False),
        _expected(rows, 2, skip_own=False),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(1, [1]), (2, [1])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert _search(spark, rows, "long", 3) == []
