"""Exact top-k search against brute force."""

from __future__ import annotations

import random

import pytest

from tillroll.llm import top_k


def brute_force(queries, candidates, k):
    rows = []
    for q, v in queries:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), c) for c, w in candidates if c != q)[:k]
        rows += [(q, n + 1, c, -s) for n, (s, c) in enumerate(scores)]
    return sorted(rows)


@pytest.mark.parametrize("top, count, k", [(3, 90, 7), (2_000_000_000, 40, 5), (0, 12, 3), (5, 4, 20)])
def test_matches_brute_force(spark, monkeypatch, top, count, k):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 10)
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 16)
    rng = random.Random(count)
    rows = [(n, [rng.randint(-top, top) for _ in range(3)]) for n in range(count)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    result = top_k.exact_top_k(table.where("id % 3 = 0"), table, k).collect()
    assert sorted(map(tuple, result)) == brute_force([r for r in rows if r[0] % 3 == 0], rows, k)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.01]), (1, [nan, 1.0]), (2, None), (3, [inf, 0.0]), (4, [None, 1.0]), (None, [1.0, 1.0]), (5, [0.1, 0.1])]
    vectors = top_k.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.id: r.vector for r in vectors.collect()} == {0: [32, -1], 5: [6, 6]}
    assert [tuple(r) for r in top_k.exact_top_k(vectors, vectors, 20).collect()] in ([(0, 1, 5, 186), (5, 1, 0, 186)], [(5, 1, 0, 186), (0, 1, 5, 186)])
    none = vectors.where("id < 0")
    assert top_k.exact_top_k(none, vectors, 3).count() == top_k.exact_top_k(vectors, none, 3).count() == 0


def test_blocks_do_not_pass_through_the_driver(spark):
    table = spark.createDataFrame([(n, [n, 1]) for n in range(40)], "id long, vector array<long>")
    plan = top_k.exact_top_k(table, table, 3)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan


def test_many_equal_scores_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 20)
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 16)
    rows = [(n * 37 % 200, [2, 1] if n % 10 else [n, 3]) for n in range(200)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    result = top_k.exact_top_k(table.where("id % 4 = 0"), table, 30).collect()
    assert sorted(map(tuple, result)) == brute_force([r for r in rows if r[0] % 4 == 0], rows, 30)
