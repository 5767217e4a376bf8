"""Nearest neighbours against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from crowdlens.llm import nearest


def exact(ids, x, k):
    found = {}
    for i in np.flatnonzero(ids % 100 == 0):
        distance = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        distance[ids == ids[i]] = np.inf
        order = np.lexsort((ids, distance))[:k]
        found[int(ids[i])] = [(int(ids[j]), distance[j]) for j in order if np.isfinite(distance[j])]
    return found


def table(spark, ids, x):
    return spark.createDataFrame([(int(i), v.tolist(), "own") for i, v in zip(ids, x)], "vec_id bigint, embedding array<double>, score string")


def search(vectors, k=10):
    found = {}
    for r in sorted(nearest.nearest(vectors, vectors.where("vec_id % 100 = 0"), k).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.mark.parametrize("copies", [0, 3_000])
def test_finds_most_true_neighbours(spark, copies):
    """Clustered vectors, and with a third of all rows the same vector, where ties go to the smaller id."""
    rng = np.random.default_rng(3)
    x = rng.standard_normal((40, 16))[rng.integers(0, 40, 9_000)] + 0.3 * rng.standard_normal((9_000, 16))
    x[rng.permutation(9_000)[:copies]] = x[0]
    ids = rng.permutation(20_000)[:9_000]
    want, got = exact(ids, x, 10), search(table(spark, ids, x))
    assert got.keys() == want.keys() and {len(v) for v in got.values()} == {10}
    shared = sum(len(set(a for a, _ in got[q]) & set(a for a, _ in want[q])) for q in want)
    assert shared / (10 * len(want)) >= 0.9
    for q, rows in got.items():
        assert [s for _, s in rows] == sorted(s for _, s in rows)
        near = {a: s for a, s in want[q]}
        assert all(near.get(a, s) == pytest.approx(s, abs=1e-12) for a, s in rows)


def test_few_rows_and_odd_vectors(spark):
    """Null, zero, unfinished and short vectors take no part; few candidates are all returned."""
    rows = [(0, [1.0, 0.0]), (100, [0.0, 1.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0])]
    rows += [(7, [float("inf"), 1.0]), (8, []), (200, [1.0]), (300, None)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert search(vectors) == {0: [(1, 1.0), (2, 1.0), (100, 2**0.5)], 100: [(1, 1.0), (2, 1.0), (0, 2**0.5)]}
    assert search(vectors, 1) == {0: [(1, 1.0)], 100: [(1, 1.0)]}
    assert search(vectors.limit(0)) == search(vectors.where("vec_id = 0")) == {}


def test_probes_come_in_the_order_of_their_cost():
    hashes = nearest.Hashes.draw(8, 3, 1.0)
    x = np.random.default_rng(1).standard_normal((20, 8))
    few, many = hashes.probes(x, 5), hashes.probes(x, 60)
    assert (few == many[:, :5]).all()
    assert all(set(own) <= set(first) for own, first in zip(hashes.buckets(x), many[:, : nearest.TABLES]))
