"""Distributed k-means against restarts of a plain one, on made-up points."""

from __future__ import annotations

import numpy as np
import pytest

from crowdlens.operators import kmeans

POINTS = "period string, community string, features array<double>"


def table(spark, periods):
    rows = [(p, f"c{i:06d}", v.tolist()) for p, x in periods.items() for i, v in enumerate(x)]
    return spark.createDataFrame(rows, POINTS)


def clustered(spark, periods, ks):
    got = kmeans.kmeans_assign(table(spark, periods), spark.createDataFrame(list(ks.items()), "period string, k int")).toPandas()
    return {p: g.sort_values("community").reset_index(drop=True) for p, g in got.groupby("period")}


def check(x, got):
    """Every point is nearest to its own mean, clusters are numbered by their first member; returns the cost."""
    label = got["cluster"].to_numpy()
    means = np.array([x[label == c].mean(axis=0) for c in range(label.max() + 1)])
    squares = ((x[:, None] - means) ** 2).sum(axis=2)
    own = squares[np.arange(len(x)), label]
    assert (own <= squares.min(axis=1) + 1e-9).all()
    np.testing.assert_allclose(got["distance"], np.sqrt(own), atol=1e-7)
    firsts = [int(np.flatnonzero(label == c)[0]) for c in range(label.max() + 1)]
    assert firsts == sorted(firsts)
    return own.sum()


@pytest.mark.parametrize("scale", [1.0, 1e-3])
def test_no_worse_than_ten_restarts_in_small_and_large_periods(spark, monkeypatch, scale):
    """The large period has many blocks, uneven groups, and a third of its points in one place."""
    monkeypatch.setattr(kmeans, "BLOCK", 500)
    rng = np.random.default_rng(4)
    homes = rng.standard_normal((12, 5)) * 4
    large = homes[np.minimum(rng.geometric(0.25, 6_000) - 1, 11)] + rng.standard_normal((6_000, 5))
    large[:2_000] = homes[0]
    periods = {"2011-01": rng.standard_normal((60, 3)), "2011-02": large * scale, "2011-03": rng.standard_normal((9, 2))}
    ks = {"2011-01": 7, "2011-02": 12, "2011-03": 3}
    got = clustered(spark, periods, ks)
    for period, x in periods.items():
        assert got[period]["cluster"].nunique() == ks[period]
        best = min(kmeans.lloyd(x, ks[period], 100 + s)[1] for s in range(10))
        assert check(x, got[period]) <= best * (1 + 1e-9)


def test_single_clusters_repeated_points_and_no_points(spark):
    periods = {
        "one": np.array([[0.0], [1.0], [2.0]]), "none": np.array([[0.0], [4.0]]), "flat": np.zeros((3, 0)),
        "same": np.array([[1.0, 2.0]] * 5 + [[3.0, 4.0]]), "alone": np.array([[5.0]]),
    }
    got = clustered(spark, periods, {"one": 1, "none": 0, "flat": 3, "same": 4, "alone": 4})
    assert {p: g["cluster"].tolist() for p, g in got.items()} == {
        "one": [0] * 3, "none": [0] * 2, "flat": [0] * 3, "same": [0] * 5 + [1], "alone": [0],
    }
    assert got["one"]["distance"].tolist() == [1, 0, 1]
    empty = spark.createDataFrame([], "period string, k int")
    assert kmeans.kmeans_assign(table(spark, periods).limit(0), empty).count() == 0


def test_best_silhouette_is_chosen(spark):
    """Three clear groups, and a period with fewer points than some candidates."""
    rng = np.random.default_rng(2)
    x = np.repeat([[0.0, 0.0], [9.0, 0.0], [0.0, 9.0]], 40, axis=0) + rng.standard_normal((120, 2))
    points = table(spark, {"a": x, "b": x[[0, 40, 41]]})
    got = kmeans.choose_k(points, spark.createDataFrame([("a", 120), ("b", 3)], "period string, n long"), [2, 3, 4, 5]).collect()
    assert {(r.period, r.k) for r in got} == {("a", k) for k in (2, 3, 4, 5)} | {("b", 2), ("b", 3)}
    assert {(r.period, r.k) for r in got if r.chosen} == {("a", 3), ("b", 2)}
