"""Community suggestions against plain Python."""

from __future__ import annotations

import math
import random

import pytest

from crowdlens.operators import recommendations


def _expected(members, k):
    groups = {}
    for author, community in members:
        groups.setdefault(community, set()).add(author)
    found = set()
    for author in {a for a, _ in members}:
        own = [c for c, authors in groups.items() if author in authors]
        scores = {
            c: sum(len(groups[c] & groups[d]) / math.sqrt(len(groups[c]) * len(groups[d])) for d in own)
            for c in groups.keys() - set(own)
        }
        best = sorted((-round(score, 9), c) for c, score in scores.items() if score > 0)[:k]
        found |= {(author, rank, c, round(scores[c], 6)) for rank, (_, c) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("similarities", [recommendations._TILE_SIMILARITIES, 100])
def test_suggestions_in_tiles(spark, monkeypatch, similarities):
    monkeypatch.setattr(recommendations, "_TILE_SIMILARITIES", similarities)
    # Made-up members for the test; the twins tie everywhere, and the loner shares nothing.
    rng = random.Random(1)
    members = {(f"a{a}", f"c{rng.randrange(20):02d}") for a in range(40) for _ in range(3)}
    members |= {(a, c + "twin") for a, c in members if c < "c05"} | {("loner", "alone")}
    got = recommendations.recommend(spark.createDataFrame(sorted(members), "author string, community string"), 4)
    got = {(r["author"], r["rank"], r["community"], round(r["score"], 6)) for r in got.collect()}
    assert got == _expected(members, 4)


def test_a_set_keeps_few_scores(spark):
    """Scores of communities that can't be suggested never become rows."""
    sets = spark.createDataFrame([("x", [0, 1], 1)], "members string, communities array<int>, authors bigint")
    similar = spark.range(2, 5000).selectExpr("cast(id as int) as c", "cast(id % 2 as int) as d", "1 / id as similarity")
    rows = recommendations.best_of_parts(sets, similar, 3).collect()
    assert sorted((r["c"], r["score"]) for r in rows) == [(2, 1 / 2), (3, 1 / 3), (4, 1 / 4)]


def test_similarities_do_not_shuffle_all_pairs(spark):
    """Sizes of communities are few, so they are sent to the pairs."""
    sets = spark.createDataFrame([("x", [0, 1, 2], 2), ("y", [1, 3], 1)], "members string, communities array<int>, authors bigint")
    found = recommendations.similarities(sets)
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r["c"], r["d"]): round(r["similarity"], 6) for r in found.collect()}
    assert len(got) == 8 and got[0, 2] == got[2, 0] == 1.0 and got[1, 3] == got[3, 1] == round(1 / math.sqrt(3), 6)


def test_repeats_missing_names_and_no_members(spark):
    """Repeats change nothing, and members without a name count as one author."""
    members = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), (None, "y"), (None, "y"), ("c", None)]
    schema = "author string, community string"
    got = recommendations.recommend(spark.createDataFrame(members, schema)).collect()
    assert {(r["author"], r["rank"], r["community"], round(r["score"], 6)) for r in got} == {("b", 1, "y", 0.5), (None, 1, "x", 0.5)}
    assert len(got) == 2
    assert recommendations.recommend(spark.createDataFrame([], schema)).collect() == []
