"""From dump files to published groups, and the second counting job on stored histories."""

from __future__ import annotations

import json
import math
from itertools import combinations

import numpy as np
import pytest

from crowdlens.config import ClusterConfig
from crowdlens.operators import activity, recommendations
from crowdlens.operators.kmeans import point_silhouettes
from crowdlens.plans import publishing, writers
from crowdlens.sources import records, store

def squared_silhouettes(x, labels):
    """From sums per cluster, as the distributed scoring has them."""
    names, own = np.unique(labels, return_inverse=True)
    means = np.array([x[own == c].mean(axis=0) for c in range(len(names))])
    return point_silhouettes(x, own, means, np.bincount(own), np.bincount(own, ((x - means[own]) ** 2).sum(axis=1)))


LOW = ClusterConfig(community_min=10, author_min=3)


def _line(author, community):
    return json.dumps({"author": author, "subreddit": community, "media": {"author": "other"}})


def _dump(groups):
    """Made-up lines: each group's people post in all of its communities, a little differently in each."""
    lines = ["not json", "", '{"author":"[deleted]","subreddit":"g0c0"}', '{"author":"x"}']
    for g, communities in enumerate(groups):
        for c in range(communities):
            lines += [_line(f"g{g}a{a}", f"g{g}c{c}") for a in range(6) for _ in range(4 + (a == c))]
    return "\n".join(lines) + "\n"


def test_dump_files_are_grouped_and_published(spark, tmp_path):
    folder, target = tmp_path / "dumps", str(tmp_path / "store")
    folder.mkdir()
    (folder / "RC_2011-07").write_text(_dump([3, 3, 4]))
    (folder / "RC_2011-08").write_text(_dump([1]))
    (folder / "RC_2011-09").write_text("broken\n")
    old = [("2011-06", "kept"), ("2011-07", "old"), ("2011-09", "old")]
    store.publish(spark.createDataFrame(old, "key string, value string"), target)
    rows = publishing.cluster_dump_files(spark, str(folder), target, LOW).collect()
    july = {r["community"]: r["cluster"] for r in rows if r["period"] == "2011-07"}
    assert july == {f"g{g}c{c}": g for g, n in enumerate([3, 3, 4]) for c in range(n)}
    assert [(r["community"], r["cluster"], r["size"]) for r in rows if r["period"] == "2011-08"] == [("g0c0", 0, 25)]
    values = {r["key"]: r["value"] for r in store.read_store(spark, target).collect()}
    assert values["2011-06"] == "kept" and values["2011-09"] == "[]" and set(values) == {"2011-06", "2011-07", "2011-08", "2011-09"}
    assert {v["subreddit"]: v["cluster"] for v in json.loads(values["2011-07"])} == july


def test_silhouette_by_sums_equals_all_distances():
    rng = np.random.default_rng(0)
    x, labels = rng.normal(size=(40, 3)), np.append(rng.integers(0, 4, 39), 9)  # 9 holds one point
    d2 = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    want = []
    for i, own in enumerate(labels):
        mates = np.flatnonzero((labels == own) & (np.arange(40) != i))
        a = d2[i, mates].mean() if len(mates) else 0
        b = min(d2[i, labels == c].mean() for c in set(labels) - {own})
        want.append((b - a) / max(a, b) if len(mates) else 0.0)
    assert squared_silhouettes(x, labels) == pytest.approx(want)
    assert squared_silhouettes(np.zeros((4, 2)), np.array([0, 0, 1, 1])).tolist() == [0.0] * 4


def test_stored_histories_are_read_back(spark, tmp_path):
    rows = [("2011-01", "ann", "x", 2), ("2011-01", "bob", "x", 3), ("2011-02", "ann", "y", 1)]
    pairs = spark.createDataFrame(rows, "period string, author string, community string, n bigint")
    writers.histories_and_moments(pairs, str(tmp_path / "histories"), str(tmp_path / "moments"))
    lines = records.read_text_by_period(spark, str(tmp_path / "histories"))
    got = records.moments_from_histories(lines, strict=True)
    assert sorted(got.collect()) == sorted(activity.community_moments(pairs).collect())
    writers.store_moments(got, str(tmp_path / "again"))
    assert sorted(r["value"] for r in records.read_text_by_period(spark, str(tmp_path / "again")).collect()) == ["x\t5\t13", "y\t1\t1"]


@pytest.mark.parametrize("line", ["ann", "ann [ x=1, y ]", "ann [ x=1, y=z ]", "ann [ x=1=2 ]", "ann [ x=1", None])
def test_strict_histories_fail_on_unusable_parts(spark, line):
    lines = spark.createDataFrame([("h/2011-01/p", "bob [ x=1 ]"), ("h/2011-01/p", line)], "path string, value string")
    assert records.read_histories(lines).count() >= 1
    with pytest.raises(records.MalformedRecordError):
        records.read_histories(lines, strict=True)


def test_recommendations_equal_plain_scores(spark):
    rng = np.random.default_rng(1)
    posts = [(f"a{a}", f"c{c}") for a in range(30) for c in rng.integers(0, 9, 1 + a % 4)] + [("alone", "island")]
    got = recommendations.recommend(spark.createDataFrame(posts + posts[:5], "author string, community string"), 3).collect()
    people = {}
    for a, c in posts:
        people.setdefault(c, set()).add(a)
    like = {}
    for c, d in combinations(people, 2):
        like[c, d] = like[d, c] = len(people[c] & people[d]) / math.sqrt(len(people[c]) * len(people[d]))
    want = {}
    for author in {a for a, _ in posts}:
        own = {c for c in people if author in people[c]}
        scores = {c: sum(like[c, d] for d in own) for c in people.keys() - own}
        best = sorted((c for c in scores if scores[c] > 0), key=lambda c: (-round(scores[c], 9), c))[:3]
        want |= {(author, i + 1): (c, pytest.approx(scores[c])) for i, c in enumerate(best)}
    assert {(r["author"], r["rank"]): (r["community"], r["score"]) for r in got} == want
