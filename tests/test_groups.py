"""Audience and lineage of published clusters against plain Python."""

from __future__ import annotations

import collections
import json
import os

import pytest

from crowdlens.plans import groups, reports, tables


def _clusters(spark, root):
    found = collections.defaultdict(set)
    for r in reports.unpack_cluster_payloads(spark, root).collect():
        if len(r["key"]) == 7:
            found[r["key"], r["cluster"]].add(r["subreddit"])
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_audience(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    log = tables.comment_log(spark, root).select("source_file", "author", "subreddit").collect()
    months = {r["source_file"][3:] for r in log}
    clusters = {k: v for k, v in _clusters(spark, root).items() if k[0] in months}
    posts = collections.defaultdict(collections.Counter)
    for r in log:
        if r["author"] not in (None, "[deleted]") and r["subreddit"] is not None:
            posts[r["source_file"][3:], r["subreddit"]][r["author"]] += 1
    authors = {k: set().union(*[posts[k[0], s] for s in names]) for k, names in clusters.items()}
    want = set()
    for k, names in clusters.items():
        others = set().union(*[a for o, a in authors.items() if o[0] == k[0] and o != k])
        n = sum(posts[k[0], s].total() for s in names)
        want.add((*k, len(names), n, len(authors[k]), len(authors[k] - others)))
    assert {tuple(r) for r in groups.cluster_audience(spark, root).collect()} == want and want


def _follow(clusters):
    def best(k, month):
        found = [(-len(clusters[k] & v), o) for o, v in clusters.items() if o[0] == month and clusters[k] & v]
        return min(found)[1] if found else None

    rows = {}
    for k in sorted(clusters):
        year, month = map(int, k[0].split("-"))
        before = f"{year - (month == 1)}-{(month + 10) % 12 + 1:02d}"
        from_ = best(k, before)
        if from_ and best(from_, k[0]) == k:
            rows[k] = (len(clusters[k]), len(clusters[k] & clusters[from_]), *rows[from_][2:])
        else:
            rows[k] = (len(clusters[k]), 0, *k)
    return {(*k, *v) for k, v in rows.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_lineage(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    assert {tuple(r) for r in groups.cluster_lineage(spark, root).collect()} == _follow(_clusters(spark, root))


def test_lineage_over_a_long_chain_with_a_gap(spark, tmp_path):
    # Made-up clusters for the test: numbers swap every month, and 2011-08 is missing.
    rows = []
    for m in [1, 2, 3, 4, 5, 6, 7, 9, 10]:
        value = [{"subreddit": s, "cluster": (m + (s > "c")) % 2, "subsize": 1} for s in "abcdef"]
        rows.append((f"2011-{m:02d}", json.dumps(value)))
    writes = spark.createDataFrame(rows, "key string, value string").selectExpr("key", "value", "timestamp '2012-01-01' as written_at")
    writes.write.parquet(str(tmp_path / "cluster_writes.parquet"))
    got = {tuple(r) for r in groups.cluster_lineage(spark, str(tmp_path)).collect()}
    assert got == _follow(_clusters(spark, str(tmp_path)))
    assert {r[4] for r in got} == {"2011-01", "2011-09"}
