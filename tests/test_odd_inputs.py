"""Dump lines that only look like JSON objects, names with line breaks, and empty logs."""

from __future__ import annotations

import pytest

from crowdlens.config import ClusterConfig
from crowdlens.plans import modeling, publishing, writers
from crowdlens.sources import comments, store

SMALL = ClusterConfig(community_min=1, author_min=0)
WRITES = "key string, value string, written_at timestamp"


def test_only_one_whole_object_is_a_good_line(spark):
    """All lines are made up; the bad ones try to close the object early and go on."""
    good = ['{"author":"a","subreddit":"s"}', ' {"author":"a","n":{"author":"b"},"subreddit":"s"}\r', '{"author":"a","subreddit":"s","line":{}}']
    bad = [
        '{"author":"a","subreddit":"s"},"x":1',
        '{"author":"a","subreddit":"s"},"line":{"author":"b","subreddit":"t"}',
        '{"author":"a","subreddit":"s"},"end":{}',
        '{"author":"a","subreddit":"s"}} and more',
        '{"author":"a"}{"author":"b"}',
        '[{"author":"a"}]',
        "null",
        "{",
        "",
    ]
    lines = spark.createDataFrame([("RC_2011-01", i, x) for i, x in enumerate(good + bad)], "source_file string, line_no long, value string")
    got = {r["line_no"]: r for r in comments.read_comments(lines).collect()}
    assert [got[i]["bad"] for i in range(len(got))] == [False] * len(good) + [True] * len(bad)
    assert {(got[i]["author"], got[i]["community"]) for i in range(len(good))} == {("a", "s")}
    assert comments.extract_comment_fields(lines).count() == comments.cleaned_dump_lines(lines).count() == len(good)


@pytest.fixture(scope="module")
def small_root(spark, tmp_path_factory):
    """A log of made-up comments, some by a name with a line break, and an empty log."""
    roots = {}
    for name, rows in (("some", [("a\nb", "s"), ("a\nb", "s"), ("c", "s\rt"), ("d", "s"), ("e,f", "s")]), ("none", [])):
        roots[name] = str(tmp_path_factory.mktemp(name))
        log = spark.createDataFrame([("RC_2011-01", a, c) for a, c in rows], "source_file string, author string, subreddit string")
        log.write.mode("overwrite").parquet(f"{roots[name]}/comment_log.parquet")
        spark.createDataFrame([], WRITES).write.mode("overwrite").parquet(f"{roots[name]}/cluster_writes.parquet")
    return roots


def test_names_with_line_breaks_come_back_as_written(spark, small_root):
    got = sorted(r["value"] for r in writers.write_pair_records(spark, small_root["some"]).collect())
    assert got == ["a\nb,s,1", "a\nb,s,1", "c,s\rt,1", "d,s,1"]
    got = sorted(r["value"] for r in writers.write_histories(spark, small_root["some"]).collect())
    assert got == ["a\nb [ s=2 ]", "c [ s\rt=1 ]", "d [ s=1 ]", "e,f [ s=1 ]"]


def test_jobs_on_an_empty_log(spark, small_root):
    root = small_root["none"]
    plain = ["period", "community", "cluster", "size"]
    for job, columns in (
        (publishing.backfill_clusters, plain),
        (modeling.cluster_communities_monthly, plain),
        (modeling.cluster_communities_broad, [*plain, "distance"]),
        (publishing.daily_clusters, ["day", *plain[1:]]),
        (publishing.publish_clusters, ["key", "value"]),
        (modeling.kmeans_assign, plain[:3]),
        (modeling.choose_k, ["period", "k", "silhouette", "chosen"]),
        (writers.write_pair_records, ["period", "value"]),
        (modeling.embed_authors, ["period", "author", "component", "score"]),
    ):
        got = job(spark, root)
        assert (got.columns, got.count()) == (columns, 0), job.__name__


def test_daily_and_monthly_jobs_publish_what_they_return(spark, sf001, tmp_path):
    path = str(tmp_path / "store")
    store.init_store(spark.createDataFrame([], WRITES), path)
    month = publishing.run_monthly(spark, sf001, ClusterConfig(community_min=12, author_min=2), "2011-02", path).collect()
    days = publishing.daily_clusters(spark, sf001, SMALL, path).collect()
    kept = {r["key"]: r["value"] for r in store.read_store(spark, path).collect()}
    assert kept["2011-02"].count('"subreddit"') == len(month) > 0
    per_day = {str(r["day"]) for r in days}
    assert per_day and all(kept[day].count('"subreddit"') == sum(str(r["day"]) == day for r in days) for day in per_day)
