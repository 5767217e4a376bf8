"""Overlap of communities: odd comments, and how often the log is read."""

from __future__ import annotations

import pytest

from crowdlens.plans import modeling


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """A log of made-up comments with missing names and repeats."""
    rows = [("RC_2011-01", a, c) for a in ("ann", "bob") for c in ("x", "y")] * 2
    rows += [("RC_2011-01", a, c) for a, c in [("cat", "x"), ("cat", "rare"), ("ann", "X"), (None, "y"), ("[deleted]", "y"), ("ann", None)]]
    rows += [("RC_2011-02", "ann", "x")] * 3 + [("RC_2011-02", "bob", "y")] * 3
    root = str(tmp_path_factory.mktemp("overlap"))
    spark.createDataFrame(rows, "source_file string, author string, subreddit string").write.parquet(f"{root}/comment_log.parquet")
    return root


def test_missing_names_and_repeats(spark, log):
    got = modeling.community_overlap(spark, log, more_than=2).collect()
    assert [tuple(r) for r in got] == [("2011-01", "x", "y", 2, 2 / 3)]
    assert modeling.community_overlap(spark, log, more_than=99).collect() == []


def test_the_log_is_not_read_for_names(spark, log):
    """Names and sizes come from the small stored table of active communities."""
    files = modeling.community_overlap(spark, log, more_than=2).inputFiles()
    assert files and not any("comment_log" in name for name in files)
