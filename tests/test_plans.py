"""Plan checks: filters reach the scan, relational jobs stay in the JVM."""

from __future__ import annotations

import pytest

from crowdlens.plans import reports
from crowdlens.sources import records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["community_moments", "activity_summary", "top_pairs", "daily_counts", "word_counts", "dedupe_comments"],
)
def test_relational_jobs_have_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cleaning_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reports.community_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(author), Not(EqualTo(author,[deleted])), IsNotNull(subreddit)]" in plan


def test_period_scan_filters_the_file_column(spark, sf001):
    plan = _plan(reports.scan_periods(spark, sf001, ["2011-02"]))
    assert "In(source_file, [RC_2011-02])" in plan or "EqualTo(source_file,RC_2011-02)" in plan


def test_community_count_lines_feed_the_second_step(spark):
    # Made-up history entries for the test.
    entries = spark.createDataFrame(
        [("2011-01", "a", "x", 2), ("2011-01", "b", "x", 3), ("2011-01", "b", "y", 1)],
        "period string, author string, community string, n bigint",
    )
    lines = records.community_count_lines(entries).select(
        (records.F.lit("counts/2011-01/p")).alias("path"), "value"
    )
    got = {(r["community"], r["total"], r["sum_sq"]) for r in records.moments_from_records(lines).collect()}
    assert got == {("x", 5, 13), ("y", 1, 1)}


def test_scale_settings_grow_with_input():
    from crowdlens.session import scale_settings

    small = scale_settings(10 << 30, 8)
    large = scale_settings(100 * 10**12, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16  # at least two per core
    assert int(large["spark.sql.shuffle.partitions"]) > 90_000
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
