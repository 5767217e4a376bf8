"""Property checks: parsers against exact Python, laws of the counts, independence of layout."""

from __future__ import annotations

import decimal
import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crowdlens.config import ClusterConfig
from crowdlens.functions.columns import epoch_seconds
from crowdlens.functions.histories import parse_history, render_history
from crowdlens.operators import activity
from crowdlens.plans import clustering as pipeline
from crowdlens.plans import tables
from crowdlens.sources import comments

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

_DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


def _python_epoch(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not _DECIMAL.fullmatch(t):
        return None
    return math.floor(decimal.Decimal(t))


timestamps = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{1,12}(\.[0-9]{0,6})?[ \t\r\n]{0,2}\Z"),
    st.from_regex(r"\A[+-]?\.[0-9]{1,4}\Z"),
    st.text(alphabet="0123456789.eE+- x", max_size=8),
)


@SETTINGS
@given(st.lists(timestamps, min_size=1, max_size=40))
def test_epoch_seconds_matches_exact_arithmetic(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(epoch_seconds("s")).collect()]
    assert got == [_python_epoch(v) for v in values]


names = st.text(alphabet="abcXYZ_-09é", min_size=1, max_size=6)


@SETTINGS
@given(st.lists(st.tuples(names, st.lists(st.tuples(names, st.integers(-5, 10**6)), min_size=1, max_size=5)), min_size=1, max_size=10))
def test_history_lines_round_trip(spark, histories):
    rows = [(a, [{"community": c, "n": n} for c, n in entries]) for a, entries in histories]
    df = spark.createDataFrame(rows, "author string, entries array<struct<community:string,n:bigint>>")
    back = df.select(parse_history(render_history("author", "entries")).alias("h")).collect()
    assert [(r["h"]["author"], [(e["community"], e["n"]) for e in r["h"]["entries"]]) for r in back] == [
        (a, list(entries)) for a, entries in histories
    ]


def test_count_laws(spark, sf001):
    cleaned = comments.cleaned_comments(tables.comment_log(spark, sf001))
    pairs = activity.pair_counts(cleaned)
    assert pairs.agg(F.sum("n")).collect()[0][0] == cleaned.count()
    bad = activity.community_moments(pairs).where(
        (F.col("total") > F.col("sum_sq")) | (F.col("sum_sq") > F.col("total") * F.col("total"))
    )
    assert bad.count() == 0


def test_results_ignore_partitioning(spark, sf001):
    log = tables.comment_log(spark, sf001)
    one = activity.community_moments(activity.pair_counts(comments.cleaned_comments(log.repartition(1))))
    many = activity.community_moments(activity.pair_counts(comments.cleaned_comments(log.repartition(13))))
    assert sorted(one.collect()) == sorted(many.collect())


def test_multi_month_run_equals_separate_runs(spark, sf001):
    config = ClusterConfig(community_min=12, author_min=2)
    pairs = activity.pair_counts(comments.cleaned_comments(tables.comment_log(spark, sf001))).cache()
    together = sorted(pipeline.cluster_communities(pairs.where(F.col("period").isin("2011-02", "2011-05")), config).collect())
    apart = sorted(
        pipeline.cluster_communities(pairs.where(F.col("period") == "2011-02"), config).collect()
        + pipeline.cluster_communities(pairs.where(F.col("period") == "2011-05"), config).collect()
    )
    assert together == apart and together


doubles = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e20, max_value=1e20),
    st.floats(min_value=1e-9, max_value=1e-2),
    st.sampled_from([0.0, 1.0, 0.5, 1e-4, 1.5e-5, 12345678.0, 1e16, 2.5e17, 0.747144, 0.1 + 0.2]),
)


@SETTINGS
@given(st.lists(doubles, min_size=1, max_size=40))
def test_json_double_is_python_repr(spark, values):
    from crowdlens.functions.payloads import json_double

    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(json_double("d")).collect()]
    assert got == [json.dumps(v) for v in values]
