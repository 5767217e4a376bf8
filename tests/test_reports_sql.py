"""Every job that has reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from crowdlens.config import ClusterConfig
from crowdlens.plans import modeling, publishing, reports, writers
from crowdlens.plans.reference import reference_sql, reference_sql_names
from crowdlens.streaming import daily_counts, pair_counts
from tests.helpers import diff, duck, duck_rows, spark_rows

MODULES = [reports, modeling, writers, publishing]
STREAMS = {
    "streaming_daily_counts": daily_counts.streaming_daily_counts,
    "streaming_pair_counts": pair_counts.streaming_pair_counts,
}


def job(name):
    if name in STREAMS:
        return STREAMS[name]
    for mod in MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_sql(spark, data_dir, name, root_name):
    root = os.path.join(data_dir, root_name)
    got = spark_rows(job(name)(spark, root))
    want = duck_rows(duck(root), reference_sql(name))
    assert got == want, diff(got, want)


LOW = ClusterConfig(community_min=12, author_min=2)
WITH_LOW = {
    "active_authors_within": {"community_min": 12, "more_than": 2},
    "active_communities": {"more_than": 12},
    "active_community_moments": {"more_than": 12},
    "activity_summary": {"community_min": 12, "author_min": 2},
    "restrict_to_active": {"community_min": 12},
} | dict.fromkeys(["build_vocabulary", "community_vectors", "default_k", "feature_cells", "l2_normalize"], {"config": LOW})
