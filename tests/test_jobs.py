"""Publishing jobs: resumable backfill and keyed replacement."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from crowdlens.config import ClusterConfig
from crowdlens.plans import publishing, tables
from crowdlens.sources import store

# Low thresholds so that sf0.01 has several active communities per month.
SMALL = ClusterConfig(community_min=12, author_min=2)


def _rows(df):
    return sorted(tuple(r) for r in df.select("period", "community", "cluster", "size").collect())


def test_backfill_resumes_without_redoing_or_duplicating(spark, sf001):
    base = tempfile.mkdtemp(prefix="backfill-")
    full_out, full_store = os.path.join(base, "full"), os.path.join(base, "full-store")
    store.init_store(tables.cluster_writes(spark, sf001), full_store)
    full = _rows(publishing.backfill(spark, sf001, full_out, full_store, SMALL, batch_size=2))
    assert len(full) == len(set(full)) > 0

    # A run stopped after its first batch leaves only those months committed.
    part_out, part_store = os.path.join(base, "part"), os.path.join(base, "part-store")
    store.init_store(tables.cluster_writes(spark, sf001), part_store)
    os.makedirs(part_out)
    for month in ("2011-01", "2011-02"):
        shutil.copytree(os.path.join(full_out, f"period={month}"), os.path.join(part_out, f"period={month}"))
        os.makedirs(os.path.join(part_out, "_published"), exist_ok=True)
        shutil.copy(os.path.join(full_out, "_published", month), os.path.join(part_out, "_published", month))
    marker = os.path.join(part_out, "period=2011-01", "untouched")
    open(marker, "w").close()
    resumed = _rows(publishing.backfill(spark, sf001, part_out, part_store, SMALL, batch_size=2))
    assert resumed == full
    assert os.path.exists(marker)  # finished months were not redone

    published = {r["key"]: r["value"] for r in store.read_store(spark, part_store).collect()}
    for month in ("2011-03", "2011-04", "2011-05", "2011-06"):
        assert published[month].startswith('[{"subreddit":')


def test_backfill_stopped_between_writing_and_publishing(spark, sf001, monkeypatch):
    """After every stop, a restart ends with the rows and published values of an uninterrupted run."""
    base = tempfile.mkdtemp(prefix="backfill-stop-")
    paths = {name: (f"{base}/{name}-out", f"{base}/{name}-store") for name in ("whole", "stopped")}
    for _, store_path in paths.values():
        store.init_store(tables.cluster_writes(spark, sf001), store_path)
    full = _rows(publishing.backfill(spark, sf001, *paths["whole"], SMALL, batch_size=3))

    class Stopped(Exception):
        pass

    publish = store.publish

    def stop(*args):
        raise Stopped

    def publish_and_stop(*args):
        publish(*args)
        raise Stopped

    for broken in (stop, publish_and_stop):
        monkeypatch.setattr(store, "publish", broken)
        with pytest.raises(Stopped):
            publishing.backfill(spark, sf001, *paths["stopped"], SMALL, batch_size=3)
    monkeypatch.setattr(store, "publish", publish)
    assert _rows(publishing.backfill(spark, sf001, *paths["stopped"], SMALL, batch_size=3)) == full
    values = [{r["key"]: r["value"] for r in store.read_store(spark, path).collect()} for _, path in paths.values()]
    assert values[0] == values[1]
    monkeypatch.setattr(store, "publish", stop)  # nothing is left to publish
    assert _rows(publishing.backfill(spark, sf001, *paths["stopped"], SMALL, batch_size=3)) == full


def test_publish_keeps_other_keys_byte_for_byte(spark, sf001):
    before = {
        r["key"]: r["value"] for r in store.current_values(tables.cluster_writes(spark, sf001)).collect()
    }
    after = {r["key"]: r["value"] for r in publishing.publish_clusters(spark, sf001).collect()}
    months = {
        r["p"] for r in tables.comment_log(spark, sf001)
        .select(F.regexp_replace("source_file", "^RC_", "").alias("p")).distinct().collect()
    }
    for key, value in before.items():
        if key not in months:
            assert after[key] == value
    for month in months:
        assert after[month] == "[]" or after[month].startswith('[{"subreddit":')
