"""How whole logs are cut into stream batches."""

from __future__ import annotations

import json
import os

import pytest

from crowdlens.plans import tables
from crowdlens.sources.comments import COMMENT_LOG_SCHEMA
from crowdlens.streaming import daily_counts, pair_counts


def _log(spark):
    """Made-up comments for the test."""
    rows = spark.range(60).selectExpr("'RC_2011-01' as source_file", "'a' || id % 7 as author", "'c' || id % 3 as subreddit", "1293840000 + id * 9999 as created_utc")
    fields = spark.createDataFrame([], COMMENT_LOG_SCHEMA)
    return fields.unionByName(rows.withColumn("created_utc", rows.created_utc.cast("string")), allowMissingColumns=True)


def _lines(spark):
    """Made-up dump lines for the test."""
    rows = [("RC_2011-01", i, json.dumps({"id": f"i{i}", "author": f"a{i % 7}", "subreddit": f"c{i % 3}"})) for i in range(60)]
    return spark.createDataFrame(rows, tables.LINES_SCHEMA)


@pytest.mark.parametrize(
    "module, query, table, rows, updates, groups",
    [
        (daily_counts, "streaming_daily_counts", "comment_log", _log, "updates", 2),
        (pair_counts, "streaming_pair_counts", "comment_lines", _lines, "counts", 3),
    ],
)
def test_small_files_share_a_batch(spark, tmp_path, monkeypatch, module, query, table, rows, updates, groups):
    rows(spark).repartition(7).write.parquet(tables.table_path(str(tmp_path), table))
    out = str(tmp_path / "out")
    monkeypatch.setattr(module, "scratch_path", lambda *_: out)
    got = getattr(module, query)(spark, str(tmp_path)).collect()
    assert sum(r["n"] for r in got) == 60 and len(got[0]) == groups + 1
    assert [x for x in os.listdir(f"{out}/{updates}") if x.startswith("batch_id=")] == ["batch_id=0"]
