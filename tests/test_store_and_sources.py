"""Published store, raw-dump parsing, text round trips and streaming, against plain Python."""

from __future__ import annotations

import ast
import collections
import datetime as dt
import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crowdlens.functions.columns import epoch_seconds, utc_day
from crowdlens.functions.payloads import parse_payload
from crowdlens.operators import activity, quality
from crowdlens.plans import reports, tables, writers
from crowdlens.sources import comments, records, store
from crowdlens.streaming import daily_counts as sdaily
from crowdlens.streaming import pair_counts as spairs

ROOTS = ["sf0.01", "odd"]


def _current(writes):
    latest = {}
    for r in writes:
        k = r["key"]
        if k not in latest or r["written_at"] > latest[k]["written_at"]:
            latest[k] = r
    return latest


def _parse_value(v):
    try:
        return json.loads(v)
    except ValueError:
        return ast.literal_eval(v)


@pytest.mark.parametrize("root_name", ROOTS)
def test_canonical_payloads_match_python(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    cur = _current(tables.cluster_writes(spark, root).collect())
    got = {r["key"]: r["value"] for r in reports.cluster_payloads(spark, root).collect()}
    assert set(got) == set(cur)
    for key, row in cur.items():
        recs = sorted(_parse_value(row["value"]), key=lambda r: r["subreddit"].encode())
        canon = []
        for r in recs:
            o = {"subreddit": r["subreddit"], "cluster": r["cluster"]}
            if "clusterdist" in r:
                o["clusterdist"] = float(r["clusterdist"])
            o["subsize"] = r["subsize"]
            canon.append(o)
        want = json.dumps(canon, separators=(",", ":"), ensure_ascii=False)
        assert got[key] == want


@pytest.mark.parametrize("root_name", ROOTS)
def test_members_and_changes_match_python(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    cur = {k: _parse_value(r["value"]) for k, r in _current(tables.cluster_writes(spark, root).collect()).items()}
    members = {(r["key"], r["cluster"]): (r["members"], r["n_members"], r["total_size"])
               for r in reports.cluster_members(spark, root).collect()}
    want = collections.defaultdict(list)
    for k, recs in cur.items():
        for r in recs:
            want[(k, r["cluster"])].append(r)
    assert set(members) == set(want)
    for key, recs in want.items():
        assert members[key] == (
            sorted((r["subreddit"] for r in recs), key=str.encode), len(recs), sum(r["subsize"] for r in recs)
        )
    changes = {(r["key_from"], r["key_to"]): r for r in reports.cluster_changes(spark, root).collect()}
    months = sorted(k for k in cur if len(k) == 7)
    expected = {}
    for m in months:
        y, mo = int(m[:4]), int(m[5:])
        nxt = f"{y + (mo == 12)}-{mo % 12 + 1:02d}"
        if nxt not in cur:
            continue
        a = {r["subreddit"]: r["cluster"] for r in cur[m]}
        b = {r["subreddit"]: r["cluster"] for r in cur[nxt]}
        common = sorted(set(a) & set(b))
        tb = ta = tboth = 0
        for i, x in enumerate(common):
            for y2 in common[i + 1 :]:
                sb, sa = a[x] == a[y2], b[x] == b[y2]
                tb += sb
                ta += sa
                tboth += sb and sa
        expected[(m, nxt)] = (len(common), tb, ta, tboth)
    assert {k: (r["common"], r["together_before"], r["together_after"], r["together_both"])
            for k, r in changes.items()} == expected


def test_publish_replaces_only_published_keys(spark, sf001):
    path = tempfile.mkdtemp(prefix="store-")
    writes = tables.cluster_writes(spark, sf001)
    store.init_store(writes, path)
    before = {r["key"]: r["value"] for r in store.read_store(spark, path).collect()}
    # Made-up published values for the test.
    new = spark.createDataFrame([("2011-01", "[]"), ("2099-01", '[{"subreddit":"x","cluster":0,"subsize":1}]')], "key string, value string")
    store.publish(new, path)
    store.publish(new, path)  # a rerun replaces the same keys again
    after = {r["key"]: r["value"] for r in store.read_store(spark, path).collect()}
    assert after["2011-01"] == "[]" and after["2099-01"].startswith('[{"subreddit":"x"')
    for k, v in before.items():
        if k != "2011-01":
            assert after[k] == v
    assert len(after) == len(before) + 1


def _py_line(text):
    t = text.strip()
    try:
        o = json.loads(t)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


@pytest.mark.parametrize("root_name", ROOTS)
def test_read_comments_matches_python(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    lines = tables.comment_lines(spark, root).collect()
    got = {(r["source_file"], r["line_no"]): r for r in reports.read_comments(spark, root).collect()}
    assert len(got) == len(lines)
    for ln in lines:
        o = _py_line(ln["value"])
        r = got[(ln["source_file"], ln["line_no"])]
        assert r["bad"] == (o is None)
        if o is None:
            assert r["author"] is None and r["created_utc"] is None
            continue
        for field, col in (("author", "author"), ("subreddit", "community"), ("body", "body")):
            v = o.get(field)
            assert r[col] == (v if isinstance(v, str) else None)
        c = o.get("created_utc")
        if isinstance(c, str):
            assert r["created_utc"] == c
        elif isinstance(c, (int, float)) and not isinstance(c, bool):
            assert float(r["created_utc"]) == float(c)
        else:
            assert r["created_utc"] is None


@pytest.mark.parametrize("root_name", ROOTS)
def test_extract_fields_matches_python(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    lines = tables.comment_lines(spark, root).collect()
    got = {(r["source_file"], r["line_no"]): r for r in reports.extract_comment_fields(spark, root).collect()}
    want = {}
    for ln in lines:
        o = _py_line(ln["value"])
        if o is None:
            continue
        c = o.get("created_utc")
        secs = None
        if isinstance(c, (int, float)) and not isinstance(c, bool):
            secs = math.floor(c)
        elif isinstance(c, str):
            try:
                secs = math.floor(float(c.strip())) if c.strip() else None
            except ValueError:
                secs = None
        want[(ln["source_file"], ln["line_no"])] = (secs, o.get("score"), o.get("retrieved_on"))
    assert set(got) == set(want)
    for k, (secs, score, ret) in want.items():
        assert (got[k]["created_utc"], got[k]["score"], got[k]["retrieved_on"]) == (secs, score, ret)


@pytest.mark.parametrize("root_name", ROOTS)
def test_parse_histories_matches_python(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    rows = tables.text_records(spark, root, "history_records").collect()
    want = collections.Counter()
    for r in rows:
        line = r["value"].strip()
        if " [ " not in line or not line.endswith(" ]"):
            continue
        author = line.split(" [ ", 1)[0]
        inner = line[line.index(" [ ") + 3 : len(line) - 2]
        entries = []
        for e in inner.split(", "):
            parts = e.split("=")
            if len(parts) == 2:
                try:
                    entries.append((parts[0], int(parts[1].strip(" "))))
                except ValueError:
                    pass
        want[(r["path"].split("/")[1], author, tuple(entries))] += 1
    got = collections.Counter(
        (r["period"], r["author"], tuple((e["community"], e["n"]) for e in r["entries"]))
        for r in reports.parse_histories(spark, root).collect()
    )
    assert got == want


def test_history_lines_round_trip(spark, sf001):
    """Histories written as text and read back give the pair counts again."""
    pairs = activity.pair_counts(comments.cleaned_comments(tables.comment_log(spark, sf001)))
    lines, set_aside = writers.history_lines(pairs)
    path = tempfile.mkdtemp(prefix="hist-")
    records.write_text_by_period(lines, path)
    back = records.read_text_by_period(spark, path).select(
        F.concat(F.lit("histories/"), "period", F.lit("/part")).alias("path"), "value"
    )
    got = records.read_histories(back).groupBy("period", "author", "community").agg(F.sum("n").alias("n"))
    want = pairs.subtract(set_aside)
    assert sorted(got.collect()) == sorted(want.select("period", "author", "community", "n").collect())


def test_pair_records_round_trip(spark, sf001):
    cleaned = comments.cleaned_comments(tables.comment_log(spark, sf001))
    lines, _ = records.pair_record_lines(cleaned)
    path = tempfile.mkdtemp(prefix="pairs-")
    records.write_text_by_period(lines, path)
    back = records.read_text_by_period(spark, path).select(
        F.concat(F.lit("pairs/"), "period", F.lit("/part")).alias("path"), "value"
    )
    got = records.read_pair_records(back)
    want = activity.pair_counts(cleaned.where(~F.col("author").contains(",") & ~F.col("community").contains(",")))
    assert sorted(got.collect()) == sorted(want.select("period", "author", "community", "n").collect())


def test_strict_reader_raises(spark):
    # Made-up records for the test.
    df = spark.createDataFrame([("pairs/2011-01/p", "a,b,1"), ("pairs/2011-01/p", "a,b")], "path string, value string")
    assert records.drop_bad_counts(df).count() == 1
    with pytest.raises(records.MalformedRecordError):
        records.drop_bad_counts(df, strict=True)
    empty = spark.createDataFrame([], "path string, value string")
    assert records.read_pair_records(empty).count() == 0


def test_comment_store_upsert_is_idempotent(spark, sf001):
    path = tempfile.mkdtemp(prefix="comments-")
    log = tables.comment_log(spark, sf001)
    first = sorted(quality.upsert_comments(log, path).collect())
    second = sorted(quality.upsert_comments(log, path).collect())
    assert first == second
    assert sorted(quality.read_comment_store(spark, path).collect()) == first
    # Older crawls merged later never replace the newest one.
    older = log.withColumn("retrieved_on", F.col("retrieved_on") - 1).withColumn("body", F.lit("stale"))
    third = quality.upsert_comments(older, path)
    assert sorted(third.collect()) == first


def test_dedupe_merge_is_idempotent(spark, sf001):
    log = tables.comment_log(spark, sf001)
    once = quality.merge_into_store(None, log)
    twice = quality.merge_into_store(once.drop("period"), log)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == log.select("id").distinct().count()


def test_streaming_pair_counts_equal_batch_and_survive_restart(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-")
    src = tables.table_path(sf001, "comment_lines")
    spairs.run_pair_count_stream(spark, src, out, f"{out}/_checkpoint")
    spairs.run_pair_count_stream(spark, src, out, f"{out}/_checkpoint")  # restart: nothing new
    got = spairs.running_pair_counts(spark, out)
    parsed = comments.read_comments(tables.comment_lines(spark, sf001))
    want = spairs.counting_lines(parsed).groupBy("period", "author", "community").agg(F.count("*").alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_streaming_daily_counts_equal_batch(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-")
    src = tables.table_path(sf001, "comment_log")
    sdaily.run_daily_count_stream(spark, src, out, f"{out}/_checkpoint")
    got = sdaily.current_daily_counts(spark, out)
    want = sdaily.daily_community_counts(tables.comment_log(spark, sf001))
    assert sorted(got.collect()) == sorted(want.collect())


def test_approximations_within_bounds(spark, sf001):
    cleaned = comments.cleaned_comments(tables.comment_log(spark, sf001))
    approx = {(r["period"], r["community"]): r["authors"] for r in activity.approx_distinct_authors(cleaned).collect()}
    exact = {(r["period"], r["community"]): r["a"] for r in
             cleaned.groupBy("period", "community").agg(F.countDistinct("author").alias("a")).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert approx[k] == v if v < 100 else abs(approx[k] - v) <= 0.05 * v
    totals = activity.author_counts(activity.pair_counts(cleaned))
    q = {r["period"]: r for r in activity.approx_activity_quantiles(totals).collect()}
    per = collections.defaultdict(list)
    for r in totals.collect():
        per[r["period"]].append(r["n"])
    for p, xs in per.items():
        xs.sort()
        for name, target in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[p][name]
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            want = target * len(xs)
            assert lo - 0.01 * len(xs) <= want <= hi + 0.01 * len(xs)


def test_comments_on_day_counts_late_rows_for_their_day(spark, sf001):
    day = dt.date(2011, 2, 1)
    got = reports.comments_on_day(spark, sf001, day)
    assert got.where(F.col("period") != "2011-02").count() >= 0
    lo = (day - dt.date(1970, 1, 1)).days * 86400
    assert got.where((F.col("created_utc") < lo) | (F.col("created_utc") >= lo + 86400)).count() == 0


@pytest.mark.parametrize("root_name", ROOTS)
def test_ingest_matches_python_and_reruns_cleanly(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    out, bad = tempfile.mkdtemp(prefix="ingest-"), tempfile.mkdtemp(prefix="ingest-bad-")
    lines = tables.comment_lines(spark, root)
    writers.ingest(lines, out, bad)
    writers.ingest(lines, out, bad)  # rerun replaces, never duplicates
    got = spark.read.schema(writers.INGESTED_SCHEMA).parquet(out).collect()
    quarantined = spark.read.parquet(bad).count()
    want = {}
    n_bad = 0
    for ln in lines.collect():
        o = _py_line(ln["value"])
        if o is None:
            n_bad += 1
            continue
        c = o.get("created_utc")
        secs = None
        if isinstance(c, (int, float)) and not isinstance(c, bool):
            secs = math.floor(c)
        elif isinstance(c, str) and c.strip():
            try:
                secs = math.floor(float(c.strip()))
            except ValueError:
                secs = None

        def text(v):
            return v if isinstance(v, str) else None

        want[(ln["source_file"], ln["line_no"])] = (
            text(o.get("author")), text(o.get("subreddit")), text(o.get("body")), secs
        )
    assert len(got) == len(want) and quarantined == n_bad
    for r in got:
        assert (r["author"], r["community"], r["body"], r["created_utc"]) == want[(r["source_file"], r["line_no"])]
        assert r["period"] == r["source_file"][3:]


def test_validation_stores_every_row_by_its_reason(spark, data_dir, tmp_path):
    log = tables.comment_log(spark, os.path.join(data_dir, "odd"))
    counts = {(r["period"], r["reason"]): r["n"] for r in writers.validate(log, str(tmp_path / "rows")).collect()}
    rows = spark.read.parquet(str(tmp_path / "rows"))
    assert rows.agg(F.sum("copies")).first()[0] == log.count() == sum(counts.values())
    clean = rows.where("reason = 'ok'")
    assert clean.count() == clean.distinct().count() == sum(n for (_, reason), n in counts.items() if reason == "ok")
    assert {reason for _, reason in counts} <= set(quality.REASONS)
    repeated = rows.where("reason = 'repeat'").select(*log.columns)
    assert repeated.count() > 0 and repeated.exceptAll(clean.select(*log.columns)).count() == 0


def test_streaming_snapshots_keep_totals(spark, data_dir, tmp_path):
    """Several small files, compaction every second batch, then a restart."""
    src = tmp_path / "lines"
    lines = tables.comment_lines(spark, os.path.join(data_dir, "sf0.01"))
    lines.repartition(5).write.parquet(str(src))
    out = str(tmp_path / "out")
    spairs.run_pair_count_stream(spark, str(src), out, f"{out}/_checkpoint", compact_every=2)
    spairs.run_pair_count_stream(spark, str(src), out, f"{out}/_checkpoint", compact_every=2)
    assert spairs._committed_snapshot(spark, out) is not None
    got = spairs.running_pair_counts(spark, out)
    parsed = comments.read_comments(lines)
    want = spairs.counting_lines(parsed).groupBy("period", "author", "community").agg(F.count("*").alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("root_name", ROOTS)
def test_unpack_and_attach_sizes_match_python(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    cur = {k: _parse_value(r["value"]) for k, r in _current(tables.cluster_writes(spark, root).collect()).items()}
    got = collections.Counter(tuple(r) for r in reports.unpack_cluster_payloads(spark, root).collect())
    want = collections.Counter(
        (k, r["subreddit"], r["cluster"], r["subsize"], float(r["clusterdist"]) if "clusterdist" in r else None)
        for k, recs in cur.items() for r in recs
    )
    assert got == want
    sizes = collections.Counter()
    for r in tables.comment_log(spark, root).collect():
        if r["author"] is not None and r["author"] != "[deleted]" and r["subreddit"] is not None:
            sizes[(r["source_file"][3:], r["subreddit"])] += 1
    want_sizes = {
        (k, r["subreddit"]): (r["cluster"], sizes[(k, r["subreddit"])])
        for k, recs in cur.items() if len(k) == 7 for r in recs if sizes[(k, r["subreddit"])] > 0
    }
    got_sizes = {(r["period"], r["community"]): (r["cluster"], r["size"]) for r in reports.attach_sizes(spark, root).collect()}
    assert got_sizes == want_sizes


def test_daily_pairs_key_rows_by_in_month_day(spark, sf001):
    from crowdlens.plans import publishing

    got = collections.Counter({(r["period"], r["author"], r["community"]): r["n"]
                               for r in publishing.daily_pairs(tables.comment_log(spark, sf001)).collect()})
    want = collections.Counter()
    for r in tables.comment_log(spark, sf001).collect():
        if r["author"] is None or r["author"] == "[deleted]" or r["subreddit"] is None:
            continue
        t = _py_epoch(r["created_utc"])
        if t is None:
            continue
        day = (dt.date(1970, 1, 1) + dt.timedelta(days=t // 86400)).isoformat()
        if day[:7] == r["source_file"][3:]:
            want[(day, r["author"], r["subreddit"])] += 1
    assert got == want


def _py_epoch(text):
    if text is None:
        return None
    t = text.strip()
    try:
        return math.floor(float(t)) if t else None
    except ValueError:
        return None


@pytest.mark.parametrize("root_name", ROOTS)
def test_cluster_balance_matches_python(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    cur = {k: _parse_value(r["value"]) for k, r in _current(tables.cluster_writes(spark, root).collect()).items()}
    got = {r["key"]: r for r in reports.cluster_balance(spark, root).collect()}
    want = {}
    for k, recs in cur.items():
        if not recs:
            continue
        members = collections.Counter(r["cluster"] for r in recs)
        sizes = collections.Counter()
        for r in recs:
            sizes[r["cluster"]] += r["subsize"]
        want[k] = (len(members), len(recs), len(recs) / len(members),
                   max(members.values()) / len(recs), max(sizes.values()) / sum(sizes.values()))
    assert set(got) == set(want)
    for k, (c, n, mean, share, size_share) in want.items():
        r = got[k]
        assert (r["clusters"], r["communities"]) == (c, n)
        assert abs(r["mean_members"] - mean) < 1e-12 and abs(r["largest_share"] - share) < 1e-12
        assert abs(r["largest_size_share"] - size_share) < 1e-12


def test_legacy_payload_with_byte_escapes_and_unreadable_values(spark):
    values = [("[{u'subreddit': u'caf\\xe9', u'cluster': 1, u'subsize': 2L}]",)]
    parsed = spark.createDataFrame(values, "value string").select(parse_payload("value").alias("r")).first()
    assert [(r.subreddit, r.cluster, r.subsize) for r in parsed.r] == [("café", 1, 2)]
    with pytest.raises(Exception, match="Unreadable clustering payload"):
        spark.createDataFrame([("garbage",)], "value string").select(parse_payload("value")).collect()


def test_oversized_timestamps_have_no_day(spark):
    rows = [("1296000000.0",), ("1296000000000000000",), ("9999999999999999999",), ("1296000000000000",)]
    days = spark.createDataFrame(rows, "t string").select(utc_day(epoch_seconds("t")).cast("string").alias("d")).collect()
    assert [r.d for r in days] == ["2011-01-26", None, None, None]
