"""Strict parsing of dump lines, and reading dump files from a folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crowdlens.plans import writers
from crowdlens.sources import comments

# Made-up lines for the test; most are deliberately broken.
BROKEN = [
    '{"author":"a"} {"author":"b"}',
    '{"author":"a"},{"author":"b"}',
    "{'author':'a'}",
    '{"author":"a\tb"}',
    '{"author":"a",}',
    '{"author":"a"}]',
    '{"author":"a"',
    '{"score":NaN}',
    '["a"]',
    "5",
    "",
    None,
]


def _parsed(spark, texts, parse=comments.read_comments):
    rows = [("RC_2011-01", i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, value string")
    return sorted(parse(df).collect(), key=lambda r: r["line_no"])


def test_only_single_json_objects_are_good(spark):
    assert all(r["bad"] for r in _parsed(spark, BROKEN))
    assert _parsed(spark, BROKEN, comments.extract_comment_fields) == []
    assert not any(r["bad"] for r in _parsed(spark, ["{}", ' \t{"author":"a"} \r', '{"author":"a","author":"b"}']))


def test_fields_are_read_at_top_level_with_their_type(spark):
    line = '{"media":{"created_utc":7,"author":"z"},"author":12,"body":"\\"author\\":\\"q\\"","created_utc":9}'
    (row,) = _parsed(spark, [line])
    assert (row["author"], row["body"], row["created_utc"], row["bad"]) == (None, '"author":"q"', "9", False)


@pytest.mark.parametrize(
    ("written", "text", "seconds"),
    [
        ("1.296e9", "1.296e9", 1_296_000_000),
        ("1296000000.50", "1296000000.50", 1_296_000_000),
        ("-0.5", "-0.5", -1),
        ('" 12.9 "', " 12.9 ", 12),
        ('"soon"', "soon", None),
        ("null", None, None),
        ("true", None, None),
        ("12345678901234567890123", "12345678901234567890123", None),
    ],
)
def test_created_time_as_written_and_in_seconds(spark, written, text, seconds):
    line = f'{{"created_utc": {written}, "score": 3.0}}'
    assert _parsed(spark, [line])[0]["created_utc"] == text
    fields = _parsed(spark, [line], comments.extract_comment_fields)[0]
    assert (fields["created_utc"], fields["score"]) == (seconds, 3)


def test_folder_of_dump_files_loads_by_file_name(spark, tmp_path):
    folder = tmp_path / "dumps"
    folder.mkdir()
    want = {}
    for month, n in (("2011-01", 3000), ("2011-02", 1)):
        texts = [f'{{"author":"a{i}","subreddit":"s","created_utc":{i}}}' for i in range(n)] + ["", "broken"]
        (folder / f"RC_{month}").write_text("\n".join(texts) + "\n")
        want |= {(f"RC_{month}", i + 1): t for i, t in enumerate(texts)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # several blocks a file
    try:
        lines = comments.read_dump_files(spark, str(folder))
        assert {(r["source_file"], r["line_no"]): r["value"] for r in lines.collect()} == want
        writers.ingest(lines, str(tmp_path / "table"), str(tmp_path / "bad"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    table = spark.read.schema(writers.INGESTED_SCHEMA).parquet(str(tmp_path / "table"))
    assert {r["period"]: r["n"] for r in table.groupBy("period").agg(F.count("*").alias("n")).collect()} == {"2011-01": 3000, "2011-02": 1}
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert sorted(r["text"] for r in bad.collect()) == ["", "", "broken", "broken"]
