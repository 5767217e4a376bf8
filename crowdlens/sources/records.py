"""Text records exchanged by the counting steps.

* pair records: ``author,community,count`` (comma separated)
* community records: ``community<TAB>count``
* history lines: ``author [ c1=n1, c2=n2 ]``
* moments: ``community<TAB>total<TAB>sum_sq``

Each text table carries a ``path`` such as ``pairs/YYYY-MM/part-00000``;
the period is its middle segment.  Readers drop malformed records (or fail
on the first in strict mode); writers set aside names that would make a
record ambiguous and write one folder per period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.columns import parse_integer, path_segment, strip_space
from crowdlens.functions.histories import history_is_whole, parse_history
from crowdlens.operators.activity import community_moments


# Upper bound on lines per output file, so that no file grows with a month.
MAX_RECORDS_PER_FILE = 5_000_000


class MalformedRecordError(ValueError):
    """Raised by strict readers on the first record that does not parse."""


def _split_record(value: Column, sep: str, fields: int) -> tuple[Column, Column]:
    """(parts, valid) for a record trimmed of white space at both ends."""
    line = strip_space(value)
    parts = F.split(line, sep, -1)
    count = parse_integer(F.element_at(parts, F.lit(fields)))
    valid = (F.size(parts) == fields) & count.isNotNull()
    return parts, valid


def _record_period(records: DataFrame) -> Column:
    """The ``period`` column of files read by folder, else the middle segment of ``path``."""
    return F.col("period") if "period" in records.columns else path_segment("path", 2)


def parse_count_records(records: DataFrame, sep: str, fields: int) -> DataFrame:
    """Parse ``key…,count`` records; adds ``period``, ``parts``, ``n`` and ``valid``."""
    parts, valid = _split_record(F.col("value"), sep, fields)
    return records.select(
        _record_period(records).alias("period"),
        "value",
        parts.alias("parts"),
        parse_integer(F.element_at(parts, F.lit(fields))).alias("n"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def _check_strict(parsed: DataFrame) -> None:
    bad = parsed.where(~F.col("valid")).select("value").limit(1).collect()
    if bad:
        raise MalformedRecordError(f"malformed record: {bad[0]['value']!r}")


def drop_bad_counts(pair_records: DataFrame, strict: bool = False) -> DataFrame:
    """Valid ``author,community,count`` records, one row per line, repeats kept."""
    parsed = parse_count_records(pair_records, ",", 3)
    if strict:
        _check_strict(parsed)
    return parsed.where("valid").select(
        "period",
        F.col("parts")[0].alias("author"),
        F.col("parts")[1].alias("community"),
        "n",
    )


def read_pair_records(pair_records: DataFrame, strict: bool = False) -> DataFrame:
    """Totals of valid pair records per (period, author, community)."""
    return (
        drop_bad_counts(pair_records, strict)
        .groupBy("period", "author", "community")
        .agg(F.sum("n").alias("n"))
    )


def community_count_records(community_records: DataFrame, strict: bool = False) -> DataFrame:
    """Valid ``community<TAB>count`` records, one row per line."""
    parsed = parse_count_records(community_records, "\t", 2)
    if strict:
        _check_strict(parsed)
    return parsed.where("valid").select(
        "period", F.col("parts")[0].alias("community"), "n"
    )


def moments_from_records(community_records: DataFrame, strict: bool = False) -> DataFrame:
    """Second counting step: per (period, community) the sum and sum of squares."""
    return (
        community_count_records(community_records, strict)
        .groupBy("period", "community")
        .agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.col("n")).alias("sum_sq"))
    )


def parse_histories(history_records: DataFrame) -> DataFrame:
    """One row per usable history line: period, author, entries in line order."""
    h = parse_history(F.col("value"))
    return (
        history_records.select(_record_period(history_records).alias("period"), h.alias("h"))
        .where(F.col("h").isNotNull())
        .select("period", "h.author", "h.entries")
    )


def read_histories(history_records: DataFrame, strict: bool = False) -> DataFrame:
    """One (period, author, community, n) row per usable entry of a usable line.

    With ``strict`` the first unusable line or entry raises an error.
    """
    if strict:
        _check_strict(history_records.select("value", history_is_whole("value").alias("valid")))
    return parse_histories(history_records).select(
        "period", "author", F.inline("entries")
    )


def moments_from_histories(history_records: DataFrame, strict: bool = False) -> DataFrame:
    """Per (period, community) the sum and sum of squares of the counts in history lines.

    Every entry is squared by itself, also where an author has several lines.
    """
    return community_moments(read_histories(history_records, strict))


# --- writers --------------------------------------------------------------


def pair_record_lines(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, set_aside): ``author,community,1`` per cleaned comment.

    Names containing a comma would split into extra fields, so those
    comments are set aside instead of written.
    """
    safe = ~(F.col("author").contains(",") | F.col("community").contains(","))
    records = cleaned.where(safe).select(
        "period", F.concat_ws(",", "author", "community", F.lit("1")).alias("value")
    )
    return records, cleaned.where(~safe)


def has_line_break(text: str | Column = "value") -> Column:
    """Such a text would come back from a file as several lines."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).rlike("[\\n\\r]")


def write_text_by_period(lines: DataFrame, path: str) -> None:
    """Write ``value`` text lines under ``path/period=YYYY-MM/``.

    Records with a line break inside can't stand in such files; they go to a
    Parquet table in a folder named after ``path`` with ``-broken`` added.
    ``lines`` is read twice, so it should be a stored table.

    Dynamic partition overwrite replaces only the periods being written, so
    rerunning one month leaves the others untouched.  Every task writes its
    own files into each period folder: a month is never funnelled through
    one task.
    """
    records = lines.select("value", "period")
    for part, kind, folder in (
        (records.where(~has_line_break()), "text", path),
        (records.where(has_line_break()), "parquet", f"{path}-broken"),
    ):
        (
            part.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy("period")
            .format(kind)
            .save(folder)
        )


def read_text_by_period(spark: SparkSession, path: str) -> DataFrame:
    """All records written by :func:`write_text_by_period`, ready for the record readers."""
    schema = "value string, period string"
    return spark.read.schema(schema).text(path).unionByName(spark.read.schema(schema).parquet(f"{path}-broken"))


def community_count_lines(entries: DataFrame) -> DataFrame:
    """``community<TAB>count`` per history entry: the input of the second counting step.

    ``entries`` is (period, author, community, n), e.g. from
    :func:`read_histories`; communities containing a tab or line break are
    left out.
    """
    return entries.where(moment_line_safe()).select(
        "period", F.concat_ws("\t", "community", F.col("n").cast("string")).alias("value")
    )


def moment_line_safe(community: str = "community") -> Column:
    c = F.col(community)
    return ~(c.contains("\t") | c.contains("\n") | c.contains("\r"))


def render_moments(moments: DataFrame) -> DataFrame:
    """``community<TAB>total<TAB>sum_sq`` lines for communities safe to write."""
    return moments.where(moment_line_safe()).select(
        "period",
        "community",
        F.concat_ws(
            "\t", "community", F.col("total").cast("string"), F.col("sum_sq").cast("string")
        ).alias("value"),
    )
