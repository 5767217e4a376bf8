"""Jobs that write tables or text files, then return what they wrote.

Every output goes under the session's shared checkpoint folder in a fresh
run folder (or under a path the caller passes to the underlying functions).
Text outputs use one folder per period with dynamic partition overwrite, so
rerunning a period replaces exactly that period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.histories import history_name_is_safe, render_history
from crowdlens.operators import activity, quality
from crowdlens.plans import tables
from crowdlens.session import cut_lineage, scratch_path, stage_table
from crowdlens.sources import comments, records


def validate(log: DataFrame, path: str) -> DataFrame:
    """Store every distinct row by the first rule it breaks, and return (period, reason, n).

    The table at ``path`` is partitioned by reason and period: its ``ok`` part
    is the clean log, the other parts are what was set aside.  ``copies`` says
    how many equal rows a stored row stands for.
    """
    classified = quality.classify_comments(log)
    classified.write.mode("overwrite").partitionBy("reason", "period").parquet(path)
    return quality.validation_counts(log.sparkSession.read.schema(classified.schema).parquet(path))


def validate_comments(spark: SparkSession, root: str) -> DataFrame:
    """Counts of rows by the first rule they break; all rows are stored by that rule."""
    return validate(tables.comment_log(spark, root), scratch_path(spark, "validated"))


def write_pair_records(spark: SparkSession, root: str) -> DataFrame:
    """``author,community,1`` per cleaned comment, one text folder per period."""
    cleaned = comments.cleaned_comments(tables.comment_log(spark, root))
    lines, set_aside = records.pair_record_lines(cleaned)
    out = scratch_path(spark, "pairs")
    records.write_text_by_period(lines, out)
    set_aside.write.mode("overwrite").parquet(scratch_path(spark, "pairs-set-aside"))
    return records.read_text_by_period(spark, out).select("period", "value")


def history_lines(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines, set_aside): one (period, author, value) line per author.

    Pairs whose author or community contains a history separator would make
    the line ambiguous; they are set aside and the rest of the author's
    entries are written.
    """
    safe = history_name_is_safe(F.col("author")) & history_name_is_safe(F.col("community"))
    hist = activity.author_histories(pairs.where(safe))
    lines = hist.select("period", "author", render_history("author", "entries").alias("value"))
    return lines, pairs.where(~safe)


def write_histories(spark: SparkSession, root: str) -> DataFrame:
    """Writes one history line per author and month; returns the lines."""
    pairs = activity.pair_counts(comments.cleaned_comments(tables.comment_log(spark, root)))
    lines, set_aside = history_lines(pairs)
    staged = stage_table(lines, "histories-lines")
    records.write_text_by_period(staged, scratch_path(spark, "histories"))
    set_aside.write.mode("overwrite").parquet(scratch_path(spark, "histories-set-aside"))
    return staged


def write_moments(spark: SparkSession, root: str) -> DataFrame:
    """Writes tab-separated community moments per month; returns the lines.

    Communities whose name would break the line format are stored apart.
    """
    pairs = activity.pair_counts(comments.cleaned_comments(tables.comment_log(spark, root)))
    moments = cut_lineage(activity.community_moments(pairs))
    moments.where(~records.moment_line_safe()).write.parquet(scratch_path(spark, "moments-set-aside"))
    staged = stage_table(records.render_moments(moments), "moments-lines")
    records.write_text_by_period(staged, scratch_path(spark, "moments"))
    return staged


def histories_and_moments(pairs: DataFrame, history_path: str, moments_path: str) -> DataFrame:
    """Write history lines and moment lines per period; return the moments.

    Both outputs come from the one pair table, so the second counting step
    needs no round trip through the history files.  Empty input writes
    empty outputs.  Pairs and moments whose names would break the line
    formats are stored as Parquet, in folders named after the outputs with
    ``-set-aside`` added.
    """
    pairs = cut_lineage(pairs)
    lines, set_aside = history_lines(pairs)
    records.write_text_by_period(stage_table(lines, "histories-lines"), history_path)
    set_aside.write.mode("overwrite").parquet(f"{history_path}-set-aside")
    return store_moments(activity.community_moments(pairs), moments_path)


def store_moments(moments: DataFrame, path: str) -> DataFrame:
    """Write moments as text lines per period, those unsafe to write beside them; return all."""
    moments = cut_lineage(moments)
    moments.where(~records.moment_line_safe()).write.mode("overwrite").parquet(f"{path}-set-aside")
    records.write_text_by_period(records.render_moments(moments), path)
    return moments


def moments_from_histories(spark: SparkSession, root: str) -> DataFrame:
    """The second counting step on stored history lines: writes and returns community moments per month."""
    lines = tables.text_records(spark, root, "history_records")
    return store_moments(records.moments_from_histories(lines), scratch_path(spark, "moments-of-histories"))


def history_moments(spark: SparkSession, root: str) -> DataFrame:
    """The two counting steps over the whole log taken as one input."""
    cleaned = comments.cleaned_comments(tables.comment_log(spark, root)).withColumn(
        "period", F.lit("all")
    )
    moments = histories_and_moments(
        activity.pair_counts(cleaned),
        scratch_path(spark, "all-histories"),
        scratch_path(spark, "all-moments"),
    )
    return moments.select("community", "total", "sum_sq")


def monthly_history_moments(spark: SparkSession, root: str) -> DataFrame:
    """The two counting steps for every month in one pass."""
    pairs = activity.pair_counts(comments.cleaned_comments(tables.comment_log(spark, root)))
    return histories_and_moments(
        pairs, scratch_path(spark, "monthly-histories"), scratch_path(spark, "monthly-moments")
    )


def ingest(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Load JSON-lines dumps into a comments table partitioned by period.

    Valid lines become typed rows; invalid ones go to the quarantine table
    with their file, line number and text.  Each write reads the lines anew, so
    no copy of the whole dump is stored.  Both replace only the periods being
    loaded, so rerunning or restarting a load leaves no duplicates.
    """
    parsed = comments.parse_dump_lines(lines)
    period = comments.period_of().alias("period")
    good = parsed.where("good").select(
        period,
        "source_file",
        "line_no",
        comments.string_field("author").alias("author"),
        comments.string_field("subreddit").alias("community"),
        comments.string_field("body").alias("body"),
        comments.created_seconds().alias("created_utc"),
    )
    bad = parsed.where(~F.col("good")).select(period, "source_file", "line_no", F.col("value").alias("text"))
    for df, path in ((good, table_path), (bad, quarantine_path)):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", records.MAX_RECORDS_PER_FILE)
            .partitionBy("period")
            .parquet(path)
        )


INGESTED_SCHEMA = (
    "source_file string, line_no bigint, author string, community string, body string, "
    "created_utc bigint, period string"
)


def ingest_archive(spark: SparkSession, root: str) -> DataFrame:
    """Loads the raw dumps into a comments table partitioned by month; returns the table."""
    out = scratch_path(spark, "comments")
    ingest(tables.comment_lines(spark, root), out, scratch_path(spark, "comments-quarantine"))
    return spark.read.schema(INGESTED_SCHEMA).parquet(out).select(
        "period", "source_file", "line_no", "author", "community", "body", "created_utc"
    )
