"""Ready-to-run reports over a data root holding the comment tables.

Each function takes (spark, root) — ``root`` is a folder with
``comment_log.parquet``, ``comment_lines.parquet``, ``pair_records.parquet``,
``history_records.parquet``, ``community_records.parquet`` and
``cluster_writes.parquet`` — and returns a DataFrame.  They read whole
tables; the building blocks they compose live in :mod:`crowdlens.operators`
and :mod:`crowdlens.sources`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.columns import is_clean, next_period, period_of
from crowdlens.functions.histories import render_history
from crowdlens.operators import activity, calendar, quality, text
from crowdlens.plans import tables
from crowdlens.session import scratch_path
from crowdlens.sources import comments, records, store


def _cleaned(spark: SparkSession, root: str, with_text: bool = False) -> DataFrame:
    return comments.cleaned_comments(tables.comment_log(spark, root), with_text=with_text)


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return activity.pair_counts(_cleaned(spark, root))


def _single(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned comments as a pair table with one row each.

    Sums by community or author then take a single shuffle.
    """
    return _cleaned(spark, root).withColumn("n", F.lit(1))


# --- counts, histories, moments ------------------------------------------


def pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned comments per month, author and community: the weighted author-community graph."""
    return _pairs(spark, root).select("period", "community", "author", "n")


def community_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned comments per month and community."""
    return _cleaned(spark, root).groupBy("period", "community").agg(F.count("*").alias("n"))


def author_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned comments per month and author."""
    return _cleaned(spark, root).groupBy("period", "author").agg(F.count("*").alias("n"))


def community_histories(spark: SparkSession, root: str) -> DataFrame:
    """Per month and community, its authors with their comment counts, sorted by author."""
    return activity.community_histories(_pairs(spark, root))


def author_histories(spark: SparkSession, root: str) -> DataFrame:
    """Per month and author, the communities they posted in with counts, sorted by community."""
    return activity.author_histories(_pairs(spark, root))


def community_moments(spark: SparkSession, root: str) -> DataFrame:
    """Per month and community, the sum and sum of squares of its authors' comment counts."""
    return activity.community_moments(_pairs(spark, root))


def active_community_moments(spark: SparkSession, root: str, more_than: int = 900) -> DataFrame:
    """Moments of the communities with more than ``more_than`` cleaned comments in a month."""
    return activity.active_community_moments(_pairs(spark, root), more_than)


def activity_summary(
    spark: SparkSession, root: str, community_min: int = 900, author_min: int = 300
) -> DataFrame:
    """Per month, the distinct counts the strict clustering reports."""
    return activity.activity_summary(_pairs(spark, root), community_min, author_min)


def cleaning_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per month, rows before and after removing deleted or missing authors, and authors left."""
    log = tables.comment_log(spark, root).select(period_of().alias("period"), "author")
    return activity.cleaning_summary(log)


# --- cleaning and projection ----------------------------------------------


def drop_deleted(spark: SparkSession, root: str) -> DataFrame:
    """Every log row whose author is present and not the removed-author marker."""
    return comments.drop_deleted(tables.comment_log(spark, root))


def project_comments(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned comments reduced to period, author, community, body and created_utc."""
    return comments.project_comments(tables.comment_log(spark, root))


def scan_periods(spark: SparkSession, root: str, periods: list[str] | None = None) -> DataFrame:
    """Rows of the chosen months (all when None), reading only those months' rows."""
    return comments.scan_periods(tables.comment_log(spark, root), periods)


def with_period(spark: SparkSession, root: str) -> DataFrame:
    """Each row's id and dump file with the month taken from the file name."""
    return comments.with_period(tables.comment_log(spark, root))


def active_communities(spark: SparkSession, root: str, more_than: int = 900) -> DataFrame:
    """Communities with more than ``more_than`` cleaned comments in a month."""
    return activity.active_communities(_single(spark, root), more_than)


def active_authors(spark: SparkSession, root: str, more_than: int = 5) -> DataFrame:
    """Authors with more than ``more_than`` cleaned comments in a month, over all communities."""
    return activity.active_authors(_single(spark, root), more_than)


def active_authors_within(
    spark: SparkSession, root: str, community_min: int = 900, more_than: int = 300
) -> DataFrame:
    """Authors with more than ``more_than`` cleaned comments inside the month's active communities."""
    pairs = _pairs(spark, root)
    active = activity.active_communities(pairs, community_min)
    return activity.active_authors_within(pairs, active, more_than)


def restrict_to_active(spark: SparkSession, root: str, community_min: int = 900) -> DataFrame:
    """Cleaned comments posted in the month's active communities."""
    cleaned = _cleaned(spark, root)
    active = activity.active_communities(activity.pair_counts(cleaned), community_min)
    return activity.restrict_to_active(cleaned, active).select("period", "author", "community")


# --- ranks ----------------------------------------------------------------


def top_authors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most active authors of each month."""
    return activity.top_authors(_single(spark, root), k)


def top_pairs(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` heaviest author-community pairs of each month."""
    return activity.top_pairs(_pairs(spark, root), k)


def preview_pairs(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The first ``k`` monthly pair counts in (period, author, community) order."""
    return activity.preview(
        _pairs(spark, root).select("period", "author", "community", "n"),
        ["period", "author", "community"],
        k,
    )


def monthly_activity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each community's cleaned comment count."""
    log = tables.comment_log(spark, root)
    counts = activity.community_counts(activity.pair_counts(comments.cleaned_comments(log)))
    present = log.select(period_of().alias("period")).distinct()
    return activity.monthly_activity_trend(counts, present)


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per month and community (HyperLogLog sketches)."""
    return activity.approx_distinct_authors(_cleaned(spark, root))


def approx_activity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-author monthly activity."""
    return activity.approx_activity_quantiles(activity.author_counts(_pairs(spark, root)))


# --- words ----------------------------------------------------------------


def _bodies(spark: SparkSession, root: str) -> DataFrame:
    log = tables.comment_log(spark, root)
    return log.where(is_clean()).select("id", "retrieved_on", "body")


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per space-separated token of every cleaned comment body, with its position."""
    return text.tokenize(_bodies(spark, root), ["id", "retrieved_on"])


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each token over all cleaned comment bodies."""
    return text.word_counts(_bodies(spark, root))


def word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total and distinct token counts over all cleaned comment bodies."""
    return text.word_totals(text.word_counts(_bodies(spark, root)))


def top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens."""
    return text.top_words(text.word_counts(_bodies(spark, root)), k)


# --- days -----------------------------------------------------------------


def with_day(spark: SparkSession, root: str) -> DataFrame:
    """Each row's UTC day from its timestamp (null when unparseable)."""
    return calendar.with_day(tables.comment_log(spark, root))


def period_days(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day of each month present in the log."""
    log = tables.comment_log(spark, root)
    return calendar.period_days(log.select(period_of().alias("period")))


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned comments on each day of each month, zero for empty days."""
    log = tables.comment_log(spark, root)
    periods = log.select(period_of().alias("period"))
    cleaned = comments.cleaned_comments(log, with_text=True)
    return calendar.daily_counts(cleaned, periods)


def comments_on_day(
    spark: SparkSession, root: str, day: _dt.date = _dt.date(2011, 1, 15)
) -> DataFrame:
    """Cleaned comments whose timestamp falls on UTC ``day``, whatever their file."""
    return calendar.comments_on_day(tables.comment_log(spark, root), day)


# --- quality --------------------------------------------------------------


def dedupe_comments(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the whole log into a fresh comment store and return its content."""
    stored = quality.upsert_comments(tables.comment_log(spark, root), scratch_path(spark, "comment-store"))
    return stored.select(period_of().alias("period"), *stored.columns)


def late_comments(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose timestamp lies before or after the month of their dump file."""
    return quality.late_comments(tables.comment_log(spark, root))


# --- raw dumps ------------------------------------------------------------


def read_comments(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw dump line with the comment fields, malformed lines flagged."""
    return comments.read_comments(tables.comment_lines(spark, root))


def extract_comment_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed comment fields of the raw dump lines that are JSON objects."""
    return comments.extract_comment_fields(tables.comment_lines(spark, root))


# --- text records ---------------------------------------------------------


def drop_bad_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid ``author,community,count`` records, one row per line."""
    return records.drop_bad_counts(tables.text_records(spark, root, "pair_records"))


def read_pair_records(spark: SparkSession, root: str) -> DataFrame:
    """Totals of valid pair records per month, author and community."""
    return records.read_pair_records(tables.text_records(spark, root, "pair_records"))


def format_histories(spark: SparkSession, root: str) -> DataFrame:
    """Canonical history lines rendered from pair-record totals."""
    totals = records.read_pair_records(tables.text_records(spark, root, "pair_records"))
    hist = activity.author_histories(totals)
    return hist.select("period", "author", render_history("author", "entries").alias("value"))


def parse_histories(spark: SparkSession, root: str) -> DataFrame:
    """Each usable history line as an author and its ordered entries."""
    return records.parse_histories(tables.text_records(spark, root, "history_records"))


def read_histories(spark: SparkSession, root: str) -> DataFrame:
    """One row per usable entry of every usable history line."""
    return records.read_histories(tables.text_records(spark, root, "history_records"))


def moments_from_records(spark: SparkSession, root: str) -> DataFrame:
    """Second counting step: per month and community, sum and sum of squares of the counts."""
    return records.moments_from_records(tables.text_records(spark, root, "community_records"))


# --- published store ------------------------------------------------------


def current_cluster_store(spark: SparkSession, root: str) -> DataFrame:
    """The latest write of each key of the published-results log."""
    return store.current_values(tables.cluster_writes(spark, root))


def unpack_cluster_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of each key's current published value."""
    return store.current_records(tables.cluster_writes(spark, root))


def cluster_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each key's current published value rewritten as canonical JSON."""
    return store.canonical_values(tables.cluster_writes(spark, root))


def cluster_members(spark: SparkSession, root: str) -> DataFrame:
    """Which communities share a cluster, per key, from the current values."""
    return store.cluster_members(tables.cluster_writes(spark, root))


def attach_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Each published community with its cluster and its month's comment count."""
    recs = store.current_records(tables.cluster_writes(spark, root)).where(
        F.col("key").rlike(store.MONTH_KEY)
    )
    sizes = activity.community_counts(_single(spark, root))
    return recs.join(
        sizes,
        (recs["key"] == sizes["period"]) & (recs["subreddit"] == sizes["community"]),
        "inner",
    ).select("period", "community", "cluster", F.col("n").alias("size"))


def cluster_changes(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of consecutive months' published groupings.

    Pairs of communities are counted by cluster sizes (n choose 2 per
    cluster, or per cluster pair for ``together_both``); no pair of
    communities is ever materialised.
    """
    writes = tables.cluster_writes(spark, root)
    recs = (
        store.current_records(writes)
        .where(F.col("key").rlike(store.MONTH_KEY))
        .select("key", "subreddit", "cluster")
    )
    months = store.current_values(writes).where(F.col("key").rlike(store.MONTH_KEY)).select("key")
    a = recs.select(
        F.col("key").alias("key_from"), "subreddit", F.col("cluster").alias("c_from")
    ).withColumn("key_to", next_period("key_from"))
    b = recs.select(F.col("key").alias("key_to"), "subreddit", F.col("cluster").alias("c_to"))
    common = a.join(b, ["key_to", "subreddit"], "inner")
    keys = months.select(
        F.col("key").alias("key_from"), next_period("key").alias("key_to")
    ).join(months.select(F.col("key").alias("key_to")), "key_to", "inner")

    def choose2(c: str) -> F.Column:
        return F.col(c) * (F.col(c) - 1) / 2

    by_from = common.groupBy("key_from", "key_to", "c_from").agg(F.count("*").alias("m"))
    by_to = common.groupBy("key_from", "key_to", "c_to").agg(F.count("*").alias("m"))
    by_both = common.groupBy("key_from", "key_to", "c_from", "c_to").agg(F.count("*").alias("m"))
    k2 = ["key_from", "key_to"]
    before = by_from.groupBy(*k2).agg(
        F.sum(choose2("m")).cast("bigint").alias("together_before"),
        F.sum("m").alias("common"),
    )
    after = by_to.groupBy(*k2).agg(F.sum(choose2("m")).cast("bigint").alias("together_after"))
    both = by_both.groupBy(*k2).agg(F.sum(choose2("m")).cast("bigint").alias("together_both"))
    out = keys.join(before, k2, "left").join(after, k2, "left").join(both, k2, "left")
    return out.select(
        "key_from",
        "key_to",
        F.coalesce("common", F.lit(0)).cast("bigint").alias("common"),
        F.coalesce("together_before", F.lit(0)).cast("bigint").alias("together_before"),
        F.coalesce("together_after", F.lit(0)).cast("bigint").alias("together_after"),
        F.coalesce("together_both", F.lit(0)).cast("bigint").alias("together_both"),
    )



# --- audience structure -----------------------------------------------------


def community_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month and community, the share of its authors who post there again the next month."""
    log = tables.comment_log(spark, root)
    pairs = activity.pair_counts(comments.cleaned_comments(log))
    present = log.select(period_of().alias("period")).distinct()
    return activity.community_retention(pairs, present)


def author_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per month, how many communities each author spreads over."""
    return activity.author_spread(_pairs(spark, root))


def author_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per month and community of origin, the share of authors who post nowhere the next month."""
    log = tables.comment_log(spark, root)
    pairs = activity.pair_counts(comments.cleaned_comments(log))
    present = log.select(period_of().alias("period")).distinct()
    return activity.author_churn(pairs, present)


def cluster_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per published key, how evenly its current grouping spreads communities and comments."""
    return store.cluster_balance(tables.cluster_writes(spark, root))
