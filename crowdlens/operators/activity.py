"""Activity counts over cleaned comments.

Every operator takes the cleaned-comment table (period, author, community,
...) or the pair table derived from it, and keeps ``period`` in every
grouping, join and ranking key so that many months run as one job.

Scale notes.  The pair table (period, author, community, n) is the central
table: every count below is a re-aggregation of it, and Spark's partial
aggregation collapses each hot community or author inside its map task
before the shuffle, so a community holding a third of all rows costs one
row per task, not a third of the data in one task.  Thresholded community
sets are small (bounded by the number of communities); joins to them are
left to adaptive execution, which broadcasts them only after measuring
their size and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions.columns import next_period, previous_period

# --- counts ---------------------------------------------------------------


def pair_counts(cleaned: DataFrame) -> DataFrame:
    """Cleaned comments per (period, author, community): the weighted graph."""
    return cleaned.groupBy("period", "author", "community").agg(F.count("*").alias("n"))


def community_counts(pairs: DataFrame) -> DataFrame:
    """Cleaned comments per (period, community)."""
    return pairs.groupBy("period", "community").agg(F.sum("n").alias("n"))


def author_counts(pairs: DataFrame) -> DataFrame:
    """Cleaned comments per (period, author)."""
    return pairs.groupBy("period", "author").agg(F.sum("n").alias("n"))


def community_moments(pairs: DataFrame) -> DataFrame:
    """Per (period, community): total = sum of n, sum_sq = sum of n squared."""
    return pairs.groupBy("period", "community").agg(
        F.sum("n").alias("total"), F.sum(F.col("n") * F.col("n")).alias("sum_sq")
    )


def _sorted_entries(key: str) -> F.Column:
    return F.array_sort(F.collect_list(F.struct(F.col(key), F.col("n"))))


def community_histories(pairs: DataFrame) -> DataFrame:
    """Per (period, community) the (author, n) entries sorted by author.

    The list holds one entry per distinct author, so its length is the
    community's audience, not its comment count.  The clustering jobs do not
    use it; they work on the long-form pair table instead.
    """
    return pairs.groupBy("period", "community").agg(_sorted_entries("author").alias("entries"))


def author_histories(pairs: DataFrame) -> DataFrame:
    """Per (period, author) the (community, n) entries sorted by community."""
    return pairs.groupBy("period", "author").agg(_sorted_entries("community").alias("entries"))


# --- thresholds -----------------------------------------------------------


def active_communities(pairs: DataFrame, more_than: int = 900) -> DataFrame:
    """(period, community, n) with strictly more than ``more_than`` comments."""
    return community_counts(pairs).where(F.col("n") > more_than)


def restrict_to_active(df: DataFrame, active: DataFrame) -> DataFrame:
    """Rows of ``df`` whose (period, community) is active: a semi-join."""
    return df.join(active.select("period", "community"), ["period", "community"], "left_semi")


def active_authors(pairs: DataFrame, more_than: int = 5) -> DataFrame:
    """(period, author, n) counted over all communities, n > ``more_than``."""
    return author_counts(pairs).where(F.col("n") > more_than)


def active_authors_within(
    pairs: DataFrame, active: DataFrame, more_than: int = 300
) -> DataFrame:
    """(period, author, n) counted inside active communities only."""
    return author_counts(restrict_to_active(pairs, active)).where(F.col("n") > more_than)


def active_community_moments(pairs: DataFrame, more_than: int = 900) -> DataFrame:
    """Moments of the communities with more than ``more_than`` comments."""
    return community_moments(pairs).where(F.col("total") > more_than)


# --- summaries ------------------------------------------------------------


def activity_summary(
    pairs: DataFrame, community_min: int = 900, author_min: int = 300
) -> DataFrame:
    """Distinct counts per period that the strict clustering reports.

    communities, active_communities, active_authors (authors with a comment
    in an active community) and feature_authors (authors kept as features).
    """
    sizes = community_counts(pairs)
    per_period = sizes.groupBy("period").agg(
        F.count("*").alias("communities"),
        F.count_if(F.col("n") > community_min).alias("active_communities"),
    )
    active = sizes.where(F.col("n") > community_min)
    within = author_counts(restrict_to_active(pairs, active))
    authors = within.groupBy("period").agg(
        F.count("*").alias("active_authors"),
        F.count_if(F.col("n") > author_min).alias("feature_authors"),
    )
    return per_period.join(authors, "period", "left").select(
        "period",
        "communities",
        "active_communities",
        F.coalesce("active_authors", F.lit(0)).cast("bigint").alias("active_authors"),
        F.coalesce("feature_authors", F.lit(0)).cast("bigint").alias("feature_authors"),
    )


def cleaning_summary(log_with_period: DataFrame, marker: str = "[deleted]") -> DataFrame:
    """Per period: rows before and after removing deleted or missing authors.

    ``authors`` is the number of distinct authors left.  Computed in two
    aggregation levels (period and author first) so that no distinct set is
    held whole in one task.
    """
    kept = F.col("author").isNotNull() & (F.col("author") != F.lit(marker))
    per_author = log_with_period.groupBy("period", "author").agg(
        F.count("*").alias("rows"), F.first(kept).alias("kept")
    )
    return per_author.groupBy("period").agg(
        F.sum("rows").alias("before"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("rows"))), F.lit(0)).alias("after"),
        F.count_if(F.col("kept")).alias("authors"),
    )


# --- ranks ----------------------------------------------------------------


def top_authors(pairs: DataFrame, k: int = 20) -> DataFrame:
    """Per period the ``k`` most active authors, ties by name; rank from 1.

    ``row_number`` under a ``rank <= k`` filter is planned as a window group
    limit, which keeps only k rows per period in each task before the
    shuffle.
    """
    w = Window.partitionBy("period").orderBy(F.desc("n"), F.asc("author"))
    return (
        author_counts(pairs)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("period", "rank", "author", "n")
    )


def top_pairs(pairs: DataFrame, k: int = 20) -> DataFrame:
    """Per period the ``k`` heaviest (author, community) pairs."""
    w = Window.partitionBy("period").orderBy(F.desc("n"), F.asc("author"), F.asc("community"))
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("period", "rank", "author", "community", "n")
    )


def preview(df: DataFrame, order_by: list[str], k: int = 20) -> DataFrame:
    """The first ``k`` rows in a fixed order (a global top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(k)


# --- trends and approximations --------------------------------------------


def monthly_activity_trend(counts: DataFrame, periods_present: DataFrame) -> DataFrame:
    """Month-over-month change of each community's count.

    ``counts`` is (period, community, n); ``periods_present`` lists every
    period with any log row.  prev_n is 0 when the community had no comment
    in the previous month and null when that month has no rows at all.
    """
    cur = counts.withColumn("prev_period", previous_period("period"))
    prev = counts.select(
        F.col("period").alias("prev_period"), "community", F.col("n").alias("prev_raw")
    )
    present = periods_present.select(F.col("period").alias("prev_period")).distinct().withColumn(
        "prev_present", F.lit(True)
    )
    j = cur.join(prev, ["prev_period", "community"], "left").join(present, "prev_period", "left")
    prev_n = F.when(F.col("prev_present"), F.coalesce("prev_raw", F.lit(0)).cast("bigint"))
    return j.select(
        "period",
        "community",
        "n",
        prev_n.alias("prev_n"),
        (F.col("n") - prev_n).alias("change"),
    )


def approx_distinct_authors(cleaned: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct authors per (period, community).

    A mergeable HyperLogLog sketch per group (relative standard error about
    0.8% at lg_config_k=14).  Small groups stay in the sketch's coupon-list
    mode, which counts them exactly (checked for groups under 100 authors).
    """
    return cleaned.groupBy("period", "community").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author", lg_config_k)).alias("authors")
    )


def approx_activity_quantiles(
    author_totals: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-author counts per period."""
    q = F.percentile_approx(F.col("n").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return author_totals.groupBy("period").agg(q.alias("q")).select(
        "period",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def community_retention(pairs: DataFrame, periods_present: DataFrame) -> DataFrame:
    """Share of a community's authors who post there again the next month.

    For each (period, community) whose next calendar month has log rows:
    authors = distinct authors in the month, returning = those of them with
    a comment in the same community the next month, retention =
    returning / authors.  The match is an equi-join on (month, community,
    author), so no author is paired with anyone but themselves.
    """
    cur = pairs.select("period", "community", "author").withColumn("next", next_period("period"))
    nxt = pairs.select(F.col("period").alias("next"), "community", "author").withColumn(
        "back", F.lit(1)
    )
    present = periods_present.select(F.col("period").alias("next")).distinct()
    j = cur.join(present, "next", "left_semi").join(nxt, ["next", "community", "author"], "left")
    return j.groupBy("period", "community").agg(
        F.count("*").alias("authors"),
        F.count("back").alias("returning"),
        (F.count("back") / F.count("*")).alias("retention"),
    )


def author_spread(pairs: DataFrame) -> DataFrame:
    """How many communities each author spreads over, per month.

    authors, single_community_authors (posting in exactly one community),
    mean_communities and max_communities per author.
    """
    per_author = pairs.groupBy("period", "author").agg(F.count("*").alias("c"))
    return per_author.groupBy("period").agg(
        F.count("*").alias("authors"),
        F.count_if(F.col("c") == 1).alias("single_community_authors"),
        F.avg("c").alias("mean_communities"),
        F.max("c").alias("max_communities"),
    )


def author_churn(pairs: DataFrame, periods_present: DataFrame) -> DataFrame:
    """Authors who post in no community the next month, per community of origin.

    For each (period, community) whose next calendar month has log rows:
    authors = distinct authors there, churned = those of them with no
    cleaned comment anywhere the next month, churn = churned / authors.
    """
    cur = pairs.select("period", "community", "author").withColumn("next", next_period("period"))
    present = periods_present.select(F.col("period").alias("next")).distinct()
    active_next = pairs.select(F.col("period").alias("next"), "author").distinct().withColumn(
        "stays", F.lit(1)
    )
    j = cur.join(present, "next", "left_semi").join(active_next, ["next", "author"], "left")
    churned = F.count("*") - F.count("stays")
    return j.groupBy("period", "community").agg(
        F.count("*").alias("authors"),
        churned.alias("churned"),
        (churned / F.count("*")).alias("churn"),
    )
