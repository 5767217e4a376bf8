"""Reports that follow published groups of communities: who is in them, and how they carry on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.functions.columns import next_period, period_of
from crowdlens.operators import activity
from crowdlens.plans import tables
from crowdlens.session import cut_lineage
from crowdlens.sources import comments, store


def _members(spark: SparkSession, root: str) -> DataFrame:
    """(key, cluster, subreddit) of the months' current values, each once."""
    records = store.current_records(tables.cluster_writes(spark, root))
    return records.where(F.col("key").rlike(store.MONTH_KEY)).select("key", "cluster", "subreddit").distinct()


def cluster_audience(spark: SparkSession, root: str) -> DataFrame:
    """Per published cluster of a month: its communities, comments, authors, and the authors in no other cluster."""
    log = tables.comment_log(spark, root)
    months = log.select(period_of().alias("key")).distinct()
    members = cut_lineage(_members(spark, root).join(months, "key", "left_semi"))
    pairs = activity.pair_counts(comments.cleaned_comments(log))
    posted = pairs.join(
        members.select(F.col("key").alias("period"), F.col("subreddit").alias("community"), "cluster"), ["period", "community"]
    )
    visits = posted.groupBy("period", "author", "cluster").agg(F.sum("n").alias("n"))
    clusters = F.count("*").over(Window.partitionBy("period", "author"))
    audience = visits.withColumn("clusters", clusters).groupBy("period", "cluster").agg(
        F.sum("n").alias("comments"), F.count("*").alias("authors"), F.count_if(F.col("clusters") == 1).alias("only_here")
    )
    sizes = members.groupBy(F.col("key").alias("period"), "cluster").agg(F.count("*").alias("communities"))
    return sizes.join(audience, ["period", "cluster"], "left").select(
        "period", "cluster", "communities", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("comments", "authors", "only_here")]
    )


def _continuations(members: DataFrame) -> DataFrame:
    """(key, cluster, from_key, from_cluster, kept): clusters and those of the month before that they continue.

    Each is the other's best match by common subreddits; ties go to the lower number.
    """
    before = members.select(
        F.col("key").alias("from_key"), next_period("key").alias("key"), F.col("cluster").alias("from_cluster"), "subreddit"
    )
    common = members.join(before, ["key", "subreddit"]).groupBy("key", "cluster", "from_key", "from_cluster").agg(
        F.count("*").alias("kept")
    )
    back = Window.partitionBy("key", "cluster").orderBy(F.desc("kept"), "from_cluster")
    ahead = Window.partitionBy("key", "from_cluster").orderBy(F.desc("kept"), "cluster")
    ranked = common.withColumns({"back": F.row_number().over(back), "ahead": F.row_number().over(ahead)})
    return ranked.where("back = 1 and ahead = 1").drop("back", "ahead")


def cluster_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each published cluster of a month with its size, what it kept, and where its unbroken chain began.

    Every cluster points to the one it continues.  Pointers are followed in
    doubled steps until all have reached the start of their chain, so a
    chain of n months takes log2(n) rounds.
    """
    members = cut_lineage(_members(spark, root))
    clusters = members.groupBy("key", "cluster").agg(F.count("*").alias("size"))
    chained = cut_lineage(
        clusters.join(_continuations(members), ["key", "cluster"], "left").select(
            "key", "cluster", "size", F.coalesce("kept", F.lit(0)).alias("kept"),
            F.coalesce("from_key", "key").alias("first_key"), F.coalesce("from_cluster", "cluster").alias("first_cluster"),
        )
    )
    while True:
        onward = chained.where("first_key != key").select(
            F.col("key").alias("first_key"), F.col("cluster").alias("first_cluster"),
            F.col("first_key").alias("next_key"), F.col("first_cluster").alias("next_cluster"),
        )
        jumped = chained.join(onward, ["first_key", "first_cluster"], "left")
        if jumped.where("next_key is not null").isEmpty():
            return chained
        chained = cut_lineage(
            jumped.select(
                "key", "cluster", "size", "kept",
                F.coalesce("next_key", "first_key").alias("first_key"), F.coalesce("next_cluster", "first_cluster").alias("first_cluster"),
            )
        )
