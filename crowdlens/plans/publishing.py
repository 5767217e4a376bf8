"""Clustering jobs that publish keyed results.

The store is a Parquet table partitioned by key (see
:mod:`crowdlens.sources.store`); publishing a key replaces only that key's
folder.  Results are written before they are returned, so a caller reading
them does not rerun the clustering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.config import STRICT, ClusterConfig
from crowdlens.functions.columns import epoch_seconds, period_of, utc_day
from crowdlens.operators import activity
from crowdlens.plans import clustering as pipeline
from crowdlens.plans import tables
from crowdlens.session import cut_lineage, scratch_path
from crowdlens.sources import comments, store


CLUSTER_SCHEMA = "period string, community string, cluster int, size bigint"


def latest_period(log: DataFrame) -> str | None:
    """The latest period present in the log (a single scalar)."""
    row = log.agg(F.max("source_file").alias("f")).collect()[0]
    return None if row["f"] is None else row["f"][3:]


def _write_result(df: DataFrame, path: str, partition: str) -> DataFrame:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fresh_store(spark: SparkSession, root: str) -> str:
    path = scratch_path(spark, "store")
    store.init_store(tables.cluster_writes(spark, root), path)
    return path


def run_monthly(
    spark: SparkSession,
    root: str,
    config: ClusterConfig = STRICT,
    period: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Cluster one month and store the result under its key.

    ``period`` defaults to the latest month of the log.  Only that month's
    rows are read (the filter on the dump file reaches the scan).
    """
    log = tables.comment_log(spark, root)
    period = period or latest_period(log)
    cols = ["period", "community", "cluster", "size"] + (["distance"] if config.with_distance else [])
    if period is None:
        return spark.createDataFrame([], f"{CLUSTER_SCHEMA}, distance double").select(*cols)
    scanned = comments.scan_periods(log, [period]).drop("period")
    pairs = activity.pair_counts(comments.cleaned_comments(scanned))
    result = _write_result(
        pipeline.cluster_communities(pairs, config), scratch_path(spark, "monthly"), "period"
    ).select(*cols)
    target = store_path or _fresh_store(spark, root)
    keys = spark.createDataFrame([(period,)], "key string")
    store.publish(store.payloads_from_clusters(result, keys=keys), target)
    return result


def _published_months(spark: SparkSession, out_path: str) -> set[str]:
    """Months whose marker says that their result was written and published."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_path}/_published")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {status.getPath().getName() for status in fs.listStatus(root)} if fs.exists(root) else set()


def _mark_published(spark: SparkSession, out_path: str, months: list[str]) -> None:
    for month in months:
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_path}/_published/{month}")
        marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


def backfill(
    spark: SparkSession,
    root: str,
    out_path: str,
    store_path: str,
    config: ClusterConfig = STRICT,
    batch_size: int = 3,
) -> DataFrame:
    """Cluster every month of the log, resuming where an earlier run stopped.

    Months run in batches of ``batch_size``; each batch is one distributed job
    whose result is committed to ``out_path`` (one folder per month), then
    published, and then marked as finished, also where a month has no
    clusters.  A restart skips marked months and repeats the others, which
    replaces their rows and published values with the same ones.
    """
    log = tables.comment_log(spark, root)
    months = [
        r["p"]
        for r in log.select(F.regexp_replace("source_file", "^RC_", "").alias("p"))
        .distinct()
        .orderBy("p")
        .collect()
    ]
    if not months:
        return spark.createDataFrame([], CLUSTER_SCHEMA)
    done = _published_months(spark, out_path)
    pending = [m for m in months if m not in done]
    for i in range(0, len(pending), batch_size):
        batch = pending[i : i + batch_size]
        scanned = comments.scan_periods(log, batch).drop("period")
        pairs = activity.pair_counts(comments.cleaned_comments(scanned))
        clusters = pipeline.cluster_communities(pairs, config).select("period", "community", "cluster", "size")
        result = _write_result(clusters, out_path, "period")
        keys = spark.createDataFrame([(m,) for m in batch], "key string")
        store.publish(
            store.payloads_from_clusters(result.where(F.col("period").isin(batch)), keys=keys),
            store_path,
        )
        _mark_published(spark, out_path, batch)
    return spark.read.schema(CLUSTER_SCHEMA).parquet(out_path).select("period", "community", "cluster", "size")


def backfill_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Strict clustering of every month of the log, resumable, each month published."""
    return backfill(spark, root, scratch_path(spark, "backfill"), _fresh_store(spark, root))


def daily_pairs(log: DataFrame) -> DataFrame:
    """Pair counts keyed by UTC day, for rows whose day lies in their file's month."""
    cleaned = comments.cleaned_comments(log, with_text=True)
    day = utc_day(epoch_seconds("created_utc"))
    keyed = cleaned.select(
        F.date_format(day, "yyyy-MM-dd").alias("day"), "period", "author", "community"
    ).where(F.substring("day", 1, 7) == F.col("period"))
    return keyed.select(F.col("day").alias("period"), "author", "community").transform(
        activity.pair_counts
    )


def daily_clusters(
    spark: SparkSession, root: str, config: ClusterConfig = STRICT, store_path: str | None = None
) -> DataFrame:
    """Cluster each day alone and store each under its ISO date key.

    Without ``store_path`` the values go to a new copy of the stored results.
    """
    pairs = cut_lineage(daily_pairs(tables.comment_log(spark, root)))
    result = _write_result(
        pipeline.cluster_communities(pairs, config), scratch_path(spark, "daily"), "period"
    )
    days = pairs.select(F.col("period").alias("key"))
    store.publish(store.payloads_from_clusters(result, keys=days), store_path or _fresh_store(spark, root))
    return result.select(
        F.to_date("period").alias("day"), "community", "cluster", "size"
    )


def publish_clusters(
    spark: SparkSession, root: str, config: ClusterConfig = STRICT, store_path: str | None = None
) -> DataFrame:
    """Publish every month's clustering; other keys keep their stored values.

    Without ``store_path`` the values go to a new copy of the stored results.
    """
    target = store_path or _fresh_store(spark, root)
    log = tables.comment_log(spark, root)
    pairs = activity.pair_counts(comments.cleaned_comments(log))
    result = _write_result(
        pipeline.cluster_communities(pairs, config), scratch_path(spark, "published"), "period"
    )
    months = log.select(F.regexp_replace("source_file", "^RC_", "").alias("key"))
    store.publish(store.payloads_from_clusters(result, keys=months), target)
    return store.read_store(spark, target).select("key", "value")


def cluster_dump_files(
    spark: SparkSession,
    folder: str,
    store_path: str,
    config: ClusterConfig = STRICT,
    candidates: tuple[int, ...] = tuple(range(2, 11)),
) -> DataFrame:
    """From monthly dump files to published groups of communities.

    Reads the ``RC_YYYY-MM`` files in ``folder``, clusters each month's active
    communities into as many groups as score the best silhouette, and
    replaces that month's value in the store at ``store_path``; other keys
    stay as they are.  Output: period, community, cluster, size.
    """
    lines = comments.read_dump_files(spark, folder, numbered=False)
    pairs = cut_lineage(activity.pair_counts(comments.cleaned_dump_lines(lines)))
    clusters = pipeline.cluster_by_silhouette(pairs, config, list(candidates))
    result = _write_result(clusters, scratch_path(spark, "dump-clusters"), "period")
    months = lines.select(period_of().alias("key")).distinct()
    store.publish(store.payloads_from_clusters(result, keys=months), store_path)
    return result.select("period", "community", "cluster", "size")
