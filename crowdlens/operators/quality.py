"""Data-quality operators on dump rows: re-crawls, late rows and rule checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.config import DELETED_MARKER
from crowdlens.functions.columns import epoch_seconds, month_bounds, period_of, utc_day
from crowdlens.sources.comments import COMMENT_LOG_COLUMNS, COMMENT_LOG_SCHEMA


def dedupe_comments(log: DataFrame) -> DataFrame:
    """One current row per comment id: the crawl with the greatest retrieved_on.

    Rows tied on (id, retrieved_on) are identical copies.  ``max_by`` over a
    struct is a plain aggregation, so Spark combines each id inside its map
    task before the shuffle and a much-repeated id never piles up in one
    sort.
    """
    row = F.struct(*[F.col(c) for c in COMMENT_LOG_COLUMNS])
    latest = log.groupBy("id").agg(F.max_by(row, F.col("retrieved_on")).alias("r"))
    return latest.select(
        period_of(F.col("r.source_file")).alias("period"),
        *[F.col(f"r.{c}").alias(c) for c in COMMENT_LOG_COLUMNS],
    )


def merge_into_store(store: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert comment rows into a store keyed by id, the newest crawl winning.

    Merging the same input twice gives the same store.
    """
    both = updates if store is None else store.unionByName(updates)
    return dedupe_comments(both.select(*COMMENT_LOG_COLUMNS))


def late_comments(log: DataFrame) -> DataFrame:
    """Rows whose timestamp lies outside the month of their dump file.

    Output: id, source_file, created_utc (whole seconds), day, side
    ('before' or 'after').  Unparseable timestamps are not reported.
    """
    t = epoch_seconds("created_utc")
    lo, hi = month_bounds(period_of())
    side = F.when(t < lo, "before").when(t >= hi, "after")
    return (
        log.select("id", "source_file", t.alias("created_utc"), side.alias("side"))
        .where(F.col("side").isNotNull())
        .select("id", "source_file", "created_utc", utc_day("created_utc").alias("day"), "side")
    )


REASONS = [
    "missing_author",
    "deleted_author",
    "missing_community",
    "bad_timestamp",
    "out_of_month",
    "repeat",
    "ok",
]


def classify_comments(log: DataFrame, marker: str = DELETED_MARKER) -> DataFrame:
    """Every distinct row with its period, the first rule it breaks (``reason``) and its ``copies``.

    Exact copies are found by a hash aggregation over all columns (combined
    map-side).  Copies share every field, so either all of them break the same
    earlier rule, or one is 'ok' and the others, if any, are a 'repeat' row.
    """
    t = epoch_seconds("created_utc")
    lo, hi = month_bounds(period_of())
    base = (
        F.when(F.col("author").isNull(), "missing_author")
        .when(F.col("author") == F.lit(marker), "deleted_author")
        .when(F.col("subreddit").isNull(), "missing_community")
        .when(t.isNull(), "bad_timestamp")
        .when((t < lo) | (t >= hi), "out_of_month")
    )
    distinct = log.groupBy(*COMMENT_LOG_COLUMNS).agg(F.count("*").alias("_copies"))

    def part(reason: Column, copies: Column) -> Column:
        return F.struct(reason.alias("reason"), copies.alias("copies"))

    copies = F.col("_copies")
    parts = F.when(base.isNotNull(), F.array(part(base, copies))).otherwise(
        F.array(part(F.lit("ok"), F.lit(1).cast("long")), part(F.lit("repeat"), copies - 1))
    )
    return distinct.select(period_of().alias("period"), *COMMENT_LOG_COLUMNS, F.inline(parts)).where("copies > 0")


def validation_counts(classified: DataFrame) -> DataFrame:
    """(period, reason, n) for every reason that occurs."""
    return classified.groupBy("period", "reason").agg(F.sum("copies").alias("n"))


def _latest_version(spark, store_path: str) -> int | None:
    """Highest committed version number under ``store_path``, or None."""
    sc = spark.sparkContext
    root = sc._jvm.org.apache.hadoop.fs.Path(store_path)
    fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        done = sc._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("version=") and fs.exists(done):
            versions.append(int(name.split("=", 1)[1]))
    return max(versions) if versions else None


def read_comment_store(spark, store_path: str) -> DataFrame | None:
    """The newest committed version of a comment store, or None when empty."""
    v = _latest_version(spark, store_path)
    if v is None:
        return None
    return spark.read.schema(COMMENT_LOG_SCHEMA).parquet(f"{store_path}/version={v}")


def upsert_comments(updates: DataFrame, store_path: str) -> DataFrame:
    """Merge comment rows into a store keyed by id, the newest crawl winning.

    Each merge writes a new version (the previous version and the updates,
    deduplicated) next to the old one and commits it with Spark's success
    marker; readers take the newest committed version, so a failed merge
    leaves the store as it was and a repeated merge gives the same content.
    """
    spark = updates.sparkSession
    current = read_comment_store(spark, store_path)
    merged = merge_into_store(current, updates.select(*COMMENT_LOG_COLUMNS))
    v = _latest_version(spark, store_path)
    target = f"{store_path}/version={0 if v is None else v + 1}"
    merged.select(*COMMENT_LOG_COLUMNS).write.mode("overwrite").parquet(target)
    return spark.read.schema(updates.select(*COMMENT_LOG_COLUMNS).schema).parquet(target)
