"""Running per-day community counts while dump rows arrive as a stream.

A stateful streaming aggregation keeps the running count of each (day,
community) in Spark's state store; its keys are bounded by days times
communities.  Every micro-batch emits the keys it changed ("update" mode)
into a folder named after the batch id, overwritten on a replay.  The
current table is, per key, the update of the latest batch.  With the
checkpoint holding both the consumed offsets and the state, a restart
neither loses nor double-counts rows.  No watermark is set, because late
rows must still count for their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.columns import epoch_seconds, is_clean, utc_day
from crowdlens.plans.tables import table_path
from crowdlens.session import scratch_path
from crowdlens.streaming.sources import LOG_BATCH, parquet_stream
from crowdlens.sources.comments import COMMENT_LOG_SCHEMA

UPDATE_SCHEMA = "day date, community string, n bigint, batch_id bigint"


def daily_community_counts(rows: DataFrame) -> DataFrame:
    """(day, community, n) over cleaned rows with a parseable timestamp."""
    return (
        rows.where(is_clean())
        .select(utc_day(epoch_seconds("created_utc")).alias("day"), F.col("subreddit").alias("community"))
        .where(F.col("day").isNotNull())
        .groupBy("day", "community")
        .agg(F.count("*").alias("n"))
    )


def run_daily_count_stream(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    bytes_per_batch: int | None = None,
) -> None:
    rows = parquet_stream(spark, source, COMMENT_LOG_SCHEMA, files_per_batch, bytes_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/updates/batch_id={batch_id}")

    query = (
        daily_community_counts(rows)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_daily_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Per (day, community) the count from the latest batch that updated it."""
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(f"{out_path}/updates")
    return updates.groupBy("day", "community").agg(F.max_by("n", "batch_id").alias("n"))


def streaming_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "stream-daily")
    run_daily_count_stream(spark, table_path(root, "comment_log"), out, f"{out}/_checkpoint", bytes_per_batch=LOG_BATCH)
    return current_daily_counts(spark, out)
