"""Running author-community counts while dump lines arrive as a stream.

Each micro-batch is parsed and pre-aggregated into partial counts, which
are written to a folder named after the batch id (overwriting it on a
replay), and lines that are not JSON objects are written beside them.  The
query's checkpoint records which input was consumed, so after a restart
a batch is either replayed into its own folder or skipped: nothing is lost
or counted twice.  The running totals are the sum of the partials, so no
per-author state is held in the stream; partials are folded into snapshots
every so many batches so that reads stay bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.config import DELETED_MARKER
from crowdlens.plans.tables import LINES_SCHEMA, table_path
from crowdlens.session import scratch_path
from crowdlens.streaming.sources import LOG_BATCH, parquet_stream
from crowdlens.sources.comments import parse_dump_lines, period_of, read_comments

PARTIAL_SCHEMA = "period string, author string, community string, n bigint, batch_id bigint"


def counting_lines(parsed: DataFrame, marker: str = DELETED_MARKER) -> DataFrame:
    """Lines that count: good JSON objects with a kept author and a community."""
    return parsed.where(
        ~F.col("bad")
        & F.col("author").isNotNull()
        & (F.col("author") != F.lit(marker))
        & F.col("community").isNotNull()
    )


def _committed_snapshot(spark: SparkSession, out_path: str) -> int | None:
    """The highest batch id covered by a committed snapshot, or None."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(f"{out_path}/snapshots")
    fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    done = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(sc._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def running_pair_counts(spark: SparkSession, out_path: str, upto: int | None = None) -> DataFrame:
    """Current totals: the newest committed snapshot plus the partials after it.

    With ``upto`` only batches up to that id are included.
    """
    snap = _committed_snapshot(spark, out_path)
    parts = spark.read.schema(PARTIAL_SCHEMA).parquet(f"{out_path}/counts")
    if snap is not None:
        parts = parts.where(F.col("batch_id") > snap)
    if upto is not None:
        parts = parts.where(F.col("batch_id") <= upto)
    parts = parts.select("period", "author", "community", "n")
    if snap is not None:
        base = spark.read.schema("period string, author string, community string, n bigint").parquet(
            f"{out_path}/snapshots/upto={snap}"
        )
        parts = base.unionByName(parts)
    return parts.groupBy("period", "author", "community").agg(F.sum("n").alias("n"))


def run_pair_count_stream(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    compact_every: int = 50,
    bytes_per_batch: int | None = None,
) -> None:
    """Consume every available file under ``source`` and stop.

    Every ``compact_every`` batches the partials so far are folded into a
    snapshot named after the last batch it covers; rewriting it on a replay
    gives the same content, and readers only trust snapshots with a commit
    marker.
    """
    lines = parquet_stream(spark, source, LINES_SCHEMA, files_per_batch, bytes_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = read_comments(batch)
        unreadable = parse_dump_lines(batch).where("not good")
        partial = (
            counting_lines(parsed)
            .groupBy("period", "author", "community")
            .agg(F.count("*").alias("n"))
        )
        partial.write.mode("overwrite").parquet(f"{out_path}/counts/batch_id={batch_id}")
        unreadable.select(period_of().alias("period"), "source_file", "line_no", F.col("value").alias("text")).write.mode(
            "overwrite"
        ).parquet(f"{out_path}/set_aside/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            totals = running_pair_counts(batch.sparkSession, out_path, upto=batch_id)
            totals.write.mode("overwrite").parquet(f"{out_path}/snapshots/upto={batch_id}")

    query = (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streaming_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running author-community counts per month over the raw dump lines, read as a stream."""
    out = scratch_path(spark, "stream-pairs")
    run_pair_count_stream(spark, table_path(root, "comment_lines"), out, f"{out}/_checkpoint", bytes_per_batch=LOG_BATCH)
    return running_pair_counts(spark, out)
