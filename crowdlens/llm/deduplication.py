"""Exact deduplication as a stream with lasting keyed state.

Arriving documents are logged once with their SHA-256 digest.  A stream reads
the log and keeps for every digest, without expiry and on disk, how many
documents had it, the largest doc_id and the place of that document in the
log.  Digests that came more than once are then checked on the full bytes
found at that place.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.session import path_exists, scratch_path, stage_table
from crowdlens.streaming.sources import parquet_stream

STREAMING = "spark.sql.streaming.stateStore"
#: State in RocksDB; its log files grow as needed, which matters with many small state partitions.
STATE_SETTINGS = {
    f"{STREAMING}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STREAMING}.rocksdb.allowFAllocate": "false",
}
PLACE = "struct<arrival: bigint, row: bigint>"
LOGGED = f"digest binary, doc_id bigint, place {PLACE}"
KEPT = f"struct<doc_id: bigint, place: {PLACE}>"


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)


def text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))


def log_arrivals(docs: DataFrame, folder: str, digest: Column, delivery: str | None = None) -> DataFrame:
    """Add ``docs`` to the log under ``folder``; returns the whole log.

    A ``delivery`` that an earlier, perhaps failed, call wrote completely is
    not written again, so the stream meets each of its files once.
    Columns: digest, doc_id, place (arrival and row) and the row as ``document``.
    """
    spark = docs.sparkSession
    path = f"{folder}/arrivals/{hashlib.sha256((delivery or uuid.uuid4().hex).encode()).hexdigest()}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        place = F.struct(F.lit(time.time_ns()).alias("arrival"), F.monotonically_increasing_id().alias("row"))
        rows = docs.select(digest.alias("digest"), "doc_id", place.alias("place"), F.struct("*").alias("document"))
        rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(f"{folder}/arrivals/*")


def update_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stream what is new in the log through the keyed state.

    Returns digest, n and keeper (doc_id, place) for every digest so far.
    """
    arrivals = parquet_stream(spark, f"{folder}/arrivals/*", LOGGED, files_per_batch=10_000)
    keyed = arrivals.groupBy("digest").agg(F.count("*").alias("n"), F.max(F.struct("doc_id", "place")).alias("keeper"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch_id}")

    with _state_on_disk(spark):
        keyed.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state").trigger(
            availableNow=True
        ).foreachBatch(write).start().awaitTermination()
    written = spark.read.schema(f"digest binary, n bigint, keeper {KEPT}, batch int").parquet(f"{folder}/groups")
    return written.groupBy("digest").agg(F.max(F.struct("n", "keeper")).alias("g")).select("digest", "g.n", "g.keeper")


def _colliding(log: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests whose documents do not all hold the bytes of the kept one."""
    repeated = log.select("digest", "place", F.coalesce("document.text", F.lit("")).alias("text")).join(
        groups.where("n > 1").select("digest", "keeper.place").withColumnRenamed("place", "kept_place"), "digest"
    )
    members = stage_table(repeated, "repeated-digests")
    kept = members.where("place = kept_place").select("digest", F.col("text").alias("kept_text"))
    hits = members.where("place != kept_place").join(kept, "digest")
    return hits.where("text != kept_text").select("digest").distinct()


def mark_duplicates(
    docs: DataFrame, folder: str | None = None, digest: Column | None = None, delivery: str | None = None
) -> DataFrame:
    """Every document with the one that stands for its text.

    Returns digest, doc_id, document (all columns), keep_id, group_size and
    kept.  Texts are equal when their bytes are; null counts as empty.  The
    largest doc_id stays, and of rows that share it exactly one.  With a
    ``folder`` of an earlier call the new documents join the old ones, and
    the result covers both.  Name the ``delivery`` so that a retry after a
    failure does not count its documents twice.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "deduplication")
    log = log_arrivals(docs, folder, digest if digest is not None else text_digest(), delivery)
    groups = stage_table(update_state(spark, folder), "digest-groups")
    colliding = stage_table(_colliding(log, groups), "colliding-digests")
    if colliding.isEmpty():
        marked = log.join(groups, "digest")
    else:
        text = F.coalesce("document.text", F.lit(""))
        unclear = log.join(colliding, "digest", "left_semi").withColumn("_text", text)
        by_bytes = unclear.groupBy("digest", "_text").agg(
            F.count("*").alias("n"), F.max(F.struct("doc_id", "place")).alias("keeper")
        )
        marked = log.join(colliding, "digest", "left_anti").join(groups, "digest").unionByName(
            unclear.join(by_bytes, ["digest", "_text"]).drop("_text")
        )
    return marked.select(
        "digest",
        "doc_id",
        "document",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("place") == F.col("keeper.place")).alias("kept"),
    )
