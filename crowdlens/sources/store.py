"""The published-results store: one current value per key.

The store is a write log ``(key, value, written_at)``; the current value of
a key is its latest write.  Publishing writes new values into a Parquet
table partitioned by key with dynamic partition overwrite, so each
published key's folder is replaced in one step and every other key is left
byte for byte as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.payloads import json_double, parse_payload, payload_json, payload_record

STORE_SCHEMA = "value string, written_at timestamp, key string"
MONTH_KEY = r"^[0-9]{4}-[0-9]{2}$"
DAY_KEY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def current_values(writes: DataFrame) -> DataFrame:
    """The latest write of each key: key, value, written_at.

    Rows tied on (key, written_at) are identical copies, so the choice
    among them does not matter.
    """
    return writes.groupBy("key").agg(
        F.max_by("value", "written_at").alias("value"),
        F.max("written_at").alias("written_at"),
    )


def current_records(writes: DataFrame) -> DataFrame:
    """One row per record of each key's current value.

    Output: key, subreddit, cluster, subsize, clusterdist (null when absent).
    Empty arrays give no rows.
    """
    return (
        current_values(writes)
        .select("key", F.explode(parse_payload("value")).alias("r"))
        .select("key", "r.subreddit", "r.cluster", "r.subsize", "r.clusterdist")
    )


def canonical_values(writes: DataFrame) -> DataFrame:
    """Each key's current value rewritten as canonical JSON."""
    records = current_values(writes).select(
        "key", F.explode_outer(parse_payload("value")).alias("r")
    )
    flat = records.select(
        "key",
        F.when(
            F.col("r").isNotNull(),
            payload_record("r.subreddit", "r.cluster", json_double("r.clusterdist"), "r.subsize"),
        ).alias("rec"),
    )
    return flat.groupBy("key").agg(payload_json(F.collect_list("rec")).alias("value"))


def cluster_members(writes: DataFrame) -> DataFrame:
    """Which communities share a cluster, per key, from the current values."""
    return (
        current_records(writes)
        .groupBy("key", "cluster")
        .agg(
            F.sort_array(F.collect_list("subreddit")).alias("members"),
            F.count("*").alias("n_members"),
            F.sum("subsize").alias("total_size"),
        )
    )


def cluster_balance(writes: DataFrame) -> DataFrame:
    """How evenly each key's current grouping spreads its communities.

    Per key with records: clusters, communities, mean_members (communities
    per cluster), largest_share (the biggest cluster's share of the
    communities) and largest_size_share (the biggest cluster by comment
    total, as a share of all comments).
    """
    per = cluster_members(writes)
    return per.groupBy("key").agg(
        F.count("*").alias("clusters"),
        F.sum("n_members").alias("communities"),
        F.avg("n_members").alias("mean_members"),
        (F.max("n_members") / F.sum("n_members")).alias("largest_share"),
        (F.max("total_size") / F.sum("total_size")).alias("largest_size_share"),
    )


def init_store(writes: DataFrame, path: str) -> None:
    """Create a store at ``path`` holding the current value of every key."""
    (
        current_values(writes)
        .select("value", "written_at", "key")
        .write.mode("overwrite")
        .partitionBy("key")
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's current content: one row per key."""
    return current_values(spark.read.schema(STORE_SCHEMA).parquet(path))


def publish(values: DataFrame, path: str) -> None:
    """Replace the stored value of each key in ``values`` (key, value).

    Dynamic partition overwrite rewrites only the folders of the keys being
    published; a rerun with the same keys replaces them again.
    """
    (
        values.select("value", F.current_timestamp().alias("written_at"), "key")
        .repartition("key")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("key")
        .parquet(path)
    )


def payloads_from_clusters(
    clusters: DataFrame, key_col: str = "period", keys: DataFrame | None = None
) -> DataFrame:
    """(key, value) JSON payloads from cluster rows.

    ``clusters`` has key_col, community, cluster, size and optionally
    distance; the payload uses the stored field names.  ``keys`` (one
    ``key`` column) lists every key that was run: keys without a cluster row
    get the empty array, so an earlier value never survives a rerun.
    """
    dist = json_double("distance") if "distance" in clusters.columns else F.lit(None).cast("string")
    values = clusters.groupBy(F.col(key_col).cast("string").alias("key")).agg(
        payload_json(
            F.collect_list(payload_record("community", "cluster", dist, "size"))
        ).alias("value")
    )
    if keys is None:
        return values
    return keys.select(F.col("key").cast("string").alias("key")).distinct().join(
        values, "key", "left"
    ).select("key", F.coalesce("value", F.lit("[]")).alias("value"))
