"""Feature tables: vocabularies, index encodings and long-form matrices.

A period's feature matrix is kept in long form, ``cells(period, community,
author, v)``, holding only non-zero entries, plus a ``rows`` table listing
every row (an active community without kept authors is a zero row that
exists only there).  Vectors are packed only at the edge, as sorted
(indices, values) arrays.

Positions (``idx``) are assigned without a single-task window: the table is
range-partitioned on (group, order) keys, each partition numbers its rows
locally, and per-partition counts give the offsets.  A vocabulary that
grows with the data therefore spreads over as many tasks as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.config import ClusterConfig
from crowdlens.operators import activity
from crowdlens.session import cut_lineage


def positions(
    df: DataFrame, group: list[str], order: list[Column], name: str = "idx"
) -> DataFrame:
    """Add a 0-based position within each ``group`` following ``order``.

    Distributed equivalent of ``row_number() - 1`` over
    ``Window.partitionBy(group).orderBy(order)``.  The sorted table is
    checkpointed so that partition boundaries and local positions stay
    fixed across the two passes (and across a lost executor).
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(g) for g in group] + order
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    staged = cut_lineage(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33)
        )
    )
    # Rows of one group occupy consecutive positions across partitions:
    # its first global position is its offset.
    part_sizes = staged.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    starts = part_sizes.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"),
    ).fillna(0, ["_start"])
    glob = staged.join(F.broadcast(starts), "_pid").withColumn(
        "_g", F.col("_start") + F.col("_pos")
    )
    first = glob.groupBy(*group).agg(F.min("_g").alias("_first"))
    return (
        glob.join(first, group)
        .withColumn(name, (F.col("_g") - F.col("_first")).cast("int"))
        .drop("_pid", "_pos", "_start", "_g", "_first")
    )


def community_positions(
    df: DataFrame, order: list[Column], name: str = "idx"
) -> DataFrame:
    """0-based position of each community within its period, by ``order``.

    A period's communities are bounded by the number of communities (they do
    not grow with comment volume), so one window per period numbers them;
    author vocabularies, which do grow, go through :func:`positions`.
    """
    w = Window.partitionBy("period").orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


# --- selection --------------------------------------------------------------


def select_features(pairs: DataFrame, config: ClusterConfig) -> tuple[DataFrame, DataFrame]:
    """(active, kept) for a preset.

    active: (period, community, n) with n > community_min.
    kept: (period, author, n) with n > author_min, n counted inside active
    communities (strict) or over all communities (broad).
    """
    active = activity.active_communities(pairs, config.community_min)
    if config.authors_within_active:
        kept = activity.active_authors_within(pairs, active, config.author_min)
    else:
        kept = activity.active_authors(pairs, config.author_min)
    return active, kept


def build_vocabulary(kept: DataFrame) -> DataFrame:
    """(period, author, idx, n): kept authors by count descending, ties by name."""
    return positions(kept, ["period"], [F.desc("n"), F.asc("author")]).select(
        "period", "author", "idx", "n"
    )


def feature_cells(pairs: DataFrame, active: DataFrame, kept: DataFrame) -> DataFrame:
    """(period, community, author, n): counts of kept authors in active communities."""
    on_active = activity.restrict_to_active(pairs, active)
    return on_active.join(
        kept.select("period", "author"), ["period", "author"], "left_semi"
    ).select("period", "community", "author", "n")


def l2_normalize(cells: DataFrame, row: str = "community", value: str = "n") -> DataFrame:
    """Scale each row of a long-form matrix to unit Euclidean length, as column ``v``."""
    norms = cells.groupBy("period", row).agg(
        F.sqrt(F.sum(F.col(value).cast("double") * F.col(value).cast("double"))).alias("_norm")
    )
    return cells.join(norms, ["period", row]).withColumn(
        "v", F.col(value).cast("double") / F.col("_norm")
    ).drop("_norm")


def pack_vectors(
    rows: DataFrame, cells: DataFrame, key: str, idx_col: str, value: str, size: DataFrame | None
) -> DataFrame:
    """Sparse vectors (indices ascending, values) per (period, key).

    Every row of ``rows`` appears, with empty arrays when it has no cell.
    ``size`` (period, size) adds the vector length when given.
    """
    packed = cells.groupBy("period", key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(idx_col).alias("i"), F.col(value).cast("double").alias("x"))))
        .alias("_e")
    )
    out = rows.select("period", key).join(packed, ["period", key], "left")
    out = out.select(
        "period",
        key,
        F.coalesce(F.col("_e.i"), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.col("_e.x"), F.array().cast("array<double>")).alias("values"),
    )
    if size is not None:
        out = out.join(size, "period", "left").select(
            "period", key, F.coalesce("size", F.lit(0)).cast("int").alias("size"), "indices", "values"
        )
    return out


def index_pairs(pairs: DataFrame) -> DataFrame:
    """Encode both ends of every pair by how many pair rows carry the label.

    Indices run from 0 per period, most frequent first, ties by name.
    """
    a = pairs.groupBy("period", "author").agg(F.count("*").alias("rows"))
    c = pairs.groupBy("period", "community").agg(F.count("*").alias("rows"))
    ai = positions(a, ["period"], [F.desc("rows"), F.asc("author")], "author_idx").drop("rows")
    ci = community_positions(c, [F.desc("rows"), F.asc("community")], "community_idx").drop("rows")
    return pairs.join(ai, ["period", "author"]).join(ci, ["period", "community"]).select(
        "period", "author", "community", "n", "author_idx", "community_idx"
    )


def default_k(pairs: DataFrame, config: ClusterConfig) -> DataFrame:
    """(period, active, k): k = floor(sqrt(N)); N counts active communities
    (strict) or all communities with a comment (broad); 0 when N is 0."""
    sizes = activity.community_counts(pairs)
    per = sizes.groupBy("period").agg(
        F.count_if(F.col("n") > config.community_min).alias("active"),
        F.count("*").alias("all"),
    )
    basis = F.col("active") if config.k_from_active else F.col("all")
    return per.select("period", "active", F.floor(F.sqrt(basis)).cast("int").alias("k"))


def community_history_chunks(pairs: DataFrame, max_entries: int = 100_000) -> DataFrame:
    """Community histories split into rows of at most ``max_entries`` entries.

    The one-row-per-community form grows with a community's audience; this
    form keeps every row bounded.  Entries are numbered in author order
    (distributed, see :func:`positions`), and chunk ``i`` holds entries
    ``i·max_entries`` onwards.  Output: period, community, chunk, entries.
    """
    numbered = positions(
        pairs.select("period", "community", "author", "n"), ["period", "community"], [F.asc("author")], "pos"
    )
    return numbered.groupBy(
        "period", "community", (F.col("pos") / max_entries).cast("int").alias("chunk")
    ).agg(F.array_sort(F.collect_list(F.struct("author", "n"))).alias("entries"))
