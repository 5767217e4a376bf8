"""Randomized PCA of wide, sparse per-period matrices (Halko, Martinsson, Tropp 2011).

An approximation for quick looks; the clustering jobs use exact components.
Those need the full community-by-community Gram; this method only
ever forms n × l blocks (l = k + max(10, k)) per period.  Every product
with the wide matrix A (communities × authors, long-form cells) is a join
plus an aggregation:

* Y = A·Ω: each cell multiplies a sign vector derived from
  ``xxhash64(author, j, seed)``, so Ω is never stored and does not depend on
  partitioning; partial sums are grouped by (period, row, j).
* Z = Aᵀ·Q: cells joined to the per-period basis Q (n × l, small) on the row,
  grouped by (period, author, j).
* Y = A·Z: cells joined to Z on the author, grouped by (period, row, j).

Blocks are made orthonormal as tall matrices: every ``BLOCK_ROWS`` rows give a
small triangular factor, and a tree of such factors, ``FAN_IN`` at a time, ends
in one per period.  So no task holds a period.  A leading column of ones takes
part, which leaves the centred block's factor beside the column means.  Each
pass is checkpointed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.session import cut_lineage, ship_package

BLOCK_ROWS = 1024
FAN_IN = 16
#: ``data`` holds the rows of a block one after another, ``l`` values each.
BLOCKS = "period string, block int, l int, data array<double>"


def _dense(pdf: pd.DataFrame) -> pd.DataFrame:
    """One block of a period's matrix with all its rows, also the empty ones."""
    period, block, n, l = (pdf[c].iloc[0] for c in ("period", "block", "n", "l"))
    start = int(block) * BLOCK_ROWS
    data = np.zeros((min(BLOCK_ROWS, int(n) - start), int(l)))
    there = pdf[pdf["r"] >= 0]
    data[there["r"].to_numpy() - start, there["j"].to_numpy()] = there["y"].to_numpy()
    return pd.DataFrame({"period": [period], "block": [block], "l": [l], "data": [data.reshape(-1)]})


def _blocks(y: DataFrame, sizes: DataFrame) -> DataFrame:
    """(period, r, j, y) as ``BLOCKS``; sizes: (period, n, l)."""
    every = sizes.select(
        "period",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / BLOCK_ROWS).cast("int"))).alias("block"),
        F.lit(-1).alias("r"),
        F.lit(0).alias("j"),
        F.lit(0.0).alias("y"),
    )
    rows = y.select("period", F.floor(F.col("r") / BLOCK_ROWS).cast("int").alias("block"), "r", "j", "y")
    return rows.unionByName(every).join(sizes, "period").groupBy("period", "block").applyInPandas(_dense, BLOCKS)


def _triangles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The triangular factor of every block, with a column of ones before it."""
    for pdf in batches:
        blocks = [data.reshape(-1, l) for data, l in zip(pdf["data"], pdf["l"])]
        factors = [np.linalg.qr(np.hstack([np.ones((len(y), 1)), y]), "r").reshape(-1) for y in blocks]
        yield pdf[["period", "block", "l"]].assign(data=factors)


def _merged(pdf: pd.DataFrame) -> pd.DataFrame:
    """One triangular factor for several that stand on each other."""
    width = int(pdf["l"].iloc[0]) + 1
    stacked = np.vstack([data.reshape(-1, width) for data in pdf.sort_values("block")["data"]])
    return pdf.head(1)[["period", "node", "l"]].rename(columns={"node": "block"}).assign(data=[np.linalg.qr(stacked, "r").reshape(-1)])


def _rotated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centred blocks times what makes their columns orthonormal; columns beyond the rank become zero."""
    for pdf in batches:
        made = []
        for data, l, factor in zip(pdf["data"], pdf["l"], pdf["factor"]):
            factor = factor.reshape(-1, l + 1)
            _, sizes, directions = np.linalg.svd(factor[1:, 1:], full_matrices=False)
            real = sizes > 1e-12 * max(1.0, sizes.max(initial=0.0))
            rotation = np.zeros((l, l))
            rotation[:, : real.sum()] = directions[real].T / sizes[real]
            made.append(((data.reshape(-1, l) - factor[0, 1:] / factor[0, 0]) @ rotation).reshape(-1))
        yield pdf[["period", "block", "l"]].assign(data=made)


def orthonormal_blocks(blocks: DataFrame, most_rows: int) -> DataFrame:
    """Centre every period's matrix by columns and make its columns orthonormal.

    ``blocks`` has the columns of ``BLOCKS`` and is read twice; no period has
    over ``most_rows`` rows.
    """
    factors, nodes = blocks.mapInPandas(_triangles, BLOCKS), -(-most_rows // BLOCK_ROWS)
    while nodes > 1:
        up = factors.withColumn("node", F.floor(F.col("block") / FAN_IN).cast("int"))
        factors, nodes = up.groupBy("period", "node").applyInPandas(_merged, BLOCKS), -(-nodes // FAN_IN)
    return blocks.join(factors.select("period", F.col("data").alias("factor")), "period").mapInPandas(_rotated, BLOCKS)


def _entries(blocks: DataFrame, value: str) -> DataFrame:
    """``BLOCKS`` as (period, r, j, value)."""
    at = F.col("at")
    return blocks.select("period", "block", "l", F.posexplode("data").alias("at", value)).select(
        "period",
        (F.col("block") * BLOCK_ROWS + F.floor(at / F.col("l"))).cast("int").alias("r"),
        (at % F.col("l")).alias("j"),
        value,
    )


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        made = [(q.reshape(-1, l).T @ y.reshape(-1, l)).reshape(-1) for q, y, l in zip(pdf["data"], pdf["y"], pdf["l"])]
        yield pdf[["period", "block", "l"]].assign(data=made)


def _rotation(pdf: pd.DataFrame) -> pd.DataFrame:
    """The largest eigenvalues and eigenvectors of a period's small square matrix."""
    l, k = int(pdf["l"].iloc[0]), int(pdf["k"].iloc[0])
    m = np.zeros(l * l)
    m[pdf["at"]] = pdf["m"]
    m = m.reshape(l, l)
    values, vectors = np.linalg.eigh((m + m.T) / 2)
    top = np.argsort(-values, kind="stable")[:k]
    return pd.DataFrame(
        {
            "period": pdf["period"].iloc[0],
            "component": np.repeat(np.arange(len(top)), l),
            "j": np.tile(np.arange(l), len(top)),
            "w": vectors[:, top].T.reshape(-1),
            "eig": np.repeat(np.clip(values[top], 0.0, None), l),
        }
    )


def _a_times(cells: DataFrame, z: DataFrame) -> DataFrame:
    """(period, r, j, y) = A · Z, with Z in long form (period, author, j, z)."""
    return (
        cells.join(z, ["period", "author"])
        .groupBy("period", "r", "j")
        .agg(F.sum(F.col("v") * F.col("z")).alias("y"))
    )


def _at_times(cells: DataFrame, q: DataFrame) -> DataFrame:
    """(period, author, j, z) = Aᵀ · Q, with Q in long form (period, r, j, q)."""
    return (
        cells.join(q, ["period", "r"])
        .groupBy("period", "author", "j")
        .agg(F.sum(F.col("v") * F.col("q")).alias("z"))
    )


def randomized_pca(
    cells: DataFrame,
    rows: DataFrame,
    ks: DataFrame,
    oversample: int = 10,
    power_iters: int = 8,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Approximate centred PCA per period.

    cells: (period, r, author, v); rows: (period, r); ks: (period, k).
    Returns (scores, loadings): scores (period, r, component, score, eig)
    with eig the Gram eigenvalue (covariance times rows − 1); loadings
    (period, component, author, loading) unit-length, unsigned.
    """
    spark = cells.sparkSession
    ship_package(spark)
    n = rows.groupBy("period").agg(F.count("*").cast("int").alias("n"))
    d = cells.groupBy("period").agg(F.countDistinct("author").cast("int").alias("d"))
    params = cut_lineage(
        n.join(ks, "period")
        .join(d, "period", "left")
        .fillna(0, ["d"])
        .select(
            "period",
            "n",
            "k",
            F.least(F.col("k") + F.greatest(F.lit(oversample), F.col("k")), "n", "d").cast("int").alias("l"),
        )
        .where(F.col("k") > 0)
    )
    sizes = params.where(F.col("l") > 0).select("period", "n", "l")
    signs = F.transform(
        F.sequence(F.lit(0), F.col("l") - 1),
        lambda j: F.struct(
            j.alias("j"),
            F.when(F.pmod(F.xxhash64(F.col("author"), j, F.lit(seed)), F.lit(2)) == 0, 1.0)
            .otherwise(-1.0)
            .alias("s"),
        ),
    )
    y = (
        cells.join(sizes, "period")
        .select("period", "r", F.col("v"), F.explode(signs).alias("o"))
        .groupBy("period", "r", F.col("o.j").alias("j"))
        .agg(F.sum(F.col("v") * F.col("o.s")).alias("y"))
    )
    most_rows = sizes.agg(F.max("n")).first()[0] or 0
    for _ in range(power_iters):
        q = cut_lineage(orthonormal_blocks(cut_lineage(_blocks(y, sizes)), most_rows))
        y = _a_times(cells, _at_times(cells, _entries(q, "q")))
    # Once leaves errors that grow with the spread of the columns' sizes; the second time removes them.
    q = cut_lineage(orthonormal_blocks(cut_lineage(_blocks(y, sizes)), most_rows))
    q = cut_lineage(orthonormal_blocks(q, most_rows))
    z = cut_lineage(_at_times(cells, _entries(q, "q")))
    y = _blocks(_a_times(cells, z), sizes).select("period", "block", F.col("data").alias("y"))
    # The basis is centred, so its product with the uncentred block is that with the centred one.
    small = (
        q.join(y, ["period", "block"])
        .mapInPandas(_products, BLOCKS)
        .select("period", F.posexplode("data").alias("at", "m"))
        .groupBy("period", "at")
        .agg(F.sum("m").alias("m"))
    )
    rot = cut_lineage(
        small.join(params, "period")
        .groupBy("period")
        .applyInPandas(_rotation, "period string, component int, j int, w double, eig double")
    )
    scores = (
        _entries(q, "q")
        .join(rot, ["period", "j"])
        .groupBy("period", "r", "component")
        .agg((F.sum(F.col("q") * F.col("w")) * F.sqrt(F.first("eig"))).alias("score"), F.first("eig").alias("eig"))
    )
    load = (
        z.join(rot, ["period", "j"])
        .groupBy("period", "component", "author")
        .agg((F.sum(F.col("z") * F.col("w")) / F.sqrt(F.first("eig"))).alias("loading"))
    )
    live = rot.select("period", "component", "eig").distinct().where(F.col("eig") > 1e-12)
    return scores, load.join(live.select("period", "component"), ["period", "component"])

