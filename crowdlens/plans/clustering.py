"""Community clustering pipelines.

One pipeline serves every variant: a pair table keyed by ``period`` (a
month, or a day for the daily job) goes through feature selection, L2
normalisation, centred PCA and k-means, all periods at once.  Each period
keeps its own vocabulary, rank and model.

Stages that the later ones read several times (the pair table, the
normalised cells, the PCA factors) are cut from their lineage with reliable
checkpoints so that a lost executor only recomputes from the last cut.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.config import STRICT, ClusterConfig
from crowdlens.operators import clustering, decomposition, features, kmeans
from crowdlens.operators.randomized import randomized_pca
from crowdlens.session import cut_lineage


@dataclass
class Reduced:
    """Everything the PCA stage produces for a set of periods."""

    active: DataFrame  # period, community, n
    rows: DataFrame  # period, community, r
    vocab: DataFrame  # period, author, idx, n
    cells: DataFrame  # period, community, r, author, n, v
    ks: DataFrame  # period, k (PCA rank), kc (number of clusters)
    factors: DataFrame  # period, component, i, u, eig, total
    signs: DataFrame  # period, component, sign
    loadings: DataFrame  # period, component, author, idx, loading (unsigned)
    scores: DataFrame  # period, r, component, score


def _ranks(pairs: DataFrame, config: ClusterConfig, rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """PCA rank min(k, rows, authors) and cluster count min(k, rows) per period."""
    k = features.default_k(pairs, config)
    n_rows = rows.groupBy("period").agg(F.count("*").alias("n_rows"))
    n_auth = vocab.groupBy("period").agg(F.count("*").alias("n_auth"))
    j = n_rows.join(k, "period", "left").join(n_auth, "period", "left").fillna(0, ["k", "n_auth"])
    return j.select(
        "period",
        F.least("k", "n_rows", "n_auth").cast("int").alias("k"),
        F.least("k", "n_rows").cast("int").alias("kc"),
    )


@dataclass
class Matrix:
    """A preset's per-period feature matrix in long form."""

    active: DataFrame  # period, community, n
    rows: DataFrame  # period, community, r
    vocab: DataFrame  # period, author, idx, n
    cells: DataFrame  # period, community, r, author, n, v
    ks: DataFrame  # period, k (PCA rank), kc (number of clusters)


def prepare_matrix(pairs: DataFrame, config: ClusterConfig = STRICT) -> Matrix:
    """Select features and L2-normalise each active community's author counts.

    The pair table is checkpointed once (every later table derives from it);
    the normalised cells, read by every pass of the solvers, are
    checkpointed too.  Small per-period tables are recomputed from the pair
    checkpoint when needed.
    """
    pairs = cut_lineage(pairs)
    active, kept = features.select_features(pairs, config)
    vocab = features.build_vocabulary(kept)
    rows = features.community_positions(active.select("period", "community"), [F.asc("community")], "r")
    raw = features.feature_cells(pairs, active, kept)
    cells = cut_lineage(features.l2_normalize(raw).join(rows, ["period", "community"]))
    ks = _ranks(pairs, config, rows, vocab)
    return Matrix(active, rows, vocab, cells, ks)


def reduce_communities(pairs: DataFrame, config: ClusterConfig = STRICT) -> Reduced:
    """Select features, normalise and run centred PCA for every period of ``pairs``."""
    mx = prepare_matrix(pairs, config)
    factors = cut_lineage(
        decomposition.row_factors(mx.cells, mx.rows.select("period", "r"), mx.ks.select("period", "k"))
    )
    loadings = cut_lineage(decomposition.row_loadings(mx.cells, factors, mx.vocab))
    signs = decomposition.component_signs(loadings)
    scores = decomposition.signed_scores(factors, signs)
    return Reduced(mx.active, mx.rows, mx.vocab, mx.cells, mx.ks, factors, signs, loadings, scores)


def reduce_communities_randomized(
    pairs: DataFrame, config: ClusterConfig = STRICT, power_iters: int = 8, seed: int = 0
) -> DataFrame:
    """(period, community, component, score) by the randomized solver."""
    mx = prepare_matrix(pairs, config)
    scores, loadings = randomized_pca(
        mx.cells, mx.rows.select("period", "r"), mx.ks.select("period", "k"),
        power_iters=power_iters, seed=seed,
    )
    signs = decomposition.component_signs(loadings.join(mx.vocab.select("period", "author", "idx"), ["period", "author"]))
    return scores.join(signs, ["period", "component"], "left").join(mx.rows, ["period", "r"]).select(
        "period", "community", "component", (F.coalesce("sign", F.lit(1.0)) * F.col("score")).alias("score")
    )


def community_scores(red: Reduced) -> DataFrame:
    """(period, community, component, score) for every active community."""
    return red.scores.join(red.rows, ["period", "r"]).select(
        "period", "community", "component", "score"
    )


def pca_summary(red: Reduced) -> DataFrame:
    """(period, component, author, variance, ratio, loading)."""
    n = red.rows.groupBy("period").agg(F.count("*").alias("_n"))
    f = (
        red.factors.select("period", "component", "eig", "total")
        .distinct()
        .join(n, "period")
        .select(
            "period",
            "component",
            F.when(F.col("_n") > 1, F.col("eig") / (F.col("_n") - 1)).otherwise(0.0).alias("variance"),
            F.when(F.col("total") > 0, F.col("eig") / F.col("total")).alias("ratio"),
        )
    )
    signed = red.loadings.join(red.signs, ["period", "component"]).select(
        "period", "component", "author", (F.col("sign") * F.col("loading")).alias("loading")
    )
    return signed.join(f, ["period", "component"]).select(
        "period", "component", "author", "variance", "ratio", "loading"
    )


def assign_clusters(red: Reduced, config: ClusterConfig = STRICT) -> DataFrame:
    """(period, community, cluster, size, distance) by k-means on the PCA scores."""
    points = clustering.points_from_scores(red.scores, red.rows)
    assigned = kmeans.kmeans_assign(
        points,
        red.ks.select("period", F.col("kc").alias("k")),
        config.restarts,
        config.seed,
        config.max_iter,
    )
    return assigned.join(red.active, ["period", "community"]).select(
        "period", "community", "cluster", F.col("n").alias("size"), "distance"
    )


def cluster_by_silhouette(pairs: DataFrame, config: ClusterConfig, candidates: list[int]) -> DataFrame:
    """Like :func:`cluster_communities`, with the number of clusters that scores the best silhouette.

    Candidates above a period's number of distinct points do not count; a
    period without any candidate forms one cluster.
    """
    red = reduce_communities(pairs, config)
    points = cut_lineage(clustering.points_from_scores(red.scores, red.rows))
    places = F.transform("features", lambda x: F.round(x, 9) + F.lit(0.0))  # adding 0 turns -0 into 0
    distinct = points.groupBy("period").agg(F.countDistinct(places).alias("n"))
    chosen = kmeans.choose_k(points, distinct, candidates, config.restarts, config.seed, config.max_iter).where("chosen")
    ks = distinct.join(chosen.select("period", "k"), "period", "left").select("period", F.coalesce("k", F.lit(1)).alias("k"))
    assigned = kmeans.kmeans_assign(points, ks, config.restarts, config.seed, config.max_iter)
    return assigned.join(red.active, ["period", "community"]).select(
        "period", "community", "cluster", F.col("n").alias("size")
    )


def cluster_communities(pairs: DataFrame, config: ClusterConfig = STRICT) -> DataFrame:
    """Group each period's active communities by the people who post in them.

    Output: period, community, cluster, size (the community's cleaned
    comments in the period, before authors are filtered) and, for presets
    with ``with_distance``, distance to the cluster's mean.
    """
    out = assign_clusters(reduce_communities(pairs, config), config)
    cols = ["period", "community", "cluster", "size"]
    if config.with_distance:
        cols.append("distance")
    return out.select(*cols)
