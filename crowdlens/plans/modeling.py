"""Feature, decomposition and clustering reports over a data root.

Each function takes (spark, root) like :mod:`crowdlens.plans.reports` and
uses the strict preset unless it says otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array

from crowdlens.config import BROAD, STRICT, ClusterConfig
from crowdlens.operators import activity, clustering, decomposition, features, kmeans, recommendations
from crowdlens.plans import clustering as pipeline
from crowdlens.plans import tables
from crowdlens.plans.publishing import run_monthly
from crowdlens.session import cut_lineage, stage_table
from crowdlens.sources import comments


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return activity.pair_counts(comments.cleaned_comments(tables.comment_log(spark, root)))


# --- features -------------------------------------------------------------


def build_vocabulary(spark: SparkSession, root: str, config: ClusterConfig = STRICT) -> DataFrame:
    """Strict vocabulary: kept authors of each month with their feature positions."""
    _, kept = features.select_features(_pairs(spark, root), config)
    return features.build_vocabulary(kept)


def index_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly pair with frequency-ordered author and community indices."""
    return features.index_pairs(_pairs(spark, root))


def feature_cells(spark: SparkSession, root: str, config: ClusterConfig = STRICT) -> DataFrame:
    """Non-zero cells of the strict community-by-author count matrix."""
    pairs = _pairs(spark, root)
    active, kept = features.select_features(pairs, config)
    return features.feature_cells(pairs, active, kept)


def default_k(spark: SparkSession, root: str, config: ClusterConfig = STRICT) -> DataFrame:
    """Per month, the number of active communities and the default k."""
    cleaned = comments.cleaned_comments(tables.comment_log(spark, root))
    return features.default_k(cleaned.withColumn("n", F.lit(1)), config)


def _matrix(spark: SparkSession, root: str, config: ClusterConfig):
    pairs = _pairs(spark, root)
    active, kept = features.select_features(pairs, config)
    vocab = features.build_vocabulary(kept)
    cells = features.feature_cells(pairs, active, kept).join(
        vocab.select("period", "author", "idx"), ["period", "author"]
    )
    return active, vocab, cells


def community_vectors(spark: SparkSession, root: str, config: ClusterConfig = STRICT) -> DataFrame:
    """Sparse vectors of kept-author counts per active community and month."""
    active, vocab, cells = _matrix(spark, root, config)
    size = vocab.groupBy("period").agg(F.count("*").alias("size"))
    size = active.select("period").distinct().join(size, "period", "left")
    return features.pack_vectors(active, cells, "community", "idx", "n", size)


def l2_normalize(spark: SparkSession, root: str, config: ClusterConfig = STRICT) -> DataFrame:
    """Unit-length author-count vectors per active community and month."""
    active, _, cells = _matrix(spark, root, config)
    normed = features.l2_normalize(cells)
    return features.pack_vectors(active, normed, "community", "idx", "v", None)


def author_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Sparse vectors of community counts per author and month."""
    pairs = _pairs(spark, root)
    sizes = activity.community_counts(pairs)
    cidx = features.community_positions(sizes, [F.desc("n"), F.asc("community")], "cidx").drop("n")
    cells = pairs.join(cidx, ["period", "community"])
    size = sizes.groupBy("period").agg(F.count("*").alias("size"))
    authors = pairs.select("period", "author").distinct()
    return features.pack_vectors(authors, cells, "author", "cidx", "n", size)


# --- decomposition --------------------------------------------------------


def _reduced(spark: SparkSession, root: str, config: ClusterConfig = STRICT) -> pipeline.Reduced:
    return pipeline.reduce_communities(_pairs(spark, root), config)


def pca_exact(spark: SparkSession, root: str) -> DataFrame:
    """Centred principal-component scores of each month's normalised community vectors."""
    return pipeline.community_scores(_reduced(spark, root))


def pca_randomized(spark: SparkSession, root: str) -> DataFrame:
    """Randomized approximation of :func:`pca_exact` for matrices too wide for it."""
    return pipeline.reduce_communities_randomized(_pairs(spark, root), STRICT)


def pca_summary(spark: SparkSession, root: str) -> DataFrame:
    """Explained variance, ratio and signed loadings of each month's components."""
    return pipeline.pca_summary(_reduced(spark, root))


def kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    """k-means clusters of each month's reduced community points."""
    red = _reduced(spark, root)
    return pipeline.assign_clusters(red, STRICT).select("period", "community", "cluster")


# --- labelled embeddings --------------------------------------------------


def centroid_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distance from each labelled embedding to the mean of its label."""
    points = clustering.clean_embeddings(tables.embeddings(spark, root))
    return clustering.centroid_distances(points)


def silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette of the labelled embeddings, squared and plain Euclidean."""
    points = cut_lineage(clustering.clean_embeddings(tables.embeddings(spark, root)))
    return clustering.silhouette_scores(points)


# --- model selection ------------------------------------------------------


def choose_k(spark: SparkSession, root: str, candidates: list[int] | None = None) -> DataFrame:
    """Per month and candidate k: k-means on the PCA scores scored by squared silhouette."""
    red = _reduced(spark, root)
    points = clustering.points_from_scores(red.scores, red.rows)
    n = red.rows.groupBy("period").agg(F.count("*").alias("n"))
    return kmeans.choose_k(points, n, candidates or list(range(2, 11)), STRICT.restarts, STRICT.seed, STRICT.max_iter)


# --- jobs -----------------------------------------------------------------


def community_overlap(spark: SparkSession, root: str, more_than: int = 100) -> DataFrame:
    """Pairs of active communities sharing authors, with shared counts and Jaccard.

    The shared-author counts are the off-diagonal of the binary
    community-by-community Gram matrix, summed over authors; its diagonal
    holds each community's distinct authors.
    """
    cleaned = comments.cleaned_comments(tables.comment_log(spark, root))
    active = activity.active_communities(cleaned.withColumn("n", F.lit(1)), more_than)
    rows = features.community_positions(active.select("period", "community"), [F.asc("community")], "r")
    # Stored, the active communities have a known size: if it is small, Spark drops other comments before it counts pairs.
    rows = stage_table(rows, "active_communities")
    pairs = activity.restrict_to_active(_pairs(spark, root), rows)
    cells = pairs.join(rows, ["period", "community"]).select("period", "r", "author", F.lit(1.0).alias("x"))
    g = cut_lineage(decomposition.gram(cells, "r", "author", "x"))
    authors = g.where(F.col("i") == F.col("j")).select("period", F.col("i").alias("r"), F.col("w").alias("d"))
    sizes = stage_table(rows.join(authors, ["period", "r"]), "active_community_sizes")
    off = g.where(F.col("i") < F.col("j"))
    a = sizes.select("period", F.col("r").alias("i"), F.col("community").alias("community_a"), F.col("d").alias("da"))
    b = sizes.select("period", F.col("r").alias("j"), F.col("community").alias("community_b"), F.col("d").alias("db"))
    shared = F.round("w").cast("bigint")
    return off.join(a, ["period", "i"]).join(b, ["period", "j"]).select(
        "period",
        "community_a",
        "community_b",
        shared.alias("shared"),
        (shared / (F.col("da") + F.col("db") - shared)).alias("jaccard"),
    )


def recommend_communities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Up to ``k`` communities for each author that people with the same interests post in."""
    return recommendations.recommend(comments.cleaned_comments(tables.comment_log(spark, root)), k)


def embed_authors(spark: SparkSession, root: str, rank: int = 10) -> DataFrame:
    """Ten principal-component scores per author and month (uncentred projections).

    The components are the leading eigenvectors of the covariance between the
    month's communities.
    """
    pairs = cut_lineage(_pairs(spark, root))
    sizes = activity.community_counts(pairs)
    feats = features.community_positions(sizes, [F.asc("community")], "c")
    feats = cut_lineage(feats.withColumnRenamed("n", "total"))
    m = pairs.groupBy("period").agg(F.countDistinct("author").alias("m"))
    n = feats.groupBy("period").agg(F.count("*").alias("nc"))
    ks = m.join(n, "period").select("period", F.least(F.lit(rank), "m", "nc").cast("int").alias("k"))
    cells = pairs.join(feats.select("period", "community", "c"), ["period", "community"]).select(
        "period", "c", "author", F.col("n").cast("double").alias("x")
    )
    factors = cut_lineage(decomposition.column_pca(cells, feats.select("period", "c", "total"), m, ks))
    proj = cells.join(factors.withColumnRenamed("i", "c"), ["period", "c"])
    return proj.groupBy("period", "author", "component").agg(
        F.sum(F.col("x") * F.col("u")).alias("score")
    )


def cluster_communities_broad(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Broad monthly clustering of month ``period`` (latest by default), stored under its key."""
    return run_monthly(spark, root, BROAD, period)


def cluster_communities_monthly(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Strict monthly clustering of month ``period`` (latest by default), stored under its key."""
    return run_monthly(spark, root, STRICT, period)


def silhouette_sampled(
    spark: SparkSession, root: str, sample_size: int = 2000, seed: int = 0
) -> DataFrame:
    """Silhouette of a large clustering, estimated from a seeded sample.

    The clustering: every author of a month is a point (their ten
    principal-component scores from :func:`embed_authors`), grouped by
    MLlib k-means with k = floor(sqrt(communities of the month)).  The plain
    Euclidean silhouette is quadratic in points, so it is computed exactly
    on a seeded sample of about ``sample_size`` points per month; the
    squared-Euclidean silhouette of all points comes from MLlib's
    evaluator, which is linear.  Output: period, k, points, sampled,
    silhouette (sampled, Euclidean), squared_silhouette (all points).
    """
    scores = embed_authors(spark, root)
    pts = cut_lineage(
        scores.groupBy("period", "author")
        .agg(F.array_sort(F.collect_list(F.struct("component", "score"))).alias("_s"))
        .select("period", "author", array_to_vector(F.col("_s.score")).alias("features"))
    )
    sizes = activity.community_counts(_pairs(spark, root)).groupBy("period").agg(
        F.count("*").alias("communities")
    )
    samples = []
    stats = []
    for row in pts.groupBy("period").agg(F.count("*").alias("n")).join(sizes, "period").collect():
        period, n = row["period"], row["n"]
        if n < 2:
            continue
        k = max(2, min(int(math.isqrt(row["communities"])), n))
        data = pts.where(F.col("period") == period)
        model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features").fit(data)
        labelled = model.transform(data)
        squared = ClusteringEvaluator(featuresCol="features").evaluate(labelled)
        stats.append((period, k, n, float(squared)))
        samples.append(
            labelled.sample(fraction=min(1.0, sample_size / n), seed=seed).select(
                "period",
                F.xxhash64("author").alias("vec_id"),
                F.col("prediction").cast("int").alias("label"),
                vector_to_array("features").alias("x"),
            )
        )
    schema = "period string, k int, points bigint, squared_silhouette double"
    if not samples:
        return spark.createDataFrame([], schema).select(
            "period", "k", "points", F.lit(0).cast("bigint").alias("sampled"),
            F.lit(None).cast("double").alias("silhouette"), "squared_silhouette",
        )
    sample = samples[0]
    for df in samples[1:]:
        sample = sample.unionByName(df)
    sample = cut_lineage(sample)
    est = clustering.euclidean_silhouette(sample, group="period").groupBy("period").agg(
        F.count("*").alias("sampled"), F.avg("s").alias("silhouette")
    )
    return spark.createDataFrame(stats, schema).join(est, "period", "left").select(
        "period", "k", "points", F.coalesce("sampled", F.lit(0)).cast("bigint").alias("sampled"),
        "silhouette", "squared_silhouette",
    )
