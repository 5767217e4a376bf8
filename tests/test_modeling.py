"""Numerical checks of features, PCA, k-means and silhouettes against NumPy."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crowdlens.config import ClusterConfig
from crowdlens.operators import activity, features, kmeans
from crowdlens.plans import clustering as pipeline
from crowdlens.plans import modeling, tables
from crowdlens.sources import comments

# Low thresholds so that sf0.01 has several active communities per month.
SMALL = ClusterConfig(community_min=12, author_min=2, restarts=10)


@pytest.fixture(scope="module")
def pairs(spark, sf001):
    cleaned = comments.cleaned_comments(tables.comment_log(spark, sf001))
    return activity.pair_counts(cleaned).cache()


@pytest.fixture(scope="module")
def reduced(pairs):
    return pipeline.reduce_communities(pairs, SMALL)


def _matrix(red, period):
    rows = red.rows.where(F.col("period") == period).toPandas().sort_values("r")
    vocab = red.vocab.where(F.col("period") == period).toPandas()
    cells = red.cells.where(F.col("period") == period).toPandas()
    x = np.zeros((len(rows), len(vocab)))
    for c in cells.itertuples():
        x[c.r, int(vocab.set_index("author").loc[c.author, "idx"])] = c.n
    return rows, x


def _numpy_scores(x, k):
    norms = np.linalg.norm(x, axis=1)
    norms[norms == 0] = 1.0
    xn = x / norms[:, None]
    xc = xn - xn.mean(axis=0)
    u, s, vt = np.linalg.svd(xc, full_matrices=False)
    scores = u[:, :k] * s[:k]
    for j in range(k):
        top = np.argmax(np.abs(vt[j]))
        scores[:, j] *= np.sign(vt[j][top])
    return scores, s[:k] ** 2 / (len(x) - 1), xc


def test_positions_match_row_number(spark, pairs):
    counts = activity.author_counts(pairs)
    got = features.positions(counts, ["period"], [F.desc("n"), F.asc("author")])
    w = Window.partitionBy("period").orderBy(F.desc("n"), F.asc("author"))
    want = counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_pca_matches_numpy(spark, reduced):
    ks = {r["period"]: r["k"] for r in reduced.ks.collect()}
    scores = pipeline.community_scores(reduced).toPandas()
    checked = 0
    for period, k in ks.items():
        if k < 2:
            continue
        rows, x = _matrix(reduced, period)
        want, var, _ = _numpy_scores(x, k)
        got = np.zeros_like(want)
        sub = scores[scores.period == period].merge(rows, on=["period", "community"])
        for r in sub.itertuples():
            got[r.r, r.component] = r.score
        # Compare components whose eigenvalue is separated from the next one.
        _, _, xc = _numpy_scores(x, 1)
        sv = np.linalg.svd(xc, compute_uv=False)
        for j in range(k):
            if j + 1 < len(sv) and abs(sv[j] - sv[j + 1]) < 1e-6:
                continue
            np.testing.assert_allclose(got[:, j], want[:, j], atol=1e-6)
        checked += 1
    assert checked > 0


def test_pca_summary_variance_and_unit_loadings(spark, reduced):
    summary = pipeline.pca_summary(reduced).toPandas()
    for (period, comp), grp in summary.groupby(["period", "component"]):
        assert abs((grp["loading"] ** 2).sum() - 1) < 1e-6
        top = grp.loc[grp["loading"].abs().idxmax(), "loading"]
        assert top > 0
    for period in summary["period"].unique():
        rows, x = _matrix(reduced, period)
        k = summary[summary.period == period]["component"].nunique()
        _, var, xc = _numpy_scores(x, k)
        got = summary[summary.period == period].groupby("component")["variance"].first().to_numpy()
        np.testing.assert_allclose(got, var, rtol=1e-6, atol=1e-9)


def test_randomized_close_to_exact(spark, pairs):
    rnd = pipeline.reduce_communities_randomized(pairs, SMALL).toPandas()
    red = pipeline.reduce_communities(pairs, SMALL)
    ks = {r["period"]: r["k"] for r in red.ks.collect()}
    for period, k in ks.items():
        if k < 1:
            continue
        rows, x = _matrix(red, period)
        want, var, xc = _numpy_scores(x, k)
        sub = rnd[rnd.period == period].merge(rows, on=["period", "community"])
        got = np.zeros((len(rows), k))
        for r in sub.itertuples():
            got[r.r, r.component] = r.score
        got_var = (got**2).sum(axis=0) / (len(rows) - 1)
        np.testing.assert_allclose(got_var, var, rtol=0.02, atol=1e-9)
        np.testing.assert_allclose(got.mean(axis=0), 0, atol=1e-6)
        gram = got.T @ got
        np.testing.assert_allclose(gram - np.diag(np.diag(gram)), 0, atol=1e-6)
        # The returned scores' subspace keeps >= 98% of the exact top-k variance.
        basis, _ = np.linalg.qr(got)
        captured = np.linalg.norm(basis.T @ want) ** 2
        assert captured >= 0.98 * np.linalg.norm(want) ** 2


def test_kmeans_nearest_centre_and_numbering(spark, reduced):
    assigned = pipeline.assign_clusters(reduced, SMALL).toPandas()
    scores = pipeline.community_scores(reduced).toPandas()
    for period, grp in assigned.groupby("period"):
        pts = scores[scores.period == period].pivot(index="community", columns="component", values="score")
        if pts.empty:
            continue
        grp = grp.set_index("community").loc[pts.index]
        x = pts.to_numpy()
        labels = grp["cluster"].to_numpy()
        centres = np.array([x[labels == c].mean(axis=0) for c in range(labels.max() + 1)])
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assert (d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-9).all()
        np.testing.assert_allclose(grp["distance"], np.sqrt(d[np.arange(len(x)), labels]), atol=1e-9)
        firsts = [min(n.encode() for n in grp.index[labels == c]) for c in range(labels.max() + 1)]
        assert firsts == sorted(firsts)
        # No worse than ten independent seeded restarts.
        k = labels.max() + 1
        best = min(kmeans.lloyd(x, k, 1000 + s)[1] for s in range(10))
        assert d[np.arange(len(x)), labels].sum() <= best + 1e-9


def test_community_overlap_bruteforce(spark, sf001, pairs):
    got = modeling.community_overlap(spark, sf001, more_than=12).toPandas()
    p = pairs.toPandas()
    sizes = p.groupby(["period", "community"])["n"].sum()
    active = {k for k, v in sizes.items() if v > 12}
    members = {}
    for r in p.itertuples():
        if (r.period, r.community) in active:
            members.setdefault((r.period, r.community), set()).add(r.author)
    want = {}
    keys = sorted(members)
    for i, (pa, ca) in enumerate(keys):
        for pb, cb in keys[i + 1 :]:
            if pa != pb:
                continue
            a, b = sorted([ca, cb], key=lambda s: s.encode())
            shared = len(members[(pa, ca)] & members[(pb, cb)])
            if shared:
                union = len(members[(pa, ca)] | members[(pb, cb)])
                want[(pa, a, b)] = (shared, shared / union)
    assert len(got) == len(want) > 0
    for r in got.itertuples():
        s, j = want[(r.period, r.community_a, r.community_b)]
        assert r.shared == s and abs(r.jaccard - j) < 1e-12


def test_embed_authors_matches_numpy(spark, sf001, pairs):
    got = modeling.embed_authors(spark, sf001).where(F.col("period") == "2011-02").toPandas()
    p = pairs.where(F.col("period") == "2011-02").toPandas()
    comms = sorted(p["community"].unique(), key=lambda s: s.encode())
    auths = sorted(p["author"].unique())
    ci = {c: i for i, c in enumerate(comms)}
    ai = {a: i for i, a in enumerate(auths)}
    x = np.zeros((len(auths), len(comms)))
    for r in p.itertuples():
        x[ai[r.author], ci[r.community]] = r.n
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals)
    vals, vecs = vals[order], vecs[:, order[:10]]
    for j in range(vecs.shape[1]):
        top = np.argmax(np.abs(vecs[:, j]))
        vecs[:, j] *= np.sign(vecs[top, j])
    want = x @ vecs
    for j in range(10):
        if abs(vals[j] - vals[j + 1]) < 1e-8 * vals[0]:
            continue
        sub = got[got.component == j]
        g = np.zeros(len(auths))
        g[[ai[a] for a in sub["author"]]] = sub["score"]
        np.testing.assert_allclose(g, want[:, j], atol=1e-6)


def test_vectors_are_unit_or_empty(spark, sf001):
    out = modeling.l2_normalize(spark, sf001).collect()
    for r in out:
        assert r["values"] == [] or abs(sum(v * v for v in r["values"]) - 1) < 1e-9
        assert r["indices"] == sorted(r["indices"])


def test_author_vectors_sum_to_author_counts(spark, sf001, pairs):
    vec = {(r["period"], r["author"]): sum(r["values"]) for r in modeling.author_vectors(spark, sf001).collect()}
    totals = {(r["period"], r["author"]): r["n"] for r in activity.author_counts(pairs).collect()}
    assert vec == totals


def test_history_chunks_concatenate_to_full_histories(spark, pairs):
    chunks = features.community_history_chunks(pairs, max_entries=7).collect()
    joined = {}
    for r in sorted(chunks, key=lambda r: (r["period"], r["community"], r["chunk"])):
        assert len(r["entries"]) <= 7
        joined.setdefault((r["period"], r["community"]), []).extend((e["author"], e["n"]) for e in r["entries"])
    full = {(r["period"], r["community"]): [(e["author"], e["n"]) for e in r["entries"]]
            for r in activity.community_histories(pairs).collect()}
    assert joined == full


def test_embedding_filters_match_python_on_odd_rows(spark, data_dir):
    emb = tables.embeddings(spark, os.path.join(data_dir, "odd"))
    rows = emb.collect()
    ok = [r for r in rows if r["label"] is not None and r["embedding"] is not None
          and all(v is not None for v in r["embedding"])]
    lengths = collections.Counter(len(r["embedding"]) for r in ok)
    top = max(lengths.values())
    mode = min(n for n, c in lengths.items() if c == top)
    kept = {r["vec_id"]: r for r in ok if len(r["embedding"]) == mode}
    got = {r["vec_id"]: r for r in modeling.centroid_distances(spark, os.path.join(data_dir, "odd")).collect()}
    assert set(got) == set(kept)
    by_label = collections.defaultdict(list)
    for r in kept.values():
        by_label[r["label"]].append(np.array(r["embedding"], dtype=float))
    centres = {k: np.mean(v, axis=0) for k, v in by_label.items()}
    for vid, r in kept.items():
        want = np.linalg.norm(np.array(r["embedding"], dtype=float) - centres[r["label"]])
        assert abs(got[vid]["distance"] - want) < 1e-6
