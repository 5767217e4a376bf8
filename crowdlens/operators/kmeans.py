"""k-means for many periods and several k at once, without a task that sees a whole period.

A period's points lie in blocks of bounded size.  Every pass joins the blocks
with small tables of centres and adds up partial results, for all periods and
all k together; only a few numbers a period reach the driver.

1. Seeding (k-means||): each round adds points to a period's summary, drawn
   with a chance that grows with their squared distance to it.  Every point then
   counts for its nearest member.  A small period's summary is all its points.
2. The weighted summary is clustered by restarts in independent tasks: k-means++,
   then jumps of single centres.  The best result of each k goes on.
3. Lloyd steps over all points follow until no centre moves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.session import ship_package, stage_table

#: Points in a block.
BLOCK = 4_096
#: Points that a round of seeding adds to a summary, at least; or this many times k.
DRAWN, DRAWN_PER_K = 1_000, 2
ROUNDS = 4
#: Jumps that a start tries.
JUMPS = 20
#: Centres that move by less, relative to their largest coordinate, have settled.
SETTLED = 1e-12

MATRIX = "array<array<double>>"
_TYPES = {
    "string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
    "array<bigint>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()), MATRIX: pa.list_(pa.list_(pa.float64())),
}
CENTRES = f"period string, k int, c {MATRIX}, sizes array<bigint>, spreads array<double>, moved boolean"


# --- one summary, in memory -----------------------------------------------


def _squared_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ c.T + (c * c).sum(axis=1), 0.0)


def _nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, ties to the first, and the squared distance to it."""
    squares = _squared_distances(x, c)
    label = squares.argmin(axis=1)
    return label, ((x - c[label]) ** 2).sum(axis=1)


def _first_centres(x: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    chosen, off = [], np.ones(len(x))
    for _ in range(k):
        chance = weights * off
        at = rng.choice(len(x), p=chance / chance.sum()) if chance.sum() > 0 else rng.integers(len(x))
        squares = ((x - x[at]) ** 2).sum(axis=1)
        off = np.minimum(off, squares) if chosen else squares
        chosen.append(at)
    return x[chosen]


def _means(x: np.ndarray, weights: np.ndarray, label: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Weighted means; a cluster without points keeps its centre."""
    totals = np.bincount(label, weights, len(before))
    sums = np.zeros_like(before)
    np.add.at(sums, label, x * weights[:, None])
    return np.where(totals[:, None] > 0, sums / np.maximum(totals, 1e-300)[:, None], before)


def _move_single_points(x: np.ndarray, weights: np.ndarray, label: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Move points one at a time while that lowers the cost, also where both means shift by it (Hartigan)."""
    label, centres = label.copy(), _means(x, weights, label, centres)
    totals, members = np.bincount(label, weights, len(centres)), np.bincount(label, minlength=len(centres))

    def gains(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each point would go, and what that saves."""
        w, own, at = weights[points][:, None], label[points], np.arange(len(points))
        squares = _squared_distances(x[points], centres)
        cost = totals * w / np.maximum(totals + w, 1e-300) * squares
        left = np.where(members[own] > 1, totals[own] - w[:, 0], np.inf)
        saved = totals[own] * w[:, 0] / np.maximum(left, 1e-300) * squares[at, own]
        cost[at, own] = np.inf
        return cost.argmin(axis=1), saved * (1 - 1e-9) - 1e-12 - cost.min(axis=1)

    while True:
        moves = 0
        for i in np.flatnonzero(gains(np.arange(len(x)))[1] > 0):
            (b,), (gain,) = gains(np.array([i]))
            if gain > 0:
                a, w = label[i], weights[i]
                centres[a] += (centres[a] - x[i]) * (w / (totals[a] - w))
                centres[b] += (x[i] - centres[b]) * (w / (totals[b] + w))
                totals[a], totals[b], label[i], moves = totals[a] - w, totals[b] + w, b, moves + 1
                members[a], members[b] = members[a] - 1, members[b] + 1
        if not moves:
            return label


def lloyd(
    x: np.ndarray, k: int, seed: int, max_iter: int = 300, weights: np.ndarray | None = None, start: np.ndarray | None = None, single: bool = True
) -> tuple[np.ndarray, float]:
    """(centres, cost) over weighted points, from ``start`` or a seeded k-means++ start.

    With ``single``, points move one at a time in the end.
    """
    weights = np.ones(len(x)) if weights is None else weights
    centres = _first_centres(x, weights, k, np.random.default_rng(seed)) if start is None else start
    for _ in range(max_iter):
        label, squares = _nearest(x, centres)
        after = _means(x, weights, label, centres)
        empty = np.setdiff1d(np.arange(k), label)
        after[empty] = x[np.argsort(-squares * (weights > 0), kind="stable")[: len(empty)]]
        if np.allclose(after, centres, rtol=0, atol=1e-12):
            break
        centres = after
    label, _ = _nearest(x, centres)
    if single and len(np.unique(label)) == k:
        label = _move_single_points(x, weights, label, centres)
    centres = _means(x, weights, label, centres)
    return centres, float((weights * _nearest(x, centres)[1]).sum())


def search(x: np.ndarray, k: int, seed: int, max_iter: int, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """As :func:`lloyd`, but goes on from its result: a centre jumps to a badly served point, and stays if that helps."""
    centres, cost = lloyd(x, k, seed, max_iter, weights)
    rng = np.random.default_rng([seed, k])
    for _ in range(JUMPS if 1 < k < len(x) else 0):
        chance = weights * _nearest(x, centres)[1]
        if chance.sum() <= 0:
            break
        start = centres.copy()
        start[rng.integers(k)] = x[rng.choice(len(x), p=chance / chance.sum())]
        other, lower = lloyd(x, k, seed, max_iter, weights, start, single=False)
        if lower < cost:
            centres, cost = other, lower
    return lloyd(x, k, seed, max_iter, weights, centres)


# --- passes over the blocks -----------------------------------------------


def _matrix(lists: pa.ListScalar, rows: int) -> np.ndarray:
    return lists.values.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1) if rows else np.zeros((0, 0))


def _arrow_schema(columns: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def _each_row(rows: DataFrame, kernel: Callable[[dict], Iterator[dict]], columns: str) -> DataFrame:
    """What ``kernel`` makes of each row; ``x`` and ``c`` arrive as matrices."""
    schema = _arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                values = {name: _matrix(v, len(v)) if name in ("x", "c") else v.as_py() for name, v in row.items()}
                yield pa.RecordBatch.from_pylist(list(kernel(values)), schema)

    return rows.mapInArrow(run, columns)


def _blocks(points: DataFrame) -> DataFrame:
    """(period, n, names, x): every period's points in blocks, and how many it has."""
    sizes = points.groupBy("period").agg(F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("community"), F.ceil(F.col("n") / BLOCK)).alias("part")
    packed = points.join(sizes, "period").groupBy("period", "n", part).agg(F.collect_list(F.struct("community", "features")).alias("p"))
    blocks = packed.select("period", "n", F.col("p.community").alias("names"), F.col("p.features").alias("x"))
    return stage_table(blocks.repartition(points.sparkSession.sparkContext.defaultParallelism), "point-blocks")


def _drawn(blocks: DataFrame, wanted: DataFrame, summary: DataFrame | None, turn: int) -> DataFrame:
    """(period, c): up to ``l`` more points a period, by exponential keys over their squared distance to the summary."""
    key = F.transform("names", lambda name: -F.log((F.shiftrightunsigned(F.xxhash64(F.lit(turn), name), 11) + 1) / float(1 << 53)))
    rows = blocks.join(wanted, "period").select("period", "l", "x", key.alias("keys"))
    if summary is not None:
        rows = rows.join(summary, "period")

    def draw(row: dict) -> Iterator[dict]:
        keys = np.array(row["keys"])
        if "c" in row:
            squares = _squared_distances(row["x"], row["c"]).min(axis=1)
            squares[squares < 1e-12 * (1 + (row["x"] ** 2).sum(axis=1))] = 0.0
            keys = np.where(squares > 0, keys / np.where(squares > 0, squares, 1.0), np.inf)
        for i in np.argsort(keys, kind="stable")[: row["l"]]:
            if np.isfinite(keys[i]):
                yield {"period": row["period"], "l": row["l"], "key": float(keys[i]), "v": row["x"][i].tolist()}

    drawn = _each_row(rows, draw, "period string, l int, key double, v array<double>")
    rank = F.row_number().over(Window.partitionBy("period").orderBy("key", "v"))
    return drawn.withColumn("_rank", rank).where(F.col("_rank") <= F.col("l")).groupBy("period").agg(F.collect_list("v").alias("c"))


def _summaries(blocks: DataFrame, ks: DataFrame) -> DataFrame:
    """(period, c, w): weighted points that stand for all points of a period."""
    most = F.greatest(F.max("k") * DRAWN_PER_K, F.lit(DRAWN)).cast("int").alias("l")
    wanted = stage_table(ks.groupBy("period").agg(most), "seeds-wanted")
    summary = stage_table(_drawn(blocks, wanted, None, 0), "seeds")
    whole = blocks.select("period", "n").distinct().join(wanted, "period")
    large = stage_table(whole.where("n > l").select("period", "l"), "large-periods")
    ones = summary.join(large, "period", "left_anti").withColumn("w", F.transform("c", lambda _: F.lit(1.0)))
    if large.isEmpty():
        return ones
    summary = summary.join(large, "period", "left_semi")
    for turn in range(1, ROUNDS + 1):
        more = summary.unionByName(_drawn(blocks, large, summary, turn))
        summary = stage_table(more.groupBy("period").agg(F.flatten(F.collect_list("c")).alias("c")), "seeds")

    def weigh(row: dict) -> Iterator[dict]:
        hits = np.bincount(_nearest(row["x"], row["c"])[0], minlength=len(row["c"]))
        for at in np.flatnonzero(hits):
            yield {"period": row["period"], "at": int(at), "w": float(hits[at])}

    counted = _each_row(blocks.select("period", "x").join(summary, "period"), weigh, "period string, at int, w double")
    weights = counted.groupBy("period", "at").agg(F.sum("w").alias("w"))
    seeds = summary.select("period", F.posexplode("c").alias("at", "v")).join(weights, ["period", "at"])
    packed = seeds.groupBy("period").agg(F.array_sort(F.collect_list(F.struct("at", "v", "w"))).alias("s"))
    return ones.unionByName(packed.select("period", F.col("s.v").alias("c"), F.col("s.w").alias("w")))


def _starts(summaries: DataFrame, ks: DataFrame, restarts: int, seed: int, max_iter: int) -> DataFrame:
    """(period, k, c): the best of ``restarts`` starts on each summary."""

    def solve(row: dict) -> Iterator[dict]:
        x, weights = row["c"], np.array(row["w"])
        k = min(row["k"], len(x)) if x.shape[1] else 1
        centres, cost = search(x, max(k, 1), seed + row["start"], max_iter, weights)
        yield {"period": row["period"], "k": row["k"], "start": row["start"], "cost": cost, "best": centres.tolist()}

    tries = ks.select("period", "k", F.explode(F.sequence(F.lit(0), F.lit(restarts - 1))).alias("start"))
    tasks = summaries.sparkSession.sparkContext.defaultParallelism
    rows = summaries.join(tries, "period").repartition(tasks, "period", "k", "start")
    solved = _each_row(rows, solve, f"period string, k int, start int, cost double, best {MATRIX}")
    # Costs that differ by rounding alone count as equal.
    return solved.groupBy("period", "k").agg(F.min_by("best", F.struct(F.round("cost", 9), "start")).alias("c"))


def _partial_sums(row: dict) -> Iterator[dict]:
    """What a block adds to the next centres, and its point that is farthest from its centre."""
    x, c = row["x"], row["c"]
    label, squares = _nearest(x, c)
    sums = np.zeros_like(c)
    np.add.at(sums, label, x)
    far = int(squares.argmax())
    yield {
        "period": row["period"], "k": row["k"], "c": c.tolist(), "sums": sums.tolist(), "sizes": np.bincount(label, minlength=len(c)).tolist(),
        "spreads": np.bincount(label, squares, len(c)).tolist(), "off": float(squares[far]), "far": x[far].tolist(),
    }


def _next_centres(parts: pa.Table) -> pa.Table:
    """The means of one period and k; clusters without points start anew at the farthest ones."""
    rows = parts.combine_chunks()
    before = _matrix(rows["c"][0], len(rows["c"][0]))
    sums = np.sum([_matrix(s, len(before)) for s in rows["sums"]], axis=0)
    sizes, spreads = (np.sum([np.array(v.as_py()) for v in rows[name]], axis=0) for name in ("sizes", "spreads"))
    after = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], before)
    off = rows["off"].to_numpy()
    for cluster, at in zip(np.flatnonzero(sizes == 0), np.argsort(-off, kind="stable")):
        if off[at] > 0:
            after[cluster] = rows["far"][int(at)].as_py()
    moved = bool(np.abs(after - before).max(initial=0.0) > SETTLED * max(1e-300, np.abs(before).max(initial=0.0)))
    made = {"period": rows["period"][0].as_py(), "k": rows["k"][0].as_py(), "c": after.tolist(), "sizes": sizes.tolist(), "spreads": spreads.tolist(), "moved": moved}
    return pa.Table.from_pylist([made], _arrow_schema(CENTRES))


def _settle(blocks: DataFrame, centres: DataFrame, max_iter: int) -> DataFrame:
    """Lloyd steps for every period and k that still moves."""
    partial = f"period string, k int, c {MATRIX}, sums {MATRIX}, sizes array<bigint>, spreads array<double>, off double, far array<double>"
    x, settled = blocks.select("period", "x"), []
    for step in range(max_iter):
        sums = _each_row(x.join(centres.select("period", "k", "c"), "period"), _partial_sums, partial)
        after = stage_table(sums.groupBy("period", "k").applyInArrow(_next_centres, CENTRES), "centres")
        moving = {r["moved"] for r in after.select("moved").distinct().collect()}
        if False in moving or step == max_iter - 1:
            settled.append(after.where(~F.col("moved") | F.lit(step == max_iter - 1)))
        if True not in moving:
            break
        centres = after.where("moved")
    result = settled[0] if settled else blocks.sparkSession.createDataFrame([], CENTRES)
    for more in settled[1:]:
        result = result.unionByName(more)
    return result


def _fit(points: DataFrame, ks: DataFrame, restarts: int, seed: int, max_iter: int) -> tuple[DataFrame, DataFrame]:
    ship_package(points.sparkSession)
    blocks = _blocks(points)
    ks = stage_table(ks.select("period", F.greatest(F.col("k"), F.lit(1)).cast("int").alias("k")).distinct(), "cluster-numbers")
    starts = stage_table(_starts(_summaries(blocks, ks), ks, restarts, seed, max_iter), "starts")
    return blocks, _settle(blocks, starts, max_iter)


def kmeans_assign(points: DataFrame, ks: DataFrame, restarts: int = 10, seed: int = 0, max_iter: int = 300) -> DataFrame:
    """Cluster each period's points into k groups.

    points: (period, community, features array<double>); ks: (period, k).
    Returns (period, community, cluster, distance): every point is in the
    cluster whose mean is nearest, and ``distance`` is the Euclidean distance to
    it.  Clusters are numbered by their smallest community.  k below 2, or points
    without dimensions, give one cluster; fewer distinct points than k give
    as many clusters.
    """
    blocks, centres = _fit(points, ks, restarts, seed, max_iter)

    def assign(row: dict) -> Iterator[dict]:
        label, squares = _nearest(row["x"], row["c"])
        for name, cluster, distance in zip(row["names"], label.tolist(), np.sqrt(squares).tolist()):
            yield {"period": row["period"], "community": name, "_at": cluster, "distance": distance}

    rows = blocks.select("period", "names", "x").join(centres.select("period", "c"), "period")
    placed = stage_table(_each_row(rows, assign, "period string, community string, _at int, distance double"), "assigned")
    firsts = placed.groupBy("period", "_at").agg(F.min("community").alias("_first"))
    number = (F.row_number().over(Window.partitionBy("period").orderBy("_first")) - 1).alias("cluster")
    return placed.join(firsts.select("period", "_at", number), ["period", "_at"]).select("period", "community", "cluster", "distance")


def point_silhouettes(x: np.ndarray, own: np.ndarray, means: np.ndarray, sizes: np.ndarray, spreads: np.ndarray) -> np.ndarray:
    """Squared-Euclidean silhouettes of labelled points, from the sums of their clusters.

    The squared distances from a point to a cluster's points add up to the
    cluster's size times that to its mean, plus the cluster's spread: the summed
    squared distances of its points to the mean.
    """
    if len(means) < 2:
        return np.zeros(len(x))
    totals, at = sizes * _squared_distances(x, means) + spreads, np.arange(len(x))
    inside = totals[at, own] / np.maximum(sizes[own] - 1, 1)
    others = totals / sizes
    others[at, own] = np.inf
    outside = others.min(axis=1)
    larger = np.maximum(inside, outside)
    scored = (sizes[own] > 1) & (larger > 0)
    return np.where(scored, (outside - inside) / np.where(scored, larger, 1.0), 0.0)


def _silhouettes(row: dict) -> Iterator[dict]:
    sizes, spreads = np.array(row["sizes"]), np.array(row["spreads"])
    means, sizes, spreads = row["c"][sizes > 0], sizes[sizes > 0], spreads[sizes > 0]
    total = point_silhouettes(row["x"], _nearest(row["x"], means)[0], means, sizes, spreads).sum()
    yield {"period": row["period"], "k": row["k"], "total": float(total), "n": len(row["x"])}


def choose_k(points: DataFrame, sizes: DataFrame, candidates: list[int], restarts: int = 10, seed: int = 0, max_iter: int = 300) -> DataFrame:
    """Score candidate numbers of clusters for every period and mark the best.

    points as for :func:`kmeans_assign`; sizes: (period, n), where candidates
    above n do not count.  Output: period, k, silhouette (mean, by squared
    distance), chosen (the best silhouette, ties to the smaller k).
    """
    ks = sizes.select("period", "n", F.explode(F.array(*map(F.lit, candidates))).alias("k")).where("k <= n").drop("n")
    blocks, centres = _fit(points, ks, restarts, seed, max_iter)
    rows = blocks.select("period", "x").join(centres.drop("moved"), "period")
    scored = _each_row(rows, _silhouettes, "period string, k int, total double, n bigint")
    mean = scored.groupBy("period", "k").agg((F.sum("total") / F.sum("n")).alias("silhouette"))
    best = Window.partitionBy("period").orderBy(F.desc("silhouette"), F.asc("k"))
    return mean.withColumn("chosen", F.row_number().over(best) == 1)
