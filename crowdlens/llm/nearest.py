"""Nearest neighbours by Euclidean distance, with multiprobe p-stable hashing.

A hash function projects a vector on a random Gaussian direction and cuts the
line into slots of one width.  A few functions make a table's bucket.  A query
visits its own buckets and those a step to either side, of all tables together
in the order in which they are likely to hold its neighbours: the nearer the
crossed slot borders, the sooner.  All rows of the visited buckets are compared
by exact distance.

How fine the buckets are and how many to visit is settled on the true
neighbours of some queries, so that the wanted share of neighbours is found.
Vectors that are null, zero or hold a null or non-finite component take no
part, nor do those of another than the most frequent length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.session import ship_package, stage_table

TABLES = 4
#: Rows to a bucket, about, and the most that are compared at once.
BUCKET, BLOCK = 1_000, 2_048
#: Slot width in standard deviations of the projections.
WIDTH = 2.0
#: Most buckets that a query visits; coarser buckets need fewer.
VISITS = 256
#: Queries whose true neighbours settle the index, and the share of neighbours to find.
FITTED, FOUND = 100, 0.95
#: Buckets above this share of a table's rows are split, so there are at most as many as its inverse.
LARGE_SHARE = 1e-4

FOUND_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def closest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of each query: (query number, row number, distance), nearest first, ties to the smaller id.

    A quick product finds who may be among them; their distances are then
    taken from the vectors themselves.
    """
    squares = (queries**2).sum(axis=1)[:, None] - 2 * queries @ rows.T + (rows**2).sum(axis=1)
    squares[query_ids[:, None] == ids] = np.inf
    limit = np.partition(squares, k - 1, axis=1)[:, k - 1] if k < len(rows) else np.full(len(queries), np.inf)
    slack = 1e-9 * ((queries**2).sum(axis=1) + (rows**2).sum(axis=1).max(initial=0))
    q, r = np.nonzero((squares <= (limit + slack)[:, None]) & np.isfinite(squares))
    distance = np.sqrt(((queries[q] - rows[r]) ** 2).sum(axis=1))
    order = np.lexsort((ids[r], distance, q))
    q, r, distance = q[order], r[order], distance[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], r[rank < k], distance[rank < k]


@dataclass(frozen=True)
class Hashes:
    """``tables`` x ``functions`` projections; ``visits`` buckets serve one query."""

    directions: np.ndarray  # table, dimension, function; in slots
    shifts: np.ndarray  # table, function
    visits: int = 1

    @staticmethod
    def draw(dimension: int, functions: int, spread: float, seed: int = 0) -> Hashes:
        """Without functions, one table with one bucket."""
        rng, tables = np.random.default_rng(seed), TABLES if functions else 1
        width = WIDTH * (spread or 1.0)
        return Hashes(rng.standard_normal((tables, dimension, functions)) / width, rng.random((tables, functions)))

    def _name(self, table: int, slots: np.ndarray) -> np.ndarray:
        """One number for each bucket; should two share it, their rows are compared together."""
        name = np.full(slots.shape[:-1], table + 1, np.uint64)
        for j in range(slots.shape[-1]):
            name = (name ^ slots[..., j].astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            name ^= name >> np.uint64(29)
        return name.view(np.int64)

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        """The bucket of every row in each table."""
        return np.stack([self._name(t, np.floor(rows @ d + s)) for t, (d, s) in enumerate(zip(self.directions, self.shifts))], axis=1)

    def probes(self, rows: np.ndarray, visits: int) -> np.ndarray:
        """Up to ``visits`` buckets of every row, the most promising first.

        Crossing a border costs the squared distance to it.  Costs add up over
        functions, so keeping the cheapest steps after each function keeps the
        cheapest of all.
        """
        names, costs = [], []
        for t, (d, s) in enumerate(zip(self.directions, self.shifts)):
            at = rows @ d + s
            own = np.floor(at)
            steps, cost = np.zeros((len(rows), 1, 0)), np.zeros((len(rows), 1))
            for j in range(at.shape[1]):
                low = at[:, j] - own[:, j]
                borders = np.stack([np.zeros(len(rows)), low**2, (1 - low) ** 2], axis=1)
                cost = (cost[:, :, None] + borders[:, None, :]).reshape(len(rows), -1)
                last = np.broadcast_to(np.tile([0.0, -1.0, 1.0], steps.shape[1])[None, :, None], (len(rows), 3 * steps.shape[1], 1))
                steps = np.concatenate([np.repeat(steps, 3, axis=1), last], axis=2)
                best = np.argsort(cost, axis=1, kind="stable")[:, :visits]
                cost, steps = np.take_along_axis(cost, best, 1), np.take_along_axis(steps, best[:, :, None], 1)
            names.append(self._name(t, own[:, None, :] + steps))
            costs.append(cost)
        order = np.argsort(np.concatenate(costs, axis=1), axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(np.concatenate(names, axis=1), order, 1)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) of the vectors that take part."""
    v = F.col("v")
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").alias("v")).where(v.isNotNull() & F.coalesce(whole, F.lit(False)))
    length = rows.groupBy(F.size("v").alias("length")).agg(F.count("*").alias("n")).agg(F.max_by("length", F.struct("n", -F.col("length"))).alias("length"))
    return rows.join(F.broadcast(length), F.size("v") == F.col("length")).drop("length")


def _true_neighbours(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, np.ndarray]]:
    """(query number, vector) of each true neighbour of a few queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v")) if len(batch) else np.zeros((0, queries.shape[1]))
            for start in range(0, len(x), BLOCK):
                q, r, score = closest(ids, queries, batch.column("vec_id").to_numpy()[start : start + BLOCK], x[start : start + BLOCK], k)
                some = batch.slice(start).take(pa.array(r))
                yield pa.RecordBatch.from_arrays([pa.array(q), some.column("vec_id"), pa.array(score), some.column("v")], ["query_id", "vec_id", "score", "v"])

    near = rows.mapInArrow(run, f"{FOUND_SCHEMA}, v {rows.schema['v'].dataType.simpleString()}")
    first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return [(r["query_id"], np.array(r["v"], float)) for r in near.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= k).collect()]


def fit(rows: DataFrame, queries: DataFrame, k: int, found: float = FOUND) -> Hashes:
    """The finest buckets with which ``found`` of the true neighbours lie within ``VISITS`` visits, and the visits that takes.

    Settled on about ``FITTED`` queries, compared with all rows.  Without
    functions there is one bucket, which holds every row.
    """
    n = rows.count()
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED).collect()
    if not sample:
        return Hashes.draw(1, 0, 1.0)
    ids, x = np.array([r["vec_id"] for r in sample]), np.array([r["v"] for r in sample], float)
    near = _true_neighbours(rows, ids, x, k)
    spread = float(np.sqrt(((x - x.mean(axis=0)) ** 2).sum(axis=1).mean()))
    of, neighbours = np.array([q for q, _ in near], int), np.array([v for _, v in near]).reshape(-1, x.shape[1])
    for functions in range(max(0, round(np.log2(max(n, 1) / BUCKET))), 0, -1):
        hashes = Hashes.draw(x.shape[1], functions, spread)
        probes, homes = hashes.probes(x, VISITS), hashes.buckets(neighbours)
        met = (probes[of][:, :, None] == homes[:, None, :]).any(axis=2)
        visit = np.where(met.any(axis=1), met.argmax(axis=1), VISITS)
        needed = int(np.quantile(visit, found, method="higher")) if len(visit) else 0
        if needed < VISITS:
            return Hashes(hashes.directions, hashes.shifts, needed + 1)
    return Hashes.draw(x.shape[1], 0, spread)


def _placed(rows: DataFrame, name: str, buckets) -> DataFrame:
    """Every row once for each of its buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                some = batch.slice(start, BLOCK)
                named = buckets(_matrix(some.column("v")))
                lists = pa.ListArray.from_arrays(np.arange(0, named.size + 1, named.shape[1], dtype=np.int32), pa.array(named.reshape(-1)))
                yield pa.RecordBatch.from_arrays([some.column("vec_id"), some.column("v"), lists], [name, "v", "buckets"])

    schema = f"{name} bigint, v {rows.schema['v'].dataType.simpleString()}, buckets array<bigint>"
    return rows.mapInArrow(run, schema).select(name, "v", F.explode(F.array_distinct("buckets")).alias("bucket"))


def _compare(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        x, ids, query_ids = _matrix(rows["v"]), rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        found = []
        for start in range(0, len(queries), BLOCK):
            some = slice(start, start + BLOCK)
            q, r, score = closest(query_ids[some], _matrix(queries["v"].slice(start, BLOCK)), ids, x, k)
            found.append(pa.table({"query_id": query_ids[some][q], "vec_id": ids[r], "score": score}))
        return pa.concat_tables(found)

    return run


def _parts(placed: DataFrame) -> DataFrame:
    """(bucket, parts) for buckets that are too large for one task."""
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("n"))
    least = max(BLOCK, int(placed.count() * LARGE_SHARE))
    return sizes.where(F.col("n") > least).select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))


def _search(rows: DataFrame, queries: DataFrame, hashes: Hashes, k: int) -> DataFrame:
    """(query_id, vec_id, score): each query's ``k`` nearest rows in the buckets that it visits."""
    homes = _placed(rows, "vec_id", hashes.buckets)
    visits = _placed(queries, "query_id", lambda x: hashes.probes(x, hashes.visits))
    row_parts = stage_table(_parts(homes.select("bucket")), "large-buckets").withColumnRenamed("parts", "row_parts")
    query_parts = stage_table(_parts(visits.select("bucket")), "busy-buckets").withColumnRenamed("parts", "query_parts")

    def split(placed: DataFrame, own: str, other: str, key: str) -> DataFrame:
        """A row goes to one part of its own side's rows, and meets every part of the other side."""
        sized = placed.join(F.broadcast(row_parts), "bucket", "left").join(F.broadcast(query_parts), "bucket", "left").fillna(1, [own, other])
        mine = F.pmod(F.xxhash64(key), F.col(own)).cast("int").alias(own)
        return sized.select("bucket", key, "v", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    cell = ["bucket", "row_parts", "query_parts"]
    compared = (
        split(visits, "query_parts", "row_parts", "query_id").groupBy(*cell)
        .cogroup(split(homes, "row_parts", "query_parts", "vec_id").groupBy(*cell))
        .applyInArrow(_compare(k), FOUND_SCHEMA)
    )
    # A pair can come from every table, so the nearest k are among the first k times so many.
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    first = compared.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= k * TABLES)
    return first.select("query_id", "vec_id", "score").distinct()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, found: float = FOUND) -> DataFrame:
    """(query_id, rank, vec_id, score): about ``found`` of each query's ``k`` nearest vectors.

    Both tables have vec_id and embedding; rows with the query's own vec_id are
    no candidates.  Ranks start at 1, nearest first, ties to the smaller
    vec_id.  A query gets ``k`` rows, or all candidates where there are fewer:
    those whose buckets hold too few are compared with every row.  An empty
    table gives no rows.
    """
    ship_package(vectors.sparkSession)
    rows, asked = stage_table(usable(vectors), "vectors"), stage_table(usable(queries), "queries")
    hashes = fit(rows, asked, k, found)
    result = stage_table(_search(rows, asked, hashes, k), "neighbours")
    if hashes.directions.shape[2]:
        served = result.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= k)
        short = stage_table(asked.join(served, asked.vec_id == served.query_id, "left_anti"), "short-queries")
        if not short.isEmpty():
            everywhere = Hashes.draw(hashes.directions.shape[1], 0, 1.0)
            whole = _search(rows, short, everywhere, k)
            result = result.join(short, result.query_id == short.vec_id, "left_anti").unionByName(whole)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return result.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
