"""Communities to suggest to authors, from the communities that share their members.

Two communities are as similar as the cosine between their sets of authors.
An author's score for a new community adds up its similarity to each of their
own.  Authors with the same communities get the same suggestions, so scores
are computed once per distinct set of communities and then handed to every
author with that set.

Scores are added up in tiles: a task gets a block of sets and the
similarities to one part of the communities, and keeps only the best of that
part for each set.  Neither the scores nor the similarities of every set are
ever written as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.operators.decomposition import gram_of_lists
from crowdlens.operators.features import community_positions
from crowdlens.session import cut_lineage, ship_package, stage_table

# Sums in another order differ by far less than this; scores this close are equal.
SAME_SCORE = 1e-9

# Bounds on what one tile holds: similarities (12 bytes each) and sets of communities.
_TILE_SIMILARITIES = 4_000_000
_TILE_SETS = 100_000


def similarities(sets: DataFrame) -> DataFrame:
    """(c, d, similarity) for communities that share authors, both ways round.

    sets: (members, communities, authors), each distinct set with its number of authors.
    """
    weight = F.array_repeat(F.sqrt("authors"), F.size("communities"))
    lists = sets.select(F.lit("all").alias("period"), F.col("communities").alias("rs"), weight.alias("xs"))
    shared = cut_lineage(gram_of_lists(lists))
    # Stored, the sizes of the communities are known to be small when Spark plans their joins to all pairs.
    size = stage_table(shared.where("i = j").select("i", F.col("w").alias("size")), "community_sizes")
    pairs = (
        shared.where("i != j")
        .join(size.withColumnRenamed("size", "size_i"), "i")
        .join(size.select(F.col("i").alias("j"), F.col("size").alias("size_j")), "j")
        .select("i", "j", (F.col("w") / F.sqrt(F.col("size_i") * F.col("size_j"))).alias("similarity"))
    )
    return pairs.select(F.col("i").alias("c"), F.col("j").alias("d"), "similarity").unionByName(
        pairs.select(F.col("j").alias("c"), F.col("i").alias("d"), "similarity")
    )


def _lists(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The lists of a column, as views of its values."""
    for chunk in column.chunks:
        values, ends = chunk.values.to_numpy(), chunk.offsets.to_numpy()
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            yield values[start:end]


def _best(score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores above 0; close ones by position."""
    found = np.flatnonzero(score)
    if len(found) > k:
        values = score[found]
        found = found[values > np.partition(values, -k)[-k] - SAME_SCORE]
    found = found[np.argsort(-score[found], kind="stable")]
    step = np.cumsum(-np.diff(score[found], prepend=score[found[:1]]) >= SAME_SCORE)
    return found[np.lexsort((found, step))][:k]


def _score_tile(parts: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best communities of one part for each set of a block.

    Part p holds the communities p, p + parts, p + 2 * parts and so on.
    """

    def run(sets: pa.Table, similar: pa.Table) -> pa.Table:
        to = dict(zip(similar["d"].to_pylist(), zip(_lists(similar["places"]), _lists(similar["similarities"]))))
        part = similar["part"][0].as_py() if to else 0
        score = np.zeros(1 + max((int(places.max()) for places, _ in to.values()), default=0))
        ends, best, scores = [0], [np.zeros(0, np.int32)], [np.zeros(0)]
        for own in _lists(sets["communities"]):
            score[:] = 0
            for places, similarity in filter(None, map(to.get, own.tolist())):
                score[places] += similarity
            here = own[own % parts == part] // parts
            score[here[here < len(score)]] = 0
            top = _best(score, k)
            ends.append(ends[-1] + len(top))
            best.append((top * parts + part).astype(np.int32))
            scores.append(score[top])
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(x)) for x in (best, scores)]
        return pa.table([sets["members"], *lists], ["members", "c", "score"])

    return run


def best_of_parts(sets: DataFrame, similar: DataFrame, k: int) -> DataFrame:
    """(members, c, score): for each set, the ``k`` best new communities of every part, the overall best among them."""
    spark = sets.sparkSession
    ship_package(spark)
    parts = max(1, -(-similar.count() // _TILE_SIMILARITIES))
    blocks = max(-(-sets.count() // _TILE_SETS), -(-2 * spark.sparkContext.defaultParallelism // parts))
    every_part, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (parts, blocks))
    left = sets.select("members", "communities", F.pmod(F.xxhash64("members"), F.lit(blocks)).cast("int").alias("block"), every_part.alias("part"))
    rows = similar.groupBy("d", F.pmod("c", F.lit(parts)).alias("part")).agg(F.collect_list(F.struct(F.expr(f"c div {parts}").cast("int").alias("place"), "similarity")).alias("e"))
    right = rows.select("d", "part", F.col("e.place").alias("places"), F.col("e.similarity").alias("similarities"), every_block.alias("block"))
    tiles = left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
    best = tiles.applyInArrow(_score_tile(parts, k), "members string, c array<int>, score array<double>")
    return best.select("members", F.explode(F.arrays_zip("c", "score")).alias("e")).select("members", "e.c", "e.score")


def recommend(memberships: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-scored communities for each author that they are not in yet.

    memberships: (author, community), repeats allowed.  Equal scores go by
    community name.  Output: author, rank from 1, community, score.
    """
    members = memberships.select("author", "community").distinct()
    names = cut_lineage(
        community_positions(
            members.select(F.lit("all").alias("period"), "community").distinct(), [F.asc("community")], "r"
        ).select("community", "r")
    )
    authors = cut_lineage(
        members.join(names, "community")
        .groupBy("author")
        .agg(F.sort_array(F.collect_list("r")).alias("communities"))
        .withColumn("members", F.sha2(F.array_join("communities", ","), 256))
    )
    sets = cut_lineage(authors.groupBy("members").agg(F.any_value("communities").alias("communities"), F.count("*").alias("authors")))
    scores = cut_lineage(best_of_parts(sets, similarities(sets), k))
    by_score = Window.partitionBy("members").orderBy(F.desc("score"))
    lower = F.coalesce(F.lag("score").over(by_score) - F.col("score") >= SAME_SCORE, F.lit(False)).cast("int")
    steps = scores.withColumn("lower", lower).withColumn("step", F.sum("lower").over(by_score))
    # Positions follow names, so they settle ties as names would.
    rank = F.row_number().over(Window.partitionBy("members").orderBy("step", "c"))
    best = steps.withColumn("rank", rank).where(F.col("rank") <= k).join(names.withColumnRenamed("r", "c"), "c")
    return authors.select("author", "members").join(best, "members").select("author", "rank", "community", "score")
