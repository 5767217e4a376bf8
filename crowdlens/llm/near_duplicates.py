"""Near-duplicate documents by weighted overlap of five-word shingles.

A text is a bag: every shingle weighs as often as it occurs.  BagMinHash
signs the bag.  Each shingle throws points at the signature in the order of
time, at a rate equal to its weight; a component keeps its earliest point.
Two texts agree in a component with a probability equal to their weighted
Jaccard similarity, and throwing stops once no later point can count.  The
points of a shingle come from one process for each weight range 0-1, 1-2,
2-4, 4-8 and so on, so that heavier copies of a shingle share the points of
lighter ones.

Texts that agree in all rows of a band are candidates.  Texts with equal bags
are joined first.  Then every candidate is compared with the leader of its bucket,
the text that meets most others.  What is left are texts of one bucket in
different classes; only those that depart from the leader in the same way can
be similar, and these are compared too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from crowdlens.llm.components import connected
from crowdlens.llm.sampling import text_groups
from crowdlens.llm.shingles import bags, mix
from crowdlens.session import ship_package, stage_table

BANDS, ROWS = 36, 7
COMPONENTS = BANDS * ROWS
#: Texts are handled in groups of about so many characters.
TOGETHER = 2_000_000
_SEED = np.uint64(0xA0761D6478BD642F)


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def signatures(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """The earliest point of each component (n x COMPONENTS) for bags as :func:`bags` gives them."""
    earliest = np.full((n, COMPONENTS), np.inf)
    ranges = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1
    entry = np.repeat(np.arange(len(shingle)), ranges)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    rate = np.maximum(low, 1).astype(np.float64)
    owner, weight = owner[entry], weight[entry]
    seed = mix(shingle[entry] + level.astype(np.uint64) * _SEED)
    time, thrown, more = np.zeros(len(seed)), 0, 1
    while len(seed):
        number = np.arange(thrown + 1, thrown + more + 1, dtype=np.uint64)
        bits = mix(seed[:, None] ^ (number * _SEED)[None, :])
        times = time[:, None] + np.cumsum(-np.log(_uniform(bits)) / rate[:, None], axis=1)
        second = mix(bits + _SEED)
        component = (second % np.uint64(COMPONENTS)).astype(np.int64)
        height = low[:, None] + np.floor(_uniform(mix(second)) * rate[:, None])
        counts = height < weight[:, None]
        cell = (owner[:, None] * COMPONENTS + component)[counts]
        np.minimum.at(earliest.reshape(-1), cell, times[counts])
        time, thrown, more = times[:, -1], thrown + more, min(2 * more, 64)
        open_ = time < earliest.max(axis=1)[owner]
        owner, weight, low, rate, seed, time = (x[open_] for x in (owner, weight, low, rate, seed, time))
    return earliest


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in text_groups(batch.column("text").to_pylist(), TOGETHER):
            n = len(texts)
            owner, shingle, weight = bags(texts)
            earliest = signatures(owner, shingle, weight, n)
            rows = earliest.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(n, BANDS, ROWS)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
            for r in range(ROWS):
                key = mix(key * _SEED + rows[:, :, r])
            # Two sums over the bag name it whatever the order of its shingles.
            each = mix(shingle ^ mix(weight.astype(np.uint64)))
            names = []
            for part in (each, mix(each + _SEED)):
                name = np.zeros(n, np.uint64)
                np.add.at(name, owner, part)
                names.append(pa.array(name.view(np.int64)))
            filled = np.bincount(owner, minlength=n) > 0
            keys = [k if f else [] for k, f in zip(key.view(np.int64).tolist(), filled)]
            some = batch.slice(start, n)
            yield pa.RecordBatch.from_arrays(
                [some.column("document"), *names, pa.array(keys, pa.list_(pa.int64()))],
                ["document", "bag_a", "bag_b", "buckets"],
            )


def _paired(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pair number, shingle and its times left and right, for every shingle of the texts in each place."""
    n = len(left)
    owner, shingle, weight = bags([*left, *right])
    pair, side = owner % n, owner // n
    order = np.lexsort((side, shingle, pair))
    pair, shingle, weight, side = pair[order], shingle[order], weight[order], side[order]
    new = np.ones(len(pair), bool)
    new[1:] = (pair[1:] != pair[:-1]) | (shingle[1:] != shingle[:-1])
    place, firsts = np.cumsum(new) - 1, np.flatnonzero(new)
    times = np.zeros((2, len(firsts)), np.int64)
    times[side, place] = weight
    return pair[firsts], shingle[firsts], times[0], times[1]


def overlaps(left: list[str], right: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in each place of both lists."""
    n = len(left)
    pair, _, a, b = _paired(left, right)
    return np.bincount(pair, np.minimum(a, b), n) / np.maximum(np.bincount(pair, np.maximum(a, b), n), 1)


def _differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How text b departs from text a: a key for each shingle added or missing, and how often it is."""
    for batch in batches:
        right = batch.column("text_b").to_pylist()
        for start, left in text_groups(batch.column("text_a").to_pylist(), TOGETHER):
            pair_of, shingle, a, b = _paired(left, right[start : start + len(left)])
            changed = np.flatnonzero(a != b)
            pair, key = pa.array(pair_of[changed] + start), mix(shingle[changed] ^ np.where(b > a, _SEED, np.uint64(0))[changed])
            columns = [batch.column("a").take(pair), batch.column("b").take(pair), pa.array(key.view(np.int64)), pa.array(np.abs(a - b)[changed])]
            columns.append(pa.array(np.bincount(pair_of, b, len(left)).astype(np.int64)[pair_of[changed]]))
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "key", "times", "size"])


def _compare(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = batch.column("text_b").to_pylist()
            for start, left in text_groups(batch.column("text_a").to_pylist(), TOGETHER):
                similar = overlaps(left, right[start : start + len(left)]) >= least
                some = batch.slice(start, len(left)).select(["a", "b"])
                yield some.filter(pa.array(similar))

    return run


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b")


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts overlap enough, stored."""
    return stage_table(_with_texts(pairs, texts).mapInArrow(_compare(least), "a bigint, b bigint"), "similar-pairs")


def signed(docs: DataFrame) -> DataFrame:
    """Store row, document (all columns), the name of its bag and its buckets."""
    ship_package(docs.sparkSession)
    whole = docs.select(F.struct("*").alias("document"), "text")
    schema = StructType([whole.schema["document"], *[StructField(n, LongType()) for n in ("bag_a", "bag_b")]])
    rows = whole.mapInArrow(_sign, schema.add("buckets", ArrayType(LongType())))
    return stage_table(rows.withColumn("row", F.monotonically_increasing_id()), "signatures")


def classify(rows: DataFrame, least: float = 0.8) -> DataFrame:
    """The class of near-duplicates of every row of :func:`signed`.

    Returns row, doc_id, node, class_node, class_id (the smallest doc_id of
    the class) and kept, true for one row of each class.  Rows with equal bags
    of shingles share a node.  Texts without a word (null, empty or white
    space) form one class.
    """
    nodes = stage_table(rows.groupBy("bag_a", "bag_b").agg(F.min("row").alias("node")), "bags")
    first = rows.join(nodes.select(F.col("node").alias("row")), "row")
    in_bucket = first.select(F.col("row").alias("node"), F.explode("buckets").alias("bucket"))
    sizes = in_bucket.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = stage_table(in_bucket.join(sizes, "bucket"), "shared-buckets")
    # The text that meets most others is the likeliest original of its family.
    meetings = met.groupBy("node").agg(F.sum("n").alias("meetings"))
    hub = F.min(F.struct((-F.col("meetings")).alias("rank"), "node")).alias("hub")
    leaders = met.join(meetings, "node").groupBy("bucket").agg(hub)
    shared = stage_table(met.join(leaders.select("bucket", F.col("hub.node").alias("leader"), F.col("hub.rank")), "bucket"), "led-buckets")
    texts = stage_table(
        first.select(F.col("row").alias("node"), "document.text").join(shared.select("node").distinct(), "node"), "candidate-texts"
    )
    led = shared.where("node != leader").select(F.col("node").alias("b"), F.col("leader").alias("a"), "rank").distinct()
    nearest = led.groupBy("b").agg(F.min(F.struct("rank", "a")).getField("a").alias("a")).select("a", "b")
    to_leader = led.select("a", "b")
    links = _verified(nearest, texts, least)
    classes = connected(links)
    tested = nearest
    for candidates in (lambda: to_leader, lambda: _open_pairs(shared, classes, texts, least)):
        found = stage_table(_across(candidates(), classes).join(tested, ["a", "b"], "left_anti"), "open-pairs")
        links = links.unionByName(_verified(found, texts, least))
        classes = connected(links)
        tested = tested.unionByName(found)
    return _documents(rows, nodes, classes)


def _with_class(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``class``, the node itself where it has no link."""
    return rows.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))


def _across(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs whose ends are in different classes."""
    a = classes.select(F.col("node").alias("a"), F.col("class").alias("class_a"))
    b = classes.select(F.col("node").alias("b"), F.col("class").alias("class_b"))
    known = pairs.join(a, "a", "left").join(b, "b", "left")
    return known.where(F.coalesce("class_a", "a") != F.coalesce("class_b", "b")).select("a", "b")


def _open_pairs(shared: DataFrame, classes: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs that can still be similar, in buckets of three and more with several classes.

    Similar texts of sizes m and n differ in at most (1 - s) / (1 + s) * (m + n)
    shingles.  A text that failed against the leader of its bucket departs
    from it by more, so a text similar to it must share some of these
    departures.  Taken rarest first, the first that both share stands so early
    in both that the rest can still hold as many as they must share.  Texts
    that merely resemble the leader to the same degree rarely meet so.
    """
    rows = _with_class(shared.where("n > 2"), classes)
    mixed = rows.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    led = rows.join(mixed.select("bucket"), "bucket").where("node != leader")
    led = led.select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    departures = stage_table(
        _with_texts(led, texts).mapInArrow(_differ, "a bigint, b bigint, key bigint, times bigint, size bigint"), "departures"
    )
    common = departures.groupBy("a", "key").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("a", "b")
    rarest_first = own.orderBy("n", "key").rowsBetween(Window.unboundedPreceding, -1)
    ranked = departures.join(common, ["a", "key"], "left").withColumn("n", F.coalesce("n", F.lit(1)))
    ranked = ranked.withColumns({"before": F.coalesce(F.sum("times").over(rarest_first), F.lit(0)), "all": F.sum("times").over(own)})
    leaders = classes.select(F.col("node").alias("a"), F.col("class").alias("class_a"))
    known = _with_class(ranked.where("n > 1").withColumnRenamed("b", "node"), classes).join(leaders, "a", "left")
    failed = F.expr("class != coalesce(class_a, a)").alias("failed")
    known = stage_table(known.select("a", "key", "node", "class", "size", "before", "all", failed), "common-departures")
    x, y = known.alias("x"), known.where("failed").alias("y")
    most = f"{(1 - least) / (1 + least)} * (x.size + y.size) + 0.001"
    early = f"2 * x.before <= x.all - y.all + {most} and 2 * y.before <= y.all - x.all + {most}"
    meet = f"x.a = y.a and x.key = y.key and x.class != y.class and (not x.failed or x.node < y.node) and {early}"
    pairs = x.join(y, F.expr(meet))
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _documents(rows: DataFrame, nodes: DataFrame, classes: DataFrame) -> DataFrame:
    of_bag = _with_class(nodes, classes).withColumnRenamed("class", "class_node")
    rows = rows.select("document.doc_id", "row", "bag_a", "bag_b").join(of_bag, ["bag_a", "bag_b"])
    stands = rows.groupBy("class_node").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    named = rows.join(stands, "class_node")
    return named.select(
        "row", "doc_id", "node", "class_node", F.col("first.doc_id").alias("class_id"), (F.col("row") == F.col("first.row")).alias("kept")
    )


def representatives(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest doc_id."""
    rows = signed(docs)
    kept = classify(rows, least).where("kept").select("row")
    return rows.join(kept, "row").select("document.*")
