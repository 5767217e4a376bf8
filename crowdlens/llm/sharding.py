"""Split a corpus into shards of nearly equal bytes: histogram sort.

Documents are ordered by a hash of their text, then by a hash of their
doc_id.  Exact bytes are counted between evenly spaced candidate boundaries;
where no candidate comes close enough to an ideal boundary, the stretch
around it is counted again with candidates 1,024 times denser.  When every
boundary is settled, the documents move once.  Equal texts are neighbours and
stay in one shard unless they are too heavy for that; then the doc_id hash
divides them.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.ordering import put_in_order, row_numbers
from crowdlens.session import stage_table

#: A key has six digits of ten bits; one round of counting settles a digit.
DIGIT_BITS, DIGITS = 10, 6
KEY_BITS, FAN_OUT = DIGIT_BITS * DIGITS, 1 << DIGIT_BITS


def document_bytes() -> Column:
    """Stored size: UTF-8 bytes and one separator; a null text has none."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _key(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def _narrow(
    rows: DataFrame, key: str, below: int, targets: dict[int, float], near: float
) -> tuple[dict[int, int], dict[int, tuple[int, int]]]:
    """Boundaries on one key with about ``targets`` bytes under them.

    ``below`` counts the bytes ahead of these rows.  Returns the settled
    boundaries, and for the others the single key value that holds them with
    the bytes below it.  A round returns at most 1,024 counts for each open
    stretch.
    """
    settled: dict[int, int] = {}
    stretches = {0: (below, sorted(targets))}  # leading digits: bytes below, boundaries inside
    for level in range(1, DIGITS + 1):
        digits = F.shiftright(key, KEY_BITS - DIGIT_BITS * level)
        inside = rows.where(F.shiftright(digits, DIGIT_BITS).isin(list(stretches))) if level > 1 else rows
        counts = {r["at"]: r["size"] for r in inside.groupBy(digits.alias("at")).agg(F.sum("size").alias("size")).collect()}
        narrower: dict[int, tuple[int, list[int]]] = {}
        for lead, (under, boundaries) in stretches.items():
            first = lead << DIGIT_BITS
            edges = list(accumulate((counts.get(first + d, 0) for d in range(FAN_OUT)), initial=under))
            for j in boundaries:
                at = min(bisect_right(edges, targets[j]) - 1, FAN_OUT - 1)
                best = min((at, at + 1), key=lambda e: abs(edges[e] - targets[j]))
                if abs(edges[best] - targets[j]) <= near:
                    settled[j] = (first + best) << (KEY_BITS - DIGIT_BITS * level)
                else:
                    narrower.setdefault(first + at, (edges[at], []))[1].append(j)
        stretches = narrower
        if not stretches:
            break
    return settled, {j: (value, under) for value, (under, boundaries) in stretches.items() for j in boundaries}


def splitters(keys: DataFrame, shards: int, tolerance: float = 0.01) -> list[tuple[int, int]]:
    """The ``shards - 1`` boundaries (text key, document key) over rows ``text_key, doc_key, size``.

    The bytes below each differ from the ideal by at most ``tolerance``
    shards, or by one document where a single document is heavier.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    near, targets = tolerance * total / shards, {j: j * total / shards for j in range(1, shards)}
    settled, heavy = _narrow(keys, "text_key", 0, targets, near)
    found = {j: (key, 0) for j, key in settled.items()}
    for value, under in set(heavy.values()):
        inside = {j: targets[j] for j, at in heavy.items() if at == (value, under)}
        divided, single = _narrow(keys.where(F.col("text_key") == value), "doc_key", under, inside, near)
        found |= {j: (value, key) for j, key in divided.items()} | {j: (value, key) for j, (key, _) in single.items()}
    return [found[j] for j in range(1, shards)]


def shard_documents(docs: DataFrame, shards: int, tolerance: float = 0.01) -> DataFrame:
    """All columns of ``docs`` as struct ``document``, with ``size``, ``shard`` and ``slot``.

    Slots number a shard's documents from 0.  Rows lie partitioned and sorted
    by shard and slot.  Null texts count as empty; rows with equal text and
    equal doc_id share a shard.
    """
    text_key, doc_key = _key(F.coalesce("text", F.lit(""))), _key(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(1))
    whole = docs.select(F.struct("*").alias("document"), text_key.alias("text_key"), doc_key.alias("doc_key"), document_bytes().alias("size"))
    bounds = splitters(stage_table(whole.select("text_key", "doc_key", "size"), "shard-keys"), shards, tolerance)
    above = [
        ((F.col("text_key") > a) | ((F.col("text_key") == a) & (F.col("doc_key") >= b))).cast("int") for a, b in bounds
    ]
    moved = put_in_order(whole.withColumn("shard", sum(above, F.lit(0))), "shards", "shard", "text_key", "doc_key")
    numbered = row_numbers(moved, "_number")
    firsts = {r["shard"]: r["n"] for r in moved.groupBy("shard").agg(F.count("*").alias("n")).collect()}  # one row per shard
    starts = list(accumulate((firsts.get(s, 0) for s in range(shards)), initial=0))
    start = F.element_at(F.array(*[F.lit(x).cast("long") for x in starts]), F.col("shard") + 1)
    return numbered.select("document", "size", "shard", (F.col("_number") - start).alias("slot"))
