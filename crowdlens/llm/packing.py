"""Pack tokenized documents into as few training sequences as possible.

How well pieces fit depends on their lengths alone, and there are at most
``capacity`` lengths.  So the packing is planned on the count of each length,
whatever the size of the corpus: from the longest piece down, the gap beside it
is looked up among the lengths still available, then among their pair and
triple sums, and an exact fill is taken as often as the counts allow; what is
left goes, longest first, where it leaves the smallest gap.  The plan maps runs
of equally long pieces to runs of sequences, and every task applies it to its
own rows.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.ordering import put_in_order, row_numbers
from crowdlens.llm.tokens import encoder
from crowdlens.session import ship_package, stage_table

#: Pairs and triples take only lengths with more pieces than this; rarer ones serve the best-fit step, which needs a choice.
COMMON = 2
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


@dataclass
class PackingPlan:
    """Where pieces go, by their place in the order of lengths.

    Pieces ``first[i]`` up to the next entry go to the sequences from
    ``sequence[i]`` on, one each, ``offset[i]`` tokens from its start.
    """

    capacity: int
    first: list[int] = field(default_factory=list)
    sequence: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)
    sequences: int = 0


def _exact_fill(left: list[int], first: int, gap: int) -> tuple[int, ...]:
    """Two or three available lengths that fill ``gap`` beside a piece of ``first``; () if there are none.

    Lengths over ``first`` have had their turn.  Among pairs, and then among
    triples, the one wins whose rarest length is most plentiful, so that no
    length runs out early; equally plentiful ones go by the longest piece.
    """
    free = np.maximum(np.array(left) - COMMON, 0)
    free[first + 1 :] = 0
    free[first] = left[first] - 1

    shorter = np.arange(1, gap // 2 + 1)
    times = np.minimum(free[shorter], free[gap - shorter]) // (1 + (2 * shorter == gap))
    if times.any():
        b = int(shorter[times.argmax()])
        return (gap - b, b)
    best, found = 0, ()
    for a in np.flatnonzero(free[: max(gap - 1, 0)])[::-1].tolist():
        if 3 * a < gap:
            break
        pair = gap - a
        b = np.arange((pair + 1) // 2, min(a, pair - 1) + 1)
        c = pair - b
        times = np.minimum(np.minimum(free[b], free[c]), free[a]) // (1 + (a == b) + (b == c))
        if len(times) and times.max() > best:
            at = times.argmax()
            best, found = times[at], (a, int(b[at]), int(c[at]))
    return found


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Plan for ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    plan, left, place, total = PackingPlan(capacity), [0] * (capacity + 1), [0] * (capacity + 1), 0
    for length in range(1, capacity + 1):
        left[length], place[length] = counts.get(length, 0), total
        total += left[length]
    runs: list[tuple[int, int, int]] = []

    def put(length: int, times: int, sequence: int, offset: int) -> None:
        runs.append((place[length], sequence, offset))
        place[length] += times
        left[length] -= times

    def fill(lengths: tuple[int, ...], times: int) -> None:
        """New sequences, each with one piece of every length given."""
        offset, first = 0, plan.sequences
        plan.sequences += times
        for length in lengths:
            put(length, times, first, offset)
            offset += length

    if left[capacity]:
        fill((capacity,), left[capacity])
    # All single complements come first, or a pair could take the only piece that fits another.
    for length in range(capacity - 1, (capacity - 1) // 2, -1):
        rest = capacity - length
        if times := left[length] // 2 if rest == length else min(left[length], left[rest]):
            fill((length, rest), times)
    for length in range(capacity - 1, 0, -1):
        while left[length] and (rest := _exact_fill(left, length, capacity - length)):
            lengths = (length, *rest)
            fill(lengths, min(left[x] // lengths.count(x) for x in lengths))

    gaps: list[int] = []  # sizes of gaps, ascending
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by gap: first sequence, number of sequences

    def leave(gap: int, sequence: int, times: int) -> None:
        if gap and times:
            if gap not in open_runs:
                insort(gaps, gap)
            open_runs.setdefault(gap, []).append((sequence, times))

    for length in range(capacity - 1, 0, -1):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = min(capacity // length, left[length])
                times = left[length] // each
                first = plan.sequences
                fill((length,) * each, times)
                leave(capacity - each * length, first, times)
                continue
            gap = gaps[at]
            sequence, there = open_runs[gap].pop()
            if not open_runs[gap]:
                del open_runs[gap], gaps[at]
            times = min(there, left[length])
            put(length, times, sequence, capacity - gap)
            leave(gap - length, sequence, times)
            leave(gap, sequence + times, there - times)
    for first, sequence, offset in sorted(runs):
        plan.first.append(first)
        plan.sequence.append(sequence)
        plan.offset.append(offset)
    return plan


def _cut(tokenizer_json: str, end_id: int, capacity: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(tokenizer_json) as words:
            for batch in batches:
                rows = []
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode_all(batch.column("text"), struct.pack("<I", end_id))):
                    n = len(ids) // 4
                    ends = range((n - 1) % capacity + 1, n + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = max(0, end - capacity) if piece else 0
                        part = ids[4 * start : 4 * end]
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(part), *([part] if keep_ids else [])))
                names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def _assign(plan: PackingPlan):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, offset = (np.asarray(x, np.int64) for x in (plan.first, plan.sequence, plan.offset))
        for batch in batches:
            number = batch.column("_number").to_numpy()
            run_of = np.searchsorted(first, number, "right") - 1
            batch = batch.drop_columns(["_number"])
            yield batch.append_column("sequence_id", pa.array(sequence[run_of] + number - first[run_of])).append_column(
                "offset", pa.array(offset[run_of])
            )

    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their sequence and place in it.

    A document's ids are followed by ``end_id``; null or empty text is the
    end id alone.  Only documents over ``capacity`` are cut: into full pieces
    after a first one that may be shorter.  Rows with equal doc_ids are
    separate documents.  Returns doc_id, piece, start, length, ids_crc32,
    sequence_id, offset, and with ``keep_ids`` the ids as little-endian
    unsigned 32-bit integers.
    """
    ship_package(docs.sparkSession)
    schema = PIECES + (", ids binary" if keep_ids else "")
    pieces = docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_json, end_id, capacity, keep_ids), schema)
    # Written before the sort, which reads its input twice.
    pieces = put_in_order(stage_table(pieces, "cut-pieces"), "pieces", "length", "doc_id", "piece", "ids_crc32")
    counts = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most ``capacity`` rows
    plan = plan_packing({r["length"]: r["n"] for r in counts}, capacity)
    columns = schema + ", sequence_id bigint, offset bigint"
    return row_numbers(pieces, "_number").mapInArrow(_assign(plan), columns)

