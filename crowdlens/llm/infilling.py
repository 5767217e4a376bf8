"""Fill-in-the-middle texts: a document's lines as prefix, middle and suffix in another order.

Where a line begins is looked up in a learned rank index.  It holds straight
segments through the boundaries of all lines of a batch, none off by more than
a stated error, and what each segment misses as a small integer.  A cut is
predicted from its rank and put exactly right by that integer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.session import ship_package

#: Precede prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
#: How far, in bytes, a predicted boundary may be off.
MOST_ERROR = 1_000
#: Bytes of text that are cut together; a longer text is cut alone.
TOGETHER = 8 << 20
_WINDOW = 64

SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


@dataclass(frozen=True)
class RankIndex:
    """Finds the position of a boundary from its rank, exactly."""

    firsts: np.ndarray  # rank at which each segment begins
    heights: np.ndarray  # position there
    slopes: np.ndarray
    residuals: np.ndarray  # for every rank: true less predicted position

    @staticmethod
    def fit(positions: np.ndarray, most_error: int = MOST_ERROR) -> RankIndex:
        """Segments as long as one line can pass every position within ``most_error``.

        ``positions`` ascend.  From a segment's first point the slopes that
        still serve all points so far narrow with each point; when none is
        left, the next segment begins.
        """
        firsts, slopes, first, window = [], [], 0, _WINDOW
        while first < len(positions):
            rise = positions[first + 1 : first + 1 + window] - positions[first]
            steps = np.arange(1, len(rise) + 1)
            least = np.maximum.accumulate((rise - most_error) / steps)
            most = np.minimum.accumulate((rise + most_error) / steps)
            served = int(np.searchsorted(least > most, True))
            if served == window:
                window *= 2
                continue
            firsts.append(first)
            slopes.append((least[served - 1] + most[served - 1]) / 2 if served else 0.0)
            first, window = first + 1 + served, max(_WINDOW, 2 * served)
        firsts, slopes = np.array(firsts, np.int64), np.array(slopes)
        index = RankIndex(firsts, positions[firsts], slopes, np.zeros(0, np.int8))
        missed = positions - index.predict(np.arange(len(positions)))
        size = np.min_scalar_type(-int(np.abs(missed).max(initial=0)) - 1)
        return RankIndex(firsts, index.heights, slopes, missed.astype(size))

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, "right") - 1
        return self.heights[segment] + np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)

    def locate(self, ranks: np.ndarray) -> np.ndarray:
        return self.predict(ranks) + self.residuals[ranks]


def _draws(doc_ids: list[int | None], seed: int) -> np.ndarray:
    """Four 32-bit numbers per document from the SHA-256 of seed and doc_id; a null id is an empty one."""
    digests = [hashlib.sha256(f"{seed}:{'' if d is None else d}".encode()).digest()[:16] for d in doc_ids]
    return np.frombuffer(b"".join(digests), ">u4").astype(np.int64).reshape(-1, 4)


def _text_slices(texts: pa.Array) -> Iterator[slice]:
    """Neighbouring texts with about ``TOGETHER`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        reach = (ends[start - 1] if start else 0) + TOGETHER
        stop = max(start + 1, int(np.searchsorted(ends, reach, "right")))
        yield slice(start, stop)
        start = stop


def _rearranged(doc_ids: pa.Array, texts: pa.Array, seed: int, moved: int, suffix_first: int, markers: tuple[str, str, str]) -> pa.RecordBatch:
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    low, edges = edges[0], edges - edges[0]
    data = data[low : low + edges[-1]]
    # Every line ends after its line feed or with its text.
    bounds = np.union1d(np.flatnonzero(data == 10) + 1, edges)
    index = RankIndex.fit(bounds)
    base = np.searchsorted(bounds, edges)
    n, base = np.diff(base), base[:-1]
    draws = _draws(doc_ids.to_pylist(), seed)
    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    first, second = index.locate(base + cuts[:, 0]), index.locate(base + cuts[:, 1])
    marked = np.zeros(len(texts), bool)
    for marker in markers:
        marked |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (draws[:, 2] % 100 >= moved)
    form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < suffix_first, "spm", "psm"))
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    p, s, m = (x.encode() for x in markers)
    raw, out = data.tobytes(), []
    for kind, start, a, b, end in zip(form.tolist(), edges.tolist(), first.tolist(), second.tolist(), edges[1:].tolist()):
        if kind == "plain":
            out.append(raw[start:end])
        elif kind == "psm":
            out.append(b"".join((p, raw[start:a], s, raw[b:end], m, raw[a:b])))
        else:
            out.append(b"".join((s, raw[b:end], p, raw[start:a], m, raw[a:b])))
    return pa.RecordBatch.from_arrays(
        [
            doc_ids,
            pa.array(n),
            pa.array(form),
            pa.array(chars[first] - chars[edges[:-1]], mask=plain),
            pa.array(chars[second] - chars[first], mask=plain),
            pa.array(out, pa.binary()).view(pa.string()),
        ],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def rearrange(
    docs: DataFrame, seed: int = 7, moved: int = 100, suffix_first: int = 50, markers: tuple[str, str, str] = MARKERS
) -> DataFrame:
    """doc_id, number of lines, form, characters before and within the middle, and the new text.

    Two cuts between lines, drawn from ``seed`` and doc_id, part a text.
    ``moved`` percent of the texts change, ``suffix_first`` percent of these to
    suffix, prefix, middle (``spm``), the others to prefix, suffix, middle
    (``psm``).  Texts that are null (treated as empty), empty or hold a marker
    stay ``plain``, without character counts.  Rows with equal doc_ids are cut
    by the same draws, each on its own lines.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for rows in _text_slices(texts):
                size = rows.stop - rows.start
                yield _rearranged(ids.slice(rows.start, size), texts.slice(rows.start, size), seed, moved, suffix_first, markers)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def restored(form: str = "form", output: str = "output", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The document's text again, from a rearranged one and its form."""
    parts = F.split(output, "|".join(map(re.escape, markers)), -1)
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )
