"""Language identification with error-correcting output codes.

Every language has a codeword, and one binary classifier per bit tells the
languages with a 1 from those with a 0 by the n-grams of a text.  A text gets
the language whose codeword loses least against all the classifiers, weighted
by how sure each of them is; a close second marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.sampling import about_each, text_groups
from crowdlens.session import ship_package

UNKNOWN = "und"
#: N-grams are UTF-8 bytes of the lower-case text, hashed to so many places.
ORDERS, PLACES = (3, 4), 1 << 16
#: Documents per language to learn from, about.
LEARNED = 2_000
#: Overlapping n-grams repeat evidence: a text counts as at most so many of them.
EVIDENCE = 100
TOGETHER = 500_000
#: Bytes whose n-grams are in memory at once; longer texts are added up piece by piece.
SLICE = 1 << 19
#: Stands before every text, so that no n-gram holds letters of two.
_PAD = b" " * (max(ORDERS) - 1)


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language, whose columns are different ways to split the languages in two.

    There are ten columns per doubling of the languages, or all ways if they
    are fewer.  Of 200 random sets the one whose closest rows differ most is taken.
    """
    if languages <= 1:
        return np.zeros((languages, 0))
    rng, length = np.random.default_rng(7), min(2 ** (languages - 1) - 1, int(np.ceil(10 * np.log2(languages))))

    def draw() -> np.ndarray:
        splits: set[tuple[int, ...]] = set()
        while len(splits) < length:
            # The first language always has a 1, as a split and its reverse are the same.
            split = (1, *rng.integers(0, 2, languages - 1).tolist())
            if not all(split):
                splits.add(split)
        return 2.0 * np.array(sorted(splits)).T - 1

    return max((draw() for _ in range(200)), key=lambda c: length - np.max(c @ c.T - 2 * length * np.eye(languages)))


def _bytes_of(text: str | None) -> bytes:
    return b"".join([_PAD, (text or "").lower().encode("utf-8", "surrogatepass"), b" "])


def _grams(parts: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the n-grams that start at each byte of ``parts``, in slices of bounded size with their first byte."""
    joined = np.frombuffer(b"".join([*parts, _PAD]), np.uint8)
    for start in range(0, sum(map(len, parts)), SLICE):
        stop = min(start + SLICE, len(joined) - len(_PAD))
        data, found = joined[start : stop + max(ORDERS) - 1].astype(np.uint32), []
        for order in ORDERS:
            value = np.full(stop - start, order, np.uint32)
            for k in range(order):
                value = value * np.uint32(0x01000193) + data[k : k + stop - start]
            found.append((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - 16))
        yield start, np.stack(found, axis=1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            totals.setdefault(lang, np.zeros(PLACES, np.int64))
            for _, grams in _grams([_bytes_of(text)]):
                totals[lang] += np.bincount(grams.reshape(-1), minlength=PLACES)
    for lang, counts in totals.items():
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(places)), pa.array(places), pa.array(counts[places])], ["lang", "place", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """``weights[place, bit]`` speaks for a 1 in that bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, score from 0 to 1, and whether the second language is close.

        Texts without a letter are ``und`` with score 0, as is everything for
        a model without languages.  Of equally near languages the first by
        name is taken.
        """
        if not texts:
            return []
        lettered = [any(map(str.isalpha, t or "")) for t in texts]
        if len(self.languages) < 2:
            return [(self.languages[0], 1.0, False) if ok and self.languages else (UNKNOWN, 0.0, False) for ok in lettered]
        parts = [_bytes_of(t) for t in texts]
        ends, sums = np.cumsum([len(p) for p in parts]), np.zeros((len(texts), self.weights.shape[1]))
        for start, grams in _grams(parts):
            first, last = np.searchsorted(ends, [start, start + len(grams) - 1], "right")
            begins = np.concatenate([[0], ends[first:last] - start])
            sums[first : last + 1] += np.add.reduceat(self.weights[grams[:, 0]] + self.weights[grams[:, 1]], begins, axis=0)
        sizes = np.diff(ends, prepend=0)[:, None] * len(ORDERS)
        margins = sums / sizes * np.minimum(sizes, EVIDENCE)
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None, :, :]).mean(axis=2)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        best, second = np.argmax(chance, axis=1), np.sort(chance, axis=1)[:, -2]
        return [
            (self.languages[b], float(p[b]), bool(s > 0.5 * p[b])) if ok else (UNKNOWN, 0.0, False)
            for b, p, s, ok in zip(best, chance, second, lettered)
        ]


def learn(docs: DataFrame, learned: int = LEARNED) -> LanguageModel:
    """Fit the classifiers on text and lang of about ``learned`` documents per language.

    Documents without text or lang are left out.
    """
    ship_package(docs.sparkSession)
    sample = about_each(docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"]), "lang", learned)
    counted = sample.select("lang", "text").mapInArrow(_count, "lang string, place bigint, n bigint")
    table = counted.groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()  # at most PLACES rows per language
    languages = sorted(table["lang"].unique())
    counts = np.full((len(languages), PLACES), 0.5)
    counts[np.searchsorted(languages, table["lang"]), table["place"]] += table["n"]
    chance, codes = counts / counts.sum(axis=1, keepdims=True), codewords(len(languages))
    bits = [np.log(chance[c > 0].mean(axis=0)) - np.log(chance[c < 0].mean(axis=0)) for c in codes.T]
    return LanguageModel(languages, codes, np.array(bits, np.float32).reshape(-1, PLACES).T.copy())


def detect(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous for every text, read whole."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for _, texts in text_groups(batch.column("text").to_pylist(), TOGETHER) for x in model.predict(texts)]
            columns = list(zip(*found)) or [(), (), ()]
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double, ambiguous boolean")
