"""Secrets in texts: known patterns, and strings that look random.

Known kinds are assignments to names such as ``token``, access keys and long
hexadecimal strings.  Beyond them, two Markov models of characters, one of
random strings and one of ordinary words and identifiers, judge every long
run of key characters; a run that the first explains far better is reported as
``random``.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.sampling import about
from crowdlens.llm.spans import Covered
from crowdlens.session import ship_package

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
#: What the models judge: long runs with a letter and a digit.
CANDIDATE = re.compile(
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
)
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
#: Documents whose words stand for ordinary strings, about.
LEARNED = 2_000

Span = tuple[int, int, str]


def known_secrets(text: str) -> list[Span]:
    """(start, end, kind) of the known kinds, by start and then by kind as listed."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def random_strings(n: int = 6_000, seed: int = 11) -> list[str]:
    """Samples of the random class: uniform over the alphabets that keys use."""
    rng = random.Random(seed)
    alphabets = ("0123456789abcdef", string.ascii_letters + string.digits, ALPHABET, string.ascii_uppercase + string.digits)
    return ["".join(rng.choices(alphabets[i % len(alphabets)], k=rng.randint(20, 64))) for i in range(n)]


def _transitions(strings: Iterable[str]) -> np.ndarray:
    """How often each character follows each other one; the last place stands for all others."""
    places = {c: i for i, c in enumerate(ALPHABET)}
    counts = np.zeros((len(ALPHABET) + 1, len(ALPHABET) + 1))
    for s in strings:
        at = [places.get(c, len(ALPHABET)) for c in s]
        np.add.at(counts, (at[:-1], at[1:]), 1)
    return counts


@dataclass(frozen=True)
class RandomnessModel:
    """``ratio[a, b]``: log-likelihood ratio, random over ordinary, of b after a."""

    ratio: np.ndarray
    least: float = 0.7

    def looks_random(self, run: str) -> bool:
        at = [ALPHABET.index(c) for c in run]
        return float(self.ratio[at[:-1], at[1:]].mean()) >= self.least

    def secrets(self, text: str, known: list[Span]) -> list[Span]:
        """The known spans and those random runs that touch none of them, in order."""
        covered = Covered(known)
        more = [(*m.span(), "random") for m in CANDIDATE.finditer(text) if not covered.touches(*m.span()) and self.looks_random(m[0])]
        return sorted([*known, *more], key=lambda s: (s[0], KINDS.index(s[2])))


def fit(random_samples: Iterable[str], ordinary: np.ndarray) -> RandomnessModel:
    """Train on strings labelled random and on the transition counts of ordinary ones."""
    chance = [np.log(c / c.sum(axis=1, keepdims=True)) for c in (_transitions(random_samples) + 1.0, ordinary + 0.5)]
    return RandomnessModel(chance[0] - chance[1])


def _ordinary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(ALPHABET) + 1, len(ALPHABET) + 1))
    for batch in batches:
        for text in batch.column("text").to_pylist():
            known = known_secrets(text)
            covered = Covered(known)
            words = re.finditer(r"[A-Za-z][A-Za-z0-9_-]{3,}", text)
            counts += _transitions(m[0] for m in words if not covered.touches(*m.span()))
    a, b = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(counts[a, b].astype(np.int64))], ["a", "b", "n"])


def learn(docs: DataFrame, learned: int = LEARNED) -> RandomnessModel:
    """Fit on generated random strings and on the words of about ``learned`` documents."""
    ship_package(docs.sparkSession)
    sample = about(docs.select("doc_id", "text").dropna(subset=["text"]), learned).select("text")
    table = sample.mapInArrow(_ordinary, "a bigint, b bigint, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(ALPHABET) + 1, len(ALPHABET) + 1))
    counts[table["a"], table["b"]] = table["n"]
    return fit(random_strings(), counts)


def scan(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """doc_id and ``spans`` (start, end, kind) of every text; none for null."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            spans = [[{"start": s, "end": e, "kind": k} for s, e, k in model.secrets(t, known_secrets(t))] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, spans array<struct<start: bigint, end: bigint, kind: string>>")


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
