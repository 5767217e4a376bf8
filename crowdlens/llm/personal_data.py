"""Personal data in texts: known patterns, made consistent by a skip-chain CRF.

E-mail addresses, IP addresses, payment cards and phone numbers have patterns.
A conditional random field over the tokens with a digit or an at sign adds
what the patterns miss: a number written once in full and later in part, or
without its sign.  Neighbouring tokens share a potential, and so do distant
tokens that are equal or end in the same digits; loopy belief propagation lets
them settle on one label across the document.  All other tokens are outside.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.sampling import about, text_groups
from crowdlens.llm.spans import Covered
from crowdlens.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LABELS = 1 + len(KINDS)  # 0 is outside
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Runs without white space that hold a digit or an at sign; each run is read once, from its start.
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
#: Tokens of a shape, alone and with a neighbour's shape, are counted in so many places.
PLACES = 1 << 14
#: Documents to learn from, about; only those with a digit or an at sign count.
LEARNED = 20_000
ROUNDS, SURE = 20, 0.95
TOGETHER = 2_000_000

Span = tuple[int, int, str]


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their at signs so that no run is read twice."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end(), "email"
        free = match.end() if match else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def known_personal_data(text: str) -> list[Span]:
    """(start, end, kind) of the known kinds, kind by kind as listed."""
    found = list(_emails(text))
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _shape(token: str) -> str:
    """Letters as a, digits as 0, runs of letters as one."""
    return re.sub(r"a+", "a", re.sub(r"[0-9]", "0", re.sub(r"[^\W\d_]", "a", token)))


@dataclass
class Tokens:
    """Tokens of several texts with their features and links."""

    text: list[int]
    start: list[int]
    end: list[int]
    features: np.ndarray
    links: np.ndarray  # rows (token, token, kind of link): 0 neighbours, 1 repeated or similar


def tokens_of(texts: list[str]) -> Tokens:
    owner, starts, ends, features, links = [], [], [], [], []
    for number, text in enumerate(texts):
        seen: dict[str, int] = {}
        shape, last_end = "", -2
        for m in TOKEN.finditer(text):
            token = m[0].strip(".,;:!?\"'")
            if not token:
                continue
            start = m.start() + m[0].index(token)
            here, before = len(starts), shape if last_end + 1 == m.start() else "-"
            shape = _shape(token)
            owner.append(number)
            starts.append(start)
            ends.append(start + len(token))
            features.append([zlib.crc32(f"{k}{v}".encode("utf-8", "surrogatepass")) % PLACES for k, v in (("s", shape), ("b", before + " " + shape))])
            if before != "-":
                links.append((here - 1, here, 0))
            digits = _digits(token)
            for name in {token, digits[-7:] if len(digits) >= 7 else token}:
                if name in seen and seen[name] != here:
                    links.append((seen[name], here, 1))
                seen[name] = here
            last_end = m.end()
    return Tokens(owner, starts, ends, np.array(features, np.int64).reshape(-1, 2), np.array(links, np.int64).reshape(-1, 3))


def _labels(tokens: Tokens, known: list[list[Span]]) -> np.ndarray:
    """The label of the known span that each token touches, or 0."""
    labels = np.zeros(len(tokens.text), np.int64)
    covered = [[Covered(span for span in spans if span[2] == kind) for kind in KINDS] for spans in known]
    for i, (text, start, end) in enumerate(zip(tokens.text, tokens.start, tokens.end)):
        labels[i] = next((label for label, spans in enumerate(covered[text], 1) if spans.touches(start, end)), 0)
    return labels


@dataclass(frozen=True)
class PersonalDataModel:
    """Log-potentials: ``node[place, label]``, ``prior[label]`` and ``link[kind, label, label]``."""

    node: np.ndarray
    prior: np.ndarray
    link: np.ndarray

    def beliefs(self, tokens: Tokens, labels: np.ndarray) -> np.ndarray:
        """Label probabilities after ``ROUNDS`` rounds of messages; known labels are held."""
        own = self.prior + self.node[tokens.features].mean(axis=1)
        held = labels > 0
        own[held] = -30.0
        own[held, labels[held]] = 0.0
        a, b, kind = tokens.links.T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        potential = np.concatenate([self.link[kind], self.link[kind].transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        messages = np.zeros((len(source), LABELS))
        for _ in range(ROUNDS if len(source) else 0):
            total = own.copy()
            np.add.at(total, target, messages)
            sent = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + potential, axis=1)
            messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
        np.add.at(own, target, messages)
        own = np.exp(own - own.max(axis=1, keepdims=True))
        return own / own.sum(axis=1, keepdims=True)

    def spans(self, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
        """Known spans of each text, and those that the field adds, kind by kind and by start."""
        found = [list(spans) for spans in known]
        tokens = tokens_of(texts)
        if tokens.text:
            labels = _labels(tokens, found)
            chance = self.beliefs(tokens, labels)
            best = np.where((labels == 0) & (chance.max(axis=1) >= SURE), chance.argmax(axis=1), 0)
            added: list[list] = []
            for i in np.flatnonzero(best):
                kind, text, start, end = KINDS[best[i] - 1], tokens.text[i], tokens.start[i], tokens.end[i]
                if added and added[-1][0] == text and added[-1][3] == kind and texts[text][added[-1][2] : start] == " ":
                    added[-1][2] = end
                else:
                    added.append([text, start, end, kind])
            for text, start, end, kind in added:
                found[text].append((start, end, kind))
        return [sorted(spans, key=lambda s: (KINDS.index(s[2]), s[0])) for spans in found]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, link = np.zeros((PLACES, LABELS), np.int64), np.zeros((2, LABELS, LABELS), np.int64)
    for batch in batches:
        for _, texts in text_groups(batch.column("text").to_pylist(), TOGETHER):
            tokens = tokens_of(texts)
            labels = _labels(tokens, [known_personal_data(t) for t in texts])
            np.add.at(node, (tokens.features.reshape(-1), np.repeat(labels, 2)), 1)
            a, b, kind = tokens.links.T
            np.add.at(link, (kind, labels[a], labels[b]), 1)
    flat = np.concatenate([node.reshape(-1), link.reshape(-1)])
    used = np.flatnonzero(flat)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["place", "n"])


def learn(docs: DataFrame, learned: int = LEARNED) -> PersonalDataModel:
    """Fit the potentials, piece by piece, to the known spans of about ``learned`` documents."""
    ship_package(docs.sparkSession)
    sample = about(docs.select("doc_id", "text").dropna(subset=["text"]), learned).where(F.col("text").rlike("[0-9@]"))
    counted = sample.select("text").mapInArrow(_counts, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    table, flat = counted.toPandas(), np.zeros(PLACES * LABELS + 2 * LABELS * LABELS)
    flat[table["place"]] = table["n"]
    node, link = flat[: PLACES * LABELS].reshape(PLACES, LABELS), flat[PLACES * LABELS :].reshape(2, LABELS, LABELS)
    share = (node.sum(axis=0) + 1.0) / (node.sum() + LABELS)
    chance = (node + 2.0 * share) / (node.sum(axis=1, keepdims=True) + 2.0)
    link = link + link.transpose(0, 2, 1)
    # Few links count as none; equal distant tokens are expected to agree.
    pairs = (link + 10.0 * np.outer(share, share)) / (link.sum(axis=(1, 2), keepdims=True) + 10.0)
    ends = pairs.sum(axis=2)
    potential = np.log(pairs) - np.log(ends[:, :, None] * ends[:, None, :])
    potential[1] += 2.0 * np.eye(LABELS)
    return PersonalDataModel(np.log(chance) - np.log(share), np.log(share), np.clip(potential, -5, 5))


def find(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """doc_id, ``known`` and ``spans`` (start, end, kind) of every text; none for null."""
    ship_package(docs.sparkSession)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def column(found: list[list[Span]]) -> pa.Array:
        return pa.array([[{"start": s, "end": e, "kind": k} for s, e, k in spans] for spans in found], spans_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_groups([t or "" for t in batch.column("text").to_pylist()], TOGETHER):
                known = [known_personal_data(t) for t in texts]
                spans = model.spans(texts, known)
                ids = batch.column("doc_id").slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, column(known), column(spans)], ["doc_id", "known", "spans"])

    spans = "array<struct<start: bigint, end: bigint, kind: string>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, known {spans}, spans {spans}")
