"""Bounded samples to fit models on, chosen by a hash of doc_id so that reruns agree."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def about(docs: DataFrame, most: int) -> DataFrame:
    """All documents if there are at most ``most``, else about ``most`` of them."""
    n = docs.select("doc_id").count()
    return docs if n <= most else docs.where(_draw() < most / n)


def about_each(docs: DataFrame, group: str, most: int) -> DataFrame:
    """As :func:`about` for each value of ``group``, of which there must be few."""
    counts = docs.groupBy(group).agg(F.count("*").alias("n")).collect()
    chosen = F.lit(False)
    for row in counts:
        chosen |= F.col(group).eqNullSafe(F.lit(row[group])) & (_draw() < most / row["n"])
    return docs.where(chosen)


def _draw():
    return F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 11) / float(1 << 53)


def text_groups(texts: list[str | None], size: int) -> Iterator[tuple[int, list[str | None]]]:
    """Neighbouring texts with about ``size`` characters together, and the place of the first."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total > size:
            yield start, texts[start : i + 1]
            start, total = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]
