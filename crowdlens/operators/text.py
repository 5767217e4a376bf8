"""Word statistics over cleaned comment bodies.

Tokens are the pieces of a body split on the single space character only:
case, punctuation, tabs and line breaks stay inside tokens, two adjacent
spaces give an empty token, an empty body gives one empty token and a null
body gives none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tokenize(comments: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per token occurrence: the ``keys`` columns, pos (0-based), word."""
    keys = keys or []
    return comments.select(
        *keys, F.posexplode(F.split(F.col("body"), " ", -1)).alias("pos", "word")
    )


def word_counts(comments: DataFrame) -> DataFrame:
    """Occurrences per distinct token (binary comparison)."""
    return (
        comments.select(F.explode(F.split(F.col("body"), " ", -1)).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def word_totals(counts: DataFrame) -> DataFrame:
    """Total and distinct token counts from :func:`word_counts`."""
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count("*").alias("distinct_tokens"),
    )


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token; rank from 1."""
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    return top.select(F.row_number().over(w).alias("rank"), "word", "n")
