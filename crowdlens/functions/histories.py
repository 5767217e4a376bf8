"""Posting-history text lines: ``author [ c1=n1, c2=n2 ]``.

Rendering and parsing are native array and string expressions, so a
history line never passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdlens.functions.columns import col_, strip_space

OPEN = " [ "
CLOSE = " ]"
ENTRY_SEP = ", "
PAIR_SEP = "="

ENTRY_TYPE = "array<struct<community:string,n:bigint>>"


def render_history(author: str | Column, entries: str | Column, key: str = "community") -> Column:
    """``author [ k1=n1, k2=n2 ]`` from an array of (key, n) structs, in array order."""
    items = F.transform(
        col_(entries), lambda e: F.concat(e[key], F.lit(PAIR_SEP), e["n"].cast("string"))
    )
    return F.concat(col_(author), F.lit(OPEN), F.array_join(items, ENTRY_SEP), F.lit(CLOSE))


def history_name_is_safe(name: str | Column) -> Column:
    """Names that would make a history line ambiguous are set aside by writers."""
    c = col_(name)
    return ~(c.contains(OPEN) | c.contains(CLOSE) | c.contains(ENTRY_SEP) | c.contains(PAIR_SEP))


def _usable(line: Column) -> Column:
    return line.contains(OPEN) & line.endswith(CLOSE)


def history_author(line: Column) -> Column:
    return F.substring_index(line, OPEN, 1)


def history_entry_texts(line: Column) -> Column:
    """The raw entry texts between the first `` [ `` and the final `` ]``."""
    start = F.instr(line, OPEN) + F.lit(len(OPEN))
    inner_len = F.length(line) - F.lit(len(CLOSE)) - start + F.lit(1)
    inner = F.substring(line, start, inner_len)
    return F.split(inner, ENTRY_SEP, -1)


def parse_history(text: str | Column) -> Column:
    """A struct (author, entries) from a history line, null when unusable.

    Entries keep line order and repeats; an entry is kept when it has
    exactly one ``=`` and an integer (after trimming spaces) after it.
    """
    line = strip_space(text)
    raw = history_entry_texts(line)
    parts = F.transform(raw, lambda e: F.split(e, PAIR_SEP, -1))
    typed = F.transform(
        parts,
        lambda p: F.struct(
            p[0].alias("community"),
            F.when(
                (F.size(p) == 2) & F.trim(p[1]).rlike(r"^[+-]?[0-9]+$"),
                F.trim(p[1]).try_cast("bigint"),
            ).alias("n"),
        ),
    )
    kept = F.filter(typed, lambda e: e["n"].isNotNull())
    return F.when(
        _usable(line), F.struct(history_author(line).alias("author"), kept.alias("entries"))
    )


def history_is_whole(text: str | Column) -> Column:
    """Whether a history line is usable and so is each of its entries."""
    line = strip_space(text)
    kept = F.size(parse_history(text)["entries"])
    return F.coalesce(_usable(line) & (kept == F.size(history_entry_texts(line))), F.lit(False))
