"""Column expressions shared by every job.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and can be pushed towards the scan where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdlens.config import DELETED_MARKER

# White space trimmed from both ends: space, tab, line feed, carriage return,
# form feed and vertical tab.
_SPACE_CHARS = " \t\n\r\f\u000b"
# A plain decimal number: optional sign, digits with an optional fraction.
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# A base-10 integer with an optional sign.
_INTEGER = r"^[+-]?[0-9]+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove white space at both ends (plain ``trim`` only removes spaces)."""
    return F.trim(col_(c), F.lit(_SPACE_CHARS))


def period_of(source_file: str | Column = "source_file") -> Column:
    """The period of a dump file: its name without the leading ``RC_``."""
    c = col_(source_file)
    return F.when(c.startswith("RC_"), F.substring(c, 4, 1 << 30)).otherwise(c)


def is_kept_author(author: str | Column = "author", marker: str = DELETED_MARKER) -> Column:
    """True for a present author other than the removed-author marker."""
    a = col_(author)
    return a.isNotNull() & (a != F.lit(marker))


def is_clean(
    author: str | Column = "author",
    community: str | Column = "subreddit",
    marker: str = DELETED_MARKER,
) -> Column:
    """A cleaned comment has a kept author and a community."""
    return is_kept_author(author, marker) & col_(community).isNotNull()


def parse_integer(text: str | Column) -> Column:
    """A base-10 integer with optional sign, trimmed of spaces; else null."""
    t = F.trim(col_(text))
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def epoch_seconds(text: str | Column = "created_utc") -> Column:
    """Epoch seconds from text, flooring a fraction; null when unparseable.

    The text is trimmed of white space and must be a plain decimal number
    (no exponent).  It is read as an exact decimal, so flooring never goes
    through a binary double.
    """
    t = strip_space(text)
    exact = t.try_cast("decimal(38,18)")
    return F.when(t.rlike(_DECIMAL), F.floor(exact).try_cast("bigint"))


def utc_day(seconds: str | Column) -> Column:
    """The UTC calendar day of epoch seconds, independent of the session zone.

    Null for seconds beyond the range of days, such as microseconds by mistake.
    """
    s = col_(seconds)
    return F.date_from_unix_date(F.floor(s / F.lit(86400)).try_cast("int"))


def month_start(period: str | Column = "period") -> Column:
    """First day of a ``YYYY-MM`` period."""
    return F.to_date(F.concat(col_(period), F.lit("-01")), "yyyy-MM-dd")


def month_bounds(period: str | Column = "period") -> tuple[Column, Column]:
    """[start, end) of a ``YYYY-MM`` period in epoch seconds (UTC)."""
    start = month_start(period)
    lo = F.unix_date(start).cast("bigint") * 86400
    hi = F.unix_date(F.add_months(start, 1)).cast("bigint") * 86400
    return lo, hi


def previous_period(period: str | Column = "period") -> Column:
    """The ``YYYY-MM`` of the calendar month before ``period``."""
    return F.date_format(F.add_months(month_start(period), -1), "yyyy-MM")


def next_period(period: str | Column = "period") -> Column:
    """The ``YYYY-MM`` of the calendar month after ``period``."""
    return F.date_format(F.add_months(month_start(period), 1), "yyyy-MM")


def path_segment(path: str | Column = "path", index: int = 2) -> Column:
    """The 1-based ``index``-th segment of a ``/``-separated path."""
    return F.split_part(col_(path), F.lit("/"), F.lit(index))
