"""Days: UTC days of timestamps, the days of each month, and daily counts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.columns import epoch_seconds, is_clean, month_start, period_of, utc_day


def with_day(log: DataFrame) -> DataFrame:
    """id, retrieved_on, created_utc unchanged and day (null when unparseable)."""
    return log.select(
        "id", "retrieved_on", "created_utc", utc_day(epoch_seconds("created_utc")).alias("day")
    )


def period_days(periods: DataFrame) -> DataFrame:
    """Every calendar day of each distinct ``period`` (YYYY-MM)."""
    start = month_start("period")
    return (
        periods.select("period")
        .distinct()
        .select(
            "period",
            F.explode(F.sequence(start, F.last_day(start), F.expr("interval 1 day"))).alias("day"),
        )
    )


def daily_counts(cleaned: DataFrame, periods: DataFrame) -> DataFrame:
    """Cleaned comments per (period, day) with zero for empty days.

    ``cleaned`` has period and created_utc; rows with an unparseable
    timestamp or a day outside their file's month are not counted.
    """
    days = period_days(periods)
    counted = (
        cleaned.select("period", utc_day(epoch_seconds("created_utc")).alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("period", "day")
        .agg(F.count("*").alias("n"))
    )
    return days.join(counted, ["period", "day"], "left").select(
        "period", "day", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def day_bounds(day: _dt.date) -> tuple[int, int]:
    start = (day - _dt.date(1970, 1, 1)).days * 86400
    return start, start + 86400


def comments_on_day(log: DataFrame, day: _dt.date, marker: str = "[deleted]") -> DataFrame:
    """Cleaned comments whose timestamp falls on UTC ``day``, whatever their file.

    Output: period, id, author, community, created_utc (whole seconds).
    """
    lo, hi = day_bounds(day)
    t = epoch_seconds("created_utc")
    return (
        log.where(is_clean("author", "subreddit", marker))
        .select(
            period_of().alias("period"),
            "id",
            "author",
            F.col("subreddit").alias("community"),
            t.alias("created_utc"),
        )
        .where((F.col("created_utc") >= lo) & (F.col("created_utc") < hi))
    )
