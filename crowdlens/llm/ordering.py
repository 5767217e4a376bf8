"""Positions and running totals over a whole table, without one task seeing it.

Rows are range-partitioned and written once, so that every row's place stays
fixed when executors are lost; small totals per partition then give each
partition its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.session import stage_table

#: Holds the partition in the high bits and the row within it in the low 33 bits.
PLACE = "_place"


def placed(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` sorted by ``order`` over all partitions, with column ``_place``."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(PLACE, F.monotonically_increasing_id())


def put_in_order(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """As :func:`placed`, written to the shared folder and read back."""
    return stage_table(placed(rows, *order), name)


def running_totals(ordered: DataFrame, counted: DataFrame | None = None, **totals: Column) -> DataFrame:
    """For each name the sum of its column over all rows placed before this one.

    ``ordered`` keeps the ``_place`` of :func:`put_in_order`.  ``counted`` has
    the same rows when they are cheaper to read there, before further steps.
    What is broadcast has one row per partition.
    """
    part = F.shiftright(PLACE, 33).alias("_part")
    per_part = (counted or ordered).groupBy(part).agg(*[F.sum(c).alias(f"_{n}_here") for n, c in totals.items()])
    before_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("_part", *[F.coalesce(F.sum(f"_{n}_here").over(before_parts), F.lit(0)).alias(f"_{n}_start") for n in totals])
    before_rows = Window.partitionBy("_part").orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1)
    joined = ordered.withColumn("_part", F.shiftright(PLACE, 33)).join(F.broadcast(starts), "_part")
    return joined.withColumns(
        {n: F.col(f"_{n}_start") + F.coalesce(F.sum(c).over(before_rows), F.lit(0)) for n, c in totals.items()}
    ).drop("_part", PLACE, *[f"_{n}_start" for n in totals])


def row_numbers(ordered: DataFrame, name: str) -> DataFrame:
    """The 0-based number of each row in the order of the whole table."""
    part = F.shiftright(PLACE, 33).alias("_part")
    counts = ordered.groupBy(part).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (
        ordered.withColumn("_part", F.shiftright(PLACE, 33))
        .join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_start") + F.col(PLACE).bitwiseAND((1 << 33) - 1))
        .drop("_part", "_start", PLACE)
    )
