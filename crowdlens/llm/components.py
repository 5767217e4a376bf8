"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.session import stage_table


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, class) for every end of ``links`` (a, b); a class is its smallest node.

    Each round gives a node the smallest class among its neighbours, then the
    class of that class, so that long chains fold quickly.  Every round is
    stored; the last one changes nothing.
    """
    both = stage_table(
        links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a")).distinct(), "links"
    )
    classes = stage_table(both.groupBy("node").agg(F.least("node", F.min("near")).alias("class")), "classes")
    while True:
        seen = both.join(classes.select(F.col("node").alias("near"), F.col("class").alias("other")), "near")
        lowest = seen.groupBy("node").agg(F.min("other").alias("lowest"))
        nearer = classes.join(lowest, "node").select("node", F.col("class").alias("old"), F.least("class", "lowest").alias("class"))
        of_class = classes.select(F.col("node").alias("class"), F.col("class").alias("above"))
        folded = nearer.join(of_class, "class", "left").select("node", "old", F.least("class", "above").alias("class"))
        after = stage_table(folded, "classes")
        if after.where("class != old").isEmpty():
            return after.select("node", "class")
        classes = after.select("node", "class")
