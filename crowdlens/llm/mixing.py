"""Mix sources to target weights with Efraimidis-Spirakis sampling.

A source whose target exceeds its size is first taken whole as often as it
fits; the rest of its budget goes to documents in the order of exponential
keys, -ln(u) / quality, so that better documents come sooner.  Running totals
over the sorted table show where each budget ends, and one closing document
that fits the remaining gap best follows.  u comes from a hash of doc_id and
text: reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.llm.ordering import put_in_order, row_numbers, running_totals
from crowdlens.session import stage_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def text_quality() -> Column:
    """Between 0 and 1: falls with the share of symbols among a text's characters."""
    length = F.length("text")
    symbols = length - F.length(F.translate("text", SYMBOLS, ""))
    return F.coalesce(F.lit(1.0) / (1.0 + 10.0 * symbols / F.greatest(length, F.lit(1))), F.lit(1.0))


def _sampling_key(quality: Column) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11).cast("double")
    return -F.log((bits + 1.0) / float(1 << 53)) / quality


def source_targets(sources: DataFrame, weights: tuple[int, ...], most_epochs: float) -> DataFrame:
    """Add ``target`` to rows ``source, source_size``.

    Sources in code-point order, null last, take the weights in turn.  A
    target stops at ``most_epochs`` times its source's size, and what that
    frees is shared again by weight.
    """
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_n") % len(weights)).cast("int") + 1)
    ordered = put_in_order(sources, "sources", F.col("source").asc_nulls_last())
    weighted = stage_table(row_numbers(ordered, "_n").withColumn("_weight", turn).drop("_n"), "source-weights")
    most, share = F.col("source_size") * most_epochs, 0.0
    while True:
        capped = most <= F.col("_weight") * share
        fixed, free, total = weighted.agg(
            F.sum(F.when(capped, most).otherwise(0.0)), F.sum(F.when(capped, 0.0).otherwise(F.col("_weight"))), F.sum("source_size")
        ).first()
        wider = ((total or 0) - fixed) / free if free else share
        if wider <= share * (1 + 1e-12):
            return weighted.withColumn("target", F.least(most, F.col("_weight") * share)).drop("_weight")
        share = wider


def plan_mix(rows: DataFrame, weights: tuple[int, ...], most_epochs: float) -> DataFrame:
    """What to take of each source, from rows ``source, size, key, doc_id``.

    ``epochs`` complete passes, then the documents up to ``last`` (key,
    doc_id) and the document ``closing``.
    """
    ordered = put_in_order(rows, "sampling-order", F.col("source").asc_nulls_last(), "key", "doc_id")
    sizes = ordered.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("long")
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    budgets = stage_table(
        targets.withColumn("epochs", epochs)
        .withColumn("_budget", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0)))
        .withColumn("_start", F.coalesce(F.sum("source_size").over(before), F.lit(0))),
        "source-budgets",
    )
    same_source = F.col("r.source").eqNullSafe(F.col("b.source"))
    taken_before = running_totals(ordered, _before=F.col("size"))
    reached = stage_table(
        taken_before.alias("r")
        .join(budgets.alias("b"), same_source)
        .select("r.source", "size", F.struct("key", "doc_id").alias("place"), (F.col("_before") - F.col("_start") + F.col("size")).alias("_sum"), "_budget"),
        "sampling-totals",
    )
    within = F.col("_sum") <= F.col("_budget")
    lasts = reached.groupBy("source").agg(
        F.max(F.when(within, F.col("place"))).alias("last"), F.coalesce(F.max(F.when(within, F.col("_sum"))), F.lit(0)).alias("_filled")
    )
    gap = F.col("_budget") - F.col("_filled")
    closing = (
        reached.where(~within)
        .alias("r")
        .join(lasts.alias("b"), same_source)
        .where(F.abs(F.col("size") - gap) < gap)
        .groupBy("r.source")
        .agg(F.min(F.struct(F.abs(F.col("size") - gap).alias("off"), "place")).getField("place").alias("closing"))
    )
    named = budgets.alias("a").join(lasts.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left")
    named = named.select("a.source", "source_size", "target", "epochs", "last")
    plan = named.alias("a").join(closing.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left")
    return stage_table(plan.select("a.source", "source_size", "target", "epochs", "last", "closing"), "mix")


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_epochs: float = 3.0, quality: Column | None = None
) -> DataFrame:
    """All columns of ``docs`` as struct ``document`` with ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes count words; null and empty texts have none and go with every
    complete epoch.  ``copies`` says how often the mix takes a document.
    ``quality`` is a positive weight, by default :func:`text_quality`.
    """
    key = _sampling_key(quality if quality is not None else text_quality())
    measured = docs.select(F.struct("*").alias("document"), "source", "doc_id", word_count().alias("size"), key.alias("key"))
    plan = plan_mix(measured.select("source", "size", "key", "doc_id"), weights, most_epochs)
    place = F.struct("key", "doc_id")
    chosen = F.coalesce(place <= F.col("last"), F.lit(False)) | F.coalesce(place == F.col("closing"), F.lit(False))
    return (
        measured.alias("d")
        .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("document", "size", "source_size", "target", (F.col("epochs") + chosen.cast("long")).alias("copies"))
    )
