"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame.  ``run``
stores what a stage returns and hands the stored table to the next one, so
that a lost executor never repeats earlier stages.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm import deduplication, mixing, near_duplicates, packing, quality
from crowdlens.llm.queries import documents, tokenizer
from crowdlens.session import stage_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules, weighted by their accuracy, reject."""
    rows = quality.measured(docs)
    model = quality.fit_votes(stage_table(rows.select("m"), "corpus/measures"))
    return quality.judged(rows, model).where("kept").select("document.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return deduplication.mark_duplicates(docs).where("kept").select("document.*")


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.representatives(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take sources by weight; a document taken more than once is as many rows."""
    taken = mixing.mix_sources(docs).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 1,024."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
