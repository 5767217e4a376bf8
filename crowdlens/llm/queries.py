"""The corpus operations applied to the ``documents`` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm import (
    alignment,
    deduplication,
    huffman,
    infilling,
    languages,
    mixing,
    nearest,
    packing,
    personal_data,
    quality,
    secret_scan,
    sharding,
)
from crowdlens.llm import near_duplicates as near
from crowdlens.llm.tokens import read_tokenizer
from crowdlens.plans.tables import embeddings, table_path
from crowdlens.session import scratch_path, stage_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text; the folder defaults to the one that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def stored_token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Store every document's token ids as Huffman codes, read them back, and list sizes and checksums."""
    path = scratch_path(spark, "token-corpus")
    huffman.write_corpus(documents(spark, root), path, tokenizer("word_bpe_49k.json", tokenizers), end_id=1)
    return huffman.read_corpus(spark, path, keep_ids=False)


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most 1,024 tokens."""
    return packing.pack_documents(documents(spark, root), tokenizer("byte_bpe_50k.json", tokenizers), end_id=2)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Put every document into one of 16 shards of nearly equal bytes."""
    sharded = sharding.shard_documents(documents(spark, root).select("doc_id", "text"), 16)
    return sharded.select(
        "document.doc_id",
        "size",
        F.crc32(F.coalesce("document.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_votes(spark: SparkSession, root: str) -> DataFrame:
    """Measure every text, and judge it by the weighted votes of the quality rules."""
    docs = documents(spark, root).select("doc_id", "text")
    rows = stage_table(quality.measured(docs).select("document.doc_id", "m"), "text-measures")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.judged(rows, quality.fit_votes(rows)).select("doc_id", *[f"m.{n}" for n in names], "base_failed", "kept", "quality")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    docs = documents(spark, root).select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    marked = deduplication.mark_duplicates(documents(spark, root).select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near-duplicates, and whether it stands for the class."""
    rows = near.signed(documents(spark, root).select("doc_id", "text"))
    return near.classify(rows).select("doc_id", "class_id", "kept")


def detected_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from learning."""
    docs = documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = languages.learn(docs.where(~held_out))
    return languages.detect(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def found_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Count and locate personal data in every text."""
    docs = documents(spark, root)
    found = personal_data.find(docs, personal_data.learn(docs))
    counts = [_number_of("known", kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("known"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def found_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Count and locate secrets in every text."""
    docs = documents(spark, root)
    found = secret_scan.scan(docs, secret_scan.learn(docs)).withColumn("known", F.filter("spans", lambda s: s["kind"] != "random"))
    counts = [_number_of("known", kind) for kind in secret_scan.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(_joined("known"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange every text for fill-in-the-middle training, and digest the result and what it restores to."""
    made = infilling.rearrange(documents(spark, root))
    digests = [F.sha2(c, 256).alias(n) for c, n in ((F.col("output"), "output_sha256"), (infilling.restored(), "restored_sha256"))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def nearest_vectors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The nearest embeddings of every hundredth one, among all."""
    vectors = embeddings(spark, root)
    return nearest.nearest(vectors, vectors.where("vec_id % 100 = 0"), k)


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model, "rb") as f:
        return alignment.align(documents(spark, root), tokenizer("byte_bpe_50k.json", tokenizers), f.read())
