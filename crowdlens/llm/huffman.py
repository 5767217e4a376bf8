"""Token ids in a compact binary table: canonical Huffman codes of bounded length.

Code lengths come from the ids' counts over the whole corpus.  A document is
one block: its ids' codes, most significant bit first, and the bit offset of
every 256th id, so that a reader can start there.  Decoding looks up
``limit`` bits at a time in one table and advances all such stretches of a
batch together.

A stored corpus is a folder with two Parquet tables: ``codes`` (id, bits) and
``blocks`` (doc_id, n_tokens, payload, checkpoints), the latter in ascending
doc_id order; equal doc_ids stand in the order of their ids' bytes.  A
document without text holds only the end id.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.ordering import PLACE, running_totals
from crowdlens.llm.tokens import encoder
from crowdlens.session import scratch_path, ship_package

#: Ids between two bit offsets of a block.
STRIDE = 256
#: Ids that are coded or decoded together; bounds a task's memory, apart from one very long document.
TOGETHER = 1 << 20
#: Shortest limit of code lengths; more ids than 2^16 raise it.
LEAST_LIMIT = 16


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal prefix-code lengths of at most ``limit`` bits (package-merge).

    ``counts`` are positive; a single symbol gets one bit.
    """
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols do not fit into codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    single = np.asarray(counts, np.float64)[order]
    is_single, merged = [], np.zeros(0)
    for _ in range(limit):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([single, packages])
        by = np.argsort(weights, kind="stable")
        merged = weights[by]
        is_single.append(by < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(is_single):
        singles = int(level[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


class Codebook:
    """Canonical codes of ids: shorter codes first, then by id."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        self.ids, self.bits = np.asarray(ids, np.int64)[order], np.asarray(bits, np.int64)[order]
        self.limit = int(self.bits.max(initial=1))
        spans = np.left_shift(1, self.limit - self.bits)
        starts = np.cumsum(spans) - spans
        size = int(self.ids.max(initial=0)) + 1
        self._code, self._length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self._code[self.ids] = starts >> (self.limit - self.bits)
        self._length[self.ids] = self.bits
        self._symbol_at = np.zeros(1 << self.limit, np.uint32)
        self._bits_at = np.ones(1 << self.limit, np.int64)
        filled = int(spans.sum())
        self._symbol_at[:filled] = np.repeat(self.ids, spans)
        self._bits_at[:filled] = np.repeat(self.bits, spans)

    def encode(self, documents: list[np.ndarray]) -> tuple[list[bytes], list[bytes]]:
        """Each document's payload and the bit offsets of every 256th id."""
        sizes = np.array([len(d) for d in documents], np.int64)
        flat = np.concatenate(documents)
        bits, codes = self._length[flat], self._code[flat]
        ends = np.cumsum(bits)
        first = np.cumsum(sizes) - sizes
        before = np.concatenate([[0], ends])
        doc_bytes = (before[first + sizes] - before[first] + 7) // 8
        byte_ends = np.cumsum(doc_bytes)
        byte_starts = byte_ends - doc_bytes
        inside = ends - bits - np.repeat(before[first], sizes)
        at = inside + np.repeat(byte_starts * 8, sizes)
        word, shift = at >> 6, 64 - (at & 63) - bits
        words = np.zeros(int(byte_ends[-1]) // 8 + 2, np.uint64)
        over = shift < 0
        part = np.where(over, codes >> np.maximum(-shift, 0).astype(np.uint64), codes << np.maximum(shift, 0).astype(np.uint64))
        groups = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[groups]] = np.bitwise_or.reduceat(part, groups)
        words[word[over] + 1] |= codes[over] << (64 + shift[over]).astype(np.uint64)
        data = words.astype(">u8").tobytes()
        payloads = [data[a:b] for a, b in zip(byte_starts.tolist(), byte_ends.tolist())]
        marks = inside.astype("<u8")
        return payloads, [marks[a : a + n : STRIDE].tobytes() for a, n in zip(first.tolist(), sizes.tolist())]

    def decode(self, payloads: list[bytes], checkpoints: list[bytes], sizes: np.ndarray) -> list[np.ndarray]:
        """The ids of each document."""
        doc_starts = np.cumsum([0, *map(len, payloads)])[:-1] * 8
        data = b"".join(payloads)
        words = np.frombuffer(data + bytes(12 - len(data) % 4), ">u4").astype(np.uint64)
        stretches = -(-sizes // STRIDE)
        at = np.frombuffer(b"".join(checkpoints), "<u8").astype(np.int64) + np.repeat(doc_starts, stretches)
        last = np.cumsum(stretches) - 1
        left = np.full(len(at), STRIDE)
        left[last] = sizes - (stretches - 1) * STRIDE
        order = np.argsort(-left, kind="stable")
        at, running = at[order], np.searchsorted(-left[order], -np.arange(STRIDE), "left")
        out = np.zeros((STRIDE, len(at)), np.uint32)
        for step in range(STRIDE):
            n = int(running[step])
            if not n:
                break
            now = at[:n]
            word = now >> 5
            pair = (words[word] << np.uint64(32)) | words[word + 1]
            seen = (pair >> (64 - self.limit - (now & 31)).astype(np.uint64)) & np.uint64((1 << self.limit) - 1)
            seen = seen.astype(np.int64)
            out[step, :n] = self._symbol_at[seen]
            now += self._bits_at[seen]
        by_stretch = np.empty((len(at), STRIDE), np.uint32)
        by_stretch[order] = out.T
        flat = by_stretch[np.arange(STRIDE) < left[:, None]]
        return np.split(flat, np.cumsum(sizes)[:-1])


def _groups(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of neighbouring rows with about ``TOGETHER`` ids each."""
    start = 0
    while start < len(sizes):
        stop = start + max(1, int(np.searchsorted(np.cumsum(sizes[start:]), TOGETHER, "right")))
        yield slice(start, stop)
        start = stop


def _token_ids(tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(tokenizer_json) as words:
            for batch in batches:
                ids = words.encode_all(batch.column("text"), struct.pack("<I", end_id))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return run


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, np.int64)
    for batch in batches:
        here = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"), minlength=len(total))
        here[: len(total)] += total
        total = here
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _encode_blocks(book: Codebook, splits: list[float]):
    """Blocks of documents, with the range of doc_ids between ``splits`` that each falls in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column("ids")]
            sizes = np.array([len(d) for d in documents], np.int64)
            for rows in _groups(sizes):
                payloads, marks = book.encode(documents[rows])
                doc_ids = batch.column("doc_id").slice(rows.start, len(payloads))
                places = np.searchsorted(splits, [-np.inf if d is None else d for d in doc_ids.to_pylist()], "left")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places, pa.int32()), doc_ids, pa.array(sizes[rows]), pa.array(payloads, pa.binary()), pa.array(marks, pa.binary())],
                    ["part", "doc_id", "n_tokens", "payload", "checkpoints"],
                )

    return run


def _decode_blocks(book: Codebook, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            for rows in _groups(sizes):
                some = batch.slice(rows.start, rows.stop - rows.start)
                ids = book.decode(some.column("payload").to_pylist(), some.column("checkpoints").to_pylist(), sizes[rows])
                raw = [x.astype("<u4").tobytes() for x in ids]
                out = [some.column("doc_id"), some.column("_place"), some.column("n_tokens")]
                out.append(pa.array(raw, pa.binary()) if keep_ids else pa.array([zlib.crc32(x) for x in raw], pa.int64()))
                yield pa.RecordBatch.from_arrays(out, ["doc_id", "_place", "n_tokens", "ids" if keep_ids else "ids_crc32"])

    return run


def write_corpus(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode ``text`` of every document and store the ids under ``path``.

    ``path`` must be a new folder that all executors share.  The plain ids
    are kept beside it in the shared work folder, so that no text is
    tokenized twice.
    """
    spark = docs.sparkSession
    ship_package(spark)
    plain = scratch_path(spark, "token-ids")
    docs.select("doc_id", "text").mapInArrow(_token_ids(tokenizer_json, end_id), "doc_id bigint, ids binary").write.option(
        "compression", "zstd"
    ).parquet(plain)
    tokens = spark.read.schema("doc_id bigint, ids binary").parquet(plain)
    counts = tokens.select("ids").mapInArrow(_count_ids, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    table = counts.orderBy("id").toPandas()  # one row per vocabulary entry
    ids, n = table["id"].to_numpy(np.int64), table["n"].to_numpy(np.int64)
    bits = code_lengths(n, max(LEAST_LIMIT, int(np.ceil(np.log2(max(2, len(n))))) + 1))
    spark.createDataFrame(list(zip(ids.tolist(), bits.tolist())), "id bigint, bits int").coalesce(1).write.parquet(f"{path}/codes")
    # Ranges come from the doc_ids alone: a range exchange would encode everything twice.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splits = tokens.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    schema = "part int, doc_id bigint, n_tokens bigint, payload binary, checkpoints binary"
    blocks = tokens.mapInArrow(_encode_blocks(Codebook(ids, bits), splits), schema).repartitionById(parts, "part")
    in_order = blocks.drop("part").sortWithinPartitions("doc_id", "payload").withColumn(PLACE, F.monotonically_increasing_id())
    in_order.write.option("compression", "zstd").parquet(f"{path}/blocks")


def read_corpus(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """doc_id, start, n_tokens and the ids of each stored document.

    ``start`` counts the ids of all documents before it.  ``ids`` are
    little-endian unsigned 32-bit integers; without ``keep_ids`` their
    unsigned CRC-32 stands instead, as ``ids_crc32``.
    """
    ship_package(spark)
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    book = Codebook(codes["id"].to_numpy(np.int64), codes["bits"].to_numpy(np.int64))
    value = "ids binary" if keep_ids else "ids_crc32 bigint"
    blocks = spark.read.parquet(f"{path}/blocks")
    decoded = blocks.mapInArrow(_decode_blocks(book, keep_ids), f"doc_id bigint, _place bigint, n_tokens bigint, {value}")
    return running_totals(decoded, counted=blocks, start=F.col("n_tokens")).select("doc_id", "start", "n_tokens", value.split()[0])
