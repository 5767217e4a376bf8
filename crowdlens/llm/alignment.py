"""How the tokens of two tokenizers correspond, document by document and over the corpus.

A byte-level BPE (A) and a sentencepiece model (B) cut the same bytes, a space
and the text, into tokens.  Offsets where tokens of both end part a document
into groups, and tokens that share bytes are linked.  How often two ids are
linked in the whole corpus shows which ids mean the same text.

Neither tokenizer joins words across a space between two other characters, so
each task aligns the distinct words of many documents once, in Arrow tables,
and puts documents together from them.  Ids linked in such a chunk are counted
there; Spark adds the counts up and hands each chunk those of its own pairs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crowdlens.llm.sampling import text_groups
from crowdlens.llm.tokens import SAFE_SPACE, TextEncoder, encoder
from crowdlens.session import ship_package, stage_table

#: Characters of text whose words are aligned together, apart from a longer document.
TOGETHER = 4_000_000
#: Longer texts are cut into words in steps of about so many characters.
_STEP = 1_000_000

SIZES = ("n_a", "n_b", "n_groups", "n_links")
_SIZES = ", ".join(f"{n} bigint" for n in SIZES)
#: Three kinds of rows: documents with their numbered words; one per chunk with the pairs linked in each
#: word and where they end; and those pairs, counted within the chunk.
CHUNK_SCHEMA = f"chunk bigint, row bigint, doc_id bigint, {_SIZES}, groups_sha256 string, words binary, links binary, link_ends binary, pair int, a int, b int, n bigint"
_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
_CHUNK_COLUMNS = pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in CHUNK_SCHEMA.split(", "))])
ALIGNED_SCHEMA = f"doc_id bigint, {_SIZES}, n_best bigint, count_sum bigint, groups_sha256 string"


def byte_level_pieces(tokenizer_json: str) -> pa.Array:
    """The bytes of every id of a byte-level vocabulary, where each byte is written as one character.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points from 256 in turn.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return pa.array([bytes(byte_of[c] for c in p) if all(c in byte_of for c in p) else p.encode() for p in pieces], pa.binary())


def sentence_pieces(model: SentencePieceProcessor) -> pa.Array:
    """The bytes of every id of a sentencepiece model."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return pa.array([bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.binary())


class _Numbers(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Aligner:
    """Aligns chunks of documents; the tokenizers belong to one task."""

    def __init__(self, words: TextEncoder, pieces: pa.Array, model: SentencePieceProcessor):
        self._words, self._model = words, model
        self._pieces = (pieces, sentence_pieces(model))
        self._names = [pc.cast(pa.array(np.arange(len(p))), pa.string()) for p in self._pieces]
        # A model that joins words can't be given them one by one.
        self._by_word = not any(re.search("[^▁]▁", model.id_to_piece(i)) for i in range(model.get_piece_size()))

    def _split(self, text: str) -> Iterator[list[str]]:
        start = 0
        while self._by_word and len(text) - start > _STEP:
            cut = SAFE_SPACE.search(text, start + _STEP)
            if not cut:
                break
            yield SAFE_SPACE.split(text[start : cut.start()])
            start = cut.end()
        yield SAFE_SPACE.split(text[start:]) if self._by_word else [text]

    def _tokens(self, words: list[str]) -> tuple[list[pa.Table], np.ndarray]:
        """Tables (end, id, word) of both tokenizers over the words laid end to end, and which words keep their bytes.

        Words that a tokenizer changes have no tokens.
        """
        text = pa.array([" " + w for w in words], pa.string())
        ids_a = self._words.encode_all(text)
        flat_a, sizes_a = np.frombuffer(b"".join(ids_a), "<u4").astype(np.int32), np.array([len(x) // 4 for x in ids_a])
        ids_b = self._model.encode(words, num_threads=1)
        sizes_b = np.array([len(x) for x in ids_b])
        flat_b = np.fromiter((i for ids in ids_b for i in ids), np.int32, int(sizes_b.sum()))
        text = text.view(pa.binary())
        wanted = pc.binary_length(text).to_numpy()
        kept, sides = np.ones(len(words), bool), []
        for flat, sizes, pieces in ((flat_a, sizes_a, self._pieces[0]), (flat_b, sizes_b, self._pieces[1])):
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat))
            parent = pc.list_parent_indices(lists).to_numpy()
            joined = pieces.take(lists.flatten())
            lengths = pc.binary_length(joined).to_numpy()
            kept &= np.bincount(parent, lengths, len(words)) == wanted
            sides.append((flat, parent, joined, lengths))
        tables, right = [], np.frombuffer(text.filter(pa.array(kept)).buffers()[2] or b"", np.uint8)
        for flat, parent, joined, lengths in sides:
            same = kept[parent]
            got = np.frombuffer(joined.filter(pa.array(same)).buffers()[2] or b"", np.uint8)
            owner = np.repeat(np.flatnonzero(kept), wanted[kept])
            differs = owner[got[: len(owner)] != right[: len(owner)]]
            tables.append((flat, parent, lengths, differs))
        for *_, differs in tables:
            kept[differs] = False
        out = []
        for flat, parent, lengths, _ in tables:
            same = kept[parent]
            out.append(pa.table({"end": np.cumsum(lengths[same], dtype=np.int64), "id": flat[same], "word": parent[same]}))
        return out, kept

    def _aligned(self, words: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Per word: sizes and groups as text; the ids of each link and its word; which words have tokens."""
        (a, b), kept = self._tokens(words)
        left = pa.table({"end": a["end"], "a": np.arange(len(a))})
        right = pa.table({"end": b["end"], "b": np.arange(len(b))})
        # Between two neighbouring ends lies one link: that of the tokens which end there or next.
        ends = left.join(right, "end", join_type="full outer", use_threads=False).sort_by("end")
        both = pc.and_(pc.is_valid(ends["a"]), pc.is_valid(ends["b"])).to_numpy()
        link_a, link_b = (pc.fill_null_backward(ends[side]).to_numpy() for side in ("a", "b"))
        ids_a, ids_b, word_a, word_b = a["id"].to_numpy(), b["id"].to_numpy(), a["word"].to_numpy(), b["word"].to_numpy()
        link_word = word_a[link_a]
        sizes = np.stack([np.bincount(w, minlength=len(words)) for w in (word_a, word_b, link_word[both], link_word)], axis=1)
        # Groups as text: ids of A, a bar, ids of B, a semicolon.
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[link_a[both]], last_b[link_b[both]] = True, True
        group = np.concatenate([np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b])
        order = np.argsort(2 * group + np.repeat([0, 1], [len(a), len(b)]), kind="stable")
        names = pa.concat_arrays([self._names[0].take(pa.array(ids_a)), self._names[1].take(pa.array(ids_b))])
        marks = pa.array([",", "|", ";"]).take(pa.array(np.concatenate([last_a * 1, last_b * 2])))
        written = pc.binary_join_element_wise(names, marks, "").take(pa.array(order))
        edges = np.concatenate([[0], np.cumsum(sizes[:, 0] + sizes[:, 1])])
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), written), "")
        return sizes, groups, np.stack([ids_a[link_a], ids_b[link_b]], axis=1), link_word, kept

    def chunk(self, number: int, doc_ids: list[int | None], texts: list[str | None]) -> Iterator[pa.Table]:
        """All that is known of a chunk before the corpus is counted: documents, links of its words, and pairs."""
        numbers, of_documents = _Numbers(), []
        for text in texts:
            parts = [np.fromiter(map(numbers.__getitem__, some), np.int32, len(some)) for some in self._split(text)] if text else []
            of_documents.append(np.concatenate(parts) if parts else np.zeros(0, np.int32))
        sizes, groups, links, link_word, kept = self._aligned(list(numbers))
        times, documents = np.zeros(len(numbers), np.int64), []
        for row, (doc_id, used) in enumerate(zip(doc_ids, of_documents)):
            if not len(used) or not kept[used].all():
                documents.append((row, doc_id, 0, 0, 0, 0, "", b""))
                continue
            digest = hashlib.sha256()
            for start in range(0, len(used), _STEP):
                written = groups.take(pa.array(used[start : start + _STEP]))
                end = start + _STEP >= len(used)
                digest.update(memoryview(written.buffers()[2])[: int(pc.sum(pc.binary_length(written)).as_py()) - end])
            np.add.at(times, used, 1)
            documents.append((row, doc_id, *sizes[used].sum(axis=0).tolist(), digest.hexdigest(), used.tobytes()))
        yield pa.table(list(map(pa.array, zip(*documents))), ["row", "doc_id", *SIZES, "groups_sha256", "words"])
        keys, pair = np.unique(links[:, 0].astype(np.int64) << 32 | links[:, 1], return_inverse=True)
        yield pa.table({"links": [pair.astype(np.int32).tobytes()], "link_ends": [np.cumsum(sizes[:, 3], dtype=np.int64).tobytes()]})
        counted = pa.table({"pair": pair, "n": times[link_word]}).group_by("pair", use_threads=False).aggregate([("n", "sum")])
        pairs, n = (counted[c].to_numpy() for c in ("pair", "n_sum"))
        used = n > 0
        yield pa.table({"pair": pairs[used], "a": keys[pairs[used]] >> 32, "b": keys[pairs[used]] & 0xFFFFFFFF, "n": n[used]})


def _chunks(tokenizer_json: str, pieces: pa.Array, model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        with encoder(tokenizer_json, plain=True) as words:
            aligner = Aligner(words, pieces, SentencePieceProcessor(model_proto=model))
            for batch in batches:
                doc_ids = batch.column("doc_id").to_pylist()
                for start, texts in text_groups(batch.column("text").to_pylist(), TOGETHER):
                    for table in aligner.chunk(number, doc_ids[start : start + len(texts)], texts):
                        columns = [table[f.name].cast(f.type) if f.name in table.column_names else pa.nulls(len(table), f.type) for f in _CHUNK_COLUMNS]
                        columns[0] = pa.array(np.full(len(table), number))
                        yield from pa.table(columns, schema=_CHUNK_COLUMNS).to_batches()
                    number += 1

    return run


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` that stop at ``ends``."""
    totals = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(totals[ends], prepend=0)


def _finish(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a chunk, with what the corpus-wide counts of their links add up to."""
    word_links = chunk.filter(pc.is_valid(chunk["links"]))
    links, link_ends = (np.frombuffer(word_links[c][0].as_buffer(), t) for c, t in (("links", "<i4"), ("link_ends", "<i8")))
    documents = chunk.filter(pc.is_valid(chunk["row"]))
    words = np.frombuffer(pc.binary_join(pa.array([documents["words"].to_pylist()], pa.list_(pa.binary())), b"")[0].as_buffer(), "<i4")
    ends = np.cumsum(pc.binary_length(documents["words"]).to_numpy(), dtype=np.int64) // 4
    for name, column in (("n_best", "best"), ("count_sum", "n")):
        of_pair = np.zeros(int(links.max(initial=0)) + 1, np.int64)
        of_pair[counts["pair"].to_numpy()] = counts[column].to_numpy()
        documents = documents.append_column(name, pa.array(_sums(_sums(of_pair[links], link_ends)[words], ends)))
    return documents.select(["doc_id", *SIZES, "n_best", "count_sum", "groups_sha256"])


def align(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Tokens, groups and links of every document, one row each.

    ``n_best`` counts the links whose ids are linked as often in the corpus as
    any other id is with that B id, ``count_sum`` adds up those counts, and
    ``groups_sha256`` is the digest of the groups, written like ``1,2|7;3|8,9``.
    Documents that are null, empty, or whose bytes a tokenizer changes have
    zeros and an empty digest.  Strings of special tokens are ordinary text.
    Repeated rows are separate documents.
    """
    ship_package(docs.sparkSession)
    run = _chunks(tokenizer_json, byte_level_pieces(tokenizer_json), model)
    chunks = stage_table(docs.select("doc_id", "text").mapInArrow(run, CHUNK_SCHEMA), "aligned-chunks")
    pairs = chunks.where("pair is not null").select("chunk", "pair", "a", "b", "n")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))
    best = F.col("n") == F.max("n").over(Window.partitionBy("b"))
    known = pairs.drop("n").join(counts.withColumn("best", best.cast("long")), ["a", "b"]).select(F.col("chunk").alias("of_chunk"), "pair", "n", "best")
    rows = chunks.where("pair is null").select("chunk", "row", "doc_id", *SIZES, "groups_sha256", "words", "links", "link_ends")
    return rows.groupBy("chunk").cogroup(known.groupBy("of_chunk")).applyInArrow(_finish, ALIGNED_SCHEMA)
