"""Token ids of whole texts, for a tokenizer file of the ``tokenizers`` library.

Natural text repeats its words, so texts are encoded together: they are cut
into cells, each distinct cell reaches the library once, and its ids are
remembered for the texts that follow.  A cell starts at a space between two
characters that are not white space, where every word-level tokenizer starts
a new word, and where a word meets a punctuation mark that the tokenizer
keeps apart from it.  So the ids equal those of the whole text.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate, chain, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Cells remembered by one task (about 150 bytes each); the memory is emptied when full.
REMEMBERED = 500_000
#: Longer cells are encoded each time.
LONGEST_REMEMBERED = 64
#: Bytes of text that are encoded together; bounds a task's memory, apart from one very long text.
TOGETHER = 8 << 20

#: Words that are tokenized before their ids are packed.
WORDS_AT_ONCE = 4096

_ID = attrgetter("id")
#: Where a text can be cut.
SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: A word of letters that are single characters in every normal form, and the space before it.
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Marks a letter that the tokenizer itself splits.
_SPLITS = "\0"
#: Kinds of bytes: of characters that are surely not white space, of the letters above, of marks that stand apart.
_INK, _LETTER, _MARK = 1, 2, 4
#: First bytes of characters among which there is other white space.
_MAYBE_SPACE = (0xC2, 0xE1, 0xE2, 0xE3)


class TextEncoder(dict):
    """Ids of texts as little-endian unsigned 32-bit bytes.

    No special tokens are added.  Their strings inside a text become special
    tokens, as the library does it, or ordinary text with ``plain``.
    """

    def __init__(self, tokenizer_json: str, plain: bool = False):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = plain
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._whole = [t.content for t in added if not (plain and t.special)]
        # How single letters reach the vocabulary.
        letters = [c for c in map(chr, range(256)) if _WORD.fullmatch(c)]
        pieces = {c: self._prepare(c) for c in letters}
        self._letters = {ord(c): p[0] if len(p) == 1 else _SPLITS for c, p in pieces.items()}
        # A word can go straight to the vocabulary if it stays one piece with its space.
        word, start = "AbCd".translate(self._letters), self._prepare(" AbCd")
        self._direct = self._prepare("AbCd") == [word] and len(start) == 1 and start[0].endswith(word)
        self._letters[ord(" ")] = start[0].removesuffix(word) if self._direct else _SPLITS
        self._splits = _SPLITS in self._letters.values()
        self._model = self._tokenizer.model
        self._kinds = self._kinds_of_bytes()

    def _prepare(self, text: str) -> list[str]:
        """Normalised and split, as the vocabulary's model sees it."""
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self._tokenizer.pre_tokenizer else []

    def _kinds_of_bytes(self) -> np.ndarray:
        kinds = np.zeros(256, np.uint8)
        kinds[0x21:0x7F] = kinds[0xC3:] = _INK
        kinds[list(_MAYBE_SPACE)] = 0
        kinds[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), 0xC3]] = _INK | _LETTER
        word = self._prepare("ab")
        for mark in map(chr, [10, *range(0x21, 0x7F)]):
            # An apostrophe may belong to the letters after it.
            if word and not mark.isalnum() and mark != "'" and self._prepare(f"ab{mark}ab") == word + self._prepare(mark) + word:
                kinds[ord(mark)] |= _MARK
        return kinds

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, cell: str) -> bytes:
        ids = self._ids(cell)
        self._remember([cell], [ids])
        return ids

    def _remember(self, cells: list[str], ids: list[bytes]) -> None:
        if len(self) + len(cells) > REMEMBERED:
            self.clear()
        self.update((c, i) for c, i in zip(cells, ids) if len(c) <= LONGEST_REMEMBERED)

    def _learn(self, cells: list[str]) -> None:
        """Remember the ids of those cells that are words and not known yet."""
        new = [c for c in cells if c not in self and _WORD.fullmatch(c)] if self._direct else []
        for i in range(0, len(new), WORDS_AT_ONCE):
            words = new[i : i + WORDS_AT_ONCE]
            prepared = "\n".join(words).translate(self._letters).split("\n")
            pieces = list(map(self._model.tokenize, prepared))
            ids = np.fromiter(map(_ID, chain.from_iterable(pieces)), "<u4").tobytes()
            ends = list(accumulate(map(len, pieces), initial=0))
            found = [ids[4 * a : 4 * b] for a, b in pairwise(ends)]
            if self._splits:
                found = [self._ids(w) if _SPLITS in p else x for w, p, x in zip(words, prepared, found)]
            self._remember(words, found)

    def _cells(self, raw: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where cells start in texts laid end to end, which start and end at ``edges``."""
        kinds = self._kinds[raw]
        more = np.flatnonzero((raw & 0xC0) == 0x80)
        for _ in range(3):  # a character has up to three further bytes
            kinds[more] = kinds[more - 1]
        signs = more[((raw[more] == 0x97) | (raw[more] == 0xB7)) & (raw[more - 1] == 0xC3)]  # × and ÷
        kinds[signs] = kinds[signs - 1] = _INK
        ink, letter, mark = ((kinds & kind) != 0 for kind in (_INK, _LETTER, _MARK))
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-2] = (raw[1:-1] == ord(" ")) & ink[:-2] & ink[2:]
        cut[edges[1:] - 1] = False  # a space that ends a text
        cut[1:-1] |= letter[:-1] & mark[1:]
        # Before a word: a mark, or one line break after other text.
        apart = mark & ink
        apart[1:] |= mark[1:] & ~ink[1:] & ink[:-1]
        cut[1:-1] |= apart[:-1] & letter[1:]
        cut[edges] = True
        return np.flatnonzero(cut[:-1])

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for null or an empty text."""
        return self.encode_all(pa.array([text], pa.string()))[0]

    def encode_all(self, texts: pa.Array, end: bytes = b"") -> list[bytes]:
        """The ids of each text, followed by ``end``."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        cuts = np.flatnonzero(np.diff(np.cumsum(pc.binary_length(texts).to_numpy()) // TOGETHER)) + 1
        edges = [0, *cuts.tolist(), len(texts)]
        return [ids for a, b in zip(edges, edges[1:]) if a < b for ids in self._encode_slice(texts.slice(a, b - a), end)]

    def _encode_slice(self, texts: pa.Array, end: bytes) -> Iterator[bytes]:
        _, offsets, data = texts.buffers()
        edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw, edges = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]
        if not len(raw):
            yield from [end] * len(texts)
            return
        starts = self._cells(raw, edges)
        first = np.searchsorted(starts, edges).tolist()
        cells = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(raw))), pa.py_buffer(raw)).dictionary_encode()
        distinct = cells.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        known = pa.array(list(map(self.__getitem__, distinct)), pa.large_binary())
        _, offsets, data = known.take(cells.indices).buffers()
        ends, data = np.frombuffer(offsets, np.int64), memoryview(data or b"")
        # Special strings may reach over cells.
        whole = np.zeros(len(texts), bool)
        for string in self._whole:
            whole |= pc.match_substring(texts, string).to_numpy(zero_copy_only=False)
        for i, (a, b) in enumerate(zip(first, first[1:])):
            yield (self._ids(texts[i].as_py()) if whole[i] else bytes(data[ends[a] : ends[b]])) + end


_loaded = functools.lru_cache(maxsize=1)(TextEncoder)


@contextmanager
def encoder(tokenizer_json: str, plain: bool = False) -> Iterator[TextEncoder]:
    """The encoder for one task; the worker keeps the tokenizer, but not the remembered words."""
    loaded = _loaded(tokenizer_json, plain)
    try:
        yield loaded
    finally:
        loaded.clear()


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, which travels to the executors with the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()
