"""Token alignment against walking both token lists, over documents made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crowdlens.llm import alignment
from crowdlens.llm.tokens import read_tokenizer

TEXTS = [
    None, "", " ", "a", "Plain words, and more words.", "  two  spaces \n\n\tand tabs\r\n", "unbelievable antidisestablishmentarianism",
    "漢字かな交じり文 ここ", "😀👩‍👩‍👧 é é", "<|endoftext|> <s> <0x41>", "a▁b holds the mark itself", "no break 　 wide", "x" * 3_000, "words again " * 900,
    "Plain words, and more words.",
]


def aligned(texts, vocabulary, model):
    plain = Tokenizer.from_str(vocabulary)
    plain.encode_special_tokens = True
    pieces = (alignment.byte_level_pieces(vocabulary).to_pylist(), alignment.sentence_pieces(model).to_pylist())
    found, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids = (plain.encode(" " + (text or ""), add_special_tokens=False).ids, model.encode(text or ""))
        if not text or any(b"".join(p[i] for i in side) != whole for p, side in zip(pieces, ids)):
            found.append(None)
            continue
        owners = [[n for n, i in enumerate(side) for _ in p[i]] for p, side in zip(pieces, ids)]
        links = [(ids[0][a], ids[1][b]) for a, b in sorted(set(zip(*owners)))]
        cuts = [i for i in range(1, len(whole)) if owners[0][i] != owners[0][i - 1] and owners[1][i] != owners[1][i - 1]]
        groups = [
            "|".join(",".join(str(side[n]) for n in sorted(set(owner[start:end]))) for owner, side in zip(owners, ids))
            for start, end in zip([0, *cuts], [*cuts, len(whole)])
        ]
        counts.update(links)
        found.append((len(ids[0]), len(ids[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return [
        (0, 0, 0, 0, 0, 0, "") if f is None else (*f[:3], len(f[3]), sum(counts[x] == most[x[1]] for x in f[3]), sum(counts[x] for x in f[3]), f[4])
        for f in found
    ]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return read_tokenizer(os.path.join(folder, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def test_equals_walking_both_lists(spark, tokenizers):
    vocabulary, model = tokenizers
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n int").repartition(3)
    got = alignment.align(docs, vocabulary, model.serialized_model_proto()).collect()
    assert sorted(tuple(r)[1:] for r in got) == sorted(aligned(TEXTS, vocabulary, model))
    assert sorted(r.doc_id or 0 for r in got) == list(range(len(TEXTS)))
    assert alignment.align(docs.limit(0), vocabulary, model.serialized_model_proto()).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch, tokenizers):
    vocabulary, model = tokenizers
    monkeypatch.setattr(alignment, "_STEP", 50)
    with alignment.encoder(vocabulary, plain=True) as words:
        aligner = alignment.Aligner(words, alignment.byte_level_pieces(vocabulary), model)
        documents = next(aligner.chunk(0, list(range(len(TEXTS))), TEXTS)).to_pylist()
    got = [tuple(r[c] for c in (*alignment.SIZES, "groups_sha256")) for r in documents]
    assert got == [(*w[:4], w[6]) for w in aligned(TEXTS, vocabulary, model)]
