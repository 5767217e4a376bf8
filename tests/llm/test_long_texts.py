"""Scans of very long texts take time in proportion to their length.  All secrets and personal data are made up."""

from __future__ import annotations

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crowdlens.llm import personal_data, secret_scan
from crowdlens.llm.spans import Covered

LONG = {
    "no spaces": "漢字かな交じり文、" * 110_000,
    "letters": "x" * 1_000_000,
    "addresses": " ".join(f"user{i}@mail{i % 7}.example" for i in range(100_000)),
    "hashes": " ".join(f"{i:032x}" for i in range(100_000)),
}


@pytest.fixture(scope="module")
def models(spark):
    docs = spark.createDataFrame([(i, f"Write to ann{i}@mail.example or 10.0.0.{i % 200} soon.") for i in range(300)], "doc_id bigint, text string")
    return personal_data.learn(docs), secret_scan.learn(docs)


@pytest.mark.parametrize("name", LONG)
def test_long_texts_take_seconds(models, name):
    text, (people, keys) = LONG[name], models
    started = time.process_time()
    known = personal_data.known_personal_data(text)
    spans = people.spans([text], [known])[0]
    secrets = keys.secrets(text, secret_scan.known_secrets(text))
    assert time.process_time() - started < 60
    assert len(known) == (100_000 if name == "addresses" else 0) and set(known) <= set(spans)
    assert sum(kind == "hex" for *_, kind in secrets) == (100_000 if name == "hashes" else 0)


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9)), max_size=8), st.integers(0, 45), st.integers(1, 9))
def test_covered_equals_comparing_with_every_span(spans, start, size):
    spans = [(s, s + n) for s, n in spans]
    assert Covered(spans).touches(start, start + size) == any(s < start + size and start < e for s, e in spans)


def test_tokens_and_candidates_equal_a_plain_split():
    text = "a1 b,c x@y 漢字9漢字  9 " + "Ab3" * 8 + "漢" + "abcdefgh" * 3 + "漢1 " + "1" * 24
    assert [m[0] for m in personal_data.TOKEN.finditer(text)] == [w for w in text.split() if any(c.isdigit() or c == "@" for c in w)]
    assert [m[0] for m in secret_scan.CANDIDATE.finditer(text)] == ["Ab3" * 8]
