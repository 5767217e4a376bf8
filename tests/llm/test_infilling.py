"""Fill-in-the-middle texts against a line-by-line version, and the learned index against its positions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdlens.llm import infilling


def rearranged(doc_id, text):
    """The same by a regular expression over code points."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n, digest = len(lines), hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(m in text for m in infilling.MARKERS):
        return n, "plain", None, None, text
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_line_by_line_and_restores(spark):
    """Made-up texts: null, empty, markers, only line feeds, other line breaks, wide characters, repeats, a very long one."""
    texts = [None, "", "\n", "\n\n\n", "a", "a\n", "é\n漢字\r\n😀\n\nend", "has <S> inside\nit", "< P>\n<", "x y\n\x00z\n", "\n".join("w" * (i % 91) for i in range(60_000))]
    rows = [(i, t) for i in range(12) for t in texts] + [(None, "no\nid\n"), (3, "a\n"), (3, "a\n")]
    docs = spark.createDataFrame([(i, t, 1, "own") for i, t in rows], "doc_id bigint, text string, n int, output string")
    got = infilling.rearrange(docs).withColumn("back", infilling.restored()).collect()
    assert sorted((r.n, r.form, r.prefix_chars or -1, r.middle_chars or -1, r.output) for r in got) == sorted(
        (n, form, p or -1, m or -1, text) for n, form, p, m, text in (rearranged(i, t) for i, t in rows)
    )
    assert sorted(r.back for r in got) == sorted(t or "" for _, t in rows)
    assert infilling.rearrange(docs.limit(0)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 5_000), min_size=1, max_size=400), st.sampled_from([1, 30, 1_000]))
def test_index_finds_every_position(steps, most_error):
    positions = np.cumsum(np.array(steps) + 1)
    index = infilling.RankIndex.fit(positions, most_error)
    ranks = np.arange(len(positions))
    assert (index.locate(ranks) == positions).all()
    assert np.abs(index.predict(ranks) - positions).max() <= most_error + 1


def test_even_lines_need_one_segment():
    assert len(infilling.RankIndex.fit(np.arange(0, 10**6, 40), 10).firsts) == 1
