"""Packing plans on made-up counts of piece lengths."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdlens.llm import packing


def placed(counts: dict[int, int], capacity: int) -> list[list[tuple[int, int]]]:
    """(offset, length) of every piece, by sequence, after applying the plan."""
    plan = packing.plan_packing(counts, capacity)
    sequences = defaultdict(list)
    for number, length in enumerate(length for length in sorted(counts) for _ in range(counts[length])):
        run = bisect_right(plan.first, number) - 1
        sequences[plan.sequence[run] + number - plan.first[run]].append((plan.offset[run], length))
    assert sorted(sequences) == list(range(plan.sequences))
    return [sorted(s) for s in sequences.values()]


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=40))
def test_pieces_never_overlap_or_leave_gaps(counts):
    for pieces in placed(counts, 40):
        end = 0
        for offset, length in pieces:
            assert offset == end
            end += length
        assert end <= 40


def test_pairs_and_triples_save_sequences(monkeypatch):
    rng = np.random.default_rng(3)
    lengths = rng.integers(200, 600, 60_000)
    counts = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True))}
    least = -(-int(lengths.sum()) // 1024)
    packed = packing.plan_packing(counts, 1024).sequences
    monkeypatch.setattr(packing, "_exact_fill", lambda left, first, gap: ())
    without = packing.plan_packing(counts, 1024).sequences
    assert least <= packed < 1.005 * least < 1.02 * least < without


def test_triples_fill_what_pairs_cannot():
    # Beside 70 only 10 + 10 + 10 fits exactly; the other short pieces are odd.
    assert packing.plan_packing({70: 5, 10: 20}, 100).sequences == 6
    assert [(0, 70), (70, 10), (80, 10), (90, 10)] in placed({70: 5, 10: 20}, 100)
