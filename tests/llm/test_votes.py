"""Rule accuracies estimated from made-up counts of vote combinations."""

from __future__ import annotations

import math

import numpy as np

from crowdlens.llm import quality

RULES = ["symbols", "digits", "sentences"]
#: Texts with many symbols lack sentences far more often than others, which tells that they are bad.
VOTES = np.array([[0, 0, 1], [0, 0, 0], [-1, 0, 1], [-1, 0, 0], [0, -1, 1]])
TIMES = np.array([9_000, 10, 500, 250, 10])


def posteriors(model: quality.VoteModel) -> list[float]:
    sums = [model.prior + sum(model.log_odds[r][int(v)] for r, v in zip(RULES, votes)) for votes in VOTES]
    return [1 / (1 + math.exp(-s)) for s in sums]


def test_the_corpus_outweighs_the_stated_trust():
    stated = posteriors(quality.estimate(VOTES[:0], TIMES[:0], RULES))
    learned = posteriors(quality.estimate(VOTES, TIMES * 10, RULES))
    assert [p >= 0.5 for p in stated] == [True, True, False, False, False]
    assert [p >= 0.5 for p in learned] == [True, True, False, False, True]


def test_few_documents_leave_the_stated_trust_in_place():
    stated, few = (posteriors(quality.estimate(VOTES, TIMES * n, RULES)) for n in (0, 0.001))
    assert np.abs(np.subtract(few, stated)).max() < 0.1
