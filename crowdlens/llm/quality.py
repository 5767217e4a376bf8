"""Quality rules as weak supervision.

Each rule looks at one property of a text and votes good, bad or not at all.
How far each vote can be trusted is estimated from the agreement of the rules
over the whole corpus, without labels: expectation-maximisation fits the
share of good documents and, for good and for bad ones, how often each rule
casts each vote.  A document stays when its posterior probability of being
good is high enough.  The estimate needs only the number of documents with
each combination of votes, at most three to the number of rules.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.session import ship_package

WINDOW = 5
SPACE, SYMBOLS, CAPITALS = b" \t\n\r\x0b\x0c", b"#*$%&|<>", bytes(range(65, 91))
MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lines bigint, n_bytes bigint, n_capitals bigint, n_shouts bigint, n_digits bigint, n_stops bigint"
)


def _repeated_words(words: list[bytes]) -> int:
    """Words inside runs of five that occur more than once in the text."""
    runs = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(runs)) == len(runs):
        return 0
    times, total, covered_to = Counter(runs), 0, 0
    for i, run in enumerate(runs):
        if times[run] > 1:
            total += i + WINDOW - max(i, covered_to)
            covered_to = i + WINDOW
    return total


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; all 0 for null."""
    if not text:
        return (0,) * 11
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    without_space = data.translate(None, SPACE)
    lines = [line for line in data.split(b"\n") if line.strip()]
    n = len(without_space)
    return (
        len(words),
        len(text) - (len(data) - n),
        n - len(without_space.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        n,
        n - len(without_space.translate(None, CAPITALS)),
        data.count(b"!"),
        n - len(without_space.translate(None, b"0123456789")),
        sum(data.count(stop) for stop in (b". ", b".\n", b"? ", b"! ")) + data.endswith((b".", b"?", b"!")),
    )


def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=[m.split()[0] for m in MEASURES.split(", ")], dtype="int64")


def measured(docs: DataFrame) -> DataFrame:
    """``document`` (all columns) and ``m``, the measures of its text."""
    ship_package(docs.sparkSession)
    return docs.select(F.struct("*").alias("document"), F.pandas_udf(_measures, MEASURES)("text").alias("m"))


def base_failed() -> Column:
    """Under ten words, or over a fifth of them in repeated runs of five."""
    return (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))



def rule_votes() -> dict[str, Column]:
    """1 for good, -1 for bad, 0 for no vote, by rule.

    A text without one fault can have another, so only sentences count as a
    sign of quality; the other rules vote against a text or abstain.
    """
    m = {x.split()[0]: F.col(f"m.{x.split()[0]}") for x in MEASURES.split(", ")}
    words, size = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_bytes"], F.lit(1))

    def against(fault: Column) -> Column:
        return F.when(fault, -1).otherwise(0)

    return {
        "symbols": against(m["n_symbols"] / words >= 0.2),
        "shouting": against((m["n_capitals"] / size >= 0.3) | (m["n_shouts"] / words >= 0.2)),
        "repetition": against((m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)) >= 0.5) | (m["n_repeat_words"] / words >= 0.15)),
        "word length": against(~(m["word_chars"] / words).between(2.5, 12)),
        "digits": against(m["n_digits"] / size >= 0.3),
        "sentences": F.when((m["n_stops"] / words).between(0.02, 0.3), 1).otherwise(0),
    }


@dataclass(frozen=True)
class VoteModel:
    """``log_odds[rule][vote]`` adds to ``prior``; together the log-odds of a good document."""

    prior: float
    log_odds: dict[str, dict[int, float]]

    def posterior(self, votes: dict[str, Column]) -> Column:
        total = F.lit(self.prior)
        for rule, odds in self.log_odds.items():
            total += F.when(votes[rule] == 1, odds[1]).when(votes[rule] == -1, odds[-1]).otherwise(odds[0])
        return 1 / (1 + F.exp(-total))


#: Trust in the rules before any document is seen: how often a bad, no and good vote falls on bad and on good documents.
TRUST = {"against": ((0.30, 0.70, 0.00), (0.01, 0.99, 0.00)), "sentences": ((0.00, 0.60, 0.40), (0.00, 0.20, 0.80))}
BAD_SHARE = 0.1
#: That trust counts as so many documents, so a corpus of any size outweighs it in the end.
TRUST_DOCUMENTS = 100


def estimate(patterns: np.ndarray, times: np.ndarray, rules: list[str], rounds: int = 20_000) -> VoteModel:
    """Fit the model to vote combinations (rows of -1, 0, 1) seen so many times.

    Faults rarely meet in one text, so a few documents cannot tell faults from
    quirks: the trust stated above counts as ``TRUST_DOCUMENTS`` more of them.
    Ends when no posterior moves by more than a millionth.  Without documents
    the stated trust is the model.
    """
    trust = np.array([TRUST.get(r, TRUST["against"]) for r in rules]).transpose(1, 0, 2) + 1e-4  # class, rule, vote
    classes = np.array([BAD_SHARE, 1 - BAD_SHARE])
    total = float(times.sum()) + TRUST_DOCUMENTS
    is_vote = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    chance, share, good = trust, classes, np.full(len(patterns), -1.0)
    for _ in range(rounds):
        odds = np.log(chance[1]) - np.log(chance[0])
        prior = float(np.log(share[1]) - np.log(share[0]))
        before, good = good, 1 / (1 + np.exp(-(prior + np.einsum("rv,prv->p", odds, is_vote))))
        if not len(good) or np.abs(good - before).max() < 1e-6:
            break
        weights = np.stack([times * (1 - good), times * good])
        seen = np.einsum("kp,prv->krv", weights, is_vote) + TRUST_DOCUMENTS * trust * classes[:, None, None]
        chance = seen / seen.sum(axis=2, keepdims=True)
        share = (weights.sum(axis=1) + TRUST_DOCUMENTS * classes) / total
    return VoteModel(prior, {r: {v: float(o) for v, o in zip((-1, 0, 1), odds[i])} for i, r in enumerate(rules)})


def fit_votes(rows: DataFrame) -> VoteModel:
    """Estimate the rules' accuracies over all measured rows that pass the base rules."""
    votes = rule_votes()
    counted = rows.where(~base_failed()).groupBy(*[v.alias(f"v{i}") for i, v in enumerate(votes.values())]).agg(F.count("*").alias("n"))
    table = counted.toPandas()  # at most 3 ** len(votes) rows
    return estimate(table.iloc[:, :-1].to_numpy(np.int64).reshape(-1, len(votes)), table["n"].to_numpy(np.float64), list(votes))


def judged(rows: DataFrame, model: VoteModel, least: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior) and ``kept`` to measured rows."""
    with_posterior = rows.withColumns({"base_failed": base_failed(), "quality": model.posterior(rule_votes())})
    return with_posterior.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
