"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

WORDS = 5
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's distinct shingles and how often each occurs.

    Returns (text number, shingle, times), sorted by text.  Words are runs
    without ASCII white space; a text of one to four words is one shingle.
    """
    data = np.frombuffer(b"\n".join((t or "").encode("utf-8", "surrogatepass") for t in texts) + b"\n", np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # A word's hash: its bytes weighted by powers of an odd number, counted from the word's start.
    which = np.repeat(np.arange(len(starts)), ends - starts)
    at = np.flatnonzero(inside)
    powers = np.cumprod(np.full(int((ends - starts).max()), _BASE, np.uint64))
    words = mix(np.add.reduceat((data[at].astype(np.uint64) + np.uint64(1)) * powers[at - starts[which]], np.cumsum(ends - starts) - (ends - starts)))
    lengths = np.array([len((t or "").encode("utf-8", "surrogatepass")) + 1 for t in texts])
    text_of = np.searchsorted(np.cumsum(lengths), starts, "right")
    counts = np.bincount(text_of, minlength=len(texts))
    last = np.cumsum(counts)[text_of] - 1
    place = np.arange(len(words))
    reach = np.minimum(place + WORDS - 1, last)
    first_of_short = (counts[text_of] < WORDS) & (place == last - counts[text_of] + 1)
    whole = (place + WORDS - 1 <= last) | first_of_short
    shingle = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        there = place + k <= reach
        shingle = shingle * _STEP + np.where(there, words[np.minimum(place + k, len(words) - 1)], np.uint64(0))
    shingle, text_of = mix(shingle[whole]), text_of[whole]
    order = np.lexsort((shingle, text_of))
    shingle, text_of = shingle[order], text_of[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text_of[1:] != text_of[:-1])
    firsts = np.flatnonzero(new)
    return text_of[firsts], shingle[firsts], np.diff(np.append(firsts, len(shingle)))
