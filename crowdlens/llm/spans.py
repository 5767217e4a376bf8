"""Which parts of a text are covered by spans, looked up in logarithmic time."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable


class Covered:
    """The characters that (start, end, ...) spans cover; the spans may overlap."""

    def __init__(self, spans: Iterable[tuple]):
        self._starts: list[int] = []
        self._ends: list[int] = []
        for start, end, *_ in sorted(spans):
            if self._ends and start <= self._ends[-1]:
                self._ends[-1] = max(end, self._ends[-1])
            else:
                self._starts.append(start)
                self._ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        """Whether a covered character lies from ``start`` to before ``end``."""
        before = bisect_left(self._starts, end) - 1
        return before >= 0 and self._ends[before] > start
