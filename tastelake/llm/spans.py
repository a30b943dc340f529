"""Spans of a text as (kind, start, end) and the digests reported for them. Positions are
code points, the end is exclusive."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable

Span = tuple[str, int, int]


def joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def free_of(spans: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """The spans that overlap none of ``taken``."""
    starts: list[int] = []
    ends: list[int] = []
    for _, start, end in sorted(taken, key=lambda s: s[1]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    # Only the last taken stretch that starts before a span's end can reach into it.
    before = lambda s: bisect_left(starts, s[2]) - 1
    return [s for s in spans if (i := before(s)) < 0 or ends[i] <= s[1]]
