"""Character spans of findings: the rule-based scan's text form, and merging in a model's."""

from __future__ import annotations

import hashlib
from bisect import bisect_left

Span = tuple[str, int, int]


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """By start, then by kind as listed; kinds that are not listed come last."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    return sorted(spans, key=lambda s: (s[1], rank.get(s[0], len(kinds)), s[2]))


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def add_new(base: list[Span], found: list[Span]) -> list[Span]:
    """``base`` and those of ``found`` that overlap none of it."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted(span[1:] for span in base):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def is_free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)  # stretches that start before the span's end
        return not before or ends[before - 1] <= start

    return base + [span for span in found if is_free(*span[1:])]


def columns(base: list[list[Span]], every: list[list[Span]], kinds: tuple[str, ...]) -> dict:
    """Count per kind, digest of the base spans and text of all spans, per document."""
    made = {f"n_{kind}": [sum(s[0] == kind for s in spans) for spans in base] for kind in kinds}
    made["base_sha256"] = [hashlib.sha256(as_text(in_order(s, kinds)).encode()).hexdigest() for s in base]
    made["spans"] = [as_text(in_order(s, kinds)) for s in every]
    return made
