"""Spans found in texts: (kind, start, end) in code points, end exclusive."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterable, Sequence

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Span = tuple[str, int, int]


def listed(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` of each span by start, then by the order of ``kinds``, comma-joined."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], kinds.index(x[0]), x[2])))


def digest(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """SHA-256 of the listed spans, in lower-case hex."""
    return hashlib.sha256(listed(spans, kinds).encode()).hexdigest()


def apart(found: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """Those of ``found`` that overlap neither ``taken`` nor an earlier one of their own."""
    busy, out = sorted((s, e) for _, s, e in taken), []
    at, end = 0, -1
    for k, s, e in sorted(found, key=lambda x: (x[1], x[2])):
        while at < len(busy) and busy[at][0] < e:
            end = max(end, busy[at][1])
            at += 1
        if s >= end:
            out.append((k, s, e))
            end = e
    return out


def replaced(text: str, spans: Iterable[Span]) -> str:
    """``text`` with each span written as its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for k, s, e in sorted(spans, key=lambda x: (x[1], -x[2])):
        if s >= at:
            out += [text[at:s], f"[{k.upper()}]"]
        at = max(at, e)
    return "".join([*out, text[at:]])
