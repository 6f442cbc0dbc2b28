"""Shared building blocks."""

from __future__ import annotations


def months_from(start, count: int) -> list:
    """First days of ``count`` consecutive months starting at ``start`` (a date)."""
    out = []
    y, m = start.year, start.month
    for _ in range(count):
        out.append(start.replace(year=y, month=m, day=1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out
