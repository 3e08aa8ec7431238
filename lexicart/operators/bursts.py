"""Periods in which something happens unusually often for its own level.

Each period is either normal, with the series' overall rate p, or a burst,
with twice that rate (at most 1).  Counts cost the negative logarithm of their
binomial likelihood, and entering a burst costs ln n more, n being the number
of periods.  The cheapest assignment decides (J. Kleinberg, "Bursty and
hierarchical structure in streams", with two states).
"""

from __future__ import annotations

import math


def gain(hits: int, total: int, rate: float) -> float:
    """By how much a period is cheaper as a burst than as a normal one."""
    high, rest = min(2 * rate, 1.0), total - hits
    if rest and high == 1.0:
        return -math.inf
    return hits * math.log(high / rate) + (rest * math.log((1 - high) / (1 - rate)) if rest else 0.0)


def bursts(hits: list[int], totals: list[int]) -> list[tuple[int, int, float]]:
    """(first, last, weight) of every burst of a series with at least one hit.

    ``weight`` is what the burst saves against normal periods, before the cost
    of entering it.  Among equally cheap assignments the one with fewest burst
    periods holds, so a constant rate has none.
    """
    rate, entry = sum(hits) / sum(totals), math.log(len(totals))
    gains = [gain(h, t, rate) for h, t in zip(hits, totals)]

    def better(*ways):
        # Sums that differ by rounding alone are equal.
        return max(ways, key=lambda way: (round(way[0], 9), -way[1]))

    # A way: what it saves, its burst periods, and its bursts as nested (last burst, earlier ones).
    normal, burst = (0.0, 0, None), None
    for i, g in enumerate(gains):
        saved, periods, found = normal
        entered = (saved + g - entry, periods + 1, ((i, i), found))
        if burst is None:
            burst = entered
            continue
        normal = better(normal, burst)
        saved, periods, ((first, _), earlier) = burst
        burst = better(entered, (saved + g, periods + 1, ((first, i), earlier)))
    found, out = better(normal, burst)[2], []
    while found:
        (first, last), found = found
        out.append((first, last, math.fsum(gains[first : last + 1])))
    return out[::-1]
