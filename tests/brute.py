"""Straightforward sequential simulations used to check the Spark plans.

Each walks the whole input in arrival order in one Python loop, the way a
single-threaded stream processor would, with no bucketing or partitioning.
"""

from __future__ import annotations

import heapq
import math


def _nan(x) -> bool:
    return isinstance(x, float) and math.isnan(x)


def rising_alerts(rows, wait_ms=2000, sustained=False):
    """rows: iterable of (seq, id, ts_ms, temperature); returns sorted (id, fire_ms)."""
    rows = sorted(rows, key=lambda r: r[0])
    clock = None
    timers: list[tuple[int, str]] = []  # heap of (time, id)
    live: set[tuple[str, int]] = set()
    last: dict[str, float] = {}
    record: dict[str, int | None] = {}
    out = []

    def fire_until(c):
        while timers and timers[0][0] <= c:
            t, k = heapq.heappop(timers)
            if (k, t) not in live:
                continue
            live.discard((k, t))
            out.append((k, t))
            record[k] = None

    for seq, key, ts, temp in rows:
        clock = ts if clock is None else max(clock, ts)
        fire_until(clock)
        if temp is None:
            continue
        if sustained:
            first = key not in last
            prev = last.get(key)
            last[key] = temp
            pending = record.get(key)
            if first or (not _nan(temp) and not _nan(prev) and temp < prev):
                if pending is not None:
                    live.discard((key, pending))
                record[key] = None
            elif not _nan(temp) and not _nan(prev) and temp > prev and pending is None:
                at = clock + wait_ms
                record[key] = at
                live.add((key, at))
                heapq.heappush(timers, (at, key))
        else:
            prev = last.get(key, 0.0)
            last[key] = temp
            if prev == 0.0 or temp < prev:
                record[key] = None
            elif temp > prev and record.get(key) is None:
                at = clock + wait_ms
                if (key, at) not in live:
                    live.add((key, at))
                    heapq.heappush(timers, (at, key))
                record[key] = at
    fire_until(float("inf"))
    return sorted(out)
