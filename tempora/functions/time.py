"""Epoch-millisecond time expressions.

Windows are tumbling, ``[start, start + size)``, aligned to epoch 0 and
floored for negative times.  They are computed on the raw ``bigint``
milliseconds, which keeps the grouping key a long instead of a struct of
timestamps and makes the arithmetic exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tumbling_start(ts_ms: Column | str, size_ms: int) -> Column:
    """Start of the tumbling window holding ``ts_ms``; NULL below the 64-bit range."""
    if size_ms <= 0:
        raise ValueError("window size must be positive")
    ts = _col(ts_ms)
    return F.try_subtract(ts, F.pmod(ts, F.lit(size_ms).cast("bigint")))


def tumbling_end(ts_ms: Column | str, size_ms: int) -> Column:
    """Exclusive end of the tumbling window holding ``ts_ms``."""
    return F.try_add(tumbling_start(ts_ms, size_ms), F.lit(size_ms).cast("bigint"))


def format_ms(ts_ms: Column | str, pattern: str = TEXT_PATTERN) -> Column:
    """Epoch milliseconds as text in the session time zone (UTC in jobs)."""
    return F.date_format(F.timestamp_millis(_col(ts_ms)), pattern)


def now_ms() -> Column:
    """Wall-clock epoch milliseconds; fixed for a query (or a micro-batch)."""
    return F.unix_millis(F.current_timestamp())
