"""Keyed text events: deliveries, parsing and quarantine.

A collector hands over ``key seconds`` lines tagged with an arrival offset
``seq``.  After a reader restart it may replay a delivery, giving several
identical rows with the same ``seq``; those are one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.text import field, java_split, strict_seconds_to_ms


def distinct_deliveries(lines: DataFrame, exact_copies: bool = True) -> DataFrame:
    """One row per delivery: replayed copies sharing ``seq`` collapse.

    Copies are identical rows, so ``distinct`` over the whole row keeps one
    of each; it is a hash aggregate with no buffer, and each task drops its
    own copies before the shuffle.  With ``exact_copies=False`` (copies
    that may differ outside ``seq``) any one row per ``seq`` is kept.
    """
    return lines.distinct() if exact_copies else lines.dropDuplicates(["seq"])


def with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``_tokens``: the line split at single spaces, Java style."""
    return lines.withColumn("_tokens", java_split(line))


def split_keyed_events(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse ``key seconds`` lines into ``(key, ts_ms)``.

    Returns ``(parsed, quarantine)``.  ``parsed`` keeps the input columns
    except the line and adds ``key`` and ``ts_ms`` (seconds x 1000);
    ``quarantine`` holds the input rows whose second field is missing, not
    an optionally signed run of ASCII digits, or overflows 64 bits in
    milliseconds.  Fields after the second are ignored.
    """
    tokens = with_fields(lines, line)
    tagged = tokens.withColumn("key", field("_tokens", 0)).withColumn(
        "ts_ms", strict_seconds_to_ms(field("_tokens", 1))
    )
    keep = [c for c in lines.columns if c != line]
    parsed = tagged.filter(F.col("ts_ms").isNotNull()).select(*keep, "key", "ts_ms")
    quarantine = tagged.filter(F.col("ts_ms").isNull()).select(*lines.columns)
    return parsed, quarantine


def parse_keyed_events(lines: DataFrame, dedup: bool = True) -> tuple[DataFrame, DataFrame]:
    """Distinct deliveries of ``event_lines`` parsed into keyed events.

    Returns ``(events, quarantine)``: ``events`` has
    ``seq, source, key, ts_ms``; ``quarantine`` has ``seq, line``.  With
    ``dedup=False`` replayed copies stay (no shuffle), which suits
    aggregates that copies cannot change, such as a maximum time.
    """
    parsed, bad = split_keyed_events(distinct_deliveries(lines) if dedup else lines)
    events = parsed.select("seq", "source", "key", "ts_ms")
    return events, bad.select("seq", "line")


def split_key_value(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse ``key value`` lines into two text columns.

    Returns ``(parsed, quarantine)``; lines with fewer than two fields go to
    the quarantine.  Both fields are kept exactly as text.
    """
    tokens = with_fields(lines, line)
    tagged = tokens.withColumn("key", field("_tokens", 0)).withColumn(
        "value", field("_tokens", 1)
    )
    keep = [c for c in lines.columns if c != line]
    ok = F.col("value").isNotNull()
    parsed = tagged.filter(ok).select(*keep, "key", "value")
    quarantine = tagged.filter(~ok).select(*lines.columns)
    return parsed, quarantine


def is_malformed_keyed_line(line: str = "line"):
    """Column: true when the line fails the ``key seconds`` rule."""
    return strict_seconds_to_ms(field(java_split(line), 1)).isNull()
