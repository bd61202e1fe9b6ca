"""Text expressions: Java-style splitting and strict number parsing.

Lines are split the way ``String.split(" ")`` does on the JVM: at every
single space, keeping leading and inner empty tokens but dropping trailing
empty ones.  Hence an empty line gives one empty token and a line of spaces
only gives none.  Spark's ``split`` keeps trailing empties, so the trailing
spaces are trimmed first; ``rtrim`` removes only U+0020, leaving tabs and
carriage returns inside the last token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: an optional sign followed by ASCII digits only.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(line: Column | str) -> Column:
    """``array<string>`` of the tokens of ``line`` split at single spaces."""
    line = _col(line)
    trimmed = F.rtrim(line)
    return (
        F.when(line.isNull(), F.lit(None))
        .when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def field(tokens: Column | str, index: int) -> Column:
    """Zero-based element of a token array; NULL when it does not exist."""
    return F.get(_col(tokens), F.lit(index))


def strict_seconds_to_ms(text: Column | str) -> Column:
    """Milliseconds from a text of whole seconds, or NULL when malformed.

    Valid text is an optional sign and ASCII digits whose value times 1000
    fits a signed 64-bit integer; anything else (decimals, letters, blanks,
    tabs, overflow) gives NULL.
    """
    text = _col(text)
    seconds = F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
    return F.try_multiply(seconds, F.lit(1000).cast("bigint"))


def parse_key_seconds(line: Column | str) -> Column:
    """Parse a ``key seconds`` line into ``struct<key, ts_ms>``.

    ``ts_ms`` is NULL when the line is malformed; fields after the second
    are ignored and the key is kept exactly (it may be empty).
    """
    tokens = java_split(line)
    return F.struct(
        field(tokens, 0).alias("key"),
        strict_seconds_to_ms(field(tokens, 1)).alias("ts_ms"),
    )
