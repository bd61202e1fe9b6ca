"""Small text expressions shared by the corpus operators.

Words are runs of characters other than the six ASCII white-space
characters; Unicode spaces are part of words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often it is used.

    Inside higher-order functions Spark evaluates an inlined expression for
    every element; binding it to a lambda variable keeps the work linear.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def pieces(text: Column) -> Column:
    """``text`` split at every white-space character: its words and empty strings.

    Other white space becomes spaces first: splitting at one literal
    character is several times faster than at a pattern.  Looking for a
    character is much faster than replacing it, so most texts skip that.
    """
    spaces = "\t\n\x0b\x0c\r"
    plain = text
    for space in spaces:
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    found = reduce(Column.__or__, [F.contains(text, F.lit(space)) for space in spaces])
    return F.split(F.when(found, plain).otherwise(text), " ")


def words(text: Column) -> Column:
    """The words of ``text`` as an array; NULL for NULL text."""
    return F.array_remove(pieces(text), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores added until no column in ``taken`` has it."""
    lowered = {c.lower() for c in taken}
    while name.lower() in lowered:
        name += "_"
    return name
