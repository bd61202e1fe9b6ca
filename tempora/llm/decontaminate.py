"""Finding benchmark items in documents, small edits included.

An item may differ from its copy by a few inserted, deleted or replaced
characters.  Split into one piece more than the edits allowed, at least one
piece must survive unchanged (the pigeonhole principle), so one pass of an
Aho-Corasick automaton over each text finds every place worth a look, and
Myers' bit-parallel edit distance decides there.

Case and white space are ignored.  Items shorter than ``min_chars`` after
that must occur unchanged and as whole words: with edits or inside of other words
they would be found by chance.

Odd input: NULL and empty texts match nothing, as do NULL items; repeated
items each report their own id; texts are searched whole, one by one, so
repeated rows get equal results; an item without a word is never found; an empty benchmark or table is fine; other
columns pass through and ``matches``/``contaminated`` replace columns of
those names.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalise(text: str) -> str:
    return " ".join(text.lower().split())


def edit_budget(length: int, edit_percent: int) -> int:
    return length * edit_percent // 100


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and that part's end.

    Myers' algorithm: one column of the distance matrix is two bit vectors,
    kept in Python integers as long as the item.
    """
    size = len(item)
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        places[char] |= 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, distance = full, 0, size
    best, end = size, 0
    for at, char in enumerate(text, 1):
        equal = places.get(char, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | (full & ~(across | plus))
        down = plus & across
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
        up, down = (up << 1) & full, (down << 1) & full
        vertical = equal | minus
        plus, minus = down | (full & ~(vertical | up)), up & vertical
        if distance < best:
            best, end = distance, at
    return best, end


class ItemIndex:
    """An automaton over the pieces of a block of items."""

    def __init__(self, items: list[tuple[object, str]], edit_percent: int, min_chars: int):
        import ahocorasick

        self.items = [(key, text) for key, text in items if text]
        self.short = [len(text) < min_chars for _, text in self.items]
        self.budgets = [
            0 if short else edit_budget(len(text), edit_percent) for short, (_, text) in zip(self.short, self.items)
        ]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, text) in enumerate(self.items):
            count = self.budgets[i] + 1
            cuts = [len(text) * p // count for p in range(count + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((i, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def search(self, text: str) -> list[tuple[object, int, int, int]]:
        """(item id, distance, start, end) of each item found in normalised ``text``."""
        if not self.items:
            return []
        begins: dict[int, set[int]] = defaultdict(set)
        for end, places in self.automaton.iter(text):
            for i, piece_end in places:
                start = end + 1 - piece_end
                if not self.short[i] or not (text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum()):
                    begins[i].add(start)
        found = []
        for i, starts in begins.items():
            key, item = self.items[i]
            budget = self.budgets[i]
            last = None
            for start in sorted(starts):
                if last is not None and start <= last:
                    continue
                # Starts within one budget of each other are covered by one look.
                last = start + budget
                low = max(0, start - budget)
                part = text[low : last + budget + len(item)]
                at = part.find(item)
                distance, end = (0, at + len(item)) if at >= 0 else best_match(item, part)
                if distance <= budget:
                    found.append((key, distance, max(0, low + end - len(item)), low + end))
        return found


def _original_spans(text: str, found: list[tuple]) -> list[tuple]:
    """Spans in ``text`` covering every word that a match touches."""
    words = [m.span() for m in re.finditer(r"\S+", text)]
    starts, at = [], 0
    for a, b in words:
        starts.append(at)
        at += len(text[a:b].lower()) + 1
    out = []
    for key, distance, start, end in found:
        inside = [w for w, s in zip(words, starts) if s < end and s + w[1] - w[0] > start]
        out.append((key, distance, inside[0][0], inside[-1][1]) if inside else (key, distance, 0, 0))
    return out


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    edit_percent: int = 5,
    min_chars: int = 30,
    items_per_block: int = 20_000,
) -> DataFrame:
    """Add ``matches`` (item id, distance, start, end) and ``contaminated``.

    ``edit_percent`` of an item's characters may differ.  Items are read in
    blocks of ``items_per_block``, each with an automaton of its own, so the
    memory of a task doesn't grow with the benchmark.
    """
    spark = docs.sparkSession
    match = T.StructType()
    match.add("item_id", items.schema[item_id_col].dataType)
    match.add("distance", "integer").add("start", "integer").add("end", "integer")

    def searcher(block: list[tuple[object, str]]):
        shared = spark.sparkContext.broadcast(block)

        @F.pandas_udf(T.ArrayType(match))
        def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemIndex(shared.value, edit_percent, min_chars)
            for texts in batches:
                out = []
                for text in texts:
                    found = index.search(normalise(text)) if text else []
                    out.append([dict(zip(match.names, m)) for m in _original_spans(text, found)] if found else [])
                yield pd.Series(out, dtype=object)

        return search(F.col(text_col))

    found = []
    block: list[tuple[object, str]] = []
    rows = items.filter(F.col(item_text_col).isNotNull()).select(item_id_col, item_text_col)
    for key, text in rows.toLocalIterator():
        block.append((key, normalise(text)))
        if len(block) == items_per_block:
            found.append(searcher(block))
            block = []
    if block or not found:
        found.append(searcher(block))
    matches = F.concat(*found) if len(found) > 1 else found[0]
    return docs.withColumn("matches", matches).withColumn("contaminated", F.size("matches") > 0)
