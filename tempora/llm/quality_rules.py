"""Quality rules: a table of thresholds over text measures.

``measure_text`` computes every measure of a text in one expression and
``apply_rules`` compiles a threshold table into one projection, so a corpus
is judged in a single narrow pass without shuffles or user functions.

Odd input: NULL and blank texts count as zero words (and fail the base
rules); rows are judged one by one, so repeated rows get equal verdicts and
an empty table gives an empty result; other columns pass through, and a
measure column replaces an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.text import free_name, let, words

WINDOW = 5


class Threshold(NamedTuple):
    """Bounds, both inclusive, for one ratio; None leaves a side open."""

    ratio: str
    least: float | None
    most: float | None


# Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it on for was with as be by this are at from or an "
    "der die das und den von zu mit ist ein eine im auf für des sich nicht dem "
    "le la les et un une du en que qui est dans pour par sur pas au ce il ne se "
    "el los y del las por con para su al lo como más o pero sus"
).split()

THRESHOLDS = (
    Threshold("mean_word_chars", 2.0, 20.0),
    Threshold("symbols_per_word", None, 0.1),
    Threshold("stop_words_per_word", 0.02, None),
    Threshold("duplicate_lines_per_line", None, 0.5),
    Threshold("ellipsis_lines_per_line", None, 0.3),
    Threshold("bullet_lines_per_line", None, 0.9),
)


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of five that occurs more than once.

    Windows are compared by 64-bit hashes.  Only a text that has a repeated
    window pays for sorting them; the sorted start positions then give the
    size of the union of the repeated windows.
    """

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            ranked,
            lambda r: F.filter(
                r,
                lambda x, j: F.coalesce(F.get(r, j - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(r, j + 1)["h"] == x["h"], F.lit(False)),
            ),
        )
        return let(
            F.sort_array(F.transform(repeated, lambda x: x["i"])),
            lambda s: F.aggregate(
                F.transform(s, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(s, j + 1) - p, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    def of(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]),
        )
        return F.when(F.size(hashes) <= WINDOW, F.lit(0)).otherwise(
            let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))
        )

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), of)


def measure_text(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A struct of counts over the whole text; NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.char_length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            _repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.size(F.filter(tokens, lambda w: F.lower(w).isin(*stop_words))).cast("long").alias("n_stop_words"),
        )

    def of_lines(lines: Column) -> Column:
        count = lambda test: F.size(F.filter(lines, test)).cast("long")
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            count(lambda x: x.rlike(r"(\.\.\.|…)\s*$")).alias("n_ellipsis_lines"),
            count(lambda x: x.rlike(r"^\s*[-*•]\s")).alias("n_bullet_lines"),
        )

    return F.struct(
        (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(words(text), of_words).alias("w"),
        let(filled, of_lines).alias("l"),
    )


def _ratios(m: Column) -> dict[str, Column]:
    """The ratios that thresholds can name.

    One stop word is added to every text, so that a short text is not
    rejected for lacking by chance what a long one would have.
    """
    per = lambda a, b: a / F.greatest(b, F.lit(1))
    return {
        "mean_word_chars": per(m["w"]["word_chars"], m["w"]["n_words"]),
        "symbols_per_word": per(m["n_symbols"], m["w"]["n_words"]),
        "stop_words_per_word": per(m["w"]["n_stop_words"] + 1, m["w"]["n_words"]),
        "duplicate_lines_per_line": per(m["l"]["n_dup_lines"], m["l"]["n_lines"]),
        "ellipsis_lines_per_line": per(m["l"]["n_ellipsis_lines"], m["l"]["n_lines"]),
        "bullet_lines_per_line": per(m["l"]["n_bullet_lines"], m["l"]["n_lines"]),
    }


def apply_rules(
    docs: DataFrame,
    text_col: str = "text",
    thresholds: Sequence[Threshold] = THRESHOLDS,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the measures, ``base_failed``, ``failed_rules`` and ``kept``.

    The base rules ask for ``min_words`` words of which at most
    ``max_repeat_percent`` lie in repeated five-word windows; ``thresholds``
    bound the ratios.  ``failed_rules`` names the ratios out of bounds.
    """

    def verdict(m: Column) -> Column:
        ratios = _ratios(m)
        broken = []
        for t in thresholds:
            outside = F.lit(False)
            if t.least is not None:
                outside = outside | (ratios[t.ratio] < t.least)
            if t.most is not None:
                outside = outside | (ratios[t.ratio] > t.most)
            broken.append(F.when(outside, F.lit(t.ratio)))
        n_words, repeated = m["w"]["n_words"], m["w"]["n_repeat_words"]
        base_failed = (n_words < min_words) | (100 * repeated > max_repeat_percent * n_words)
        failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
        return F.struct(
            n_words.alias("n_words"),
            m["w"]["word_chars"].alias("word_chars"),
            m["n_symbols"].alias("n_symbols"),
            m["l"]["n_dup_lines"].alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            failed.alias("failed_rules"),
            (~base_failed & (F.size(failed) == 0)).alias("kept"),
        )

    # One expression gives all results, so a filter on any of them measures once.
    judged = free_name(docs.columns, "judged")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "failed_rules", "kept")
    return (
        docs.withColumn(judged, let(measure_text(F.col(text_col), stop_words), verdict))
        .withColumns({name: F.col(judged)[name] for name in names})
        .drop(judged)
    )
