"""Word counts over text lines.

Tokens come from splitting each line at single spaces, Java style (see
:func:`tempora.functions.text.java_split`); case, punctuation, tabs and
accents stay part of a token and words compare by exact code points.

Totals are partial aggregates: each task counts its own tokens before the
shuffle on the word, so a very common word costs one row per task.  The
running count - one output per token - is an ordered prefix per word,
bucketed by arrival so a common word is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.text import java_split
from tempora.functions.time import tumbling_start
from tempora.operators.prefix import Bounds, Prefix, ordered_prefix


def tokenize(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per token: the kept columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(java_split(line)).alias("pos", "word"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Total occurrences of each word."""
    return tokenize(lines, line, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(
    lines: DataFrame, line: str = "line", bounds: Bounds | None = None, **bucketing
) -> DataFrame:
    """Each token with its word's count so far in ``(seq, pos)`` order."""
    return running_word_count_tokens(tokenize(lines, line), bounds, **bucketing)


def running_word_count_tokens(tokens: DataFrame, bounds: Bounds | None = None, **bucketing) -> DataFrame:
    """The running count over tokens already split (``seq, pos, word``)."""
    counted = ordered_prefix(
        tokens,
        [Prefix("count", "sum", F.lit(1).cast("bigint"))],
        order=["seq", "pos"],
        partition_by=["word"],
        inclusive=True,
        bounds=bounds,
        **bucketing,
    )
    return counted.select("seq", "pos", "word", F.col("count").cast("bigint").alias("count"))


def word_count_per_window(
    lines: DataFrame, size_ms: int = 60000, ts: str = "arrival_ms", line: str = "line"
) -> DataFrame:
    """Each word's count per tumbling window of arrival time."""
    tokens = tokenize(lines, line, keep=(ts,))
    return (
        tokens.groupBy(tumbling_start(ts, size_ms).alias("window_start"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "window_start",
            (F.col("window_start") + F.lit(size_ms).cast("bigint")).alias("window_end"),
            "word",
            "count",
        )
    )


def approx_distinct_per_window(
    lines: DataFrame,
    size_ms: int = 60000,
    ts: str = "arrival_ms",
    line: str = "line",
    rsd: float = 0.01,
) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per window of arrival time."""
    tokens = tokenize(lines, line, keep=(ts,))
    return (
        tokens.groupBy(tumbling_start(ts, size_ms).alias("window_start"))
        .agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_distinct"))
        .select(
            "window_start",
            (F.col("window_start") + F.lit(size_ms).cast("bigint")).alias("window_end"),
            "approx_distinct",
        )
    )


def frequent_words(lines: DataFrame, share: float = 0.001, line: str = "line") -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Counts are combined per task before the shuffle, so memory per task is
    bounded by the distinct words it sees; the token total is a scalar
    subquery over the same counts.
    """
    counts = word_count(lines, line)
    total = counts.select(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= total * F.lit(share)).select(
        "word", F.col("count").alias("approx_count")
    )


def trending_words(lines: DataFrame, top: int = 20, size_ms: int = 3_600_000) -> DataFrame:
    """The ``top`` words of each hour that rose most clearly against the hour before.

    "Clearly" is the log-likelihood ratio of the word's counts in the two hours.
    Each count is sent to its own hour and to the next, so one shuffle brings
    both together.
    """
    size = F.lit(size_ms).cast("bigint")
    words = lines.select(
        tumbling_start("arrival_ms", size_ms).alias("hour"), F.explode(F.split("line", " ")).alias("word")
    ).filter("word <> ''")
    zero = F.lit(0).cast("bigint")
    both = F.inline(
        F.array(
            F.struct(F.col("hour").alias("hour_start"), F.col("n").alias("a"), zero.alias("b")),
            F.struct((F.col("hour") + size).alias("hour_start"), zero.alias("a"), F.col("n").alias("b")),
        )
    )
    counts = words.groupBy("hour", "word").agg(F.count("*").alias("n")).select("word", both)
    counts = counts.groupBy("hour_start", "word").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    totals = words.groupBy("hour").agg(F.count("*").alias("n")).select(both)
    totals = totals.groupBy("hour_start").agg(F.sum("a").alias("n"), F.sum("b").alias("m")).filter("m > 0")

    a, b, n, m = (F.col(c).cast("double") for c in "abnm")
    share = (a + b) / (n + m)
    score = 2 * (a * F.ln(a / (n * share)) + F.when(b > 0, b * F.ln(b / (m * share))).otherwise(0.0))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "abnm"}
    rose = (F.col("a") > 0) & (wide["a"] * wide["m"] > wide["b"] * wide["n"])
    place = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("score"), "word"))
    return (
        counts.join(totals, "hour_start")
        .filter(rose)
        .select("hour_start", "word", F.col("a").alias("count"), F.col("b").alias("previous_count"), score.alias("score"))
        .withColumn("_place", place)
        .filter(F.col("_place") <= top)
        .drop("_place")
    )
