"""Language identification by compression.

For every language a sample of its texts serves as the raw-content
dictionary of a Zstandard compressor.  A text belongs to the language whose
dictionary compresses it best; when the runner-up is nearly as good the
answer is marked as rejected.

Texts are compared as lower-case letters and single spaces, in blocks, so
that a long text keeps profiting from the dictionary and every part of it
counts.

Odd input: a NULL text, or one without a letter, is ``und`` with score 0 and
not accepted.  Texts that every dictionary compresses equally well go to the
language that sorts first.  Training rows without text, letters or language
are ignored; without any training row every text is ``und``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
BLOCK_BYTES = 1024


def _letters(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))


def learn_dictionaries(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 150,
    chars_per_text: int = 300,
) -> dict[str, bytes]:
    """One dictionary per value of ``lang_col``.

    A dictionary holds a piece of at most ``texts_per_language`` different
    texts, chosen by hash, ``chars_per_text`` characters of each; this bounds
    the sample at about 50 KB a language however large the corpus is.  A piece
    may lie anywhere in its text: how texts begin says little of their rest.
    """
    texts = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("h"), F.col(text_col).alias("text")
    )
    # Copies are merged before they are ranked, so that no task gets all of them.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    chosen = texts.select("lang", "h").distinct().withColumn("rank", rank).filter(F.col("rank") <= texts_per_language)
    width = 2 * chars_per_text
    start = 1 + F.pmod("h", F.greatest(F.length("text") - width + 1, F.lit(1)))
    sample = (
        texts.join(F.broadcast(chosen), ["lang", "h"])
        .select("lang", "h", F.substring("text", start.cast("int"), F.lit(width)).alias("piece"))
        .dropDuplicates(["lang", "h"])
        .select("lang", "h", F.substring(_letters(F.col("piece")), 1, chars_per_text).alias("piece"))
        .orderBy("lang", "h")
    )
    found: dict[str, list[str]] = {}
    for row in sample.collect():
        found.setdefault(row["lang"], []).append(row["piece"])
    return {lang: " ".join(pieces).encode() for lang, pieces in found.items()}


def _compressors(dictionaries: dict[str, bytes], level: int) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang in sorted(dictionaries):
        content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=level)
        options = zstandard.ZstdCompressor(
            level=level, dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False
        )
        made.append((lang, options))
    return made


def classify(text: str, compressors: list[tuple[str, zstandard.ZstdCompressor]], margin: float):
    """(language, score, accepted) of a text already reduced to letters."""
    data = text.encode()
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = [sum(len(c.compress(b)) for b in blocks) for _, c in compressors]
    least = min(sizes)
    best = sizes.index(least)
    rest = sizes[:best] + sizes[best + 1 :]
    accepted = not rest or min(rest) - least > margin * least
    # Code lengths per block as log-likelihoods: one bit shorter is twice as likely.
    weights = [2.0 ** max(-60.0, 8 * (least - s) / len(blocks)) for s in sizes]
    return compressors[best][0], 1 / math.fsum(weights), accepted


def identify_language(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    text_col: str = "text",
    margin: float = 0.01,
    level: int = 5,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    ``accepted`` is false where the second-best dictionary needs at most
    ``margin`` more bytes than the best, relative to the best.
    """
    kind = T.StructType().add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.pandas_udf(kind)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(shared.value, level)
        for texts in batches:
            rows = [
                classify(t, compressors, margin) if t and compressors else (UNDETERMINED, 0.0, False) for t in texts
            ]
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])

    return (
        docs.withColumn("language_", predict(_letters(F.col(text_col))))
        .withColumns({c: F.col("language_")[c] for c in ("lang_pred", "score", "accepted")})
        .drop("language_")
    )
