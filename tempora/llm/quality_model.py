"""A quality classifier: naive-Bayes features under a linear hinge loss.

A text is the set of its n-grams.  Each n-gram is scaled by how much more
often it occurs in good texts than in bad ones (the log-count ratio), and a
linear model with hinge loss is fitted on top by dual coordinate descent.

Two kinds of n-grams are used: three successive bytes, which see symbols,
capitals and wording, and up to six successive words marked as equal or not
to the word before them, which see stuttering text.

Odd input: a NULL or empty text has no n-grams and gets the score of the
model's intercept.  Rows are scored one by one, so repeated texts score
alike.  Without labelled rows of both classes every score is the share of
good labels (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 18
REPEAT_SPAN = 6
FEATURES = (1 << BITS) + (1 << (REPEAT_SPAN + 1))


def ngrams(text: str | None) -> np.ndarray:
    """Sorted distinct n-gram numbers of the whole text."""
    data = (text or "").encode()
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    seen = np.zeros(FEATURES, bool)
    if len(raw) > 2:
        codes = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
        seen[(codes * np.uint32(2654435761)) >> np.uint32(32 - BITS)] = True
    tokens = data.split()
    same = np.fromiter(map(eq, tokens, tokens[1:]), np.int64, max(0, len(tokens) - 1))
    code = np.ones(len(same), np.int64)
    for span in range(REPEAT_SPAN):
        if len(same) <= span:
            break
        code = code[: len(same) - span] * 2 + same[span:]
        seen[(1 << BITS) + code] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class QualityModel:
    """Weight per n-gram, intercept, and the sigmoid that maps margins to scores."""

    weights: np.ndarray
    intercept: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum()) / max(1.0, len(found)) ** 0.5 + self.intercept

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.offset, -30, 30))))


def _hinge_descent(rows: list[np.ndarray], scale: np.ndarray, y: np.ndarray, cost: np.ndarray, epochs: int):
    """Dual coordinate descent for the L2-regularised hinge loss.

    Rows are unit-length indicator vectors times ``scale``, with a constant
    1 for the intercept; ``cost`` bounds each row's dual variable.
    """
    w, b = np.zeros(len(scale)), 0.0
    alpha = np.zeros(len(rows))
    values = [scale[r] / max(1.0, len(r)) ** 0.5 for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            gradient = y[i] * (w[rows[i]] @ values[i] + b) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[rows[i]] += step * values[i]
                b += step
                alpha[i] = new
    return w * scale, b


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 15) -> QualityModel:
    """Fit the weights on four fifths of the rows and the sigmoid on the rest."""
    labels = np.asarray(labels)
    share = float(labels.mean()) if len(labels) else 0.5
    held = np.arange(len(rows)) % 5 == 4
    if len(set(labels[~held])) < 2:
        prior = min(max(share, 1e-3), 1 - 1e-3)
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, float(np.log(prior / (1 - prior))))
    counts = np.ones((2, FEATURES))
    for row, label, h in zip(rows, labels, held):
        counts[int(label), row] += not h
    counts /= counts.sum(axis=1, keepdims=True)
    scale = np.log(counts[1] / counts[0])
    used = [r for r, h in zip(rows, held) if not h]
    y = np.where(labels[~held] == 1, 1.0, -1.0)
    each = cost * np.where(y > 0, 0.5 / (y > 0).mean(), 0.5 / (y < 0).mean())
    model = QualityModel(*_hinge_descent(used, scale, y, each, epochs), 1.0, 0.0)
    margins = np.array([model.margin(r) for r, h in zip(rows, held) if h])
    truth = labels[held]
    a, c = 2.0, 0.0
    for _ in range(500 if len(set(truth)) == 2 else 0):
        p = 1 / (1 + np.exp(-(a * margins + c)))
        a, c = a - ((p - truth) * margins).mean() - 1e-3 * (a - 2), c - (p - truth).mean()
    model.slope, model.offset = max(a, 0.1), c
    return model


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    rows_per_class: int = 2500,
) -> QualityModel:
    """Fit on at most ``rows_per_class`` labelled documents of either class.

    The sample is drawn from ``labels`` by hash of the id and joined as a
    small table, so documents are never shuffled.  An id labelled both ways
    is left out.
    """
    known = (
        labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("key"))
        .agg(F.min(label_col).cast("int").alias("label"), F.max(label_col).alias("other"))
        .filter("label = other")
        .select("key", "label")
    )
    bad, good = (
        known.filter(F.col("label") == label).orderBy(F.xxhash64("key"), "key").limit(rows_per_class) for label in (0, 1)
    )
    sample = bad.union(good)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"key": batch["key"], "label": batch["label"], "found": [ngrams(t).tobytes() for t in batch["text"]]}
            )

    key_type = dict(docs.dtypes)[id_col]
    found = (
        docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
        .join(F.broadcast(sample), "key")
        .mapInPandas(extract, f"key {key_type}, label int, found binary")
        .dropDuplicates(["key"])
        .toPandas()
        .sort_values("key")
    )
    found = found.iloc[np.random.default_rng(1).permutation(len(found))]
    return fit([np.frombuffer(b, np.int32) for b in found["found"]], found["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", good_from: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (0 or 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(ngrams(t)) for t in texts], dtype=float)

    return docs.withColumn("score", score(text_col)).withColumn(
        "predicted", (F.col("score") >= good_from).cast("int")
    )
