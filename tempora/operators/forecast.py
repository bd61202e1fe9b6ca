"""Forecasting a sensor's temperature from its own past.

The last value is a hard forecast to beat for a temperature that drifts at random, and
a poor one for a temperature that swings.  So each sensor gets a linear model of
the coming change, given how the last hour differs from the last value, and keeps
it only if it clearly beat the last value in a stretch it had not learned from.

Readings are first reduced to one row for each sensor and minute.  The model needs only
sums of products over these rows, so Spark adds them up wherever the rows are,
and one small system of equations is left to solve for each sensor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.time import tumbling_start
from tempora.operators.histories import sound_temperature
from tempora.session import cut_lineage

MINUTE_MS = 60_000


def _weights(products: np.ndarray, size: int, ridge: float) -> np.ndarray:
    inner = products[:size, :size]
    return np.linalg.solve(inner + ridge * (np.trace(inner) / size + 1e-9) * np.eye(size), products[:size, size])


def change_weights(whole: np.ndarray, check: np.ndarray, size: int, ridge: float, most: float) -> np.ndarray:
    """Weights of the ``size`` inputs, or zeros if they don't help.

    ``whole`` and ``check`` hold the sums of products of the inputs and, last, the change:
    over all examples and over those kept for the check.  The squared error there
    must be at most ``most`` times that of forecasting no change.
    """
    tried = np.append(_weights(whole - check, size, ridge), -1.0)
    if tried @ check @ tried <= most * check[size, size] and check[size, size] > 0:
        return _weights(whole, size, ridge)
    return np.zeros(size)


def forecast_temperature(
    readings: DataFrame,
    ahead_ms: int = 600_000,
    test_ms: int = 3_600_000,
    blocks: int = 6,
    block_ms: int = 600_000,
    ridge: float = 1e-3,
    most: float = 0.7,
) -> DataFrame:
    """Each sensor's temperature in the last ``test_ms``, forecast ``ahead_ms`` before.

    One row for each sensor and minute with a reading, if the sensor also has one before
    the minute's cutoff, ``ahead_ms`` earlier: the minute's mean (``actual``), the last
    temperature before the cutoff (``last_value``) and the ``forecast``.  Models learn from minutes
    before the last ``test_ms`` alone.  Where a sensor's last hour has gaps, or
    its model didn't prove itself, the forecast is the last value.
    """
    t = F.col("temperature")
    sound = readings.filter(sound_temperature())
    minutes = sound.groupBy("id", tumbling_start("ts_ms", MINUTE_MS).alias("minute_start")).agg(
        F.sum(t).alias("_sum"), F.count("*").alias("_n"), F.max_by(t, F.struct("ts_ms", "seq")).alias("_last")
    )
    by_time = Window.partitionBy("id").orderBy("minute_start")
    newest = -ahead_ms - MINUTE_MS
    inputs = [f"_x{i}" for i in range(blocks)]

    def block_mean(i: int):
        block = by_time.rangeBetween(newest - (i + 1) * block_ms + MINUTE_MS, newest - i * block_ms)
        return F.sum("_sum").over(block) / F.sum("_n").over(block)

    last_value = F.last("_last").over(by_time.rangeBetween(Window.unboundedPreceding, newest))
    test_start = sound.select(tumbling_start(F.max("ts_ms"), MINUTE_MS) + F.lit(MINUTE_MS - test_ms)).scalar()
    seen = cut_lineage(
        minutes.select(
            "id", "minute_start", (F.col("_sum") / F.col("_n")).alias("actual"), last_value.alias("last_value"),
            *[block_mean(i).alias(x) for i, x in enumerate(inputs)],
            (F.col("minute_start") - test_start).alias("_after"),
        )
        .filter("last_value IS NOT NULL")
        .withColumns({x: F.col(x) - F.col("last_value") for x in inputs})
    )

    pairs = list(combinations_with_replacement(range(blocks + 1), 2))
    columns = [*map(F.col, inputs), F.col("actual") - F.col("last_value")]
    products = [columns[i] * columns[j] for i, j in pairs]
    kept_back = F.col("_after") >= -test_ms
    sums = (
        seen.filter("_after < 0").dropna(subset=inputs).groupBy("id").agg(
            F.array(*[F.sum(p) for p in products]).alias("whole"),
            F.array(*[F.sum(F.when(kept_back, p).otherwise(0.0)) for p in products]).alias("check"),
        )
    )

    def square(flat: np.ndarray) -> np.ndarray:
        out = np.zeros((blocks + 1, blocks + 1))
        for (i, j), value in zip(pairs, flat):
            out[i, j] = out[j, i] = value
        return out

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [change_weights(square(w), square(c), blocks, ridge, most) for w, c in zip(b["whole"], b["check"])]
            yield pd.DataFrame({"id": b["id"], "weights": found})

    models = sums.mapInPandas(solve, "id string, weights array<double>")
    change = sum((F.col("weights")[i] * F.col(x) for i, x in enumerate(inputs)), F.lit(0.0))
    return seen.filter("_after >= 0").join(models, "id", "left").select(
        "id", "minute_start", "actual", "last_value",
        (F.col("last_value") + F.coalesce(change, F.lit(0.0))).alias("forecast"),
    )
