"""The user-function hooks at work: each job plugs an example callback into
one hook and produces the same result as the matching built-in job.

They double as templates: copy one, replace the callback, keep the wiring.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.time import tumbling_start
from tempora.operators import gates, hooks
from tempora.operators.alerts import ALERT_SCHEMA, with_clock
from tempora.operators.prefix import bounds_of
from tempora.schemas import SENSOR_READINGS
from tempora.session import use_utc
from tempora.sources.feeds import read_feed

WINDOW_MS = 5000


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_feed(spark, data_dir, "sensor_readings")


def _windowed(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    r = _readings(spark, data_dir).filter(F.col("temperature").isNotNull())
    return r.withColumn("window_start", tumbling_start("ts_ms", size_ms))


def _with_end(df: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    return df.withColumn("window_end", F.col("window_start") + F.lit(size_ms).cast("bigint"))


# --- stateless ------------------------------------------------------------


def udf_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user map from a reading to its sensor id."""
    return hooks.map_rows(_readings(spark, data_dir), lambda batch: batch["id"], T.StringType())


def udf_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user predicate keeping the readings of sensor_1."""
    return hooks.filter_rows(_readings(spark, data_dir), lambda batch: batch["id"] == "sensor_1")


def replicate_colour(batch: pd.DataFrame) -> pd.Series:
    """White readings (below 0) once, black (0 to under 30) twice, gray never."""
    t = batch["temperature"].astype("float64")
    colour = np.where(t < 0, "white", np.where(t < 30, "black", "gray"))
    reps = {"white": ["white"], "black": ["black", "black"], "gray": []}
    return pd.Series([reps[c] for c in colour], index=batch.index)


def udtf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user flat map replicating reading colours."""
    return hooks.flat_map_rows(_readings(spark, data_dir), replicate_colour, T.StringType())


class AddOne(hooks.RichFunction):
    """Adds one to ``value``; counts the batches it saw between open and close."""

    def open(self) -> None:
        self.batches = 0

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        self.batches += 1
        return batch.assign(result=batch["value"] + 1)

    def close(self) -> None:
        self.batches = 0


RICH_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("result", T.IntegerType()),
    ]
)


def udf_rich_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rich map adding one to each command's duration in whole seconds."""
    use_utc(spark)
    cmds = read_feed(spark, data_dir, "switch_commands").filter(F.col("duration_ms").isNotNull())
    values = cmds.select("seq", F.expr("duration_ms div 1000").cast("int").alias("value"))
    return hooks.rich_map(values, AddOne, RICH_SCHEMA)


TAGGED_SCHEMA = T.StructType([T.StructField("tag", T.StringType())] + list(SENSOR_READINGS.fields))


def below_80_to_side(batch: pd.DataFrame) -> pd.DataFrame:
    """Readings strictly below 80 go to the ``side`` output; nothing to ``main``."""
    t = batch["temperature"]
    hit = t.notna() & (t < 80)
    out = batch[hit.fillna(False).astype(bool)]
    return out.assign(tag="side")[["tag", "seq", "id", "ts_ms", "temperature"]]


def udf_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user callback routing readings below 80 to a side output."""
    return hooks.process_tagged(_readings(spark, data_dir), below_80_to_side, TAGGED_SCHEMA)


# --- grouped --------------------------------------------------------------


def lower_nan_first(a: float, b: float) -> float:
    """The lower of two temperatures; a NaN on either side wins."""
    if math.isnan(a) or math.isnan(b):
        return math.nan
    return a if a <= b else b


def udaf_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user binary reduce per sensor and 5 s window: the lower temperature."""
    folded = hooks.fold_groups(
        _windowed(spark, data_dir),
        lower_nan_first,
        by=["id", "window_start"],
        order=["seq"],
        value="temperature",
        result_type=T.DoubleType(),
    )
    return _with_end(folded).select("id", "window_start", "window_end", "result")


class MeanAccumulator(hooks.Accumulator):
    """Mean as a (sum, count) accumulator."""

    state_schema = T.StructType(
        [T.StructField("total", T.DoubleType()), T.StructField("n", T.LongType())]
    )
    result_type = T.DoubleType()

    def create(self):
        return (0.0, 0)

    def add(self, acc, value):
        return (acc[0] + value, acc[1] + 1)

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return acc[0] / acc[1] if acc[1] else None


def udaf_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user (sum, count) aggregate per sensor and 5 s window."""
    agg = hooks.aggregate_groups(
        _windowed(spark, data_dir), MeanAccumulator(), by=["id", "window_start"], value="temperature"
    )
    return _with_end(agg).select("id", "window_start", "window_end", "result")


WINDOW_RESULT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("result", T.DoubleType()),
    ]
)


def mean_of_window(key: tuple, rows: dict) -> list[tuple]:
    """Sees a sensor's whole window and returns its mean (NaN propagates)."""
    sensor, start = key
    values = rows["temperature"]
    return [(sensor, start, start + WINDOW_MS, math.fsum(values) / len(values))]


def udf_process_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function over each sensor's whole 5 s window: its mean."""
    rows = _windowed(spark, data_dir).select("id", "window_start", "temperature")
    return hooks.process_groups(rows, mean_of_window, ["id", "window_start"], WINDOW_RESULT)


HIGH_LOW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("start_tm", T.StringType()),
        T.StructField("end_tm", T.StringType()),
    ]
)


def _utc_text(ms: int) -> str:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def high_low_labels(batch: pd.DataFrame) -> pd.DataFrame:
    """Finishes an aggregated window with its bounds as text."""
    starts = batch["window_start"].astype("int64")
    return pd.DataFrame(
        {
            "id": batch["id"],
            "high": batch["high"],
            "low": batch["low"],
            "start_tm": [_utc_text(s) for s in starts],
            "end_tm": [_utc_text(s + WINDOW_MS) for s in starts],
        }
    )


def udf_aggregate_then_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental high/low per window, finished by a user function."""
    t = F.col("temperature")
    agg = _windowed(spark, data_dir).groupBy("id", "window_start").agg(
        F.max(t).alias("high"),
        F.when(F.bool_or(F.isnan(t)), F.lit(float("nan"))).otherwise(F.min(t)).alias("low"),
    )
    return hooks.finish_rows(agg, high_low_labels, HIGH_LOW_SCHEMA)


# --- keyed state and timers -------------------------------------------------


class RisingAsWritten(hooks.KeyedFunction):
    """The legacy rising-temperature callback, timer handling as written."""

    def __init__(self, wait_ms: int = 2000):
        self.wait = wait_ms

    def process_element(self, row, ctx):
        prev = ctx.state.get("last", 0.0)
        temp = row["temperature"]
        ctx.state["last"] = temp
        if prev == 0.0 or temp < prev:
            ctx.state["timer"] = None
        elif temp > prev and ctx.state.get("timer") is None:
            at = ctx.now + self.wait
            ctx.register_timer(at)
            ctx.state["timer"] = at

    def on_timer(self, at, ctx):
        ctx.emit(ctx.key[0], at)
        ctx.state["timer"] = None


def udf_keyed_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising alerts through the keyed-process hook, on the replayed clock."""
    r = _readings(spark, data_dir)
    bounds = bounds_of(r.select("seq"), "seq")
    rows = with_clock(r, bounds=bounds).filter(F.col("temperature").isNotNull())
    return hooks.keyed_process(
        rows.select("id", "seq", "temperature", "clock"),
        RisingAsWritten,
        key=["id"],
        order=["seq"],
        clock="clock",
        schema=ALERT_SCHEMA,
        bounds=bounds,
    )


def _reading_row(row) -> tuple:
    return (row["seq"], row["id"], row["ts_ms"], row["temperature"])


class SmokeAlertCo(hooks.CoFunction):
    """Readings above 20 alert while the latest smoke level is high."""

    def process2(self, row, ctx):
        if row["level"] is not None:
            ctx.state["level"] = row["level"]

    def process1(self, row, ctx):
        t = row["temperature"]
        if t is not None and not math.isnan(t) and t > 20 and ctx.state.get("level", "low") == "high":
            ctx.emit(*_reading_row(row))


def udf_co_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smoke alert through the broadcast co-flat-map hook."""
    r = _readings(spark, data_dir)
    levels = read_feed(spark, data_dir, "smoke_levels")
    return hooks.co_flat_map_broadcast(r, levels, SmokeAlertCo, ts="ts_ms", schema=SENSOR_READINGS)


class SwitchGateCo(hooks.CoFunction):
    """A command opens its sensor's gate and a timer at its expiry closes it."""

    def process2(self, row, ctx):
        d = row["duration_ms"]
        if d is not None and d > 0:
            ctx.state["open"] = True
            ctx.register_timer(row["ts_ms"] + d)

    def process1(self, row, ctx):
        if ctx.state.get("open"):
            ctx.emit(*_reading_row(row))

    def on_timer(self, at, ctx):
        ctx.state["open"] = False


def udf_co_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """The switch gate through the keyed co-process hook."""
    r = _readings(spark, data_dir)
    cmds = gates.valid_commands(read_feed(spark, data_dir, "switch_commands"))
    return hooks.co_process_keyed(r, cmds, SwitchGateCo, key="id", ts="ts_ms", schema=SENSOR_READINGS)
