"""Row-wise operators on sensor readings: projections, filters, routing,
validation, de-duplication and data-quality counts.

Ids compare exactly as written: ``SENSOR_1`` and ``sensor_1 `` are other
sensors.  Two readings carry the same payload when id, time and temperature
are equal, NULL equal to NULL and NaN equal to NaN, which is exactly how
Spark groups them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.operators.prefix import Bounds, Prefix, ordered_prefix

PAYLOAD = ("id", "ts_ms", "temperature")
READING_COLUMNS = ("seq", "id", "ts_ms", "temperature")
# Fault values a sensor reports instead of a temperature.
ERROR_CODES = (999.9, -999.9)


def project_id(readings: DataFrame) -> DataFrame:
    """Each reading mapped to its sensor id; duplicates stay."""
    return readings.select("seq", "id")


def project_pair(readings: DataFrame) -> DataFrame:
    """Each reading mapped to ``(id, temperature)``; duplicates stay."""
    return readings.select("seq", "id", "temperature")


def filter_by_id(readings: DataFrame, sensor_id: str = "sensor_1") -> DataFrame:
    """The readings of one sensor, unchanged; the filter reaches the scan."""
    return readings.filter(F.col("id") == F.lit(sensor_id))


def colour_of(temperature: Column) -> Column:
    """Stand-in colours: white below 0, black from 0 to under 30, else gray."""
    return (
        F.when(F.isnan(temperature), "gray")
        .when(temperature < 0, "white")
        .when(temperature < 30, "black")
        .otherwise("gray")
    )


def replicate_colours(readings: DataFrame, temperature: str = "temperature") -> DataFrame:
    """White once, black twice, gray never: ``seq, rep, value``.

    The repetition count comes from a ``when`` chain and the rows from
    exploding a generated sequence, all inside the JVM.
    """
    colour = colour_of(F.col(temperature))
    times = F.when(colour == "white", 1).when(colour == "black", 2).otherwise(0)
    with_colour = readings.select("seq", colour.alias("value"), times.alias("_n"))
    return with_colour.filter(F.col("_n") > 0).select(
        "seq",
        F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("rep"),
        "value",
    )


def route_by_threshold(
    readings: DataFrame,
    threshold: float = 80.0,
    op: str = "<",
    side: str = "side",
    main: str = "main",
) -> DataFrame:
    """Tags each reading ``side`` when ``temperature op threshold`` holds.

    NULL and NaN never satisfy the predicate.  The result carries a ``tag``
    column; filter it per output, or write with :func:`tempora.sinks.write_tagged`.
    """
    t = F.col("temperature")
    ops = {
        "<": t < threshold,
        "<=": t <= threshold,
        ">": t > threshold,
        ">=": t >= threshold,
    }
    if op not in ops:
        raise ValueError(f"unsupported comparison {op!r}")
    hit = ops[op] & ~F.isnan(t)
    return readings.withColumn("tag", F.when(F.coalesce(hit, F.lit(False)), side).otherwise(main))


def route_side_output(
    readings: DataFrame, threshold: float = 80.0, op: str = "<"
) -> tuple[DataFrame, DataFrame]:
    """``(main, side)``: readings meeting the threshold go to the side output.

    With the defaults every routed reading leaves the main output, which is
    therefore empty; readings not meeting the predicate are emitted nowhere.
    """
    tagged = route_by_threshold(readings, threshold, op)
    side = tagged.filter(F.col("tag") == "side").drop("tag")
    main = tagged.filter(F.lit(False)).drop("tag")
    return main, side


def split_valid(df: DataFrame, required: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: rows with all ``required`` fields non-null."""
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return df.filter(ok), df.filter(~ok)


def dedup_payloads(readings: DataFrame) -> DataFrame:
    """First arrival of each payload: one row per payload, smallest ``seq``.

    A grouping on the payload with a partial ``min(seq)``: each task drops
    its own repeats before the shuffle, and the payload columns come back
    out of the grouping key, so no join is needed.
    """
    return readings.groupBy(*PAYLOAD).agg(F.min("seq").alias("seq")).select(*READING_COLUMNS)


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """Each sensor's latest reading: largest ``ts_ms``, ties to largest ``seq``.

    The latest is the maximum of a ``(ts_ms, seq, temperature)`` struct, a
    partial aggregate, so a hot sensor is combined map-side.
    """
    latest = (
        readings.filter(F.col("temperature").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct("ts_ms", "seq", "temperature")).alias("_r"))
    )
    return latest.select(
        "id",
        F.col("_r.seq").alias("seq"),
        F.col("_r.ts_ms").alias("ts_ms"),
        F.col("_r.temperature").alias("temperature"),
    )


def quality_report(readings: DataFrame, bounds: Bounds | None = None, **bucketing) -> DataFrame:
    """Per sensor id: rows and each kind of fault.

    ``repeated`` counts rows whose payload arrived before (each payload
    group of n rows has n - 1 repeats); ``out_of_order`` counts rows stamped
    earlier than the id's latest earlier reading, from a per-id prefix
    maximum that stays parallel for hot ids.
    """
    t = F.col("temperature")
    ordered = ordered_prefix(
        readings,
        [Prefix("_max_before", "max", F.col("ts_ms"))],
        order=["seq"],
        partition_by=["id"],
        inclusive=False,
        bounds=bounds,
        **bucketing,
    )
    faults = ordered.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(t.isNull(), 1)).alias("null_temperature"),
        F.count(F.when(F.isnan(t), 1)).alias("nan_temperature"),
        F.count(F.when(t == 0.0, 1)).alias("zero_temperature"),
        F.count(F.when(t.isin(*ERROR_CODES), 1)).alias("error_codes"),
        F.count(F.when(F.col("ts_ms") < F.col("_max_before"), 1)).alias("out_of_order"),
    )
    repeats = (
        readings.groupBy(*PAYLOAD)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("id")
        .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("repeated"))
    )
    return faults.join(repeats, "id", "left").select(
        "id",
        "rows",
        "null_temperature",
        "nan_temperature",
        "zero_temperature",
        "error_codes",
        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"),
        "out_of_order",
    )


def running_max(
    readings: DataFrame,
    sensor_id: str | None = "sensor_1",
    bounds: Bounds | None = None,
    **bucketing,
) -> DataFrame:
    """Highest temperature so far, one row per reading in arrival order.

    With ``sensor_id`` set only that sensor is kept; with ``None`` every
    sensor gets its own running maximum.  NaN ranks above every number in
    Spark, so from a sensor's first NaN on its maximum is NaN.
    """
    rows = readings.filter(F.col("temperature").isNotNull())
    if sensor_id is not None:
        rows = rows.filter(F.col("id") == F.lit(sensor_id))
    out = ordered_prefix(
        rows,
        [Prefix("max_temperature", "max", F.col("temperature"))],
        order=["seq"],
        partition_by=["id"],
        inclusive=True,
        bounds=bounds,
        **bucketing,
    )
    return out.select("seq", "id", "temperature", "max_temperature")


def misspelt_ids(readings: DataFrame) -> DataFrame:
    """Ids that are another spelling of a sensor's name: ``misspelt``, ``sensor``, ``readings``.

    Spellings differ in the case of ASCII letters and in white space at the
    ends.  The name is the spelling with the most readings, the first in code
    point order among equals.
    """
    spelling = F.translate(F.btrim("id", F.lit(" \t\n\r")), ascii_uppercase, ascii_lowercase)
    counts = readings.groupBy("id").agg(F.count("*").alias("readings")).withColumn("_plain", spelling)
    names = counts.groupBy("_plain").agg(F.min(F.struct((-F.col("readings")).alias("n"), "id"))["id"].alias("sensor"))
    return counts.join(names, "_plain").filter("id <> sensor").select(F.col("id").alias("misspelt"), "sensor", "readings")
