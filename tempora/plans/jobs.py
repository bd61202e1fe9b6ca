"""Ready-made analyses over a folder of feeds.

Every job takes a session and the folder holding the feed tables
(``sensor_readings``, ``smoke_levels``, ``switch_commands``, ``word_lines``,
``event_lines``) and returns a DataFrame.  Most are lazy; order-dependent jobs
run a small job when called, and the sustained rising alert writes its
intermediate rows then.  Parameters default to the values of the legacy monitoring
jobs (5 s windows, 5 s watermark delay, 10 s timers, 2 s rising wait).

Jobs render times in UTC.  Order-dependent jobs read the range of the
arrival offset ``seq`` straight from the feed (one pruned column) to size
their buckets; see :mod:`tempora.operators.prefix`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.time import format_ms, tumbling_start
from tempora.operators import alerts, events, gates, readings, watermarks, windows, words
from tempora.operators.prefix import Bounds, bounds_of, spread_bounds
from tempora.session import new_run_dir, use_utc
from tempora.sinks.merge import merge_into, read_merged
from tempora.sources.feeds import read_feed


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_feed(spark, data_dir, name)


def _seq_bounds(df: DataFrame) -> Bounds:
    return bounds_of(df.select("seq"), "seq")


def _ts_bounds(df: DataFrame) -> Bounds:
    return spread_bounds(df.select("ts_ms"), "ts_ms")


def _keyed_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Bounds]:
    raw = _feed(spark, data_dir, "event_lines")
    parsed, _ = events.parse_keyed_events(raw)
    return parsed, _seq_bounds(raw)


def _watermarked_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """Parsed events plus prefix options: bucket bounds from the raw feed and
    a summary taken before de-duplication (copies cannot move a maximum)."""
    raw = _feed(spark, data_dir, "event_lines")
    parsed, _ = events.parse_keyed_events(raw)
    with_copies, _ = events.parse_keyed_events(raw, dedup=False)
    return parsed, {"bounds": _seq_bounds(raw), "summary_from": with_copies}


# --- sensor readings: projections and routing ---------------------------


def filter_by_id(spark: SparkSession, data_dir: str, sensor_id: str = "sensor_1") -> DataFrame:
    """Readings of one sensor, unchanged."""
    return readings.filter_by_id(_feed(spark, data_dir, "sensor_readings"), sensor_id)


def project_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading mapped to its sensor id."""
    return readings.project_id(_feed(spark, data_dir, "sensor_readings"))


def project_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading mapped to ``(id, temperature)``."""
    return readings.project_pair(_feed(spark, data_dir, "sensor_readings"))


def flatmap_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as colours; white once, black twice, gray never."""
    return readings.replicate_colours(_feed(spark, data_dir, "sensor_readings"))


def route_side_output(
    spark: SparkSession, data_dir: str, threshold: float = 80.0, op: str = "<"
) -> DataFrame:
    """The side output of readings below the threshold (main stays empty)."""
    _, side = readings.route_side_output(
        _feed(spark, data_dir, "sensor_readings"), threshold, op
    )
    return side


def scalar_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: text time, timestamp, Fahrenheit, a threshold test, a label."""
    r = _feed(spark, data_dir, "sensor_readings")
    t = F.col("temperature")
    return r.select(
        "seq",
        format_ms("ts_ms").alias("ts_text"),
        F.timestamp_millis("ts_ms").alias("ts"),
        (t * 9 / 5 + 32).alias("fahrenheit"),
        F.when(t.isNull(), F.lit(None).cast("boolean"))
        .when(F.isnan(t), F.lit(False))
        .otherwise(t > 20)
        .alias("above_20"),
        F.concat(F.col("id"), F.lit("@"), F.col("ts_ms").cast("string")).alias("label"),
    )


# --- ingest, validation and data quality ---------------------------------


def sensor_readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a missing field, held back by the ingest."""
    _, bad = readings.split_valid(
        _feed(spark, data_dir, "sensor_readings"), ("seq", "id", "ts_ms", "temperature")
    )
    return bad


def sensor_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of each reading payload."""
    return readings.dedup_payloads(_feed(spark, data_dir, "sensor_readings"))


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor id: rows and counts of each kind of fault."""
    r = _feed(spark, data_dir, "sensor_readings")
    return readings.quality_report(r, bounds=_seq_bounds(r))


def latest_reading_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Each sensor's latest reading by time, ties to the later arrival.

    The folder's readings are merged into the table at ``table_dir`` (a new one
    by default); a reading only replaces an older one.
    """
    table = table_dir or new_run_dir(spark, "latest_reading")
    latest = readings.latest_per_sensor(_feed(spark, data_dir, "sensor_readings"))
    merge_into(latest, table, ["id"], ["ts_ms", "seq"])
    return read_merged(spark, table)


# --- running aggregates ---------------------------------------------------


def running_max(spark: SparkSession, data_dir: str, sensor_id: str = "sensor_1") -> DataFrame:
    """Highest temperature so far of one sensor, per reading."""
    r = _feed(spark, data_dir, "sensor_readings")
    return readings.running_max(r, sensor_id, bounds=_seq_bounds(r))


def running_max_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest temperature so far of every sensor, per reading."""
    r = _feed(spark, data_dir, "sensor_readings")
    return readings.running_max(r, None, bounds=_seq_bounds(r))


# --- window statistics -----------------------------------------------------


def window_high_low(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """High and low per sensor and window, bounds as text."""
    return windows.window_high_low(_feed(spark, data_dir, "sensor_readings"), size_ms)


def window_min_reduce(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Lowest temperature per sensor and window."""
    return windows.window_min(_feed(spark, data_dir, "sensor_readings"), size_ms)


def window_min_aggregate(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Coldest whole reading per sensor and window."""
    return windows.window_min_record(_feed(spark, data_dir, "sensor_readings"), size_ms)


def window_avg_incremental(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Mean temperature per sensor and window."""
    return windows.window_avg(_feed(spark, data_dir, "sensor_readings"), size_ms)


def window_avg_labeled(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Mean temperature per sensor and window with a label naming the sensor."""
    return windows.window_avg_labeled(_feed(spark, data_dir, "sensor_readings"), size_ms)


def approx_temperature_quantiles(
    spark: SparkSession, data_dir: str, size_ms: int = 60000
) -> DataFrame:
    """Median and 95th percentile per sensor and minute."""
    return windows.window_quantiles(_feed(spark, data_dir, "sensor_readings"), size_ms)


def window_high_low_event_time(
    spark: SparkSession, data_dir: str, size_ms: int = 5000, delay_ms: int = 5000
) -> DataFrame:
    """High and low per event-time window, dropping readings whose window closed."""
    r = _feed(spark, data_dir, "sensor_readings")
    marked = watermarks.with_watermark_before(r, delay_ms, bounds=_seq_bounds(r))
    marked = marked.withColumn("_dropped", watermarks.late_by_window(size_ms))
    return windows.window_high_low_counts(marked, size_ms)


# --- smoke alerts -----------------------------------------------------------


def smoke_alert(spark: SparkSession, data_dir: str, threshold: float = 20.0) -> DataFrame:
    """Readings above the threshold while the plant's smoke level is high."""
    r = _feed(spark, data_dir, "sensor_readings")
    levels = _feed(spark, data_dir, "smoke_levels")
    return alerts.smoke_alerts(r, levels, threshold, bounds=_ts_bounds(r))


def smoke_alert_counts(spark: SparkSession, data_dir: str, size_ms: int = 3600000) -> DataFrame:
    """Smoke alerts per sensor and hour, with the hottest alerting reading."""
    a = smoke_alert(spark, data_dir)
    return (
        a.groupBy("id", tumbling_start("ts_ms", size_ms).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("alerts"), F.max("temperature").alias("max_temperature"))
        .select(
            "id",
            "window_start",
            (F.col("window_start") + F.lit(size_ms).cast("bigint")).alias("window_end"),
            "alerts",
            "max_temperature",
        )
    )


def smoke_level_runs(spark: SparkSession, data_dir: str, threshold: float = 20.0) -> DataFrame:
    """Runs of one smoke level with their bounds, reports and alerts."""
    r = _feed(spark, data_dir, "sensor_readings")
    levels = _feed(spark, data_dir, "smoke_levels")
    return alerts.smoke_level_runs(r, levels, threshold)


# --- gates ------------------------------------------------------------------


def switch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings passed by gates that any command's expiry closes."""
    r = _feed(spark, data_dir, "sensor_readings")
    return gates.switch_gate(r, _feed(spark, data_dir, "switch_commands"), bounds=_ts_bounds(r))


def switch_gate_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings covered by any command of their sensor."""
    r = _feed(spark, data_dir, "sensor_readings")
    return gates.switch_gate_extend(r, _feed(spark, data_dir, "switch_commands"), bounds=_ts_bounds(r))


def literal_command_gate(
    spark: SparkSession,
    data_dir: str,
    commands: Sequence[tuple[str, int]] = (("sensor_1", 10000),),
) -> DataFrame:
    """Readings gated by literal commands issued at the earliest reading time."""
    r = _feed(spark, data_dir, "sensor_readings")
    return gates.switch_gate(r, gates.literal_commands(spark, r, commands), bounds=_ts_bounds(r))


def gate_open_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal open intervals of each sensor's gate."""
    return gates.open_intervals(_feed(spark, data_dir, "switch_commands"))


def gated_window_avg(spark: SparkSession, data_dir: str, size_ms: int = 60000) -> DataFrame:
    """Mean temperature per sensor and minute over gated readings."""
    passed = switch_gate_extend(spark, data_dir)
    t = F.col("temperature")
    return (
        passed.filter(t.isNotNull())
        .groupBy("id", tumbling_start("ts_ms", size_ms).alias("window_start"))
        .agg(F.count(t).alias("readings"), windows.plain_mean(t).alias("avg_temperature"))
        .select(
            "id",
            "window_start",
            (F.col("window_start") + F.lit(size_ms).cast("bigint")).alias("window_end"),
            "readings",
            "avg_temperature",
        )
    )


def gate_coverage_report(spark: SparkSession, data_dir: str, size_ms: int = 3600000) -> DataFrame:
    """Per sensor and hour: readings passed by the legacy gate and by the
    extending form, showing where an expiry cut a later command short."""
    def per_hour(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("id", tumbling_start("ts_ms", size_ms).alias("window_start")).agg(
            F.count(F.lit(1)).alias(name)
        )

    legacy = per_hour(switch_gate(spark, data_dir), "passed")
    extended = per_hour(switch_gate_extend(spark, data_dir), "passed_extended")
    return extended.join(legacy, ["id", "window_start"], "left").select(
        "id",
        "window_start",
        (F.col("window_start") + F.lit(size_ms).cast("bigint")).alias("window_end"),
        F.coalesce("passed", F.lit(0)).cast("bigint").alias("passed"),
        "passed_extended",
        (F.col("passed_extended") - F.coalesce("passed", F.lit(0))).cast("bigint").alias("cut_short"),
    )


# --- rising temperature -----------------------------------------------------


def rising_alert(spark: SparkSession, data_dir: str, wait_ms: int = 2000) -> DataFrame:
    """Rising-temperature alerts with the legacy timer handling."""
    r = _feed(spark, data_dir, "sensor_readings")
    return alerts.rising_alert(r, wait_ms, bounds=_seq_bounds(r))


def rising_alert_sustained(spark: SparkSession, data_dir: str, wait_ms: int = 2000) -> DataFrame:
    """Alerts for temperatures rising without a fall for the whole wait."""
    r = _feed(spark, data_dir, "sensor_readings")
    return alerts.rising_alert_sustained(r, wait_ms, bounds=_seq_bounds(r))


def rising_alert_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sustained rising alerts per sensor and hour."""
    return alerts.count_per_hour(rising_alert_sustained(spark, data_dir))


def temperature_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that reset the rising tracker."""
    r = _feed(spark, data_dir, "sensor_readings")
    return alerts.temperature_resets(r, bounds=_seq_bounds(r))


# --- words ------------------------------------------------------------------


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word token with its line and position."""
    return words.tokenize(_feed(spark, data_dir, "word_lines"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total count of each word."""
    return words.word_count(_feed(spark, data_dir, "word_lines"))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token with its word's count so far."""
    lines = _feed(spark, data_dir, "word_lines")
    return words.running_word_count(lines, bounds=_seq_bounds(lines))


def word_count_per_window(spark: SparkSession, data_dir: str, size_ms: int = 60000) -> DataFrame:
    """Each word's count per minute of arrival."""
    return words.word_count_per_window(_feed(spark, data_dir, "word_lines"), size_ms)


def approx_distinct_words_per_window(
    spark: SparkSession, data_dir: str, size_ms: int = 60000
) -> DataFrame:
    """Estimated distinct words per minute of arrival."""
    return words.approx_distinct_per_window(_feed(spark, data_dir, "word_lines"), size_ms)


def approx_top_words(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts."""
    return words.frequent_words(_feed(spark, data_dir, "word_lines"), share)


# --- keyed events: parsing --------------------------------------------------


def parse_keyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ``key seconds`` deliveries as keyed events in milliseconds."""
    parsed, _ = _keyed_events(spark, data_dir)
    return parsed


def keyed_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed ``key seconds`` deliveries with their text."""
    _, bad = events.parse_keyed_events(_feed(spark, data_dir, "event_lines"))
    return bad


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two feeds' parsed events as one bag, each row marked with its feed."""
    parsed, _ = _keyed_events(spark, data_dir)
    feed_a = parsed.filter(F.col("source") == "A")
    feed_b = parsed.filter(F.col("source") == "B")
    return feed_a.unionByName(feed_b).select("seq", "source", "key", "ts_ms")


def malformed_line_report(spark: SparkSession, data_dir: str, size_ms: int = 3600000) -> DataFrame:
    """Per source and hour of arrival: rows, replayed copies, malformed deliveries."""
    raw = _feed(spark, data_dir, "event_lines")
    # Copies of a delivery are identical rows, so grouping the whole row
    # gives one row per delivery with its number of copies.
    per_seq = raw.groupBy("seq", "source", "line", "arrival_ms").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        per_seq.withColumn("_bad", events.is_malformed_keyed_line("line"))
        .groupBy("source", tumbling_start("arrival_ms", size_ms).alias("window_start"))
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("replayed"),
            F.count(F.when(F.col("_bad"), 1)).alias("malformed"),
        )
        .select(
            "source",
            "window_start",
            (F.col("window_start") + F.lit(size_ms).cast("bigint")).alias("window_end"),
            "rows",
            "replayed",
            "malformed",
        )
    )


# --- keyed events: watermarks, lateness and timers --------------------------


def watermark_trace(spark: SparkSession, data_dir: str, delay_ms: int = 0) -> DataFrame:
    """The watermark each keyed event sees on arrival."""
    parsed, opts = _watermarked_events(spark, data_dir)
    marked = watermarks.with_watermark_before(parsed, delay_ms, **opts)
    return marked.select("seq", "key", "ts_ms", "wm_before")


def watermark_bounded(spark: SparkSession, data_dir: str, delay_ms: int = 5000) -> DataFrame:
    """The watermark trailing the largest time seen by ``delay_ms``."""
    return watermark_trace(spark, data_dir, delay_ms)


def watermark_union_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark after uniting feeds A and B: the least of the two."""
    parsed, opts = _watermarked_events(spark, data_dir)
    marked = watermarks.with_union_watermark(parsed, ("A", "B"), **opts)
    return marked.select("seq", "source", "key", "ts_ms", "wm_before")


def timer_watermark_trace(spark: SparkSession, data_dir: str, delay_ms: int = 0) -> DataFrame:
    """Watermark reports per event and 10 s timer firings in one output."""
    parsed, opts = _watermarked_events(spark, data_dir)
    return watermarks.watermark_timer_trace(parsed, delay_ms, 10000, **opts)


def watermark_custom(
    spark: SparkSession, data_dir: str, delay_ms: int = 5000, timestamp: Column | None = None
) -> DataFrame:
    """Watermark and timer trace with a user timestamp and a 5 s bound.

    ``timestamp`` is computed from the parsed event and gives its time in
    milliseconds; without it the parsed ``ts_ms`` counts.
    """
    parsed, opts = _watermarked_events(spark, data_dir)
    if timestamp is not None:
        timestamp = timestamp.cast("bigint")
        parsed = parsed.withColumn("ts_ms", timestamp)
        opts["summary_from"] = opts["summary_from"].withColumn("ts_ms", timestamp)
    return watermarks.watermark_timer_trace(parsed, delay_ms, 10000, **opts)


def timer_event_time(
    spark: SparkSession, data_dir: str, offset_ms: int = 10000, delay_ms: int = 5000
) -> DataFrame:
    """Per key, event-time timers ``offset_ms`` after each event."""
    # Timers are a distinct set and the final watermark a maximum, so replayed
    # copies change neither: the lines are parsed without a de-duplication.
    raw = _feed(spark, data_dir, "event_lines")
    with_copies, _ = events.parse_keyed_events(raw, dedup=False)
    return watermarks.event_time_timers(with_copies, offset_ms, delay_ms)


def late_row_split(spark: SparkSession, data_dir: str, delay_ms: int = 0) -> DataFrame:
    """Every keyed event with its watermark and whether it arrived late."""
    parsed, opts = _watermarked_events(spark, data_dir)
    marked = watermarks.with_watermark_before(parsed, delay_ms, **opts)
    return marked.select("seq", "key", "ts_ms", "wm_before", watermarks.late_by_row().alias("late"))


def _window_late(
    spark: SparkSession, data_dir: str, size_ms: int, delay_ms: int
) -> tuple[DataFrame, DataFrame]:
    parsed, opts = _watermarked_events(spark, data_dir)
    return watermarks.split_late_by_window(parsed, size_ms, delay_ms, **opts)


def late_drop(spark: SparkSession, data_dir: str, size_ms: int = 5000, delay_ms: int = 5000) -> DataFrame:
    """Events a 5 s window with a 5 s watermark delay drops as late."""
    _, late = _window_late(spark, data_dir, size_ms, delay_ms)
    return late.select("seq", "key", "ts_ms", "wm_before")


def late_side_output(spark: SparkSession, data_dir: str, size_ms: int = 10000, delay_ms: int = 0) -> DataFrame:
    """Events diverted because their 10 s window had closed."""
    _, late = _window_late(spark, data_dir, size_ms, delay_ms)
    return late.select("seq", "key", "ts_ms", "wm_before")


def late_window_counts(spark: SparkSession, data_dir: str, size_ms: int = 10000, delay_ms: int = 0) -> DataFrame:
    """On-time events per key and 10 s window at zero delay."""
    on_time, _ = _window_late(spark, data_dir, size_ms, delay_ms)
    return watermarks.count_per_window(on_time, size_ms)


def window_count_event_time(
    spark: SparkSession, data_dir: str, size_ms: int = 5000, delay_ms: int = 5000
) -> DataFrame:
    """Events per key and 5 s window, late rows dropped."""
    on_time, _ = _window_late(spark, data_dir, size_ms, delay_ms)
    return watermarks.count_per_window(on_time, size_ms)


def late_data_audit(
    spark: SparkSession, data_dir: str, delays_ms: Sequence[int] = (0, 5000, 60000, 300000)
) -> DataFrame:
    """Per delay and key, how many events would arrive behind the watermark."""
    parsed, opts = _watermarked_events(spark, data_dir)
    return watermarks.late_audit(parsed, delays_ms, **opts)


def late_data_audit_per_source(
    spark: SparkSession, data_dir: str, delays_ms: Sequence[int] = (0, 5000, 60000, 300000)
) -> DataFrame:
    """The lateness audit per feed: how many of each feed's events would
    arrive behind the shared watermark, to size a delay per feed."""
    parsed, opts = _watermarked_events(spark, data_dir)
    audit = watermarks.late_audit(parsed, delays_ms, key="source", **opts)
    return audit.select("delay_ms", "source", "rows", "late_rows")
