"""Declared schemas of the five feeds and of the records the jobs emit.

Nothing is inferred from data: readers apply these schemas and select the
declared columns, so a file with extra or reordered columns still yields
the same frame.
"""

from pyspark.sql import types as T

SENSOR_READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)

SMOKE_LEVELS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("level", T.StringType()),
    ]
)

SWITCH_COMMANDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
    ]
)

WORD_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrival_ms", T.LongType()),
    ]
)

EVENT_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrival_ms", T.LongType()),
    ]
)

FEEDS = {
    "sensor_readings": SENSOR_READINGS,
    "smoke_levels": SMOKE_LEVELS,
    "switch_commands": SWITCH_COMMANDS,
    "word_lines": WORD_LINES,
    "event_lines": EVENT_LINES,
}

# A switch command given as a literal row: the sensor and how long its gate
# stays open.
LITERAL_COMMAND = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
    ]
)
