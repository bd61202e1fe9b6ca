"""Readers: declared schemas, literal tables, text lines and signal levels."""

import os

from tempora.schemas import LITERAL_COMMAND, SENSOR_READINGS
from tempora.sources import levels_from_signal, literal_table, read_feed, read_text_lines


def test_read_feed_applies_declared_schema(spark, data_root):
    df = read_feed(spark, os.path.join(data_root, "sf0.001"), "sensor_readings")
    assert df.schema == SENSOR_READINGS


def test_literal_table(spark):
    df = literal_table(spark, [("sensor_1", 10000), ("sensor_2", None)], LITERAL_COMMAND)
    # Nullability follows the literal values; names and types are declared.
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in LITERAL_COMMAND]
    assert sorted(tuple(r) for r in df.collect()) == [("sensor_1", 10000), ("sensor_2", None)]


def test_read_text_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text("hello world\n\nlast line\n")
    got = read_text_lines(spark, str(tmp_path)).collect()
    assert sorted(r["line"] for r in got) == ["", "hello world", "last line"]
    assert all(r["arrival_ms"] > 0 for r in got)


def test_levels_from_signal(spark):
    df = spark.createDataFrame([(1, 40.0), (2, 35.0), (3, None), (4, float("nan"))], "seq long, v double")
    got = {r["seq"]: r["level"] for r in levels_from_signal(df, "v", 35.0).collect()}
    assert got == {1: "high", 2: "low", 3: None, 4: None}
