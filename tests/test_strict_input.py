"""Values at the edges of what feeds may send; all rows are made up."""

import math

from pyspark.sql import functions as F

from tempora.functions.text import parse_key_seconds
from tempora.functions.time import tumbling_end
from tempora.operators.watermarks import event_time_timers
from tempora.operators.windows import plain_mean
from tempora.sinks.tables import append_new
from tempora.streaming.jobs import word_count_stream


def test_means_keep_tiny_infinite_and_huge_values(spark):
    groups = {"tiny": [1e-7, 3e-7], "infinite": [math.inf, 1.0], "huge": [1e33, 3e33], "null": [2.0, None]}
    rows = [(k, v) for k, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "k string, t double")
    got = {r.k: r.m for r in df.groupBy("k").agg(plain_mean(F.col("t")).alias("m")).collect()}
    assert got == {"tiny": (1e-7 + 3e-7) / 2, "infinite": math.inf, "huge": 2e33, "null": 2.0}


def test_line_breaks_after_the_number_are_malformed(spark):
    df = spark.createDataFrame([("k 12",), ("k 12\r",), ("k 12\n",), ("k 12\r\n",)], "line string")
    assert [r.ts for r in df.select(parse_key_seconds("line")["ts_ms"].alias("ts")).collect()] == [12000, None, None, None]


def test_times_near_the_limit_have_no_timer_and_no_window_end(spark):
    df = spark.createDataFrame([("k", 9223372036854775000), ("k", 1000)], "key string, ts_ms long")
    assert [r.fire_ms for r in event_time_timers(df).collect()] == [11000]
    assert [r.e for r in df.select(tumbling_end("ts_ms", 5000).alias("e")).collect()] == [None, 5000]


def test_appending_again_adds_nothing_even_without_a_key(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (None, None)], "seq long, v string")
    more = spark.createDataFrame([(None, "c")], "seq long, v string")
    path = str(tmp_path / "table")
    for rows in (df, df, more):
        append_new(rows, path)
    assert spark.read.parquet(path).count() == 4


def test_stream_takes_one_file_at_a_time(spark, tmp_path):
    rows = spark.createDataFrame([(i, "a b", i) for i in range(6)], "seq long, line string, arrival_ms long")
    rows.repartition(3).write.parquet(str(tmp_path / "in" / "word_lines"))
    run = tmp_path / "run"
    got = word_count_stream(spark, str(tmp_path / "in"), run_dir=str(run), max_files=1)
    assert {r["word"]: r["count"] for r in got.select("word", F.col(got.columns[1]).alias("count")).collect()} == {"a": 6, "b": 6}
    assert len(list((run / "checkpoint" / "commits").glob("[0-9]*"))) == 3
