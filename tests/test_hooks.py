"""User-function hooks: each example reproduces its built-in counterpart."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from tempora.operators import hooks
from tempora.plans import examples, jobs

SQL_BACKED = [
    "udf_map", "udf_filter", "udtf_flat_map", "udf_rich_map", "udaf_reduce", "udaf_aggregate",
    "udf_process_window", "udf_aggregate_then_process", "udf_process", "udf_co_flat_map",
    "udf_co_process",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_keyed_process_reproduces_rising_alert(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = sorted(tuple(r) for r in examples.udf_keyed_process(spark, data_dir).collect())
    want = sorted(tuple(r) for r in jobs.rising_alert(spark, data_dir).collect())
    assert got == want


def test_aggregate_passes_accumulators_on_before_it_holds_too_many(spark, monkeypatch):
    monkeypatch.setattr(hooks, "MOST_GROUPS", 100)
    read = []

    def batches():
        for start in range(0, 1000, 200):
            read.append(start)
            yield pa.record_batch({"k": list(range(start, start + 200)), "v": [1.0] * 200})

    schema = pa.schema([("k", pa.int64()), ("total", pa.float64()), ("n", pa.int64())])
    parts = hooks.partial_accumulators(examples.MeanAccumulator(), ["k"], "v", schema)(batches())
    assert next(parts).num_rows == 200 and read == [0]
    assert sum(p.num_rows for p in parts) == 800


def test_aggregate_merges_groups_that_were_passed_on_in_parts(spark):
    # More groups than a task holds, each met again after they were passed on.
    n = hooks.MOST_GROUPS + 20_000
    df = spark.range(0, 2 * n, numPartitions=1).selectExpr(f"id % {n} AS k", "CAST(id AS DOUBLE) AS v")
    got = hooks.aggregate_groups(df, examples.MeanAccumulator(), by=["k"], value="v")
    assert got.count() == n and got.filter(f"result <> k + {n} / 2").count() == 0


class _Trail(hooks.KeyedFunction):
    """Emits what it sees, with the rows of its key so far and timers that fired."""

    def process_element(self, row, ctx):
        ctx.state["n"] = ctx.state.get("n", 0) + 1
        if row["v"] is None:
            ctx.register_timer(row["at"] + 5)
        ctx.emit(ctx.key[0], row["at"], row["seq"], ctx.state["n"], str(row["v"]))

    def on_timer(self, at, ctx):
        ctx.emit(ctx.key[0], at, None, ctx.state["n"], "timer")


def test_keyed_process_sorts_a_large_key_in_pieces(spark):
    # Made-up rows: one key has most of them, one key is null, times repeat.
    values = [None, float("nan"), 1.5, -0.0]
    rows = [((i * 7919) % 900 // 3, i, [None, "rare", *["hot"] * 8][i % 10], values[i % 4]) for i in range(900)]
    df = spark.createDataFrame(rows, "at long, seq long, k string, v double").repartition(5)
    schema = T._parse_datatype_string("k string, at long, seq long, n long, v string")

    def run(size):
        return hooks.keyed_process(df, _Trail, ["k"], ["at", "seq"], "at", schema, rows_per_piece=size)

    pieces = run(50)
    # Rows are packed before they reach the task that scans their key.
    assert "_packed" in pieces._jdf.queryExecution().optimizedPlan().toString()
    got = [tuple(r) for r in pieces.collect()]
    assert sorted(got, key=str) == sorted((tuple(r) for r in run(10**6).collect()), key=str)
    for key in (None, "rare", "hot"):
        seen = [r[2] for r in got if r[0] == key and r[2] is not None]
        assert seen == [seq for _, seq, k, _ in sorted(rows, key=lambda r: r[:2]) if k == key]


class _Counting(hooks.RichFunction):
    def __init__(self, opened, closed):
        self.opened, self.closed = opened, closed

    def open(self):
        self.opened.add(1)

    def map(self, batch):
        return batch.assign(result=batch["value"] + 1)

    def close(self):
        self.closed.add(1)


def test_rich_map_runs_setup_and_teardown_once_per_task(spark):
    opened = spark.sparkContext.accumulator(0)
    closed = spark.sparkContext.accumulator(0)
    df = spark.range(0, 100, numPartitions=5).selectExpr("id AS seq", "CAST(id AS INT) AS value")
    out = hooks.rich_map(df, lambda: _Counting(opened, closed), examples.RICH_SCHEMA)
    rows = out.collect()
    assert sorted(r["result"] for r in rows) == list(range(1, 101))
    assert opened.value == 5 and closed.value == 5


def test_rich_map_tears_down_when_a_task_fails(spark, tmp_path):
    # Spark drops accumulator updates of failed tasks, so the teardown
    # leaves a marker file instead (local mode shares the file system).
    marker = tmp_path / "closed"

    class Failing(hooks.RichFunction):
        def map(self, batch):
            raise ValueError("made-up failure for the test")

        def close(self):
            marker.write_text("closed")

    df = spark.range(0, 10, numPartitions=1).selectExpr("id AS seq", "CAST(id AS INT) AS value")
    with pytest.raises(Exception):
        hooks.rich_map(df, Failing, examples.RICH_SCHEMA).collect()
    assert marker.read_text() == "closed"


def test_per_row_functions(spark):
    df = spark.createDataFrame([(1, "a"), (2, "bb")], "seq long, id string")
    mapped = hooks.map_rows(df, lambda row: row.id * 2, T.StringType(), per_row=True)
    assert sorted(tuple(r) for r in mapped.collect()) == [(1, "aa"), (2, "bbbb")]
    kept = hooks.filter_rows(df, lambda row: len(row.id) > 1, per_row=True)
    assert [r["seq"] for r in kept.collect()] == [2]
    flat = hooks.flat_map_rows(df, lambda row: list(row.id), T.StringType(), per_row=True)
    assert sorted(tuple(r) for r in flat.collect()) == [(1, 1, "a"), (2, 1, "b"), (2, 2, "b")]
