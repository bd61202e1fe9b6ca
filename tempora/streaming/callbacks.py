"""User callbacks with keyed state and timers on streams.

The same callback classes run here and in the batch hooks
(:class:`tempora.operators.hooks.KeyedFunction` and ``CoFunction``).  Each
micro-batch resumes the saved contexts of the keys it touches, streams their
rows through the callbacks in order and writes, in one folder per micro-batch,
what the callbacks emitted together with the changed contexts.  A micro-batch that
is replayed reads the same earlier folders and rewrites its own, so a stop, a
crash or other batch boundaries change nothing.

A stream has no end, but a result asked for at some moment does:
:func:`keyed_results` fires the timers that are pending then, without changing the
saved contexts, so that the stream can go on afterwards.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators.alerts import ALERT_SCHEMA, with_clock
from tempora.operators.gates import valid_commands
from tempora.operators.hooks import CoFunction, KeyedFunction, CoAsKeyed, KeyedRunner, tag_union
from tempora.operators.prefix import bounds_of
from tempora.operators.scan import ordered_scan
from tempora.plans.examples import RisingAsWritten, SwitchGateCo
from tempora.schemas import SENSOR_READINGS
from tempora.sinks import read_table, write_batch
from tempora.streaming.jobs import StreamRun, _foreach, _new_run, open_stream, run_available, source_of
from tempora.streaming.state import Aligned, is_full, last_batch, latest_values, running_largest

SAVED = "_saved"
STEPS = "steps"


class _Resumed(KeyedRunner):
    """A keyed runner that starts from a saved context and saves it again at the end."""

    def __init__(self, make_fn, clock, columns, width, finish):
        super().__init__(make_fn, clock, columns, fire_at_end=finish)
        self.width = width

    def _outputs(self, key, rows):
        return [(*row, *key, None) for row in rows]

    def rows(self, key, cols):
        if cols[SAVED][0] is not None:
            self.ctx.state, timers, self.ctx.now = pickle.loads(cols[SAVED][0])
            for at in timers:
                self.ctx.register_timer(at)
            cols = {name: values[1:] for name, values in cols.items()}
        return self._outputs(key, super().rows(key, cols))

    def close(self, key):
        out = self._outputs(key, super().close(key))
        if not self.fire_at_end:
            context = (self.ctx.state, sorted(self.ctx._live), self.ctx.now)
            out.append((*[None] * self.width, *key, pickle.dumps(context)))
        return out


def _key_names(key: Sequence[str]) -> list[str]:
    return [f"_key_{k}" for k in key]


def _scan(rows: DataFrame, saved: DataFrame | None, make_fn, key, order, clock, schema, finish: bool) -> DataFrame:
    """Callback output of ``rows``, resumed from ``saved`` contexts, and the contexts left."""
    both = rows.withColumn(SAVED, F.lit(None).cast("binary"))
    if saved is not None:
        both = both.unionByName(saved.withColumnsRenamed(dict(zip(_key_names(key), key))), allowMissingColumns=True)
    columns = rows.columns
    kinds = {f.name: f.dataType for f in rows.schema.fields}
    fields = [T.StructField(n, kinds[k]) for n, k in zip(_key_names(key), key)]
    whole = T.StructType([*schema.fields, *fields, T.StructField(SAVED, T.BinaryType())])
    return ordered_scan(
        both.withColumn("_new", F.col(SAVED).isNull()),
        by=key,
        order=["_new", *order],
        make_processor=lambda: _Resumed(make_fn, clock, columns, len(schema), finish),
        schema=whole,
    )


def keyed_step(
    rows: DataFrame,
    run: StreamRun,
    batch_id: int,
    make_fn: Callable[[], KeyedFunction],
    key: Sequence[str],
    order: Sequence[str],
    clock: str,
    schema: T.StructType,
) -> None:
    """Run one micro-batch through the callbacks and write its folder."""
    names = _key_names(key)
    saved = latest_values(rows.sparkSession, run.table(STEPS), names, SAVED, batch_id)
    resumed, idle = saved, None
    if saved is not None:
        here = rows.select(*[F.col(k).alias(f"{n}_here") for k, n in zip(key, names)]).distinct()
        same = reduce(Column.__and__, [F.col(n).eqNullSafe(F.col(f"{n}_here")) for n in names])
        resumed, idle = saved.join(here, same, "left_semi"), saved.join(here, same, "left_anti")
    out = _scan(rows, resumed, make_fn, key, order, clock, schema, finish=False)
    if idle is not None and is_full(batch_id):
        out = out.unionByName(idle, allowMissingColumns=True)
    write_batch(out, run.table(STEPS), batch_id)


def keyed_results(
    spark: SparkSession,
    run: StreamRun,
    waiting: DataFrame,
    make_fn: Callable[[], KeyedFunction],
    key: Sequence[str],
    order: Sequence[str],
    clock: str,
    schema: T.StructType,
) -> DataFrame:
    """Everything emitted so far, and what ``waiting`` rows and pending timers would
    emit if the input ended here."""
    names = schema.fieldNames()
    last = last_batch(spark, run.table(STEPS))
    if last is None:
        return _scan(waiting, None, make_fn, key, order, clock, schema, finish=True).select(*names)
    saved = latest_values(spark, run.table(STEPS), _key_names(key), SAVED, last + 1)
    rest = _scan(waiting, saved, make_fn, key, order, clock, schema, finish=True)
    steps = read_table(spark, run.table(STEPS)).filter(F.col(SAVED).isNull())
    return steps.select(*names).union(rest.select(*names))


# --- one input --------------------------------------------------------------------


def _reading_clock(batch: DataFrame, run: StreamRun, batch_id: int) -> DataFrame:
    """Readings of a micro-batch with the largest time of all readings up to each."""
    before, _ = running_largest(run, batch, {"ts_ms": F.col("ts_ms")}, batch_id)
    rows = with_clock(batch, bounds=bounds_of(batch, "seq"))
    if before["ts_ms"] is not None:
        rows = rows.withColumn("clock", F.greatest("clock", F.lit(before["ts_ms"]).cast("long")))
    return rows.filter(F.col("temperature").isNotNull()).select("seq", "id", "ts_ms", "temperature", "clock")


def udf_keyed_process_stream(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    make_fn: Callable[[], KeyedFunction] = RisingAsWritten,
    schema: T.StructType = ALERT_SCHEMA,
    max_files: int | None = None,
) -> DataFrame:
    """A user callback per sensor with state and timers on the reading stream.

    The clock is one for all sensors: the largest time of any reading so far.  The
    default callback raises the rising-temperature alerts as first written.
    """
    run = _new_run(spark, "keyed_process", run_dir)
    how = {"make_fn": make_fn, "key": ["id"], "order": ["seq"], "clock": "clock", "schema": schema}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            keyed_step(_reading_clock(batch, run, batch_id), run, batch_id, **how)
        finally:
            batch.unpersist()

    source = source_of(spark, data_dir, "sensor_readings")
    run_available(_foreach(run, handle, open_stream(spark, source, "sensor_readings", max_files)))
    nothing = spark.createDataFrame([], SENSOR_READINGS).withColumn("clock", F.lit(0).cast("long"))
    return keyed_results(spark, run, nothing, **how)


class RisingSustained(KeyedFunction):
    """An alert once the temperature has risen, without a fall, for the whole wait."""

    def __init__(self, wait_ms: int = 2000):
        self.wait = wait_ms

    def process_element(self, row, ctx):
        temp, prev, timer = row["temperature"], ctx.state.get("last"), ctx.state.get("timer")
        ctx.state["last"] = temp
        if prev is None or temp < prev:
            if timer is not None:
                ctx.delete_timer(timer)
            ctx.state["timer"] = None
        elif temp > prev and timer is None:
            ctx.state["timer"] = ctx.now + self.wait
            ctx.register_timer(ctx.now + self.wait)

    def on_timer(self, at, ctx):
        ctx.emit(ctx.key[0], at)
        ctx.state["timer"] = None


def rising_alert_stream(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, wait_ms: int = 2000, max_files: int | None = None
) -> DataFrame:
    """Sustained rising alerts per sensor; the clock is the largest reading time so far."""
    return udf_keyed_process_stream(spark, data_dir, run_dir, lambda: RisingSustained(wait_ms), max_files=max_files)


# --- two inputs -------------------------------------------------------------------


def udf_co_process_stream(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    make_fn: Callable[[], CoFunction] = SwitchGateCo,
    schema: T.StructType = SENSOR_READINGS,
    lateness_ms: int = 3 * 3600 * 1000,
    max_files: int | None = None,
) -> DataFrame:
    """User callbacks over the reading and the command stream, keyed by sensor.

    Callbacks see both streams in time order: timers first, then commands, then
    readings.  Rows are therefore held back until both streams are ``lateness_ms``
    past them.  The default callback is the switch gate.
    """
    run = _new_run(spark, "co_process", run_dir)
    how = {
        "make_fn": lambda: CoAsKeyed(make_fn(), "_input"),
        "key": ["id"],
        "order": ["ts_ms", "_rank", "seq"],
        "clock": "ts_ms",
        "schema": schema,
    }

    aligned = Aligned(run, lateness_ms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            keyed_step(aligned.release(batch, batch_id), run, batch_id, **how)
        finally:
            batch.unpersist()

    readings, commands = (
        open_stream(spark, source_of(spark, data_dir, name), name, max_files)
        for name in ("sensor_readings", "switch_commands")
    )
    both = tag_union(readings, valid_commands(commands), 1, 0)
    run_available(_foreach(run, handle, both))
    return keyed_results(spark, run, aligned.waiting(both), **how)


def switch_gate_stream(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Readings gated per sensor by the command stream; expiries close gates."""
    return udf_co_process_stream(spark, data_dir, run_dir, max_files=max_files)
