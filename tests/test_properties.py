"""Randomised checks of the temporal joins against direct simulations.

Times are drawn from a small range so that equal times - the tie rules
between closings, openings, reports and readings - occur often.
"""

from hypothesis import given, settings
from hypothesis import strategies as st

from tempora.operators import gates
from tempora.schemas import SENSOR_READINGS, SWITCH_COMMANDS

SMALL = {"rows_per_bucket": 3, "min_buckets": 1}

ids = st.sampled_from(["a", "b"])
readings_st = st.lists(st.tuples(ids, st.integers(0, 30), st.floats(-5, 40, allow_nan=False)), min_size=1, max_size=25)
commands_st = st.lists(st.tuples(ids, st.integers(0, 30), st.one_of(st.none(), st.integers(-2, 12))), max_size=8)
levels_st = st.lists(st.tuples(st.integers(0, 30), st.one_of(st.none(), st.sampled_from(["high", "low"]))), max_size=8)


def gate_as_written(readings, commands):
    passed = []
    for seq, rid, t, _ in readings:
        events = []
        for _, cid, ct, d in commands:
            if cid == rid and d is not None and d > 0:
                events.append((ct + d, 0, 0))
                events.append((ct, 1, 1))
        before = [e for e in events if e[0] <= t]
        if before and max(before)[2] == 1:
            passed.append(seq)
    return sorted(passed)


def gate_extend(readings, commands):
    return sorted(
        seq
        for seq, rid, t, _ in readings
        if any(cid == rid and d is not None and d > 0 and ct <= t < ct + d for _, cid, ct, d in commands)
    )


def smoke(readings, levels):
    out = []
    for seq, _, t, temp in readings:
        before = [(lt, ls, lv) for ls, lt, lv in levels if lv is not None and lt <= t]
        level = max(before)[2] if before else "low"
        if temp > 20 and level == "high":
            out.append(seq)
    return sorted(out)


@settings(max_examples=20, deadline=None)
@given(readings_st, commands_st)
def test_gates_match_simulation(spark, raw_readings, raw_commands):
    readings = [(i + 1, rid, t, v) for i, (rid, t, v) in enumerate(raw_readings)]
    commands = [(i + 1, cid, t, d) for i, (cid, t, d) in enumerate(raw_commands)]
    r = spark.createDataFrame(readings, SENSOR_READINGS)
    c = spark.createDataFrame(commands, SWITCH_COMMANDS)
    got = sorted(x["seq"] for x in gates.switch_gate(r, c, **SMALL).collect())
    assert got == gate_as_written(readings, commands)
    got = sorted(x["seq"] for x in gates.switch_gate_extend(r, c, **SMALL).collect())
    assert got == gate_extend(readings, commands)


temps_st = st.one_of(st.sampled_from([0.0, 1.0, 2.0, float("nan")]), st.floats(-3, 3, allow_nan=False))
rising_st = st.lists(st.tuples(ids, st.integers(0, 6000), temps_st), min_size=1, max_size=30)


def _running_max(values):
    out, best = [], None
    for v in values:
        if best is None or v != v or (best == best and v > best):
            best = v if (best is None or best == best) else best
        out.append(best)
    return out


def _merged(commands):
    out = []
    for sid in sorted({c[1] for c in commands}):
        covers = sorted((t, t + d) for _, cid, t, d in commands if cid == sid and d is not None and d > 0)
        cur = None
        for s, e in covers:
            if cur and s <= cur[1]:
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    out.append((sid, *cur))
                cur = [s, e, 1]
        if cur:
            out.append((sid, *cur))
    return sorted(out)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(ids, st.integers(0, 30), st.one_of(st.none(), st.integers(-2, 12))), min_size=1, max_size=12))
def test_open_intervals_match_sweep(spark, raw):
    commands = [(i + 1, cid, t, d) for i, (cid, t, d) in enumerate(raw)]
    c = spark.createDataFrame(commands, SWITCH_COMMANDS)
    got = sorted(tuple(r) for r in gates.open_intervals(c, **SMALL).collect())
    assert got == _merged(commands)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(-5, 40)), min_size=1, max_size=25))
def test_union_watermark_matches_loop(spark, raw):
    from pyspark.sql import functions as F

    from tempora.operators import watermarks

    rows = [(i * 2 + 1, src, "k", t * 1000) for i, (src, t) in enumerate(raw)]
    df = spark.createDataFrame(rows, "seq long, source string, key string, ts_ms long")
    got = {r["seq"]: r["wm_before"] for r in watermarks.with_union_watermark(df, **SMALL).select("seq", F.col("wm_before")).collect()}
    marks = {}
    for seq, src, _, t in rows:
        want = min(marks.values()) - 1 if len(marks) == 2 else None
        assert got[seq] == want
        marks[src] = max(marks.get(src, t), t)
