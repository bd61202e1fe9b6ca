"""Switch gates, projections and word counts on hand-checked inputs."""

from tempora.operators import gates, readings, words
from tempora.schemas import SENSOR_READINGS, SWITCH_COMMANDS, WORD_LINES

SMALL = {"rows_per_bucket": 2, "min_buckets": 1}

READINGS = [
    (1, "sensor_1", 0, 10.0), (2, "sensor_2", 1000, -5.0), (3, "sensor_1", 2000, 30.0),
    (4, "sensor_1", 4999, 20.0), (5, "sensor_1", 5000, 80.0), (6, "sensor_2", 6000, 25.0),
    (7, "sensor_1", 10000, 90.0),
]


def seqs(df):
    return sorted(r["seq"] for r in df.collect())


def frames(spark, commands):
    r = spark.createDataFrame(READINGS, SENSOR_READINGS)
    c = spark.createDataFrame(commands, SWITCH_COMMANDS)
    return r, c


def test_single_command_gate(spark):
    r, c = frames(spark, [(1, "sensor_1", 0, 10000)])
    assert seqs(gates.switch_gate(r, c, **SMALL)) == [1, 3, 4, 5]
    assert seqs(gates.switch_gate_extend(r, c, **SMALL)) == [1, 3, 4, 5]


def test_expiry_closes_even_after_a_new_command(spark):
    r, c = frames(spark, [(1, "sensor_1", 0, 3000), (2, "sensor_1", 1000, 10000)])
    assert seqs(gates.switch_gate(r, c, **SMALL)) == [1, 3]
    assert seqs(gates.switch_gate_extend(r, c, **SMALL)) == [1, 3, 4, 5, 7]


def test_ignored_commands_and_ties(spark):
    # A zero or missing duration opens nothing; a command issued exactly
    # when another expires re-opens the gate at that instant.
    r, c = frames(spark, [(1, "sensor_1", 0, 2000), (2, "sensor_1", 2000, 3000), (3, "sensor_2", 0, 0), (4, "sensor_2", 0, None)])
    assert seqs(gates.switch_gate(r, c, **SMALL)) == [1, 3, 4]
    assert seqs(gates.switch_gate_extend(r, c, **SMALL)) == [1, 3, 4]


def test_open_intervals_merge_touching_covers(spark):
    cmds = [
        (1, "a", 0, 10), (2, "a", 10, 5), (3, "a", 3, 2), (4, "a", 20, 5),
        (5, "b", 0, 1), (6, "b", 5, 0),
    ]
    c = spark.createDataFrame(cmds, SWITCH_COMMANDS)
    got = sorted(tuple(r) for r in gates.open_intervals(c, **SMALL).collect())
    assert got == [("a", 0, 15, 3), ("a", 20, 25, 1), ("b", 0, 1, 1)]


def test_filter_route_and_replicate(spark):
    r = spark.createDataFrame(READINGS + [(8, "SENSOR_1", 1, float("nan")), (9, "sensor_1 ", 2, None)], SENSOR_READINGS)
    assert seqs(readings.filter_by_id(r)) == [1, 3, 4, 5, 7]
    main, side = readings.route_side_output(r)
    assert main.count() == 0
    assert seqs(side) == [1, 2, 3, 4, 6]
    reps = sorted((x["seq"], x["rep"], x["value"]) for x in readings.replicate_colours(r).collect())
    assert reps == [(1, 1, "black"), (1, 2, "black"), (2, 1, "white"), (4, 1, "black"), (4, 2, "black"), (6, 1, "black"), (6, 2, "black")]


def test_running_word_count_golden(spark):
    lines = spark.createDataFrame([(1, "hello hello world", 0), (2, "hello world hello", 0)], WORD_LINES)
    got = [(r["word"], r["count"]) for r in words.running_word_count(lines, **SMALL).orderBy("seq", "pos").collect()]
    assert got == [("hello", 1), ("hello", 2), ("world", 1), ("hello", 3), ("world", 2), ("hello", 4)]
    totals = {r["word"]: r["count"] for r in words.word_count(lines).collect()}
    assert totals == {"hello": 4, "world": 2}


def test_words_compare_by_code_points(spark):
    # Composed and decomposed e-acute, case and punctuation stay distinct.
    text = "café café Word word word, "
    lines = spark.createDataFrame([(1, text, 0), (2, "", 0), (3, "   ", 0)], WORD_LINES)
    totals = {r["word"]: r["count"] for r in words.word_count(lines).collect()}
    assert totals == {"café": 1, "café": 1, "Word": 1, "word": 1, "word,": 1, "": 1}
