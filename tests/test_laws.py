"""Laws the jobs must satisfy on the tables with odd rows."""

import os

from pyspark.sql import functions as F

from tempora.plans import jobs


def test_last_running_count_is_the_total(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    last = jobs.running_word_count(spark, data_dir).groupBy("word").agg(F.max("count").alias("count"))
    totals = jobs.word_count(spark, data_dir)
    assert last.exceptAll(totals).count() == 0 and totals.exceptAll(last).count() == 0


def test_watermark_never_falls(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    for job in (jobs.watermark_trace, jobs.watermark_union_min):
        rows = [r["wm_before"] for r in job(spark, data_dir).orderBy("seq").collect()]
        seen = [w for w in rows if w is not None]
        assert seen == sorted(seen)
        # Once set, the watermark stays set.
        first = next(i for i, w in enumerate(rows) if w is not None)
        assert all(w is not None for w in rows[first:])


def test_late_and_on_time_rows_partition_the_events(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    events = jobs.parse_keyed_events(spark, data_dir).count()
    late = jobs.late_side_output(spark, data_dir).count()
    counted = jobs.late_window_counts(spark, data_dir).agg(F.sum("count")).first()[0]
    assert late + counted == events
