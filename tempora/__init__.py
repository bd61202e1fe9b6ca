"""tempora: keyed event and sensor analytics as Spark DataFrame operators.

The library turns raw sensor, control and text feeds into window
statistics, watermark audits, late-data routing, temporal gates, timers and
alerts.  Every operator is a plain ``DataFrame -> DataFrame`` function built
from Spark's own relational operators, so Catalyst plans it and the work is
partitioned and shuffled by Spark.

Layout:

* ``tempora.sources``   - readers with declared schemas and literal tables
* ``tempora.functions`` - column expressions (Java-style split, strict
  number parsing, epoch-millisecond windows and formatting)
* ``tempora.operators`` - the operators: projections, windows, prefixes,
  watermarks, lateness, gates, timers, alerts, quality checks, user hooks
* ``tempora.plans``     - ready-made jobs that read a folder of feeds and
  run one analysis each
* ``tempora.sinks``     - table writers: append-once, upsert, tagged outputs
* ``tempora.streaming`` - Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send the package's code to Python workers inside each task.

    Operators that run Python in tasks (ordered scans, user hooks) then work
    on executors where the package is not installed.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
