"""Expected results of the jobs, stated as SQL in the DuckDB dialect.

Each ``sql/NAME.sql`` file states, over the raw feed tables registered as
views under their own names, what job ``NAME`` returns.  They are written
independently of the Spark plans - global windows, correlated subqueries -
and serve as an executable specification for testing.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every job whose result SQL states."""
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
