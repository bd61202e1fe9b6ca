"""Table writers: whole tables, append-once, per-batch upserts, tagged outputs."""

from tempora.sinks.tables import (
    append_new,
    read_latest,
    read_table,
    table_exists,
    write_batch,
    write_table,
    write_tagged,
)

__all__ = [
    "append_new",
    "read_latest",
    "read_table",
    "table_exists",
    "write_batch",
    "write_table",
    "write_tagged",
]
