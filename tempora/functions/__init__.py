"""Column expressions used by the operators; all run inside the JVM."""

from tempora.functions.text import (
    field,
    java_split,
    parse_key_seconds,
    strict_seconds_to_ms,
)
from tempora.functions.time import (
    format_ms,
    now_ms,
    tumbling_end,
    tumbling_start,
)

__all__ = [
    "field",
    "format_ms",
    "java_split",
    "now_ms",
    "parse_key_seconds",
    "strict_seconds_to_ms",
    "tumbling_end",
    "tumbling_start",
]
