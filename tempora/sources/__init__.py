"""Readers for the feeds, batch and streaming, with declared schemas."""

from tempora.sources.feeds import (
    feed_path,
    levels_from_signal,
    literal_table,
    read_feed,
    read_feed_stream,
    read_text_lines,
)

__all__ = [
    "feed_path",
    "levels_from_signal",
    "literal_table",
    "read_feed",
    "read_feed_stream",
    "read_text_lines",
]
