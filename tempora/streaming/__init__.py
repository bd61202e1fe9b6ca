"""Structured Streaming forms of the jobs; see :mod:`tempora.streaming.jobs`."""
