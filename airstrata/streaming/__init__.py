"""Structured Streaming jobs that update tables incrementally.

Each job takes a streaming DataFrame and an output directory and returns the running query. Output is
exactly-once across restarts on the same directory. With an ``interval`` such as '1 minute', a job
keeps running; without one, it processes the available data and stops. No job uses a watermark,
because late-arriving readings must never be dropped.
"""
