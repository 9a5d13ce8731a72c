"""Structured Streaming jobs.

Each job returns a ``DataStreamWriter`` with its sink and checkpoint location configured. The
caller sets the trigger and starts the query, or passes the writer to ``run_available_now``.

Rows can arrive arbitrarily late, so no watermark can bound the state store. Stateful jobs keep
their state in hour-partitioned tables instead, and each micro-batch reads only the affected
partitions. All writes are idempotent, so replaying a micro-batch creates no duplicates.
"""
