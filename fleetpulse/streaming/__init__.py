"""Structured Streaming jobs.

Each ``start_*`` function takes a stream, its output tables and a :class:`StreamConfig`, and returns
the running query. ``queries`` replays the recordings in a data directory through these jobs, and
the ``.sql`` files define the expected table contents in plain DuckDB SQL.
"""
