"""Structured Streaming jobs. Each starts and returns a query.

Without an ``interval``, a query processes the available input and stops. With one, such as
``"1 minute"``, it keeps running. Checkpoints are stored in the query's output folder.

Rows from feeds and bots can arrive hours late and must not be dropped, so no job uses a watermark.
State with one row per entity is kept in Spark's state store. Unbounded history is kept in tables,
and each micro-batch reads only the time range it affects.
"""
