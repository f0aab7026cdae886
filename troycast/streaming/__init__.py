"""Structured Streaming jobs that update results incrementally as rows arrive.

Feed rows can arrive years late and none may be dropped, so no job uses a watermark. Results are
independent of arrival order and batch boundaries, and every sink is idempotent, so restarting a
job from its checkpoint causes no data loss or duplicates.

Each module has a ``build_..._writer`` function that turns any streaming DataFrame into a writer for
``running.start``, and a ``stream_...`` job that processes all available rows of an input table.
"""
