"""Structured Streaming jobs over live event and sensor streams.

* ``sources``   – file streams with bounded batches.
* ``sinks``     – versioned per-batch tables (idempotent replays, merge-on-read of the latest version).
* ``operators`` – streaming transformations: de-duplication, hourly volume, session runs, bounded
  evidence state, frozen-model scoring.
* ``jobs``      – start the queries with checkpoints, read their results and counters.
"""
