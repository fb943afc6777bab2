"""hostwatch: Spark-native analytics for endpoint security telemetry.

Sub-packages:

* ``sources``   – reading event tables, replay CSV text and sensor records; sinks.
* ``functions`` – reusable column expressions (tokens, clamps, lookups, time).
* ``operators`` – DataFrame -> DataFrame building blocks (sessions, graph, models, metrics, drift).
* ``plans``     – end-to-end jobs that read tables from a folder and compose operators.
* ``streaming`` – Structured Streaming versions of the ingest, session and graph jobs.
"""

__all__ = ["schema"]
