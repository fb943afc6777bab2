"""CSV export of the event table (header first, RFC-4180 quoting) and its read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hostwatch import schema

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    # Spark's CSV writer trims text unless told not to.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def event_schema() -> T.StructType:
    fields = []
    for c in schema.EVENT_COLUMNS:
        if c == "timestamp":
            t = T.TimestampType()
        elif c in schema.INT_COLUMNS:
            t = T.IntegerType()
        elif c in schema.LONG_COLUMNS:
            t = T.LongType()
        elif c == "command_risk":
            t = T.DoubleType()
        else:
            t = T.StringType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


def write_events_csv(events: DataFrame, path: str) -> None:
    """Write the 26 event columns in table order; overwrites the folder on rerun."""
    events.select(*schema.EVENT_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported CSV back with the event types (quoted line breaks allowed)."""
    return spark.read.schema(event_schema()).options(**CSV_OPTIONS).option("multiLine", "true").option(
        "mode", "FAILFAST").csv(path)
