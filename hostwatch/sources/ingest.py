"""Telemetry ingest: validate, bound, collapse repeated deliveries, write clean and quarantine tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.functions import expressions as X


class MissingColumnsError(ValueError):
    pass


def check_required_columns(df: DataFrame) -> None:
    """Fail before any row is read when a required event column is absent."""
    missing = sorted(set(schema.REQUIRED_COLUMNS) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def rejection_reason(df: DataFrame):
    """Why a delivered row cannot be accepted (NULL when it can)."""
    reason = F.when(F.col("session_id").isNull(), F.lit("null_session_id"))
    for f in schema.FLAG_COLUMNS:
        reason = reason.when(F.col(f).isNull(), F.lit(f"null_{f}")).when(~F.col(f).isin(0, 1), F.lit(f"bad_{f}"))
    return reason


def bounded(df: DataFrame) -> DataFrame:
    """Counters >= 0, command_risk in [0, 1], 0/1 label, normalised event_type, filled relation."""
    event_type = F.lower(F.trim(F.col("event_type")))
    changes = {
        "file_write_count": X.non_negative("file_write_count"),
        "bytes_out": X.non_negative("bytes_out"),
        "command_risk": X.clamp("command_risk", 0.0, 1.0),
        "label": X.nonzero_label("label"),
        "event_type": event_type,
        "relation": F.coalesce(F.col("relation"), X.relation_for(event_type)),
    }
    return df.select(*[changes[c].alias(c) if c in changes else F.col(c) for c in df.columns])


@dataclass
class IngestReport:
    rows_read: int
    accepted_rows: int
    rejected_rows: int
    collapsed_rows: int
    events_written: int


def event_ingest(events: DataFrame, out_dir: str) -> tuple[DataFrame, IngestReport]:
    """Write ``out_dir``/events (one row per accepted event_id) and ``out_dir``/quarantine.

    The clean table is keyed by event_id with the earliest received_at and the number of
    deliveries; it is written with overwrite, so a rerun or restart gives the same table.
    """
    check_required_columns(events)
    cols = [c for c in schema.EVENT_COLUMNS if c in events.columns]
    base = events.select(*cols, *([] if "received_at" not in events.columns else ["received_at"]))
    for c in schema.OPTIONAL_COLUMNS:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("string"))
    if "received_at" not in base.columns:
        base = base.withColumn("received_at", F.lit(None).cast("timestamp"))
    tagged = base.withColumn("_reason", rejection_reason(base))
    spark = events.sparkSession
    seen = Observation("event_ingest")
    observed = tagged.observe(seen, F.count(F.lit(1)).alias("rows_read"), F.count("_reason").alias("rejected"))
    quarantine_path = f"{out_dir}/quarantine"
    observed.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason").write.mode(
        "overwrite").parquet(quarantine_path)
    counts = seen.get
    # One aggregation over all deliveries: the earliest accepted delivery of each event, whether any
    # delivery was accepted, and how many rows were delivered for it (rejected ones included).
    accepted = F.col("_reason").isNull()
    others = [c for c in tagged.columns if c not in ("event_id", "_reason")]
    collapsed = tagged.groupBy("event_id").agg(
        F.min_by(F.struct(*others), F.struct((~accepted).alias("_rejected"), F.col("received_at"))).alias("_e"),
        F.max(accepted.cast("int")).alias("_any_accepted"),
        F.count(F.lit(1)).alias("delivery_count"))
    kept = collapsed.where(F.col("_any_accepted") == 1).select("event_id", "_e.*", "delivery_count")
    clean = bounded(kept).select(*schema.EVENT_COLUMNS, "received_at", "delivery_count")
    clean_path = f"{out_dir}/events"
    clean.write.mode("overwrite").parquet(clean_path)
    written = spark.read.parquet(clean_path)
    events_written = written.count()
    rows_read, rejected = int(counts["rows_read"]), int(counts["rejected"])
    report = IngestReport(
        rows_read=rows_read, accepted_rows=rows_read - rejected, rejected_rows=rejected,
        collapsed_rows=rows_read - rejected - events_written, events_written=events_written)
    spark.createDataFrame([report.__dict__]).write.mode("overwrite").json(f"{out_dir}/report")
    return written, report
