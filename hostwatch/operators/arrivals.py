"""How late events arrive, and what a stream's watermark would drop of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostwatch.functions import expressions as X
from hostwatch.operators import events as E

#: Delays in minutes, from that of a fast alert to that of a complete report.
DELAYS = (10, 60, 360, 1440, 2880)


def late_drops(events: DataFrame, delays: tuple[int, ...] = DELAYS) -> DataFrame:
    """What streams with these watermark delays drop, if each takes one hour of arrivals as a micro-batch.

    A batch's watermark is the latest event time of all batches before it, minus the delay. Events are counted in the hour
    of their first delivery. One pass over them serves all delays; only the hours, of which there are as many as the
    telemetry is long, are put in order.
    """
    first = E.one_per_event(events.select("event_id", "received_at", "timestamp"))
    arrived = first.select(X.utc_hour("received_at").alias("batch_start"), F.unix_micros("timestamp").alias("at"))
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    hours = arrived.groupBy("batch_start").agg(F.max("at").alias("latest")).select("batch_start", F.max("latest").over(earlier).alias("reached"))
    short = {d: F.col("reached") - d * 60_000_000 - F.col("at") for d in delays}
    counts = arrived.join(F.broadcast(hours), "batch_start").groupBy("batch_start").agg(
        F.first("reached").alias("reached"), F.count("*").alias("events"),
        *(F.count(F.when(by > 0, 1)).alias(f"dropped_{d}") for d, by in short.items()),
        *(F.max(F.when(by > 0, by)).alias(f"short_{d}") for d, by in short.items()))
    rows = F.inline(F.array(*(F.struct(
        F.lit(d).alias("delay_minutes"), "batch_start", F.timestamp_micros(F.col("reached") - d * 60_000_000).alias("watermark"), "events",
        F.col(f"dropped_{d}").alias("dropped"), (F.col(f"short_{d}") / 1e6).alias("short_by_s")) for d in delays)))
    return counts.select(rows)
