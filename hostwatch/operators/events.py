"""Event-level operators: delivery collapse, lookups, re-derived columns and process rarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.functions import expressions as X


def one_per_event(events: DataFrame, keys: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Collapse repeated deliveries: one row per event_id, the earliest delivery.

    Adds ``delivery_count``. Deliveries of one event carry equal content apart from ``received_at``,
    so the kept row is the same whatever the physical order. Partial aggregation removes copies
    map-side before the shuffle on the key.
    """
    others = [c for c in events.columns if c not in keys]
    order = F.col("received_at") if "received_at" in events.columns else F.lit(0)
    return (
        events.groupBy(*keys)
        .agg(
            F.min_by(F.struct(*others), order).alias("_e"),
            F.count(F.lit(1)).alias("delivery_count"),
        )
        .select(*keys, *[F.col(f"_e.{c}").alias(c) for c in others], "delivery_count")
    )


def session_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Events with a session, one row per event_id (its earliest delivery).

    ``columns`` limits the event columns carried (the scan then reads only those). Deliveries of
    one event_id are collapsed over the whole table first: a re-delivery may carry another
    session_id, so collapsing inside a session would keep both. Rows whose kept delivery has no
    session are then dropped. The later per-session aggregation shuffles on ``session_id``.
    """
    if columns is not None:
        keep = ["session_id", "event_id", *[c for c in columns if c not in ("session_id", "event_id")]]
        if "received_at" in events.columns and "received_at" not in keep:
            keep.append("received_at")
        events = events.select(*keep)
    return one_per_event(events).drop("delivery_count").where(F.col("session_id").isNotNull())


def relation_lookup(events: DataFrame) -> DataFrame:
    """Delivered relation, the map-derived relation, and whether they agree."""
    derived = X.relation_for("event_type")
    return events.select(
        "event_id",
        "event_type",
        F.coalesce(F.col("relation"), derived).alias("relation"),
        derived.alias("derived"),
        (F.col("relation") == derived).alias("agrees"),
    )


def parent_process_rederive(events: DataFrame) -> DataFrame:
    """Parent = previous event's process in the session (by step, event_id); 'launchd' first."""
    w = Window.partitionBy("session_id").orderBy("step", "event_id")
    first = F.row_number().over(w) == 1
    return events.select(
        "event_id", "session_id", "step", "process",
        F.when(first, F.lit("launchd")).otherwise(F.lag("process").over(w)).alias("parent_process"),
    )


def command_risk_score(events: DataFrame) -> DataFrame:
    """Recomputed command risk next to the delivered value."""
    risk = X.command_risk()
    return events.select(
        "event_id",
        risk.alias("risk"),
        F.col("command_risk").alias("delivered"),
        (F.col("command_risk") - risk).alias("difference"),
    )


def process_counts(events: DataFrame) -> DataFrame:
    """Events per non-NULL process (partial aggregation keeps the shuffle to distinct names)."""
    return events.where(F.col("process").isNotNull()).groupBy("process").agg(F.count(F.lit(1)).alias("events"))


def process_rarity(events: DataFrame) -> DataFrame:
    """Share of counted events per process; rare when events x 50 < all counted events."""
    counts = process_counts(events)
    total = events.where(F.col("process").isNotNull()).select(F.count(F.lit(1))).scalar()
    return counts.select(
        "process",
        "events",
        (F.col("events") / total).alias("share"),
        (F.col("events") * 50 < total).alias("rare"),
    )


def common_processes(events: DataFrame) -> DataFrame:
    """Processes that are *not* rare (share >= 2 %).

    At most 50 names can hold 2 % each, so this table has a proven bound of 50 rows and is safe
    to broadcast however large the event table grows; rare = non-NULL and not in this table.
    """
    counted = events.where(F.col("process").isNotNull())
    total = counted.select(F.count(F.lit(1))).scalar()
    return (
        process_counts(counted)
        .where(F.col("events") * 50 >= total)
        .select("process", F.lit(True).alias("_common"))
    )


def mark_rare(events: DataFrame, common: DataFrame) -> DataFrame:
    """Add ``is_rare`` (int 0/1) from a table of common processes (broadcast, at most 50 rows)."""
    joined = events.join(F.broadcast(common), on="process", how="left")
    rare = (F.col("process").isNotNull() & F.col("_common").isNull()).cast("int")
    return joined.withColumn("is_rare", rare).drop("_common")
