"""Session roll-up: one row per session with ratios, signal counts, bytes, rarity and rule risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.functions import expressions as X
from hostwatch.operators import events as E

EVENT_ORDER = ("timestamp", "step", "event_id")

# Event columns the session roll-up reads.
SESSION_INPUT_COLUMNS = [
    "timestamp", "host_id", "user_hash", "step", "process", *schema.FLAG_COLUMNS,
    "file_write_count", "bytes_out", "scenario", "label",
]


def first_non_null(c: str, order: tuple[str, ...] = EVENT_ORDER) -> Column:
    """Value of ``c`` at the earliest event (in ``order``) where it is not NULL."""
    key = F.when(F.col(c).isNotNull(), F.struct(*order))
    return F.min_by(F.col(c), key)


def rule_risk(features: dict[str, Column] | None = None) -> Column:
    """Transparent 0-100 rule risk: weighted sum of session features, clamped."""
    total = None
    for name, weight in schema.RULE_RISK_WEIGHTS.items():
        term = F.lit(weight) * (features[name] if features else F.col(name))
        total = term if total is None else total + term
    return X.clamp(total, 0.0, 100.0)


def aggregates() -> dict[str, Column]:
    """What is gathered of a session's events (with ``is_rare``), by name."""
    return {
        "timestamp": F.min("timestamp"),
        "host_id": first_non_null("host_id"),
        "user_hash": first_non_null("user_hash"),
        "scenario": first_non_null("scenario"),
        "_label": F.max((F.col("label") != 0).cast("int")),
        "event_count": F.count(F.lit(1)),
        "_unsigned": F.avg(F.lit(1) - F.col("signed")),
        "_not_notarized": F.avg(F.lit(1) - F.col("notarized")),
        **{f"{f}_count": F.sum(X.flag0(f)) for f in schema.BEHAVIOUR_FLAGS},
        "max_file_write_count": F.max(X.non_negative("file_write_count")),
        "bytes_out": F.sum(X.non_negative("bytes_out")),
        "rare_process_ratio": F.avg("is_rare"),
    }


def session_aggregates(events: DataFrame) -> DataFrame:
    """Aggregate one-row-per-event input (with ``is_rare``) to the session grain.

    Every aggregate is partial/final combinable, so with input already hash-partitioned by
    ``session_id`` the plan is a single HashAggregate pair with no extra exchange.
    """
    return events.groupBy("session_id").agg(*[c.alias(name) for name, c in aggregates().items()])


def running_sessions(per_event: DataFrame, common: DataFrame | None = None) -> DataFrame:
    """Session features as if each session had ended with each of its events, with that ``event_id`` and its ``position``.

    Which processes are rare is still decided over all events, by default those given.
    """
    marked = E.mark_rare(per_event, E.common_processes(per_event) if common is None else common)
    so_far = Window.partitionBy("session_id").orderBy(*EVENT_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = marked.select("session_id", "event_id", *[c.over(so_far).alias(name) for name, c in aggregates().items()])
    return finish_sessions(rows, ["event_id", F.col("event_count").alias("position")])


def finish_sessions(agg: DataFrame, others: Sequence[str | Column] = ()) -> DataFrame:
    """Derived columns of the session table, in its published column order, after any ``others`` to keep."""
    kept = agg.select(*others).columns
    staged = agg.select(
        *others,
        "session_id", "timestamp", "host_id", "user_hash", "scenario",
        F.coalesce(F.col("_label"), F.lit(0)).cast("int").alias("label"),
        "event_count",
        F.coalesce(F.col("_unsigned"), F.lit(0.0)).cast("double").alias("unsigned_ratio"),
        F.coalesce(F.col("_not_notarized"), F.lit(0.0)).cast("double").alias("not_notarized_ratio"),
        *[F.col(f"{f}_count").cast("bigint") for f in schema.BEHAVIOUR_FLAGS],
        "max_file_write_count", "bytes_out",
        F.col("rare_process_ratio").cast("double").alias("rare_process_ratio"),
    )
    return staged.withColumn("log1p_bytes_out", F.log1p(F.col("bytes_out").cast("double"))).withColumn(
        "rule_risk", rule_risk()
    ).select(*kept, *schema.SESSION_FEATURE_COLUMNS)


def session_features(events: DataFrame, common: DataFrame | None = None) -> DataFrame:
    """Session features over raw delivered events (copies collapsed, NULL sessions ignored).

    ``common`` is the table of non-rare processes; by default it is computed from the same events
    (so rarity uses the whole population, test sessions included). Pass a frozen baseline to score
    new data against fixed rarity.
    """
    per_event = E.session_events(events, SESSION_INPUT_COLUMNS)
    return session_features_from_events(per_event, common)


def session_features_from_events(per_event: DataFrame, common: DataFrame | None = None) -> DataFrame:
    """Session features over one-row-per-event input with a session_id."""
    if common is None:
        common = E.common_processes(per_event)
    return finish_sessions(session_aggregates(E.mark_rare(per_event, common)))
