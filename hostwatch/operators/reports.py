"""Analyst reports over events and sessions: profiles, contingency tables, hourly roll-ups, KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.functions import expressions as X
from hostwatch.operators.ranking import ordinal_rank, quantiles


def missing_required(events: DataFrame) -> Column:
    """NULL cells over the required event columns of one row."""
    total = None
    for c in schema.REQUIRED_COLUMNS:
        term = F.col(c).isNull().cast("long")
        total = term if total is None else total + term
    return total


def coverage_profile(events: DataFrame) -> DataFrame:
    """One row: rows, distinct events/sessions/hosts/users, attack sessions, missing cells, time range."""
    return events.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("host_id").alias("hosts"),
        F.count_distinct("user_hash").alias("users"),
        F.count_distinct(F.when(F.col("label") == 1, F.col("session_id"))).alias("attack_sessions"),
        F.coalesce(F.sum(missing_required(events)), F.lit(0)).cast("bigint").alias("missing_values"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        F.count_distinct("data_source").alias("data_sources"),
    )


def scenario_session_counts(events: DataFrame) -> DataFrame:
    """Distinct sessions per delivered scenario value, largest first."""
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy("scenario").agg(F.count_distinct("session_id").alias("sessions"))
        .orderBy(F.col("sessions").desc(), F.col("scenario").asc())
    )


def event_mix(events: DataFrame) -> DataFrame:
    """Scenario x event type counts; exact matches per known type, the rest in other_types."""
    aggs = [F.sum((F.col("event_type") == t).cast("long")).alias(t) for t in schema.KNOWN_EVENT_TYPES]
    known = F.col("event_type").isin(*schema.KNOWN_EVENT_TYPES)
    aggs.append(F.sum(F.when(known, 0).otherwise(1)).cast("long").alias("other_types"))
    return events.groupBy("scenario").agg(*aggs)


def signal_matrix(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Behaviour-flag sums for every catalogued attack scenario (zeros where it has no events)."""
    sums = events.groupBy("scenario").agg(
        *[F.sum(X.flag0(f)).cast("long").alias(f) for f in schema.BEHAVIOUR_FLAGS])
    attacks = catalog.where(F.col("is_attack")).select("scenario")
    joined = attacks.join(sums, on="scenario", how="left")
    return joined.select("scenario", *[F.coalesce(F.col(f), F.lit(0)).cast("bigint").alias(f) for f in schema.BEHAVIOUR_FLAGS])


def latest_hours(df: DataFrame, hours: int) -> DataFrame:
    """Keep the ``hours`` latest hour rows (a top-k of an aggregate), ascending."""
    return df.orderBy(F.col("hour").desc()).limit(hours).orderBy("hour")


def hourly_volume(events: DataFrame, hours: int = 24) -> DataFrame:
    """Benign and attack events per UTC hour for the latest hours that have events."""
    per_hour = events.groupBy(X.utc_hour("timestamp").alias("hour")).agg(
        F.sum((F.col("label") == 0).cast("long")).alias("benign"),
        F.sum((F.col("label") != 0).cast("long")).alias("attack"),
    )
    return latest_hours(per_hour, hours)


def hourly_scores(scored_sessions: DataFrame, hours: int = 36) -> DataFrame:
    """Mean score and alert rate of sessions per UTC start hour, latest hours with sessions."""
    per_hour = scored_sessions.groupBy(X.utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("alert").cast("double")).alias("alert_rate"),
    )
    return latest_hours(per_hour, hours).select("hour", "sessions", "mean_score", "alert_rate")


def alert_rate_by_scenario(scored_sessions: DataFrame) -> DataFrame:
    return (
        scored_sessions.groupBy("scenario").agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg(F.col("alert").cast("double")).alias("alert_rate"),
            F.avg("score").alias("mean_score"),
        ).orderBy(F.col("alert_rate").asc(), F.col("scenario").asc())
    )


def mean_score_by_scenario(scored_sessions: DataFrame) -> DataFrame:
    return (
        scored_sessions.groupBy("scenario").agg(
            F.count(F.lit(1)).alias("sessions"), F.avg("score").alias("mean_score"))
        .orderBy(F.col("mean_score").desc(), F.col("scenario").asc())
    )


def recall_by_scenario(scored_sessions: DataFrame, alert: str = "alert") -> DataFrame:
    attacks = scored_sessions.where(F.col("label") == 1)
    return attacks.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("attack_sessions"),
        F.sum(F.col(alert).cast("long")).alias("detected"),
    ).select("scenario", "attack_sessions", "detected",
             (F.col("detected") / F.col("attack_sessions")).alias("recall"))


def dashboard_kpis(scored_sessions: DataFrame) -> DataFrame:
    """Headline figures; events are the sessions' event counts (one row per event_id)."""
    return scored_sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.sum(F.col("alert").cast("long")), F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce(F.avg(F.col("alert").cast("double")), F.lit(0.0)).alias("queue_rate"),
        F.coalesce(F.sum((F.col("label") == 1).cast("long")), F.lit(0)).cast("bigint").alias("labelled_attacks"),
    )


def unpivot_features(sessions: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    keep = list(keep or [])
    return sessions.select(*keep, *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        keep, features, "feature", "value")


def feature_summary(sessions: DataFrame, features: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each feature."""
    long = unpivot_features(sessions, features)
    stats = long.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    qs = quantiles(long, "value", [0.25, 0.5, 0.75], group=["feature"])
    wide = qs.groupBy("feature").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    wide = wide.toDF("feature", "p25", "p50", "p75")
    return stats.join(wide, on="feature", how="left").select(
        "feature", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def feature_variability(sessions: DataFrame, features: list[str]) -> DataFrame:
    long = unpivot_features(sessions, features)
    return long.groupBy("feature").agg(F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("std")).orderBy(
        F.col("std").desc(), F.col("feature").asc())


def score_histogram(sessions: DataFrame, value: str = "rule_risk", bins: int = 16,
                    labels: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Equal-width bins over [min, max + 1e-9] shared by both labels; empty bins kept."""
    lo = sessions.select(F.min(value)).scalar()
    hi = sessions.select(F.max(value) + F.lit(1e-9)).scalar()
    width = (hi - lo) / F.lit(float(bins))
    binned = sessions.select(
        F.col("label"),
        F.least(F.floor((F.col(value) - lo) / width), F.lit(bins - 1)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("label", "bin").agg(F.count(F.lit(1)).alias("count"))
    skeleton = sessions.sparkSession.range(bins).select(
        F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"), F.col("id").cast("int").alias("bin"))
    out = skeleton.join(counts, on=["label", "bin"], how="left")
    start = lo + F.col("bin") * width
    return out.select(
        F.col("label").cast("int"), "bin", start.alias("bin_start"), (start + width).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def filter_options(sessions: DataFrame) -> DataFrame:
    """Distinct scenarios and hosts with their 1-based ascending position within each kind."""
    values = sessions.select(F.lit("scenario").alias("kind"), F.col("scenario").alias("value")).unionByName(
        sessions.select(F.lit("host").alias("kind"), F.col("host_id").alias("value"))
    ).where(F.col("value").isNotNull()).distinct()
    ranked = ordinal_rank(values, ["value"], group=["kind"], rank_col="position")
    return ranked.select("kind", "value", F.col("position").cast("int"))


def filtered_sessions(sessions: DataFrame, scenarios: list[str], hosts: list[str]) -> DataFrame:
    """Sessions whose scenario and host are both chosen (an empty list selects nothing)."""
    cond = (F.col("scenario").isin(*scenarios) if scenarios else F.lit(False)) & (
        F.col("host_id").isin(*hosts) if hosts else F.lit(False))
    return sessions.where(cond).select("session_id", "scenario", "host_id", "rule_risk",
                                       F.col("event_count").alias("events"))


EVIDENCE_COLUMNS = ["timestamp", "step", "process", "event_type", "target", "mitre_technique"]


def session_evidence(events: DataFrame, session_id: str) -> DataFrame:
    """One session's events in order (timestamp, step, event_id) with a 1-based seq."""
    one = events.where(F.col("session_id") == F.lit(session_id))
    w = Window.partitionBy("session_id").orderBy("timestamp", "step", "event_id")
    return one.select(
        F.row_number().over(w).cast("int").alias("seq"),
        "event_id", "timestamp", "step", "process", "event_type", "target", "mitre_technique",
    )


def top_candidate_session(sessions: DataFrame, scenario: str) -> DataFrame:
    return (
        sessions.where(F.col("scenario") == F.lit(scenario))
        .orderBy(F.col("rule_risk").desc(), F.col("session_id").asc())
        .limit(1)
        .select("session_id", "host_id", "rule_risk", "label")
    )


def check_rows(spark, rows: list[tuple[str, Column, Column]], source: DataFrame) -> DataFrame:
    """Turn one-row aggregates into a (check, value, pass) table with one aggregation job."""
    aggs = [v.alias(f"v_{i}") for i, (_, v, _) in enumerate(rows)]
    one = source.agg(*aggs)
    stacked = []
    for i, (name, _, rule) in enumerate(rows):
        v = F.coalesce(F.col(f"v_{i}"), F.lit(0)).cast("bigint")
        stacked.append(F.struct(F.lit(name).alias("check"), v.alias("value"), rule(v).alias("pass")))
    return one.select(F.inline(F.array(*stacked)))


def upload_sufficiency_check(events: DataFrame) -> DataFrame:
    """Enough rows, >= 20 sessions, >= 2 hosts, both labels, no NULL timestamps; ready if all pass."""
    rows = [
        ("non_empty", F.count(F.lit(1)), lambda v: v > 0),
        ("sessions", F.count_distinct("session_id"), lambda v: v >= 20),
        ("hosts", F.count_distinct("host_id"), lambda v: v >= 2),
        ("labels", F.count_distinct("label"), lambda v: v >= 2),
        ("timestamps", F.sum(F.col("timestamp").isNull().cast("long")), lambda v: v == 0),
    ]
    checks = check_rows(events.sparkSession, rows, events)
    ready = F.min(F.col("pass").cast("int")).over(Window.partitionBy(F.lit(1))) == 1
    return checks.withColumn("ready", ready)


def _positive(v: Column) -> Column:
    return v > 0


def _zero(v: Column) -> Column:
    return v == 0


def telemetry_profile(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Coverage and grain checks, one row per check."""
    per_session = (
        events.where(F.col("session_id").isNotNull()).groupBy("session_id")
        .agg(F.count_distinct("event_id").alias("_n"))
    )
    not_six = per_session.where(F.col("_n") != 6).select(F.count(F.lit(1))).scalar()
    known = catalog.select("scenario")
    unknown = events.select("scenario").where(F.col("scenario").isNotNull()).distinct().join(
        F.broadcast(known), on="scenario", how="left_anti").select(F.count(F.lit(1))).scalar()
    rows = [
        ("events", F.count(F.lit(1)), _positive),
        ("distinct_events", F.count_distinct("event_id"), _positive),
        ("repeated_event_rows", F.count(F.lit(1)) - F.count_distinct("event_id"), _zero),
        ("sessions", F.count_distinct("session_id"), _positive),
        ("hosts", F.count_distinct("host_id"), _positive),
        ("users", F.count_distinct("user_hash"), _positive),
        ("attack_sessions", F.count_distinct(F.when(F.col("label") == 1, F.col("session_id"))), _positive),
        ("missing_values", F.sum(missing_required(events)), _zero),
        ("sessions_not_six", F.max(not_six), _zero),
        ("unknown_scenarios", F.max(unknown), _zero),
        ("data_sources", F.count_distinct("data_source"), lambda v: v == 1),
        ("non_example_domains", F.count_distinct(F.when(
            (F.col("event_type") == "network_connect") & ~F.col("target").endswith(".example"), F.col("target"))), _zero),
    ]
    return check_rows(events.sparkSession, rows, events)


def late_arrival_report(events: DataFrame, delay_minutes: float = 10.0) -> DataFrame:
    """Per UTC event hour: events, late (delay > allowed), early (negative delay), max delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("timestamp")).cast("double") / F.lit(1e6)
    return events.select(X.utc_hour("timestamp").alias("hour"), delay.alias("delay_s")).groupBy("hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum((F.col("delay_s") > F.lit(delay_minutes * 60.0)).cast("long")).alias("late"),
        F.sum((F.col("delay_s") < 0).cast("long")).alias("early"),
        F.max("delay_s").alias("max_delay_s"),
    )


def graph_means_by_label(sessions_with_graph: DataFrame) -> DataFrame:
    return sessions_with_graph.groupBy("label").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in schema.GRAPH_FEATURES],
    )


def split_summary(split_sessions: DataFrame) -> DataFrame:
    return split_sessions.groupBy("is_test").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("host_id").alias("hosts"),
        F.avg((F.col("label") == 1).cast("double")).alias("attack_rate"),
    )


def ranked_queue(scored: DataFrame, threshold: float, limit: int, score_name: str) -> DataFrame:
    """Rank by alert, ``score``, rule risk and session_id; the first ``limit`` rows, with the rounded score as ``score_name``."""
    order = [F.col("alert").desc(), F.col("score").desc(), F.col("rule_risk").desc(), F.col("session_id").asc()]
    top = scored.withColumn("alert", F.col("score") >= F.lit(threshold)).orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "session_id",
        F.concat(X.utc_text("timestamp"), F.lit(" UTC")).alias("start"),
        "host_id", "scenario",
        F.bround("score", 3).alias(score_name),
        F.bround("rule_risk", 1).alias("rule_risk"),
        "alert",
    )


def investigation_queue(sessions: DataFrame, threshold: float = 0.5, limit: int = 20) -> DataFrame:
    """The sessions to look at first by rule risk alone; their score is a hundredth of it."""
    return ranked_queue(sessions.withColumn("score", F.col("rule_risk") / F.lit(100.0)), threshold, limit, "score")


VIEW_METRICS = {
    "total": ["sessions", "events", "alerts", "queue_rate", "attacks"],
    "scenario": ["alert_rate"],
    "hour": ["mean_score", "alert_rate"],
}


def analyst_view(scored: DataFrame, scenarios: list[str] | None = None, hosts: list[str] | None = None, threshold: float = 0.5,
                 hours: int = 36) -> DataFrame:
    """Headline figures, alert rate per scenario and scores of the latest hours, for the chosen sessions: one value per row.

    ``None`` chooses all, an empty list none. Grouping sets give all three sections from one aggregation.
    """
    chosen = scored
    for column, values in (("scenario", scenarios), ("host_id", hosts)):
        if values is not None:
            chosen = chosen.where(F.col(column).isin(*values) if values else F.lit(False))
    rows = chosen.select(X.utc_hour("timestamp").alias("hour"), "scenario", "event_count", "score", "label",
                         (F.col("score") >= threshold).cast("int").alias("alert"))
    section = F.when(F.grouping("scenario") == 0, "scenario").when(F.grouping("hour") == 0, "hour").otherwise("total")
    grouped = rows.groupingSets([[], ["scenario"], ["hour"]], "scenario", "hour").agg(
        section.alias("section"), F.count("*").alias("sessions"), F.sum("event_count").alias("events"), F.sum("alert").alias("alerts"),
        F.avg("alert").alias("alert_rate"), F.avg("alert").alias("queue_rate"), F.avg("score").alias("mean_score"),
        F.count(F.when(F.col("label") == 1, 1)).alias("attacks"))
    latest = F.row_number().over(Window.partitionBy("section").orderBy(F.desc("hour")))
    kept = grouped.withColumn("latest", latest).where((F.col("section") != "hour") | (F.col("latest") <= hours))
    item = F.when(F.col("section") == "scenario", F.col("scenario")).when(F.col("section") == "hour", X.utc_text("hour", "yyyy-MM-dd HH:00")).otherwise("")
    metrics = [F.struct(F.lit(s).alias("of"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for s, names in VIEW_METRICS.items() for m in names]
    return kept.select("section", item.alias("item"), F.inline(F.array(*metrics))).where("of = section").drop("of")


def technique_coverage(events: DataFrame, catalog: DataFrame, scored: DataFrame) -> DataFrame:
    """Sessions that show each catalogued attack technique, and how many of them raise an alert.

    ``events`` has one row per event with a session. Techniques are matched with their scenario; a session counts once for each
    that it shows. The catalogue is a fixed dimension, so its pairs are broadcast and cut the events down before any shuffle.
    """
    pairs = catalog.where("is_attack").select("scenario", F.explode("techniques").alias("technique")).where("technique is not null").distinct()
    shown = events.select("session_id", "scenario", F.col("mitre_technique").alias("technique")).join(F.broadcast(pairs), ["scenario", "technique"]).distinct()
    counts = shown.join(scored.select("session_id", "alert"), "session_id").groupBy("scenario", "technique").agg(
        F.count("*").alias("sessions"), F.count(F.when(F.col("alert"), 1)).alias("alerted"))
    found = pairs.join(counts, ["scenario", "technique"], "left").select(
        "scenario", "technique", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("sessions", "alerted")))
    return found.withColumn("alert_rate", F.when(F.col("sessions") > 0, F.col("alerted") / F.col("sessions")))


def top_coefficients(model_row: DataFrame, limit: int = 10) -> DataFrame:
    """Features by absolute weight (intercept left out), descending, then name."""
    pairs = model_row.select(F.inline(F.arrays_zip(
        F.col("feature_names").alias("feature"),
        F.slice("weights", 2, F.size("feature_names")).alias("weight"))))
    order = [F.abs(F.col("weight")).desc(), F.col("feature").asc()]
    top = pairs.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "feature", "weight", F.abs("weight").alias("abs_weight"))
