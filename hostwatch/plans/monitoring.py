"""Jobs that watch detectors and telemetry over time: turning points, equal review budgets, weekly drift, graph growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.functions import expressions as X
from hostwatch.operators import anomaly as A
from hostwatch.operators import drift as D
from hostwatch.operators import events as E
from hostwatch.operators import graph as G
from hostwatch.operators import logistic as L
from hostwatch.operators import ranking
from hostwatch.operators import reports as R
from hostwatch.operators import sessions as S
from hostwatch.operators import split as SP
from hostwatch.plans import common as C
from hostwatch.plans import detection as DT
from hostwatch.sources import tables as T

BASELINE = "baseline"
MOST_DRIFT = 0.25
STABLE, PRODUCT_CHANGE, COMPROMISE = "stable", "product change", "compromise"


class RetrainingRefused(RuntimeError):
    """The latest telemetry has drifted in a way that a product change does not explain."""


def turning_points(per_event: DataFrame, model: L.LogisticModel, threshold: float = 0.5) -> DataFrame:
    """How each event of an alerted session moved the score, and the ``turning`` event that made it an alert for good.

    A session is alerted if the ``score`` after its last event reaches the threshold.
    """
    order = Window.partitionBy("session_id").orderBy("position")
    whole = Window.partitionBy("session_id")
    scored = S.running_sessions(per_event).select("session_id", "position", "event_id", model.score().alias("score"))
    quiet = F.max(F.when(F.col("score") < threshold, F.col("position"))).over(whole)
    found = scored.select("*", F.lag("event_id").over(order).alias("previous_event_id"), F.lag("score").over(order).alias("_before"),
                          F.coalesce(quiet, F.lit(0)).alias("_quiet"), F.max("position").over(whole).alias("_last"))
    return found.where("_quiet < _last").select(
        "session_id", "position", "event_id", "previous_event_id", "score", F.round(F.col("score") - F.col("_before"), 9).alias("change"),
        (F.col("position") == F.col("_quiet") + 1).alias("turning"))


def alert_turning_point_job(spark: SparkSession, root: str, threshold: float = 0.95, model_id: int | None = None) -> DataFrame:
    """Turning points of the sessions that the frozen detector is surest about."""
    row = C.choose_model(spark, root, model_id)
    if C.needs_graph(row):
        raise ValueError("a detector on graph features has no score for part of a session")
    events = E.session_events(C.raw_events(spark, root), S.SESSION_INPUT_COLUMNS)
    return turning_points(events, L.LogisticModel.from_row(row), threshold)


def host_graph_growth_job(spark: SparkSession, root: str, keep: int = 7) -> DataFrame:
    """Size of every host's provenance graph per day while edges not seen for ``keep`` days are pruned."""
    if keep < 1:
        raise ValueError("edges are kept for one day at least")
    columns = ["timestamp", "host_id", "parent_process", "process", "event_type", "target", "relation"]
    events = C.unique_events(spark, root, columns).withColumn("day", X.utc_day("timestamp"))
    last = C.raw_events(spark, root).select(F.max(X.utc_day("timestamp"))).scalar()
    return G.graph_growth(events, last, keep)


def daily_reviews(ranked: DataFrame, percent: int = 14) -> DataFrame:
    """The sessions that each ``detector`` has reviewed: every day the first ``percent`` of all by ``value``, one at least.

    ``ranked`` has a row per detector and session with ``day`` and ``label``. Values equal to nine decimals go by session id.
    """
    rows = ranked.withColumn("value", F.round("value", 9))
    sizes = rows.groupBy("detector", "day").agg(F.greatest(F.lit(1), F.floor(F.count("*") * percent / 100)).alias("budget"))
    placed = ranking.ordinal_rank(rows, [F.desc("value"), F.asc("session_id")], group=["detector", "day"])
    # A row per detector and day, however many sessions a day has.
    return placed.join(F.broadcast(sizes), ["detector", "day"]).where("rank <= budget").select("detector", "day", "rank", "session_id", "value", "label")


def equal_budget_job(spark: SparkSession, root: str, percent: int = 14, out_dir: str | None = None) -> DataFrame:
    """Which frozen detectors find more attacks than the anomaly baseline if all have equally many sessions reviewed a day.

    The daily lists of sessions to review are written below the run folder.
    """
    run = C.run_dir(spark, "equal_budget", out_dir)
    models = T.detector_models(spark, root)
    sessions = C.materialize(C.sessions(spark, root), "sessions", run)
    days = sessions.select("session_id", X.utc_day("timestamp").alias("day"))
    table = sessions
    if not models.where(F.arrays_overlap("feature_names", F.array(*map(F.lit, schema.GRAPH_FEATURES)))).isEmpty():
        table = G.with_graph_features(sessions, C.graph_table(spark, root))
    scored = L.score_with_models(table, models).select(F.col("model_id").cast("string").alias("detector"), "session_id", "label", F.col("z").alias("value"))
    plain = A.robust_anomaly(sessions, schema.MODEL_FEATURES).select(F.lit(BASELINE).alias("detector"), "session_id", "label", F.col("anomaly_score").alias("value"))
    ranked = C.materialize(scored.union(plain).join(days, "session_id"), "scored", run)
    reviews = C.materialize(daily_reviews(ranked, percent), "reviews", run)
    attacks = sessions.select(F.greatest(F.count_if(F.col("label") == 1), F.lit(1))).scalar()
    caught = reviews.groupBy("detector").agg(F.count("*").alias("reviewed"), F.count_if(F.col("label") == 1).alias("caught"))
    baseline = caught.where(F.col("detector") == BASELINE).select("caught").scalar()
    return caught.select("detector", "reviewed", "caught", (F.col("caught") / F.col("reviewed")).alias("precision"),
                         (F.col("caught") / attacks).alias("recall"), (F.col("caught") > baseline).alias("beats_baseline"))


def weekly_drift(sessions: DataFrame, bins: int = 10) -> DataFrame:
    """Drift of each model feature in every week since the first, and whether benign sessions alone explain it.

    Weeks begin on Monday, UTC. ``sessions`` is read several times, so it should be a written table.
    """
    day = X.utc_day("timestamp")
    weekly = sessions.withColumn("week", F.date_sub(day, F.weekday(day)))
    first = weekly.select(F.min("week")).scalar()
    benign = F.when(F.col("label") == 0, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    values = R.unpivot_features(weekly, schema.MODEL_FEATURES, ["week", "label"]).withColumn("benign", F.explode(benign))
    found = D.psi_by_period(values, "week", first, ["benign", "feature"], bins)
    one = lambda wanted: F.round(F.max(F.when(F.col("benign") == wanted, F.col("psi"))), 9)
    table = found.groupBy("week", "feature").agg(one(False).alias("psi"), one(True).alias("psi_benign"))
    verdict = F.when(F.col("psi") <= MOST_DRIFT, STABLE).when(F.col("psi_benign") > MOST_DRIFT, PRODUCT_CHANGE).otherwise(COMPROMISE)
    return table.withColumn("verdict", verdict)


def check_retraining(drift: DataFrame) -> None:
    """Raise ``RetrainingRefused`` if the latest week of ``weekly_drift`` looks like a compromise."""
    latest = drift.where(F.col("week") == drift.select(F.max("week")).scalar()).where(F.col("verdict") == COMPROMISE)
    features = sorted(r["feature"] for r in latest.select("feature").collect())  # a row per model feature at most
    if features:
        raise RetrainingRefused(f"not explained by benign sessions: {', '.join(features)}")


def retrained_detector(sessions: DataFrame, drift: DataFrame, seed: int = SP.DEFAULT_SEED) -> L.LogisticModel:
    """A detector fitted anew on the training hosts, unless the latest drift forbids it."""
    check_retraining(drift)
    return DT.split_and_fit(sessions, schema.MODEL_FEATURES, seed)[1]


def drift_monitor_job(spark: SparkSession, root: str, bins: int = 10, out_dir: str | None = None) -> DataFrame:
    """Write the weekly drift table, by which ``retrained_detector`` decides."""
    run = C.run_dir(spark, "drift_monitor", out_dir)
    return C.materialize(weekly_drift(C.materialize(C.sessions(spark, root), "sessions", run), bins), "drift", run)
