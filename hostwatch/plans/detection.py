"""Detector jobs: frozen scoring, host split, logistic fit, holdout metrics, anomaly, drift and gates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.operators import anomaly as A
from hostwatch.operators import drift as D
from hostwatch.operators import events as E
from hostwatch.operators import graph as G
from hostwatch.operators import logistic as L
from hostwatch.operators import metrics as M
from hostwatch.operators import reports as R
from hostwatch.operators import split as SP
from hostwatch.operators import stress as ST
from hostwatch.operators.logistic import LogisticModel, fit_logistic
from hostwatch.plans import common as C
from hostwatch.operators import sessions as S
from hostwatch.sources import tables as T

MIN_SESSIONS = 20
# Event columns that hold raw target or command text; no table of a release may have them.
CONTENT_COLUMNS = ("target", "command", "command_line", "process", "parent_process")


class InsufficientDataError(ValueError):
    pass


# ---- frozen detectors -------------------------------------------------------------------------

def logistic_scores(spark: SparkSession, root: str, model_id: int | None = None) -> DataFrame:
    return C.scored_sessions(spark, root, model_id).select("session_id", "model_id", "score", "alert")


def alert_rate_by_scenario(spark: SparkSession, root: str) -> DataFrame:
    return R.alert_rate_by_scenario(C.scored_sessions(spark, root))


def mean_score_by_scenario(spark: SparkSession, root: str) -> DataFrame:
    return R.mean_score_by_scenario(C.scored_sessions(spark, root))


def recall_by_scenario(spark: SparkSession, root: str) -> DataFrame:
    return R.recall_by_scenario(C.scored_sessions(spark, root))


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.dashboard_kpis(C.scored_sessions(spark, root))


def hourly_scores(spark: SparkSession, root: str, hours: int = 36) -> DataFrame:
    return R.hourly_scores(C.scored_sessions(spark, root), hours)


def confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    m = M.confusion_metrics(C.scored_sessions(spark, root))
    return m.select("tp", "fp", "tn", "fn", "precision", "recall", "f1", "accuracy")


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return M.average_precision(C.scored_sessions(spark, root))


def threshold_sweep(spark: SparkSession, root: str, points: int = 61) -> DataFrame:
    return M.threshold_sweep(C.scored_sessions(spark, root), points)


def operating_point(spark: SparkSession, root: str, capacity: float = 0.20) -> DataFrame:
    return M.operating_point(M.threshold_sweep(C.scored_sessions(spark, root)), capacity)


def top_coefficients(spark: SparkSession, root: str, model_id: int | None = None, limit: int = 10) -> DataFrame:
    row = C.choose_model(spark, root, model_id)
    model = LogisticModel.from_row(row)
    return R.top_coefficients(model.to_frame(spark), limit)


def model_comparison(spark: SparkSession, root: str, seed: int = SP.DEFAULT_SEED) -> DataFrame:
    """Every frozen detector on the same held-out sessions, one metrics row per model."""
    models = T.detector_models(spark, root)
    base = C.reused(C.sessions(spark, root))
    if not models.where(F.arrays_overlap("feature_names", F.array(*map(F.lit, schema.GRAPH_FEATURES)))).isEmpty():
        base = G.with_graph_features(base, C.graph_table(spark, root))
    test = SP.host_split(base, seed=seed).where(F.col("is_test"))
    # Counts and ranks read the scores several times.
    long = C.reused(L.score_with_models(test, models).withColumn("alert", F.col("score") >= F.col("threshold")))
    metrics = M.confusion_metrics(long, group=["model_id"])
    ap = M.average_precision(long, group=["model_id"]).select("model_id", "average_precision")
    return models.select("model_id", "model_name", "version").join(metrics, on="model_id", how="left").join(ap, on="model_id", how="left").select(
        "model_id", "model_name", "version", "precision", "recall", "f1", "average_precision", "alert_rate")


# ---- host split and fitted detector -----------------------------------------------------------

def host_split(spark: SparkSession, root: str, fraction: float = SP.DEFAULT_TEST_FRACTION,
               seed: int = SP.DEFAULT_SEED) -> DataFrame:
    return SP.host_split(C.sessions(spark, root), fraction, seed).select("session_id", "host_id", "is_test")


def split_summary(spark: SparkSession, root: str, seed: int = SP.DEFAULT_SEED) -> DataFrame:
    return R.split_summary(SP.host_split(C.sessions(spark, root), seed=seed))


def check_trainable(sessions: DataFrame) -> None:
    row = sessions.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("host_id").alias("h"),
                       F.count_distinct("label").alias("l")).first()
    if row["n"] < MIN_SESSIONS or row["h"] < 2 or row["l"] < 2:
        raise InsufficientDataError(
            f"need >= {MIN_SESSIONS} sessions, 2 hosts and both labels (got {row['n']}, {row['h']}, {row['l']})")


def split_and_fit(sessions: DataFrame, features: list[str], seed: int = SP.DEFAULT_SEED) -> tuple[DataFrame, LogisticModel]:
    check_trainable(sessions)
    split = SP.host_split(sessions, seed=seed)
    model = fit_logistic(split.where(~F.col("is_test")), features)
    return split, model


def logistic_fit(spark: SparkSession, root: str, seed: int = SP.DEFAULT_SEED) -> DataFrame:
    _, model = split_and_fit(C.reused(C.sessions(spark, root)), schema.MODEL_FEATURES, seed)
    return model.to_frame(spark)


def holdout_metrics(scored_test: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Confusion metrics plus average precision (score column ``score``), optionally per group."""
    m = M.confusion_metrics(scored_test, group=group)
    ap = M.average_precision(scored_test, group=group)
    if group:
        return m.join(ap.select(*group, "average_precision"), on=group, how="left")
    return m.select("*", ap.select("average_precision").scalar().alias("average_precision"))


def session_scoring_job(spark: SparkSession, root: str, seed: int = SP.DEFAULT_SEED,
                        out_dir: str | None = None) -> DataFrame:
    """Sessions, host split, balanced logistic fit on training hosts, scores and holdout metrics."""
    run = C.run_dir(spark, "session_scoring", out_dir)
    scored = fit_and_score(C.materialize(C.sessions(spark, root), "sessions", run), run, seed)
    return scored.select("session_id", "host_id", "label", "rule_risk", "is_test", "ml_score", "alert")


def fit_and_score(sessions: DataFrame, run: str, seed: int = SP.DEFAULT_SEED) -> DataFrame:
    """Fit the detector on training hosts and score all ``sessions``; writes model, scores and holdout metrics below ``run``."""
    split, model = split_and_fit(sessions, schema.MODEL_FEATURES, seed)
    model.to_frame(sessions.sparkSession).write.mode("overwrite").parquet(f"{run}/model")
    scored = split.select("session_id", "host_id", "label", "rule_risk", "is_test", "scenario", "event_count",
                          *schema.MODEL_FEATURES, model.score().alias("ml_score"))
    scored = C.materialize(scored.withColumn("alert", F.col("ml_score") >= F.lit(0.5)), "scores", run)
    test = scored.where(F.col("is_test")).withColumnRenamed("ml_score", "score")
    holdout_metrics(test).write.mode("overwrite").parquet(f"{run}/holdout_metrics")
    return scored


def lift_checks(spark: SparkSession, root: str, seed: int = SP.DEFAULT_SEED) -> DataFrame:
    scored = session_scoring_job(spark, root, seed)
    test = scored.where(F.col("is_test")).withColumnRenamed("ml_score", "score")
    ap = M.average_precision(test).select("average_precision").scalar()
    share = test.select(F.avg((F.col("label") == 1).cast("double"))).scalar()
    recall = M.confusion_metrics(test).select("recall").scalar()
    out_range = test.select(F.avg(((F.col("score") < 0) | (F.col("score") > 1)).cast("double"))).scalar()
    overlap = scored.groupBy("host_id").agg(F.count_distinct("is_test").alias("_k")).where(
        F.col("_k") > 1).select(F.count(F.lit(1))).scalar()
    one = spark.range(1)
    return one.select(F.inline(F.array(
        F.struct(F.lit("ap_lift").alias("check"), (ap - share).alias("value"), ((ap - share) > 0.30).alias("pass")),
        F.struct(F.lit("recall").alias("check"), recall.alias("value"), (recall > 0.70).alias("pass")),
        F.struct(F.lit("score_range").alias("check"), out_range.alias("value"), (out_range == 0).alias("pass")),
        F.struct(F.lit("host_overlap").alias("check"), overlap.cast("double").alias("value"), (overlap == 0).alias("pass")),
    )))


# ---- anomaly ----------------------------------------------------------------------------------

def robust_anomaly(spark: SparkSession, root: str) -> DataFrame:
    return A.robust_anomaly(C.reused(C.sessions(spark, root)), schema.MODEL_FEATURES).select("session_id", "label", "anomaly_score")


def capacity_threshold(spark: SparkSession, root: str, q: float = 0.86) -> DataFrame:
    scores = A.robust_anomaly(C.reused(C.sessions(spark, root)), schema.MODEL_FEATURES)
    return M.capacity_threshold(scores, q, score="anomaly_score")


def projection_2d(spark: SparkSession, root: str) -> DataFrame:
    return A.projection_2d(C.reused(C.sessions(spark, root)), schema.MODEL_FEATURES)


def anomaly_detection_job(spark: SparkSession, root: str, seed: int = SP.DEFAULT_SEED, q: float = 0.86,
                          capacity: float = 0.20, out_dir: str | None = None) -> DataFrame:
    """Robust anomaly over all sessions, capacity threshold on test hosts, sweep and operating point."""
    run = C.run_dir(spark, "anomaly_detection", out_dir)
    sess = C.materialize(C.sessions(spark, root), "sessions", run)
    scored = SP.host_split(A.robust_anomaly(sess, schema.MODEL_FEATURES), seed=seed)
    scored = C.materialize(scored.select("session_id", "host_id", "label", "anomaly_score", "is_test"), "scores", run)
    test = scored.where(F.col("is_test"))
    cut = M.capacity_threshold(test, q, score="anomaly_score").select("threshold").scalar()
    out = scored.withColumn("alert", F.col("is_test") & (F.col("anomaly_score") >= cut))
    sweep = C.materialize(M.threshold_sweep(test, score="anomaly_score"), "threshold_sweep", run)
    M.operating_point(sweep, capacity).write.mode("overwrite").parquet(f"{run}/operating_point")
    R.split_summary(scored).write.mode("overwrite").parquet(f"{run}/split_summary")
    return out.select("session_id", "label", "anomaly_score", "is_test", F.coalesce("alert", F.lit(False)).alias("alert"))


# ---- drift and stress -------------------------------------------------------------------------

def _stressed_sessions(spark: SparkSession, root: str, stress: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Sessions of altered events; their deliveries are collapsed once, before the change."""
    events = C.unique_events(spark, root, ["session_id", "command_risk", *S.SESSION_INPUT_COLUMNS])
    return S.session_features_from_events(stress(events.where(F.col("session_id").isNotNull())))


def drifted_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _stressed_sessions(spark, root, ST.concept_drift_events)


def session_variants(spark: SparkSession, root: str, run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Written tables of the sessions as they are, after the software rollout and with mimicry.

    Deliveries are collapsed once for all three: what is done to an event does not depend on its other deliveries.
    """
    events = C.materialize(E.session_events(C.raw_events(spark, root), S.SESSION_INPUT_COLUMNS), "events", run)
    variants = {"baseline": events, "drift": ST.concept_drift_events(events), "mimicry": ST.mimicry_events(events)}
    return tuple(C.materialize(S.session_features_from_events(v), name, run) for name, v in variants.items())


def psi(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    ref = C.sessions(spark, root).select(F.col("rule_risk").alias("value"))
    cur = drifted_sessions(spark, root).select(F.col("rule_risk").alias("value"))
    return D.psi_bins(ref, cur, "value", bins)


def feature_psi(reference: DataFrame, current: DataFrame, bins: int = 10) -> DataFrame:
    ref = R.unpivot_features(reference, schema.MODEL_FEATURES)
    cur = R.unpivot_features(current, schema.MODEL_FEATURES)
    return D.psi_by_group(ref, cur, "value", bins, ["feature"]).orderBy(F.col("psi").desc(), F.col("feature").asc())


def psi_by_feature(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    return feature_psi(C.reused(C.sessions(spark, root)), C.reused(drifted_sessions(spark, root)), bins)


class MissingSessionError(ValueError):
    pass


def align(variant: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the variant's rows for the given session ids; a missing id is an error."""
    missing = ids.join(variant.select("session_id"), on="session_id", how="left_anti").limit(1).collect()
    if missing:
        raise MissingSessionError(f"session {missing[0]['session_id']} has no row in a stressed variant")
    return variant.join(ids, on="session_id", how="left_semi")


def variant_metrics(scored: DataFrame, variant: str) -> DataFrame:
    m = holdout_metrics(scored)
    return m.select(F.lit(variant).alias("variant"), "recall", "precision", "false_positive_rate",
                    "alert_rate", "average_precision")


def stress_comparison(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Baseline, drift and mimicry sessions scored by the default frozen detector, same session ids."""
    run = C.run_dir(spark, "stress_comparison", out_dir)
    base, drift, mimicry = session_variants(spark, root, run)
    ids = base.select("session_id")
    variants = {
        "baseline": base,
        "drift": align(drift, ids),
        "mimicry": align(mimicry, ids),
    }
    parts = [variant_metrics(C.scored_sessions(spark, root, base=v), k) for k, v in variants.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def robustness_release_job(spark: SparkSession, root: str, seed: int = SP.DEFAULT_SEED,
                           out_dir: str | None = None) -> DataFrame:
    """Frozen model from clean training hosts, stressed test sessions, feature drift, release gates."""
    run = C.run_dir(spark, "robustness_release", out_dir)
    base, drift_all, mimic_all = session_variants(spark, root, run)
    split, model = split_and_fit(base, schema.MODEL_FEATURES, seed)
    test_ids = C.materialize(split.where(F.col("is_test")).select("session_id"), "test_ids", run)

    def scored(df: DataFrame) -> DataFrame:
        return df.withColumn("score", model.score()).withColumn("alert", F.col("score") >= F.lit(0.5))

    variants = {
        "baseline": scored(align(base, test_ids)),
        "drift": scored(align(drift_all, test_ids)),
        "mimicry": scored(align(mimic_all, test_ids)),
    }
    metrics = None
    for k, v in variants.items():
        part = variant_metrics(v, k)
        metrics = part if metrics is None else metrics.unionByName(part)
    metrics = C.materialize(metrics, "variant_metrics", run)
    drift_psi = C.materialize(feature_psi(base, drift_all), "psi_by_feature", run)
    by_variant = {r["variant"]: r for r in metrics.collect()}
    max_psi = drift_psi.select(F.max("psi")).first()[0] or 0.0
    outputs = [base, drift_all, mimic_all, split, metrics, drift_psi]
    content = 0.0 if any(c in CONTENT_COLUMNS for o in outputs for c in o.columns) else 1.0
    gates = [
        ("baseline_recall", float(by_variant["baseline"]["recall"]), 0.80, ">="),
        ("mimicry_recall", float(by_variant["mimicry"]["recall"]), 0.65, ">="),
        ("drift_false_positive_rate", float(by_variant["drift"]["false_positive_rate"]), 0.08, "<="),
        ("max_feature_psi", float(max_psi), 0.25, "<="),
        ("no_content_columns", content, 1.0, ">="),
    ]
    rows = [(g, v, lim, (v >= lim) if op == ">=" else (v <= lim)) for g, v, lim, op in gates]
    table = spark.createDataFrame(rows, "gate string, value double, limit double, pass boolean")
    return C.materialize(table, "gates", run)
