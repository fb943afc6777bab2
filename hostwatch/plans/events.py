"""Jobs over the event and session tables: enrichment, profiles, reports, what-ifs and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.operators import events as E
from hostwatch.operators import evidence as V
from hostwatch.operators import reports as R
from hostwatch.operators import stress as ST
from hostwatch.plans import common as C
from hostwatch.sources import export as X
from hostwatch.sources import ingest as I
from hostwatch.sources import tables as T


def session_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The session table, written under the run folder."""
    run = C.run_dir(spark, "session_features", out_dir)
    return C.materialize(C.sessions(spark, root), "sessions", run)


def process_rarity(spark: SparkSession, root: str) -> DataFrame:
    return E.process_rarity(C.unique_events(spark, root, ["process"]))


def parent_process_rederive(spark: SparkSession, root: str) -> DataFrame:
    per_event = E.session_events(C.raw_events(spark, root), ["step", "process"])
    return E.parent_process_rederive(per_event)


def command_risk_score(spark: SparkSession, root: str) -> DataFrame:
    return E.command_risk_score(C.unique_events(spark, root, [*schema.FLAG_COLUMNS, "command_risk"]))


def relation_lookup(spark: SparkSession, root: str) -> DataFrame:
    return E.relation_lookup(C.unique_events(spark, root, ["event_type", "relation"]))


def investigation_queue(spark: SparkSession, root: str, threshold: float = 0.5, limit: int = 20) -> DataFrame:
    return R.investigation_queue(C.sessions(spark, root), threshold, limit)


def coverage_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.coverage_profile(C.raw_events(spark, root))


def scenario_session_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.scenario_session_counts(C.raw_events(spark, root))


def event_mix(spark: SparkSession, root: str) -> DataFrame:
    return R.event_mix(C.unique_events(spark, root, ["scenario", "event_type"]))


def signal_matrix(spark: SparkSession, root: str) -> DataFrame:
    return R.signal_matrix(C.unique_events(spark, root, ["scenario", *schema.BEHAVIOUR_FLAGS]), T.scenario_catalog(spark, root))


def hourly_volume(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    return R.hourly_volume(C.unique_events(spark, root, ["timestamp", "label"]), hours)


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.feature_summary(C.sessions(spark, root), [*schema.MODEL_FEATURES, "rule_risk"])


def feature_variability(spark: SparkSession, root: str) -> DataFrame:
    return R.feature_variability(C.sessions(spark, root), schema.MODEL_FEATURES)


def score_histogram(spark: SparkSession, root: str, bins: int = 16) -> DataFrame:
    return R.score_histogram(C.sessions(spark, root), "rule_risk", bins)


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return R.filter_options(C.sessions(spark, root))


def _largest_scenario_and_host(sessions: DataFrame) -> tuple[list[str], list[str]]:
    """Default filter choice: the most frequent attack scenario and the three busiest hosts (top-k)."""
    sc = (sessions.where(F.col("label") == 1).groupBy("scenario").count()
          .orderBy(F.col("count").desc(), "scenario").limit(1).collect())
    hosts = sessions.groupBy("host_id").count().orderBy(F.col("count").desc(), "host_id").limit(3).collect()
    return [r["scenario"] for r in sc], [r["host_id"] for r in hosts]


def filtered_sessions(spark: SparkSession, root: str, scenarios: list[str] | None = None,
                      hosts: list[str] | None = None) -> DataFrame:
    sess = C.sessions(spark, root)
    if scenarios is None or hosts is None:
        d_sc, d_h = _largest_scenario_and_host(sess)
        scenarios = d_sc if scenarios is None else scenarios
        hosts = d_h if hosts is None else hosts
    return R.filtered_sessions(sess, scenarios, hosts)


def _riskiest_session(sessions: DataFrame) -> str | None:
    top = sessions.orderBy(F.col("rule_risk").desc(), F.col("session_id").asc()).limit(1).collect()
    return top[0]["session_id"] if top else None


def session_evidence(spark: SparkSession, root: str, session_id: str | None = None) -> DataFrame:
    if session_id is None:
        session_id = _riskiest_session(C.sessions(spark, root))
    return R.session_evidence(C.events_of_session(spark, root, session_id, R.EVIDENCE_COLUMNS), session_id)


def top_candidate_session(spark: SparkSession, root: str, scenario: str = "dropper_run") -> DataFrame:
    return R.top_candidate_session(C.sessions(spark, root), scenario)


def upload_sufficiency_check(spark: SparkSession, root: str) -> DataFrame:
    return R.upload_sufficiency_check(C.raw_events(spark, root))


def telemetry_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return R.telemetry_profile(C.raw_events(spark, root), T.scenario_catalog(spark, root))


def late_arrival_report(spark: SparkSession, root: str, delay_minutes: float = 10.0) -> DataFrame:
    return R.late_arrival_report(C.unique_events(spark, root, ["timestamp"]), delay_minutes)


def bounded_evidence(spark: SparkSession, root: str, n: int = 256, policy: str = "drop_newest") -> DataFrame:
    return V.bounded_evidence(C.unique_events(spark, root, ["host_id", "timestamp"]), n=n, policy=policy)


def concept_drift_events(spark: SparkSession, root: str, share: float = ST.DRIFT_SHARE,
                         seed: int = ST.DRIFT_SEED) -> DataFrame:
    drifted = ST.concept_drift_events(C.unique_events(spark, root, [
        "session_id", "step", "label", "process", "signed", "notarized", "command_risk", "bytes_out"]), share, seed)
    return drifted.select("event_id", "session_id", "step", "label", "drifted", "process", "signed",
                          "notarized", "command_risk", "bytes_out")


def mimicry_events(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    mimic = ST.mimicry_events(C.unique_events(spark, root, [
        "label", "step", "process", *schema.FLAG_COLUMNS, "command_risk", "file_write_count", "bytes_out"]), names)
    return mimic.select("event_id", "label", "mimicked", "step", "process", "signed", "notarized",
                        "gatekeeper_bypass", "network_beacon", "command_risk", "file_write_count", "bytes_out")


def events_csv_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated events as CSV and return the read-back rows."""
    run = C.run_dir(spark, "events_csv_export", out_dir)
    path = f"{run}/csv"
    X.write_events_csv(C.unique_events(spark, root), path)
    back = X.read_events_csv(spark, path)
    return back.select("event_id", "timestamp", "host_id", "session_id", "process", "target", "bytes_out",
                       "command_risk", "label")


def event_ingest_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    run = C.run_dir(spark, "event_ingest", out_dir)
    clean, _ = I.event_ingest(C.raw_events(spark, root), run)
    return clean
