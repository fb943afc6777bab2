"""Jobs for the people who review alerts: uploads, the filtered page, queues, coverage and evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.operators import arrivals
from hostwatch.operators import events as E
from hostwatch.operators import graph as G
from hostwatch.operators import reports as R
from hostwatch.operators import sessions as S
from hostwatch.operators import split as SP
from hostwatch.plans import common as C
from hostwatch.plans import detection as D
from hostwatch.sources import replay_csv as RC
from hostwatch.sources import tables as T

GRAPH_MODEL_NAME = "graph_session"


def analyse_upload(lines: DataFrame, seed: int = SP.DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Check uploaded CSV files, fit the detector on their training hosts and score every session.

    ``lines`` are those of ``replay_csv.folder_lines``. Columns go by each file's own header, so files may differ in order
    and have more of them. Files that miss required columns, and rejected lines, are reported in the run folder. An upload with too
    few sessions, hosts or labels is refused before anything is fitted.
    """
    spark = lines.sparkSession
    run = C.run_dir(spark, "upload_analysis", out_dir)
    RC.required_columns_check(lines).where("not ok").write.mode("overwrite").parquet(f"{run}/incomplete_files")
    good, quarantine, _ = RC.parse_replay(lines)
    quarantine.write.mode("overwrite").parquet(f"{run}/quarantine")
    columns = [c for c in good.columns if c not in ("event_id", "file_name", "line_no")]
    first = good.groupBy("event_id").agg(F.min_by(F.struct(*columns), F.struct("file_name", "line_no")).alias("e")).select("event_id", "e.*")
    events = C.materialize(first.withColumn("session_id", F.nullif("session_id", F.lit(""))), "events", run)
    failed = [r["check"] for r in R.upload_sufficiency_check(events).where("not pass").collect()]  # at most a row per check
    if failed:
        raise D.InsufficientDataError(f"upload refused, not enough: {', '.join(sorted(failed))}")
    sessions = C.materialize(S.session_features_from_events(events.where("session_id is not null")), "sessions", run)
    return D.fit_and_score(sessions, run, seed).select(
        "session_id", "host_id", "scenario", "label", "event_count", "rule_risk", "is_test", "ml_score", "alert")


def csv_upload_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return analyse_upload(T.replay_lines(spark, root))


def analyst_view_job(spark: SparkSession, root: str, scenarios: list[str] | None = ("benign", "keychain_theft", "bulk_upload"),
                     hosts: list[str] | None = None, threshold: float = 0.70) -> DataFrame:
    return R.analyst_view(C.scored_sessions(spark, root), scenarios, hosts, threshold)


def detector_queue(spark: SparkSession, root: str, model_id: int | None = None, threshold: float = 0.5, limit: int = 20) -> DataFrame:
    """The sessions to look at first by the detector's score."""
    return R.ranked_queue(C.scored_sessions(spark, root, model_id), threshold, limit, "ml_score")


def technique_coverage(spark: SparkSession, root: str) -> DataFrame:
    events = E.session_events(T.host_events(spark, root), ["scenario", "mitre_technique"])
    return R.technique_coverage(events, T.scenario_catalog(spark, root), C.scored_sessions(spark, root))


def stream_late_drop_report(spark: SparkSession, root: str) -> DataFrame:
    """What each watermark delay would have cost on the telemetry at hand."""
    return arrivals.late_drops(T.host_events(spark, root))


def alert_evidence_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keep the provenance subgraph of every alerted session with the evidence behind each relation.

    The table is written as a whole below the run folder, so a rerun to the same folder replaces it and adds nothing twice.
    """
    run = C.run_dir(spark, "alert_evidence", out_dir)
    model = C.choose_model(spark, root, model_name=GRAPH_MODEL_NAME)
    alerts = C.scored_sessions(spark, root, model["model_id"]).where("alert").select("session_id", "score")
    events = E.session_events(T.host_events(spark, root), [*G.EDGE_INPUT_COLUMNS, "mitre_technique"])
    return C.materialize(G.edge_evidence(events, alerts), "evidence", run)
