"""Provenance-graph jobs: edges, features, windowed features, degree ranking and the graph detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.operators import graph as G
from hostwatch.operators import metrics as M
from hostwatch.operators import reports as R
from hostwatch.operators import split as SP
from hostwatch.plans import common as C
from hostwatch.plans import detection as DT
from hostwatch.plans import events as EV


def provenance_edges(spark: SparkSession, root: str, session_ids: list[str] | None = None) -> DataFrame:
    edges = G.provenance_edges(C.session_graph_events(spark, root), session_ids)
    return edges.select("session_id", "source", "target", "relation", "source_type", "target_type", "timestamp", "label")


def graph_features(spark: SparkSession, root: str) -> DataFrame:
    return C.graph_table(spark, root)


def windowed_graph_features(spark: SparkSession, root: str, length_minutes: int = 10,
                            slide_minutes: int = 5) -> DataFrame:
    edges = G.provenance_edges(C.session_graph_events(spark, root))
    return G.windowed_graph_features(edges, length_minutes, slide_minutes)


def graph_degree(spark: SparkSession, root: str, session_id: str | None = None, limit: int = 10) -> DataFrame:
    if session_id is None:
        session_id = EV._riskiest_session(C.sessions(spark, root))
    edges = G.provenance_edges(C.events_of_session(spark, root, session_id, G.EDGE_INPUT_COLUMNS))
    return G.graph_degree(edges, limit)


def graph_means_by_label(spark: SparkSession, root: str) -> DataFrame:
    joined = G.with_graph_features(C.sessions(spark, root), C.graph_table(spark, root))
    return R.graph_means_by_label(joined)


def provenance_investigation_job(spark: SparkSession, root: str, scenario: str = "dropper_run",
                                 out_dir: str | None = None) -> DataFrame:
    """Riskiest session of a scenario: its evidence and edges are written, its top entities returned."""
    run = C.run_dir(spark, "provenance_investigation", out_dir)
    top = R.top_candidate_session(C.sessions(spark, root), scenario).collect()
    cols = "rank int, session_id string, node string, node_type string, outgoing bigint, incoming bigint, degree bigint"
    if not top:
        return spark.createDataFrame([], cols)
    sid = top[0]["session_id"]
    R.session_evidence(C.events_of_session(spark, root, sid, R.EVIDENCE_COLUMNS), sid).write.mode("overwrite").parquet(f"{run}/evidence")
    edges = C.materialize(G.provenance_edges(C.events_of_session(spark, root, sid, G.EDGE_INPUT_COLUMNS)), "edges", run)
    deg = G.graph_degree(edges, 10)
    return deg.select("rank", F.lit(sid).alias("session_id"), "node", "node_type", "outgoing", "incoming", "degree")


GRAPH_MODEL_FEATURES = [*schema.MODEL_FEATURES, *schema.GRAPH_FEATURES]


def graph_detection_job(spark: SparkSession, root: str, seed: int = SP.DEFAULT_SEED,
                        out_dir: str | None = None) -> DataFrame:
    """Flat vs graph-augmented detectors fitted on training hosts, compared on test hosts."""
    run = C.run_dir(spark, "graph_detection", out_dir)
    joined = G.with_graph_features(C.sessions(spark, root), C.graph_table(spark, root))
    table = C.materialize(joined, "sessions_with_graph", run)
    DT.check_trainable(table)
    split = C.materialize(SP.host_split(table, seed=seed), "split", run)
    train = split.where(~F.col("is_test"))
    flat = DT.fit_logistic(train, schema.MODEL_FEATURES)
    graph = DT.fit_logistic(train, GRAPH_MODEL_FEATURES)
    flat.to_frame(spark).withColumn("model", F.lit("flat")).unionByName(
        graph.to_frame(spark).withColumn("model", F.lit("graph"))).write.mode("overwrite").parquet(f"{run}/models")
    test = split.where(F.col("is_test")).select(
        "session_id", "scenario", "label", "rule_risk",
        F.inline(F.array(
            F.struct(F.lit("flat").alias("model"), flat.score().alias("score")),
            F.struct(F.lit("graph").alias("model"), graph.score().alias("score")))),
    ).withColumn("alert", F.col("score") >= F.lit(0.5))
    test = C.materialize(test, "test_scores", run)
    explain_queue_from(test.where(F.col("model") == "graph")).write.mode("overwrite").parquet(f"{run}/explain_queue")
    m = DT.holdout_metrics(test, group=["model"])
    return m.select("model", "precision", "recall", "f1", "average_precision", "alert_rate").orderBy("model")


def explain_queue_from(graph_test: DataFrame, limit: int = 12) -> DataFrame:
    order = [F.col("score").desc(), F.col("session_id").asc()]
    top = graph_test.orderBy(*order).limit(limit)
    reason = F.when(F.col("rule_risk") >= 50, F.lit("high transparent rule risk")).otherwise(
        F.lit("unusual provenance structure"))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "session_id", "scenario", "label", "rule_risk", F.col("score").alias("graph_score"), reason.alias("reason"))


def explain_queue(spark: SparkSession, root: str, seed: int = SP.DEFAULT_SEED) -> DataFrame:
    run = C.run_dir(spark, "graph_detection", None)
    graph_detection_job(spark, root, seed, run).collect()
    return spark.read.parquet(f"{run}/explain_queue")
