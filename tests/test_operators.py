"""Operators on small made-up rows: lookups, re-derived columns, collapse, bounds and metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.functions import expressions as X
from hostwatch.operators import events as E
from hostwatch.operators import graph as G
from hostwatch.operators import graph_blocks as B
from hostwatch.operators import logistic as L
from hostwatch.operators import metrics as M


def test_relation_map_and_default(spark):
    df = spark.createDataFrame([(t,) for t in [*schema.KNOWN_EVENT_TYPES, "EXEC", "unknown", None]], "event_type string")
    got = {r["event_type"]: r["rel"] for r in df.select("event_type", X.relation_for("event_type").alias("rel")).collect()}
    assert got["exec"] == "executes" and got["network_connect"] == "connects"
    assert got["EXEC"] == schema.DEFAULT_RELATION and got["unknown"] == schema.DEFAULT_RELATION
    assert got[None] == schema.DEFAULT_RELATION


def test_bounds(spark):
    df = spark.createDataFrame([(-1, 1.7, 2), (5, -0.2, 0), (None, None, None)], "c bigint, r double, label int")
    rows = df.select(X.non_negative("c").alias("c"), X.clamp("r", 0.0, 1.0).alias("r"),
                     X.nonzero_label("label").alias("label")).collect()
    assert [tuple(r) for r in rows] == [(0, 1.0, 1), (5, 0.0, 0), (0, 0.0, None)]


def test_one_per_event_keeps_earliest_delivery(spark):
    t = dt.datetime(2026, 3, 2)
    rows = [("e1", "p", t + dt.timedelta(hours=2)), ("e1", "p", t), ("e1", "p", t), ("e2", "q", t)]
    df = spark.createDataFrame(rows, "event_id string, process string, received_at timestamp")
    got = {r["event_id"]: (r["received_at"], r["delivery_count"]) for r in E.one_per_event(df).collect()}
    assert got == {"e1": (t, 3), "e2": (t, 1)}


def test_parent_rederive_when_first_step_is_missing(spark):
    # Made-up session that lacks step 0 and repeats step 2.
    rows = [("e1", "s", 1, "a"), ("e2", "s", 2, "b"), ("e3", "s", 2, "c")]
    df = spark.createDataFrame(rows, "event_id string, session_id string, step int, process string")
    got = {r["event_id"]: r["parent_process"] for r in E.parent_process_rederive(df).collect()}
    assert got == {"e1": "launchd", "e2": "a", "e3": "b"}


def test_graph_self_loop_and_density(spark):
    t = dt.datetime(2026, 3, 2)
    edges = spark.createDataFrame(
        [("s", "process:a", "process:a", "spawns", t, 0), ("s", "process:a", "file:/x", "reads", t, 0)],
        "session_id string, source string, target string, relation string, timestamp timestamp, label int")
    row = G.graph_features(edges).first()
    assert row["graph_node_count"] == 2 and row["graph_edge_count"] == 2
    # Ordered pairs with weight: (a,a), (a,x), (x,a) out of 2 x 2.
    assert row["graph_density"] == 0.75
    deg = {r["node"]: (r["outgoing"], r["incoming"]) for r in G.graph_degree(edges).collect()}
    assert deg == {"process:a": (2, 1), "file:/x": (0, 1)}


def test_graph_rounds_cost_a_join_each_after_the_first(spark):
    edges = spark.createDataFrame([("s", "process:launchd", "process:Safari"), ("s", "process:Safari", "domain:d.example")],
                                  "session_id string, source string, target string")
    found = G.graph_features(edges)
    row = found.first()
    assert (row["graph_node_count"], row["graph_edge_count"]) == (3, 2)
    assert [round(row[c], 6) for c in ("process_influence", "file_influence", "domain_influence", "embedding_energy")] == [
        0.7525, 0.0, 0.413875, 0.746764]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 0


def test_graph_features_are_built_once_however_often_they_are_read(spark):
    edges = spark.createDataFrame([("s", "process:a", "file:b")], "session_id string, source string, target string")
    plan = G.graph_features(edges)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" not in plan and "Repartition" not in plan


def test_models_find_their_features_by_place(spark):
    sessions = spark.createDataFrame([("s", 1, 2.0, 5)], "session_id string, label int, a double, b int")
    models = spark.createDataFrame([(1, ["b", "a"], [0.5, 2.0, 3.0], [1.0, 0.0], [2.0, 1.0], 0.5), (2, ["c"], [0.5, 2.0], [0.0], [1.0], 0.5)],
                                   "model_id int, feature_names array<string>, weights array<double>, mean array<double>, scale array<double>, threshold double")
    found = L.score_with_models(sessions, models)
    assert {r["model_id"]: r["z"] for r in found.collect()} == {1: 0.5 + 2 * 2 + 3 * 2, 2: None}
    assert "map(" not in found._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("rounds", [1, 2, 3])
def test_large_graphs_give_what_blocks_of_graphs_give(spark, monkeypatch, rounds):
    kinds = ["process:p", "file:f", "domain:d"]
    rows = {(f"s{k % 3}", f"process:p{k * 7 % 5}", f"{kinds[k % 4 % 3]}{k % 6}", "reads" if k % 2 else "spawns") for k in range(60)}
    edges = spark.createDataFrame(sorted(rows), "session_id string, source string, target string, relation string")
    found = []
    for most in (200_000, 15, 0):
        monkeypatch.setattr(B, "BLOCK_EDGES", most)
        found.append([[round(x, 9) if isinstance(x, float) else x for x in r] for r in G.graph_features(edges, rounds=rounds).orderBy("session_id").collect()])
    assert len(found[0]) == 3 and found[0] == found[1] == found[2]


def test_blocks_end_between_graphs(spark, monkeypatch):
    edges = spark.createDataFrame([(f"s{k // 3:03}", "process:a", f"file:{k % 3}") for k in range(600)], "session_id string, source string, target string")
    monkeypatch.setattr(B, "BLOCK_EDGES", 4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        found = G.graph_features(edges).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == 200 and {(r["graph_node_count"], r["graph_edge_count"]) for r in found} == {(4, 3)}


def test_average_precision_by_hand(spark):
    rows = [("a", 0.9, 1), ("b", 0.8, 0), ("c", 0.7, 1), ("d", 0.1, 0)]
    df = spark.createDataFrame(rows, "session_id string, score double, label int")
    ap = M.average_precision(df).first()["average_precision"]
    assert abs(ap - (1.0 + 2.0 / 3.0) / 2.0) < 1e-12


def test_average_precision_without_positives(spark):
    df = spark.createDataFrame([("a", 0.9, 0)], "session_id string, score double, label int")
    assert M.average_precision(df).first()["average_precision"] == 0.0
