"""Values of jobs that have no reference SQL: worked examples, laws and odd input made up for the tests."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.operators import anomaly, drift
from hostwatch.operators.logistic import LogisticModel, fit_logistic, objective
from hostwatch.operators.metrics import average_precision
from hostwatch.operators.ranking import ordinal_rank, quantiles
from hostwatch.plans import common, detection, events, graph, privacy
from hostwatch.sources import export, replay_csv
from hostwatch.streaming import jobs as J
from test_streaming_library import event, scratch, write_file

HEADER = ",".join(schema.EVENT_COLUMNS)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_do_not_depend_on_the_plan(spark, reuse):
    old = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(20000).select("id", (F.col("id") % 3 == 0).alias("g"), F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id") % 97).alias("v")).repartition(7)
        table = rows.toPandas().sort_values(["g", "v", "id"])
        table["rank"] = table.groupby("g").cumcount() + 1
        table["id_cum"] = table.groupby("g")["id"].cumsum()
        found = ordinal_rank(rows, ["v", "id"], group=["g"], running=["id"]).toPandas().sort_values(["g", "v", "id"])
        assert (found[["id", "rank", "id_cum"]].values == table[["id", "rank", "id_cum"]].values).all()
        cuts = {(r.g, r.q): r.quantile for r in quantiles(rows, "v", [0.0, 0.5, 0.85, 0.991, 1.0], group=["g"]).collect()}
        for g, own in table.groupby("g"):
            assert [cuts[g, q] for q in (0.0, 0.5, 0.85, 0.991, 1.0)] == pytest.approx(np.quantile(own.v, [0.0, 0.5, 0.85, 0.991, 1.0]))
    finally:
        spark.conf.set("spark.sql.exchange.reuse", old)


def test_worked_examples(spark):
    scored = spark.createDataFrame([("a", 1, .9), ("b", 0, .8), ("c", 1, .7)], "session_id string, label int, score double")
    assert average_precision(scored).first().average_precision == pytest.approx(5 / 6)
    values = spark.createDataFrame([(0.0,)] * 4 + [(10.0,)], "x double")
    assert sorted(r.anomaly_score for r in anomaly.robust_anomaly(values, ["x"]).collect()) == pytest.approx([0, 0, 0, 0, 0.429895], abs=1e-6)
    bins = drift.psi_bins(spark.range(10).select(F.col("id").alias("value")), spark.range(3, 13).select(F.col("id").alias("value")), bins=5).orderBy("bin").collect()
    assert [r.reference_count for r in bins] == [2] * 5 and [r.current_count for r in bins] == [0, 1, 2, 2, 5]
    assert bins[0].psi == pytest.approx(0.487606, abs=1e-6)


def test_csv_keeps_every_value(spark, sf001):
    rows = common.unique_events(spark, sf001).select(*schema.EVENT_COLUMNS)
    path = f"{scratch()}/csv"
    export.write_events_csv(rows, path)
    strings = [c for c, kind in rows.dtypes if kind == "string"]
    plain = lambda df: df.select(*[F.coalesce(c, F.lit("")).alias(c) if c in strings else F.col(c) for c in schema.EVENT_COLUMNS])
    back, rows = plain(export.read_events_csv(spark, path)), plain(rows)
    assert back.count() == rows.count() and back.exceptAll(rows).count() == 0


def replay_line(**values):
    base = dict.fromkeys(schema.EVENT_COLUMNS, "x") | dict.fromkeys(["step", *schema.FLAG_COLUMNS, "label", "file_write_count", "bytes_out"], "1")
    return ",".join((base | {"command_risk": "0.5", "timestamp": "2026-03-02T10:00:00Z"} | values)[c] for c in schema.EVENT_COLUMNS)


def test_replay_takes_long_quotes_and_rejects_impossible_dates(spark):
    lines = [HEADER, replay_line(target='"' + '""' * 5000 + ',"'), replay_line(timestamp="2026-02-30T10:00:00Z"), replay_line(timestamp="2026-13-45T10:00:00Z"),
             replay_line(target='"a,""b"""', process='""') + "\r"]
    table = spark.createDataFrame([(k, "f", k + 1, line) for k, line in enumerate(lines)], "line_id bigint, file_name string, line_no int, line string")
    good, bad, _ = replay_csv.parse_replay(table)
    assert {r.line_no: r.target for r in good.collect()} == {2: '"' * 5000 + ",", 5: 'a,"b"'}
    assert {r.line_no: r.reason for r in bad.collect()} == {3: "bad_timestamp", 4: "bad_timestamp"}


def test_times_without_an_offset_are_utc(spark, sf001):
    want = privacy.normalised_to_analytics(spark, sf001).agg(F.count("*"), F.sum(F.unix_micros("timestamp"))).first()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert privacy.normalised_to_analytics(spark, sf001).agg(F.count("*"), F.sum(F.unix_micros("timestamp"))).first() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_scans_read_only_what_a_job_needs(spark, sf001):
    plan = events.hourly_volume(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "target#" not in plan.split("Relation")[0]
    one = common.events_of_session(spark, sf001, "s", ["timestamp"])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(session_id,s)" in one


def test_evidence_of_a_session_leaves_other_events_where_they_are(spark, sf001):
    one = common.events_of_session(spark, sf001, "s", ["timestamp"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in one and "SortMergeJoin" not in one


def test_stressed_sessions_equal_those_of_stressed_deliveries(spark, sf001, tmp_path):
    run = str(tmp_path / "run")
    base, drift, _ = detection.session_variants(spark, sf001, run)
    for found, want in ((base, common.sessions(spark, sf001)), (drift, detection.drifted_sessions(spark, sf001))):
        rounded = [t.select("session_id", "event_count", "bytes_out", F.round("rule_risk", 6), F.round("rare_process_ratio", 9)) for t in (found, want)]
        assert rounded[0].exceptAll(rounded[1]).count() == 0 and found.count() == want.count()
    assert "event_id" in spark.read.parquet(f"{run}/events").columns


def test_session_evidence_equals_a_filter_of_all_events(spark, sf001):
    found = events.session_evidence(spark, sf001).toPandas()
    session = events._riskiest_session(common.sessions(spark, sf001))
    whole = common.unique_events(spark, sf001).where(F.col("session_id") == session).toPandas().sort_values(["timestamp", "step", "event_id"])
    assert found.sort_values("seq").event_id.tolist() == whole.event_id.tolist()


def test_fitted_detector_is_at_its_optimum(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 2))
    y = (x[:, 0] - 0.5 * x[:, 1] + rng.normal(size=600) > 0.7).astype(int)
    data = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "label": y}))
    model = fit_logistic(data, ["a", "b"])
    best = objective(data, model)
    for k in range(3):
        for step in (-0.05, 0.05):
            weights = [w + step * (k == j) for j, w in enumerate(model.weights)]
            assert objective(data, LogisticModel(model.feature_names, weights, model.mean, model.scale)) > best - 1e-4


def test_models_as_rows_score_as_one_by_one(spark, sf001):
    found = {r.model_id: r for r in detection.model_comparison(spark, sf001).collect()}
    assert set(found) == {r.model_id for r in spark.read.parquet(f"{sf001}/detector_models.parquet").collect()}
    row = common.choose_model(spark, sf001)
    split = detection.SP.host_split(common.sessions(spark, sf001)).where("is_test")
    scored = split.withColumn("score", LogisticModel.from_row(row).score()).withColumn("alert", F.col("score") >= row.threshold)
    one = detection.holdout_metrics(scored).first()
    assert (found[row.model_id].recall, found[row.model_id].average_precision) == pytest.approx((one.recall, one.average_precision))


def test_mimicry_hides_attacks_from_the_fitted_detector(spark, sf001):
    gates = {r.gate: r for r in detection.robustness_release_job(spark, sf001).collect()}
    assert gates["mimicry_recall"].value <= gates["baseline_recall"].value
    assert gates["no_content_columns"].value == 1.0 and gates["no_content_columns"]["pass"]


def test_live_jobs_count_re_deliveries_once(spark):
    run = scratch()
    first = [event("e1", 0, "s", 5), event("e1", 0, "s", 3), event("e2", 1, "s", 4, label=1)]
    write_file(spark, first, f"{run}/landing")
    columns = spark.read.parquet(f"{run}/landing").schema
    hourly = lambda: J.hourly_volume_job(spark, f"{run}/landing", columns, f"{run}/hours", f"{run}/ck1").awaitTermination()
    evidence = lambda: J.bounded_evidence_job(spark, f"{run}/landing", columns, f"{run}/evidence", f"{run}/ck2", n=2).awaitTermination()
    hourly(), evidence()
    write_file(spark, [event("e1", 0, "s", 60), event("e3", 2, "s", 61)], f"{run}/landing")  # after a restart
    hourly(), evidence()
    hour = J.hourly_volume_result(spark, f"{run}/hours").first()
    assert (hour.events, hour.benign, hour.attack) == (3, 2, 1)
    kept = J.bounded_evidence_result(spark, f"{run}/evidence").orderBy("position").collect()
    assert [(r.event_id, r.position, r.dropped, r.high_water) for r in kept] == [("e1", 1, 1, 2), ("e2", 2, 1, 2)]


def test_graph_of_one_session(spark, sf001):
    degree = graph.graph_degree(spark, sf001).toPandas()
    assert (degree.degree == degree.outgoing + degree.incoming).all() and degree.degree.is_monotonic_decreasing
