"""Properties every run must keep: split disjointness, grain, ranges, partition invariance, odd rows."""

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from hostwatch.plans import detection, events, graph, privacy
from hostwatch.sources import replay_csv


def test_host_split_keeps_hosts_on_one_side(spark, sf001):
    split = detection.host_split(spark, sf001)
    sides = split.groupBy("host_id").agg(F.countDistinct("is_test").alias("sides"))
    assert sides.where("sides > 1").count() == 0
    assert split.where("is_test").count() > 0 and split.where("NOT is_test").count() > 0
    hosts = split.select("host_id").distinct().count()
    test_hosts = split.where("is_test").select("host_id").distinct().count()
    assert test_hosts == max(1, round(0.30 * hosts))


def test_split_summary_law(spark, sf001):
    rows = {r["is_test"]: r for r in detection.split_summary(spark, sf001).collect()}
    all_hosts = rows[True]["hosts"] + rows[False]["hosts"]
    assert rows[True]["hosts"] == max(1, round(0.30 * all_hosts))
    assert all(0.0 <= r["attack_rate"] <= 1.0 for r in rows.values())


def test_session_grain_and_risk_range(spark, sf001):
    s = events.session_features(spark, sf001)
    assert s.count() == s.select("session_id").distinct().count()
    lo, hi = s.agg(F.min("rule_risk"), F.max("rule_risk")).first()
    assert 0.0 <= lo <= hi <= 100.0


def test_csv_fields_respect_quotes(spark):
    # Made-up line for the test: a quoted comma and doubled quotes inside a field.
    df = spark.createDataFrame([('a,"b,c","say ""hi""",',)], "line string")
    fields = df.select(replay_csv.split_fields(F.col("line")).alias("f")).first()["f"]
    assert fields == ["a", "b,c", 'say "hi"', ""]


def test_privacy_output_holds_no_raw_values(spark, sf001):
    audit = privacy.leak_audit(spark, sf001).collect()
    assert audit and all(r["leaking_rows"] == 0 for r in audit)


def test_tokens_are_deterministic(spark, sf001):
    a = spark_rows(privacy.sensor_privacy_job(spark, sf001))
    b = spark_rows(privacy.sensor_privacy_job(spark, sf001))
    assert not diff(a, b)


ODD_QUERIES = [
    events.session_features, events.investigation_queue, events.coverage_profile, events.event_mix,
    events.bounded_evidence, events.telemetry_profile_job, events.event_ingest_job,
    detection.logistic_scores, detection.threshold_sweep, detection.psi_by_feature, detection.robust_anomaly,
    graph.graph_features, graph.windowed_graph_features,
    privacy.sensor_privacy_job, privacy.replay_csv_ingest,
]


@pytest.mark.parametrize("fn", ODD_QUERIES, ids=lambda f: f.__name__)
def test_queries_run_on_odd_rows(spark, odd, fn):
    df = fn(spark, odd)
    df.collect()
    assert df.columns
