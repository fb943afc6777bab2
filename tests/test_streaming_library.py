"""Streaming jobs over small made-up event files written by the test."""

import datetime as dt
import tempfile

import pytest
from hostwatch.streaming import jobs as J

EVENT_COLUMNS = ("event_id string, timestamp timestamp, host_id string, session_id string, step int, "
                 "process string, signed int, notarized int, gatekeeper_bypass int, xprotect_detection int, "
                 "privilege_escalation int, persistence_write int, sensitive_access int, network_beacon int, "
                 "file_write_count bigint, bytes_out bigint, label int, received_at timestamp")

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


def event(eid, minutes, session, received_minutes=None, host="host-a", beacon=0, bytes_out=10, label=0):
    """A made-up event row; times are minutes after T0."""
    ts = T0 + dt.timedelta(minutes=minutes)
    rec = T0 + dt.timedelta(minutes=received_minutes if received_minutes is not None else minutes)
    return (eid, ts, host, session, 0, "Finder", 1, 1, 0, 0, 0, 0, 0, beacon, 0, bytes_out, label, rec)


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_file(spark, rows, landing):
    spark.createDataFrame(rows, EVENT_COLUMNS).coalesce(1).write.mode("append").parquet(landing)


def test_dedup_keeps_earliest_arrival_within_a_batch(spark):
    run = scratch()
    rows = [event("e1", 0, "s1", received_minutes=30), event("e1", 0, "s1", received_minutes=5),
            event("e2", 1, "s1")]
    write_file(spark, rows, f"{run}/landing")
    schema = spark.read.parquet(f"{run}/landing").schema
    J.dedup_job(spark, f"{run}/landing", schema, f"{run}/out", f"{run}/ck").awaitTermination()
    # A re-delivery in a later batch is dropped too, also after a restart.
    write_file(spark, [event("e1", 0, "s1", received_minutes=60)], f"{run}/landing")
    J.dedup_job(spark, f"{run}/landing", schema, f"{run}/out", f"{run}/ck").awaitTermination()
    rows = J.dedup_result(spark, f"{run}/out").collect()
    assert len(rows) == 2
    out = {r["event_id"]: r["received_at"] for r in rows}
    assert set(out) == {"e1", "e2"}
    assert out["e1"] == T0 + dt.timedelta(minutes=5)


def test_session_runs_split_on_ten_idle_minutes(spark):
    run = scratch()
    rows = [event("e1", 0, "s1", beacon=1), event("e2", 4, "s1", bytes_out=-1), event("e3", 30, "s1", label=1),
            event("e4", 2, "s2", host="host-b")]
    write_file(spark, rows, f"{run}/landing")
    # Made-up heartbeat without a session, a day later, so the watermark closes every run.
    beat = [("hb", T0 + dt.timedelta(days=3), None, None, None, None, None, None, None, None, None, None, None,
             None, None, None, None, T0 + dt.timedelta(days=3))]
    write_file(spark, beat, f"{run}/landing")
    write_file(spark, [tuple(x if i != 0 else "hb2" for i, x in enumerate(beat[0]))], f"{run}/landing")
    schema = spark.read.parquet(f"{run}/landing").schema
    J.session_runs_job(spark, f"{run}/landing", schema, f"{run}/table", f"{run}/ck").awaitTermination()
    got = J.session_runs_result(spark, f"{run}/table").orderBy("session_id", "run_start").collect()
    assert [(r["session_id"], r["event_count"]) for r in got] == [("s1", 2), ("s1", 1), ("s2", 1)]
    first = got[0]
    assert first["run_end"] == T0 + dt.timedelta(minutes=14)
    assert first["network_beacon_count"] == 1 and first["bytes_out"] == 10 and first["label"] == 0
    assert got[1]["label"] == 1 and got[2]["host_id"] == "host-b"


def test_bounded_evidence_stream_caps_state(spark):
    run = scratch()
    rows = [event(f"e{i}", i, "s1", received_minutes=i) for i in range(5)]
    write_file(spark, rows[:3], f"{run}/landing")
    write_file(spark, rows[3:], f"{run}/landing")
    schema = spark.read.parquet(f"{run}/landing").schema
    J.bounded_evidence_job(spark, f"{run}/landing", schema, f"{run}/table", f"{run}/ck", n=2,
                           policy="drop_oldest").awaitTermination()
    got = J.bounded_evidence_result(spark, f"{run}/table").orderBy("position").collect()
    assert [(r["event_id"], r["position"]) for r in got] == [("e3", 4), ("e4", 5)]
    assert {(r["dropped"], r["high_water"]) for r in got} == {(3, 2)}


def test_window_risk_is_passed_on_while_the_session_runs(spark):
    run = scratch()
    common = spark.createDataFrame([("Finder", True)], "process string, _common boolean")
    for rows in ([event("e1", 1, "s1", beacon=1), event("e2", 7, "s1", beacon=1)], [event("e3", 200, "s1")], [event("e4", 201, "s1")]):
        write_file(spark, rows, f"{run}/landing")
    schema = spark.read.parquet(f"{run}/landing").schema
    J.window_risk_job(spark, f"{run}/landing", schema, common, f"{run}/table", f"{run}/ck", delay="10 minutes").awaitTermination()
    got = J.window_risk_result(spark, f"{run}/table").orderBy("window_start").collect()
    minutes = [(r.window_start - T0).total_seconds() / 60 for r in got]
    assert list(zip(minutes, (r.event_count for r in got), (r.rule_risk for r in got)))[:3] == [(-5, 1, 9.0), (0, 2, 18.0), (5, 1, 9.0)]


SENSOR_ROW = dict(event_id="raw-event-1", host_id="mbp-alice", user_hash="alice", session_id="raw-session-1", step=0, parent_process="/sbin/launchd",
                  process="/Applications/Mail.app/Mail", event_type="exec", target="/Users/alice/x", signed=True, notarized=True, gatekeeper_bypass=False,
                  xprotect_detection=False, privilege_escalation=False, persistence_write=False, sensitive_access=False, network_beacon=True,
                  file_write_count=0, bytes_out=5, command_risk=0.1, scenario="benign", mitre_technique="", label=0, data_source="es-sensor")


def sensor_stream(spark, run, rows):
    """Made-up sensor records, the changes to ``SENSOR_ROW`` given, and the schema of the landing folder."""
    schema = ", ".join(f"{c} {'boolean' if isinstance(v, bool) else 'bigint' if c in ('file_write_count', 'bytes_out') else 'int' if isinstance(v, int) else 'double' if isinstance(v, float) else 'string'}"
                       for c, v in SENSOR_ROW.items()) + ", timestamp string"
    for row in rows:
        spark.createDataFrame([tuple({**SENSOR_ROW, **row}.values())], schema).write.mode("append").parquet(f"{run}/landing")
    return spark.read.parquet(f"{run}/landing").schema


def test_private_events_hold_no_raw_value_and_quarantine_bad_times(spark):
    run, salt = scratch(), "made-up-salt-for-this-test"
    schema = sensor_stream(spark, run, [{"timestamp": "2026-03-02T09:00:00Z"}, {"timestamp": "yesterday", "event_id": "raw-event-2"}])
    J.private_events_job(spark, f"{run}/landing", schema, salt, f"{run}/events", f"{run}/ck").awaitTermination()
    good, bad = (spark.read.parquet(J.private_events_path(f"{run}/events", parsed)).collect() for parsed in (True, False))
    assert len(good) == len(bad) == 1 and bad[0].time_text == "yesterday" and good[0].process == "Mail"
    assert not any(raw in str(row) for row in good + bad for raw in ("alice", "raw-event", "raw-session"))
    with pytest.raises(ValueError):
        J.private_events_job(spark, f"{run}/nowhere", schema, "short", f"{run}/events", f"{run}/ck2")


def test_evidence_runs_each_batch_once(spark, monkeypatch):
    run, plans, merge = tempfile.mkdtemp(prefix="run-", dir="/tmp"), [], J.O.merge_evidence
    events = spark.createDataFrame([("e1", "h", dt.datetime(2026, 1, 1)), ("e2", "h", dt.datetime(2026, 1, 2))], "event_id string, host_id string, received_at timestamp")
    events.coalesce(1).write.parquet(f"{run}/landing")

    def noted(old, new, *rest):
        plans.append(new._jdf.queryExecution().analyzed().toString())
        return merge(old, new, *rest)

    monkeypatch.setattr(J.O, "merge_evidence", noted)
    J.bounded_evidence_job(spark, f"{run}/landing", events.schema, f"{run}/table", f"{run}/live").awaitTermination()
    assert plans and not any("Aggregate" in p for p in plans)
    assert {(r["event_id"], r["position"]) for r in J.bounded_evidence_result(spark, f"{run}/table").collect()} == {("e1", 1), ("e2", 2)}
