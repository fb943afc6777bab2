"""The analysts' jobs against DuckDB, and uploads of CSV files that the tests write."""

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_result, spark_rows
from hostwatch import schema
from hostwatch.operators import reports as R
from hostwatch.plans import analyst_sql, analysts
from hostwatch.plans.common import scored_sessions, unique_events
from hostwatch.plans.detection import InsufficientDataError
from hostwatch.sources import replay_csv, tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(analyst_sql.ALL))
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    problems = diff(spark_rows(getattr(analysts, name)(spark, root)), duckdb_result(root, analyst_sql.ALL[name]))
    assert not problems, "\n".join(problems)


def test_view_of_no_sessions_has_no_rows(spark, sf001):
    scored = scored_sessions(spark, sf001)
    assert R.analyst_view(scored, scenarios=[]).count() == R.analyst_view(scored, hosts=["nowhere"]).count() == 0


def test_every_event_of_an_alert_gives_two_edges(spark, sf001, tmp_path):
    found = analysts.alert_evidence_job(spark, sf001, str(tmp_path))
    model = analysts.C.choose_model(spark, sf001, model_name=analysts.GRAPH_MODEL_NAME)
    sizes = {r.session_id: r.event_count for r in scored_sessions(spark, sf001, model["model_id"]).where("alert").collect()}
    assert {r.session_id: r.n for r in found.groupBy("session_id").agg(F.sum("events").alias("n")).collect()} == {k: 2 * n for k, n in sizes.items()}
    again = analysts.alert_evidence_job(spark, sf001, str(tmp_path))  # a rerun to the same folder adds nothing
    assert again.count() == again.select("session_id", "source", "target", "relation").distinct().count()


def write_upload(events, folder):
    """Two files: one with its columns in another order and an extra one, one that lacks the column ``label``."""
    texts = [F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias(c) if c == "timestamp" else F.coalesce(F.col(c).cast("string"), F.lit("0")).alias(c)
             for c in schema.EVENT_COLUMNS]
    rows = events.select(texts)
    turned = rows.select(*reversed(rows.columns), F.lit("x, y").alias("extra")).coalesce(1)
    turned.write.csv(folder, header=True, mode="append", quote='"', escape='"')
    rows.drop("label").limit(5).coalesce(1).write.csv(folder, header=True, mode="append", quote='"', escape='"')


def test_upload_goes_by_column_names(spark, sf001, tmp_path):
    events = unique_events(spark, sf001).where("session_id is not null and label in (0, 1) and length(target) < 200").where(
        F.pmod(F.xxhash64("session_id"), F.lit(12)) == 0)
    write_upload(events, f"{tmp_path}/upload")
    lines = replay_csv.folder_lines(spark, f"{tmp_path}/upload")
    assert lines.where("line_no = 1").count() == 2
    scored = analysts.analyse_upload(lines, out_dir=f"{tmp_path}/run")
    sizes = {r.session_id: (r.event_count, r.host_id) for r in scored.collect()}
    assert sizes == {r.session_id: (r.n, r.host) for r in events.groupBy("session_id").agg(
        F.count("*").alias("n"), F.min_by("host_id", F.struct("timestamp", "step", "event_id")).alias("host")).collect()}
    assert scored.where("alert != (ml_score >= 0.5) or ml_score not between 0 and 1").count() == 0
    assert scored.groupBy("host_id").agg(F.count_distinct("is_test").alias("n")).where("n > 1").count() == 0
    assert spark.read.parquet(f"{tmp_path}/run/incomplete_files").first()["missing"] == ["label"]
    assert spark.read.parquet(f"{tmp_path}/run/holdout_metrics").count() == 1


def test_small_upload_is_refused(spark, sf001):
    lines = tables.replay_lines(spark, sf001).where("line_no < 4")
    with pytest.raises(InsufficientDataError, match="sessions"):
        analysts.analyse_upload(lines)
