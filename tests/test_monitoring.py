"""Monitoring jobs and channel ablation against DuckDB, the single-model fit and sessions made up here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_result, spark_rows
from hostwatch import schema
from hostwatch.operators.logistic import fit_logistic
from hostwatch.plans import monitoring, monitoring_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(monitoring_sql.ALL))
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    problems = diff(spark_rows(getattr(monitoring, name)(spark, root)), duckdb_result(root, monitoring_sql.ALL[name]))
    assert not problems, "\n".join(problems)


def weekly_sessions(spark, attack_shift, benign_shift):
    """Made-up sessions of two weeks; in the second, ``bytes`` move by a shift for each label."""
    rows = []
    for week in range(2):
        for k in range(400):
            attack = k % 2
            moved = week * (attack_shift if attack else benign_shift)
            rows.append((dt.datetime(2026, 3, 2 + 7 * week, 12), attack, float(k % 37 + moved)))
    made = spark.createDataFrame(rows, "timestamp timestamp, label int, log1p_bytes_out double")
    return made.select("*", *[F.lit(0.0).alias(c) for c in schema.MODEL_FEATURES if c != "log1p_bytes_out"])


@pytest.mark.parametrize("attack, benign, verdict", [(0, 0, "stable"), (30, 30, "product change"), (60, 0, "compromise")])
def test_drift_verdicts(spark, attack, benign, verdict):
    drift = monitoring.weekly_drift(weekly_sessions(spark, attack, benign))
    found = {r.feature: r.verdict for r in drift.collect()}
    assert found.pop("log1p_bytes_out") == verdict and set(found.values()) == {"stable"}
    if verdict == "compromise":
        with pytest.raises(monitoring.RetrainingRefused, match="log1p_bytes_out"):
            monitoring.check_retraining(drift)
    else:
        monitoring.check_retraining(drift)
