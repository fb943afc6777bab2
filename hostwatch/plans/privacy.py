"""Sensor privacy jobs and raw replay ingest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.functions import expressions as X
from hostwatch.operators import privacy as P
from hostwatch.plans import common as C
from hostwatch.sources import replay_csv as RC
from hostwatch.sources import tables as T

SALT_ENV = "HOSTWATCH_SALT"


class PrivacyGateError(RuntimeError):
    """Raised when normalised output still holds raw values or rows were dropped."""


def resolve_salt(salt: str | None, salt_env: str = SALT_ENV) -> str:
    value = salt if salt is not None else os.environ.get(salt_env)
    if value is None:
        raise ValueError(f"no salt given and {salt_env} is not set")
    P.check_salt(value)
    return value


def sensor_privacy_job(spark: SparkSession, root: str, salt: str | None = None, salt_env: str = SALT_ENV,
                       out_dir: str | None = None, fail_on_leak: bool = True) -> DataFrame:
    """Tokenise, minimise and bound sensor records; write JSON lines, audit and a run report.

    The salt is checked before any data is read and enters plans only as a subquery over a local
    one-row table, so ``explain`` output and logs never show it.
    """
    salt_value = resolve_salt(salt, salt_env)
    run = C.run_dir(spark, "sensor_privacy", out_dir)
    salt_col = P.salt_column(spark, salt_value)
    records = T.sensor_records(spark, root)
    # One pass: the write carries the audit. Row and leak counts are observed metrics of the same
    # scan, so the input is read once for output, audit and report.
    audited = P.normalise_with_leaks(records, salt_col)
    seen = Observation("sensor_privacy")
    observed = audited.observe(seen, F.count(F.lit(1)).alias("rows_read"), *[
        F.coalesce(F.sum(f"leak_{c}"), F.lit(0)).alias(c) for c in P.RAW_AUDIT_COLUMNS])
    normalised = observed.select(*P.NORMALISED_COLUMNS)
    P.json_lines_projection(normalised).write.mode("overwrite").json(f"{run}/events")
    metrics = seen.get
    read = int(metrics["rows_read"])
    per_column = [(c, int(metrics[c])) for c in P.RAW_AUDIT_COLUMNS]
    spark.createDataFrame([(c, n, n == 0) for c, n in per_column],
                          "raw_column string, leaking_rows bigint, pass boolean").write.mode(
        "overwrite").parquet(f"{run}/leak_audit")
    written = P.from_json_lines(spark.read.schema(json_schema(normalised)).json(f"{run}/events"))
    emitted = written.count()
    leaks = sum(n for _, n in per_column)
    report = spark.createDataFrame([(read, emitted, read - emitted, leaks)],
                                   "rows_read bigint, rows_emitted bigint, rows_dropped bigint, leaks bigint")
    report.write.mode("overwrite").json(f"{run}/report")
    if fail_on_leak and (leaks > 0 or read != emitted):
        raise PrivacyGateError(f"privacy gate failed: {leaks} leaking values, {read - emitted} dropped rows")
    return written.select(*P.NORMALISED_COLUMNS)


def json_schema(normalised: DataFrame):
    from pyspark.sql import types as T2

    fields = [T2.StructField(P.camel(f.name), f.dataType) for f in normalised.schema.fields]
    return T2.StructType(sorted(fields, key=lambda f: f.name))


def leak_audit(spark: SparkSession, root: str, salt: str | None = None, salt_env: str = SALT_ENV) -> DataFrame:
    salt_col = P.salt_column(spark, resolve_salt(salt, salt_env))
    return P.leak_audit(T.sensor_records(spark, root), salt_col)


def normalised_to_analytics(spark: SparkSession, root: str, salt: str | None = None,
                            salt_env: str = SALT_ENV) -> DataFrame:
    salt_col = P.salt_column(spark, resolve_salt(salt, salt_env))
    mapped = P.to_analytics(P.normalise(T.sensor_records(spark, root), salt_col))
    return mapped.select("event_id", "timestamp", "host_id", "user_hash", "session_id", "step", "process",
                         "event_type", "target", "relation", "signed", "network_beacon", "bytes_out", "label")


def required_columns_check(spark: SparkSession, root: str) -> DataFrame:
    return RC.required_columns_check(T.replay_lines(spark, root))


def replay_csv_ingest(spark: SparkSession, root: str, strict: bool = False, out_dir: str | None = None) -> DataFrame:
    """Typed events from replay files; rejected lines and blank-line counts go to the run folder."""
    lines = T.replay_lines(spark, root)
    if strict:
        return RC.parse_replay_strict(lines)
    run = C.run_dir(spark, "replay_csv_ingest", out_dir)
    good, quarantine, blanks = RC.parse_replay(lines)
    quarantine.write.mode("overwrite").parquet(f"{run}/quarantine")
    blanks.write.mode("overwrite").parquet(f"{run}/blank_lines")
    return C.materialize(good, "events", run)
