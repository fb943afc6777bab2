"""Privacy normalisation of raw sensor records: salted tokens, minimised names, bounds, leak audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.functions import expressions as X

MIN_SALT_BYTES = 16
TOKEN_PREFIXES = {
    "event_id": ("event", "event_token"),
    "host_id": ("host", "host_token"),
    "user_hash": ("user", "user_token"),
    "session_id": ("session", "session_token"),
    "target": ("target", "target_token"),
}
RAW_AUDIT_COLUMNS = ["event_id", "host_id", "user_hash", "session_id", "target"]

NORMALISED_COLUMNS = [
    "event_token", "timestamp", "host_token", "user_token", "session_token", "step",
    "parent_process", "process", "event_type", "target_kind", "target_token",
    *schema.FLAG_COLUMNS, "file_write_count", "bytes_out", "command_risk",
    "scenario", "mitre_technique", "label", "data_source",
]
TEXT_OUTPUT_COLUMNS = [
    "event_token", "timestamp", "host_token", "user_token", "session_token", "parent_process", "process",
    "event_type", "target_kind", "target_token", "scenario", "mitre_technique", "data_source",
]


def check_salt(salt: str) -> None:
    """Refuse salts shorter than 16 UTF-8 bytes (before any data is read)."""
    if salt is None or len(salt.encode("utf-8")) < MIN_SALT_BYTES:
        raise ValueError(f"salt must hold at least {MIN_SALT_BYTES} UTF-8 bytes")


def salt_column(spark: SparkSession, salt: str) -> Column:
    """The salt as a scalar subquery over a one-row local table.

    Plans print the subquery's schema, not its data, so the salt stays out of ``explain`` output
    and query logs, unlike a literal.
    """
    check_salt(salt)
    return spark.createDataFrame([(salt,)], "salt string").scalar()


def normalise_columns(salt: Column) -> list[Column]:
    """The normalised event projection (one output row per input row)."""
    tokens = {out: X.salted_token(prefix, raw, salt) for raw, (prefix, out) in TOKEN_PREFIXES.items()}
    return [
        tokens["event_token"].alias("event_token"),
        F.col("timestamp").alias("timestamp"),
        tokens["host_token"].alias("host_token"),
        tokens["user_token"].alias("user_token"),
        tokens["session_token"].alias("session_token"),
        F.col("step"),
        X.sanitize_process("parent_process").alias("parent_process"),
        X.sanitize_process("process").alias("process"),
        F.col("event_type"),
        X.target_kind("target").alias("target_kind"),
        tokens["target_token"].alias("target_token"),
        *[F.col(f) for f in schema.FLAG_COLUMNS],
        X.non_negative("file_write_count").alias("file_write_count"),
        X.non_negative("bytes_out").alias("bytes_out"),
        X.clamp("command_risk", 0.0, 1.0).alias("command_risk"),
        F.col("scenario"), F.col("mitre_technique"),
        X.nonzero_label("label").alias("label"),
        F.col("data_source"),
    ]


def normalise(records: DataFrame, salt: Column) -> DataFrame:
    return records.select(*normalise_columns(salt))


def normalise_with_leaks(records: DataFrame, salt: Column) -> DataFrame:
    """Normalised columns plus one ``leak_<column>`` 0/1 flag per raw column, in one projection."""
    flags = leak_flags(records, salt, keep_output=True)
    return flags


def leak_flags(records: DataFrame, salt: Column, keep_output: bool = False) -> DataFrame:
    """Per input row: for each raw column, whether its non-empty raw value occurs in any output text."""
    raw = [F.col(c).alias(f"_raw_{c}") for c in RAW_AUDIT_COLUMNS]
    side = records.select(*raw, *normalise_columns(salt))
    flags = [F.col(c) for c in NORMALISED_COLUMNS] if keep_output else []
    for c in RAW_AUDIT_COLUMNS:
        r = F.col(f"_raw_{c}")
        hit = None
        for out in TEXT_OUTPUT_COLUMNS:
            h = F.coalesce(F.col(out).contains(r), F.lit(False))
            hit = h if hit is None else hit | h
        flags.append((F.coalesce(F.length(r) > 0, F.lit(False)) & hit).cast("long").alias(f"leak_{c}"))
    return side.select(*flags)


def leak_audit(records: DataFrame, salt: Column) -> DataFrame:
    """One row per raw column: leaking_rows and pass (no leaking row)."""
    flags = leak_flags(records, salt)
    sums = flags.agg(*[F.coalesce(F.sum(f"leak_{c}"), F.lit(0)).alias(c) for c in RAW_AUDIT_COLUMNS])
    rows = sums.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("raw_column"), F.col(c).cast("bigint").alias("leaking_rows")) for c in RAW_AUDIT_COLUMNS])))
    return rows.withColumn("pass", F.col("leaking_rows") == 0)


def as_analytics(normalised: DataFrame, time_text: str | None = None) -> DataFrame:
    """Normalised rows mapped onto the analytics event columns; ``timestamp`` is NULL where the time can't be parsed.

    The delivered time is kept as a column ``time_text`` of that name, if given.
    """
    # A time without an offset is UTC, whatever the session's time zone.
    text = F.col("timestamp")
    ts = F.try_to_timestamp(F.when(text.rlike(r"^\S+[T ][0-9:.]+$"), F.concat(text, F.lit("Z")))
                            .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.concat(text, F.lit("T00:00:00Z"))).otherwise(text))
    flags = {f: F.col(f).cast("int") for f in schema.FLAG_COLUMNS}
    return normalised.select(
        F.col("event_token").alias("event_id"), ts.alias("timestamp"),
        F.col("host_token").alias("host_id"), F.col("user_token").alias("user_hash"),
        F.col("session_token").alias("session_id"), "step", "parent_process", "process", "event_type",
        F.col("target_token").alias("target"), X.relation_for("event_type").alias("relation"),
        *[v.alias(k) for k, v in flags.items()],
        "file_write_count", "bytes_out", "command_risk", "scenario", "mitre_technique", "label", "data_source",
        *([text.alias(time_text)] if time_text else []),
    )


def to_analytics(normalised: DataFrame) -> DataFrame:
    """Normalised rows with a parsable ISO-8601 time, as analytics events."""
    return as_analytics(normalised).where(F.col("timestamp").isNotNull())


def camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def json_lines_projection(normalised: DataFrame) -> DataFrame:
    """Columns renamed to camelCase and sorted, as written to the JSON-lines sink."""
    names = sorted(normalised.columns, key=camel)
    return normalised.select(*[F.col(c).alias(camel(c)) for c in sorted(names, key=camel)])


def from_json_lines(df: DataFrame) -> DataFrame:
    """Back from the camelCase sink columns to the normalised column names and order."""
    by_camel = {camel(c): c for c in NORMALISED_COLUMNS}
    return df.select(*[F.col(k).alias(v) for k, v in by_camel.items() if k in df.columns])
