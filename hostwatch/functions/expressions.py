"""Column expressions used across jobs. All are Catalyst built-ins (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostwatch import schema


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp a numeric column into [lo, hi]; NULL gives ``lo`` (greatest/least skip NULLs)."""
    return F.least(F.greatest(col(c), F.lit(lo)), F.lit(hi))


def non_negative(c: str | Column) -> Column:
    """Counters below zero (unknown, -1) become zero; NULL also gives zero (greatest skips NULLs)."""
    return F.greatest(col(c), F.lit(0))


def nonzero_label(c: str | Column = "label") -> Column:
    """Label as 0/1: any nonzero value is an attack."""
    return F.when(col(c) != 0, F.lit(1)).when(col(c) == 0, F.lit(0)).cast("int")


def flag0(c: str | Column) -> Column:
    """A 0/1 flag with NULL counted as 0."""
    return F.coalesce(col(c), F.lit(0))


def relation_for(event_type: str | Column) -> Column:
    """Relation verb of an event type by the fixed eight-entry map; anything else 'touches'."""
    et = col(event_type)
    expr = None
    for name, verb in schema.RELATION_BY_EVENT_TYPE.items():
        expr = (F.when(et == name, F.lit(verb)) if expr is None else expr.when(et == name, F.lit(verb)))
    return expr.otherwise(F.lit(schema.DEFAULT_RELATION))


def command_risk(signed: str | Column = "signed") -> Column:
    """Per-event command risk from signing and behaviour flags (NULL flags 0, NULL signed = signed)."""
    w = schema.COMMAND_RISK_WEIGHTS
    unsigned = F.lit(1) - F.coalesce(col(signed), F.lit(1))
    total = F.lit(schema.COMMAND_RISK_BASE) + F.lit(w["unsigned"]) * unsigned
    for flag in ("gatekeeper_bypass", "persistence_write", "sensitive_access", "network_beacon"):
        total = total + F.lit(w[flag]) * flag0(flag)
    return clamp(total, 0.0, 1.0)


def salted_token(prefix: str, value: str | Column, salt: Column) -> Column:
    """prefix-<first 20 hex of SHA-256(salt ':' value)>; NULL value gives NULL."""
    digest = F.sha2(F.concat(salt, F.lit(":"), col(value)), 256)
    return F.concat(F.lit(prefix + "-"), F.substring(digest, 1, 20))


def sanitize_process(c: str | Column) -> Column:
    """Basename of an image path, keeping only letters, marks, digits and . _ - +, first 96 chars."""
    trimmed = F.regexp_replace(col(c), "/+$", "")
    base = F.substring_index(trimmed, "/", -1)
    kept = F.regexp_replace(base, r"[^\p{L}\p{M}\p{N}._+\-]", "")
    return F.substring(kept, 1, 96)


def target_kind(c: str | Column) -> Column:
    """'path' for absolute or backslash paths, 'network-or-file' when it has a dot, else 'resource'."""
    t = col(c)
    return (
        F.when(t.startswith("/") | t.contains("\\"), F.lit("path"))
        .when(t.contains("."), F.lit("network-or-file"))
        .otherwise(F.lit("resource"))
    )


def sigmoid_clipped(z: Column, bound: float = 30.0) -> Column:
    """1 / (1 + exp(-z)) with z clipped to [-bound, bound]."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-clamp(z, -bound, bound)))


def utc_hour(ts: str | Column) -> Column:
    """Truncate a timestamp to its UTC hour, independent of the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def utc_day(ts: str | Column) -> Column:
    """The UTC date of a timestamp, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_text(ts: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp in UTC whatever the session time zone."""
    local = col(ts).cast("timestamp_ntz")
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), local)
    return F.date_format(utc, pattern)


def hash_unit(seed: str | int, key: str | Column) -> Column:
    """Deterministic draw in [0, 1) from SHA-256(seed ':' key): same seed and key, same draw."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), col(key).cast("string")), 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
