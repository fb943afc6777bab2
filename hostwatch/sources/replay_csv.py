"""Raw CSV replay files (one row per text line) to typed events, with a line-level quarantine.

Parsing is expressed with Catalyst string functions: a field split on commas outside double
quotes, then unquoting (doubled quotes -> one quote). Columns are matched to the file's header by
name, so swapped or extra header columns work. Files are joined to their header on file_name;
a file holding most lines is split by AQE's skew handling rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.operators.ranking import ordinal_rank

# A field after its comma: plain text and quoted parts, in which commas are text. The quantifiers never give
# back what they took, so a line with thousands of quotes needs no deeper stack than one without.
FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'
INTEGER = r"^-?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-]00:?00)$"

INT_FIELDS = ["step", *schema.FLAG_COLUMNS, "label"]
LONG_FIELDS = ["file_write_count", "bytes_out"]


class ReplayLineError(ValueError):
    """Raised in strict mode at the first rejected line."""


def clean_line(line: str | Column) -> Column:
    """Remove one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def split_fields(line: Column) -> Column:
    """CSV fields of a line: split outside quotes, then strip enclosing quotes and undouble inner ones."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
    ).otherwise(f))


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines of a folder of CSV files, numbered within each file: ``file_name``, ``line_no`` and ``line``.

    A large file is read in many tasks. Its lines are put in order by the block and row that they were read from.
    """
    text = spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    return ordinal_rank(text, ["block", "row"], group=["file_name"], rank_col="line_no").select("file_name", F.col("line_no").cast("int"), "line")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names (line 1)."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name", split_fields(clean_line("line")).alias("header"))


def required_columns_check(lines: DataFrame) -> DataFrame:
    """Per file: sorted missing required names, sorted unexpected names, ok."""
    req = F.array(*[F.lit(c) for c in schema.REQUIRED_COLUMNS])
    known = F.array(*[F.lit(c) for c in schema.EVENT_COLUMNS])
    h = headers(lines)
    return h.select(
        "file_name",
        F.array_sort(F.array_except(req, F.col("header"))).alias("missing"),
        F.array_sort(F.array_except(F.col("header"), known)).alias("extra"),
    ).withColumn("ok", F.size("missing") == 0)


def _field(name: str) -> Column:
    idx = F.array_position(F.col("header"), F.lit(name))
    return F.when(idx > 0, F.element_at(F.col("fields"), idx.cast("int")))


def parse_replay(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns (events, quarantine, blank_counts).

    events: file_name, line_no and the 26 typed event columns for every valid data line.
    quarantine: file_name, line_no, line (raw text), reason for every rejected line, including
    every line of a file whose header lacks a required column.
    blank_counts: file_name, blank_lines skipped.
    """
    h = headers(lines).withColumn(
        "_missing", F.array_except(F.array(*[F.lit(c) for c in schema.REQUIRED_COLUMNS]), F.col("header")))
    data = lines.where(F.col("line_no") > 1).withColumn("_text", clean_line("line"))
    blank = F.trim(F.col("_text")) == ""
    blanks = data.where(blank).groupBy("file_name").agg(F.count(F.lit(1)).alias("blank_lines"))
    body = data.where(~blank).join(h, on="file_name", how="left").withColumn("fields", split_fields(F.col("_text")))

    vals = {c: _field(c) for c in schema.EVENT_COLUMNS}
    bad_int = [F.coalesce(~vals[c].rlike(INTEGER), F.lit(True)) | vals[c].try_cast("int" if c in INT_FIELDS else "bigint").isNull()
               for c in INT_FIELDS + LONG_FIELDS]
    bad_flag = [F.coalesce(~vals[c].isin("0", "1"), F.lit(True)) for c in schema.FLAG_COLUMNS]
    parsed_time = F.try_to_timestamp(F.regexp_replace(vals["timestamp"], "Z$", "+00:00"))  # NULL for 30 February
    reason = (
        F.when(F.col("header").isNull(), F.lit("no_header"))
        .when(F.size("_missing") > 0, F.concat(F.lit("missing_columns:"), F.array_join(F.array_sort("_missing"), ",")))
        .when(F.size("fields") != F.size("header"), F.lit("field_count"))
        .when(_any(bad_int), F.lit("not_integer"))
        .when(_any(bad_flag), F.lit("flag_not_0_1"))
        .when(F.coalesce(~vals["command_risk"].rlike(NUMBER), F.lit(True)), F.lit("not_number"))
        .when(F.coalesce(~vals["timestamp"].rlike(ISO_UTC), F.lit(True)) | parsed_time.isNull(), F.lit("bad_timestamp"))
    )
    checked = body.withColumn("_reason", reason)
    typed = []
    for c in schema.EVENT_COLUMNS:
        v = vals[c]
        if c in INT_FIELDS:
            v = v.try_cast("int")
        elif c in LONG_FIELDS:
            v = v.try_cast("bigint")
        elif c == "command_risk":
            v = v.try_cast("double")
        elif c == "timestamp":
            v = parsed_time
        typed.append(v.alias(c))
    good = checked.where(F.col("_reason").isNull()).select("file_name", "line_no", *typed)
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason"))
    return good, quarantine, blanks


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def first_rejected(quarantine: DataFrame):
    """The first rejected line in (file_name, line_no) order, or None (a top-1, never a collect)."""
    return quarantine.orderBy("file_name", "line_no").limit(1).first()


def parse_replay_strict(lines: DataFrame) -> DataFrame:
    """Strict mode: stop at the first bad line with its file and line number."""
    good, quarantine, _ = parse_replay(lines)
    bad = first_rejected(quarantine)
    if bad is not None:
        raise ReplayLineError(f"{bad['file_name']}:{bad['line_no']}: {bad['reason']}")
    return good
