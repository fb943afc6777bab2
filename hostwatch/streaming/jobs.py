"""Streaming jobs: start a query over a landing folder with a checkpoint, read its current result.

Every job keeps its progress and state in ``checkpoint`` (a folder on shared storage), so it can be
stopped at any time and restarted with the same arguments: it resumes after the last committed
batch, and sinks write per-batch versions, so a replayed batch replaces its own output instead of
repeating it. ``available_now`` runs the backlog in bounded batches and stops (scheduled runs and
tests); without it the query runs until stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hostwatch.operators import events as E
from hostwatch.operators import graph as G
from hostwatch.operators import privacy as P
from hostwatch.operators import sessions as S
from hostwatch.operators.logistic import LogisticModel
from hostwatch.streaming import operators as O
from hostwatch.streaming import sinks
from hostwatch.streaming.lateness import drop_log
from hostwatch.streaming.sources import DEFAULT_FILES_PER_BATCH, file_stream

SESSION_BUCKETS = 256


class LeakStop(RuntimeError):
    """Raised inside a batch when normalised output still holds a raw value; the query stops."""


def _start(stream: DataFrame, checkpoint: str, mode: str, name: str, available_now: bool,
           batch_fn: Callable[[DataFrame, int], None]) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    log = drop_log(stream.sparkSession)
    query = writer.foreachBatch(batch_fn).start()
    log.watch(query, drop_folder(checkpoint))
    return query


def drop_folder(checkpoint: str) -> str:
    """Where a job counts the events that came too late for its watermark (see ``lateness.dropped_events``)."""
    return f"{checkpoint.rstrip('/')}-dropped"


# --- event de-duplication -------------------------------------------------------------------

def dedup_job(spark: SparkSession, landing: str, schema: StructType, out: str, checkpoint: str,
              files_per_batch: int = DEFAULT_FILES_PER_BATCH, available_now: bool = True,
              earliest_in_batch: bool = True) -> StreamingQuery:
    """Pass each event on once, the first delivery to arrive; a restart never emits it again.

    With ``earliest_in_batch`` the windows of deliveries are kept in the checkpointed state and each
    batch writes the events first seen in it (as its own version, so a replayed batch replaces its
    output). Without it Spark's ``dropDuplicatesWithinWatermark`` keeps any one delivery of a batch.
    """
    events = file_stream(spark, landing, schema, files_per_batch)
    if not earliest_in_batch:
        return _start(O.dedup_events(events), checkpoint, "append", "event_dedup", available_now,
                      batch_fn=lambda df, bid: sinks.write_version(df, bid, out))
    return _start(O.delivery_windows(events), checkpoint, "update", "event_dedup", available_now,
                  batch_fn=lambda df, bid: sinks.write_version(O.first_arrivals(df), bid, out))


def dedup_result(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_versions(spark, out).drop(sinks.BATCH_COLUMN)


# --- hourly volume --------------------------------------------------------------------------

def hourly_volume_job(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
                      files_per_batch: int = DEFAULT_FILES_PER_BATCH, available_now: bool = True,
                      delay: str = O.LATE_EVENT_DELAY) -> StreamingQuery:
    """Event counts per hour; events later than ``delay`` are dropped and counted."""
    hourly = O.hourly_volume(file_stream(spark, landing, schema, files_per_batch), delay)
    return _start(hourly, checkpoint, "update", "hourly_volume", available_now,
                  batch_fn=lambda df, bid: sinks.write_version(df, bid, table))


def hourly_volume_result(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_current(spark, table, ["window_start"])


# --- session runs and scoring ---------------------------------------------------------------

def _closed_runs_writer(table: str):
    def write(df: DataFrame, batch_id: int) -> None:
        # Rows without a session (heartbeats that only move the watermark) are not written.
        sinks.write_version(df.where(F.col("session_id").isNotNull()), batch_id, table)
    return write


def session_runs_job(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
                     files_per_batch: int = DEFAULT_FILES_PER_BATCH, available_now: bool = True,
                     gap: str = O.SESSION_GAP, delay: str = O.LATE_EVENT_DELAY) -> StreamingQuery:
    runs = O.session_runs(file_stream(spark, landing, schema, files_per_batch), gap, delay)
    return _start(runs, checkpoint, "append", "session_runs", available_now, batch_fn=_closed_runs_writer(table))


def session_runs_result(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_current(spark, table, ["session_id", "run_start"])


def session_scoring_job(spark: SparkSession, landing: str, schema: StructType, model_row, common: DataFrame,
                        table: str, checkpoint: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH,
                        available_now: bool = True, delay: str = O.LATE_EVENT_DELAY) -> StreamingQuery:
    """Score each closed run with a frozen detector and a frozen process baseline.

    ``common`` (non-rare processes, at most 50 rows by construction) is broadcast into the stream;
    rarity over the live population cannot be computed on a stream, so the baseline is versioned
    with the model.
    """
    model = LogisticModel.from_row(model_row)
    runs = O.session_runs(file_stream(spark, landing, schema, files_per_batch), delay=delay, common=common)
    scored = runs.withColumn("rule_risk", S.rule_risk()).withColumn(
        "model_id", F.lit(int(model_row["model_id"])).cast("bigint")).withColumn(
        "score", model.score()).withColumn("alert", F.col("score") >= F.lit(model.threshold))
    out = scored.select("session_id", "run_start", "run_end", "host_id", "event_count", "label",
                        "rule_risk", "model_id", "score", "alert")
    return _start(out, checkpoint, "append", "session_scoring", available_now, batch_fn=_closed_runs_writer(table))


def window_risk_job(spark: SparkSession, landing: str, schema: StructType, common: DataFrame, table: str, checkpoint: str,
                    files_per_batch: int = DEFAULT_FILES_PER_BATCH, available_now: bool = True,
                    delay: str = O.LATE_EVENT_DELAY) -> StreamingQuery:
    """Rule risk of sessions over sliding windows, each passed on once it closes, while its session may still run."""
    risk = O.window_risk(file_stream(spark, landing, schema, files_per_batch), common, delay=delay)
    return _start(risk, checkpoint, "append", "window_risk", available_now, batch_fn=_closed_runs_writer(table))


def window_risk_result(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_current(spark, table, ["session_id", "window_start"])


# --- bounded evidence -----------------------------------------------------------------------

def bounded_evidence_job(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
                         n: int = 256, policy: str = "drop_newest",
                         files_per_batch: int = DEFAULT_FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Keep at most ``n`` events per host, in order of arrival; re-deliveries count once.

    Each batch reads the buffers as the batches before it left them, so a replayed batch gives the same rows.
    """
    def merge(updates: DataFrame, batch_id: int) -> None:
        # Written first: each further use of ``updates`` would run the batch with its state again.
        new = O.first_arrivals(updates).select("host_id", "event_id", "received_at")
        sinks.write_version(new, batch_id, f"{table}-arrived")
        new = spark.read.schema(new.schema).parquet(f"{table}-arrived/{sinks.BATCH_COLUMN}={int(batch_id)}")
        old = spark.createDataFrame([], O.EVIDENCE_SCHEMA)
        if batch_id > 0 and sinks.has_versions(spark, table):
            old = sinks.read_current(spark, table, ["host_id"], before=batch_id).select(old.columns)
            old = old.join(new.select("host_id").distinct(), "host_id", "left_semi")
        sinks.write_version(O.merge_evidence(old, new, n, policy), batch_id, table)

    windows = O.delivery_windows(file_stream(spark, landing, schema, files_per_batch), columns=["host_id", "received_at"])
    return _start(windows, checkpoint, "update", "bounded_evidence", available_now, batch_fn=merge)


def bounded_evidence_result(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_current(spark, table, ["host_id"])


# --- per-session recomputation (window graph features, incremental session table) -----------

def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("session_id"), F.lit(SESSION_BUCKETS)).cast("int")


def _recompute_sessions(store: str, compute: Callable[[DataFrame, DataFrame], DataFrame], table: str,
                        columns: list[str] | None):
    """foreachBatch body over ``delivery_windows`` updates: land the events first delivered in the
    batch in the event store, then recompute the sessions it touched.

    The store is partitioned by batch and by a hash bucket of the session id, so the recomputation
    reads only the buckets the batch touched (at most ``SESSION_BUCKETS`` values) instead of every
    stored event. ``compute(events_of_touched_sessions, touched_ids)`` returns the new rows.
    """
    def run(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        # First deliveries only, and sessions dropped after de-duplication: an event whose first
        # delivery has no session belongs to none, whatever later deliveries carry.
        landed = O.first_arrivals(updates).where(F.col("session_id").isNotNull())
        if columns is not None:
            landed = landed.select(*columns)
        # One file per touched bucket and batch: the store's file count grows with batches, not with
        # batches x tasks.
        landed = landed.withColumn("session_bucket", _bucket()).repartition("session_bucket")
        landed.write.mode("overwrite").partitionBy("session_bucket").parquet(f"{store}/batch_id={int(batch_id)}")
        # An explicit schema reads an empty batch (no session rows) as an empty table.
        written = spark.read.schema(landed.schema).parquet(f"{store}/batch_id={int(batch_id)}")
        touched = written.select("session_id").distinct()
        buckets = [r[0] for r in written.select("session_bucket").distinct().collect()]
        if not buckets:
            return
        stored = spark.read.parquet(store).where(F.col("session_bucket").isin(buckets)).drop(
            "session_bucket", "batch_id")
        of_touched = stored.join(touched, on="session_id", how="left_semi")
        sinks.write_version(compute(of_touched, touched), batch_id, table)
    return run


def window_graph_job(spark: SparkSession, landing: str, schema: StructType, store: str, table: str,
                     checkpoint: str, length_minutes: int = 10, slide_minutes: int = 5,
                     files_per_batch: int = DEFAULT_FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Sliding-window provenance-graph features, recomputed for every session a batch touches.

    Late events are included: a session touched again is recomputed from all its stored events.
    """
    columns = ["session_id", "event_id", "received_at", *G.EDGE_INPUT_COLUMNS]

    def compute(events: DataFrame, _touched: DataFrame) -> DataFrame:
        per_event = E.session_events(events, G.EDGE_INPUT_COLUMNS)
        return G.windowed_graph_features(G.provenance_edges(per_event), length_minutes, slide_minutes)

    stream = O.delivery_windows(file_stream(spark, landing, schema, files_per_batch), columns=columns)
    return _start(stream, checkpoint, "update", "window_graph_features", available_now,
                  batch_fn=_recompute_sessions(store, compute, table, columns))


def window_graph_result(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_current(spark, table, ["session_id"])


def session_merge_job(spark: SparkSession, landing: str, schema: StructType, store: str, table: str,
                      checkpoint: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the session table current: sessions touched by a batch are rebuilt from all their events.

    Rarity (and so rule risk) uses the process counts of the events of the sessions touched by the
    batch, a view as of each session's last update rather than of the whole final table.
    """
    columns = ["session_id", "event_id", "received_at", *S.SESSION_INPUT_COLUMNS]

    def compute(events: DataFrame, _touched: DataFrame) -> DataFrame:
        per_event = E.session_events(events, S.SESSION_INPUT_COLUMNS)
        return S.session_features_from_events(per_event)

    stream = O.delivery_windows(file_stream(spark, landing, schema, files_per_batch), columns=columns)
    return _start(stream, checkpoint, "update", "session_merge", available_now,
                  batch_fn=_recompute_sessions(store, compute, table, columns))


def session_merge_result(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_current(spark, table, ["session_id"])


# --- sensor privacy normalisation -----------------------------------------------------------

COUNTER_SCHEMA = "batch_id bigint, read bigint, emitted bigint, leaks bigint"


def _write_audited(batch: DataFrame, batch_id: int, salt: str, counters: str, write: Callable[[DataFrame], None]) -> None:
    """Normalise a batch and ``write`` it, in one pass that also audits it; rows that still hold a raw value are held back.

    Any such row raises, after the batch's counts are written and before the batch is committed, so the query stops.
    """
    session, seen = batch.sparkSession, Observation()
    leaks = F.greatest(*[F.col(f"leak_{c}") for c in P.RAW_AUDIT_COLUMNS])
    audited = P.normalise_with_leaks(batch, P.salt_column(session, salt)).observe(
        seen, F.count(F.lit(1)).alias("read"), F.coalesce(F.sum(leaks), F.lit(0)).alias("leaks"))
    write(audited.where(leaks == 0).select(*P.NORMALISED_COLUMNS))
    read, leaking = int(seen.get["read"]), int(seen.get["leaks"])
    sinks.write_version(session.createDataFrame([(int(batch_id), read, read - leaking, leaking)], COUNTER_SCHEMA), batch_id, counters)
    if leaking:
        raise LeakStop(f"batch {batch_id}: {leaking} rows still hold a raw value")


def sensor_normalise_job(spark: SparkSession, landing: str, schema: StructType, salt: str, out: str,
                         counters: str, checkpoint: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH,
                         available_now: bool = True) -> StreamingQuery:
    """Normalise sensor records batch by batch into JSON lines, with read/emitted/leak counters.

    Each batch is written as its own JSON-lines folder (overwritten on replay, so a restart neither
    loses nor repeats rows) and its counters as one row. A raw identifier in the output stops the query.
    """
    P.check_salt(salt)

    def run(batch: DataFrame, batch_id: int) -> None:
        _write_audited(batch, batch_id, salt, counters, lambda rows: sinks.write_version(P.json_lines_projection(rows), batch_id, out, fmt="json"))

    stream = file_stream(spark, landing, schema, files_per_batch)
    return _start(stream, checkpoint, "append", "sensor_normalise", available_now, batch_fn=run)


def sensor_normalise_result(spark: SparkSession, out: str, json_schema: StructType) -> DataFrame:
    return P.from_json_lines(sinks.read_versions(spark, out, fmt="json", schema=json_schema).drop(
        sinks.BATCH_COLUMN)).select(*P.NORMALISED_COLUMNS)


# --- detection on tokenised sensor events ---------------------------------------------------

def private_events_job(spark: SparkSession, landing: str, schema: StructType, salt: str, events: str, checkpoint: str,
                       files_per_batch: int = DEFAULT_FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Turn raw sensor records into audited analytics events with tokens for identifiers, for other live jobs to read.

    Records whose time can't be parsed are set apart with their text. A short salt is refused before anything is read.
    """
    P.check_salt(salt)

    def run(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame) -> None:
            named = P.as_analytics(rows, "time_text").withColumn("parsed", F.col("timestamp").isNotNull())
            named.write.mode("overwrite").partitionBy("parsed").parquet(f"{events}/batch-{batch_id:012d}")

        _write_audited(batch, batch_id, salt, f"{events}-counters", write)

    stream = file_stream(spark, landing, schema, files_per_batch)
    return _start(stream, checkpoint, "append", "private_events", available_now, batch_fn=run)


def private_events_path(events: str, parsed: bool = True) -> str:
    """The files of events with a time, for ``file_stream``, or of the quarantined ones."""
    return f"{events}/*/parsed={str(parsed).lower()}"


def sensor_detection_jobs(spark: SparkSession, landing: str, schema: StructType, salt: str, model_row, common: DataFrame, events: str, table: str,
                          checkpoint: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH, available_now: bool = True,
                          delay: str = O.LATE_EVENT_DELAY) -> tuple[StreamingQuery, StreamingQuery]:
    """Live detection that never sees raw identifiers: one query makes private events, the next scores their sessions.

    The second reads only files that the first has audited and committed. With ``available_now`` it starts when the first is
    done, else both run side by side. Repeated records, also from a batch that ran twice, count once.
    """
    private = private_events_job(spark, landing, schema, salt, events, f"{checkpoint}/private", files_per_batch, available_now)
    if available_now:
        private.awaitTermination()
    event_schema = P.as_analytics(P.normalise(spark.createDataFrame([], schema), F.lit(""))).schema
    scored = session_scoring_job(spark, private_events_path(events), event_schema, model_row, common, table, f"{checkpoint}/scored",
                                 files_per_batch, available_now, delay)
    return private, scored
