"""Shared inputs of the jobs: de-duplicated events, session tables, models and written checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import schema
from hostwatch.operators import events as E
from hostwatch.operators import graph as G
from hostwatch.operators import sessions as S
from hostwatch.operators.logistic import LogisticModel
from hostwatch.sources import tables as T

#: Event ids up to which they are broadcast in a join, some 50 MB.
BROADCAST_IDS = 500_000


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    return T.host_events(spark, root)


def unique_events(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """host_events with one row per event_id (the earliest delivery).

    Name the ``columns`` a job needs: the kept delivery is carried as one value, so the optimiser cannot
    drop any column from the scan and the shuffle by itself.
    """
    events = raw_events(spark, root)
    if columns is not None:
        events = events.select(*dict.fromkeys(["event_id", "received_at", *columns]))
    return E.one_per_event(events).drop("delivery_count")


def events_of_session(spark: SparkSession, root: str, session_id: str | None, columns: list[str]) -> DataFrame:
    """One row per event of one session, without shuffling the other sessions' events.

    A filter in the scan finds the session's event ids. Only their deliveries are then collapsed, those that
    name another session included, since the earliest one decides where an event belongs. The ids are counted
    first: unless there are very many, they are sent to the events and not the events to them.
    """
    events = raw_events(spark, root)
    ids = events.where(F.col("session_id") == F.lit(session_id)).select("event_id").distinct()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    own = events.select(*dict.fromkeys(["event_id", "received_at", "session_id", *columns])).join(ids, "event_id", "left_semi")
    return E.one_per_event(own).drop("delivery_count").where(F.col("session_id") == F.lit(session_id))


def sessions(spark: SparkSession, root: str) -> DataFrame:
    return S.session_features(raw_events(spark, root))


def session_graph_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event with a session, carrying only the columns the edge build reads."""
    return E.session_events(raw_events(spark, root), G.EDGE_INPUT_COLUMNS)


def graph_table(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_features(G.provenance_edges(session_graph_events(spark, root)))


def materialize(df: DataFrame, name: str, run_dir: str) -> DataFrame:
    """Write a table under the run folder and read it back: later stages reuse it and a lost
    executor cannot force the whole lineage to be recomputed."""
    path = f"{run_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def reused(df: DataFrame) -> DataFrame:
    """Checkpoint a table that several passes read (quantiles, statistics, then scoring).

    The passes then read the saved rows from ``spark.checkpoint.dir`` instead of recomputing the
    session roll-up from the raw scan each time, and a lost executor does not replay the lineage.
    """
    T.shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir if out_dir else T.new_run_dir(spark, job)


def choose_model(spark: SparkSession, root: str, model_id: int | None = None, model_name: str = schema.DEFAULT_MODEL_NAME):
    """The chosen detector row: by id, or the highest version of a family, by default the flat session model."""
    models = T.detector_models(spark, root)
    wanted = F.col("model_name") == model_name if model_id is None else F.col("model_id") == model_id
    row = models.where(wanted).orderBy(F.desc("version"), F.desc("model_id")).first()
    if row is None:
        raise KeyError(f"no {model_name} detector in detector_models" if model_id is None else f"no detector model {model_id}")
    return row


def needs_graph(row) -> bool:
    return any(f in schema.GRAPH_FEATURES for f in row["feature_names"])


def scored_sessions(spark: SparkSession, root: str, model_id: int | None = None,
                    base: DataFrame | None = None) -> DataFrame:
    """Session features plus ``model_id``, ``score`` and ``alert`` from one frozen detector."""
    row = choose_model(spark, root, model_id)
    model = LogisticModel.from_row(row)
    table = base if base is not None else sessions(spark, root)
    if needs_graph(row):
        table = G.with_graph_features(table, graph_table(spark, root))
    score = model.score()
    return table.withColumn("model_id", F.lit(int(row["model_id"])).cast("bigint")).withColumn(
        "score", score).withColumn("alert", F.col("score") >= F.lit(model.threshold))
