"""Reading the telemetry tables of a dataset folder, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a dataset folder (filters and projections push into the scan)."""
    return spark.read.parquet(table_path(root, name))


def host_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "host_events")


def sensor_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_records")


def replay_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "replay_lines")


def scenario_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scenario_catalog")


def detector_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detector_models")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their side tables and streaming checkpoints below it, so every executor sees them and
    lost executors do not lose state.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        # Set at runtime only: the context reads the setting at start-up, DataFrame.checkpoint needs it too.
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job below the shared root."""
    return f"{shared_root(spark)}/hostwatch/{job}/{uuid.uuid4().hex}"
