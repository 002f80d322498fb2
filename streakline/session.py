"""Spark session settings and the shared work folder used to cut lineage."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Settings every job relies on: UTC wall clock, adaptive execution (runtime join-strategy
# choice by measured size, partition coalescing, skew-join splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "streakline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir).

    Jobs write intermediate tables and stored tables below it, so they survive the loss of
    any executor. It must be set by whoever runs the job; nothing here invents one.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path is None:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the work folder."""
    return f"{work_dir(spark)}/scratch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write `df` as Parquet below the shared work folder and continue from the written copy.

    Used where one intermediate feeds several branches of a plan: the branches read the
    stored rows (with column pruning and pushed filters) instead of recomputing the lineage,
    and a lost executor cannot force a recomputation from the raw inputs. Unlike an RDD
    checkpoint, the plan runs once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_if_any(load: Callable[[], DataFrame]) -> DataFrame | None:
    """What a read finds, or None for a missing or empty path. Any other error is raised."""
    try:
        return load()
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
