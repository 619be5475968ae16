"""Spark session setup and helpers for checkpointing, repartitioning and concurrent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column operator triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates a few hundred classes, which thrashes the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. All jobs also work with an externally created session."""
    builder = SparkSession.builder.appName("geopanel")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="geopanel-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique workspace path in the shared directory."""
    return f"{get_shared_dir(spark)}/workspace-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def fan_out(rows: DataFrame, *keys: str, min_tasks: int = 1) -> DataFrame:
    """Repartition across all cores, optionally by key, before a step that multiplies rows.

    Adaptive query execution sizes partitions by input size, so such a step would otherwise get
    too few tasks.
    """
    sc = rows.sparkSession.sparkContext
    is_local = sc.master.startswith("local")
    num_partitions = (
        sc.defaultParallelism
        if is_local
        else get_shuffle_partition_count(rows.sparkSession)
    )
    return rows.repartition(max(num_partitions, min_tasks), *keys)


def repartition_for_parsing(rows: DataFrame) -> DataFrame:
    """Apply `fan_out` before expensive parsing if the input is read from fewer files than cores."""
    has_few_files = (
        0 < len(rows.inputFiles()) < rows.sparkSession.sparkContext.defaultParallelism
    )
    return fan_out(rows) if has_few_files else rows


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
