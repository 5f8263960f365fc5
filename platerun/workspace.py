"""Scratch space in the cluster's shared checkpoint directory."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WORK_DIR_ENV_VAR = "PLATERUN_WORK_DIR"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, running tasks in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset; it then works in the folder that the
    environment variable ``PLATERUN_WORK_DIR`` names, or else in Spark's warehouse folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return os.environ.get(WORK_DIR_ENV_VAR) or spark.conf.get("spark.sql.warehouse.dir")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path, grouped by application ID for later cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/platerun/{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    Use this for results that are reused. Unlike caching, it truncates the lineage, survives
    executor loss, and lets every reader prune columns.
    """
    spark = rows.sparkSession
    path = new_workspace(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
