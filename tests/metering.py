"""Helpers for collecting Spark input and shuffle metrics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Sum metrics over all stages run in the ``with`` block. Totals are populated on exit."""
    metrics = WorkMetrics()
    baseline_stage_id = next((stage.stageId() for stage in _iter_stages(spark)), -1)
    yield metrics
    for stage in _iter_stages(spark):
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()


def _iter_stages(spark: SparkSession) -> Iterator:
    """Yield stages from Spark's status store, newest first."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    sc.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = (
        sc.statusStore().stageList(None, False, False, empty_quantiles, None).iterator()
    )
    while stages.hasNext():
        yield stages.next()
