"""Collect input, shuffle and output metrics for the Spark jobs run by a test."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    """I/O and shuffle metrics summed across all tasks."""

    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield metrics for the Spark jobs run inside the block. Values are populated when the block exits."""
    metrics = WorkloadMetrics()
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield metrics
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(group_id)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # Skipped stages may already have been evicted from Spark's status store.
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.read_rows += stage.inputRecords()
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.written_bytes += stage.outputBytes()
