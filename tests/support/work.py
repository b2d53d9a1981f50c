"""Helpers for collecting Spark job and stage metrics from the session's status store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    most_tasks: int = 0

    def add_group(self, spark: SparkSession, group_id: str) -> WorkMetrics:
        """Accumulate the metrics of a job group. For a streaming query, the group id is its run id."""
        sc = spark.sparkContext
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        job_ids = tracker.getJobIdsForGroup(group_id)
        self.jobs += len(job_ids)
        stage_ids = {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        # Long-running sessions evict skipped stages first. They ran no tasks, so they are safe to ignore.
        for stage_id in filter(tracker.getStageInfo, stage_ids):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            self.rows_read += stage.inputRecords()
            self.rows_shuffled += stage.shuffleWriteRecords()
            self.rows_written += stage.outputRecords()
            self.most_tasks = max(self.most_tasks, stage.numCompleteTasks())
        return self


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Yield metrics for the Spark jobs run in the block. They are populated when the block exits."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    metrics = WorkMetrics()
    sc.setJobGroup(group_id, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    metrics.add_group(spark, group_id)
