"""Helpers for counting the Spark jobs and tasks triggered by a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobStats:
    n_jobs: int = 0
    most_tasks: int = 0


@contextmanager
def recorded_jobs(spark: SparkSession) -> Iterator[JobStats]:
    """Yield Spark job statistics that are populated on exit. Jobs submitted by other threads are excluded."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    stats = JobStats()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield stats
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    job_ids = tracker.getJobIdsForGroup(group_id)
    job_infos = filter(None, map(tracker.getJobInfo, job_ids))
    stages = (
        tracker.getStageInfo(stage_id) for job in job_infos for stage_id in job.stageIds
    )
    stats.n_jobs, stats.most_tasks = len(job_ids), max(
        (stage.numTasks for stage in stages if stage), default=0
    )
