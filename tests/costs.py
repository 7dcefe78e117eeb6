"""Collect Spark stage metrics for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter of input and shuffle records for the block's jobs, populated on exit."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics["read"] += stage.inputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()
        metrics["fetched"] += stage.shuffleReadRecords()
