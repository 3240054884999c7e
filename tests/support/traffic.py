"""Capture Spark shuffle and output metrics for a block of test code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the block's ``shuffled_rows``, ``shuffled_bytes`` and ``written_rows``."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    # In long sessions Spark evicts stages from the status store, starting with skipped stages, which wrote no data.
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    for stage_id in filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
        metrics["written_rows"] += stage.outputRecords()
