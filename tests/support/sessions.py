"""Helpers to configure Spark sessions, run jobs concurrently and collect stage metrics."""

import uuid
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import SparkSession


def create_session(spark: SparkSession, **settings: object) -> SparkSession:
    """Create a new session with the given ``spark.armlog`` settings."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.armlog.{name}", str(value))
    return session


def run_concurrently(
    func: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Run ``func`` on the cases in a thread pool, since a small job uses only one core.

    Each returned future holds the result or exception of its own case.
    """
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def get_rows_read_per_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Return the rows read from files by each stage of ``action``, from Spark's task metrics."""
    return [stage.inputRecords() for stage in get_stage_metrics(spark, action)]


def get_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's metrics for each stage it triggers."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    # Spark evicts skipped stages from its status store early, so drop any that are missing.
    stage_ids = filter(
        sc.statusTracker().getStageInfo, {n for job in jobs for n in job.stageIds}
    )
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
