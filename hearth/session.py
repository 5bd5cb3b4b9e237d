"""Session-level helpers: time zone, checkpoint folder and scratch folders.

Every job in this package reads wall-clock timestamps as UTC.  The helpers
here make that explicit and give jobs a shared place to cut lineage or stage
intermediate tables: the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

#: Jobs of one session that run side by side.
JOBS_AT_ONCE = 4


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; conversions between zoned instants
    and wall-clock timestamps then mean UTC wall-clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let a task list many folders of a partitioned table.  Spark starts one
    task for each folder otherwise, which takes seconds for a few years of days."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)


def job_threads() -> ThreadPoolExecutor:
    """Threads for jobs that do not wait for each other, so that one job's
    planning and file moves overlap with the tasks of others."""
    return ThreadPoolExecutor(JOBS_AT_ONCE)


def start_job(spark: SparkSession, threads: ThreadPoolExecutor, job: Callable, *args) -> Future:
    """Run ``job(*args)`` in one of ``threads`` with the caller's job settings."""
    return threads.submit(inheritable_thread_target(spark)(job), *args)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` (or a folder set on the context).
    Only a local-mode session without one gets a fresh folder of its own; on a
    cluster a missing setting is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearth-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example on HDFS or an object store) before running this job"
    )


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for staging a
    table that a job writes and reads back within one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/hearth-{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)
    so later stages neither recompute it nor depend on lost executors.

    The rows are cached while the checkpoint is written, because writing a
    reliable checkpoint runs the plan a second time otherwise."""
    checkpoint_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
