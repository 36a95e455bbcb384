"""Spark session settings and the shared working folder.

Jobs that write (replica versions, archive batches, CSV files, streaming
checkpoints) put their output under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage;
only a local-mode session without the setting gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tidemark session wants: UTC for day-number arithmetic,
# adaptive execution for runtime re-planning and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "tidemark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with tidemark's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder.

    A local-mode session without one gets a new local folder, set as its
    checkpoint folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A path for a new, uniquely named folder under the shared root."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent driver-side steps (each submitting its own Spark jobs)
    from several threads, so small per-table jobs share the cluster instead
    of queueing; returns each task's result by name and re-raises the first
    failure."""
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
