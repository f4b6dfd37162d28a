"""Session settings and the shared work folder.

Every job in the package is a lazy DataFrame plan; these settings only make
sure the plans run the way they are designed to at scale:

* adaptive execution re-plans joins from measured shuffle sizes, so a small
  change set or key list is broadcast only once its real size is known, and a
  hot key is split across tasks (skew join);
* ANSI mode makes a value that does not fit its target type fail the copy
  instead of turning into NULL;
* timestamps are zone-free, so the session zone is pinned to UTC.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
    "spark.scheduler.mode": "FAIR",
}


def build_session(master: str | None = None, app_name: str = "tablesync",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set with ``SparkContext.setCheckpointDir``). Only a local session, whose
    executors all run on this machine, gets a fresh temporary folder when
    none is set; on a cluster the setting is required, since executors on
    other hosts could not see a machine-local folder.
    """
    try:
        context = spark.sparkContext
        root = context.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        context, root = None, None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context is not None and context.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tablesync-")
        context.setCheckpointDir(root)
        root = context.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running jobs")
    return root.rstrip("/")


_made: set[str] = set()


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work root for one job run."""
    return own_folder(f"{shared_work_root(spark)}/tablesync/{purpose}-{uuid.uuid4().hex}")


def own_folder(folder: str) -> str:
    """Note that this process is about to make a folder of a fresh name, so that it may remove it again."""
    _made.add(folder)
    return folder


def remove_run_folder(spark: SparkSession, folder: str) -> bool:
    """Free the storage of a folder that this process has made; any other folder stays."""
    if folder not in _made:
        return False
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _made.discard(folder)
    return True


@contextmanager
def own_pool(spark: SparkSession, pool: str, limit: float | None = None) -> Iterator[None]:
    """Run this thread's Spark jobs in a scheduler pool of their own, for at most ``limit`` seconds.

    With fair scheduling, a large table then leaves room for small ones. Jobs that are still running when the time is
    over are cancelled, and the block ends with a TimeoutError. Only Spark jobs can be cancelled, not other calls;
    their tasks are not interrupted, but end when they next look.
    """
    context, tag = spark.sparkContext, f"tablesync-{uuid.uuid4().hex}"
    ended, expired = threading.Event(), threading.Event()

    def cancel_when_over() -> None:
        if not ended.wait(limit):
            expired.set()
            context.cancelJobsWithTag(tag)
            while not ended.wait(1):  # jobs that began just then
                context.cancelJobsWithTag(tag)

    before = context.getLocalProperty("spark.scheduler.pool")
    context.setLocalProperty("spark.scheduler.pool", pool)
    context.addJobTag(tag)
    watcher = threading.Thread(target=cancel_when_over, daemon=True) if limit is not None else None
    if watcher:
        watcher.start()
    try:
        yield
    except Exception as exc:
        if expired.is_set():
            raise TimeoutError(f"given up after {limit:g} seconds") from exc
        raise
    finally:
        ended.set()
        if watcher:
            watcher.join()
        context.removeJobTag(tag)
        context.setLocalProperty("spark.scheduler.pool", before)


def default_parallelism(spark: SparkSession) -> int:
    """The session's task parallelism (shuffle partitions, or the cluster's cores if larger)."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        return max(shuffle, spark.sparkContext.defaultParallelism)
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        return shuffle
