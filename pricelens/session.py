"""Session settings and the shared work folder used by jobs that write tables.

Jobs that cut lineage or write intermediate tables put them under the folder
named by ``spark.checkpoint.dir``. On a cluster that setting must point at a
shared file system; only a local-mode session without it gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "pricelens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for.

    AQE is on so shuffle partitions coalesce and skewed sort-merge joins split
    at run time; the session time zone is UTC because months and years are
    calendar UTC periods.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    The folder comes from the session. When it is unset, a local-mode session
    gets a new temporary folder (as in tests); any other master must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a shared folder before running jobs")
        current = tempfile.mkdtemp(prefix="pricelens-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else current
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named path under the checkpoint root for one run (not yet created)."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module) -> None:
    """Send the functions of ``module`` to Python workers by value.

    Functions that run inside tasks (``mapInPandas``) are then usable on executors
    where the package is not installed; the modules they import (pandas, pyarrow)
    are still imported on the worker.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
