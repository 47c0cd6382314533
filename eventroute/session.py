"""Session settings the router relies on, and the shared folder for job output.

Every job that writes (warehouse, cells, stream checkpoints) writes below the
folder named by ``spark.checkpoint.dir``: on a cluster that is shared storage
every executor can reach, so written tables and checkpoints survive the loss of
an executor.  The library never invents a machine-local folder; callers that run
without the setting (tests, a laptop) set it themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that message parsing depends on.

    A repeated object key is valid JSON for the router and the last occurrence
    wins; Spark's variant parser only accepts it with this flag.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing jobs need storage that outlives
    any single executor, and guessing a local path would hide that.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
        except Exception:
            root = None
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage before running writing jobs"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/eventroute/{label}-{uuid.uuid4().hex}"
