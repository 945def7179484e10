"""Where jobs keep the files they write.

Jobs that write (snapshots, stores, plan folders, streaming checkpoints) put
their output under a shared folder that every executor can reach: the
cluster's ``spark.checkpoint.dir``, or else the session's warehouse folder
(``spark.sql.warehouse.dir``), which is cluster-wide by design.  A job never
falls back to a machine-local temporary folder.  Each run writes into a
fresh sub-folder, so re-running a job never collides with an earlier run.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else the warehouse folder."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir", None)
    if not d:
        raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: use the configured folder, else one under the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/pkgledger/rdd-checkpoints")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder name for one run of a writing job."""
    return f"{shared_dir(spark)}/pkgledger/{kind}/{uuid.uuid4().hex}"


def checkpoint_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` to the shared folder and count it, computing it once.

    The rows are persisted while the count runs, so the checkpoint write that
    follows does not recompute them, and released once the files exist.  The
    returned DataFrame's plan is a plain scan of the checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=False)
    n = out.count()
    cached.unpersist(blocking=False)
    return out, n


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed, for plans that read it more than once."""
    return checkpoint_counted(df)[0]
