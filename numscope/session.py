"""Where jobs keep their durable working files.

Jobs that write tables, models or streaming checkpoints take an explicit
output folder.  When none is given they use a fresh run folder under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach, so written tables survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and written tables"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the session's shared folder."""
    root = checkpoint_root(spark)
    jsc = spark.sparkContext._jsc.sc()
    if not jsc.getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of ``job``: under ``out_dir`` if given,
    else under the shared checkpoint folder.  Never reused across runs."""
    base = out_dir.rstrip("/") if out_dir else checkpoint_root(spark) + "/numscope"
    return f"{base}/{job}/{uuid.uuid4().hex}"


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.  It does so
    once the Spark driver's garbage collector finds their plans unused, which
    by default it looks for every half hour: too late for a job that moves as
    much data as it reads, several times."""
    spark.sparkContext._jvm.System.gc()
