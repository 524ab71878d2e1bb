"""Session settings and shared storage locations.

The reports are plain DataFrame plans, so almost all tuning is left to
Catalyst and adaptive query execution (AQE).  ``build_session`` only pins
the settings the library relies on: UTC time, AQE with skew-join splitting
and partition coalescing, and ANSI arithmetic so an overflow fails loudly
instead of returning a wrong total.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects.  Values are ordinary Spark configuration keys.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "bazaarlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's settings applied.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` so one partition of the largest shuffle stays
    well inside an executor's memory (AQE coalesces small ones at runtime).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must survive lost executors or restarts keep their progress
    and intermediate tables below this folder.  It is read from the
    session and never invented here: a machine-local folder would not
    survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df):
    """``df`` materialised in the shared checkpoint folder, lineage cut.

    Used where a job reads the same intermediate table several times or
    overwrites a table its own plan reads from.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def job_folder(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of ``job_name`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/bazaarlens/{job_name}/{uuid.uuid4().hex}"
