"""Where jobs keep materialized data: the session's checkpoint location."""

from __future__ import annotations

from pyspark.sql import SparkSession

# A folder for local-mode sessions that name none; an application may set it.
local_checkpoints: str | None = None


def checkpoint_base(spark: SparkSession) -> str:
    """The session's checkpoint location, where jobs keep materialized and scratch data.

    It is set with ``spark.checkpoint.dir``; on a cluster it must be a folder
    that every executor shares.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not (local_checkpoints and sc.master.startswith("local") and not sc.master.startswith("local-cluster")):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        sc.setCheckpointDir(local_checkpoints)
    return sc.getCheckpointDir()
