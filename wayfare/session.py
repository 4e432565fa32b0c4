"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library is tuned for. Adaptive execution re-plans joins at run
# time (broadcast when a side turns out small, split skewed partitions) and
# coalesces small shuffle partitions; UTC keeps date arithmetic stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, streaming state and the outputs of jobs that are not given an
    explicit folder live under it, so they survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """Where jobs keep outputs they are not given a folder for.

    The checkpoint folder when one is set, else the session's warehouse
    folder; both are shared by the whole cluster.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/wayfare-runs/{label}-{uuid.uuid4().hex[:12]}"


def pinned(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, so that every row keeps its partition and place, also if an executor is lost.

    Where the session has no checkpoint folder, it gets one under the shared root.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_root(df.sparkSession)}/wayfare-checkpoints")
    return df.checkpoint(eager=True)
