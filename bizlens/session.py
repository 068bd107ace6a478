"""Session-level helpers: where jobs may write, and how they cut lineage.

Jobs that publish tables, save models or keep streaming state write below the
shared folder that the cluster names in ``spark.checkpoint.dir``. Each run takes a
fresh sub-folder, so a job never touches data it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    On a local master with neither set, a private folder is created and installed
    as the checkpoint folder; on a cluster the setting is required, because a
    machine-local folder would not be visible to the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder to write to"
        )
    local = tempfile.mkdtemp(prefix="bizlens-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder for one run of ``job``, which the job's writers create."""
    return f"{shared_dir(spark)}/bizlens/{job}/{uuid.uuid4().hex}"


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over all cores before CPU-heavy per-row work.

    Small inputs often arrive as one file with one row group, which Spark cannot
    split; they are redistributed round robin. Inputs already split into at least
    one partition per core are returned unchanged, so large inputs pay no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
