"""Cutting lineage of iterative jobs in the cluster's shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strataspark.sources.workspace import output_root


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    It names storage shared by the cluster, so checkpoints survive the loss of an executor.
    Where it is unset, a folder under the output root is used, which is shared as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{output_root(spark)}/checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a frame reading it back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder for intermediate tables of a job."""
    return os.path.join(checkpoint_root(spark), "strataspark", *parts)
