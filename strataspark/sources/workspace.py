"""Where jobs write their outputs when the caller names no folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Session setting naming the shared folder for published reports and job outputs.
OUTPUT_ROOT_CONF = "spark.strataspark.outputRoot"


def output_root(spark: SparkSession, source: str | None = None) -> str:
    """Output folder for jobs run against the input folder ``source``.

    Defaults to ``survey_outputs`` under the session's warehouse folder (shared storage
    on a cluster); each input folder gets its own subfolder so that runs over different
    inputs do not replace each other's outputs.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/survey_outputs"
    if source:
        tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
        root = f"{root.rstrip('/')}/{source.rstrip('/').split('/')[-1]}-{tag}"
    return root


def run_root(spark: SparkSession, source: str) -> str:
    """A new folder under ``output_root``, so that runs side by side do not meet."""
    return f"{output_root(spark, source)}/{uuid.uuid4().hex}"
