"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strataspark.plans.lineage import scratch_path


def store(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` once and return it as read back: what follows neither repeats its work nor
    depends on the executors that did it."""
    path = scratch_path(df.sparkSession, "stored", uuid.uuid4().hex)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
