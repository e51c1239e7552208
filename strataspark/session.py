"""Session settings the jobs are designed for.

The jobs never create or change a session themselves; applications apply these when
they build theirs. Values are starting points for large inputs: adaptive execution
re-plans joins at run time (broadcasting a side only when its measured size is under
the threshold), coalesces small shuffle partitions and splits skewed ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_settings(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Settings for a cluster run; ``shuffle_partitions`` is the pre-coalescing count."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.shuffle.partitions": str(int(shuffle_partitions)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.parquet.filterPushdown": "true",
    }


def configure(builder: SparkSession.Builder, shuffle_partitions: int = 4000) -> SparkSession.Builder:
    """Apply ``recommended_settings`` to a session builder."""
    for key, value in recommended_settings(shuffle_partitions).items():
        builder = builder.config(key, value)
    return builder
