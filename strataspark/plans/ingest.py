"""Ingest job: raw survey files to the processed survey table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strataspark.operators.cleaning import _stage_flags, clean_points, require_columns
from strataspark.schema import DEFAULT_TABLE
from strataspark.sources.files import read_survey_csv
from strataspark.sources.tables import replace_table


@dataclass(frozen=True)
class Funnel:
    raw_rows: int
    after_null_filter: int
    after_confidence_filter: int
    after_depth_filter: int
    processed_rows: int


def observed_clean(raw: DataFrame, observation: Observation, **clean_args) -> DataFrame:
    """``clean_points`` with the cleaning funnel counted while the rows stream through.

    The counts are collected by the same action that consumes the result (no extra
    pass over the input) and are exact as long as that action reads every row once.
    """
    require_columns(raw)
    flags = _stage_flags(raw)
    s1 = flags["complete"]
    s2 = s1 & flags["confident"]
    s3 = s2 & flags["deep_enough"]
    watched = raw.observe(
        observation,
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(s1).alias("after_null_filter"),
        F.count_if(s2).alias("after_confidence_filter"),
        F.count_if(s3).alias("after_depth_filter"),
    )
    return clean_points(watched, **clean_args)


def ingest_points(raw: DataFrame, table: str = DEFAULT_TABLE, show: int = 5) -> tuple[DataFrame, Funnel]:
    """Clean ``raw`` picks and replace ``table`` with them; return the table and the funnel.

    Fails before writing anything when a required column is missing, so the stored
    table stays as it was. One pass over the input feeds both the write and the funnel.
    """
    seen = Observation("cleaning_funnel")
    cleaned = observed_clean(raw, seen)
    replace_table(cleaned, table)
    m = seen.get
    funnel = Funnel(m["raw_rows"], m["after_null_filter"], m["after_confidence_filter"],
                    m["after_depth_filter"], m["after_depth_filter"])
    stored = raw.sparkSession.table(table)
    if show:
        stored.show(show)
    return stored, funnel


def ingest_survey(spark: SparkSession, csv_path: str, table: str = DEFAULT_TABLE, show: int = 5) -> tuple[DataFrame, Funnel]:
    """Whole ingest: read every CSV file under ``csv_path``, clean, reproject, grid and store."""
    raw = read_survey_csv(spark, csv_path)
    return ingest_points(raw, table, show)


def funnel_frame(spark: SparkSession, funnel: Funnel) -> DataFrame:
    return spark.createDataFrame(
        [tuple(int(v) for v in (funnel.raw_rows, funnel.after_null_filter, funnel.after_confidence_filter,
                                funnel.after_depth_filter, funnel.processed_rows))],
        "raw_rows bigint, after_null_filter bigint, after_confidence_filter bigint, "
        "after_depth_filter bigint, processed_rows bigint",
    )
