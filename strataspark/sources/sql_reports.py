"""Reports stored as SQL text, run over the processed table under a fixed view name."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from strataspark.sources.files import read_report, write_report

log = logging.getLogger(__name__)

POINTS_VIEW = "survey_points"


def parse_query(spark: SparkSession, text: str) -> DataFrame:
    """The result of ``text``, which must be one valid query.

    Only a query can define a view, so the parser refuses everything that would create, change
    or delete data before any of it runs. Comments and a closing semicolon are allowed.
    """
    view = f"report_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TEMPORARY VIEW {view} AS\n{text}")
    try:
        return spark.table(view)
    finally:
        spark.catalog.dropTempView(view)


def run_sql_report(spark: SparkSession, text: str | None, output_path: str, show: int = 0) -> tuple[str, int | None]:
    """Run one report text and replace ``output_path`` with its result.

    Returns ('skipped', None) for a missing or blank text, ('failed', None) when the text is not
    one valid query over the view, and ('written', rows) otherwise. Earlier output stays unless
    the query succeeds. The first ``show`` rows are printed from the written result.
    """
    if text is None or not text.strip():
        return "skipped", None
    try:
        rows = write_report(parse_query(spark, text), output_path)
    except Exception as exc:
        log.error("report text failed: %s", exc)
        return "failed", None
    if show:
        read_report(spark, output_path).orderBy("_metadata.file_name", "_metadata.row_index").show(show, truncate=False)
    return "written", rows


def read_sql_file(spark: SparkSession, path: str) -> str | None:
    """The text of the file at ``path``; None if it is missing or cannot be read."""
    try:
        found = spark.read.text(path, wholetext=True).first()
    except Exception as exc:
        log.error("no report text at %s: %s", path, exc)
        return None
    return found and found[0]


def sql_reports_from_files(spark: SparkSession, files: list[tuple[str, str, str]], points: DataFrame, show: int = 5) -> DataFrame:
    """Run each report kept as a SQL text file over ``points`` (visible as ``survey_points``).

    ``files`` lists (report name, path of the text, output folder). Returns ``report_name``,
    ``status`` ('written', 'skipped' or 'failed') and ``rows_written``. One bad file does not
    stop the others.
    """
    points.createOrReplaceTempView(POINTS_VIEW)
    results = [(name, *run_sql_report(spark, read_sql_file(spark, path), out, show)) for name, path, out in files]
    return spark.createDataFrame(results, "report_name string, status string, rows_written bigint")


def sql_file_reports(spark: SparkSession, specs: DataFrame, points: DataFrame, output_root: str) -> DataFrame:
    """Run every stored report text over ``points`` (visible as ``survey_points``).

    Report definitions are a small configuration table and are read on the driver; the
    reports themselves run as Spark jobs. Relative output folders resolve under
    ``output_root``. One failing text does not stop the others.
    """
    points.createOrReplaceTempView(POINTS_VIEW)
    results = []
    for spec in specs.select("report_name", "sql_text", "output_folder").collect():
        folder = spec["output_folder"]
        path = folder if "://" in folder or folder.startswith("/") else f"{output_root.rstrip('/')}/{folder}"
        status, rows = run_sql_report(spark, spec["sql_text"], path)
        results.append((spec["report_name"], status, rows))
    return spark.createDataFrame(results, "report_name string, status string, rows_written bigint")
