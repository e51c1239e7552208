"""Survey CSV landing folders and published report folders."""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options shared by every CSV scan: a header row, quoted fields that may span
# lines (quotes doubled inside them), empty fields read as null, and every file under
# the folder tree read without turning sub-folder names into columns.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "mode": "PERMISSIVE",
    "recursiveFileLookup": "true",
}

# A quoted empty field ("") is an empty text, not a missing value. The reader marks it
# with this control character, and text columns turn the mark back into "".
EMPTY_TEXT_MARK = "\u0001"


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, grouped by their first line."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    # Lines of a block are numbered in order, so the least number in block 0 is the header. It is
    # found without the texts, which would have to be sorted.
    first = lines.where("block = 0").groupBy("file").agg(F.min("at").alias("at"))
    heads = lines.join(F.broadcast(first), ["file", "at"]).withColumnRenamed("value", "header")
    return [[unquote(f) for f in row.files] for row in heads.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()]


def _column_types(texts: DataFrame) -> dict[str, str]:
    """bigint, double or string for each column, by all its values; string if it has none."""
    checks = []
    for i, name in enumerate(texts.columns):
        c = F.col(f"`{name}`")
        # Numbers start with a digit, a sign or white space, all up to "9", or spell NaN or
        # infinity. Other texts are told by their first letter, since failed casts are slow.
        numeric = (F.ascii(c) <= ord("9")) | F.substring(c, 1, 1).isin(*"NnIi")
        whole = (F.ascii(c) <= ord("9")) & c.rlike(r"^[+-]?\d+\z")
        checks += [F.count(c).alias(f"n{i}"), F.count(F.when(whole, c.try_cast("bigint"))).alias(f"whole{i}"), F.count(F.when(numeric, c.try_cast("double"))).alias(f"number{i}")]
    seen = texts.agg(*checks).first()
    kind = lambda i: "bigint" if seen[f"whole{i}"] == seen[f"n{i}"] else "double" if seen[f"number{i}"] == seen[f"n{i}"] else "string"
    return {name: kind(i) if seen[f"n{i}"] else "string" for i, name in enumerate(texts.columns)}


def read_survey_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every headered CSV file under ``path`` with one schema for all files.

    Without ``schema``, each file's columns are bound by its own header, so files may order
    them differently or lack some (null there). Types are inferred across all files:
    whole-number columns become bigint, numeric ones double (NaN allowed), anything else
    string. Header names are kept as written. Empty fields are null; a quoted empty
    field is an empty text.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_TEXT_MARK)
    if schema is not None:
        # Bind by header name, not position, and fail on a header that does not match.
        df = reader.option("enforceSchema", "false").schema(schema).csv(path)
        types = {}
    else:
        groups = _files_by_header(spark, path)
        parts = [reader.csv(files) for files in groups] if len(groups) > 1 else [reader.csv(path)]
        df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        types = _column_types(df)

    def restore(f: T.StructField):
        c = F.col(f"`{f.name}`")
        if types.get(f.name, "string") != "string":
            return c.cast(types[f.name]).alias(f.name)
        if isinstance(f.dataType, T.StringType):
            return F.when(c == F.lit(EMPTY_TEXT_MARK), F.lit("")).otherwise(c).alias(f.name)
        return c

    return df.select(*[restore(f) for f in df.schema.fields])


def write_survey_csv(df: DataFrame, path: str) -> None:
    """Write picks as headered CSV files readable by ``read_survey_csv``."""
    df.write.mode("overwrite").options(
        header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)


def write_report(df: DataFrame, path: str) -> int:
    """Replace the Parquet folder at ``path`` with ``df`` and return the rows written.

    The report is written to a new folder beside ``path`` and takes its place only when it is
    complete, so a failed write leaves the earlier report as it was. That one is kept under
    ``_replaced`` in the same parent folder until someone clears it up. The count is observed
    during the write itself, so the report runs once.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    version = uuid.uuid4().hex
    written, replaced = f"{parent}/_written/{name}-{version}", f"{parent}/_replaced/{name}-{version}"
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(written)
    _switch(df.sparkSession, written, path, replaced)
    return int(seen.get["rows"])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, which may hold wildcards, names any file or folder."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(at)
    return found is not None and len(found) > 0


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a finished folder, in one step on file systems that can."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if not at(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(at(path), at(target)):
        raise OSError(f"cannot move {path} to {target}")


def _switch(spark: SparkSession, new: str, path: str, replaced: str) -> None:
    """Put the folder ``new`` in the place of ``path``, which moves to ``replaced`` if it exists."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = at(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moved = fs.exists(at(path))
    fs.mkdirs(at(replaced).getParent())
    if moved and not fs.rename(at(path), at(replaced)):
        raise OSError(f"cannot replace {path}")
    if not fs.rename(at(new), at(path)):
        if moved:
            fs.rename(at(replaced), at(path))
        raise OSError(f"cannot write {path}")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
