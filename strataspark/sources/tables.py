"""Reading input tables and storing the processed table in the session catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strataspark.schema import DEFAULT_TABLE


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def split_name(qualified: str) -> tuple[str | None, str]:
    parts = qualified.split(".")
    if len(parts) == 1:
        return None, parts[0]
    return ".".join(parts[:-1]), parts[-1]


def ensure_database(spark: SparkSession, qualified: str) -> None:
    database, _ = split_name(qualified)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def _new_version(spark: SparkSession, qualified: str) -> str:
    """A new folder for the next version of a table, beside those of its database."""
    ensure_database(spark, qualified)
    database, name = split_name(qualified)
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{home.rstrip('/')}/{name}_versions/{uuid.uuid4().hex}"


def replace_table(df: DataFrame, qualified: str = DEFAULT_TABLE) -> None:
    """Replace a Parquet table as a whole, creating its database if missing.

    Each version is written to a new folder beside the database's tables, and the name is
    pointed at it only after the write has succeeded, so a failed write leaves the old
    table as it was. With unchanged columns the name exists all the time. Files of earlier
    versions stay until they are cleaned up by hand.
    """
    spark = df.sparkSession
    location = _new_version(spark, qualified)
    df.write.parquet(location)
    if spark.catalog.tableExists(qualified) and _can_move(spark, qualified, location):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.catalog.refreshTable(qualified)
        return
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    # Sub-folders belong to the table, so rows can be added a whole folder at a time.
    spark.catalog.createTable(qualified, location, "parquet", recursiveFileLookup="true")


def _can_move(spark: SparkSession, qualified: str, location: str) -> bool:
    """Whether the table takes the files in ``location`` as they are: same columns, no partitions,
    and made to read sub-folders."""
    options = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Storage Properties' and lower(data_type) like '%recursivefilelookup=true%'")
    if options.isEmpty():
        return False
    columns = spark.catalog.listColumns(qualified)
    written = [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(location).schema]
    return written == [(c.name, c.dataType) for c in columns] and not any(c.isPartition for c in columns)


def table_location(spark: SparkSession, qualified: str) -> str:
    """The folder that holds the files of a table."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'")
    return details.first().data_type.rstrip("/")


def store_and_read_back(df: DataFrame, qualified: str = DEFAULT_TABLE) -> DataFrame:
    replace_table(df, qualified)
    return df.sparkSession.table(qualified)


def truncate(spark: SparkSession, qualified: str = DEFAULT_TABLE) -> tuple[int, int]:
    """Empty a table but keep it and its schema; return (rows left, columns kept).

    Fails, creating nothing, when the table does not exist.
    """
    if not spark.catalog.tableExists(qualified):
        raise ValueError(f"table {qualified} does not exist")
    replace_table(spark.table(qualified).limit(0), qualified)
    table = spark.table(qualified)
    return table.count(), len(table.columns)


def replace_partitioned_table(df: DataFrame, qualified: str, keys: list[str]) -> DataFrame:
    """Replace a Parquet table divided by ``keys``, its last columns, and return it read back.

    The rows of one key lie in files of their own, so a filter on the keys opens only those.
    Rows are dealt out by key, and adaptive execution spreads a large key over several tasks and
    files. As in ``replace_table``, a failed write leaves the earlier table as it was.
    """
    if df.columns[-len(keys) :] != keys:
        raise ValueError("the keys must be the last columns")
    spark = df.sparkSession
    location = _new_version(spark, qualified)
    df.hint("rebalance", *keys).write.partitionBy(*keys).parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} ({df.schema.toDDL()}) USING parquet PARTITIONED BY ({', '.join(keys)}) LOCATION '{location}'")
    spark.catalog.recoverPartitions(qualified)
    return spark.table(qualified)


def reset_table(spark: SparkSession, qualified: str = DEFAULT_TABLE, show: int = 5) -> tuple[int, int, int]:
    """Show some rows of a table, then empty it; return the rows before, shown and left.

    The table keeps its name and columns. If it is missing or cannot be read for the preview,
    this fails before anything is emptied.
    """
    table = spark.table(qualified)
    rows_before, preview = table.count(), table.limit(show).collect()
    spark.createDataFrame(preview, table.schema).show(show, truncate=False)
    rows_left, _ = truncate(spark, qualified)
    return rows_before, len(preview), rows_left
