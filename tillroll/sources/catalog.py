"""The sales database in the session catalog: create, load, list, read and cached SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import RAW_DDL, RAW_TABLE
from tillroll.sources.files import scan_csv_header, scan_delimited

READERS = {"csv": scan_csv_header, "delimited": scan_delimited}


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_sales_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if absent; existing tables and data are left alone."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_raw_table(spark: SparkSession, database: str) -> str:
    """Create the raw table (eight raw columns, Parquet) if absent, keeping its rows; return its name."""
    name = qualified(database, RAW_TABLE)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({RAW_DDL}) USING parquet")
    return name


def load_append(spark: SparkSession, path: str, table: str, mode: str = "append", reader: str = "csv") -> DataFrame:
    """Load delivered files into an existing raw table and return the table.

    ``mode='append'`` adds one row per parsed line, so loading the same files twice
    holds their rows twice (identical lines can be real sales and are never dropped);
    ``mode='overwrite'`` replaces the table's rows. ``reader`` is ``'csv'`` (quotes
    honoured, first line skipped) or ``'delimited'`` (every comma splits).
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    rows = READERS[reader](spark, path)
    rows.write.mode(mode).insertInto(table, overwrite=(mode == "overwrite"))
    spark.catalog.refreshTable(table)
    return spark.table(table)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Permanent tables of the database; temporary views are left out."""
    return (
        spark.sql(f"SHOW TABLES IN `{database}`")
        .filter(~F.col("isTemporary"))
        .select("tableName")
    )


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """A whole catalog table with its stored columns and types."""
    return spark.table(table)


def cached_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run SQL once and reuse its result for later calls with the same text.

    The result is registered with Spark's cache manager, which matches later calls by
    plan, so they read the cached data instead of the tables. Overwriting a table the
    query reads drops the cached entry, so the first call after a republish reads the
    new contents.
    """
    result = spark.sql(query)
    result.cache()
    return result
