"""Readers for the Parquet tables of a data folder.

Each reader returns a lazy DataFrame, so Catalyst prunes columns and pushes filters
into the Parquet scan of whatever query uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice lines in the eight-column raw layout."""
    return read_table(spark, folder, "invoice_lines")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered transaction files, one row per text line: file_name, line_no, value, arrived_at."""
    return read_table(spark, folder, "feed_lines")


def dashboard_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stored dashboard filter requests: request_id, requested_at, countries, start_date, end_date."""
    return read_table(spark, folder, "dashboard_requests")
