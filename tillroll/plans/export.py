"""CSV export of the filtered dashboard lines, written in parallel by the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import CLEAN_COLUMNS, CLEAN_SCHEMA

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

# Standard CSV: quote only fields that need it, double inner quotes, keep white space,
# write NULL and '' alike as an empty field, and times as UTC text.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_TEXT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_TEXT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
}


def export_csv(filtered: DataFrame, folder: str, max_rows_per_file: int | None = None) -> None:
    """Write the lines as UTF-8 CSV files with a header line into ``folder`` (replacing it).

    Each task writes its own files; ``max_rows_per_file`` splits them into files of at
    most that many lines (each with its header) for downloads of bounded size.
    """
    writer = filtered.select(*CLEAN_COLUMNS).write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_rows_per_file))
    writer.csv(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported files back with the clean-line types (empty fields come back NULL)."""
    return spark.read.schema(CLEAN_SCHEMA).options(**CSV_READ_OPTIONS).csv(folder)
