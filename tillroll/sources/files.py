"""Readers for delivered transaction files.

Two readers give the raw eight-column layout:

- :func:`scan_csv_header` reads standard CSV (quotes honoured, doubled quotes inside
  quoted fields) and skips each file's first line, header or not. This is the default.
- :func:`scan_delimited` reads the files the way a plain comma-delimited text table
  does: every line, the first included, split at every comma with quotes as
  ordinary characters. A quoted comma therefore shifts the later fields.

Both are splittable line-oriented scans, with typing by built-in expressions. The CSV reader's lines pass
through an Arrow batch function, since only the order of rows tells which line is a file's first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from tillroll.schema import RAW_COLUMNS, RAW_TEXT_SCHEMA

# Field spellings of a number.
SIGNED_INTEGER = r"^[+-]?\d+\z"
INTEGER_WITH_CUT_FRACTION = r"^[+-]?\d+(\.\d+)?\z"
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
PADDED_DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*\z"


def _null_marker(field: Column) -> Column:
    """``\\N`` is the text files' NULL."""
    return F.when(field != F.lit("\\N"), field)


#: Endings of compressed files.
COMPRESSED_NAME = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"
BYTE_ORDER_MARK = "\ufeff"

# Files with at most this many byte-order marks have their marks restored by a broadcast join.
BROADCAST_MARKED_FILES = 100_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` exactly as written, one row each: value.

    Lines split at \\n; a trailing \\r is removed. Hadoop's line reader silently drops a
    UTF-8 byte-order mark at the start of a file; it is put back on that file's first
    line. A file had one when its size exceeds its lines' bytes plus separators by the
    mark's three bytes (which a compressed file can't show), and its first line is the first row read from its first split,
    so only a per-file aggregate and a join against the (few) marked files are needed.
    """
    read = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
    )
    per_file = read.groupBy("_file").agg(
        F.first("_size").alias("_size"),
        F.sum(F.octet_length("value")).alias("_bytes"),
        F.count(F.lit(1)).alias("_lines"),
        F.min(F.when(F.col("_start") == 0, F.col("_row"))).alias("_first"),
    )
    unexplained = F.col("_size") - F.col("_bytes") - (F.col("_lines") - 1)
    marked = per_file.filter((unexplained >= 3) & ~F.col("_file").rlike(COMPRESSED_NAME)).select(
        "_file", F.col("_first").alias("_row"), F.lit(True).alias("_mark")
    )
    if marked.count() <= BROADCAST_MARKED_FILES:
        marked = F.broadcast(marked)
    joined = read.join(marked, on=["_file", "_row"], how="left")
    value = F.regexp_replace(F.col("value"), "\r$", "")
    restored = F.when(F.col("_mark"), F.concat(F.lit(BYTE_ORDER_MARK), value)).otherwise(value)
    return joined.select(restored.alias("value"))


def scan_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files at ``path``, split at each comma into the eight raw columns.

    Lines end at \\n or \\r\\n. Field i fills column i; missing fields are NULL and
    fields past the eighth are ignored; ``\\N`` is NULL. Text keeps what is written, a
    byte-order mark at the start of a file included (see :func:`read_lines`).
    Quantity takes the integer part of ``[sign]digits[.digits]``; UnitPrice is the 32-bit
    value of a decimal number, surrounding white space allowed; other text is NULL.
    """
    lines = read_lines(spark, path)
    value = F.col("value")
    fields = lines.select(F.split(value, ",", -1).alias("f"))
    raw = [_null_marker(F.get(F.col("f"), i)).alias(name) for i, name in enumerate(RAW_COLUMNS)]
    text = fields.select(*raw)
    quantity = F.when(
        F.col("Quantity").rlike(INTEGER_WITH_CUT_FRACTION),
        F.regexp_extract(F.col("Quantity"), r"^[+-]?\d+", 0).try_cast("int"),
    )
    price = F.when(F.col("UnitPrice").rlike(PADDED_DECIMAL_NUMBER), F.trim(F.col("UnitPrice")).try_cast("float"))
    return text.withColumn("Quantity", quantity).withColumn("UnitPrice", price).select(*RAW_COLUMNS)


def type_csv_fields(text: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the eight text fields of a CSV row: empty and ``\\N`` are NULL, numbers checked.

    Columns named in ``keep`` are carried along in front of the eight.
    """
    cleaned = [F.when((F.col(c) != "") & (F.col(c) != "\\N"), F.col(c)).alias(c) for c in RAW_COLUMNS]
    typed = text.select(*keep, *cleaned)
    quantity = F.when(F.col("Quantity").rlike(SIGNED_INTEGER), F.col("Quantity").try_cast("int"))
    price = F.when(F.col("UnitPrice").rlike(DECIMAL_NUMBER), F.col("UnitPrice").try_cast("float"))
    return typed.withColumn("Quantity", quantity).withColumn("UnitPrice", price).select(*keep, *RAW_COLUMNS)


CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_fields(line: Column) -> Column:
    """A line's eight fields as a struct of texts, by standard CSV quoting."""
    return F.from_csv(line, ", ".join(f"`{f.name}` STRING" for f in RAW_TEXT_SCHEMA.fields), CSV_OPTIONS)


def csv_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed raw rows of CSV lines (``value``, with or without a final \\r), with the columns in ``keep`` in front.

    Blank lines are skipped; the lines given should not include any file's first.
    """
    line = F.regexp_replace("value", r"\r\z", "")
    filled = lines.select(*keep, line.alias("value")).where(F.trim("value") != "")
    return type_csv_fields(filled.select(*keep, csv_fields(F.col("value")).alias("fields")).select(*keep, "fields.*"), keep)


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``start``, which tells files' starts apart and is 0 further on, by whether a row is the first from one."""
    before = 0
    for batch in batches:
        if batch.num_rows:
            start = batch.column("start").to_numpy()
            first = (start != 0) & (start != np.append(before, start[:-1]))
            before = start[-1]
            yield batch.drop_columns(["start"]).append_column("first", pa.array(first))


def marked_lines(reader: DataFrameReader | DataStreamReader, path: str, **more: Column) -> DataFrame:
    """Every line of the text files at ``path``, in batch or as a stream: ``value``, ``more``, and if it is its file's ``first``.

    Only \\n ends a line. A task reads a file's rows in order, so the first one from its start is the first line.
    """
    start = F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")).otherwise(0)
    rows = reader.option("lineSep", "\n").text(path).select("value", *(c.alias(name) for name, c in more.items()), start.alias("start"))
    schema = T.StructType([f for f in rows.schema if f.name != "start"]).add("first", "boolean")
    return rows.mapInArrow(_marked, schema)


def lines_after_first(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """``value`` of every line but each file's first."""
    return marked_lines(reader, path).where(~F.col("first")).select("value")


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the CSV files at ``path`` with the fixed eight-column schema.

    Each file's first line is skipped (header, data or blank), blank lines are skipped, fields
    follow standard CSV quoting, missing fields are NULL and extra fields are ignored. Lines end at \\n or \\r\\n;
    a \\r elsewhere is text.
    """
    return csv_rows(lines_after_first(spark.read, path))
