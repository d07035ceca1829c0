"""Corrections of stored tables: files that were loaded twice, and customers who ask to be forgotten.

Plain Parquet tables can't change single rows, so a table is written anew beside the old one and then replaced.
Neither job reads delivered files that are not concerned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.quality import duplicate_deliveries
from tillroll.plans import publish
from tillroll.plans.nightly import MARTS, own_table, stored_mart
from tillroll.schema import CLEAN_TABLE, CUSTOMER_MART, RAW_COLUMNS, RAW_TABLE
from tillroll.session import scratch_folder
from tillroll.sources.catalog import qualified
from tillroll.sources.files import csv_rows

WITHDRAWN_DDL = "file_name STRING, State STRING, Folder STRING, RawBefore BIGINT, RawAfter BIGINT"


def without_rows(table: DataFrame, removed: DataFrame) -> DataFrame:
    """``table`` without one equal row for each of ``removed``; NULL equals NULL, further equal rows stay.

    Only rows that equal a removed one are grouped and counted; the others pass the joins, which need no
    shuffle while the removed rows are few.
    """
    columns = table.columns
    keys = removed.select(*(F.col(c).alias(f"_{c}") for c in columns)).distinct()
    equal = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return table.join(keys, equal, "left_anti").unionByName(table.join(keys, equal, "left_semi").exceptAll(removed.select(*columns)))


def _finish_withdrawal(spark: SparkSession, database: str, table: str) -> None:
    """Complete withdrawals that are prepared: replace the raw table, then rebuild what is published."""
    log = spark.table(table)
    done = log.where("State = 'done'").select("file_name")
    pending = log.where("State = 'prepared'").join(done, "file_name", "left_anti").select(*log.columns)
    first = pending.first()  # the files of one run share all but their name
    if not first:
        return
    raw = qualified(database, RAW_TABLE)
    rows = spark.table(raw).count()
    if rows not in (first.RawBefore, first.RawAfter):
        raise RuntimeError(f"{raw} was changed by another job during a withdrawal: {rows} rows, {first.RawBefore} before it")
    if rows != first.RawAfter:
        spark.read.schema(spark.table(raw).schema).parquet(first.Folder).write.insertInto(raw, overwrite=True)
        spark.catalog.refreshTable(raw)
    publish.transform_and_publish(spark, database)
    pending.withColumn("State", F.lit("done")).checkpoint().write.insertInto(table)
    spark.catalog.refreshTable(table)


def withdraw_repeated_deliveries(spark: SparkSession, deliveries: DataFrame, database: str) -> DataFrame:
    """Take files whose content had come before under another name out of a loaded database; return its fact table.

    ``deliveries`` has the lines of all files loaded: ``file_name``, ``arrived_at``, ``line_no``, ``value``. Each
    repeated file's rows leave the raw table as often as the file holds them, and the fact table and marts are
    rebuilt from the rest. ``withdrawn_files`` in the database's quarantine lists the files withdrawn, which
    later runs leave alone; a run that was cut off is completed first.
    """
    table = own_table(spark, database, "withdrawn_files", WITHDRAWN_DDL)
    _finish_withdrawal(spark, database, table)
    repeated = duplicate_deliveries(deliveries).where("file_name != OriginalFile").select("file_name").distinct()
    names = repeated.join(spark.table(table), "file_name", "left_anti").checkpoint()
    if names.isEmpty():
        return spark.table(qualified(database, CLEAN_TABLE))
    copies = deliveries.join(names, "file_name")  # copies under one name are alike, and loaded once
    loaded = copies.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    rows = csv_rows(copies.where("line_no > 1").join(loaded, ["file_name", "arrived_at"], "left_semi"))
    raw = spark.table(qualified(database, RAW_TABLE))
    with scratch_folder(spark, "withdrawal") as folder:
        without_rows(raw.select(*RAW_COLUMNS), rows).write.parquet(folder)
        counts = [F.lit(raw.count()).cast("long").alias("RawBefore"), F.lit(spark.read.parquet(folder).count()).cast("long").alias("RawAfter")]
        names.select("file_name", F.lit("prepared").alias("State"), F.lit(folder).alias("Folder"), *counts).write.insertInto(table)
        spark.catalog.refreshTable(table)
        _finish_withdrawal(spark, database, table)
    return spark.table(qualified(database, CLEAN_TABLE))


def _forgotten(customers: list[str]) -> Column:
    """CustomerID with the listed numbers, compared exactly, made NULL."""
    return F.when(~F.col("CustomerID").isin(customers), F.col("CustomerID"))


def erase_customers(spark: SparkSession, customers: list[str], database: str) -> DataFrame:
    """Blank the listed customer numbers in every stored table; return the customer mart.

    Their lines stay, so that sales figures do too; in the customer mart their spend and lines join the group
    without a number. Tables are replaced whole, with all their earlier files and directories, if they hold a
    listed number, those of the quarantine included. Raises if one is left anywhere.
    """
    raw, clean, mart = (qualified(database, t) for t in (RAW_TABLE, CLEAN_TABLE, CUSTOMER_MART))
    quarantine = f"{database}_quarantine"
    own = [qualified(quarantine, t) for t in ("rejected_lines", "rejected_deliveries") if spark.catalog.tableExists(f"{quarantine}.{t}")]
    named = F.col("CustomerID").isin(customers)
    for table in (raw, clean, *own):
        rows = spark.table(table)
        if rows.where(named).isEmpty():
            continue
        with scratch_folder(spark, "erasure") as folder:
            rows.withColumn("CustomerID", _forgotten(customers)).write.parquet(folder)
            spark.read.schema(rows.schema).parquet(folder).write.insertInto(table, overwrite=True)
            spark.catalog.refreshTable(table)
    if not spark.table(mart).where(named).isEmpty():
        by_customer = any(c.isPartition for c in spark.catalog.listColumns(mart))
        with scratch_folder(spark, "erasure") as folder:
            rows = stored_mart(spark, database, CUSTOMER_MART).withColumn("CustomerID", _forgotten(customers))
            MARTS[CUSTOMER_MART].merged(rows).write.parquet(folder)
            publish.write_customer_mart(spark.read.parquet(folder), mart, by_customer)
    left = [table for table in (raw, clean, mart, *own) if not spark.table(table).where(named).isEmpty()]
    if left:
        raise RuntimeError(f"Customer numbers to be erased are left in {', '.join(left)}")
    return stored_mart(spark, database, CUSTOMER_MART)
