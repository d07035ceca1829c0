"""Nightly update: new deliveries join the raw table, the fact table and the marts, without a rebuild.

What a publish left in the sales database is extended: lines are appended, and each mart is its stored totals
plus those of the new lines. The database ``<database>_quarantine`` keeps the job's own tables:

- ``deliveries``, one row for each delivery ever seen, with a fingerprint of its content and, if it
  repeats an earlier one, that original. A delivery listed there is never taken again;
- ``rejected_deliveries``, the lines that cleaning drops, with file name and reason;
- ``updates``, the journal of the switch below.

Everything is computed and written aside first, and the new marts must account for all clean lines; until then
no published table is touched. The switch to the new state is then entered in the journal. Each of its steps can
tell whether it has been done, so that the next run completes a switch that was cut off halfway.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import marts
from tillroll.operators.cleaning import clean_lines, rejected_lines
from tillroll.operators.quality import delivery_fingerprints, duplicate_deliveries
from tillroll.plans import publish
from tillroll.schema import CLEAN_TABLE, COUNTRY_MART, CUSTOMER_MART, MONTHLY_MART, PRODUCT_MART, RAW_COLUMNS, RAW_DDL, RAW_TABLE
from tillroll.session import scratch_folder
from tillroll.sources.catalog import create_sales_database, qualified
from tillroll.sources.files import csv_rows

DELIVERY = ["file_name", "arrived_at"]
CONTENT = ["n", "s1", "s2"]
DELIVERIES_DDL = (
    "file_name STRING, arrived_at TIMESTAMP, n BIGINT, s1 DECIMAL(38,0), s2 DECIMAL(38,0), OriginalFile STRING, OriginalArrival TIMESTAMP"
)
REJECTED_DDL = f"file_name STRING, arrived_at TIMESTAMP, {RAW_DDL}, Reason STRING"
UPDATES_DDL = "UpdateId STRING, Folder STRING, State STRING, RawBefore BIGINT, CleanBefore BIGINT, RejectedBefore BIGINT, DeliveriesBefore BIGINT"
CENTS = "decimal(38,2)"


@dataclass(frozen=True)
class Mart:
    """A mart's group columns, its revenue and count columns, and the query that it must equal."""

    keys: tuple[str, ...]
    revenue: str
    number: str | None
    query: Callable[[DataFrame], DataFrame]

    def merged(self, parts: DataFrame) -> DataFrame:
        """One row per group of several marts' rows, money added exactly."""
        sums = [F.sum(F.col(self.revenue).cast(CENTS)).cast("double").alias(self.revenue)]
        sums += [F.sum(self.number).cast("long").alias(self.number)] if self.number else []
        return parts.groupBy(*self.keys).agg(*sums)


MARTS = {
    COUNTRY_MART: Mart(("Country",), "TotalSales", None, lambda clean: marts.sales_per_country(clean, ordered=False)),
    MONTHLY_MART: Mart(("Year", "Month"), "MonthlySales", None, lambda clean: marts.monthly_sales(clean, ordered=False)),
    CUSTOMER_MART: Mart(("CustomerID",), "TotalPurchases", "NumberOfTransactions", marts.customer_metrics),
    PRODUCT_MART: Mart(("StockCode", "Description"), "TotalRevenue", "TotalQuantitySold", lambda clean: marts.product_performance(clean, ordered=False)),
}


def own_table(spark: SparkSession, database: str, name: str, ddl: str) -> str:
    """A table of the database's quarantine, made if absent; its name."""
    create_sales_database(spark, f"{database}_quarantine")
    table = qualified(f"{database}_quarantine", name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet")
    return table


def _directories(spark: SparkSession, database: str, name: str) -> set[str]:
    """The columns by whose values a table's directories are named."""
    return {c.name for c in spark.catalog.listColumns(qualified(database, name)) if c.isPartition}


def stored_mart(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A mart as its query would return it.

    Directory names don't tell '' from NULL. Where a mart is stored by a text, these two groups are taken
    from the fact table, by a filter that skips files without such lines.
    """
    mart, rows = MARTS[name], spark.table(qualified(database, name))
    rows = rows.select(*mart.keys, mart.revenue, *([mart.number] if mart.number else []))
    text = [c for c in _directories(spark, database, name) & set(mart.keys) if rows.schema[c].dataType.simpleString() == "string"]
    if not text:
        return rows
    unnamed = spark.table(qualified(database, CLEAN_TABLE)).where(F.col(text[0]).isNull() | (F.col(text[0]) == ""))
    return rows.where(F.col(text[0]).isNotNull()).unionByName(mart.query(unnamed))


def published_marts(spark: SparkSession, database: str) -> DataFrame:
    """All four marts in one layout: Mart, Key1 and Key2 (group values as text), Revenue, Number."""
    found = None
    for name, mart in MARTS.items():
        keys = [*(F.col(k).cast("string") for k in mart.keys), F.lit(None).cast("string")][:2]
        number = F.col(mart.number) if mart.number else F.lit(None)
        rows = stored_mart(spark, database, name).select(
            F.lit(name).alias("Mart"), keys[0].alias("Key1"), keys[1].alias("Key2"), F.col(mart.revenue).alias("Revenue"), number.cast("long").alias("Number")
        )
        found = rows if found is None else found.unionByName(rows)
    return found


def new_deliveries(deliveries: DataFrame, seen: DataFrame) -> DataFrame:
    """Fingerprint of each delivery that isn't in ``seen``, with its original if the content came before.

    Contents seen in earlier runs are known by fingerprint, those of this run are compared line by line.
    """
    fresh = deliveries.join(seen.select(*DELIVERY), DELIVERY, "left_anti")
    repeated = duplicate_deliveries(fresh)
    before = seen.where("OriginalFile IS NULL").select(*CONTENT, F.col("file_name").alias("EarlierFile"), F.col("arrived_at").alias("EarlierArrival"))
    found = delivery_fingerprints(fresh).join(repeated, DELIVERY, "left").join(before, CONTENT, "left")
    original = [F.coalesce("EarlierFile", "OriginalFile").alias("OriginalFile"), F.coalesce("EarlierArrival", "OriginalArrival").alias("OriginalArrival")]
    return found.select(*DELIVERY, "n", *(F.col(c).cast("decimal(38,0)").alias(c) for c in ("s1", "s2")), *original)


def _append_once(rows: DataFrame, table: str, before: int) -> None:
    """Append to a table that had ``before`` rows, unless an earlier try already did."""
    spark = rows.sparkSession
    spark.catalog.refreshTable(table)
    now = spark.table(table).count()
    if now == before:
        rows.write.insertInto(table)
        spark.catalog.refreshTable(table)
    elif now != before + rows.count():
        raise RuntimeError(f"{table} was changed by another job during an update: {now} rows, {before} before it")


def _switch(spark: SparkSession, database: str, update) -> None:
    """Bring all tables to the state prepared in the update's folder; safe to repeat."""
    staged = lambda name: spark.read.parquet(f"{update.Folder}/{name}")
    rows = staged("rows")
    _append_once(rows.select(*RAW_COLUMNS), qualified(database, RAW_TABLE), update.RawBefore)
    _append_once(clean_lines(rows), qualified(database, CLEAN_TABLE), update.CleanBefore)
    _append_once(staged("rejected"), own_table(spark, database, "rejected_deliveries", REJECTED_DDL), update.RejectedBefore)
    by_customer = "CustomerID" in _directories(spark, database, CUSTOMER_MART)
    by_description = bool(_directories(spark, database, PRODUCT_MART))
    publish.write_country_mart(staged(COUNTRY_MART).select("Country", "TotalSales"), qualified(database, COUNTRY_MART))
    publish.write_monthly_mart(staged(MONTHLY_MART).select("Year", "Month", "MonthlySales"), qualified(database, MONTHLY_MART))
    publish.write_customer_mart(staged(CUSTOMER_MART), qualified(database, CUSTOMER_MART), by_customer)
    product = staged(PRODUCT_MART).select("StockCode", "Description", "TotalQuantitySold", "TotalRevenue")
    publish.write_product_mart(product, qualified(database, PRODUCT_MART), by_description)
    _append_once(staged("deliveries"), own_table(spark, database, "deliveries", DELIVERIES_DDL), update.DeliveriesBefore)
    _record(spark, database, update.asDict() | {"State": "published"})


def _record(spark: SparkSession, database: str, update: dict) -> None:
    table = own_table(spark, database, "updates", UPDATES_DDL)
    spark.createDataFrame([update], UPDATES_DDL).coalesce(1).write.insertInto(table)
    spark.catalog.refreshTable(table)


def finish_update(spark: SparkSession, database: str) -> bool:
    """Complete an update whose switch was cut off; whether there was one."""
    updates = spark.table(own_table(spark, database, "updates", UPDATES_DDL))
    done = updates.where("State = 'published'").select("UpdateId")
    pending = updates.where("State = 'prepared'").join(done, "UpdateId", "left_anti").select(*updates.columns).take(1)
    for update in pending:
        _switch(spark, database, update)
    return bool(pending)


def apply_deliveries(spark: SparkSession, deliveries: DataFrame, database: str) -> DataFrame:
    """Bring a published sales database up to date with new deliveries; return its marts (:func:`published_marts`).

    ``deliveries`` has one row per text line: ``file_name``, ``arrived_at``, ``line_no``, ``value``. Deliveries
    already seen are passed over, and so are those that repeat an earlier one's content, under any name; see
    :func:`skipped_deliveries`. The first line of each is skipped. A mart that doesn't account for all clean
    lines stops the update with nothing published.
    """
    finish_update(spark, database)
    with scratch_folder(spark, "nightly-update") as folder:
        if _prepare(spark, deliveries, database, folder):
            finish_update(spark, database)
    return published_marts(spark, database)


def _prepare(spark: SparkSession, deliveries: DataFrame, database: str, folder: str) -> bool:
    """Write the new state of all tables to ``folder`` and enter it in the journal; whether there is anything new."""
    seen = spark.table(own_table(spark, database, "deliveries", DELIVERIES_DDL))
    lines = deliveries.select("file_name", F.col("arrived_at").cast("timestamp").alias("arrived_at"), "line_no", "value")

    def staged(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    listed = staged("deliveries", new_deliveries(lines, seen))
    if listed.isEmpty():
        return False
    taken = lines.where("line_no > 1").join(listed.where("OriginalFile IS NULL").select(*DELIVERY), DELIVERY)
    rows = staged("rows", csv_rows(taken, tuple(DELIVERY)))
    reasons = rejected_lines(rows, tuple(DELIVERY))
    staged("rejected", reasons)
    clean, fact = clean_lines(rows), spark.table(qualified(database, CLEAN_TABLE))
    merged = {
        name: staged(name, mart.merged(stored_mart(spark, database, name).unionByName(mart.query(clean)))) for name, mart in MARTS.items()
    }
    everything = fact.select("TotalAmount").unionByName(clean.select("TotalAmount"))
    marts.assert_marts_reconcile(marts.mart_reconciliation(everything, merged))

    rejected = own_table(spark, database, "rejected_deliveries", REJECTED_DDL)
    before = {
        "RawBefore": spark.table(qualified(database, RAW_TABLE)).count(),
        "CleanBefore": fact.count(),
        "RejectedBefore": spark.table(rejected).count(),
        "DeliveriesBefore": seen.count(),
    }
    _record(spark, database, {"UpdateId": uuid.uuid4().hex, "Folder": folder, "State": "prepared"} | before)
    return True


def skipped_deliveries(spark: SparkSession, database: str) -> DataFrame:
    """Deliveries that updates passed over, each with the earlier one whose content it repeats."""
    seen = spark.table(own_table(spark, database, "deliveries", DELIVERIES_DDL))
    return seen.where("OriginalFile IS NOT NULL").select(*DELIVERY, "OriginalFile", "OriginalArrival")
