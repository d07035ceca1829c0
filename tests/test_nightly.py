"""The nightly update on a small published database and made-up deliveries."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tillroll.operators import marts
from tillroll.plans import nightly, publish
from tillroll.schema import RAW_DDL
from tillroll.sources import catalog
from tillroll.sources.tables import feed_lines, invoice_lines

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
# Made-up lines: a sale, one dated in a new month, one without a country, a return, one that isn't a number.
LINES = [HEADER, "1,A1,MUG,2,1/5/2024 0:00,2.5,7,France", '2,B2,"LAMP, RED",1,2/5/2024 10:00,10,8,Spain', "3,A1,MUG,1,bad date,1.25,7,", "", "C4,A1,MUG,-1,1/6/2024 9:00,2.5,7,France", "5,A1,MUG,many,1/6/2024 9:00,2.5,7,France"]


def deliveries(spark, *files):
    """(name, day it arrived, lines) of each as a table of lines."""
    rows = [(name, dt.datetime(2024, 3, day), k, line) for name, day, lines in files for k, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, line_no int, value string")


@pytest.fixture()
def database(spark, scratch):
    """A published database with a few made-up lines, countries '' and NULL among them."""
    name = f"nightly_{uuid.uuid4().hex[:8]}"
    catalog.create_sales_database(spark, name, os.path.join(scratch, name))
    rows = [("9", "A1", "MUG", 1, "12/1/2023 8:00", 3.0, "7", country) for country in ("France", "", None, "Peru")]
    spark.createDataFrame(rows, RAW_DDL).write.insertInto(catalog.create_raw_table(spark, name))
    publish.transform_and_publish(spark, name)
    return name


def state(spark, database):
    tables = [f"{database}.{t.tableName}" for t in catalog.list_tables(spark, database).collect()]
    own = [f"{database}_quarantine.{t}" for t in ("deliveries", "rejected_deliveries", "updates")]
    return {t: sorted(map(str, spark.table(t).collect())) for t in tables + own if spark.catalog.tableExists(t)}


def expected(spark, database):
    """The marts by their queries over the whole fact table."""
    fact, rows = spark.table(f"{database}.ecommerce_transformed"), set()
    text = lambda v: None if v is None else str(v)
    rows |= {("sales_per_country", r.Country, None, r.TotalSales, None) for r in marts.sales_per_country(fact).collect()}
    rows |= {("monthly_sales", text(r.Year), text(r.Month), r.MonthlySales, None) for r in marts.monthly_sales(fact).collect()}
    rows |= {("customer_metrics", r.CustomerID, None, r.TotalPurchases, r.NumberOfTransactions) for r in marts.customer_metrics(fact).collect()}
    rows |= {("product_performance", r.StockCode, r.Description, r.TotalRevenue, r.TotalQuantitySold) for r in marts.product_performance(fact).collect()}
    return rows


def test_new_files_join_and_repeats_are_skipped(spark, database):
    published = {f for f in spark.table(f"{database}.ecommerce_transformed").inputFiles()}
    feed = deliveries(spark, ("a.csv", 1, LINES), ("a (1).csv", 2, LINES), ("a.csv", 3, LINES), ("b.csv", 4, [HEADER]))
    result = nightly.apply_deliveries(spark, feed, database)
    assert {tuple(r) for r in result.collect()} == expected(spark, database)
    countries = {r.Key1: r.Revenue for r in result.where("Mart = 'sales_per_country'").collect()}
    assert countries == {"France": 8.0, "": 3.0, None: 4.25, "Peru": 3.0, "Spain": 10.0}
    assert spark.table(f"{database}.ecommerce_raw").count() == 4 + 5
    assert published < {f for f in spark.table(f"{database}.ecommerce_transformed").inputFiles()}
    rejected = spark.table(f"{database}_quarantine.rejected_deliveries").collect()
    assert {(r.file_name, r.InvoiceNo, r.Reason) for r in rejected} == {("a.csv", "C4", "quantity_not_positive"), ("a.csv", "5", "quantity_null")}
    skipped = {(r.file_name, r.arrived_at.day, r.OriginalFile, r.OriginalArrival.day) for r in nightly.skipped_deliveries(spark, database).collect()}
    assert skipped == {("a (1).csv", 2, "a.csv", 1), ("a.csv", 3, "a.csv", 1)}

    before = state(spark, database)
    nightly.apply_deliveries(spark, feed, database)
    assert state(spark, database) == before

    later = feed.unionByName(deliveries(spark, ("again.csv", 9, LINES), ("c.csv", 9, LINES[:2])))
    result = nightly.apply_deliveries(spark, later, database)
    assert spark.table(f"{database}.ecommerce_raw").count() == 4 + 5 + 1
    assert {tuple(r) for r in result.collect()} == expected(spark, database)
    assert nightly.skipped_deliveries(spark, database).where("file_name = 'again.csv'").first().OriginalFile == "a.csv"


def test_marts_that_do_not_reconcile_publish_nothing(spark, database):
    wrong = spark.table(f"{database}.customer_metrics").withColumn("TotalPurchases", F.col("TotalPurchases") + 1)
    publish.write_customer_mart(wrong.checkpoint(), f"{database}.customer_metrics", by_customer=False)
    nightly.finish_update(spark, database)
    before = state(spark, database)
    with pytest.raises(ValueError, match="customer_metrics"):
        nightly.apply_deliveries(spark, deliveries(spark, ("a.csv", 1, LINES)), database)
    after = state(spark, database)
    assert {t: after[t] for t in before} == before and not after.get(f"{database}_quarantine.deliveries")


@pytest.mark.parametrize("step", ["write_country_mart", "write_product_mart"])
def test_next_run_completes_an_interrupted_switch(spark, database, monkeypatch, step):
    feed = deliveries(spark, ("a.csv", 1, LINES))
    with monkeypatch.context() as broken:
        broken.setattr(publish, step, lambda *a: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            nightly.apply_deliveries(spark, feed, database)
    result = nightly.apply_deliveries(spark, feed, database)
    assert spark.table(f"{database}.ecommerce_raw").count() == 4 + 5
    assert {tuple(r) for r in result.collect()} == expected(spark, database)


def test_update_of_the_tables(spark, small):
    name = f"nightly_{uuid.uuid4().hex[:8]}"
    catalog.create_sales_database(spark, name)
    invoice_lines(spark, small).write.insertInto(catalog.create_raw_table(spark, name))
    publish.transform_and_publish(spark, name, partition_products=True)
    result = nightly.apply_deliveries(spark, feed_lines(spark, small), name)
    assert {tuple(r) for r in result.collect()} == expected(spark, name)
