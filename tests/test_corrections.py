"""Withdrawing files that were loaded twice, and erasing customers, on made-up data."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from test_nightly import HEADER, LINES, deliveries

from tillroll.operators import marts
from tillroll.plans import corrections, publish
from tillroll.schema import RAW_DDL
from tillroll.sources import catalog
from tillroll.sources.files import csv_rows


def loaded(spark, scratch, rows):
    name = f"corrected_{uuid.uuid4().hex[:8]}"
    catalog.create_sales_database(spark, name, os.path.join(scratch, name))
    rows.write.insertInto(catalog.create_raw_table(spark, name))
    return name


def rows_of(df):
    return Counter(map(str, df.collect()))


def test_repeated_files_are_withdrawn_once(spark, scratch, monkeypatch):
    other = [HEADER, LINES[1], "6,A1,MUG,3,1/7/2024 0:00,2,9,Peru"]
    feed = deliveries(spark, ("a.csv", 1, LINES), ("copy.csv", 2, LINES), ("copy.csv", 5, LINES), ("b.csv", 3, other), ("a.csv", 4, LINES))
    once = csv_rows(feed.where("line_no > 1 AND (file_name, day(arrived_at)) IN (('a.csv', 1), ('b.csv', 3))"))
    history = spark.createDataFrame([("1", "A1", "MUG", 2, "1/5/2024 0:00", 2.5, "7", "France")], RAW_DDL)  # equals a delivered line
    kept = once.unionByName(history)
    copy = csv_rows(feed.where("line_no > 1 AND file_name = 'copy.csv' AND day(arrived_at) = 2"))
    database = loaded(spark, scratch, kept.unionByName(copy))
    publish.transform_and_publish(spark, database)
    with monkeypatch.context() as broken:
        broken.setattr(publish, "transform_and_publish", lambda *a: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            corrections.withdraw_repeated_deliveries(spark, feed, database)
    for _ in range(2):
        fact = corrections.withdraw_repeated_deliveries(spark, feed, database)
        assert rows_of(spark.table(f"{database}.ecommerce_raw")) == rows_of(kept)
        assert rows_of(spark.table(f"{database}.sales_per_country").select("Country", "TotalSales")) == rows_of(marts.sales_per_country(fact))
    assert [r.file_name for r in spark.table(f"{database}_quarantine.withdrawn_files").where("State = 'done'").collect()] == ["copy.csv"]


@pytest.mark.parametrize("by_customer", [False, True])
def test_erased_customers_leave_no_trace(spark, scratch, by_customer):
    people = ["040710", "040710.0", "40710", "100002", "", None]  # made-up customer numbers
    rows = [(f"{k}", "A1", "MUG", q, "1/5/2024 0:00", 2.5, who, "France") for k, who in enumerate(people) for q in (1, 2, -1)]
    database = loaded(spark, scratch, spark.createDataFrame(rows, RAW_DDL))
    publish.transform_and_publish(spark, database, partition_customers=by_customer)
    for _ in range(2):
        mart = corrections.erase_customers(spark, ["040710", "040710.0", "100002", "999999"], database)
        assert {(r.CustomerID, r.TotalPurchases, r.NumberOfTransactions) for r in mart.collect()} == {(None, 30.0, 8), ("", 7.5, 2), ("40710", 7.5, 2)}
        assert rows_of(mart) == rows_of(marts.customer_metrics(spark.table(f"{database}.ecommerce_transformed")).select(*mart.columns))
        assert spark.table(f"{database}.ecommerce_raw").count() == len(rows)
    places = [os.path.join(scratch, database), spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:") + f"/{database}_quarantine.db"]
    for place in places:
        for folder, _, names in os.walk(place):
            assert "100002" not in folder and "040710" not in folder
            for name in names:
                with open(os.path.join(folder, name), "rb") as file:
                    body = file.read()
                assert b"100002" not in body and b"040710" not in body
