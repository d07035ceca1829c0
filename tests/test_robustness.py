"""Dirty prices, times and deliveries that must not stop or skew a job."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_iso_time
from tillroll.functions.money import line_amount
from tillroll.operators import baskets, cleaning, dashboard, marts, quality, segments
from tillroll.plans import dashboard_refresh, incremental, publish
from tillroll.sources import catalog
from tillroll.sources.tables import invoice_lines
from tillroll.streaming import ingest

# Invoice lines made up for the tests.
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def drop_file(folder: str, name: str, lines: list[str], stamp: float | None = None) -> None:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join([HEADER, *lines]))
    if stamp is not None:
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def folders(scratch):
    root = os.path.join(scratch, f"robust-{uuid.uuid4().hex[:8]}")
    os.makedirs(f"{root}/drop")
    return {k: f"{root}/{k}" for k in ("drop", "out", "checkpoint")}


def test_outsized_prices_give_null(spark):
    rows = [(1, 2.675), (3, 1e21), (1, 1e14), (2, None), (1, 3e38)]
    found = spark.createDataFrame(rows, "q int, p float").select(line_amount(F.col("q"), F.col("p")).alias("a")).collect()
    assert [r.a for r in found] == [Decimal("2.68"), None, Decimal(int(np.float32(1e14))), None, None]


def test_long_fractions_are_cut(spark):
    texts = ["2024-01-02 00:00:59.9999999", "2024-01-02T10:11:12.5", "2024-01-02 10:11:61"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_micros(parse_iso_time(F.col("t"))).alias("m")).collect()
    day = int(dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc).timestamp()) * 10**6
    assert [r.m for r in found] == [day + 59_999_999, day + (10 * 3600 + 11 * 60 + 12) * 10**6 + 500_000, None]


def test_old_files_are_read(spark, folders):
    drop_file(folders["drop"], "new.csv", ["1,A,MUG,1,1/2/2024 8:00,2.50,007,France"])
    for name in ("old.csv", "older.csv"):
        drop_file(folders["drop"], name, ["2,A,MUG,1,1/2/2024 8:00,2.50,007,France"], stamp=0)
        ingest.start_arrival_ingest(spark, folders["drop"], folders["out"], folders["checkpoint"]).awaitTermination()
    assert spark.read.parquet(folders["out"]).count() == 3


def test_a_mistyped_year_does_not_close_the_days(spark, folders):
    def run():
        ingest.start_daily_sales(spark, folders["drop"], folders["out"], folders["checkpoint"]).awaitTermination()

    drop_file(folders["drop"], "a.csv", ["1,A,MUG,1,1/2/2024 8:00,2.50,007,France", "2,A,MUG,1,1/2/2099 8:00,2.50,007,France"])
    run()
    drop_file(folders["drop"], "b.csv", ["3,A,MUG,1,1/3/2024 8:00,4.00,007,France"])
    run()
    found = {str(r.InvoiceDay): r.TotalAmount for r in ingest.read_daily_sales(spark, folders["out"]).collect()}
    assert found == {"2024-01-02": 2.5, "2024-01-03": 4.0}
    ahead, log = folders["out"] + "-ahead", folders["checkpoint"] + "-ahead"
    ingest.start_ahead_dated_lines(spark, folders["drop"], ahead, log).awaitTermination()
    assert [r.InvoiceNo for r in spark.read.parquet(ahead).collect()] == ["2"]


def test_upsert_of_the_published_mart_equals_a_rebuild(spark, small):
    clean = cleaning.clean_lines(invoice_lines(spark, small))
    early, late = clean.where("InvoiceDate < '2023-11-01'"), clean.where("InvoiceDate >= '2023-11-01' or InvoiceDate is null")
    expected = sorted(map(str, marts.customer_metrics(clean).collect()))
    spark.sql("CREATE DATABASE IF NOT EXISTS upserts")
    publish.write_customer_mart(marts.customer_metrics(early), "upserts.flat", by_customer=False)
    incremental.write_bucketed_customer_mart(marts.customer_metrics(early), "upserts.buckets", 8)
    assert sorted(map(str, incremental.upsert_customer_metrics(spark, late, "upserts.flat").collect())) == expected
    assert sorted(map(str, incremental.upsert_customer_metrics(spark, late, "upserts.buckets", 8).collect())) == expected
    assert len(spark.table("upserts.buckets").inputFiles()) <= 8


def test_a_mart_that_does_not_reconcile_stops_the_publish(spark, small, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS broken")
    invoice_lines(spark, small).write.mode("overwrite").saveAsTable("broken.ecommerce_raw")
    right = marts.customer_metrics
    monkeypatch.setattr(marts, "customer_metrics", lambda fact: right(fact).where("TotalPurchases < 100"))
    with pytest.raises(Exception, match="(?i)customer_metrics|reconcile"):
        publish.transform_and_publish(spark, "broken")
    assert not spark.catalog.tableExists("broken.sales_per_country")


def test_publish_quarantines_what_cleaning_drops(spark, small):
    spark.sql("CREATE DATABASE IF NOT EXISTS audited")
    raw = invoice_lines(spark, small)
    raw.write.mode("overwrite").saveAsTable("audited.ecommerce_raw")
    for _ in range(2):
        fact = publish.transform_and_publish(spark, "audited")
    rejected = spark.table("audited_quarantine.rejected_lines")
    assert rejected.count() > 0 and rejected.count() + fact.count() == raw.count()
    assert rejected.where("Reason IS NULL").count() == 0
    assert catalog.list_tables(spark, "audited").count() == 6


def test_column_profile_of_no_lines(spark, small):
    profile = quality.raw_column_profile(invoice_lines(spark, small).limit(0)).collect()
    assert len(profile) == 8 and all(tuple(r)[1:] == (0, 0, 0) for r in profile)


def test_pair_counts_over_many_batches(monkeypatch):
    held = []
    plain = baskets._summed
    monkeypatch.setattr(baskets, "_summed", lambda keys, counts: held.append(sum(map(len, keys))) or plain(keys, counts))
    batches = (pd.DataFrame({"InvoiceNo": np.repeat([f"{n}-{k}" for k in range(5)], 4), "code_index": np.tile(np.arange(4), 5)}) for n in range(300))
    result = pd.concat(baskets._pair_counter(4)(batches))
    assert len(result) == 6 and set(result.n) == {1500} and max(held) <= 30


def test_segments_of_no_customers(spark, small):
    assert segments.kmeans_segments(cleaning.clean_lines(invoice_lines(spark, small)).where("InvoiceDate is null")).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_dashboard_panels(spark, small, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        clean = cleaning.clean_lines(invoice_lines(spark, small))
        view = dashboard_refresh.build_view(clean)
        panels = {}
        for r in view.panels().collect():
            panels.setdefault(r.Panel, {})[r.Label] = r.Text if r.Value is None else r.Value
        bounds = clean.agg(F.unix_seconds(F.min("InvoiceDate")), F.unix_seconds(F.max("InvoiceDate"))).first()
        assert list(panels["date_bounds"].values()) == [dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") for t in bounds]
        assert panels["kpi"]["TotalRevenue"] == dashboard.kpi_revenue(clean).first()[0]
        assert panels["kpi_text"] == dashboard.format_kpis(clean).first().asDict()
        for name, query in (("sales_by_country", dashboard.filtered_sales_by_country), ("daily_sales", dashboard.daily_sales), ("yearly_sales", dashboard.yearly_sales)):
            assert panels[name] == {str(r[0]): r[1] for r in query(view.filtered).collect()}
        first = json.loads(view.panels().where("Panel = 'preview'").first().Text)
        assert set(first) == set(clean.columns)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
