"""Reach, expected value and lapse of customers, and the price history, against plain counts."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import defaultdict

import pytest

from tillroll import jobs
from tillroll.operators import lifetime, prices, reach
from tillroll.operators.cleaning import clean_lines
from tillroll.schema import RAW_DDL
from tillroll.sources.tables import dashboard_requests, invoice_lines
from tillroll.streaming import lapsed


def raw(spark, *rows):
    """Made-up raw lines from (invoice, code, time, price, customer)."""
    return spark.createDataFrame([(no, code, "MUG", 1, time, price, who, "France") for no, code, time, price, who in rows], RAW_DDL)


@pytest.mark.parametrize("table", ["small", "odd"])
def test_distinct_customers_of_stored_requests(spark, request, table):
    folder = request.getfixturevalue(table)
    clean, requests = clean_lines(invoice_lines(spark, folder)), dashboard_requests(spark, folder)
    found = {r.request_id: r.Customers for r in reach.distinct_customers(reach.customer_summaries(clean), requests).collect()}
    lines = [tuple(r) for r in clean.where("InvoiceDate IS NOT NULL AND CustomerID IS NOT NULL").select("Country", "InvoiceDate", "CustomerID").distinct().collect()]
    midnight = lambda day: dt.datetime.combine(day, dt.time())
    for r in requests.collect():
        exact = len({who for country, at, who in lines if (r.countries is None or country in set(r.countries) - {None}) and midnight(r.start_date) <= at <= midnight(r.end_date)})
        assert abs(found.pop(r.request_id) - exact) <= max(1, 0.05 * exact)
    assert not found


def test_off_price_lines_name_the_usual_price(spark):
    clean = clean_lines(raw(spark, ("1", "A", "1/5/2024 8:00", 2.0, "7"), ("2", "A", "1/5/2024 9:00", 2.0, "7"), ("3", "A", "1/5/2024 9:00", 1.5, "7"),
                            ("4", "A", "1/9/2024 9:00", 2.0, "7"), ("5", "A", "1/10/2024 9:00", 3.0, "7"), ("6", "A", "1/11/2024 9:00", 2.0, "7"), ("7", None, "1/5/2024 9:00", 9.0, "7")))
    days = prices.prices_of_the_day(clean)
    assert [(r.InvoiceNo, r.UnitPrice, r.PeriodPrice) for r in prices.off_price_lines(clean, days).collect()] == [("3", 1.5, 2.0)]
    periods = [(r.FirstDay.day, r.LastDay.day, r.UnitPrice, r.Lines, r.OffPriceLines) for r in prices.price_periods(days).orderBy("FirstDay").collect()]
    assert periods == [(5, 9, 2.0, 4, 1), (10, 10, 3.0, 1, 0), (11, 11, 2.0, 1, 0)]


@pytest.mark.parametrize("table", ["small", "medium"])
def test_expected_invoices_and_spend(spark, request, table):
    """As good as the last quarter repeated, within a quarter, and the best customers are found."""
    folder = request.getfixturevalue(table)
    cutoff = dt.datetime(2023, 10, 1)
    quarter = dt.timedelta(days=91)
    past, coming, latest, spent, spend = defaultdict(set), defaultdict(set), defaultdict(set), defaultdict(float), defaultdict(float)
    clean = clean_lines(invoice_lines(spark, folder))
    for r in clean.where("CustomerID != '' AND InvoiceNo IS NOT NULL AND InvoiceDate IS NOT NULL").collect():
        if r.InvoiceDate < cutoff:
            past[r.CustomerID].add(r.InvoiceNo)
            spent[r.CustomerID] += float(r.TotalAmount)
            if r.InvoiceDate >= cutoff - quarter:
                latest[r.CustomerID].add(r.InvoiceNo)
        elif r.InvoiceDate < cutoff + quarter:
            coming[r.CustomerID].add(r.InvoiceNo)
            spend[r.CustomerID] += float(r.TotalAmount)
    found = {r.CustomerID: r for r in jobs.customer_lifetime_value(spark, folder).collect()}
    assert set(found) == set(past) and all(r.ExpectedInvoices >= 0 and r.ExpectedSpend >= 0 for r in found.values())
    error = sum(abs(r.ExpectedInvoices - len(coming[c])) for c, r in found.items())
    assert error <= 1.25 * sum(abs(len(latest[c]) - len(coming[c])) for c in found)
    best = lambda value: sum(spend[c] for c in sorted(found, key=lambda c: (-value(c), c))[: -(-len(found) // 5)])
    assert best(lambda c: found[c].ExpectedSpend) >= 0.9 * best(lambda c: spent[c])
    before = lifetime.customer_lifetime_value(clean.where(f"InvoiceDate < '{cutoff}'"), cutoff.date())
    assert {r.CustomerID: (r.ExpectedInvoices, r.ExpectedSpend) for r in before.collect()} == {c: (r.ExpectedInvoices, r.ExpectedSpend) for c, r in found.items()}


def test_rates_are_fitted_and_no_customers_have_none(spark):
    shape, rate = lifetime.fitted_rates([(k, 4, 2 ** (14 - k)) for k in range(15)])
    assert shape == pytest.approx(1, abs=0.15) and shape / rate == pytest.approx(0.25, abs=0.02)
    assert lifetime.customer_lifetime_value(clean_lines(raw(spark, ("1", "A", "bad", 2.0, "7"))), dt.date(2023, 10, 1)).count() == 0


def test_lapsed_customers_follow_the_clock(spark, scratch):
    root = os.path.join(scratch, f"lapsed-{uuid.uuid4().hex[:8]}")
    drop, history, out, checkpoint = (os.path.join(root, name) for name in ("drop", "history", "out", "checkpoint"))
    os.makedirs(drop)
    before = raw(spark, ("1", "A", "1/1/2024 8:00", 2.0, "old"), ("2", "A", "2/1/2024 8:00", 2.0, "back"), ("3", "A", "3/1/2024 8:00", 2.0, ""))
    lapsed.latest_purchases(clean_lines(before)).write.parquet(history)

    def run(name, landed, *lines):
        """One file arrives, made up for the test, and the stream runs from its checkpoint."""
        file = os.path.join(root, name)
        with open(file, "w", encoding="utf-8") as handle:
            handle.write("\n".join(["header", *lines]))
        stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(file, (stamp, stamp))
        os.replace(file, os.path.join(drop, name))
        query = lapsed.start_lapsed_customers(spark, drop, history, out, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
        return {r.CustomerID: r.LastPurchase for r in spark.read.parquet(out).collect()}

    line = lambda who, time: f"9,A,MUG,1,{time},2.5,{who},France"
    assert run("a.csv", dt.datetime(2024, 4, 2), line("new", "4/1/2024 9:00")) == {"old": dt.datetime(2024, 1, 1, 8)}
    later = run("b.csv", dt.datetime(2024, 5, 2))
    assert later == {"old": dt.datetime(2024, 1, 1, 8), "back": dt.datetime(2024, 2, 1, 8)}
    again = run("c.csv", dt.datetime(2024, 5, 3), line("back", "5/2/2024 9:00"), line("old", "12/1/2023 9:00"), line("new", "bad date"))
    assert again == {"old": dt.datetime(2024, 1, 1, 8)}
    assert set(run("d.csv", dt.datetime(2024, 7, 2))) == {"old", "new"}
