"""Recommendations follow what similar customers buy, on made-up purchases."""

from __future__ import annotations

import datetime as dt

from tillroll.operators.recommendations import recommend_products

SCHEMA = "CustomerID string, StockCode string, InvoiceDate timestamp"
OLD, NEW = (dt.datetime(2023, month, 2, tzinfo=dt.timezone.utc) for month in (5, 11))


def test_recommends_what_similar_customers_buy(spark):
    # Two groups of customers buy from two ranges of ten codes; each leaves out one code of its range.
    rows = [(f"{g}{c}", f"{g}-{k}", OLD) for g in "ab" for c in range(30) for k in range(10) if k != c % 10]
    rows += [("a0", "a-1", OLD), ("", "a-1", OLD), (None, "a-1", OLD), ("a0", None, OLD), ("a0", "b-1", None)]
    rows += [("a0", "late", NEW), ("new", "a-1", NEW)]
    result = recommend_products(spark.createDataFrame(rows, SCHEMA), dt.date(2023, 10, 1), count=15).collect()
    best = {r.CustomerID: r.StockCode for r in result if r.Rank == 1}
    assert best == {f"{g}{c}": f"{g}-{c % 10}" for g in "ab" for c in range(30)}
    assert len(result) == 60 * 11  # of 20 codes, 11 are left for each customer
    dated = {(customer, code) for customer, code, time in rows if time == OLD}
    assert not {(r.CustomerID, r.StockCode) for r in result} & dated


def test_no_purchases(spark):
    assert recommend_products(spark.createDataFrame([("a", "b", NEW)], SCHEMA), dt.date(2023, 10, 1)).count() == 0
