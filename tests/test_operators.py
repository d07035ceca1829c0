"""Operators on small rows the tests build, plus plan-shape checks on the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions.dates import parse_invoice_time, parse_iso_time
from tillroll.operators import cleaning, dashboard, sketches, spelling
from tillroll.schema import RAW_SCHEMA
from tillroll.sources.tables import invoice_lines


def _times(spark, texts, parser):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r.p for r in df.select(parser(F.col("t")).alias("p")).collect()]


def test_invoice_time_parsing(spark):
    texts = [
        "12/1/2010 8:26", "01/05/2011 00:00", "2/29/2024 23:59", "2/29/2023 8:00", "4/31/2023 8:00",
        "1/1/2023 25:00", "13/1/2023 8:00", "5/22/2023 16:31:00", "11/27/22 17:47", "2023-09-21 15:25:00",
        "4/4/2023 13:40 ", " 4/4/2023 13:40", "1/1/2023 008:00", "1/1/20231 8:00", "", None, "N/A",
    ]
    got = _times(spark, texts, parse_invoice_time)
    assert got[:3] == [dt.datetime(2010, 12, 1, 8, 26), dt.datetime(2011, 1, 5, 0, 0), dt.datetime(2024, 2, 29, 23, 59)]
    assert all(v is None for v in got[3:])


def test_iso_coercion(spark):
    texts = ["2023-09-21 15:25:00", "2023-09-21T15:25", " 2023-09-21 ", "2023-09-21 15:25:00.5", "5/22/2023 16:31", "2023-02-30", None]
    got = _times(spark, texts, parse_iso_time)
    assert got[0] == dt.datetime(2023, 9, 21, 15, 25)
    assert got[1] == dt.datetime(2023, 9, 21, 15, 25)
    assert got[2] == dt.datetime(2023, 9, 21)
    assert got[3] == dt.datetime(2023, 9, 21, 15, 25, 0, 500000)
    assert got[4:] == [None, None, None]


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_rejected_and_valid_split_exactly(spark, odd):
    raw = invoice_lines(spark, odd)
    kept = cleaning.valid_lines(raw).count()
    rejected = cleaning.rejected_lines(raw)
    assert kept + rejected.count() == raw.count()
    reasons = {r.Reason for r in rejected.select("Reason").distinct().collect()}
    assert reasons <= {"quantity_null", "quantity_not_positive", "price_null", "price_not_positive"}


def test_format_kpis(spark):
    # Made-up lines: a large quantity, a half-cent revenue and a negative-free total.
    rows = [("1", "A", "X", 1234567, "1/1/2023 8:00", 1.0, "7", "UK"), ("2", "B", "Y", 1, "1/1/2023 8:00", 0.125, "7", "UK")]
    clean = cleaning.clean_lines(_raw(spark, rows))
    got = dashboard.format_kpis(clean).first()
    assert got.Quantity == "1,234,568"
    assert got.Revenue == "€1,234,567.12"
    empty = cleaning.clean_lines(_raw(spark, []))
    got = dashboard.format_kpis(empty).first()
    assert (got.Quantity, got.Revenue) == ("0", "€0.00")


def test_kpis_ignore_nothing_and_default_to_zero(spark):
    empty = cleaning.clean_lines(_raw(spark, []))
    assert dashboard.kpi_quantity(empty).first().TotalQuantity == 0
    assert dashboard.kpi_revenue(empty).first().TotalRevenue == 0.0
    assert dashboard.kpi_transactions(empty).first().TotalTransactions == 0


def test_approx_distinct_within_bounds(spark, medium):
    clean = cleaning.clean_lines(invoice_lines(spark, medium))
    estimate = {r.Country: r.Customers for r in sketches.approx_distinct_customers_by_country(clean).collect()}
    exact = {
        r.Country: r.n
        for r in clean.groupBy("Country").agg(F.count_distinct("CustomerID").alias("n")).collect()
    }
    assert estimate.keys() == exact.keys()
    for country, n in exact.items():
        assert abs(estimate[country] - n) <= max(1, 0.05 * n), (country, estimate[country], n)


def test_approx_quantiles_within_rank_bounds(spark, medium):
    clean = cleaning.clean_lines(invoice_lines(spark, medium))
    amounts = sorted(float(r.TotalAmount) for r in clean.select("TotalAmount").collect())
    n = len(amounts)
    got = sketches.approx_line_amount_quantiles(clean).first()
    for q, value in ((0.5, got.P50), (0.9, got.P90), (0.99, got.P99)):
        v = float(value)
        below = sum(1 for a in amounts if a < v)
        at_or_below = sum(1 for a in amounts if a <= v)
        assert v in set(amounts)
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_kmeans_segments_cover_customers(spark, small):
    segments = jobs.customer_kmeans_segments(spark, small)
    rfm = jobs.customer_rfm_scores(spark, small)
    assert segments.count() == rfm.count()
    labels = {r.Segment for r in segments.select("Segment").distinct().collect()}
    assert labels <= {0, 1, 2, 3} and len(labels) >= 2


def test_rfm_scores_are_quintiles(spark, small):
    rfm = jobs.customer_rfm_scores(spark, small)
    n = rfm.count()
    for score in ("R", "F", "M"):
        counts = {r[score]: r["count"] for r in rfm.groupBy(score).count().collect()}
        assert set(counts) == {1, 2, 3, 4, 5}
        assert all(math.floor(n / 5) <= c <= math.ceil(n / 5) for c in counts.values())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_products_plans_a_top_k(spark, small):
    plan = _plan(jobs.top_products(spark, small))
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_parquet_scan(spark, small, scratch):
    target = os.path.join(scratch, "fact-for-plan")
    jobs.clean_lines(spark, small).write.mode("overwrite").parquet(target)
    from tillroll.operators.filters import filter_dashboard

    fact = spark.read.parquet(target)
    plan = _plan(filter_dashboard(fact).select("Country", "TotalAmount"))
    pushed = plan.split("PushedFilters: ", 1)[1].split("ReadSchema", 1)[0]
    assert "GreaterThanOrEqual(InvoiceDate" in pushed and "LessThanOrEqual(InvoiceDate" in pushed
    assert "In(Country" in pushed
    assert "ReadSchema: struct<InvoiceDate:timestamp,Country:string,TotalAmount:decimal(20,2)>" in plan


def test_cleaning_filter_reaches_the_raw_scan(spark, small):
    plan = _plan(jobs.sales_per_country(spark, small))
    assert "GreaterThan(Quantity,0)" in plan and "GreaterThan(UnitPrice,0.0)" in plan
    assert "ReadSchema: struct<Quantity:int,UnitPrice:float,Country:string>" in plan


def test_requests_range_join_is_an_equi_join(spark, small):
    plan = _plan(jobs.dashboard_request_summary(spark, small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["frequent_item_pairs", "customer_rfm_scores"])
def test_results_do_not_depend_on_partitioning(spark, small, name):
    query = getattr(jobs, name)
    first = sorted(map(tuple, query(spark, small).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(map(tuple, query(spark, small).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


@pytest.mark.parametrize("query", ["summary", "by_country"])
def test_request_summary_matches_brute_force(spark, small, query):
    from tillroll.operators import stored_requests

    clean = cleaning.clean_lines(invoice_lines(spark, small))
    # Made-up stored requests covering the edge cases of the filter rules.
    requests = spark.createDataFrame(
        [
            (1, None, dt.date(2022, 3, 1), dt.date(2022, 6, 30)),
            (2, [], dt.date(2022, 1, 1), dt.date(2023, 12, 31)),
            (3, [None, "France", "France", "Germany "], dt.date(2022, 1, 1), dt.date(2023, 12, 31)),
            (4, ["United Kingdom"], dt.date(2023, 5, 1), dt.date(2023, 4, 1)),
            (5, ["United Kingdom", "Atlantis"], dt.date(1900, 1, 1), dt.date(2100, 12, 31)),
            (6, ["Germany"], dt.date(2022, 12, 25), dt.date(2022, 12, 25)),
            (7, None, dt.date(2022, 2, 1), dt.date(2022, 4, 30)),
            (8, None, dt.date(2022, 2, 1), dt.date(2022, 5, 1)),
            (9, ["United Kingdom", "France"], dt.date(2022, 1, 15), dt.date(2022, 3, 1)),
            (10, None, dt.date(2023, 11, 30), dt.date(2024, 6, 1)),
            (11, ["United Kingdom"], dt.date(2023, 1, 31), dt.date(2023, 3, 1)),
        ],
        "request_id bigint, countries array<string>, start_date date, end_date date",
    )
    got = {r.request_id: tuple(r)[1:] for r in stored_requests.request_summary(clean, requests).collect()}
    by_country = {}
    for r in stored_requests.request_sales_by_country(clean, requests).collect():
        by_country.setdefault(r.request_id, {})[r.Country] = r.TotalAmount
    lines = clean.select("Country", "InvoiceDate", "Quantity", "TotalAmount").collect()
    for req in requests.collect():
        lo = dt.datetime.combine(req.start_date, dt.time())
        hi = dt.datetime.combine(req.end_date, dt.time())
        names = None if req.countries is None else {c for c in req.countries if c is not None}
        passing = [
            r for r in lines
            if r.InvoiceDate is not None and lo <= r.InvoiceDate <= hi
            and (names is None or (r.Country is not None and r.Country in names))
        ]
        days = [r.InvoiceDate.date() for r in passing]
        want = (
            len(passing),
            sum(r.Quantity for r in passing),
            float(sum(r.TotalAmount for r in passing)),
            min(days) if days else None,
            max(days) if days else None,
        )
        if query == "by_country":
            expected = {}
            for r in passing:
                expected[r.Country] = expected.get(r.Country, 0) + float(r.TotalAmount)
            assert by_country.get(req.request_id, {}) == pytest.approx(expected), req.request_id
            continue
        assert got[req.request_id][:2] == want[:2], req.request_id
        assert got[req.request_id][2] == pytest.approx(want[2])
        assert got[req.request_id][3:] == want[3:]


def test_delivery_quality_matches_python_csv(spark, small):
    import csv
    import re

    import duckdb
    import numpy as np

    from tillroll.operators import quality
    from tillroll.sources.tables import feed_lines

    got = {(r.file_name, r.arrived_at): r for r in quality.delivery_quality(feed_lines(spark, small)).collect()}
    rows = duckdb.sql(
        f"SELECT file_name, arrived_at, line_no, value FROM '{small}/feed_lines.parquet' ORDER BY ALL"
    ).fetchall()
    deliveries = {}
    for name, arrived, line_no, value in rows:
        deliveries.setdefault((name, arrived.replace(tzinfo=None)), []).append((line_no, value))
    integer, number = re.compile(r"^[+-]?\d+$"), re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
    assert len(got) == len(deliveries)
    for key, lines in deliveries.items():
        data = clean = 0
        for line_no, value in lines:
            text = value[:-1] if value.endswith("\r") else value
            if line_no == 1 or text.strip() == "":
                continue
            data += 1
            fields = [None if f in ("", "\\N") else f for f in (next(csv.reader([text])) + [None] * 8)[:8]]
            q = int(fields[3]) if fields[3] and integer.match(fields[3]) else None
            p = float(np.float32(fields[5])) if fields[5] and number.match(fields[5]) else None
            clean += int(q is not None and p is not None and q > 0 and p > 0)
        report = got[key]
        assert (report.Lines, report.DataRows, report.CleanRows) == (len(lines), data, clean), key
        assert report.RejectedRows == data - clean


@pytest.mark.parametrize("name", ["monthly_sales", "daily_sales", "filter_dashboard", "dashboard_request_summary"])
def test_answers_do_not_depend_on_session_time_zone(spark, small, name):
    def snapshot():
        df = getattr(jobs, name)(spark, small)
        cols = [F.unix_micros(c).alias(n) if t == "timestamp" else F.col(n).cast("string") for n, t in df.dtypes for c in [F.col(n)]]
        return sorted(map(tuple, df.select(*cols).collect()), key=str)

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", ["frequent_item_pairs", "duplicate_deliveries", "request_top_products"])
def test_no_pairwise_joins(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_strip_qualifiers(spark):
    from tillroll.functions.names import strip_qualifiers

    df = spark.createDataFrame([(1, "a", 2.0)], "`db.t.invoiceno` int, `t.country` string, plain double")
    out = strip_qualifiers(df)
    assert out.columns == ["invoiceno", "country", "plain"]
    assert tuple(out.first()) == (1, "a", 2.0)


def test_typing_errors_match_comparing_all_descriptions(spark, small):
    from collections import Counter

    def one_letter_apart(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[k + 1 :] == b[k + 1 :] or a[k + 1 :] == b[k:] or a[k:] == b[k + 1 :]

    clean = jobs.clean_lines(spark, small)
    extra = [("RED MUGS LARGE",)] * 3 + [("RED MUG LARGE",), ("RED MUGS LARGÉ",), ("SET OF 3 CUPS",), ("SET OF 4 CUPS",), ("SET OF 4 CUPS",)]  # made up
    names = clean.select("Description").unionByName(spark.createDataFrame(extra, "Description string"))
    lines = Counter(r[0] for r in names.where("char_length(Description) >= 6").collect())
    digits = lambda t: [c for c in t if c in "0123456789"]
    expected = {}
    for text, n in lines.items():
        near = [(-m, other) for other, m in lines.items() if m > n and one_letter_apart(text, other) and digits(text) == digits(other)]
        if near:
            expected[text] = (n, min(near)[1], -min(near)[0])
    assert {"RED MUG LARGE", "RED MUGS LARGÉ"} <= set(expected)
    assert {r.Description: (r.Lines, r.UsualDescription, r.UsualLines) for r in spelling.description_typos(names).collect()} == expected
