"""Readers of delivered files, the catalog helpers and publishing, on small files the tests write."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, marts
from tillroll.plans import export, incremental, publish
from tillroll.sources import catalog, files
from tillroll.streaming import ingest

# A small delivery, made up for the test: a duplicate line, a second spelling, a
# midnight sale, a return, a zero quantity, a zero price, a sub-cent price, a quoted
# comma, an empty description and customer, a bad date, a doubled quote, a
# non-numeric quantity and a short row.
GOLDEN_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,RED MUG,6,12/1/2010 8:26,2.55,007,United Kingdom
1001,B2,BLUE LAMP,2,12/1/2010 8:26,10.00,007,United Kingdom
1001,B2,BLUE LAMP,2,12/1/2010 8:26,10.00,007,United Kingdom
1002,A1,RED MUG LARGE,4,1/5/2011 0:00,3.00,12,France
1003,C3,RED MUG,1,1/5/2011 14:30,2.675,12,France
C1004,A1,RED MUG,-1,1/6/2011 9:00,2.55,007,United Kingdom
1005,A1,RED MUG,0,1/6/2011 9:00,2.55,007,United Kingdom
1006,D4,SAMPLE,5,1/6/2011 9:00,0,12,France
1007,E5,PIN,1,1/7/2011 10:00,0.001,13,Germany
1008,F6,"TRAY, OAK",3,1/7/2011 10:00,4.00,13,Germany
1009,G7,,2,2/1/2011 11:15,1.50,,Germany
1010,A1,RED MUG,1,not a date,2.55,14,Spain
1011,H8,"7"" RULER",10,2/2/2011 16:45,0.50,14,
1012,A1,RED MUG,many,2/2/2011 16:45,2.55,14,Spain
1013,A1"""


@pytest.fixture()
def drop(scratch):
    folder = os.path.join(scratch, f"drop-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as handle:
        handle.write(GOLDEN_CSV)
    return folder


def test_csv_reader_honours_quotes_and_skips_header(spark, drop):
    rows = files.scan_csv_header(spark, drop)
    assert rows.count() == 15
    got = {r.InvoiceNo: r for r in rows.collect()}
    assert got["1008"].Description == "TRAY, OAK" and got["1008"].Quantity == 3
    assert got["1011"].Description == '7" RULER' and got["1011"].Country is None
    assert got["1009"].Description is None and got["1009"].CustomerID is None
    assert got["1012"].Quantity is None
    assert got["1013"].StockCode == "A1" and got["1013"].Description is None
    assert got["1001"].CustomerID == "007"


@pytest.mark.parametrize("streamed", [False, True])
def test_csv_reader_takes_lines_as_they_are(spark, scratch, streamed):
    folder = os.path.join(scratch, f"lines-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    # Deliberately odd files, made up for the test: a blank first line, a lone carriage return, a file of one line.
    row = lambda no, text="MUG": f"{no},A1,{text},1,1/5/2011 0:00,2.5,7,France"
    for name, body in {"a.csv": f"\n{row(1)}\n{row(2)}", "b.csv": f"{row(3)}\r\n{row(4, 'RED\rMUG')}\r\n\r\n\"5\",A1\r\n", "c.csv": row(6), "d.csv": ""}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
            handle.write(body)
    if streamed:
        out, checkpoint = f"{folder}-out", f"{folder}-checkpoint"
        ingest.start_arrival_ingest(spark, folder, out, checkpoint).awaitTermination()
        rows = spark.read.parquet(out)
    else:
        rows = files.scan_csv_header(spark, folder)
    got = {r.InvoiceNo: (r.Description, r.Country) for r in rows.collect()}
    assert got == {"1": ("MUG", "France"), "2": ("MUG", "France"), "4": ("RED\rMUG", "France"), "5": (None, None)}


def test_text_with_a_final_line_end_is_no_date(spark):
    lines = spark.createDataFrame([("1/5/2011 0:00\n",), ("1/5/2011 0:00",)], "InvoiceDate string")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert [r.Parsed is None for r in cleaning.with_parsed_date(lines).collect()] == [True, False]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_delimited_reader_splits_every_comma_and_keeps_header(spark, drop):
    rows = files.scan_delimited(spark, drop)
    assert rows.count() == 16
    got = {r.InvoiceNo: r for r in rows.collect()}
    assert got["InvoiceNo"].Quantity is None
    assert got["1008"].Description == '"TRAY' and got["1008"].Quantity is None
    assert got["1011"].Description == '"7"" RULER"' and got["1011"].Country == ""
    assert got["1009"].Description == "" and got["1009"].CustomerID == ""


def test_delimited_number_rules(spark, scratch):
    folder = os.path.join(scratch, f"numbers-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    # Deliberately malformed lines, made up for the test.
    lines = ["h", "1,A,X,2.7,d, 1.5 ,c,k", "2,A,X, 3 ,d,1e3,c,k", "3,A,X,-4,d,\\N,\\N,k\r", "4,A,X,1O,d,,c"]
    with open(os.path.join(folder, "n.csv"), "w", encoding="utf-8", newline="") as handle:
        handle.write("\n".join(lines))
    got = {r.InvoiceNo: r for r in files.scan_delimited(spark, folder).collect()}
    assert got["1"].Quantity == 2 and abs(got["1"].UnitPrice - 1.5) < 1e-6
    assert got["2"].Quantity is None and got["2"].UnitPrice is None
    assert got["3"].Quantity == -4 and got["3"].UnitPrice is None and got["3"].CustomerID is None
    assert got["3"].Country == "k"
    assert got["4"].Quantity is None and got["4"].UnitPrice is None and got["4"].Country is None


def test_clean_golden_values(spark, drop):
    clean = cleaning.clean_lines(files.scan_csv_header(spark, drop))
    assert clean.count() == 10
    totals = clean.agg(F.sum("Quantity").alias("q"), F.sum("TotalAmount").alias("t")).first()
    assert totals.q == 32 and totals.t == decimal.Decimal("92.53")
    by_country = {r.Country: r.TotalSales for r in marts.sales_per_country(clean).collect()}
    assert by_country == pytest.approx({"United Kingdom": 55.30, "Germany": 15.00, "France": 14.68, None: 5.00, "Spain": 2.55})
    row_1003 = clean.filter(F.col("InvoiceNo") == "1003").first()
    assert row_1003.TotalAmount == decimal.Decimal("2.68")
    assert clean.filter(F.col("InvoiceNo") == "1010").first().InvoiceDate is None


def test_load_append_twice_and_overwrite(spark, drop, scratch):
    db = f"sales_{uuid.uuid4().hex[:8]}"
    catalog.create_sales_database(spark, db, os.path.join(scratch, db))
    table = catalog.create_raw_table(spark, db)
    assert catalog.load_append(spark, drop, table).count() == 15
    assert catalog.load_append(spark, drop, table).count() == 30
    assert catalog.load_append(spark, drop, table, mode="overwrite").count() == 15
    assert catalog.load_append(spark, drop, table, reader="delimited").count() == 31
    catalog.create_raw_table(spark, db)
    assert spark.table(table).count() == 31


def test_publish_layout_reconciliation_and_listing(spark, drop, scratch):
    db = f"sales_{uuid.uuid4().hex[:8]}"
    location = os.path.join(scratch, db)
    fact = publish.elt_load_and_publish(spark, drop, db, location)
    assert fact.count() == 10
    spark.range(1).createOrReplaceTempView(f"temp_{db}")
    names = {r.tableName for r in catalog.list_tables(spark, db).collect()}
    spark.catalog.dropTempView(f"temp_{db}")
    assert names == {
        "ecommerce_raw", "ecommerce_transformed", "sales_per_country",
        "monthly_sales", "customer_metrics", "product_performance",
    }
    clean_files = os.listdir(os.path.join(location, "ecommerce_transformed"))
    assert any(f.endswith(".snappy.parquet") for f in clean_files)
    country_dirs = sorted(d for d in os.listdir(os.path.join(location, "sales_per_country")) if "=" in d)
    assert "Country=United Kingdom" in country_dirs
    # A rebuild without a load changes nothing; a second load doubles the delivery's share.
    again = publish.transform_and_publish(spark, db)
    assert again.count() == 10
    publish.elt_load_and_publish(spark, drop, db, location)
    assert spark.table(f"{db}.ecommerce_transformed").count() == 20
    revenue = spark.table(f"{db}.sales_per_country").agg(F.sum("TotalSales")).first()[0]
    assert revenue == pytest.approx(2 * 92.53)


def test_overwrite_removes_stale_partitions(spark, drop, scratch):
    db = f"sales_{uuid.uuid4().hex[:8]}"
    location = os.path.join(scratch, db)
    catalog.create_sales_database(spark, db, location)
    clean = cleaning.clean_lines(files.scan_csv_header(spark, drop))
    table = catalog.qualified(db, "sales_per_country")
    publish.write_country_mart(marts.sales_per_country(clean, ordered=False), table)
    only_france = clean.filter(F.col("Country") == "France")
    back = publish.write_country_mart(marts.sales_per_country(only_france, ordered=False), table)
    assert [r.Country for r in back.collect()] == ["France"]
    dirs = [d for d in os.listdir(os.path.join(location, "sales_per_country")) if "=" in d]
    assert dirs == ["Country=France"]


def test_customer_mart_keeps_leading_zeros(spark, drop, scratch):
    db = f"sales_{uuid.uuid4().hex[:8]}"
    catalog.create_sales_database(spark, db, os.path.join(scratch, db))
    clean = cleaning.clean_lines(files.scan_csv_header(spark, drop))
    back = publish.write_customer_mart(marts.customer_metrics(clean), catalog.qualified(db, "customer_metrics"))
    assert back.columns == ["TotalPurchases", "NumberOfTransactions", "CustomerID"]
    ids = {r.CustomerID for r in back.collect()}
    assert "007" in ids and None in ids


def test_product_mart_long_descriptions_get_digest_directories(spark, scratch):
    db = f"sales_{uuid.uuid4().hex[:8]}"
    location = os.path.join(scratch, db)
    catalog.create_sales_database(spark, db, location)
    # A made-up free-text note longer than any directory name may be.
    long_text = "NOTE " + "x" * 3000
    mart = spark.createDataFrame(
        [("A1", "RED MUG", 3, 9.0), ("N1", long_text, 1, 1.0), ("N2", None, 1, 2.0)],
        "StockCode string, Description string, TotalQuantitySold bigint, TotalRevenue double",
    )
    back = publish.write_product_mart(mart, catalog.qualified(db, "product_performance"))
    assert {r.Description for r in back.collect()} == {"RED MUG", long_text, None}
    dirs = os.listdir(os.path.join(location, "product_performance"))
    assert all(len(d.encode()) < 255 for d in dirs)


def test_cached_sql_reuses_until_republished(spark, drop, scratch):
    db = f"sales_{uuid.uuid4().hex[:8]}"
    publish.elt_load_and_publish(spark, drop, db, os.path.join(scratch, db))
    query = f"SELECT * FROM {db}.ecommerce_transformed"
    first = catalog.cached_sql(spark, query)
    assert first.count() == 10
    second = catalog.cached_sql(spark, query)
    assert "InMemoryTableScan" in second._jdf.queryExecution().executedPlan().toString()
    publish.elt_load_and_publish(spark, drop, db, os.path.join(scratch, db))
    assert catalog.cached_sql(spark, query).count() == 20
    spark.catalog.clearCache()


def test_monthly_partitions_only_touched_months_rewritten(spark, drop, scratch):
    db = f"sales_{uuid.uuid4().hex[:8]}"
    location = os.path.join(scratch, db)
    catalog.create_sales_database(spark, db, location)
    clean = cleaning.clean_lines(files.scan_csv_header(spark, drop))
    table = catalog.qualified(db, "monthly_sales")
    stored = clean.filter(~F.col("InvoiceNo").isin("1002", "1010"))
    publish.write_monthly_mart(marts.monthly_sales(stored, ordered=False), table)
    root = os.path.join(location, "monthly_sales")
    dec_dir = os.path.join(root, "Year=2010", "Month=12")
    before = {f: os.stat(os.path.join(dec_dir, f)).st_mtime_ns for f in os.listdir(dec_dir)}
    delivery = clean.filter(F.col("InvoiceNo").isin("1002", "1010"))
    result = incremental.overwrite_monthly_partitions(spark, delivery, table)
    after = {f: os.stat(os.path.join(dec_dir, f)).st_mtime_ns for f in os.listdir(dec_dir)}
    assert before == after
    expected = {(r.Year, r.Month): r.MonthlySales for r in marts.monthly_sales(clean).collect()}
    got = {(r.Year, r.Month): r.MonthlySales for r in result.collect()}
    assert got == pytest.approx(expected)


def test_customer_upsert_adds_delivery(spark, drop, scratch):
    db = f"sales_{uuid.uuid4().hex[:8]}"
    catalog.create_sales_database(spark, db, os.path.join(scratch, db))
    clean = cleaning.clean_lines(files.scan_csv_header(spark, drop))
    table = catalog.qualified(db, "customer_metrics")
    incremental.write_bucketed_customer_mart(marts.customer_metrics(clean.filter(~F.col("Country").eqNullSafe("Germany"))), table)
    merged = incremental.upsert_customer_metrics(spark, clean.filter(F.col("Country").eqNullSafe("Germany")), table)
    want = {r.CustomerID: (r.TotalPurchases, r.NumberOfTransactions) for r in marts.customer_metrics(clean).collect()}
    got = {r.CustomerID: (r.TotalPurchases, r.NumberOfTransactions) for r in merged.collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][0] == pytest.approx(want[key][0]) and got[key][1] == want[key][1]


def test_export_round_trip(spark, drop, scratch):
    from tillroll.schema import RAW_SCHEMA

    # A made-up line whose text has surrounding spaces, a line end and a quote.
    odd = spark.createDataFrame(
        [("2001", "Z9", ' two\nlines, "quoted" ', 1, "3/1/2011 9:00", 1.5, " 42", "Spain ")], RAW_SCHEMA
    )
    clean = cleaning.clean_lines(files.scan_csv_header(spark, drop).unionByName(odd))
    target = os.path.join(scratch, f"export-{uuid.uuid4().hex[:8]}")
    export.export_csv(clean, target)
    text = "".join(
        open(os.path.join(target, f), encoding="utf-8").read() for f in sorted(os.listdir(target)) if f.endswith(".csv")
    )
    assert text.startswith("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,Month,Year,TotalAmount")
    assert '"7"" RULER"' in text and '"TRAY, OAK"' in text and "2010-12-01 08:26:00" in text
    back = export.read_export(spark, target)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)


def test_midnight_end_day_rule(spark, drop):
    from tillroll.operators.filters import filter_dashboard

    clean = cleaning.clean_lines(files.scan_csv_header(spark, drop))
    got = filter_dashboard(clean, ["United Kingdom", "France"], dt.date(2010, 12, 1), dt.date(2011, 1, 5))
    assert sorted(r.InvoiceNo for r in got.collect()) == ["1001", "1001", "1001", "1002"]
    whole = filter_dashboard(clean, ["United Kingdom", "France"], dt.date(2010, 12, 1), dt.date(2011, 1, 5), True)
    assert whole.count() == 5
    assert filter_dashboard(clean, [], dt.date(2010, 1, 1), dt.date(2012, 1, 1)).count() == 0
    assert filter_dashboard(clean, None, dt.date(2010, 1, 1), dt.date(2012, 1, 1)).count() == 9


def test_export_splits_files(spark, drop, scratch):
    clean = cleaning.clean_lines(files.scan_csv_header(spark, drop)).coalesce(1)
    target = os.path.join(scratch, f"export-split-{uuid.uuid4().hex[:8]}")
    export.export_csv(clean, target, max_rows_per_file=4)
    parts = sorted(f for f in os.listdir(target) if f.endswith(".csv"))
    sizes = [sum(1 for _ in open(os.path.join(target, f), encoding="utf-8")) - 1 for f in parts]
    assert sum(sizes) == 10 and max(sizes) <= 4
    assert export.read_export(spark, target).count() == 10
