"""Streams over a spool folder the tests fill: each file once, restarts, rolling text files."""

from __future__ import annotations

import collections
import datetime as dt
import gzip
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tillroll.sources import files
from tillroll.streaming import ingest, spool

NOW = ingest.AVAILABLE_NOW


def _write(folder: str, name: str, lines: list[str], landed: dt.datetime | None = None) -> None:
    temp = os.path.join(folder, "." + name + ".tmp")
    with open(temp, "w", encoding="utf-8", newline="") as handle:
        handle.write("\n".join(lines))
    final = os.path.join(folder, name)
    os.replace(temp, final)
    if landed is not None:
        stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(final, (stamp, stamp))


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def paths(scratch):
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    spool_dir = os.path.join(root, "spool")
    os.makedirs(spool_dir)
    return {
        "spool": spool_dir,
        "out": os.path.join(root, "out"),
        "checkpoint": os.path.join(root, "checkpoint"),
    }


def test_rolling_text_files_and_restarts(spark, paths):
    # Made-up lines; only their count and order matter.
    big = [f"line {i}" for i in range(12001)]
    _write(paths["spool"], "first batch.csv", big, dt.datetime(2024, 1, 3, 12, 39, 59))

    def start():
        return spool.start_spool_to_text(
            spark, paths["spool"], paths["out"], paths["checkpoint"], F.col("file_modified"), NOW
        )

    _run(start())
    _write(paths["spool"], "second.csv", ["a", "", "c\r"], dt.datetime(2024, 1, 4, 0, 5))
    _run(start())
    _run(start())
    written = collections.Counter()
    for root, _, names in os.walk(paths["out"]):
        for name in names:
            if name.endswith(".txt"):
                with open(os.path.join(root, name), encoding="utf-8") as handle:
                    written[(os.path.basename(root), sum(1 for _ in handle))] += 1
    assert written == collections.Counter({("day=24-01-03", 5000): 2, ("day=24-01-03", 2001): 1, ("day=24-01-04", 3): 1})
    back = spool.read_rolled_text(spark, paths["out"])
    assert back.count() == 12004
    assert {r.Value for r in back.filter(F.col("Day") == "24-01-04").collect()} == {"a", "", "c"}


def test_each_file_name_read_once(spark, paths):
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    # Invoice lines made up for the test.
    rows = [header, "1,A,RED MUG,2,1/2/2024 8:00,2.50,007,France", '2,B,"TRAY, OAK",1,1/2/2024 9:00,4.00,,Spain']
    _write(paths["spool"], "lines_1.csv", rows)

    def start():
        return ingest.start_arrival_ingest(spark, paths["spool"], paths["out"], paths["checkpoint"], NOW)

    _run(start())
    # The same name again (a re-sent copy) adds nothing; a copy under a new name does.
    _write(paths["spool"], "lines_1.csv", rows)
    _run(start())
    assert spark.read.parquet(paths["out"]).count() == 2
    _write(paths["spool"], "lines_1 (1).csv", rows)
    _run(start())
    _run(start())
    table = spark.read.parquet(paths["out"])
    assert table.count() == 4
    assert table.filter(F.col("Description") == "TRAY, OAK").count() == 2


def test_source_file_names_are_not_escaped(spark, paths):
    _write(paths["spool"], "lines_2024-01-22_000_00001 (1)+x.csv", ["a", "b"])
    events = spool.spool_lines(spark, paths["spool"]).select("value", "file")
    _run(ingest.start_parquet_append(events, paths["out"], paths["checkpoint"], NOW))
    got = {(r.value, r.file) for r in spark.read.parquet(paths["out"]).collect()}
    assert got == {("a", "lines_2024-01-22_000_00001 (1)+x.csv"), ("b", "lines_2024-01-22_000_00001 (1)+x.csv")}


def test_default_ingest_time_is_processing_time(spark, paths):
    _write(paths["spool"], "a.csv", ["x"])
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    events = spool.with_time_bucket(spool.with_ingest_time(spool.spool_lines(spark, paths["spool"])))
    _run(ingest.start_parquet_append(events, paths["out"], paths["checkpoint"], NOW))
    row = spark.read.parquet(paths["out"]).first()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert before <= row.ingest_ts <= after
    assert row.bucket <= row.ingest_ts and row.bucket.minute % 10 == 0 and row.bucket.second == 0


def test_country_totals_and_clean_stream_survive_restarts(spark, paths, scratch):
    # Invoice lines made up for the test, one of them a return.
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    _write(paths["spool"], "a.csv", [header, "1,A,M,2,1/2/2024 8:00,2.50,7,France", "2,A,M,-1,1/2/2024 8:00,2.50,7,France"])
    totals = os.path.join(scratch, f"totals-{uuid.uuid4().hex[:8]}")
    totals_checkpoint = totals + "-checkpoint"
    _run(ingest.start_country_totals(spark, paths["spool"], totals, totals_checkpoint, NOW))
    _write(paths["spool"], "b.csv", [header, "3,A,M,1,1/3/2024 8:00,1.25,8,France", "4,A,M,1,1/3/2024 8:00,1.00,8,"])
    _run(ingest.start_country_totals(spark, paths["spool"], totals, totals_checkpoint, NOW))
    _run(ingest.start_country_totals(spark, paths["spool"], totals, totals_checkpoint, NOW))
    got = {r.Country: r.TotalSales for r in spark.read.parquet(totals).collect()}
    assert got == pytest.approx({"France": 6.25, None: 1.0})
    _run(ingest.start_clean_stream(spark, paths["spool"], paths["out"], paths["checkpoint"], NOW))
    assert spark.read.parquet(paths["out"]).count() == 3


def test_daily_sales_windows(spark, paths, scratch):
    # Invoice lines made up for the test; the last one arrives late for its day.
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    _write(paths["spool"], "a.csv", [header, "1,A,M,2,1/2/2024 8:00,2.50,7,France", "2,A,M,1,1/2/2024 23:59,1.00,7,France"])
    out = os.path.join(scratch, f"daily-{uuid.uuid4().hex[:8]}")
    _run(ingest.start_daily_sales(spark, paths["spool"], out, out + "-checkpoint", trigger=NOW))
    _write(paths["spool"], "b.csv", [header, "3,A,M,1,1/3/2024 0:00,1.25,8,Spain", "4,A,M,1,1/2/2024 10:00,1.00,8,Spain"])
    _run(ingest.start_daily_sales(spark, paths["spool"], out, out + "-checkpoint", trigger=NOW))
    got = {str(r.InvoiceDay): (r.TotalAmount, r.Lines) for r in ingest.read_daily_sales(spark, out).collect()}
    assert got == {"2024-01-02": (7.0, 3), "2024-01-03": (1.25, 1)}


def test_byte_order_marks_and_compressed_files(spark, paths):
    # Made-up lines with a mark at the start, inside and in an empty first line.
    contents = {"a.csv": "﻿one\r\n\ntwo\n", "b c.txt": "\nx﻿", "c.csv": "", "d.csv": "﻿\n\n"}
    for name, text in contents.items():
        with open(os.path.join(paths["spool"], name), "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    with gzip.open(os.path.join(paths["spool"], "e.csv.gz"), "wt") as handle:
        handle.write("packed\nlines")
    for _ in range(2):
        _run(spool.start_spool_to_text(spark, paths["spool"], paths["out"], paths["checkpoint"], trigger=NOW))
    back = sorted(r.Value for r in spool.read_rolled_text(spark, paths["out"]).collect())
    assert back == sorted(["﻿one", "", "two", "", "x﻿", "﻿", "", "packed", "lines"])
    assert sorted(r.InvoiceNo for r in files.scan_delimited(spark, os.path.join(paths["spool"], "e.csv.gz")).collect()) == ["lines", "packed"]
