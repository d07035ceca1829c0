"""Sales subtotals by country, month and product in one table, for reports that open level by level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.functions.money import as_double
from tillroll.operators.cleaning import CLEAN_LINES_SQL

LEVELS = ["all", "country", "month", "product"]


def sales_subtotals(clean: DataFrame) -> DataFrame:
    """Lines, Units and Revenue of all sales, of each country, of its months, and of its products in each month.

    Level names what a row sums up; columns below it are NULL, as are missing values at or above it. Lines are
    summed to the finest level first, so the subtotals are made from those few rows.
    """
    month = F.trunc(utc_date(F.col("InvoiceDate")), "month").alias("Month")
    sums = lambda lines: [lines.alias("Lines"), F.sum("Units").alias("Units"), F.sum("Amount").alias("Amount")]
    lines = clean.select("Country", month, "StockCode", F.col("Quantity").cast("long").alias("Units"), F.col("TotalAmount").alias("Amount"))
    cells = lines.groupBy("Country", "Month", "StockCode").agg(*sums(F.count("*")))
    level = F.element_at(F.array(*map(F.lit, LEVELS)), (4 - F.bit_count(F.grouping_id())).cast("int")).alias("Level")
    found = cells.rollup("Country", "Month", "StockCode").agg(level, *sums(F.sum("Lines")))
    return found.select("Level", "Country", "Month", "StockCode", "Lines", "Units", as_double(F.col("Amount")).alias("Revenue"))


# Reference SQL (DuckDB, over a view named invoice_lines): each level by its own grouping.
SALES_SUBTOTALS_SQL = f"""WITH clean AS ({CLEAN_LINES_SQL}),
sold AS (SELECT Country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS Month, StockCode, Quantity, TotalAmount FROM clean)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{level}' AS Level, {', '.join(c if k < depth else f"NULL AS {c}" for k, c in enumerate(("Country", "Month", "StockCode")))},
  count(*) AS Lines, CAST(sum(Quantity) AS BIGINT) AS Units, CAST(sum(TotalAmount) AS DOUBLE) AS Revenue
FROM sold {"GROUP BY " + ", ".join(("Country", "Month", "StockCode")[:depth]) if depth else ""}"""
    for depth, level in enumerate(LEVELS)
)
