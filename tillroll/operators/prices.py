"""Price history: from when to when each product had which price, and lines sold at another one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.operators.cleaning import CLEAN_LINES_SQL


def _sold(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull()).withColumn("Day", utc_date(F.col("InvoiceDate")))


def prices_of_the_day(clean: DataFrame) -> DataFrame:
    """Per StockCode and Day with sales: the price most lines have (the highest of equals), Lines, and those at it.

    Lines are counted by price first, so a bestseller's day is a few rows when its price is chosen.
    """
    prices = _sold(clean).groupBy("StockCode", "Day", "UnitPrice").agg(F.count("*").alias("n"))
    best = F.max(F.struct("n", "UnitPrice"))
    return prices.groupBy("StockCode", "Day").agg(best.alias("best"), F.sum("n").alias("Lines")).select(
        "StockCode", "Day", F.col("best.UnitPrice").alias("UnitPrice"), "Lines", F.col("best.n").alias("AtPrice")
    )


def price_periods(days: DataFrame) -> DataFrame:
    """Runs of sale days with one price, from :func:`prices_of_the_day`; days without sales don't end a run."""
    by_day = Window.partitionBy("StockCode").orderBy("Day")
    before = F.lag("UnitPrice").over(by_day)
    period = F.sum(F.when(before == F.col("UnitPrice"), 0).otherwise(1)).over(by_day)
    return days.withColumn("Period", period).groupBy("StockCode", "UnitPrice", "Period").agg(
        F.min("Day").alias("FirstDay"),
        F.max("Day").alias("LastDay"),
        F.sum("Lines").alias("Lines"),
        F.sum(F.col("Lines") - F.col("AtPrice")).alias("OffPriceLines"),
    ).drop("Period")


def off_price_lines(clean: DataFrame, days: DataFrame) -> DataFrame:
    """The clean lines sold at another price than their product's on that day, with that PeriodPrice."""
    mixed = days.where("AtPrice < Lines").select("StockCode", "Day", F.col("UnitPrice").alias("PeriodPrice"))
    return _sold(clean).join(mixed, ["StockCode", "Day"]).where("UnitPrice != PeriodPrice").select(*clean.columns, "PeriodPrice")


# Reference SQL (DuckDB, over a view named invoice_lines) for the periods.
PRICE_PERIODS_SQL = f"""WITH clean AS ({CLEAN_LINES_SQL}),
sold AS (SELECT StockCode, CAST(InvoiceDate AS DATE) AS Day, UnitPrice FROM clean WHERE StockCode IS NOT NULL AND InvoiceDate IS NOT NULL),
priced AS (
  SELECT StockCode, Day, UnitPrice, sum(count(*)) OVER (PARTITION BY StockCode, Day) AS Lines, count(*) AS AtPrice
  FROM sold GROUP BY StockCode, Day, UnitPrice
  QUALIFY row_number() OVER (PARTITION BY StockCode, Day ORDER BY count(*) DESC, UnitPrice DESC) = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY Day)
          - row_number() OVER (PARTITION BY StockCode, UnitPrice ORDER BY Day) AS Island
  FROM priced
)
SELECT StockCode, UnitPrice, min(Day) AS FirstDay, max(Day) AS LastDay,
  CAST(sum(Lines) AS BIGINT) AS Lines, CAST(sum(Lines - AtPrice) AS BIGINT) AS OffPriceLines
FROM numbered GROUP BY StockCode, UnitPrice, Island
"""
