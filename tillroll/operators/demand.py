"""Forecast products' demand from their sales history, for restocking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import midnight_literal, utc_date
from tillroll.operators.cleaning import CLEAN_LINES_SQL

SPAN_DAYS = 28
#: Numbers of latest spans whose medians are averaged: one follows the season, one a whole year.
RECENT, YEAR = 6, 13


def _median(values: Column, count: int) -> Column:
    ordered = F.array_sort(F.slice(values, 1, count))
    return (F.get(ordered, F.lit((count - 1) // 2)) + F.get(ordered, F.lit(count // 2))) / 2


def product_demand_forecast(clean: DataFrame, cutoff: dt.date) -> DataFrame:
    """Units each product will sell in the 28 days from the cutoff day, from lines before it only.

    The forecast is the mean of the median sales of the latest 6 and 13 spans of 28 days. Medians
    keep single bulk orders from inflating it. Every product ever sold before the cutoff has a row;
    one without recent sales gets 0. One aggregate per product does it all.
    """
    sold = clean.where(F.col("StockCode").isNotNull() & (F.col("InvoiceDate") < midnight_literal(cutoff)))
    span = F.floor((F.datediff(F.lit(cutoff), utc_date(F.col("InvoiceDate"))) - 1) / SPAN_DAYS)
    sold = sold.select("StockCode", "Quantity", span.alias("span"))
    units = [F.coalesce(F.sum(F.when(F.col("span") == k, F.col("Quantity"))), F.lit(0)) for k in range(YEAR)]
    history = sold.groupBy("StockCode").agg(F.array(*units).alias("units"))
    return history.select("StockCode", ((_median(F.col("units"), RECENT) + _median(F.col("units"), YEAR)) / 2).alias("ForecastUnits"))


# Reference SQL (DuckDB, over a view named invoice_lines) for the forecast from 4 December 2023 on.
PRODUCT_DEMAND_FORECAST_SQL = f"""WITH clean AS ({CLEAN_LINES_SQL}),
sold AS (
  SELECT StockCode, Quantity, (datediff('day', CAST(InvoiceDate AS DATE), DATE '2023-12-04') - 1) // 28 AS span
  FROM clean WHERE StockCode IS NOT NULL AND InvoiceDate < TIMESTAMP '2023-12-04'
),
history AS (
  SELECT code.StockCode, s.span, coalesce(sum(Quantity), 0) AS units
  FROM (SELECT DISTINCT StockCode FROM sold) AS code CROSS JOIN range(13) AS s(span)
  LEFT JOIN sold ON sold.StockCode = code.StockCode AND sold.span = s.span
  GROUP BY code.StockCode, s.span
)
SELECT StockCode, (median(units) FILTER (span < 6) + median(units)) / 2 AS ForecastUnits
FROM history GROUP BY StockCode
"""
