"""Sales marts and other group summaries over clean lines.

Every summary is one hash aggregate: a partial aggregate on each input partition
(map-side combine, which also absorbs a dominant country or the NULL customer
group), one shuffle on the group keys, and a final aggregate. Money is summed as
exact decimals and cast to double last. NULL keys form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import as_double
from tillroll.operators.cleaning import CLEAN_LINES_SQL


def sales_per_country(clean: DataFrame, ordered: bool = True) -> DataFrame:
    """Revenue per Country (exact text; NULL is a group), highest first, ties by Country.

    ``ordered=False`` skips the final sort, for writing to a table (tables have no order).
    """
    mart = clean.groupBy("Country").agg(as_double(F.sum("TotalAmount")).alias("TotalSales"))
    return mart.orderBy(F.desc("TotalSales"), F.asc_nulls_first("Country")) if ordered else mart


def monthly_sales(clean: DataFrame, ordered: bool = True) -> DataFrame:
    """Revenue per (Year, Month) in date order; unparsed dates form the first, (NULL, NULL), row."""
    mart = clean.groupBy("Year", "Month").agg(as_double(F.sum("TotalAmount")).alias("MonthlySales"))
    return mart.orderBy(F.asc_nulls_first("Year"), F.asc_nulls_first("Month")) if ordered else mart


def customer_metrics(clean: DataFrame) -> DataFrame:
    """Spend and line count (lines with an InvoiceNo, not distinct invoices) per CustomerID."""
    return clean.groupBy("CustomerID").agg(
        as_double(F.sum("TotalAmount")).alias("TotalPurchases"),
        F.count("InvoiceNo").alias("NumberOfTransactions"),
    )


def product_performance(clean: DataFrame, ordered: bool = True) -> DataFrame:
    """Units and revenue per (StockCode, Description) pair, highest revenue first."""
    mart = clean.groupBy("StockCode", "Description").agg(
        F.sum("Quantity").cast("long").alias("TotalQuantitySold"),
        as_double(F.sum("TotalAmount")).alias("TotalRevenue"),
    )
    if not ordered:
        return mart
    return mart.orderBy(F.desc("TotalRevenue"), F.asc_nulls_first("StockCode"), F.asc_nulls_first("Description"))


def country_month_sales(clean: DataFrame) -> DataFrame:
    """Revenue and line count per (Country, Year, Month): the grid behind per-country trends."""
    return clean.groupBy("Country", "Year", "Month").agg(
        as_double(F.sum("TotalAmount")).alias("Revenue"),
        F.count(F.lit(1)).alias("Lines"),
    )


def invoice_totals(clean: DataFrame) -> DataFrame:
    """Per invoice: clean line count, units, amount and first and last invoice time."""
    return clean.groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("Quantity").cast("long").alias("Units"),
        as_double(F.sum("TotalAmount")).alias("Amount"),
        F.min("InvoiceDate").alias("FirstTime"),
        F.max("InvoiceDate").alias("LastTime"),
    )


MART_REVENUE_COLUMNS = {
    "sales_per_country": "TotalSales",
    "monthly_sales": "MonthlySales",
    "customer_metrics": "TotalPurchases",
    "product_performance": "TotalRevenue",
}


def mart_reconciliation(clean: DataFrame, marts: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per mart: its revenue total against the clean lines' total.

    ``marts`` maps mart names to the mart DataFrames to check; by default the four marts
    are computed from ``clean``. Matches is true when both totals agree to the cent.
    """
    lines = clean
    if marts is None:
        # One scan of the lines gives the total and both small marts.
        lines = clean.groupBy("Country", "Year", "Month").agg(F.sum("TotalAmount").alias("TotalAmount"))
        marts = {
            "sales_per_country": sales_per_country(lines, ordered=False),
            "monthly_sales": monthly_sales(lines, ordered=False),
            "customer_metrics": customer_metrics(clean),
            "product_performance": product_performance(clean, ordered=False),
        }
    money = "decimal(38,2)"
    totals = lines.agg(
        F.lit(None).cast("string").alias("Mart"),
        F.lit(None).cast(money).alias("MartRevenue"),
        F.sum("TotalAmount").cast(money).alias("CleanRevenue"),
    )
    for name, mart in marts.items():
        column = MART_REVENUE_COLUMNS[name]
        one = mart.agg(
            F.lit(name).alias("Mart"),
            F.sum(F.col(column).cast(money)).alias("MartRevenue"),
            F.lit(None).cast(money).alias("CleanRevenue"),
        )
        totals = totals.unionByName(one)
    # Five one-row totals: spreading the clean total over them needs no join.
    everything = Window.partitionBy()
    spread = totals.withColumn("CleanRevenue", F.max("CleanRevenue").over(everything))
    mart_total = F.coalesce("MartRevenue", F.lit(0).cast(money))
    clean_total = F.coalesce("CleanRevenue", F.lit(0).cast(money))
    return spread.filter(F.col("Mart").isNotNull()).select(
        "Mart",
        as_double(mart_total).alias("MartRevenue"),
        as_double(clean_total).alias("CleanRevenue"),
        (mart_total == clean_total).alias("Matches"),
    )


def assert_marts_reconcile(reconciliation: DataFrame) -> None:
    """Raise when any mart's revenue differs from the clean lines' revenue."""
    bad = reconciliation.filter(~F.col("Matches")).select("Mart", "MartRevenue", "CleanRevenue").collect()
    if bad:
        detail = "; ".join(f"{r.Mart}: {r.MartRevenue} vs {r.CleanRevenue}" for r in bad)
        raise ValueError(f"Marts do not reconcile with the clean lines: {detail}")


_CLEAN_CTE = f"WITH clean AS ({CLEAN_LINES_SQL})"

# Reference SQL (DuckDB, over a view named invoice_lines) for each summary.
SALES_PER_COUNTRY_SQL = f"""{_CLEAN_CTE}
SELECT Country, CAST(sum(TotalAmount) AS DOUBLE) AS TotalSales
FROM clean GROUP BY Country ORDER BY TotalSales DESC, Country ASC NULLS FIRST
"""

MONTHLY_SALES_SQL = f"""{_CLEAN_CTE}
SELECT Year, Month, CAST(sum(TotalAmount) AS DOUBLE) AS MonthlySales
FROM clean GROUP BY Year, Month ORDER BY Year ASC NULLS FIRST, Month ASC NULLS FIRST
"""

CUSTOMER_METRICS_SQL = f"""{_CLEAN_CTE}
SELECT CustomerID, CAST(sum(TotalAmount) AS DOUBLE) AS TotalPurchases,
       CAST(count(InvoiceNo) AS BIGINT) AS NumberOfTransactions
FROM clean GROUP BY CustomerID
"""

PRODUCT_PERFORMANCE_SQL = f"""{_CLEAN_CTE}
SELECT StockCode, Description, CAST(sum(Quantity) AS BIGINT) AS TotalQuantitySold,
       CAST(sum(TotalAmount) AS DOUBLE) AS TotalRevenue
FROM clean GROUP BY StockCode, Description
ORDER BY TotalRevenue DESC, StockCode ASC NULLS FIRST, Description ASC NULLS FIRST
"""

COUNTRY_MONTH_SALES_SQL = f"""{_CLEAN_CTE}
SELECT Country, Year, Month, CAST(sum(TotalAmount) AS DOUBLE) AS Revenue,
       CAST(count(*) AS BIGINT) AS Lines
FROM clean GROUP BY Country, Year, Month
"""

INVOICE_TOTALS_SQL = f"""{_CLEAN_CTE}
SELECT InvoiceNo, CAST(count(*) AS BIGINT) AS Lines, CAST(sum(Quantity) AS BIGINT) AS Units,
       CAST(sum(TotalAmount) AS DOUBLE) AS Amount, min(InvoiceDate) AS FirstTime,
       max(InvoiceDate) AS LastTime
FROM clean GROUP BY InvoiceNo
"""

MART_RECONCILIATION_SQL = f"""{_CLEAN_CTE},
total AS (SELECT sum(TotalAmount) AS r FROM clean),
marts AS (
  SELECT 'sales_per_country' AS Mart, sum(s) AS r FROM (SELECT sum(TotalAmount) s FROM clean GROUP BY Country)
  UNION ALL SELECT 'monthly_sales', sum(s) FROM (SELECT sum(TotalAmount) s FROM clean GROUP BY Year, Month)
  UNION ALL SELECT 'customer_metrics', sum(s) FROM (SELECT sum(TotalAmount) s FROM clean GROUP BY CustomerID)
  UNION ALL SELECT 'product_performance', sum(s)
    FROM (SELECT sum(TotalAmount) s FROM clean GROUP BY StockCode, Description)
)
SELECT Mart, CAST(coalesce(marts.r, 0) AS DOUBLE) AS MartRevenue,
       CAST(coalesce(total.r, 0) AS DOUBLE) AS CleanRevenue,
       coalesce(marts.r, 0) = coalesce(total.r, 0) AS Matches
FROM marts, total
"""
