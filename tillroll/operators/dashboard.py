"""The sales dashboard's figures, filter choices and charts as DataFrames.

Headline figures (KPIs) ignore the filters and cover all clean lines; the charts,
preview and export use the filtered lines. Each figure is one aggregate whose
partial step runs on the executors, so only a few rows reach the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.functions.money import as_double, format_count, format_euro, unrounded_amount
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.operators.filters import FILTERED_LINES_CTE
from tillroll.schema import CLEAN_COLUMNS


def kpi_transactions(clean: DataFrame) -> DataFrame:
    """Total Transactions: the number of clean lines (lines, not distinct invoices)."""
    return clean.agg(F.count(F.lit(1)).alias("TotalTransactions"))


def kpi_quantity(clean: DataFrame) -> DataFrame:
    """Total Quantity Sold: units over all clean lines, 0 when there are none."""
    return clean.agg(F.coalesce(F.sum("Quantity"), F.lit(0)).cast("long").alias("TotalQuantity"))


def kpi_revenue(clean: DataFrame) -> DataFrame:
    """Total Revenue: the sum of unrounded quantity x price over all clean lines."""
    total = F.sum(unrounded_amount(F.col("Quantity"), F.col("UnitPrice")))
    return clean.agg(as_double(F.coalesce(total, F.lit(0))).alias("TotalRevenue"))


def format_kpis(clean: DataFrame) -> DataFrame:
    """The quantity and revenue figures as the dashboard prints them (1,234 and €1,234.50)."""
    totals = clean.agg(
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("long").alias("q"),
        as_double(F.coalesce(F.sum(unrounded_amount(F.col("Quantity"), F.col("UnitPrice"))), F.lit(0))).alias("r"),
    )
    return totals.select(format_count(F.col("q")).alias("Quantity"), format_euro(F.col("r")).alias("Revenue"))


def distinct_countries(clean: DataFrame) -> DataFrame:
    """Countries offered by the country picker: distinct non-NULL values, compared exactly."""
    return clean.select("Country").filter(F.col("Country").isNotNull()).distinct()


def date_bounds(clean: DataFrame) -> DataFrame:
    """Earliest and latest invoice times, the date picker's defaults."""
    return clean.agg(F.min("InvoiceDate").alias("MinDate"), F.max("InvoiceDate").alias("MaxDate"))


def filtered_sales_by_country(filtered: DataFrame) -> DataFrame:
    """Revenue per country among the filtered lines, highest first."""
    return (
        filtered.groupBy("Country")
        .agg(as_double(F.sum("TotalAmount")).alias("TotalAmount"))
        .orderBy(F.desc("TotalAmount"), F.asc("Country"))
    )


def daily_sales(filtered: DataFrame) -> DataFrame:
    """Revenue per calendar day (UTC) among the filtered lines, in date order."""
    return (
        filtered.groupBy(utc_date(F.col("InvoiceDate")).alias("InvoiceDay"))
        .agg(as_double(F.sum("TotalAmount")).alias("TotalAmount"))
        .orderBy("InvoiceDay")
    )


def yearly_sales(filtered: DataFrame) -> DataFrame:
    """Revenue per year among the filtered lines, ascending."""
    return (
        filtered.groupBy("Year")
        .agg(as_double(F.sum("TotalAmount")).alias("TotalAmount"))
        .orderBy("Year")
    )


def top_products(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` descriptions with the most units; ties by Description. NULL descriptions are left out.

    Grouped on Description alone; planned as a partial aggregate and a top-k
    (TakeOrderedAndProject), never a full sort.
    """
    return (
        filtered.filter(F.col("Description").isNotNull())
        .groupBy("Description")
        .agg(F.sum("Quantity").cast("long").alias("Quantity"))
        .orderBy(F.desc("Quantity"), F.asc("Description"))
        .limit(k)
    )


PREVIEW_ORDER = ["InvoiceDate", "InvoiceNo", "StockCode", "Description", "Quantity", "UnitPrice", "CustomerID", "Country"]


def preview_rows(filtered: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` filtered lines in a repeatable order (a top-k, not a full sort)."""
    return filtered.orderBy(*[F.asc_nulls_first(c) for c in PREVIEW_ORDER]).limit(n).select(*CLEAN_COLUMNS)


_CLEAN_CTE = f"WITH clean AS ({CLEAN_LINES_SQL})"

# Reference SQL (DuckDB, over a view named invoice_lines) for the dashboard figures.
KPI_TRANSACTIONS_SQL = f"""{_CLEAN_CTE}
SELECT CAST(count(*) AS BIGINT) AS TotalTransactions FROM clean
"""

KPI_QUANTITY_SQL = f"""{_CLEAN_CTE}
SELECT CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS TotalQuantity FROM clean
"""

KPI_REVENUE_SQL = f"""{_CLEAN_CTE}
SELECT CAST(coalesce(sum(CAST(Quantity AS DECIMAL(10,0)) * CAST(UnitPrice AS DECIMAL(18,4))), 0) AS DOUBLE)
       AS TotalRevenue
FROM clean
"""

DISTINCT_COUNTRIES_SQL = f"""{_CLEAN_CTE}
SELECT DISTINCT Country FROM clean WHERE Country IS NOT NULL
"""

DATE_BOUNDS_SQL = f"""{_CLEAN_CTE}
SELECT min(InvoiceDate) AS MinDate, max(InvoiceDate) AS MaxDate FROM clean
"""

FILTERED_SALES_BY_COUNTRY_SQL = f"""{FILTERED_LINES_CTE}
SELECT Country, CAST(sum(TotalAmount) AS DOUBLE) AS TotalAmount
FROM filtered GROUP BY Country ORDER BY TotalAmount DESC, Country
"""

DAILY_SALES_SQL = f"""{FILTERED_LINES_CTE}
SELECT CAST(InvoiceDate AS DATE) AS InvoiceDay, CAST(sum(TotalAmount) AS DOUBLE) AS TotalAmount
FROM filtered GROUP BY InvoiceDay ORDER BY InvoiceDay
"""

YEARLY_SALES_SQL = f"""{FILTERED_LINES_CTE}
SELECT Year, CAST(sum(TotalAmount) AS DOUBLE) AS TotalAmount
FROM filtered GROUP BY Year ORDER BY Year
"""

TOP_PRODUCTS_SQL = f"""{FILTERED_LINES_CTE}
SELECT Description, CAST(sum(Quantity) AS BIGINT) AS Quantity
FROM filtered WHERE Description IS NOT NULL
GROUP BY Description ORDER BY Quantity DESC, Description LIMIT 10
"""

PREVIEW_ROWS_SQL = f"""{FILTERED_LINES_CTE}
SELECT * FROM filtered
ORDER BY InvoiceDate NULLS FIRST, InvoiceNo NULLS FIRST, StockCode NULLS FIRST, Description NULLS FIRST,
         Quantity NULLS FIRST, UnitPrice NULLS FIRST, CustomerID NULLS FIRST, Country NULLS FIRST
LIMIT 5
"""

FORMAT_KPIS_SQL = f"""{_CLEAN_CTE}
SELECT format('{{:,}}', CAST(coalesce(sum(Quantity), 0) AS BIGINT)) AS Quantity,
       '€' || format('{{:,.2f}}',
         CAST(coalesce(sum(CAST(Quantity AS DECIMAL(10,0)) * CAST(UnitPrice AS DECIMAL(18,4))), 0) AS DOUBLE))
       AS Revenue
FROM clean
"""
