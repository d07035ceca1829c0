"""Match returned lines to the sales they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_time
from tillroll.functions.money import line_amount
from tillroll.operators.cleaning import CLEAN_LINES_SQL, clean_lines


def returns_matched_to_sales(raw: DataFrame) -> DataFrame:
    """Each returned line with the customer's latest purchase of that product up to then.

    A return is a line of a cancelling invoice (``C...``) with a negative quantity; repeats are
    kept. Among equally late sales the greatest invoice number is taken. Returns without a
    customer, product or readable time, and those without an earlier sale, have no sale.

    Sales and returns meet in one pass over each customer's dealings in a product, in time
    order, so no return is paired with every sale. Sales at the same time are merged before.
    """
    keys = ["CustomerID", "StockCode"]
    sales = clean_lines(raw).where(
        (F.col("CustomerID") != "") & F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull()
    )
    sales = sales.where(F.col("InvoiceNo").isNotNull()).groupBy(*keys, F.col("InvoiceDate").alias("Time"))
    sales = sales.agg(F.max("InvoiceNo").alias("SaleInvoiceNo")).withColumn("SaleTime", F.col("Time"))

    returns = raw.where(F.col("InvoiceNo").startswith("C") & (F.col("Quantity") < 0)).select(
        *keys,
        parse_invoice_time(F.col("InvoiceDate")).alias("Time"),
        "InvoiceNo",
        "Quantity",
        line_amount(F.col("Quantity"), F.col("UnitPrice")).alias("Amount"),
    )
    matchable = F.coalesce(F.col("CustomerID") != "", F.lit(False)) & F.col("StockCode").isNotNull() & F.col("Time").isNotNull()
    dealings = returns.where(matchable).withColumn("Returned", F.lit(True)).unionByName(sales, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy("Time", F.col("Returned").asc_nulls_first())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = dealings.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in ("SaleInvoiceNo", "SaleTime")})
    found = latest.where("Returned").unionByName(returns.where(~matchable), allowMissingColumns=True)
    return found.select(
        "InvoiceNo", *reversed(keys), "Quantity", F.col("Time").alias("ReturnTime"), "Amount", "SaleInvoiceNo", "SaleTime"
    )


# Reference SQL (DuckDB, over a view named invoice_lines): every return beside all its earlier sales.
RETURNS_MATCHED_TO_SALES_SQL = rf"""WITH clean AS ({CLEAN_LINES_SQL}),
returned AS (
  SELECT row_number() OVER () AS id, InvoiceNo, StockCode, CustomerID, Quantity,
    CASE WHEN regexp_full_match(InvoiceDate, '\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{2}}')
         THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS ReturnTime,
    CAST(round(CAST(Quantity AS DECIMAL(10,0)) * CAST(UnitPrice AS DECIMAL(18,4)), 2) AS DECIMAL(20,2)) AS Amount
  FROM invoice_lines WHERE InvoiceNo LIKE 'C%' AND Quantity < 0
)
SELECT r.InvoiceNo, r.StockCode, r.CustomerID, r.Quantity, ReturnTime, Amount,
  s.InvoiceNo AS SaleInvoiceNo, s.InvoiceDate AS SaleTime
FROM returned AS r LEFT JOIN clean AS s ON s.CustomerID = r.CustomerID AND s.StockCode = r.StockCode
  AND s.InvoiceDate <= ReturnTime AND r.CustomerID <> '' AND s.InvoiceNo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY s.InvoiceDate DESC NULLS LAST, s.InvoiceNo DESC) = 1
"""
