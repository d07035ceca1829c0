"""Cleaning: raw invoice lines -> typed clean lines, and the audit of what is dropped.

A clean line is a raw line with a positive quantity and a positive price. Its
InvoiceDate is parsed (NULL when the text does not parse; the line stays), Month and
Year are derived from it, and TotalAmount is the line amount rounded to cents.
Repeated lines stay repeated and returns are dropped, not netted. Text is kept as
stored. Everything is a single filter and projection, fused into one codegen stage
with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_time, parse_iso_time, utc_month, utc_year
from tillroll.functions.money import line_amount
from tillroll.schema import CLEAN_COLUMNS, RAW_COLUMNS


def is_valid_line(quantity: Column, price: Column) -> Column:
    """Quantity and price both above zero; as a filter, a NULL in either drops the line.

    Left as plain comparisons so that they are pushed into the Parquet scan.
    """
    return (quantity > 0) & (price > 0)


def with_parsed_date(raw: DataFrame) -> DataFrame:
    """Raw, the stored InvoiceDate text, and Parsed, its month-first parse (or NULL)."""
    return raw.select(F.col("InvoiceDate").alias("Raw"), parse_invoice_time(F.col("InvoiceDate")).alias("Parsed"))


def with_month(raw: DataFrame) -> DataFrame:
    """Parsed invoice time and its month of the year."""
    parsed = parse_invoice_time(F.col("InvoiceDate"))
    return raw.select(parsed.alias("Parsed")).select("Parsed", utc_month(F.col("Parsed")).alias("Month"))


def with_year(raw: DataFrame) -> DataFrame:
    """Parsed invoice time and its calendar year."""
    parsed = parse_invoice_time(F.col("InvoiceDate"))
    return raw.select(parsed.alias("Parsed")).select("Parsed", utc_year(F.col("Parsed")).alias("Year"))


def with_line_amount(raw: DataFrame) -> DataFrame:
    """Quantity and UnitPrice as stored, and TotalAmount for every line (negative ones too)."""
    return raw.select(
        "Quantity", "UnitPrice", line_amount(F.col("Quantity"), F.col("UnitPrice")).alias("TotalAmount")
    )


def valid_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with positive quantity and price, as stored, repeats kept."""
    return raw.select(*RAW_COLUMNS).filter(is_valid_line(F.col("Quantity"), F.col("UnitPrice")))


def clean_lines(raw: DataFrame) -> DataFrame:
    """Typed clean lines: the raw columns with a parsed InvoiceDate, then Month, Year, TotalAmount."""
    kept = valid_lines(raw)
    parsed = kept.withColumn("InvoiceDate", parse_invoice_time(F.col("InvoiceDate")))
    return parsed.select(
        *RAW_COLUMNS,
        utc_month(F.col("InvoiceDate")).alias("Month"),
        utc_year(F.col("InvoiceDate")).alias("Year"),
        line_amount(F.col("Quantity"), F.col("UnitPrice")).alias("TotalAmount"),
    ).select(*CLEAN_COLUMNS)


def with_coerced_timestamp(raw: DataFrame) -> DataFrame:
    """InvoiceDate as stored, and Coerced, its lenient ISO parse (NULL for other text)."""
    return raw.select("InvoiceDate", parse_iso_time(F.col("InvoiceDate")).alias("Coerced"))


def rejection_reason(quantity: Column, price: Column) -> Column:
    """The first cleaning rule a line breaks, or NULL when it passes."""
    return (
        F.when(quantity.isNull(), F.lit("quantity_null"))
        .when(quantity <= 0, F.lit("quantity_not_positive"))
        .when(price.isNull(), F.lit("price_null"))
        .when(price <= 0, F.lit("price_not_positive"))
    )


def rejected_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw lines that cleaning drops, as stored, each with the first rule it breaks.

    Columns named in ``keep`` are carried along in front. Together with :func:`valid_lines` this splits the raw lines exactly.
    """
    reason = rejection_reason(F.col("Quantity"), F.col("UnitPrice"))
    quantity, price = F.col("Quantity"), F.col("UnitPrice")
    dropped = quantity.isNull() | (quantity <= 0) | price.isNull() | (price <= 0)  # reaches the Parquet scan
    return raw.filter(dropped).select(*keep, *RAW_COLUMNS, reason.alias("Reason"))


# Reference SQL (DuckDB, over a view named invoice_lines) for the clean lines; the
# queries built on clean lines embed it as a common table expression.
CLEAN_LINES_SQL = r"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(year(InvoiceDate) AS INTEGER) AS Year,
       TotalAmount
FROM (
  SELECT InvoiceNo, StockCode, Description, Quantity,
         CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS InvoiceDate,
         UnitPrice, CustomerID, Country,
         CAST(round(CAST(Quantity AS DECIMAL(10,0)) * CAST(UnitPrice AS DECIMAL(18,4)), 2)
              AS DECIMAL(20,2)) AS TotalAmount
  FROM invoice_lines
  WHERE Quantity > 0 AND UnitPrice > 0
) AS parsed
"""

PARSED_INVOICE_DATE_SQL = r"""
SELECT InvoiceDate AS Raw,
       CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
            THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS Parsed
FROM invoice_lines
"""

MONTH_OF_INVOICE_SQL = f"""
SELECT Parsed, CAST(month(Parsed) AS INTEGER) AS Month FROM ({PARSED_INVOICE_DATE_SQL}) AS p
"""

YEAR_OF_INVOICE_SQL = f"""
SELECT Parsed, CAST(year(Parsed) AS INTEGER) AS Year FROM ({PARSED_INVOICE_DATE_SQL}) AS p
"""

LINE_AMOUNT_SQL = r"""
SELECT Quantity, UnitPrice,
       CAST(round(CAST(Quantity AS DECIMAL(10,0)) * CAST(UnitPrice AS DECIMAL(18,4)), 2)
            AS DECIMAL(20,2)) AS TotalAmount
FROM invoice_lines
"""

VALID_LINES_SQL = r"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM invoice_lines WHERE Quantity > 0 AND UnitPrice > 0
"""

REJECTED_LINES_SQL = r"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       CASE WHEN Quantity IS NULL THEN 'quantity_null'
            WHEN Quantity <= 0 THEN 'quantity_not_positive'
            WHEN UnitPrice IS NULL THEN 'price_null'
            ELSE 'price_not_positive' END AS Reason
FROM invoice_lines
WHERE NOT coalesce(Quantity > 0 AND UnitPrice > 0, false)
"""

COERCED_TIMESTAMP_SQL = r"""
SELECT InvoiceDate,
       CASE WHEN regexp_full_match(trim(InvoiceDate),
                 '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?')
            THEN try_cast(replace(trim(InvoiceDate), 'T', ' ') AS TIMESTAMP) END AS Coerced
FROM invoice_lines
"""
