"""Column names and types of the raw and clean invoice-line tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns of a raw invoice line, in file order.
RAW_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.FloatType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

# Every raw field as text, the way a delimited file holds it before typing.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

RAW_DDL = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in RAW_SCHEMA.fields)

CLEAN_COLUMNS = RAW_COLUMNS + ["Month", "Year", "TotalAmount"]

# Money: the stored 32-bit price is counted at 4 decimals, line amounts at cents. The price
# type is wide enough for any price whose line amount fits.
PRICE_TYPE = T.DecimalType(26, 4)
AMOUNT_TYPE = T.DecimalType(20, 2)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.TimestampType()),
        T.StructField("UnitPrice", T.FloatType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("TotalAmount", AMOUNT_TYPE),
    ]
)

# Table names of the sales database.
RAW_TABLE = "ecommerce_raw"
CLEAN_TABLE = "ecommerce_transformed"
COUNTRY_MART = "sales_per_country"
MONTHLY_MART = "monthly_sales"
CUSTOMER_MART = "customer_metrics"
PRODUCT_MART = "product_performance"
