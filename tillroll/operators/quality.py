"""Data-quality checks over raw lines, clean lines and deliveries.

Nothing here removes data: the checks report repeats, spelling variants and column
profiles so that a person can judge them. Each is an aggregate that pre-aggregates
before its shuffle, so a dominant value (one country, one customer) never lands as
raw rows in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.schema import RAW_COLUMNS

TEXT_COLUMNS = {"InvoiceNo", "StockCode", "Description", "InvoiceDate", "CustomerID", "Country"}


def duplicate_line_groups(raw: DataFrame) -> DataFrame:
    """Raw lines occurring more than once (all eight columns equal, NULL equal to NULL), with Copies."""
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("Copies"))
        .filter(F.col("Copies") > 1)
    )


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: NULL count, empty-text count and distinct non-NULL values."""
    # Numbers are added to 0, so that the two zeros of floating point count as one value.
    text = [F.col(c) if c in TEXT_COLUMNS else (F.col(c) + 0).cast("string") for c in RAW_COLUMNS]
    fields = F.array(*[F.struct(F.lit(c).alias("name"), v.alias("value")) for c, v in zip(RAW_COLUMNS, text)])
    values = raw.select(F.inline(fields)).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    measures = []
    for name in RAW_COLUMNS:
        own, value = F.col("name") == name, F.col("value")
        measures += [
            F.coalesce(F.sum(F.when(own & value.isNull(), F.col("n"))), F.lit(0)).alias(f"{name}__nulls"),
            F.coalesce(F.sum(F.when(own & (value == ""), F.col("n"))), F.lit(0)).alias(f"{name}__empties"),
            F.count_if(own & value.isNotNull()).alias(f"{name}__distinct"),
        ]
    wide = values.agg(*measures)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("ColumnName"),
                F.col(f"{name}__nulls").cast("long").alias("Nulls"),
                F.col(f"{name}__empties").cast("long").alias("Empties"),
                F.col(f"{name}__distinct").cast("long").alias("DistinctValues"),
            )
            for name in RAW_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))


def stock_code_description_variants(clean: DataFrame) -> DataFrame:
    """Stock codes sold under at least two distinct non-NULL descriptions, with their line counts."""
    pairs = (
        clean.filter(F.col("StockCode").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("StockCode")
        .agg(F.count("Description").alias("Descriptions"), F.sum("n").cast("long").alias("Lines"))
        .filter(F.col("Descriptions") >= 2)
    )


def spelling_form(country):
    """A country name with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(country, r"(?U)^\s+|\s+$", ""))


def country_spelling_variants(raw: DataFrame) -> DataFrame:
    """Country forms stored in two or more exact spellings, with those spellings and their raw line count."""
    spellings = raw.filter(F.col("Country").isNotNull()).groupBy("Country").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy(spelling_form(F.col("Country")).alias("Form"))
        .agg(
            F.array_sort(F.collect_list("Country")).alias("Spellings"),
            F.sum("n").cast("long").alias("Lines"),
            F.count(F.lit(1)).alias("k"),
        )
        .filter(F.col("k") >= 2)
        .drop("k")
    )


def delivery_fingerprints(feed: DataFrame) -> DataFrame:
    """Per delivery (file_name, arrived_at): line count and two order-aware content hashes.

    A line's hashes cover its number and text, and sums of them are exact decimals, so
    the fingerprint is an aggregate with a map-side combine: no delivery's lines are
    ever gathered into one row, however large the file.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("value")).cast("decimal(20,0)")
    h2 = F.xxhash64(F.col("value"), F.col("line_no"), F.lit("second")).cast("decimal(20,0)")
    return feed.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2")
    )


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deliveries whose content repeats an earlier delivery, with that earliest original.

    Earlier means smaller arrived_at, then smaller file_name. Candidates are found by
    content fingerprint; each is then confirmed line by line with an equi-join on
    line number, so the answer compares text exactly.
    """
    prints = delivery_fingerprints(feed)
    first = prints.groupBy("n", "s1", "s2").agg(
        F.min(F.struct("arrived_at", "file_name")).alias("orig")
    )
    candidates = (
        prints.join(first, on=["n", "s1", "s2"])
        .select(
            "file_name",
            "arrived_at",
            "n",
            F.col("orig.file_name").alias("OriginalFile"),
            F.col("orig.arrived_at").alias("OriginalArrival"),
        )
        .filter((F.col("file_name") != F.col("OriginalFile")) | (F.col("arrived_at") != F.col("OriginalArrival")))
    )
    copy_lines = feed.join(candidates, on=["file_name", "arrived_at"]).select(
        "file_name", "arrived_at", "n", "OriginalFile", "OriginalArrival", "line_no", F.col("value").alias("v")
    )
    # Only deliveries that are the original of some candidate need their lines compared.
    originals = candidates.select("OriginalFile", "OriginalArrival").distinct()
    original_lines = feed.select(
        F.col("file_name").alias("OriginalFile"),
        F.col("arrived_at").alias("OriginalArrival"),
        "line_no",
        F.col("value").alias("ov"),
    ).join(originals, on=["OriginalFile", "OriginalArrival"], how="left_semi")
    compared = copy_lines.join(original_lines, on=["OriginalFile", "OriginalArrival", "line_no"], how="left")
    confirmed = (
        compared.groupBy("file_name", "arrived_at", "n", "OriginalFile", "OriginalArrival")
        .agg(F.count_if(F.col("v").eqNullSafe(F.col("ov"))).alias("same"))
        .filter(F.col("same") == F.col("n"))
    )
    return confirmed.select("file_name", "arrived_at", "OriginalFile", "OriginalArrival")


_CLEAN_CTE = f"WITH clean AS ({CLEAN_LINES_SQL})"

# Reference SQL (DuckDB, over views invoice_lines and feed_lines).
DUPLICATE_LINE_GROUPS_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       CAST(count(*) AS BIGINT) AS Copies
FROM invoice_lines
GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
HAVING count(*) > 1
"""

RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS ColumnName, CAST(count(*) - count({name}) AS BIGINT) AS Nulls,
       CAST({f"count(*) FILTER (WHERE {name} = '')" if name in TEXT_COLUMNS else "0"} AS BIGINT) AS Empties,
       CAST(count(DISTINCT {name}) AS BIGINT) AS DistinctValues
FROM invoice_lines"""
    for name in RAW_COLUMNS
)

STOCK_CODE_DESCRIPTION_VARIANTS_SQL = f"""{_CLEAN_CTE}
SELECT StockCode, CAST(count(DISTINCT Description) AS BIGINT) AS Descriptions,
       CAST(count(*) AS BIGINT) AS Lines
FROM clean WHERE StockCode IS NOT NULL
GROUP BY StockCode HAVING count(DISTINCT Description) >= 2
"""

COUNTRY_SPELLING_VARIANTS_SQL = r"""
WITH s AS (
  SELECT Country, count(*) AS n, lower(regexp_replace(Country, '^\s+|\s+$', '', 'g')) AS Form
  FROM invoice_lines WHERE Country IS NOT NULL GROUP BY Country
)
SELECT Form, list_sort(list(Country)) AS Spellings, CAST(sum(n) AS BIGINT) AS Lines
FROM s GROUP BY Form HAVING count(*) >= 2
"""

DUPLICATE_DELIVERIES_SQL = """
WITH d AS (
  SELECT file_name, arrived_at, string_agg(value, chr(10) ORDER BY line_no) AS content, count(*) AS n
  FROM feed_lines GROUP BY file_name, arrived_at
),
ranked AS (
  SELECT *, first_value(file_name) OVER w AS OriginalFile, first_value(arrived_at) OVER w AS OriginalArrival,
         row_number() OVER w AS rn
  FROM d WINDOW w AS (PARTITION BY content, n ORDER BY arrived_at, file_name
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT file_name, arrived_at, OriginalFile, OriginalArrival FROM ranked WHERE rn > 1
"""



# The header line of a delivered file.
HEADER_TEXT = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def delivery_quality(feed: DataFrame) -> DataFrame:
    """Per delivery (file_name, arrived_at): what the loader and cleaning will make of it.

    Each line is parsed with the loader's CSV rules (``from_csv``; the first line and
    blank lines are skipped as the loader does), typed and checked against the
    cleaning rules on the executors, then counted per delivery with a map-side
    combine. Lines, BlankLines, CrlfLines, HasHeader (the first line is the header,
    with or without a byte-order mark), DataRows (rows the loader appends), CleanRows
    and RejectedRows (kept or dropped by cleaning), UndatedCleanRows (kept, but the
    date did not parse), FirstInvoice and LastInvoice (time range of the clean rows).
    """
    from tillroll.functions.dates import parse_invoice_time
    from tillroll.operators.cleaning import is_valid_line
    from tillroll.sources.files import csv_fields, type_csv_fields

    line = F.regexp_replace(F.col("value"), "\r$", "")
    lines = feed.select(
        "file_name",
        "arrived_at",
        F.col("value").endswith("\r").alias("crlf"),
        (F.trim(line) == "").alias("blank"),
        (F.col("line_no") == 1).alias("first"),
        (F.regexp_replace(line, "^\ufeff", "") == HEADER_TEXT).alias("header"),
        csv_fields(line).alias("fields"),
    )
    keep = ("file_name", "arrived_at", "crlf", "blank", "first", "header")
    rows = type_csv_fields(lines.select(*keep, "fields.*"), keep)
    data = ~F.col("first") & ~F.col("blank")
    clean = data & F.coalesce(is_valid_line(F.col("Quantity"), F.col("UnitPrice")), F.lit(False))
    invoice_time = F.when(clean, parse_invoice_time(F.col("InvoiceDate")))
    return rows.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_if(F.col("blank")).alias("BlankLines"),
        F.count_if(F.col("crlf")).alias("CrlfLines"),
        F.coalesce(F.max(F.when(F.col("first"), F.col("header"))), F.lit(False)).alias("HasHeader"),
        F.count_if(data).alias("DataRows"),
        F.count_if(clean).alias("CleanRows"),
        F.count_if(data & ~clean).alias("RejectedRows"),
        F.count_if(clean & invoice_time.isNull()).alias("UndatedCleanRows"),
        F.min(invoice_time).alias("FirstInvoice"),
        F.max(invoice_time).alias("LastInvoice"),
    )
