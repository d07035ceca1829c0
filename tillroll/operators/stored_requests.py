"""Answer every stored dashboard filter request at once.

A clean line passes a request when its Country is exactly one of the request's
countries (a NULL list means any country, an empty list none, NULL names match
nothing) and ``start_date 00:00 <= InvoiceDate <= end_date 00:00`` (UTC).

Plan, built to stay cheap however many lines there are:

1. Pre-aggregate the clean lines into *cells* keyed by (Country, day, whether the
   time is exactly midnight), and those into month cells. The cell count is bounded
   by countries x days x 2, not by lines, and the partial aggregate runs before the
   shuffle. Both grains are staged once with a checkpoint.
2. Cut each request's date range (clamped to the days with sales) into whole months,
   the single days around them and its end day. The range condition becomes an
   equi-join on (Country, grain, key), or on (grain, key) alone for requests without
   a country list; on the end day only midnight cells pass. No range or cross join.
3. Aggregate the joined cells per request (and Country or Description). The daily
   chart joins day cells only, since its answer is per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import is_utc_midnight, utc_date
from tillroll.functions.money import as_double
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.session import checkpoint_dir


def _cells(clean: DataFrame, *extra: str) -> DataFrame:
    """Clean lines with a date, summed per (Country, Day, AtMidnight, *extra)."""
    dated = clean.filter(F.col("InvoiceDate").isNotNull()).select(
        "Country",
        utc_date(F.col("InvoiceDate")).alias("Day"),
        is_utc_midnight(F.col("InvoiceDate")).alias("AtMidnight"),
        *extra,
        "Quantity",
        "TotalAmount",
    )
    return dated.groupBy("Country", "Day", "AtMidnight", *extra).agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("Quantity").cast("long").alias("Units"),
        F.sum("TotalAmount").alias("Amount"),
    )


def request_days(requests: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """One row per (request, listed country or NULL for any country, covered day).

    ``first_day`` and ``last_day`` (dates with sales) clamp each range, so a request
    spanning decades still expands only to the days that can hold sales. EndDay marks a
    request's own end date, where only midnight sales pass.
    """
    start = F.col("start_date") if first_day is None else F.greatest(F.col("start_date"), F.lit(first_day))
    end = F.col("end_date") if last_day is None else F.least(F.col("end_date"), F.lit(last_day))
    covered = F.when(end >= start, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))
    listed = F.array_distinct(F.filter(F.col("countries"), lambda c: c.isNotNull()))
    base = requests.select(
        "request_id",
        F.col("countries").isNull().alias("AnyCountry"),
        listed.alias("Listed"),
        "end_date",
        F.explode(covered).alias("Day"),
    )
    any_country = base.filter(F.col("AnyCountry")).select(
        "request_id", "AnyCountry", F.lit(None).cast("string").alias("Country"), "Day", "end_date"
    )
    by_country = base.filter(~F.col("AnyCountry")).select(
        "request_id", "AnyCountry", F.explode("Listed").alias("Country"), "Day", "end_date"
    )
    return any_country.unionByName(by_country).withColumn("EndDay", F.col("Day") == F.col("end_date")).drop(
        "end_date"
    )


def passing_cells(clean: DataFrame, requests: DataFrame, *extra: str) -> DataFrame:
    """Cells of clean lines joined to every request they pass, tagged with request_id.

    The cells feed two joins (listed countries, any country); they are staged once with
    a checkpoint in the shared checkpoint folder so the lines are scanned only once.
    """
    checkpoint_dir(clean.sparkSession)
    cells = _cells(clean, *extra).checkpoint(eager=True)
    span = cells.agg(F.min("Day").alias("lo"), F.max("Day").alias("hi")).first()
    days = request_days(requests, span["lo"], span["hi"])
    listed = days.filter(~F.col("AnyCountry")).join(cells, on=["Country", "Day"], how="inner")
    unlisted = (
        days.filter(F.col("AnyCountry")).drop("Country").join(cells, on=["Day"], how="inner")
    )
    joined = listed.unionByName(unlisted)
    return joined.filter(~F.col("EndDay") | F.col("AtMidnight"))


def _span(grain: str, key, end_day: bool):
    return F.struct(F.lit(grain).alias("Grain"), key.alias("Key"), F.lit(end_day).alias("EndDay"))


def request_spans(requests: DataFrame, first_day, last_day) -> DataFrame:
    """One row per (request, listed country or NULL for any country, span).

    A request's range, clamped to the days with sales, is cut into whole calendar
    months, the single days before and after them, and its end day (where only
    midnight sales pass). Long ranges thus join one row per month instead of one per day.
    """
    empty = F.array().cast("array<date>")
    one_day, one_month = F.expr("INTERVAL 1 DAY"), F.expr("INTERVAL 1 MONTH")
    lo, hi = F.lit(first_day), F.lit(last_day)
    start_date, end_date = F.col("start_date"), F.col("end_date")
    ordered = end_date >= start_date
    end_in_range = ordered & end_date.between(lo, hi)
    first = F.greatest(start_date, lo)
    last = F.when(end_in_range, F.date_sub(end_date, 1)).otherwise(F.least(end_date, hi))
    whole = ordered & (first <= last)
    first_month = F.when(F.dayofmonth(first) == 1, first).otherwise(F.add_months(F.trunc(first, "month"), 1))
    last_month = F.when(last == F.last_day(last), F.trunc(last, "month")).otherwise(
        F.add_months(F.trunc(last, "month"), -1)
    )
    has_months = whole & (first_month <= last_month)
    after_months = F.date_add(F.last_day(last_month), 1)
    months = F.when(has_months, F.sequence(first_month, last_month, one_month)).otherwise(empty)
    head = F.when(has_months & (first < first_month), F.sequence(first, F.date_sub(first_month, 1), one_day))
    tail = F.when(has_months & (after_months <= last), F.sequence(after_months, last, one_day))
    only_days = F.when(whole & ~has_months, F.sequence(first, last, one_day))
    days = F.concat(F.coalesce(head, empty), F.coalesce(tail, empty), F.coalesce(only_days, empty))
    ends = F.when(end_in_range, F.array(end_date)).otherwise(empty)
    spans = F.concat(
        F.transform(months, lambda m: _span("month", m, False)),
        F.transform(days, lambda d: _span("day", d, False)),
        F.transform(ends, lambda d: _span("day", d, True)),
    )
    listed = F.array_distinct(F.filter(F.col("countries"), lambda c: c.isNotNull()))
    base = requests.select(
        "request_id",
        F.col("countries").isNull().alias("AnyCountry"),
        listed.alias("Listed"),
        F.explode(spans).alias("span"),
    ).select("request_id", "AnyCountry", "Listed", "span.*")
    any_country = base.filter(F.col("AnyCountry")).select(
        "request_id", "AnyCountry", F.lit(None).cast("string").alias("Country"), "Grain", "Key", "EndDay"
    )
    by_country = base.filter(~F.col("AnyCountry")).select(
        "request_id", "AnyCountry", F.explode("Listed").alias("Country"), "Grain", "Key", "EndDay"
    )
    return any_country.unionByName(by_country)


def _cell_sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("Lines", "Units", "Amount")]


def passing_spans(clean: DataFrame, requests: DataFrame, *extra: str, by_country: bool = True) -> DataFrame:
    """Day and month cells joined to every request span they fall in, tagged with request_id.

    Rows carry Lines, Units, Amount and the FirstDay and LastDay of sales in the cell.
    Where the answer isn't split by country, requests for any country join cells that
    are already summed over all countries, and the rows have no Country. Both grains of cells are staged together once in the shared checkpoint folder.
    """
    checkpoint_dir(clean.sparkSession)
    day_cells = _cells(clean, *extra)
    by_day = day_cells.select(
        "Country", F.lit("day").alias("Grain"), F.col("Day").alias("Key"), "AtMidnight", *extra,
        "Lines", "Units", "Amount", F.col("Day").alias("FirstDay"), F.col("Day").alias("LastDay"),
    )
    by_month = day_cells.groupBy("Country", F.trunc("Day", "month").alias("Key"), *extra).agg(
        *_cell_sums(),
        F.min("Day").alias("FirstDay"),
        F.max("Day").alias("LastDay"),
    ).select(
        "Country", F.lit("month").alias("Grain"), "Key", F.lit(False).alias("AtMidnight"), *extra,
        "Lines", "Units", "Amount", "FirstDay", "LastDay",
    )
    cells = by_day.unionByName(by_month).checkpoint(eager=True)
    span = cells.agg(F.min("FirstDay").alias("lo"), F.max("LastDay").alias("hi")).first()
    spans = request_spans(requests, span["lo"], span["hi"])
    listed = spans.filter(~F.col("AnyCountry")).join(cells, on=["Country", "Grain", "Key"], how="inner")
    if not by_country:
        listed = listed.drop("Country")
        cells = cells.groupBy("Grain", "Key", "AtMidnight", *extra).agg(
            *_cell_sums(), F.min("FirstDay").alias("FirstDay"), F.max("LastDay").alias("LastDay")
        )
    unlisted = spans.filter(F.col("AnyCountry")).drop("Country").join(cells, on=["Grain", "Key"], how="inner")
    return listed.unionByName(unlisted).filter(~F.col("EndDay") | F.col("AtMidnight"))


def request_summary(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: filtered line count, units, revenue and first and last sales day."""
    per_request = passing_spans(clean, requests, by_country=False).groupBy("request_id").agg(
        F.sum("Lines").alias("FilteredLines"),
        F.sum("Units").alias("TotalQuantity"),
        F.sum("Amount").alias("Revenue"),
        F.min("FirstDay").alias("FirstDay"),
        F.max("LastDay").alias("LastDay"),
    )
    return requests.select("request_id").join(per_request, on="request_id", how="left").select(
        "request_id",
        F.coalesce("FilteredLines", F.lit(0)).cast("long").alias("FilteredLines"),
        F.coalesce("TotalQuantity", F.lit(0)).cast("long").alias("TotalQuantity"),
        as_double(F.coalesce("Revenue", F.lit(0))).alias("Revenue"),
        "FirstDay",
        "LastDay",
    )


def request_sales_by_country(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and Country: revenue of the passing lines; descending within a request."""
    return (
        passing_spans(clean, requests)
        .groupBy("request_id", "Country")
        .agg(as_double(F.sum("Amount")).alias("TotalAmount"))
        .orderBy("request_id", F.desc("TotalAmount"), F.asc_nulls_first("Country"))
    )


def request_country_month_sales(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, Country and calendar month with passing lines: revenue and line count.

    The per-country trend grid of every stored request. Whole months come from month
    cells and partial months from day cells; both fall in the month of their key.
    """
    month = F.trunc(F.col("Key"), "month")
    return (
        passing_spans(clean, requests)
        .groupBy("request_id", "Country", F.year(month).alias("Year"), F.month(month).alias("Month"))
        .agg(as_double(F.sum("Amount")).alias("Revenue"), F.sum("Lines").cast("long").alias("Lines"))
    )


def request_daily_sales(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and calendar day with passing lines: their revenue, in day order."""
    return (
        passing_cells(clean, requests)
        .groupBy("request_id", F.col("Day").alias("InvoiceDay"))
        .agg(as_double(F.sum("Amount")).alias("TotalAmount"))
        .orderBy("request_id", "InvoiceDay")
    )


def request_top_products(clean: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """Per request: the ``k`` descriptions with most units (ties by Description), ranked 1..k.

    The rank filter lets Spark limit each request's candidates before the window's
    shuffle, so no request's full description list travels.
    """
    described = clean.filter(F.col("Description").isNotNull())
    per_description = (
        passing_spans(described, requests, "Description")
        .groupBy("request_id", "Description")
        .agg(F.sum("Units").cast("long").alias("Quantity"))
    )
    order = Window.partitionBy("request_id").orderBy(F.desc("Quantity"), F.asc("Description"))
    return (
        per_description.withColumn("Rank", F.row_number().over(order))
        .filter(F.col("Rank") <= k)
        .select("request_id", F.col("Rank").cast("int").alias("Rank"), "Description", "Quantity")
    )


_PASSING_CTE = f"""WITH clean AS ({CLEAN_LINES_SQL}),
passing AS (
  SELECT r.request_id, c.*
  FROM dashboard_requests r JOIN clean c
    ON (r.countries IS NULL OR list_contains(r.countries, c.Country))
   AND c.InvoiceDate >= CAST(r.start_date AS TIMESTAMP)
   AND c.InvoiceDate <= CAST(r.end_date AS TIMESTAMP)
)"""

# Reference SQL (DuckDB, over views invoice_lines and dashboard_requests).
REQUEST_SUMMARY_SQL = f"""{_PASSING_CTE},
agg AS (
  SELECT request_id, count(*) AS n, sum(Quantity) AS q, sum(TotalAmount) AS rev,
         min(CAST(InvoiceDate AS DATE)) AS f, max(CAST(InvoiceDate AS DATE)) AS l
  FROM passing GROUP BY request_id
)
SELECT r.request_id, CAST(coalesce(n, 0) AS BIGINT) AS FilteredLines,
       CAST(coalesce(q, 0) AS BIGINT) AS TotalQuantity, CAST(coalesce(rev, 0) AS DOUBLE) AS Revenue,
       f AS FirstDay, l AS LastDay
FROM dashboard_requests r LEFT JOIN agg USING (request_id)
"""

REQUEST_SALES_BY_COUNTRY_SQL = f"""{_PASSING_CTE}
SELECT request_id, Country, CAST(sum(TotalAmount) AS DOUBLE) AS TotalAmount
FROM passing GROUP BY request_id, Country
ORDER BY request_id, TotalAmount DESC, Country NULLS FIRST
"""

REQUEST_COUNTRY_MONTH_SALES_SQL = f"""{_PASSING_CTE}
SELECT request_id, Country, CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(sum(TotalAmount) AS DOUBLE) AS Revenue, CAST(count(*) AS BIGINT) AS Lines
FROM passing GROUP BY ALL
"""

REQUEST_DAILY_SALES_SQL = f"""{_PASSING_CTE}
SELECT request_id, CAST(InvoiceDate AS DATE) AS InvoiceDay, CAST(sum(TotalAmount) AS DOUBLE) AS TotalAmount
FROM passing GROUP BY request_id, InvoiceDay ORDER BY request_id, InvoiceDay
"""

REQUEST_TOP_PRODUCTS_SQL = f"""{_PASSING_CTE},
per AS (
  SELECT request_id, Description, CAST(sum(Quantity) AS BIGINT) AS Quantity
  FROM passing WHERE Description IS NOT NULL GROUP BY request_id, Description
)
SELECT request_id, CAST(Rank AS INTEGER) AS Rank, Description, Quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY Quantity DESC, Description) AS Rank FROM per
) WHERE Rank <= 10
"""
