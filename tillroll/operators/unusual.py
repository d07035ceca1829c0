"""Days on which a country's revenue is far from its usual level: missing deliveries, outages, freak orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.operators.cleaning import CLEAN_LINES_SQL

#: Weeks whose same weekday makes up the usual level, and how many times above or below it is far.
WEEKS, FAR = 8, 4


def unusual_sales_days(clean: DataFrame) -> DataFrame:
    """Country, Day, Revenue and Usual where revenue is over 4 times the usual level or under a quarter of it.

    Usual is the median of the same weekday in the eight weeks before; it needs sales in all of them. Days
    without lines have revenue 0, from the first to the last day of all sales, in every country.
    """
    dated = clean.where(F.col("InvoiceDate").isNotNull())
    sales = dated.groupBy("Country", utc_date(F.col("InvoiceDate")).alias("Day")).agg(F.sum("TotalAmount").alias("Amount"))
    span = sales.agg(F.min("Day").alias("first"), F.max("Day").alias("last")).first()
    if span["first"] is None:
        return sales.select("Country", "Day", F.lit(0.0).alias("Revenue"), F.lit(0.0).alias("Usual"))
    days = F.explode(F.sequence(F.lit(span["first"]), F.lit(span["last"]), F.expr("INTERVAL 1 DAY")))
    empty = sales.select("Country").distinct().select("Country", days.alias("Day"), F.lit(0).cast("decimal(30,2)").alias("Amount"))
    filled = sales.unionByName(empty).groupBy("Country", "Day").agg(F.sum("Amount").alias("Amount"))
    weekday = Window.partitionBy("Country", F.dayofweek("Day")).orderBy("Day").rowsBetween(-WEEKS, -1)
    before = filled.withColumn("Before", F.array_sort(F.collect_list("Amount").over(weekday)))
    usual = before.where((F.size("Before") == WEEKS) & (F.get("Before", 0) > 0))
    usual = usual.withColumn("Twice", F.get("Before", WEEKS // 2 - 1) + F.get("Before", WEEKS // 2))  # both middle values
    far = (2 * F.col("Amount") > FAR * F.col("Twice")) | (2 * FAR * F.col("Amount") < F.col("Twice"))
    return usual.where(far).select("Country", "Day", F.col("Amount").cast("double").alias("Revenue"), (F.col("Twice").cast("double") / 2).alias("Usual"))


# Reference SQL (DuckDB, over a view named invoice_lines): each day beside the eight days it is compared with.
UNUSUAL_SALES_DAYS_SQL = f"""WITH clean AS ({CLEAN_LINES_SQL}),
dated AS (SELECT Country, CAST(InvoiceDate AS DATE) AS Day, TotalAmount FROM clean WHERE InvoiceDate IS NOT NULL),
grid AS (
  SELECT c.Country, d.Day FROM (SELECT DISTINCT Country FROM dated) AS c,
    (SELECT CAST(unnest(generate_series((SELECT min(Day) FROM dated), (SELECT max(Day) FROM dated), INTERVAL 1 DAY)) AS DATE) AS Day) AS d
),
daily AS (
  SELECT g.Country, g.Day, coalesce(sum(TotalAmount), 0) AS Revenue
  FROM grid AS g LEFT JOIN dated AS s ON s.Country IS NOT DISTINCT FROM g.Country AND s.Day = g.Day
  GROUP BY g.Country, g.Day
),
compared AS (
  SELECT a.Country, a.Day, any_value(a.Revenue) AS Revenue, median(CAST(b.Revenue AS DECIMAL(30,4))) AS Usual
  FROM daily AS a JOIN daily AS b ON b.Country IS NOT DISTINCT FROM a.Country
    AND a.Day - b.Day BETWEEN 7 AND 56 AND (a.Day - b.Day) % 7 = 0
  GROUP BY a.Country, a.Day HAVING count(*) = 8 AND min(b.Revenue) > 0
)
SELECT Country, Day, CAST(Revenue AS DOUBLE) AS Revenue, CAST(Usual AS DOUBLE) AS Usual
FROM compared WHERE Revenue > 4 * Usual OR Revenue < Usual / 4
"""
