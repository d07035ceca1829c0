"""Distinct customers of any period and countries, from small stored summaries.

Distinct counts don't add up over days, but sketches of them do: a sketch is a fixed-size sample of hashed
customer ids, and two united give the sketch of both days. One is kept for each country and day with sales, and one
for each country and month, so that a long period needs few of them and the lines are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import is_utc_midnight, utc_date
from tillroll.operators.stored_requests import request_spans

#: Up to 2^14 customers are counted exactly; beyond, one standard deviation is 0.8 %.
SKETCH_SIZE = 14


def customer_summaries(clean: DataFrame) -> DataFrame:
    """Sketches of the customers per Country and day, sales at midnight apart, and per Country and month.

    Grain tells which; Key is the day or the month's first. Lines without a customer or a date count for none.
    """
    seen = clean.where(F.col("InvoiceDate").isNotNull() & F.col("CustomerID").isNotNull()).select(
        "Country", F.lit("day").alias("Grain"), utc_date(F.col("InvoiceDate")).alias("Key"), is_utc_midnight(F.col("InvoiceDate")).alias("AtMidnight"),
        F.xxhash64("CustomerID").alias("who"),
    )
    days = seen.groupBy("Country", "Grain", "Key", "AtMidnight").agg(F.theta_sketch_agg("who", SKETCH_SIZE).alias("Customers"))
    months = days.groupBy("Country", F.lit("month").alias("Grain"), F.trunc("Key", "month").alias("Key"), F.lit(False).alias("AtMidnight"))
    return days.unionByName(months.agg(F.theta_union_agg("Customers", SKETCH_SIZE).alias("Customers")))


def distinct_customers(summaries: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimated distinct customers of each stored dashboard request; 0 where no line passes its filter."""
    days = summaries.where("Grain = 'day'").agg(F.min("Key").alias("first"), F.max("Key").alias("last")).first()
    spans = request_spans(requests, days["first"], days["last"])
    listed = spans.where(~F.col("AnyCountry")).join(summaries, ["Country", "Grain", "Key"])
    any_country = spans.where("AnyCountry").drop("Country").join(summaries, ["Grain", "Key"])
    passing = listed.unionByName(any_country).where(~F.col("EndDay") | F.col("AtMidnight"))
    found = passing.groupBy("request_id").agg(F.theta_sketch_estimate(F.theta_union_agg("Customers", SKETCH_SIZE)).alias("Customers"))
    return requests.select("request_id").join(found, "request_id", "left").select("request_id", F.coalesce("Customers", F.lit(0)).cast("long").alias("Customers"))
