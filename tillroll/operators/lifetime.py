"""What each customer is worth: invoices and spend to expect in the coming quarter.

Customers buy at rates of their own, spread over customers like a gamma distribution, and each buys at random
times. The spread is fitted by maximum likelihood to everyone's invoices of the last year. A customer's
expected invoices then weigh their own history against it: little is read into one purchase, much into fifty.
"""

from __future__ import annotations

import datetime as dt
from math import exp, lgamma, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import midnight_literal, utc_date

#: Days of a quarter, and how many quarters before the cutoff count.
QUARTER, QUARTERS = 91, 4
#: Invoices of average value that are added to each customer's own when their value is estimated.
PRIOR_INVOICES = 2


def fitted_rates(observed: list[tuple[int, int, int]]) -> tuple[float, float]:
    """Shape and rate of the gamma distribution most likely behind (invoices, quarters, customers) rows."""

    def likelihood(place: tuple[float, float]) -> float:
        shape, rate = exp(place[0]), exp(place[1])
        return sum(n * (lgamma(shape + x) - lgamma(shape) + shape * log(rate / (rate + t)) - x * log(rate + t)) for x, t, n in observed)

    place, step = (0.0, 0.0), 1.0
    best = likelihood(place)
    while step > 1e-3:  # climb along both axes with ever smaller steps, within e^-9 to e^9
        near = [(place[0] + a * step, place[1] + b * step) for a, b in ((1, 0), (-1, 0), (0, 1), (0, -1))]
        value, next_place = max(((likelihood(p), p) for p in near if max(map(abs, p)) <= 9), default=(best, place))
        if value > best:
            best, place = value, next_place
        else:
            step /= 2
    return exp(place[0]), exp(place[1])


def customer_lifetime_value(clean: DataFrame, cutoff: dt.date) -> DataFrame:
    """ExpectedInvoices and ExpectedSpend of each known customer in the 91 days from the cutoff, from lines before it.

    Lines without a customer, an invoice number or a date don't count. One aggregate makes an invoice of its
    lines, a second a customer of their invoices; the driver gets how many customers have each number of
    invoices and quarters, never the customers.
    """
    known = (F.col("CustomerID") != "") & F.col("InvoiceNo").isNotNull() & (F.col("InvoiceDate") < midnight_literal(cutoff))
    age = F.floor((F.datediff(F.lit(cutoff), utc_date(F.min("InvoiceDate"))) - 1) / QUARTER)
    invoices = clean.where(known).groupBy("CustomerID", "InvoiceNo").agg(age.alias("Age"), F.sum("TotalAmount").cast("double").alias("Amount"))
    customers = invoices.groupBy("CustomerID").agg(
        F.count_if(F.col("Age") < QUARTERS).alias("Recent"),
        F.least(F.max("Age") + 1, F.lit(QUARTERS)).alias("Quarters"),
        F.count("*").alias("Invoices"),
        F.sum("Amount").alias("Spend"),
    )
    spread = customers.groupBy("Recent", "Quarters").agg(F.count("*").alias("n"), F.sum("Invoices").alias("Invoices"), F.sum("Spend").alias("Spend")).collect()
    shape, rate = fitted_rates([(r.Recent, r.Quarters, r.n) for r in spread]) if spread else (1.0, 1.0)
    usual = sum(r.Spend for r in spread) / max(sum(r.Invoices for r in spread), 1)
    expected = (F.col("Recent") + shape) / (F.col("Quarters") + rate)
    value = (F.col("Spend") + PRIOR_INVOICES * usual) / (F.col("Invoices") + PRIOR_INVOICES)
    return customers.select("CustomerID", expected.alias("ExpectedInvoices"), (expected * value).alias("ExpectedSpend"))
