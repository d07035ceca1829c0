"""Approximate figures that stay cheap at any scale.

Both use fixed-size mergeable sketches, so each partial aggregate is small no matter
how many lines a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01

# percentile_approx accuracy: rank error at most 1/accuracy of the line count.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_country(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL customers per Country (NULL Country is a group)."""
    return clean.groupBy("Country").agg(
        F.approx_count_distinct("CustomerID", rsd).cast("long").alias("Customers")
    )


def approx_line_amount_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of TotalAmount; each is a real line amount."""
    q = F.percentile_approx("TotalAmount", [0.5, 0.9, 0.99], accuracy)
    return clean.agg(q.alias("q")).select(
        F.col("q")[0].alias("P50"), F.col("q")[1].alias("P90"), F.col("q")[2].alias("P99")
    )
