"""Recommend products that a customer has not bought yet, learned from what all customers buy."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import midnight_literal
from tillroll.operators.segments import with_positions

#: Customers scored at once against the whole catalogue.
CUSTOMERS_AT_ONCE = 256


def recommend_products(clean: DataFrame, cutoff: dt.date, count: int = 10) -> DataFrame:
    """The ``count`` best products for each customer, from lines before the cutoff day only.

    Returns CustomerID, Rank (from 1) and StockCode. Lines without a customer, product or date are
    left out. A customer gets fewer products only if too few are left that they haven't bought.

    Customers and products are factorised together (alternating least squares on who bought what).
    The products' factors go to every task: they are as many as the catalogue has codes, about 100
    bytes each, and don't grow with sales. Customers and their purchases stay distributed.
    """
    spark = clean.sparkSession
    bought = clean.where(
        (F.col("CustomerID") != "") & F.col("StockCode").isNotNull() & (F.col("InvoiceDate") < midnight_literal(cutoff))
    )
    bought = bought.select("CustomerID", "StockCode").distinct()
    codes = [r[0] for r in bought.select("StockCode").distinct().orderBy("StockCode").collect()]
    if not codes:
        return spark.createDataFrame([], "CustomerID string, Rank int, StockCode string")
    places = spark.createDataFrame(pd.DataFrame({"StockCode": codes, "item": range(len(codes))}), "StockCode string, item int")
    baskets = bought.join(F.broadcast(places), "StockCode").groupBy("CustomerID").agg(F.collect_list("item").alias("items"))
    baskets = with_positions(baskets, [F.col("CustomerID")], "user").checkpoint()

    pairs = baskets.select(F.col("user").cast("int"), F.explode("items").alias("item"), F.lit(1.0).alias("rating"))
    model = ALS(rank=12, maxIter=8, regParam=0.1, alpha=4.0, implicitPrefs=True, seed=7, userCol="user", itemCol="item").fit(pairs)
    factors = np.zeros((len(codes), 12), np.float32)
    for item, values in model.itemFactors.toLocalIterator():
        factors[item] = values
    shared = spark.sparkContext.broadcast((codes, factors))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, products = shared.value
        for batch in batches:
            for start in range(0, len(batch), CUSTOMERS_AT_ONCE):
                part = batch.iloc[start : start + CUSTOMERS_AT_ONCE]
                scores = np.stack(part["features"].to_list()).astype(np.float32) @ products.T
                rows = []
                for customer, items, score in zip(part["CustomerID"], part["items"], scores):
                    score[items] = -np.inf
                    order = np.argsort(-score, kind="stable")[: min(count, len(names) - len(items))]
                    rows += [(customer, rank, names[k]) for rank, k in enumerate(order, 1)]
                yield pd.DataFrame(rows, columns=["CustomerID", "Rank", "StockCode"])

    users = model.userFactors.withColumnRenamed("id", "user")
    return baskets.join(users, "user").select("CustomerID", "items", "features").mapInPandas(best, "CustomerID string, Rank int, StockCode string")
