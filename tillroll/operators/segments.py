"""Customer segmentation by recency, frequency and spend (RFM).

Per-customer metrics are one aggregate over the clean lines. Scores need each
customer's position in a total order over all customers; a global window would pull
every customer into one task, so positions are computed the distributed way: range-
partition and sort (Spark samples the keys to balance the ranges), cut the lineage
with a checkpoint in the shared checkpoint folder so the ranges are fixed, count the
rows of each range, and number rows inside each range (by their position in it)
with offsets from the counts. Only one row per range meets in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.functions.money import as_double
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.session import checkpoint_dir


def customer_rfm_metrics(clean: DataFrame) -> DataFrame:
    """Per customer: RecencyDays, Frequency (distinct invoices) and Monetary (spend).

    Lines without a customer ('' counts as none) or without a date are left out. The
    reference day is the day after the latest invoice date among the rest.
    """
    base = clean.filter(
        F.col("CustomerID").isNotNull() & (F.col("CustomerID") != "") & F.col("InvoiceDate").isNotNull()
    ).select("CustomerID", "InvoiceNo", "TotalAmount", utc_date(F.col("InvoiceDate")).alias("Day"))
    checkpoint_dir(clean.sparkSession)
    # One row per customer, staged once: the reference day and the scores all read it.
    per_customer = base.groupBy("CustomerID").agg(
        F.max("Day").alias("LastDay"),
        F.count_distinct("InvoiceNo").alias("Frequency"),
        F.sum("TotalAmount").alias("MonetaryExact"),
    ).checkpoint(eager=True)
    latest = per_customer.agg(F.max("LastDay").alias("d")).first()["d"]
    if latest is None:
        reference = F.lit(None).cast("date")
    else:
        reference = F.date_add(F.lit(latest), 1)
    return per_customer.select(
        "CustomerID",
        F.datediff(reference, F.col("LastDay")).cast("int").alias("RecencyDays"),
        F.col("Frequency").cast("long").alias("Frequency"),
        as_double(F.col("MonetaryExact")).alias("Monetary"),
        "MonetaryExact",
    )


def with_positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order``, and ``_n``, the row count.

    ``order`` must be a total order (end it with a unique key). Runs on all partitions;
    only one row per range partition reaches a small window.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    every_range = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range",
        F.coalesce(F.sum("_rows").over(every_range), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_n"),
    )
    # Read straight from the checkpoint, a row's id is (partition << 33) + its index in
    # the partition, so the low bits number the rows of each range in sorted order.
    local = F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("long"), 33)
    numbered = ranged.withColumn("_local", local)
    return (
        numbered.join(F.broadcast(offsets), on="_range")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_range", "_offset", "_local")
    )


def _quintile(position: Column, n: Column) -> Column:
    return (F.floor((position - 1) * 5 / n) + 1).cast("int")


def rfm_scores(clean: DataFrame) -> DataFrame:
    """RFM metrics and 1-to-5 scores per customer; higher means more recent, frequent, spending.

    Position p of n customers (ordered by RecencyDays descending, or Frequency or
    Monetary ascending, ties by CustomerID) scores 1 + floor(5 (p - 1) / n).
    """
    metrics = customer_rfm_metrics(clean)
    by_r = with_positions(metrics, [F.desc("RecencyDays"), F.asc("CustomerID")], "_pr")
    by_r = by_r.withColumn("R", _quintile(F.col("_pr"), F.col("_n"))).drop("_pr", "_n")
    by_f = with_positions(by_r, [F.asc("Frequency"), F.asc("CustomerID")], "_pf")
    by_f = by_f.withColumn("F", _quintile(F.col("_pf"), F.col("_n"))).drop("_pf", "_n")
    by_m = with_positions(by_f, [F.asc("MonetaryExact"), F.asc("CustomerID")], "_pm")
    by_m = by_m.withColumn("M", _quintile(F.col("_pm"), F.col("_n"))).drop("_pm", "_n")
    return by_m.select("CustomerID", "RecencyDays", "Frequency", "Monetary", "R", "F", "M")


def kmeans_segments(clean: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 1000, tol: float = 1e-6) -> DataFrame:
    """Cluster customers into ``k`` behaviour segments by recency, frequency and spend.

    Features are log-scaled and standardised; Spark ML's k-means (k-means|| start) runs
    distributed and refines centres until they move less than ``tol``; it raises if they still
    do after ``max_iter`` rounds. Segment is the cluster index. Without any customer the result is empty.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    metrics = customer_rfm_metrics(clean).select(
        "CustomerID",
        "RecencyDays",
        "Frequency",
        "Monetary",
        F.log1p(F.col("RecencyDays").cast("double")).alias("_r"),
        F.log1p(F.col("Frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("Monetary"), F.lit(0.0))).alias("_m"),
    )
    if metrics.isEmpty():
        return metrics.select("CustomerID", "RecencyDays", "Frequency", "Monetary", F.lit(0).alias("Segment"))
    assembled = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(metrics)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled).transform(
        assembled
    )
    # k-means passes over its input once per round; keep the features while it fits.
    scaled.persist()
    try:
        model = KMeans(
            k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features", predictionCol="Segment"
        ).fit(scaled)
        if model.summary.numIter >= max_iter:
            raise RuntimeError(f"The segments were still changing after {max_iter} rounds")
    finally:
        scaled.unpersist()
    return model.transform(scaled).select(
        "CustomerID", "RecencyDays", "Frequency", "Monetary", F.col("Segment").cast("int").alias("Segment")
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy in later months, and what they spend.

    Lines without a customer or a date are left out. Lines are summed per customer and month first,
    so later steps see at most one row for each, however much one account buys.
    """
    months = (
        clean.filter(F.col("CustomerID").isNotNull() & (F.col("CustomerID") != "") & F.col("InvoiceDate").isNotNull())
        .groupBy("CustomerID", F.trunc(utc_date(F.col("InvoiceDate")), "month").alias("Month"))
        .agg(F.sum("TotalAmount").alias("Amount"))
        .withColumn("CohortMonth", F.min("Month").over(Window.partitionBy("CustomerID")))
    )
    since = (F.year("Month") - F.year("CohortMonth")) * 12 + F.month("Month") - F.month("CohortMonth")
    cohorts = months.groupBy("CohortMonth", since.cast("int").alias("MonthsSince")).agg(
        F.count(F.lit(1)).alias("Customers"), as_double(F.sum("Amount")).alias("Revenue")
    )
    everyone = F.max(F.when(F.col("MonthsSince") == 0, F.col("Customers"))).over(Window.partitionBy("CohortMonth"))
    return cohorts.withColumn("Retention", F.col("Customers") / everyone)


# Reference SQL (DuckDB, over a view named invoice_lines) for the cohorts and the RFM scores.
COHORT_RETENTION_SQL = f"""WITH clean AS ({CLEAN_LINES_SQL}),
base AS (
  SELECT CustomerID, TotalAmount, CAST(date_trunc('month', InvoiceDate) AS DATE) AS Month FROM clean
  WHERE CustomerID IS NOT NULL AND CustomerID <> '' AND InvoiceDate IS NOT NULL
),
firsts AS (SELECT CustomerID, min(Month) AS CohortMonth FROM base GROUP BY CustomerID),
sizes AS (SELECT CohortMonth, count(*) AS n FROM firsts GROUP BY CohortMonth)
SELECT CohortMonth, CAST(datediff('month', CohortMonth, Month) AS INTEGER) AS MonthsSince,
  CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers, CAST(sum(TotalAmount) AS DOUBLE) AS Revenue,
  CAST(count(DISTINCT CustomerID) AS DOUBLE) / any_value(n) AS Retention
FROM base JOIN firsts USING (CustomerID) JOIN sizes USING (CohortMonth)
GROUP BY CohortMonth, Month
"""

CUSTOMER_RFM_SCORES_SQL = f"""WITH clean AS ({CLEAN_LINES_SQL}),
base AS (
  SELECT CustomerID, InvoiceNo, TotalAmount, CAST(InvoiceDate AS DATE) AS Day FROM clean
  WHERE CustomerID IS NOT NULL AND CustomerID <> '' AND InvoiceDate IS NOT NULL
),
ref AS (SELECT max(Day) + 1 AS d FROM base),
m AS (
  SELECT CustomerID, CAST(datediff('day', max(Day), (SELECT d FROM ref)) AS INTEGER) AS RecencyDays,
         CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency, sum(TotalAmount) AS MonetaryExact
  FROM base GROUP BY CustomerID
),
n AS (SELECT count(*) AS n FROM m)
SELECT CustomerID, RecencyDays, Frequency, CAST(MonetaryExact AS DOUBLE) AS Monetary,
  CAST(floor((row_number() OVER (ORDER BY RecencyDays DESC, CustomerID) - 1) * 5 / (SELECT n FROM n)) + 1 AS INTEGER) AS R,
  CAST(floor((row_number() OVER (ORDER BY Frequency, CustomerID) - 1) * 5 / (SELECT n FROM n)) + 1 AS INTEGER) AS F,
  CAST(floor((row_number() OVER (ORDER BY MonetaryExact, CustomerID) - 1) * 5 / (SELECT n FROM n)) + 1 AS INTEGER) AS M
FROM m
"""
