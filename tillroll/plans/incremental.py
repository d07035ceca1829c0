"""Incremental mart maintenance after a delivery, rewriting only what the delivery touches.

Plain Parquet tables have no row-level MERGE, so both updates work at partition
grain: the delivery's totals are merged with the stored rows of the partitions it
touches (read with partition pruning), the merged rows are staged with a checkpoint
in the shared checkpoint folder (so the job never reads files it is replacing), and
those partitions alone are replaced with a dynamic partition overwrite. All other
partitions keep their files untouched.

Money is added as exact decimals: a stored double total is the nearest double to a
cents value, so converting it back to cents is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import marts
from tillroll.session import checkpoint_dir

# Hash buckets (directories) of the customer mart; a delivery rewrites only the
# buckets of the customers it mentions.
CUSTOMER_BUCKETS = 64

_CENTS = "decimal(38,2)"


def customer_bucket(customer, buckets: int = CUSTOMER_BUCKETS):
    """The mart directory of a CustomerID (NULL customers have one bucket too)."""
    return F.pmod(F.xxhash64(customer), F.lit(buckets)).cast("int")


def write_bucketed_customer_mart(mart: DataFrame, table: str, buckets: int = CUSTOMER_BUCKETS) -> DataFrame:
    """Replace the customer mart, stored in ``buckets`` directories by a hash of CustomerID."""
    keyed = mart.select(
        "CustomerID", "TotalPurchases", "NumberOfTransactions", customer_bucket(F.col("CustomerID"), buckets).alias("Bucket")
    )
    (
        keyed.repartition("Bucket")
        .write.mode("overwrite")
        .format("parquet")
        .option("compression", "snappy")
        .partitionBy("Bucket")
        .saveAsTable(table)
    )
    spark = mart.sparkSession
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _replace_partitions(merged: DataFrame, table: str) -> None:
    """Overwrite only the partitions present in ``merged`` (dynamic partition overwrite)."""
    spark = merged.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        merged.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)
    spark.catalog.refreshTable(table)


def upsert_customer_metrics(
    spark: SparkSession, delivery_clean: DataFrame, table: str, buckets: int = CUSTOMER_BUCKETS
) -> DataFrame:
    """Merge a delivery's clean lines into the customer mart; return the mart's three columns.

    A mart stored in hash buckets has only the touched buckets rewritten, one file each; a flat one,
    as the publish job writes it, is replaced whole.

    Touched customers get the delivery's spend and line count added; new customers get
    rows; other customers keep theirs. Merging the same delivery twice counts it twice.
    """
    checkpoint_dir(spark)
    delta = delivery_clean.groupBy("CustomerID").agg(
        F.sum("TotalAmount").cast(_CENTS).alias("d_spend"),
        F.count("InvoiceNo").alias("d_lines"),
    ).withColumn("Bucket", customer_bucket(F.col("CustomerID"), buckets))
    stored = spark.table(table)
    flat = "Bucket" not in stored.columns
    if flat:
        stored = stored.withColumn("Bucket", customer_bucket(F.col("CustomerID"), buckets))
    else:
        stored = stored.join(F.broadcast(delta.select("Bucket").distinct()), on="Bucket", how="left_semi")
    merged = (
        stored.alias("s")
        .join(
            delta.alias("d"),
            F.col("s.CustomerID").eqNullSafe(F.col("d.CustomerID")) & (F.col("s.Bucket") == F.col("d.Bucket")),
            "full_outer",
        )
        .select(
            F.when(F.col("s.Bucket").isNotNull(), F.col("s.CustomerID")).otherwise(F.col("d.CustomerID")).alias(
                "CustomerID"
            ),
            (
                F.coalesce(F.col("s.TotalPurchases").cast(_CENTS), F.lit(0).cast(_CENTS))
                + F.coalesce(F.col("d.d_spend"), F.lit(0).cast(_CENTS))
            ).cast("double").alias("TotalPurchases"),
            (F.coalesce(F.col("s.NumberOfTransactions"), F.lit(0)) + F.coalesce(F.col("d.d_lines"), F.lit(0)))
            .cast("long")
            .alias("NumberOfTransactions"),
            F.coalesce(F.col("s.Bucket"), F.col("d.Bucket")).alias("Bucket"),
        )
    )
    if flat:
        merged.drop("Bucket").checkpoint(eager=True).write.mode("overwrite").format("parquet").option(
            "compression", "snappy"
        ).saveAsTable(table)
        spark.catalog.refreshTable(table)
    else:
        _replace_partitions(merged.checkpoint(eager=True).repartition("Bucket"), table)
    return spark.table(table).select("CustomerID", "TotalPurchases", "NumberOfTransactions")


def overwrite_monthly_partitions(spark: SparkSession, delivery_clean: DataFrame, table: str) -> DataFrame:
    """Add a delivery's clean lines to the monthly mart, rewriting only the months it touches.

    ``table`` is a monthly mart partitioned by Year and Month (MonthlySales, Year, Month).
    Late lines raise the months they are dated in; unparsed dates go to the (NULL, NULL)
    partition. Returns the mart.
    """
    checkpoint_dir(spark)
    delta = marts.monthly_sales(delivery_clean, ordered=False).select(
        F.col("MonthlySales").cast(_CENTS).alias("d_sales"), "Year", "Month"
    )
    stored = spark.table(table)
    touched = stored.alias("s").join(
        F.broadcast(delta.select("Year", "Month")).alias("t"),
        F.col("s.Year").eqNullSafe(F.col("t.Year")) & F.col("s.Month").eqNullSafe(F.col("t.Month")),
        "left_semi",
    )
    merged = (
        touched.alias("s")
        .join(
            delta.alias("d"),
            F.col("s.Year").eqNullSafe(F.col("d.Year")) & F.col("s.Month").eqNullSafe(F.col("d.Month")),
            "full_outer",
        )
        .select(
            (
                F.coalesce(F.col("s.MonthlySales").cast(_CENTS), F.lit(0).cast(_CENTS))
                + F.coalesce(F.col("d.d_sales"), F.lit(0).cast(_CENTS))
            ).cast("double").alias("MonthlySales"),
            F.when(F.col("d.d_sales").isNotNull(), F.col("d.Year")).otherwise(F.col("s.Year")).alias("Year"),
            F.when(F.col("d.d_sales").isNotNull(), F.col("d.Month")).otherwise(F.col("s.Month")).alias("Month"),
        )
        .checkpoint(eager=True)
    )
    _replace_partitions(merged, table)
    return spark.table(table)
