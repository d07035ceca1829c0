"""Customers who have stopped buying, reported while transaction files keep arriving.

A customer has lapsed when the clock is more than 90 days past their latest purchase. The clock is the latest
file's arrival, so a lapse needs no further line of that customer, and even a file without sales moves it.
The stream keeps each customer's latest purchase in its state; the history loaded before is a table beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import parse_invoice_time
from tillroll.operators.cleaning import is_valid_line
from tillroll.sources.files import csv_fields, marked_lines, type_csv_fields
from tillroll.streaming.ingest import AVAILABLE_NOW
from tillroll.streaming.spool import SEEN_FILE_MEMORY

LAPSED_AFTER = "90 days"


def latest_purchases(clean: DataFrame) -> DataFrame:
    """LastPurchase of each customer; lines without a customer or a date don't count."""
    known = (F.col("CustomerID") != "") & F.col("InvoiceDate").isNotNull()
    return clean.where(known).groupBy("CustomerID").agg(F.max("InvoiceDate").alias("LastPurchase"))


def start_lapsed_customers(
    spark: SparkSession, drop_folder: str, history: str, out_path: str, checkpoint: str, after: str = LAPSED_AFTER, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the lapsed customers at ``out_path``: CustomerID and LastPurchase, replaced after each batch.

    ``history`` is a Parquet folder with :func:`latest_purchases` of the lines loaded before. Files in
    ``drop_folder`` are taken once by name; their modification time is their arrival. Who buys again is no
    longer listed; a late line never makes a latest purchase older.
    """
    reader = spark.readStream.option("maxFileAge", SEEN_FILE_MEMORY)
    lines = marked_lines(reader, drop_folder, Arrived=F.col("_metadata.file_modification_time"))
    # A file's first line is no sale, but tells that the file arrived; it has no customer.
    fields = lines.select("first", "Arrived", csv_fields(F.regexp_replace("value", r"\r\z", "")).alias("fields"))
    fields = type_csv_fields(fields.select("first", "Arrived", "fields.*"), ("first", "Arrived"))
    bought = parse_invoice_time(F.col("InvoiceDate"))
    sale = is_valid_line(F.col("Quantity"), F.col("UnitPrice")) & (F.col("CustomerID") != "") & bought.isNotNull()
    events = fields.where(F.col("first") | sale).select(
        F.when(~F.col("first"), F.col("CustomerID")).alias("CustomerID"), F.when(F.col("first"), F.col("Arrived")).otherwise(bought).alias("Time")
    )
    latest = events.groupBy("CustomerID").agg(F.max("Time").alias("Time"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        clock = batch.where("CustomerID IS NULL").select(F.max("Time")).first()[0]
        known = batch.where("CustomerID IS NOT NULL").withColumnRenamed("Time", "LastPurchase").unionByName(batch.sparkSession.read.parquet(history))
        last = known.groupBy("CustomerID").agg(F.max("LastPurchase").alias("LastPurchase"))
        last.where(F.lit(clock) > F.col("LastPurchase") + F.expr(f"INTERVAL {after}")).write.mode("overwrite").parquet(out_path)
        batch.unpersist()

    return (
        latest.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
