"""Transaction files streamed in as they arrive.

Files landing in a drop folder are read by the CSV rules of the batch loader (first
line skipped, standard quoting) with Spark's file stream source, whose checkpoint
makes each file name count once across stops and restarts. Sinks:

- raw and clean appends go to Parquet file sinks, whose commit log makes each
  micro-batch land exactly once; batch loads never write these folders.
- running country totals keep their state in the checkpoint and republish the whole
  (small) result after each batch by overwriting a Parquet folder.
- daily revenue uses one-day event-time windows with a watermark, so state for days
  older than the allowed lateness is dropped; each batch rewrites only the day
  partitions whose totals changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import utc_date
from tillroll.operators.cleaning import clean_lines
from tillroll.sources.files import csv_rows, lines_after_first
from tillroll.streaming.spool import SEEN_FILE_MEMORY

AVAILABLE_NOW = {"availableNow": True}

# Late lines carry dates up to 60 days before their file; keep windows open a little longer.
ALLOWED_LATENESS = "62 days"


def csv_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw typed rows of each new CSV file in ``folder`` (each file name read once)."""
    reader = spark.readStream.option("maxFileAge", SEEN_FILE_MEMORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return csv_rows(lines_after_first(reader, folder))


def start_parquet_append(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder exactly once per micro-batch."""
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(path)
    )


def start_arrival_ingest(
    spark: SparkSession,
    drop_folder: str,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each newly arrived file's parsed rows to the raw stream table at ``table_path``.

    ``max_files_per_trigger`` bounds the files taken per micro-batch after a backlog.
    """
    rows = csv_file_stream(spark, drop_folder, max_files_per_trigger)
    return start_parquet_append(rows, table_path, checkpoint, trigger)


def start_clean_stream(
    spark: SparkSession,
    drop_folder: str,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean each arriving file's rows and append them to the clean fact folder ``table_path``."""
    rows = clean_lines(csv_file_stream(spark, drop_folder, max_files_per_trigger))
    return start_parquet_append(rows, table_path, checkpoint, trigger)


def start_country_totals(
    spark: SparkSession, drop_folder: str, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep revenue per Country current; after each batch the full totals replace ``out_path``."""
    totals = (
        clean_lines(csv_file_stream(spark, drop_folder))
        .groupBy("Country")
        .agg(F.sum("TotalAmount").alias("TotalExact"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("Country", F.col("TotalExact").cast("double").alias("TotalSales")).write.mode(
            "overwrite"
        ).parquet(out_path)

    return (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def dated_ahead(latest: Column | None = None) -> Column:
    """Whether a line is dated more than a day after ``latest``, by default the time it is processed."""
    latest = F.current_timestamp() if latest is None else latest
    return F.coalesce(F.col("InvoiceDate") > latest + F.expr("INTERVAL 1 DAY"), F.lit(False))


def start_ahead_dated_lines(
    spark: SparkSession, drop_folder: str, path: str, checkpoint: str, latest: Column | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Append the clean lines that :func:`start_daily_sales` sets aside as dated ahead to ``path``, for correction."""
    return start_parquet_append(clean_lines(csv_file_stream(spark, drop_folder)).filter(dated_ahead(latest)), path, checkpoint, trigger)


def start_daily_sales(
    spark: SparkSession,
    drop_folder: str,
    out_path: str,
    checkpoint: str,
    lateness: str = ALLOWED_LATENESS,
    trigger: dict | None = None,
    latest: Column | None = None,
) -> StreamingQuery:
    """Daily revenue in one-day event-time windows over arriving lines.

    Lines later than the watermark (the latest invoice time seen minus ``lateness``) are
    dropped by design, which is what keeps the state bounded. Lines without a parsed
    date have no day and are not counted, nor are lines dated ahead (see :func:`dated_ahead`):
    one mistyped year would move the watermark past every real sale. Each batch rewrites the day partitions it
    changed, so the published table holds the current total of every day.
    """
    daily = (
        clean_lines(csv_file_stream(spark, drop_folder))
        .filter(F.col("InvoiceDate").isNotNull() & ~dated_ahead(latest))
        .withWatermark("InvoiceDate", lateness)
        .groupBy(F.window("InvoiceDate", "1 day"))
        .agg(F.sum("TotalAmount").alias("TotalExact"), F.count(F.lit(1)).alias("Lines"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(
                utc_date(F.col("window.start")).cast("string").alias("InvoiceDay"),
                F.col("TotalExact").cast("double").alias("TotalAmount"),
                "Lines",
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("InvoiceDay")
            .parquet(out_path)
        )

    return (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_daily_sales(spark: SparkSession, out_path: str) -> DataFrame:
    """The published daily totals: InvoiceDay, TotalAmount, Lines."""
    rows = spark.read.schema("TotalAmount double, Lines long, InvoiceDay string").parquet(out_path)
    return rows.select(F.col("InvoiceDay").cast("date").alias("InvoiceDay"), "TotalAmount", "Lines")
