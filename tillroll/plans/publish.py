"""Publishing: the clean fact table and the four sales marts, and the load-and-publish job.

The fact table is written once, unpartitioned Snappy Parquet, and the marts are built
from that written table rather than from the raw text again, so the raw data is
parsed once per publish; a second scan, for the lines that cleaning drops, skips row groups without any. Marts are kept (memory, then disk) while they
are reconciled against the fact table's revenue and then written, so each is
aggregated once; a mart that does not reconcile stops the publish before any mart
is replaced. Lines that cleaning drops go to a quarantine table, in a database of its own so that
the sales database holds sales only. Every table is replaced whole (overwrite drops old files and partitions)
and its catalog entry is refreshed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import marts
from tillroll.operators.cleaning import clean_lines, rejected_lines
from tillroll.schema import CLEAN_TABLE, COUNTRY_MART, CUSTOMER_MART, MONTHLY_MART, PRODUCT_MART, RAW_TABLE
from tillroll.sources.catalog import create_raw_table, create_sales_database, load_append, qualified


def _parquet_writer(df: DataFrame):
    return df.write.mode("overwrite").format("parquet").option("compression", "snappy")


def write_clean_table(clean: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` with the clean lines (unpartitioned Snappy Parquet); return it from the catalog.

    Each task writes its lines sorted by InvoiceDate (a local sort, no shuffle), so the
    Parquet row groups carry narrow time ranges and date filters skip most of them.
    """
    _parquet_writer(clean.sortWithinPartitions("InvoiceDate")).saveAsTable(table)
    spark = clean.sparkSession
    spark.catalog.refreshTable(table)
    return spark.table(table)


def write_rejected_lines(raw: DataFrame, database: str) -> DataFrame:
    """Replace the quarantine of a sales database: the lines that cleaning drops, each with its reason.

    It is the table ``rejected_lines`` of the database ``<database>_quarantine``, made if absent.
    """
    spark = raw.sparkSession
    create_sales_database(spark, f"{database}_quarantine")
    table = qualified(f"{database}_quarantine", "rejected_lines")
    _parquet_writer(rejected_lines(raw)).saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def write_country_mart(mart: DataFrame, table: str) -> DataFrame:
    """Replace the country mart, one directory per Country; return it from the catalog.

    The aggregate's output is already clustered by Country, so each directory gets one file.
    """
    _parquet_writer(mart).partitionBy("Country").saveAsTable(table)
    mart.sparkSession.catalog.refreshTable(table)
    return mart.sparkSession.table(table)


def write_monthly_mart(mart: DataFrame, table: str) -> DataFrame:
    """Replace the monthly mart, directories by Year and then Month; return it from the catalog."""
    _parquet_writer(mart).partitionBy("Year", "Month").saveAsTable(table)
    mart.sparkSession.catalog.refreshTable(table)
    return mart.sparkSession.table(table)


def write_customer_mart(mart: DataFrame, table: str, by_customer: bool = True) -> DataFrame:
    """Replace the customer mart; by default one directory per CustomerID.

    One directory per customer means about one small file per customer, which grows
    with the customer base; pass ``by_customer=False`` for a flat table. Rows are
    clustered by CustomerID first so each directory is written by a single task.
    """
    if by_customer:
        _parquet_writer(mart.repartition("CustomerID")).partitionBy("CustomerID").saveAsTable(table)
    else:
        _parquet_writer(mart).saveAsTable(table)
    mart.sparkSession.catalog.refreshTable(table)
    return mart.sparkSession.table(table)


def description_directory(description) -> F.Column:
    """The directory key of a description: its SHA-256.

    Free-text descriptions can run to thousands of characters, longer than a directory
    name may be, so all are named by digest; the Description column keeps the text.
    """
    return F.sha2(description, 256)


def write_product_mart(mart: DataFrame, table: str, by_description: bool = True) -> DataFrame:
    """Replace the product mart; by default one directory per description (see :func:`description_directory`)."""
    if by_description:
        keyed = mart.withColumn("DescriptionKey", description_directory(F.col("Description")))
        _parquet_writer(keyed.repartition("DescriptionKey")).partitionBy("DescriptionKey").saveAsTable(table)
    else:
        _parquet_writer(mart).saveAsTable(table)
    mart.sparkSession.catalog.refreshTable(table)
    return mart.sparkSession.table(table)


def transform_and_publish(
    spark: SparkSession,
    database: str,
    partition_customers: bool = False,
    partition_products: bool = False,
) -> DataFrame:
    """Rebuild the clean fact table and the four marts from the raw table as it stands.

    Loads nothing, so a failed publish can be retried without appending twice. Returns
    the clean fact table. The customer and product marts are flat unless asked, since
    their natural partition keys are nearly unique.
    """
    raw = spark.table(qualified(database, RAW_TABLE))
    write_rejected_lines(raw, database)
    fact = write_clean_table(clean_lines(raw), qualified(database, CLEAN_TABLE))
    staged = {
        "sales_per_country": marts.sales_per_country(fact, ordered=False),
        "monthly_sales": marts.monthly_sales(fact, ordered=False),
        "customer_metrics": marts.customer_metrics(fact),
        "product_performance": marts.product_performance(fact, ordered=False),
    }
    for mart in staged.values():
        mart.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        marts.assert_marts_reconcile(marts.mart_reconciliation(fact, staged))
        write_country_mart(staged["sales_per_country"], qualified(database, COUNTRY_MART))
        write_monthly_mart(staged["monthly_sales"], qualified(database, MONTHLY_MART))
        write_customer_mart(staged["customer_metrics"], qualified(database, CUSTOMER_MART), partition_customers)
        write_product_mart(staged["product_performance"], qualified(database, PRODUCT_MART), partition_products)
    finally:
        for mart in staged.values():
            mart.unpersist()
    return spark.table(qualified(database, CLEAN_TABLE))


def load_raw_job(spark: SparkSession, drop_folder: str, database: str, location: str | None = None) -> DataFrame:
    """Create the database and raw table if absent and append the delivered CSV files; return the raw table."""
    create_sales_database(spark, database, location)
    table = create_raw_table(spark, database)
    return load_append(spark, drop_folder, table, mode="append", reader="csv")


def elt_load_and_publish(
    spark: SparkSession, drop_folder: str, database: str, location: str | None = None
) -> DataFrame:
    """The nightly job: append the delivered files to the raw table, then rebuild everything from it.

    A second run over the same files appends them again (their share of every total
    doubles); use :func:`transform_and_publish` alone to rebuild without loading.
    Returns the clean fact table.
    """
    load_raw_job(spark, drop_folder, database, location)
    return transform_and_publish(spark, database)
