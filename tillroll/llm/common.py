"""What the operators share: their input columns, written intermediate tables and global ranks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"


def texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``text`` of every document; a null text is empty, a row without an id is left out.

    Only these two columns are read, whatever others the table has.
    """
    return docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The same rows with every column but those ``used`` renamed, so that none clashes with a new one.

    ``toDF(*docs.columns)`` gives the names back.
    """
    return docs.toDF(*[c if c in used else f"column {k} of the table" for k, c in enumerate(docs.columns)])


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, computed once and read back from the shared checkpoint folder."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let each table written in this block drop its shuffle files at once, not when their plan is forgotten.

    A job of several written steps then needs the disk of its largest step, not of all of them together.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def ranked(df: DataFrame, order: list[Column], label: str) -> DataFrame:
    """Add ``rank``, each row's position from 0 in the order, without one task seeing all rows.

    Rows are range-partitioned and written once; the driver gets one count per partition.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = written(
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("rank", F.monotonically_increasing_id()),
        label,
    )
    part = F.shiftright("rank", 33)
    counts = {r[0]: r[1] for r in numbered.groupBy(part.alias("part")).count().collect()}
    bases, total = [], 0
    for k in range(max(counts, default=-1) + 1):
        bases.append(total)
        total += counts.get(k, 0)
    base = F.element_at(F.array(*[F.lit(b).cast("long") for b in bases or [0]]), (part + 1).cast("int"))
    return numbered.withColumn("rank", base + F.col("rank").bitwiseAND(F.lit((1 << 33) - 1)))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
