"""Mixing sources to target weights: how often each document is repeated in a training mix.

Words are summed per source, each source's target gives a repetition rate (target / size), and a
document is taken floor(rate) times, plus once more with a probability equal to the fraction,
decided by a hash of its id. Everything is a DataFrame expression; only per-source sums shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, ranked, read_table, set_aside, written


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, weigh ``weights``, repeating. They share the total of all
    sizes by weight; no target exceeds ``most_repeats`` times its source's size, and the excess is
    shared again by weight among the others until none is above. Sizes of 0 get a target of 0.
    """
    order = [F.col("source").isNull().asc(), F.col("source").asc()]
    place = (F.col("rank") % len(weights) + 1).cast("int")
    weighed = ranked(sizes, order, "sources").withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place))
    most = F.col("source_size") * F.lit(float(most_repeats))
    closed, share = -1, 0.0  # sources at their limit; target words per unit of weight among the others
    while True:
        full = F.col("weight") * F.lit(share) >= most
        left, weight, count = weighed.agg(
            F.sum("source_size") - F.sum(F.when(full, most).otherwise(0.0)), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))
        ).first()
        if not weight or count == closed:
            break
        closed, share = count, max(share, left / weight)
    return weighed.select("source", "source_size", F.least(F.col("weight") * F.lit(share), most).alias("target"))


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = 17, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes the document.

    ``targets`` comes from :func:`source_targets`. Columns of ``docs`` with these names are replaced;
    rows that share an id get the same draw.
    """
    targets = targets.withColumnRenamed("source", "name of source")
    docs = docs.drop("source_size", "target", "copies")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    joined = docs.join(targets, docs[source_column].cast("string").eqNullSafe(F.col("name of source")))
    return joined.withColumn("copies", copies).drop("name of source")


def mixed(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3, text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The training mix: every row of ``docs`` as often as its source's target asks, in the same columns.

    Null texts have no words; null sources form one source. A source without words isn't taken.
    """
    sizes = docs.groupBy(F.col(source_column).cast("string").alias("source")).agg(F.sum(word_count(F.col(text_column))).alias("source_size"))
    rows = set_aside(docs, "doc_id", source_column)
    taken = with_copies(rows, source_targets(sizes, weights, most_repeats), source_column=source_column)
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy number")
    return taken.select("*", repeated).select(*rows.columns).toDF(*docs.columns)


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = written(docs, "sizes")
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    return with_copies(docs, targets).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
