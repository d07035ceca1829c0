"""Document fingerprints that scale with the document: every shingle hash below a fixed fraction.

A fingerprint holds the hashes, among those of all five-word shingles, that fall into the lowest
``1 / scale`` of the hash range. Whether a hash is kept doesn't depend on the document, so sketches
of parts merge by union, and the overlap of two sketches estimates containment even when one
document is far longer. The least hash of all stands beside them: a short text may have none in that range,
and by it two such texts are still told apart. Only built-in functions are used; there is no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import read_table, texts

SHINGLE_WORDS = 5
SCALE = 8


def sketch(text: Column, scale: int = SCALE, words: int = SHINGLE_WORDS) -> Column:
    """``hashes``, the sorted distinct shingle hashes in the lowest ``1 / scale`` of the range, and ``least``, the lowest of all.

    A text with fewer words is one shingle; a text without words has no hashes and a null ``least``.
    """
    hashed = F.transform(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    limit = -(1 << 63) + (1 << 64) // scale

    def shingles(h: Column) -> Column:
        size = F.greatest(F.size(h) - (words - 1), F.lit(1))
        shifted = [F.slice(h, F.lit(k + 1), size) for k in range(words)]
        zipped = F.arrays_zip(*[s.alias(f"w{k}") for k, s in enumerate(shifted)])
        return F.transform(zipped, lambda z: F.xxhash64(*[z[f"w{k}"] for k in range(words)]))

    def lowest(s: Column) -> Column:
        kept = F.array_sort(F.array_distinct(F.filter(s, lambda x: x < F.lit(limit))))
        return F.struct(kept.alias("hashes"), F.array_min(s).alias("least"))

    def one(value: Column, body: Callable[[Column], Column]) -> Column:  # so that value is computed once
        return F.element_at(F.transform(F.array(value), body), 1)

    none = F.struct(F.array().cast("array<long>").alias("hashes"), F.lit(None).cast("long").alias("least"))
    return one(hashed, lambda h: F.when(F.size(h) == 0, none).otherwise(one(shingles(h), lowest)))


def merged(a: Column, b: Column) -> Column:
    """The sketch of both texts' shingles together."""
    hashes = F.array_sort(F.array_union(a["hashes"], b["hashes"]))
    return F.struct(hashes.alias("hashes"), F.least(a["least"], b["least"]).alias("least"))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two sketches' shingles.

    Without hashes on either side it is 1 if the least hashes are the same, or both texts lack words, else 0.
    """
    shared = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    union = F.size(a["hashes"]) + F.size(b["hashes"]) - shared
    return F.when(union == 0, a["least"].eqNullSafe(b["least"]).cast("double")).otherwise(shared / union)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too.

    A part without words is contained; a part too short to have any hash gives no estimate (null).
    """
    size = F.size(part["hashes"])
    return F.when(size > 0, F.size(F.array_intersect(part["hashes"], whole["hashes"])) / size).when(part["least"].isNull(), F.lit(1.0))


def as_text(sketch: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, joined by spaces, or else its least hash in brackets."""
    number = lambda h: F.lower(F.hex(h))
    alone = F.coalesce(F.concat(F.lit("("), number(sketch["least"]), F.lit(")")), F.lit(""))
    return F.when(F.size(sketch["hashes"]) > 0, F.concat_ws(" ", F.transform(sketch["hashes"], number))).otherwise(alone)


def with_next(docs: DataFrame, order: str, carried: list[str]) -> DataFrame:
    """Add ``next_<name>`` of each carried column: its value in the row with the next smaller ``order``.

    After the smallest comes the largest. Rows are dealt out by ranges of ``order`` between quantiles,
    and the top row of each range is copied into the range above, so no task needs to see all rows.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(order, [k / partitions for k in range(1, partitions)], 100 * partitions)).first()[0] if partitions > 1 else None
    ranges = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<long>")
    docs = docs.withColumn("range", F.size(F.filter(ranges, lambda c: c <= F.col(order))))
    tops = sorted(docs.groupBy("range").agg(F.max(order)).collect())  # a row for each range
    above = [tops[(k + 1) % len(tops)][0] for k in range(len(tops))]
    copied = F.lit(None).cast("int")
    if tops:
        copied = F.element_at(F.map_from_arrays(F.array(*[F.lit(t[1]) for t in tops]), F.array(*[F.lit(a) for a in above])), F.col(order))
    places = F.array(F.struct(F.col("range"), F.lit(False).alias("copy")), F.struct(copied.alias("range"), F.lit(True).alias("copy")))
    place = F.explode(F.filter(places, lambda p: p["range"].isNotNull())).alias("place")
    docs = docs.select(*[c for c in docs.columns if c != "range"], place).select("*", "place.range", "place.copy").drop("place")
    window = Window.partitionBy("range").orderBy("copy", F.desc(order))  # one shuffle and sort for all columns
    docs = docs.select("*", *[F.lead(name).over(window).alias(f"next_{name}") for name in carried])
    return docs.where(~F.col("copy")).drop("range", "copy")


def edited_copies(docs: DataFrame, scale: int = SCALE) -> DataFrame:
    """Fingerprint each document, a half-rewritten copy of it and the next document, and compare them.

    The copy keeps the first half; the last floor(n / 2) characters are replaced by as many from the
    start of the next document (descending id, the largest after the smallest), or all it has. Shows
    how resemblance falls when half of a text changes. Null texts are empty.
    """
    docs = with_next(texts(docs).withColumn("sketch", sketch(F.col("text"), scale)), "id", ["text", "sketch"])
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("id", length.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    return docs.withColumn("edited_sketch", sketch(F.col("edited"), scale))


def edited_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and resemblances of all documents and their half-rewritten copies."""
    result = edited_copies(read_table(spark, folder, "documents"))
    return result.select(
        F.col("id").alias("doc_id"),
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("kept_in_edited"),
    )
