"""How the sources of a language differ in their words: an audit before they are mixed.

Every document becomes an exact sparse vector of word counts; a language keeps the words that enough of its
documents hold, however many those are. Vectors are summed for each source, and each source is compared with
the others of its language, and with the language as a whole, by the chi-squared excess of smoothed word
shares. All shares and sums are whole numbers, so results don't depend on the order of work.

Vectors are made and summed in each task; the vocabulary stays a table, which no single machine has to hold.
Pairs of sources are compared sparsely: what a pair owes to words that one of them lacks follows from
how many words each source has of every count, and only words that both have are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.common import read_table, written

#: What words are made of: letters, A-Z lower-cased, and all characters beyond ASCII; other bytes are spaces.
LETTERS = np.array([c if c >= 128 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256)], np.uint8)
SCALE = 1_000_000_000
#: Bytes of text whose vectors a task sums at once, and rows it hands on at once; both bound its memory.
SUMMED_BYTES, OUTPUT_ROWS = 16 << 20, 1 << 16


def summed(words: np.ndarray, owner: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Put together rows of the same word hash and owner: where one stood, and the sums of the values.

    Owners are small numbers, so that one key, of the hash's higher bits and the owner, sorts by both.
    """
    low = np.uint64((1 << int(owner.max(initial=0)).bit_length()) - 1)
    order = np.argsort((words & ~low) | owner.astype(np.uint64))
    words, owner = words[order], owner[order]
    first = np.ones(len(order), bool)
    first[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(first)
    return order[starts], *(np.add.reduceat(v[order], starts) if len(starts) else v for v in values)


def _summed_texts(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Groups, words, their counts and the numbers of texts that hold them, for some adjoining texts."""
    data, parts = LETTERS[data], []
    for row, stop in arrays.blocks(offsets):
        starts, ends, bounds = arrays.words(data, offsets[row : stop + 1])
        words, document = arrays.word_hashes(data, starts, ends), np.repeat(np.arange(stop - row), np.diff(bounds))
        at, n = summed(words, document, np.ones(len(words), np.int64))
        small = (group[row + document[at]], starts[at], (ends - starts)[at], n)
        parts.append((words[at], *(v.astype(np.int32) for v in small)))
    words, groups, starts, lengths, n = (np.concatenate(p) for p in zip(*parts))
    del parts
    at, n, documents = summed(words, groups, n, np.ones(len(n), np.int32))
    groups, starts, lengths = groups[at], starts[at], lengths[at]
    del words, at
    for first in range(0, len(n), OUTPUT_ROWS):
        rows = slice(first, first + OUTPUT_ROWS)
        offsets = np.append(0, np.cumsum(lengths[rows], dtype=np.int64))
        letters = data[np.arange(offsets[-1]) + np.repeat(starts[rows] - offsets[:-1], lengths[rows])]
        items = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        yield groups[rows], items.cast(pa.string()), n[rows].astype(np.int64), documents[rows].astype(np.int64)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents' sparse vectors, summed for each source: ``n`` of each word, and ``documents`` that hold it."""
    for batch in batches:
        data, offsets = arrays.binary(batch.column("text"))
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = arrays.numbers(lang.indices).astype(np.int64) * len(source.dictionary) + arrays.numbers(source.indices)
        for row, stop in arrays.blocks(offsets, SUMMED_BYTES):
            begin, end = offsets[row], offsets[stop]
            for place, items, n, documents in _summed_texts(data[begin:end], offsets[row : stop + 1] - begin, group[row:stop]):
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": lang.dictionary.take(pa.array(place // len(source.dictionary))),
                        "source": source.dictionary.take(pa.array(place % len(source.dictionary))),
                        "item": items,
                        "n": n,
                        "documents": documents,
                    }
                )


def share(n: Column, total: Column, kept: Column) -> Column:
    """1 + floor(SCALE * (n + 1) / (total + kept)), the smoothed share of a word in whole billionths."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)"), (total + kept).cast("decimal(19,0)")) + 1


def excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` for each source (``lang``, ``source``) against each other one (``item``) of its language.

    ``groups`` has ``total``, ``kept``, ``own`` (its distinct words) and ``none``, the share of a word it lacks.
    """
    here = groups.select("lang", "source", F.col("none").alias("p0"), F.col("own").alias("own_p"), "kept")
    there = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("q0"), F.col("own").alias("own_q"))
    pairs = written(here.join(there, "lang").where("source != item"), "source-pairs")
    key = ["lang", "source", "item"]
    lacking = excess(F.col("p0"), F.col("q0"))
    base = pairs.select(*key, F.when(F.col("kept") > 0, (F.col("kept") - F.col("own_p") - F.col("own_q")) * lacking).otherwise(0).alias("value"))
    shares = counts.groupBy("lang", "source", "p").agg(F.count("*").alias("words"))
    left = pairs.join(shares, ["lang", "source"]).select(*key, (F.col("words") * excess(F.col("p"), F.col("q0"))).alias("value"))
    shares = shares.select("lang", F.col("source").alias("item"), F.col("p").alias("q"), "words")
    right = pairs.join(shares, ["lang", "item"]).select(*key, (F.col("words") * excess(F.col("p0"), F.col("q"))).alias("value"))
    other = counts.select("lang", F.col("source").alias("other"), "item", F.col("p").alias("q"), F.col("p0").alias("q0"))
    both = counts.join(other, ["lang", "item"]).where("source != other")
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "p0", "q0"))
    value = excess(p, q) - excess(p, q0) - excess(p0, q) + excess(p0, q0)
    both = both.select("lang", "source", F.col("other").alias("item"), value.alias("value"))
    return reduce(DataFrame.unionAll, [base, left, right, both]).groupBy(*key).agg(F.sum("value").alias("value"))


def divergence(
    docs: DataFrame, min_documents: int = 3, top: int = 200, text_column: str = "text", lang_column: str = "lang", source_column: str = "source"
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets each source apart.

    Part ``pair`` has every other source of the language and how far the source is from it; part ``term``
    the ``top`` words that the source uses more than its language does. Words count if at least
    ``min_documents`` documents of the language hold them. Null texts, languages and sources are empty; each
    row is a document, repeated or not. Sources without any word are compared too.
    """
    field = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
    rows = docs.select(field(text_column, "text"), field(lang_column, "lang"), field(source_column, "source"))
    sums = rows.mapInArrow(_vectors, "lang string, source string, item string, n long, documents long")
    sums = written(sums.groupBy("lang", "source", "item").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "source-vectors")
    words = sums.groupBy("lang", "item").agg(F.sum("n").alias("all"), F.sum("documents").alias("documents"))
    words = written(words.where(F.col("documents") >= min_documents).select("lang", "item", "all"), "vocabulary")
    counts = written(sums.select("lang", "source", "item", "n").join(words, ["lang", "item"]), "source-counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own"))
    kept = words.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all").alias("whole"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left").na.fill(0)
    none = F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept"))).otherwise(1)
    groups = written(groups.withColumn("none", none), "source-totals")

    counts = counts.join(groups.select("lang", "source", "total", "kept", "whole", F.col("none").alias("p0")), ["lang", "source"])
    counts = written(counts.withColumn("p", share(F.col("n"), F.col("total"), F.col("kept"))), "source-shares")
    pairs = source_pairs(counts, groups).withColumn("part", F.lit("pair"))
    terms = counts.withColumn("q", share(F.col("all"), F.col("whole"), F.col("kept"))).where("p > q")
    terms = terms.select("lang", "source", F.lit("term").alias("part"), "item", excess(F.col("p"), F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda found: found.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= top))


def divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over all documents."""
    return divergence(read_table(spark, folder, "documents"))
