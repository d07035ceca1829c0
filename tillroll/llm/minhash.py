"""MinHash near-duplicates by an LSH forest, confirmed on full shingle sets.

Each distinct shingle set has a signature of ``WIDTH`` minima. The forest sorts the signatures in several
orders, each starting with other minima; sets that share the longest prefixes are neighbours there. A region
of an order holds the sets with one common prefix of a few minima; a crowded one is divided further by
a longer prefix. Neighbours whose signatures are near form groups, and each group's full sets
come together once, to be linked by their true similarity. Groups too large for a task are compared in blocks.

Two sets at the least similarity miss each other in all orders once in 10^9 cases, and in crowded regions
once in about 10^5; whatever meets is decided exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.common import read_table, texts, written
from tillroll.llm.components import components

WIDTH = 128
#: Chance with which two sets at the least similarity may miss each other in every order.
MISSED = 1e-9
#: Sets in a region above which its prefix is lengthened.
CROWDED = 256
#: Sets compared at once; a group with more is split into blocks.
BLOCK = 2048
#: A pair is looked at if its signatures agree this much less than asked, over five standard deviations.
MARGIN = 0.17
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
FLIPS, FACTORS = np.random.default_rng(20240311).integers(0, 1 << 63, (2, WIDTH), dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some texts at a time: the first one's row, their distinct shingle hashes in order, and where each text's begin."""
    data, offsets = arrays.binary(batch.column("text"))
    for row, stop in arrays.blocks(offsets):
        part = offsets[row : stop + 1]
        lower = LOWER[data[part[0] : part[-1]]]
        starts, ends, bounds = arrays.words(lower, part - part[0])
        units, count = arrays.word_hashes(lower, starts, ends), np.diff(bounds)
        full = np.maximum(count - size + 1, 0)
        at = np.arange(full.sum()) + np.repeat(bounds[:-1] - np.cumsum(full) + full, full)
        hashes, holders = [arrays.mixed(arrays.rolling(units, size))[at]], [np.repeat(np.arange(len(count)), full)]
        for short in range(1, size):  # the whole sequence of a short text is its one shingle
            rows = np.flatnonzero(count == short)
            if len(rows):
                hashes.append(arrays.mixed(arrays.rolling(units, short) + np.uint64(short))[bounds[rows]])
                holders.append(rows)
        hashes, holders = np.concatenate(hashes), np.concatenate(holders)
        order = np.lexsort((hashes, holders))
        hashes, holders = hashes[order], holders[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (holders[1:] != holders[:-1])
        yield row, hashes[new], np.searchsorted(holders[new], np.arange(len(count) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``WIDTH`` minima of each set's hashes; zeros for empty sets."""
    filled = np.flatnonzero(np.diff(bounds))
    result = np.zeros((len(bounds) - 1, WIDTH), np.uint32)
    if len(filled):
        for k in range(WIDTH):
            result[filled, k] = np.minimum.reduceat((hashes ^ FLIPS[k]) * FACTORS[k], bounds[filled]) >> np.uint64(32)
    return result


def _fixed(rows: np.ndarray) -> pa.Array:
    """A binary column of equally long rows."""
    width, data = rows.shape[1] * rows.itemsize, np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int64) * width
    return pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def _matrix(column: pa.Array) -> np.ndarray:
    data, offsets = arrays.binary(column)
    return data[offsets[0] : offsets[-1]].view(np.uint32).reshape(-1, WIDTH)


def _sketches(size: int) -> Callable:
    """Each text's number of shingles, two sums that tell its set apart, and its signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, bounds in shingles(batch, size):
                total = lambda h: np.diff(np.append(np.uint64(0), np.cumsum(h))[bounds]).view(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column("id")[row : row + len(bounds) - 1],
                        "n": np.diff(bounds),
                        "one": total(hashes),
                        "two": total(arrays.mixed(hashes + np.uint64(arrays.BASE))),
                        "signature": _fixed(signatures(hashes, bounds)),
                    }
                )

    return sketch


def prefix_length(percent: int) -> int:
    """The most minima that a region's sets can share for pairs at this similarity to meet in some order."""
    missed = lambda length: (1 - (percent / 100) ** length) ** (WIDTH // length)
    return max([n for n in range(1, 9) if missed(n) <= MISSED], default=1)


def _prefixes(length: int) -> Callable:
    """Every signature's place in each order: hashes of its prefix and of one half as long again."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("signature")).astype(np.uint64)
            for order in range(WIDTH // length):
                key, keys = np.full(len(rows), order + 1, np.uint64), []
                for k in range(length + length // 2):
                    key = arrays.mixed(key * np.uint64(arrays.BASE) + rows[:, (order * length + k) % WIDTH])
                    keys.append(key)
                yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "region": keys[length - 1].view(np.int64), "deeper": keys[-1].view(np.int64)})

    return prefixes


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the intersection of two sorted sets is at least ``percent`` of their union."""
    small, large = (a, b) if len(a) < len(b) else (b, a)
    if 100 * len(small) < percent * len(large):
        return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    both = int(np.count_nonzero(large[at] == small))
    return 100 * both >= percent * (len(a) + len(b) - both)


class _Group:
    """The sets of one block, and which of them are known to be linked."""

    def __init__(self, percent: int):
        self.percent, self.least = percent, (percent / 100 - MARGIN) * WIDTH
        self.ids, self.sets = [], []
        self.signatures, self.label = np.zeros((8, WIDTH), np.uint32), np.zeros(8, np.int64)

    def links(self, key: int, signature: np.ndarray, full: np.ndarray | None, stored: bool) -> Iterator[tuple[int, int]]:
        """Links from a set to the stored ones: enough to connect it to all that it is near to.

        The most alike come first; once linked to one, the others known to be linked to that need no look.
        """
        size = len(self.ids)
        agree = np.count_nonzero(self.signatures[:size] == signature, axis=1)
        near = np.flatnonzero(agree >= self.least)
        near, joined = near[np.argsort(-agree[near], kind="stable")], []
        while len(near):
            other, near = near[0], near[1:]
            if full is None or similar(full, self.sets[other], self.percent):
                yield key, self.ids[other]
                joined.append(self.label[other])
                near = near[self.label[near] != joined[-1]]
        if stored:
            if size == len(self.label):
                self.signatures = np.concatenate([self.signatures, np.zeros_like(self.signatures)])
                self.label = np.concatenate([self.label, np.zeros_like(self.label)])
            self.signatures[size], self.label[size] = signature, size
            self.ids.append(key)
            self.sets.append(full)
            joined.append(size)
        if len(joined) > 1:
            self.label[np.isin(self.label, joined) & (np.arange(len(self.label)) <= size)] = min(joined)


def _linked(percent: int) -> Callable:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group = None, _Group(percent)
        for batch in batches:
            found, rows = [], _matrix(batch.column("signature"))
            sets = batch.column("shingles") if "shingles" in batch.schema.names else None
            columns = (arrays.numbers(batch.column(c)).tolist() for c in ("region", "block", "probe", "id"))
            for k, (region, block, probe, key) in enumerate(zip(*columns)):
                if (region, block) != current:
                    current, group = (region, block), _Group(percent)
                full = None if sets is None else np.frombuffer(sets[k].as_buffer(), np.uint64)
                found += group.links(key, rows[k], full, not probe)
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    return link


def links(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the rows of each ``region``, which has ``size`` of them.

    Rows have ``id``, ``signature`` and, to decide by full sets, ``shingles``. Those of a large region are
    dealt to blocks; each is stored in its own block and compared with the others.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    places = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(k.alias("block"), (k != own).alias("probe")))
    # Of two blocks, the lower one's sets also visit the higher one.
    places = F.filter(places, lambda p: p.block >= own)
    others = [c for c in ("shingles",) if c in rows.columns]
    rows = rows.select("region", "id", "signature", *others, F.explode(places).alias("place"))
    rows = rows.select("region", "place.block", "place.probe", "id", "signature", *others)
    rows = rows.repartition("region", "block").sortWithinPartitions("region", "block", "probe")
    return rows.mapInArrow(_linked(percent), "a long, b long")


def neighbours(sketches: DataFrame, percent: int) -> DataFrame:
    """Links between signatures that are near each other in some order and agree on about ``percent``."""
    places = sketches.select("id", "signature").mapInArrow(_prefixes(prefix_length(percent)), "id long, region long, deeper long")
    same = [F.bit_xor(F.xxhash64("id")).alias("who"), F.min("id").alias("low"), F.max("id").alias("high")]
    shared = written(places.groupBy("region").agg(F.count("*").alias("size"), *same).where("size > 1"), "regions")
    # Near-copies meet in many orders; one region of the same sets is enough.
    few = shared.where(F.col("size") <= CROWDED).groupBy("who", "low", "high", "size").agg(F.min("region").alias("region"))
    few = few.select("region", "size").unionByName(shared.where(F.col("size") > CROWDED).select("region", "size"))
    members = written(places.join(few, "region"), "region-members")
    crowded = members.where(F.col("size") > CROWDED).select("id", F.col("deeper").alias("region"))
    dense = written(crowded.groupBy("region").agg(F.count("*").alias("size")).where("size > 1"), "deeper-regions")
    rows = members.where(F.col("size") <= CROWDED).select("id", "region", "size").unionByName(crowded.join(dense, "region").select("id", "region", "size"))
    return links(rows.join(sketches.select("id", "signature"), "id"), percent)


def _full_sets(size: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, bounds in shingles(batch, size):
                own = slice(row, row + len(bounds) - 1)
                data = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64) * 8), pa.py_buffer(hashes)])
                kept = {c: batch.column(c)[own] for c in ("region", "size", "id")}
                yield pa.RecordBatch.from_pydict(kept | {"signature": _fixed(signatures(hashes, bounds)), "shingles": data.cast(pa.binary())})

    return sets


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` of each document.

    A document's set holds its distinct runs of ``shingle`` words, A-Z lower-cased; a shorter text is one
    shingle. Documents are linked if their sets' intersection is at least ``percent`` of the union, and the
    component is the smallest id reachable over links. Texts without words (null too) are linked with
    nothing. Rows without an id are left out; rows that share an id count as linked.
    """
    docs = texts(docs, id_column, text_column)
    schema = "id long, n long, one long, two long, signature binary"
    sketches = written(docs.mapInArrow(_sketches(shingle), schema), "signatures")
    same = ["n", "one", "two"]
    firsts = written(sketches.where("n > 0").groupBy(*same).agg(F.min("id").alias("first")), "distinct-sets")
    names = firsts.select(F.col("first").alias("id")).distinct()
    near = components(neighbours(sketches.where("n > 0").join(names, "id", "left_semi"), percent))
    roots = near.select(F.col("root").alias("id"), F.col("root").alias("region"))
    near = written(near.select(F.col("node").alias("id"), F.col("root").alias("region")).unionByName(roots).distinct(), "near-groups")
    sizes = near.groupBy("region").agg(F.count("*").alias("size"))
    near = written(near.join(sizes, "region"), "sized-groups")
    sets = docs.join(near, "id").select("region", "size", "id", "text")
    sets = sets.mapInArrow(_full_sets(shingle), "region long, size long, id long, signature binary, shingles binary")
    roots = components(links(sets, percent))
    firsts = firsts.join(roots, F.col("first") == F.col("node"), "left")
    firsts = written(firsts.select(*same, F.coalesce("root", "first").alias("component")), "set-components")
    found = sketches.select("id", *same).join(firsts, same, "left")
    return found.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document at a similarity of 0.85, and whether it stays."""
    found = near_duplicates(read_table(spark, folder, "documents"), percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
