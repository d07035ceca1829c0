"""SimHash near-duplicates by the generalised pigeonhole principle.

Two 64-bit fingerprints within a distance t differ, for any split of the bits into m partitions and
any thresholds t_i with sum t - m + 1, by at most t_i bits in some partition i. Bits that go together
share a partition, and the thresholds are chosen by dynamic programming so that the estimated
number of probes and candidates is least. Each fingerprint is stored under its bits of every
partition and probes the keys within t_i; what meets is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.arrays import binary, numbers
from tillroll.llm.common import read_table, texts, written
from tillroll.llm.components import components

#: Fingerprints on which partitions and thresholds are fitted; the search itself covers all.
SAMPLE = 4096
#: Fingerprints that are compared at once; a key with more is split into blocks.
BLOCK = 4096
#: Cost of shuffling a row, in comparisons.
ROW_COST = 100
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all runs of ``shingle`` lower-cased words; 0 without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    shingles = max(1, len(words) - shingle + 1)
    spans = zip(starts[:shingles].tolist(), ends[-shingles:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, shingles)
    lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    if shingles < 256:
        counts = np.unpackbits(lanes, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    else:
        counts = np.concatenate([np.bincount(lanes[:, k], minlength=256) @ BITS for k in range(8)])
    return int(np.packbits(2 * counts > shingles, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int) -> Callable:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = binary(batch.column("text"))
            found = [fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "print": pa.array(np.array(found, np.uint64).view(np.int64))})

    return compute


def partitions(sample: np.ndarray, total: int, distance: int) -> list[tuple[int, int]]:
    """(bit mask, threshold) of each partition to search, for ``total`` fingerprints like the sample's."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    together = np.abs(centred.T @ centred / np.outer(spread, spread))
    best: tuple[float, list[tuple[int, int]]] = (np.inf, [])
    for m in range(1, distance + 2):
        free, plans = set(range(64)), {distance - m + 1: (0.0, [])}  # by what is left of the thresholds' sum
        for k in range(m):
            group = [max(free, key=lambda b: together[b, list(free)].sum())]
            free.discard(group[0])
            while len(group) < (64 + k) // m and free:
                group.append(max(free, key=lambda b: together[b, group].sum()))
                free.discard(group[-1])
            differ = 2 * bits[:, group].mean(axis=0) * (1 - bits[:, group].mean(axis=0))
            near = np.zeros(len(group) + 1)  # chance of each distance between two fingerprints' bits of the group
            near[0] = 1
            for p in differ:
                near[1:] = near[1:] * (1 - p) + near[:-1] * p
                near[0] *= 1 - p
            mask = sum(1 << b for b in group)
            new: dict[int, tuple[float, list[tuple[int, int]]]] = {}
            for left, (cost, chosen) in plans.items():
                for t in range(-1, distance + 1):
                    rows = sum(comb(len(group), j) for j in range(t + 1))
                    price = cost + total * rows * ROW_COST + total**2 * near[: t + 1].sum() / 2
                    if price < new.get(left - t, (np.inf,))[0]:
                        new[left - t] = (price, [*chosen, (mask, t)])
            plans = new
        best = min(best, plans.get(0, best), key=lambda plan: plan[0])
    return [(mask, t) for mask, t in best[1] if t >= 0]


def _keys(searched: list[tuple[int, int]]) -> Callable:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = numbers(batch.column("print")).view(np.uint64)
            for part, (mask, threshold) in enumerate(searched):
                own = [1 << b for b in range(64) if mask >> b & 1]
                for flips in range(threshold + 1):
                    for change in combinations(own, flips):
                        key = (prints & np.uint64(mask)) ^ np.uint64(sum(change))
                        yield pa.RecordBatch.from_pydict(
                            {"part": np.full(len(key), part, np.int32), "key": key.view(np.int64), "print": prints.view(np.int64), "probe": np.full(len(key), flips > 0)}
                        )

    return keys


class _Group:
    """Fingerprints stored under one key, and which of them are known to be linked."""

    def __init__(self, distance: int):
        self.distance, self.prints, self.label = distance, np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def links(self, prints: np.ndarray, stored: bool) -> Iterator[tuple[int, int]]:
        """Links that join the new fingerprints to the stored ones: enough to connect them, not every pair."""
        size = len(self.prints)
        if stored:
            self.prints = np.concatenate([self.prints, prints])
            self.label = np.append(self.label, np.arange(size, len(self.prints)))
        if not len(self.prints):
            return
        for at in range(0, len(prints), 256):
            part = prints[at : at + 256]
            near = np.bitwise_count(part[:, None] ^ self.prints) <= self.distance
            if stored:
                near &= np.arange(len(self.prints)) < (size + at + np.arange(len(part)))[:, None]
            for k in np.flatnonzero(near.any(axis=1)).tolist():
                labels, first = np.unique(self.label[near[k]], return_index=True)
                yield from ((int(part[k]), int(x)) for x in self.prints[near[k]][first])
                if stored:
                    labels = np.append(labels, self.label[size + at + k])
                if len(labels) > 1:
                    self.label[np.isin(self.label, labels)] = labels.min()


def _verified(distance: int) -> Callable:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group = None, _Group(distance)
        for batch in batches:
            if not batch.num_rows:
                continue
            part, key, block, probe, prints = (numbers(batch.column(c)) for c in ("part", "key", "block", "probe", "print"))
            new = np.flatnonzero((np.diff(part) != 0) | (np.diff(key) != 0) | (np.diff(block) != 0) | np.diff(probe)) + 1
            prints, links = prints.view(np.uint64), []
            for a, b in zip([0, *new.tolist()], [*new.tolist(), len(part)]):
                place = (part[a], key[a], block[a])
                if place != current:
                    current, group = place, _Group(distance)
                if b - a > 1 or len(group.prints) or not probe[a]:
                    links += group.links(prints[a:b], stored=not probe[a])
            found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": found[:, 0], "b": found[:, 1]})

    return verify


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct 64-bit values ``print`` just as all pairs within ``distance`` bits do."""
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("print"), "print").limit(SAMPLE).toPandas()["print"].to_numpy(np.int64)
    if not total:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b"))
    searched = partitions(sample.view(np.uint64), total, distance)
    rows = prints.mapInArrow(_keys(searched), "part int, key long, print long, probe boolean")
    stored = prints.mapInArrow(_keys([(mask, 0) for mask, _ in searched]), "part int, key long, print long, probe boolean")
    large = stored.groupBy("part", "key").count().where(F.col("count") > BLOCK)
    large = large.select("part", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    rows = rows.join(large, ["part", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    all_blocks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(k.alias("block"), F.lit(True).alias("probe")))
    own = F.array(F.struct(F.pmod(F.xxhash64("print"), "blocks").cast("int").alias("block"), F.lit(False).alias("probe")))
    places = F.when(F.col("probe"), all_blocks).when(F.col("blocks") == 1, own).otherwise(F.concat(own, all_blocks))
    rows = rows.select("part", "key", "print", F.explode(places).alias("place")).select("part", "key", "place.block", "place.probe", "print")
    rows = rows.repartition("part", "key", "block").sortWithinPartitions("part", "key", "block", "probe")
    return rows.mapInArrow(_verified(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``print`` (the SimHash) and ``component`` of each document.

    Documents are linked if their fingerprints differ in at most ``distance`` bits; the component is
    the smallest id reachable over links. Texts with fewer than ``shingle`` words are one shingle,
    those without words (null too) have fingerprint 0. Rows without an id are left out.
    """
    docs = written(texts(docs, id_column, text_column).mapInArrow(_fingerprints(shingle), "id long, print long"), "fingerprints")
    firsts = docs.groupBy("print").agg(F.min("id").alias("first"))
    roots = components(near_links(firsts.select("print"), distance))
    firsts = firsts.join(roots, firsts["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    names = firsts.groupBy("root").agg(F.min("first").alias("component"))
    return docs.join(firsts.join(names, "root").select("print", "component"), "print").select("id", "print", "component")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    result = near_duplicates(read_table(spark, folder, "documents"))
    return result.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``; same columns."""
    kept = near_duplicates(docs, shingle, distance).where("id = component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(*docs.columns)
