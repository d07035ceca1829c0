"""Exact top-k search by distributed histogram selection.

Every query is scored against every candidate, in blocks of both. Instead of sorting scores, each
pass counts them in 256 bins per query and finds the bin that holds the k-th highest; the next pass
splits that bin again, until it is one score wide. A last pass keeps the scores at or above it and
settles ties by the smaller id. Tasks send counts and at most k rows a query, never all scores.

Blocks are packed once, in the fewest bytes that hold their components. A task reads some blocks of each
side, so copies of the data grow with the number of tasks in a row, and none pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import numbers
from tillroll.llm.common import read_table, written

BINS = 256
#: Most rows of a block, and about how many bytes its vectors may take.
QUERY_BLOCK, CANDIDATE_BLOCK, BLOCK_BYTES = 4096, 8192, 1 << 20
#: Blocks of queries and of candidates that one task compares.
TASK_BLOCKS = 4, 8
#: Scores computed at once.
SCORES = 1 << 21

MOST = np.iinfo(np.int64).max
BLOCK = "ids binary, low binary, need binary, vectors binary, bytes int"


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Rows of a list column; shorter vectors are filled up with 0."""
    sizes = numbers(vectors.value_lengths())
    flat, width = numbers(vectors.flatten()), int(sizes.max(initial=0))
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows, their columns as the bytes of arrays."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = _matrix(batch.column("vector"))
        kind = np.result_type(np.int8, *(np.min_scalar_type(int(v)) for v in (vectors.min(initial=-1), -vectors.max(initial=0) - 1)))
        vectors = vectors.astype(kind)
        rows = max(1, BLOCK_BYTES // max(1, vectors.shape[1] * kind.itemsize))
        columns = [numbers(batch.column(c)) for c in ("id", "low", "need")]
        for at in range(0, batch.num_rows, rows):
            block = [[c[at : at + rows].tobytes()] for c in (*columns, vectors)]
            yield pa.RecordBatch.from_arrays([*(pa.array(b, pa.binary()) for b in block), pa.array([kind.itemsize], pa.int32())], ["ids", "low", "need", "vectors", "bytes"])


def _unpacked(block: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], np.int64)
    vectors = np.frombuffer(block["vectors"], f"i{block['bytes']}")
    return ids, vectors.reshape(len(ids), len(vectors) // len(ids))


class _Counts:
    """For a block of queries, how many scores lie in each bin; bins too low for the k-th highest are left out."""

    def __init__(self, ids: np.ndarray, low: np.ndarray, need: np.ndarray, width: int):
        self.ids, self.low, self.need, self.width = ids, low, need, width
        self.counts = np.zeros((len(ids), BINS), np.int64)
        self.lowest = np.zeros(len(ids), np.int64)  # bins below don't count any more
        self.least, span = low, BINS * width - 1
        self.most = np.minimum(low, MOST - span) + span if span < MOST else np.full(len(ids), MOST)

    def add(self, candidates: np.ndarray, row: np.ndarray, column: np.ndarray, scores: np.ndarray) -> None:
        if not len(row):
            return
        bins = ((scores - self.low[row]).view(np.uint64) // np.uint64(self.width)).astype(np.int64)
        self.counts += np.bincount(row * BINS + bins, minlength=self.counts.size).reshape(self.counts.shape)
        enough = np.cumsum(self.counts[:, ::-1], axis=1) >= self.need[:, None]
        self.lowest = np.where(enough[:, -1], BINS - 1 - enough.argmax(axis=1), 0)
        self.least = self.low + self.lowest * self.width

    def result(self) -> pa.RecordBatch:
        row, bins = np.nonzero((self.counts > 0) & (np.arange(BINS) >= self.lowest[:, None]))
        return pa.RecordBatch.from_pydict(
            {"id": self.ids[row], "low": self.low[row], "need": self.need[row], "bin": bins, "n": self.counts[row, bins]}
        )


class _Winners:
    """For a block of queries, the scores above the k-th, and as many equal to it as are needed, by smallest id."""

    def __init__(self, ids: np.ndarray, low: np.ndarray, need: np.ndarray):
        self.ids, self.low, self.need = ids, low, need
        self.least, self.most = low, np.full(len(low), MOST)
        self.above, self.equal = [], (np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.last = np.full(len(low), MOST)  # ids from here on aren't needed

    def add(self, candidates: np.ndarray, row: np.ndarray, column: np.ndarray, scores: np.ndarray) -> None:
        found, above = candidates[column], scores > self.low[row]
        self.above.append((row[above], found[above], scores[above]))
        equal = ~above & (found <= self.last[row])
        if equal.any():
            row, found = (np.append(old, new[equal]) for old, new in zip(self.equal, (row, found)))
            order = np.lexsort((found, row))
            row, found = row[order], found[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            full = place == self.need[row] - 1
            self.last[row[full]] = found[full]
            self.equal = row[place < self.need[row]], found[place < self.need[row]]

    def result(self) -> pa.RecordBatch:
        row, found = self.equal
        parts = zip(*self.above, (row, found, self.low[row]))
        row, found, scores = (np.concatenate(p) for p in parts)
        return pa.RecordBatch.from_pydict({"query_id": self.ids[row], "vec_id": found, "score": scores})


def _scored(collector: Callable) -> Callable:
    """Score pairs of blocks; each block of queries has one collector for all candidates that the task compares it with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = collected = None
        for batch in batches:
            for k in range(batch.num_rows):
                block, other = (batch.column(c)[k].as_py() for c in ("queries", "candidates"))
                if block != current:
                    if collected:
                        yield collected.result()
                    current, (ids, queries) = block, _unpacked(block)
                    collected = collector(ids, *(np.frombuffer(block[c], np.int64) for c in ("low", "need")))
                candidates, vectors = _unpacked(other)
                width = min(queries.shape[1], vectors.shape[1])
                a, b = queries[:, :width], vectors[:, :width]
                bound = float(max(-float(a.min(initial=0)), a.max(initial=0))) * float(max(-float(b.min(initial=0)), b.max(initial=0))) * width
                kind = np.float32 if bound < 1 << 23 else np.float64 if bound < 1 << 52 else np.int64  # all exact
                a, b = a.astype(kind), b.astype(kind).T
                step = max(1, SCORES // len(a))
                for at in range(0, len(candidates), step):
                    scores = a @ b[:, at : at + step]
                    limits = collected.least, collected.most
                    if kind != np.int64:
                        limits = (np.clip(limit, -int(bound) - 1, int(bound) + 1) for limit in limits)
                    least, most = (limit.astype(kind)[:, None] for limit in limits)
                    row, column = np.divmod(np.flatnonzero((scores >= least) & (scores <= most)), scores.shape[1])
                    found = scores[row, column].astype(np.int64)
                    others = candidates[at + column] != ids[row]
                    collected.add(candidates, row[others], at + column[others], found[others])
        if collected:
            yield collected.result()

    return run


def _blocks(rows: DataFrame, count: int, size: int, label: str) -> DataFrame:
    """``id``, ``vector``, ``low`` and ``need`` of ``count`` rows as blocks of about ``size`` rows."""
    return written(rows.repartition(max(1, -(-count // size))).mapInArrow(_packed, BLOCK), label)


def _tasks(queries: DataFrame, candidates: DataFrame) -> tuple[int, int]:
    """Into how many parts to deal the blocks of each side: every pair of parts is a task."""
    least, parts = queries.sparkSession.sparkContext.defaultParallelism, []
    for blocks, most in ((candidates, TASK_BLOCKS[1]), (queries, TASK_BLOCKS[0])):
        count = max(1, blocks.count())
        parts.append(max(-(-count // most), min(count, least)))
        least = -(-least // parts[-1])
    return parts[1], parts[0]


def _compared(queries: DataFrame, candidates: DataFrame, tasks: tuple[int, int], collector: Callable, schema: str) -> DataFrame:
    """What the collectors of all pairs of blocks found. Each task reads its blocks from both sides' shuffle files."""
    queries = queries.select(F.struct("*").alias("queries")).repartition(tasks[0])
    candidates = candidates.select(F.struct("*").alias("candidates")).repartition(tasks[1])
    return queries.hint("shuffle_replicate_nl").crossJoin(candidates).mapInArrow(_scored(collector), schema)


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, ties to the smaller id.

    Both tables have a long ``id`` and ``vector``, an array of whole numbers (missing components are
    0). A query's own id is no candidate for it. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; a query with fewer than ``k`` candidates gets all of them.
    """
    norm = F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))
    (asked, longest), (count, longest_candidate) = (t.agg(F.count("*"), norm).first() for t in (queries, candidates))
    limit = int((longest or 0) * (longest_candidate or 0)) + 2  # no score is further from 0
    width = 1
    while width * BINS < 2 * limit:
        width *= BINS
    none = F.lit(0).cast("long")
    packed = _blocks(candidates.select("id", "vector", none.alias("low"), none.alias("need")), count, CANDIDATE_BLOCK, "candidate-blocks")
    queries = queries.select("id", "vector")
    state = queries.select("*", F.lit(-limit).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))
    blocks = _blocks(state, asked, QUERY_BLOCK, "query-blocks")
    tasks = _tasks(blocks, packed)
    while width:
        counts = _compared(blocks, packed, tasks, lambda *block, width=width: _Counts(*block, width), "id long, low long, need long, bin long, n long")
        counts = counts.groupBy("id", "low", "need", "bin").agg(F.sum("n").alias("n"))
        reached = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0))
        counts = counts.withColumn("reached", reached)
        place = F.struct("bin", (F.col("reached") - F.col("n")).alias("above"))
        # Too few candidates: the lowest bin that has any, so that all are kept.
        hit = F.coalesce(F.max_by(place, F.when(F.col("reached") >= F.col("need"), F.col("bin"))), F.min_by(place, "bin"))
        found = counts.groupBy("id", "low", "need").agg(hit.alias("hit"))
        low = F.col("low").cast("decimal(20,0)") + F.col("hit.bin").cast("decimal(3,0)") * F.lit(width).cast("decimal(20,0)")
        found = found.select("id", low.cast("long").alias("low"), (F.col("need") - F.col("hit.above")).alias("need"))
        blocks = _blocks(queries.join(found.hint("merge"), "id"), asked, QUERY_BLOCK, "query-blocks")
        width //= BINS
    rows = _compared(blocks, packed, tasks, _Winners, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``id`` and ``vector``: each component times ``scale``, rounded down. Rows with null or non-finite parts are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth vector."""
    vectors = quantised(read_table(spark, folder, "embeddings"))
    return exact_top_k(vectors.where("id % 20 = 0"), vectors, 20)
