"""Best-fit packing of documents into fixed-length training sequences by linear grouping.

Documents are tokenized once; from then on only their lengths matter, and there are no more
distinct lengths than a sequence has tokens. So the packing is planned on the histogram of lengths,
whatever the number of documents:

1. lengths over an eighth of a sequence are grouped into groups of equal cardinality and rounded
   up to the longest of their group;
2. for these few sizes the best mix of sequence layouts is found (a linear programme solved by
   column generation);
3. actual lengths take the rounded ones' places, and what is left over, then the short documents,
   go to the sequence with the least room that holds them.

The plan is a list of runs: so many documents of one length, in consecutive sequences, at one
offset. Documents look up their run by their rank in order of length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.common import ranked, read_table, texts, written
from tillroll.llm.tokens import tokenizer

GROUPS = 160


def _layouts(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """How many sequences to fill with which number of each size, rounded down: (counts by size, sequences)."""
    n, need = len(sizes), np.array(demand, float)
    layouts = np.diag([float(capacity // s) for s in sizes])  # a column for each layout in use
    used = need / np.diag(layouts)
    widths = np.array(sizes)
    fits = np.searchsorted(-widths, -np.arange(capacity + 1)).tolist()  # the first size that fits a room
    for _ in range(20 * n):
        value = np.linalg.solve(layouts.T, np.ones(n))
        best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(widths[-1]), capacity + 1):  # the most valuable layout; sizes fall
            fit = fits[room]
            gains = best[room - widths[fit:]] + value[fit:]
            top = int(gains.argmax()) + fit
            best[room], choice[room] = (gains[top - fit], top) if gains[top - fit] > best[room - 1] else (best[room - 1], -1)
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                column[choice[room]] += 1
                room -= sizes[choice[room]]
        step = np.linalg.solve(layouts, column)
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratio))
        amount = ratio[out]
        used = np.maximum(used - amount * step, 0)
        used[out], layouts[:, out] = amount, column
    return [(layouts[:, k].astype(int).tolist(), int(used[k] + 1e-6)) for k in range(n) if used[k] >= 1 - 1e-6]


def plan(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` documents of each length, 1 to ``capacity``.

    Returns runs (length, first document of that length, documents, first sequence, offset): the
    run's documents go to consecutive sequences, at the same offset in each.
    """
    runs, taken, sequences = [], defaultdict(int), 0
    gaps: list[tuple[int, int, int]] = []  # room left, first sequence, sequences; in order

    def put(length: int, count: int, first: int, offset: int) -> None:
        runs.append((length, taken[length], count, first, offset))
        taken[length] += count

    large = [[length, counts[length]] for length in sorted(counts, reverse=True) if length > capacity // 8 and counts[length]]
    total = sum(n for _, n in large)
    grouped: list[list[list[int]]] = []
    share = max(1, -(-total // groups))
    room = 0
    for length, n in large:
        while n:
            if not room:
                grouped.append([])
                room = share
            part = min(n, room)
            grouped[-1].append([length, part])
            n, room = n - part, room - part
    by_size: dict[int, list[list[int]]] = {}
    for group in grouped:  # groups that round up to the same length are one
        by_size.setdefault(group[0][0], []).extend(group)
    sizes = list(by_size)
    left = {s: sum(n for _, n in by_size[s]) for s in sizes}
    for layout, bins in _layouts(sizes, [left[s] for s in sizes], capacity) if sizes else []:
        slots = []
        for size, copies in zip(sizes, layout):
            for _ in range(copies):
                want, got = min(bins, left[size]), []
                left[size] -= want
                while want:
                    length, n = by_size[size][0]
                    part = min(n, want)
                    got.append([length, part])
                    want -= part
                    by_size[size][0][1] -= part
                    if not by_size[size][0][1]:
                        by_size[size].pop(0)
                slots.append(got)
        done = 0
        while done < bins:  # sequences in a row that hold the same actual lengths
            same = min([bins - done, *(s[0][1] for s in slots if s)])
            offset = 0
            for slot in slots:
                if slot:
                    put(slot[0][0], same, sequences + done, offset)
                    offset += slot[0][0]
                    slot[0][1] -= same
                    if not slot[0][1]:
                        slot.pop(0)
            if offset < capacity:
                insort(gaps, (capacity - offset, sequences + done, same))
            done += same
        sequences += bins

    rest = {length: n - taken[length] for length, n in counts.items()}
    for length in sorted(rest, reverse=True):
        n = rest[length]
        while n > 0:
            at = bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                new = -(-n // (capacity // length))
                gaps.append((capacity, sequences, new))
                sequences += new
            room, first, bins = gaps.pop(at)
            part = min(n, bins)
            put(length, part, first, capacity - room)
            n -= part
            if part < bins:
                insort(gaps, (room, first + part, bins - part))
            if room > length:
                insort(gaps, (room - length, first, part))
    return runs


def _pieces(definition: str, capacity: int, end: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(definition.value).encode
        for batch in batches:
            rows, tokens = [], []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text)
                ids.append(end)
                ids = np.fromiter(ids, np.int32, len(ids))
                first = (len(ids) - 1) % capacity + 1  # only the first piece may be short
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(key, k, a, b - a) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                tokens.append(ids)
            if rows:
                columns = [pa.array(x, pa.int64()) for x in zip(*rows)]
                edges = np.append(0, np.cumsum(arrays.numbers(columns[3]))).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(tokens))))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "tokens"])

    return cut


def _placed(runs: np.ndarray) -> Callable:
    """runs: rows of (first rank, first sequence, offset), in order of rank."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            run = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1]
            columns = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(run[:, 1] + rank - run[:, 0]), pa.array(run[:, 2])],
                names=[*columns, "sequence_id", "offset"],
            )

    return place


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity``, using as few as it can.

    A document is its text's ids followed by ``end_id``. Longer ones are cut into full pieces after a
    first, shorter one; others stay whole. ``tokenizer_file`` is a byte-level BPE file of the
    ``tokenizers`` library, read where the job is started. Returns one row for each piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``tokens`` (its token ids), ``sequence_id`` and ``offset``. Null texts
    are empty (their end token is packed), rows without an id are left out, repeated rows are packed each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "doc_id long, piece long, start long, length long, tokens array<int>"
    pieces = texts(docs, id_column, text_column).mapInArrow(_pieces(definition, capacity, end_id), schema)
    pieces = written(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    first = dict(zip(sorted(counts), np.cumsum([0, *(counts[k] for k in sorted(counts))]).tolist()))
    runs = sorted((first[length] + start, sequence, offset) for length, start, _, sequence, offset in plan(counts, capacity))
    order = ["length", "doc_id", "piece", "row"]
    rows = ranked(pieces.select(*order), [F.col(c).asc() for c in order], "ranked-pieces").select("row", "rank")
    places = rows.mapInArrow(_placed(np.array(runs, np.int64).reshape(-1, 3)), "row long, sequence_id long, offset long")
    return pieces.join(places, "row").drop("row")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column's token ids replaced by the CRC-32 of their 32-bit little-endian form."""
    for batch in batches:
        *others, tokens = batch.columns
        edges, ids = tokens.offsets.to_numpy(), arrays.numbers(tokens.values).astype("<u4")
        sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())
        yield pa.RecordBatch.from_arrays([*others, sums], names=[*batch.schema.names[:-1], "ids_crc32"])


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's token ids."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    result = pack(read_table(spark, folder, "documents"), file)
    result = result.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "sequence_id", "offset", "tokens")
    result = result.mapInArrow(_checksums, "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids_crc32 long")
    return result.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
