"""Find, across all texts, the windows of a fixed length that also start earlier.

A window is ``length`` consecutive units (bytes or words). Sorting every window by all its
units would shuffle the text many times over, so windows are told apart digit by digit, and
only those whose digits so far are shared go on to the next pass:

1. the seed: the least-hashed gram of ``seed`` units inside the window. Neighbouring windows
   mostly share it, so one row stands for a run of about forty windows.
2. the run: all units that its windows span. Later copies of a run are repeated throughout.
3. the whole window, for runs that share a seed and differ elsewhere (the ends of a repeated
   passage), and for runs that hold their seed more than once (periodic text). Windows are equal
   if their 64-bit hashes and their seeds' hashes are.

Passes 1 and 2 count by key with map-side sums and join back, so a passage that a third of all
texts hold is split by Spark's skewed-join handling. In pass 3 a task keeps one entry for each
distinct window of one seed; seeds with more than ``WIDE_SEED`` different runs are dealt out by
window instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.common import written

#: Runs with one seed beyond which they are shuffled by window, not by seed.
WIDE_SEED = 50_000


@dataclass(frozen=True)
class Windows:
    """What repeats: ``length`` words or bytes in a row, found by seeds of ``seed`` units.

    With ``across`` a window counts as repeated only if it also starts in a text with a smaller id;
    otherwise an earlier start in the same text counts too.
    """

    length: int
    seed: int
    words: bool
    across: bool

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the units of adjoining texts, each text's first unit, and the units as stored in rows."""
        if self.words:
            starts, ends, bounds = arrays.words(data, offsets)
            hashes = arrays.word_hashes(data, starts, ends)
            return hashes, bounds, hashes
        data = data[offsets[0] : offsets[-1]]
        return arrays.BYTE_CODES[data], offsets - offsets[0], data


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {k: pa.array(v.view(np.int64)) if isinstance(v, np.ndarray) and v.dtype == np.uint64 else v for k, v in columns.items()}
    )


def _runs(windows: Windows, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Ids, first windows, window counts, seeds and bodies of all runs in a batch, and which may repeat a window."""
    ids = arrays.numbers(batch.column(0))
    data, offsets = arrays.binary(batch.column(1))
    found = []
    for row, end in arrays.blocks(offsets):
        units, bounds, _ = windows.units(data, offsets[row : end + 1])
        text, *rest, again = arrays.runs(units, bounds, windows.length, windows.seed)
        found.append((ids[row + text], *rest, again & (not windows.across)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else ()


def _seeds(windows: Windows) -> Callable:
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                *_, seed, _, again = _runs(windows, batch)
                seed, copies = np.unique(np.concatenate([seed, seed[again]]), return_counts=True)
                yield _batch(seed=seed, copies=copies)

    return seeds


def _all_runs(windows: Windows) -> Callable:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, start, n, seed, body, again = _runs(windows, batch)
                yield _batch(id=ids, start=start, n=n, seed=seed, body=body, again=again)

    return runs


def _cut_out(windows: Windows) -> Callable:
    """Rows of units for the runs that the last pass must look into."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = arrays.numbers(batch.column(0))
            data, offsets = arrays.binary(batch.column(1))
            listed = batch.column(2)
            first = listed.offsets.to_numpy() - listed.offsets[0].as_py()
            start, n, seed, wide = (arrays.numbers(x) for x in listed.flatten().flatten())
            for row, end in arrays.blocks(offsets):
                hashes, bounds, stored = windows.units(data, offsets[row : end + 1])
                these = slice(first[row], first[end])
                owner = np.repeat(np.arange(row, end), np.diff(first[row : end + 1]))
                key, begin, count = seed[these], start[these], n[these]
                if wide[these].any():
                    each = np.where(wide[these], count, 1)
                    shift = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                    by_window = np.repeat(wide[these], each)
                    owner, begin, key = np.repeat(owner, each), np.repeat(begin, each) + shift, np.repeat(key, each)
                    count = np.where(by_window, 1, np.repeat(count, each))
                    whole = arrays.mixed(arrays.rolling(hashes, windows.length)).view(np.int64)
                    key = np.where(by_window, whole[np.minimum(bounds[owner - row] + begin, len(whole) - 1)], key)
                at = bounds[owner - row] + begin
                kept = stored.tobytes()
                size = stored.itemsize
                units = [kept[a * size : b * size] for a, b in zip(at.tolist(), (at + count + windows.length - 1).tolist())]
                yield _batch(key=key, id=ids[owner], start=begin, units=pa.array(units, pa.binary()))

    return cut


def _told_apart(windows: Windows) -> Callable:
    """From rows in order of key, id and start: the stretches covered by windows that an earlier row also has."""

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        seen = (none.astype(np.uint64), none, none)  # of the last key: its windows, and where each first starts
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, ids, starts = (arrays.numbers(batch.column(k)) for k in range(3))
            data, offsets = arrays.binary(batch.column(3))
            data = data[offsets[0] : offsets[-1]]
            hashes = data.view(np.uint64) if windows.words else arrays.BYTE_CODES[data]
            bounds = (offsets - offsets[0]) // (8 if windows.words else 1)
            whole = arrays.mixed(arrays.rolling(hashes, windows.length))
            count = np.diff(bounds) - windows.length + 1
            row = np.repeat(np.arange(len(ids)), count)
            shift = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            old = seen if last == keys[0] else (seen[0][:0], none, none)
            window = np.concatenate([old[0], whole[bounds[row] + shift]])
            text = np.concatenate([old[1], ids[row]])
            place = np.concatenate([old[2], starts[row] + shift])
            order = np.argsort(window, kind="stable")
            new = np.ones(len(order), bool)
            new[1:] = window[order][1:] != window[order][:-1]
            first = np.empty(len(order), np.int64)
            first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
            later = text != text[first]
            if not windows.across:
                later |= place != place[first]
            own = np.zeros(len(order), bool)
            own[order[new]] = True
            keep = own & np.concatenate([np.full(len(old[0]), True), keys[row] == keys[-1]])
            if last != keys[-1] and len(old[0]) and keys[0] != keys[-1]:
                keep[: len(old[0])] = False
            seen, last = (window[keep], text[keep], place[keep]), keys[-1]
            later = later[len(old[0]) :]
            edge = np.ones(len(row) + 1, bool)  # a stretch ends where a row does or where a window isn't repeated
            edge[1:-1] = (row[1:] != row[:-1]) | (later[1:] != later[:-1])
            cuts = np.flatnonzero(edge)
            begin, end = cuts[:-1], cuts[1:]
            begin, end = begin[later[begin]], end[later[begin]]
            yield _batch(id=ids[row[begin]], start=starts[row[begin]] + shift[begin], stop=starts[row[begin]] + shift[end - 1] + windows.length)

    return tell


def repeated(texts: DataFrame, windows: Windows) -> DataFrame:
    """``id`` and ``spans``, an array of (start, stop) in units, for each text that holds repeated windows.

    ``texts`` has a long ``id`` and a non-null ``text``. The spans cover exactly the repeated
    windows; they may overlap and are in no order.
    """
    seeds = texts.mapInArrow(_seeds(windows), "seed long, copies long")
    shared = seeds.groupBy("seed").agg(F.sum("copies").alias("copies")).where("copies > 1").select("seed")
    runs = texts.mapInArrow(_all_runs(windows), "id long, start long, n long, seed long, body long, again boolean")
    runs = written(runs.join(shared, "seed"), "shared-runs")

    bodies = runs.groupBy("seed", "body").agg(F.min(F.struct("id", "start")).alias("first"))
    forms = bodies.groupBy("seed").agg(F.count("*").alias("forms"))
    runs = runs.join(bodies, ["seed", "body"]).join(forms, "seed")
    later = F.col("id") != F.col("first.id")
    if not windows.across:
        later |= F.col("start") != F.col("first.start")
    known = runs.where(later).select("id", "start", (F.col("start") + F.col("n") + windows.length - 1).alias("stop"))

    run = F.struct("start", "n", "seed", (F.col("forms") > WIDE_SEED).alias("wide"))
    open_runs = runs.where(~later & ((F.col("forms") > 1) | F.col("again"))).groupBy("id").agg(F.collect_list(run).alias("runs"))
    rows = texts.join(open_runs, "id").mapInArrow(_cut_out(windows), "key long, id long, start long, units binary")
    rows = rows.repartition("key").sortWithinPartitions("key", "id", "start")
    found = rows.mapInArrow(_told_apart(windows), "id long, start long, stop long")
    return known.unionByName(found).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def merged(spans: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping and touching (start, stop) rows joined into maximal ones, in order."""
    if not len(spans):
        return []
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return list(zip(spans[new, 0].tolist(), reach[np.append(new[1:], len(spans)) - 1].tolist()))


def with_spans(texts: DataFrame, windows: Windows, rewrite: Callable, schema: str, beside: DataFrame | None = None) -> DataFrame:
    """Every text with its merged spans: ``rewrite(id, text bytes, spans)`` returns a row of ``schema``.

    ``beside`` has an ``id`` and a struct ``other``, which is then returned too.
    """
    names = [x.split()[0] for x in schema.split(", ")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_pylist()
            data, offsets = arrays.binary(batch.column("text"))
            raw = data.tobytes()
            spans = batch.column("spans")
            flat = np.stack([arrays.numbers(x) for x in spans.flatten().flatten()], axis=1).astype(np.int64) if len(spans.flatten()) else np.zeros((0, 2), np.int64)
            sizes = np.array([0 if x is None else x for x in spans.value_lengths().to_pylist()], np.int64)
            first = np.append(0, np.cumsum(sizes))
            rows = [rewrite(ids[k], raw[offsets[k] : offsets[k + 1]], merged(flat[first[k] : first[k + 1]])) for k in range(len(ids))]
            if rows:
                columns = [*(pa.array(x) for x in zip(*rows)), *batch.columns[3:]]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "other"][: len(columns)])

    joined = texts.join(repeated(texts, windows), "id", "left")
    if beside is None:
        return joined.mapInArrow(apply, schema)
    return joined.join(beside, "id").mapInArrow(apply, f"{schema}, other {beside.schema['other'].dataType.simpleString()}")
