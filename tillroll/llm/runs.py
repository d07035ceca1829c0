"""Periodic runs: stretches of words that repeat themselves, found in every text and collapsed.

A run is a stretch whose words equal those one period further on, for at least two periods. It is found
from pairs of words one period apart: for each period p only every p-th word is looked at (the harmonic
grid), since a run of period p holds one of them with its partner. From a pair that agrees, the run is as
long as the text agrees with itself forwards and backwards.

How far two places agree is read from sorted suffixes, of which only those at the places of a difference
cover are sorted: from any two places, the same small number of steps leads to two sorted ones. The words
up to there are compared, the rest is the least common prefix between both in the sorted order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.common import texts

#: Places of every seven words whose suffixes are sorted; their differences are all of 0 to 6.
COVER, SPAN = (0, 1, 3), 7
#: Steps from two places, by their remainders, to two sampled ones.
STEPS = np.array([[next(k for k in range(SPAN) if {(a + k) % SPAN, (b + k) % SPAN} <= set(COVER)) for b in range(SPAN)] for a in range(SPAN)])
#: Pairs of the grid that are looked at together.
GRID = 1 << 20


def named(columns: list[np.ndarray], size: int) -> np.ndarray:
    """Numbers for rows of values below ``size``, in their order and alike for equal rows."""
    name, top = columns[0].astype(np.int64), size
    for column in columns[1:]:
        if top * size >= 1 << 62:
            name = np.unique(name, return_inverse=True)[1]
            top = int(name.max(initial=0)) + 1
        name, top = name * size + column, top * size
    return np.unique(name, return_inverse=True)[1]


class CommonPrefixes:
    """How many words agree from two places on, for many pairs of places at once."""

    def __init__(self, units: np.ndarray):
        """``units`` are numbers from 0; the last one occurs nowhere else."""
        count, size = len(units), int(units.max()) + 1
        ends = np.arange(size, size + 2 * SPAN)  # after the last word, nothing agrees
        self.units, size = np.concatenate([units, ends]), size + 2 * SPAN
        sampled = np.flatnonzero(np.isin(np.arange(count) % SPAN, COVER))
        place = np.zeros(count, np.int64)
        place[sampled] = np.arange(len(sampled))
        names, width = named([self.units[sampled + k] for k in range(SPAN)], size), SPAN
        levels = [names]
        while names.max() + 1 < len(names):  # double the width until no two suffixes are alike
            after = sampled + width
            rest = np.where(after < count, names[place[np.minimum(after, count - 1)]] + 1, 0)
            names, width = named([names, rest], len(sampled) + 1), 2 * width
            levels.append(names)
        order = np.empty(len(names), np.int64)
        order[names] = np.arange(len(names))
        a, b = sampled[order[:-1]], sampled[order[1:]]
        begin = a.copy()
        for names_of_width in reversed(levels):
            inside = np.maximum(a, b) < count
            same = np.flatnonzero(inside)
            same = same[names_of_width[place[a[same]]] == names_of_width[place[b[same]]]]
            a[same] += width
            b[same] += width
            width //= 2
        for _ in range(SPAN - 1):
            same = self.units[np.minimum(a, count)] == self.units[np.minimum(b, count)]
            same &= np.maximum(a, b) < count
            a, b = a + same, b + same
        self.ranks, self.place, self.least = names, place, [(a - begin).astype(np.int32)]
        while 2 << (len(self.least) - 1) <= len(self.least[0]):
            half, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))
        sizes = np.cumsum([0, *map(len, self.least)])
        self.start, self.least = sizes[:-1], np.concatenate(self.least)

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from ``a`` and ``b`` on; no two places of a pair are the same."""
        steps, agreed = STEPS[a % SPAN, b % SPAN], np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        for k in range(SPAN):
            arrived = steps[going] == k
            at = going[arrived]
            if len(at):
                first, last = self.ranks[self.place[a[at] + k]], self.ranks[self.place[b[at] + k]]
                first, last = np.minimum(first, last), np.maximum(first, last)
                level = np.frexp(last - first)[1] - 1
                start = self.start[level]
                agreed[at] = k + np.minimum(self.least[start + first], self.least[start + last - (1 << level)])
            going = going[~arrived]
            going = going[self.units[a[going] + k] == self.units[b[going] + k]]
            if not len(going):
                break
            agreed[going] = k + 1
        return agreed


def _grid(sizes: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods: for each text and period p, every p-th word that has a partner p further on."""
    halves = sizes // 2
    text = np.repeat(np.arange(len(sizes)), halves)
    period = np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves) + 1
    points = (sizes[text] - 1) // period
    total, row = np.cumsum(points), 0
    while row < len(text):
        done = total[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(total, done + GRID, side="right")))
        n = points[row:end]
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        p = np.repeat(period[row:end], n)
        yield np.repeat(firsts[text[row:end]], n) + k * p, p
        row = end


def runs(units: np.ndarray, bounds: np.ndarray, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of every run in texts that adjoin in ``units``, in that order.

    A run has its smallest period, covers at least two of them and ``least`` words, and goes on as
    far as the period does.
    """
    sizes = np.diff(bounds)
    codes = np.unique(units, return_inverse=True)[1]
    marks = int(codes.max(initial=-1)) + 1 + np.arange(len(bounds))  # around each text, a word of its own
    whole = np.insert(codes, bounds, marks)
    firsts, count = bounds[:-1] + np.arange(len(sizes)) + 1, len(whole)
    found = []
    forwards = backwards = None
    for at, period in _grid(sizes, firsts):
        alike = whole[at] == whole[at + period]
        at, period = at[alike], period[alike]
        if not len(at):
            continue
        if forwards is None:
            forwards, backwards = CommonPrefixes(whole), CommonPrefixes(whole[::-1])
        start = at - backwards.lengths(count - at, count - at - period)
        end = at + period + forwards.lengths(at, at + period)
        long = end - start >= np.maximum(least, 2 * period)
        found.append(np.stack([start[long], end[long], period[long]]))
    start, end, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)  # multiples of the smallest period give the same stretch
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    text = np.searchsorted(firsts, start, side="right") - 1
    return text, start - firsts[text], end - start, period


def _collapsed(least: int) -> Callable:
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.binary(batch.column("text"))
            for row, stop in arrays.blocks(offsets):
                part = offsets[row : stop + 1]
                starts, ends, bounds = arrays.words(data, part)
                text, start, length, period = runs(arrays.word_hashes(data, starts, ends), bounds, least)
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, bounds[text] + start + period, 1)
                np.add.at(change, bounds[text] + start + length, -1)
                kept = np.cumsum(change)[:-1] == 0
                shortened = set(text.tolist())
                body = data[part[0] : part[-1]].tobytes()
                left = []
                for k in range(stop - row):
                    if k in shortened:
                        own = np.arange(bounds[k], bounds[k + 1])[kept[bounds[k] : bounds[k + 1]]]
                        spans = zip((starts[own] - part[0]).tolist(), (ends[own] - part[0]).tolist())
                        left.append(b" ".join([body[a:b] for a, b in spans]))
                    else:
                        left.append(b" ".join(body[part[k] - part[0] : part[k + 1] - part[0]].split()))
                per_text = np.searchsorted(text, np.arange(stop - row + 1)).astype(np.int32)
                spans = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("id")[row:stop],
                        "runs": pa.ListArray.from_arrays(pa.array(per_text), spans),
                        "collapsed": pa.array(left, pa.binary()).cast(pa.string()),
                    }
                )

    return collapse


def collapse_runs(docs: DataFrame, least: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text's periodic runs, and the text with each run cut down to its first period.

    Returns ``doc_id``, ``runs`` (start in words, length, period; by start, then period) and ``collapsed``,
    the words left, joined by single spaces. Runs shorter than ``least`` words or two periods don't count.
    Null texts are empty, rows without an id are left out, and repeated rows have a result each.
    """
    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return texts(docs, id_column, text_column).mapInArrow(_collapsed(least), schema)


def runs_report(docs: DataFrame) -> DataFrame:
    """The number of runs in each document, its longest one, and digests of all runs and of the words left."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n")))
    found = collapse_runs(docs).withColumn("longest", longest)
    length, period = -F.col("longest.less"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
