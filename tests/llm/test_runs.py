"""Periodic runs against a direct search over invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm import runs
from tillroll.llm.runs import CommonPrefixes, collapse_runs, runs_report


def plain_runs(words, least=12):
    """Every maximal stretch by its definition; a stretch that a smaller period explains isn't counted again."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(least, 2 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def collapsed(words, found):
    dropped = {i for a, n, p in found for i in range(a + p, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "a " * 11, "a " * 12, "a b " * 6, "x " * 3000, "a b c d e f g h " * 2, "the end " * 40 + "and " * 30]
    for size in (2, 3, 50):
        for _ in range(60):
            words = [f"w{rng.randrange(size)}" for _ in range(rng.randint(0, 120))]
            if rng.random() < 0.6 and words:
                at, p = rng.randrange(len(words)), rng.randint(1, 20)
                words[at:at] = (words[at : at + p] * 6)[: rng.randint(1, 90)]
            texts.append("\t ".join(words))
    return texts


def test_agreement_between_places():
    rng = np.random.default_rng(3)
    for size in (1, 2, 9):
        units = np.append(rng.integers(0, size, 150), size)
        a, b = np.array([(a, b) for a in range(150) for b in range(150) if a != b]).T
        expected = [next(k for k in range(151) if units[x + k] != units[y + k] or max(x, y) + k == 150) for x, y in zip(a, b)]
        assert CommonPrefixes(units).lengths(a, b).tolist() == expected


@pytest.mark.parametrize("grid", [1 << 20, 64])
def test_runs_of_made_up_texts(spark, monkeypatch, grid):
    monkeypatch.setattr(runs, "GRID", grid)
    texts = made_up_texts()
    units = [[hash(w) for w in (t or "").split()] for t in texts]
    text, *spans = runs.runs(np.array([u for t in units for u in t]), np.cumsum([0, *map(len, units)]))
    found = list(zip(text.tolist(), *(s.tolist() for s in spans)))
    assert found == [(k, *r) for k, t in enumerate(units) for r in plain_runs(t)]


def test_collapsed_texts_and_report(spark):
    texts = made_up_texts()
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(7, texts[7], "x", 1), (None, "a " * 50, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    result = collapse_runs(docs).collect()
    assert sorted(r.doc_id for r in result) == sorted([*range(len(texts)), 7])
    for r in result:
        words = (texts[r.doc_id] or "").split()
        expected = plain_runs(words)
        assert [tuple(x) for x in r.runs] == expected and r.collapsed == collapsed(words, expected)
    for r in runs_report(docs).collect():
        expected = plain_runs((texts[r.doc_id] or "").split())
        best = min(((-n, a, p) for a, n, p in expected), default=None)
        assert r.n_runs == len(expected)
        assert (r.start, r.length, r.period, r.exponent_milli) == ((best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (None,) * 4)


def test_very_long_text_and_empty_table(spark):
    long = " ".join(f"w{k}" for k in range(60_000)) + " and on" * 60_000
    r = collapse_runs(spark.createDataFrame([(1, long)], "doc_id long, text string")).first()
    assert [tuple(x) for x in r.runs] == [(60_000, 120_000, 2)] and r.collapsed.endswith("w59999 and on")
    assert runs_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
