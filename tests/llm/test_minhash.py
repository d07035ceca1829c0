"""Near-duplicates by shingle sets against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from tillroll.llm import minhash
from tillroll.llm.minhash import near_duplicate_report, near_duplicates


def shingles(text, size=5):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def compared(rows, percent):
    """Component of each document by id, from every pair."""
    sets, root = {k: shingles(t) for k, t in rows}, {k: k for k, _ in rows}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k)) for k in keys}


def made_up_rows():
    rng = random.Random(21)
    word = lambda: f"w{rng.randrange(3000)}"
    rows, passage = [], " ".join(word() for _ in range(60))
    for _ in range(40):
        words = [word() for _ in range(rng.choice([3, 4, 5, 6, 40, 200, 400]))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [f"{passage} {' '.join(word() for _ in range(30))}" for _ in range(30)]
    chain = [word() for _ in range(300)]
    for k in range(25):  # each near the next one only
        chain[k * 10] = word()
        rows.append("\n".join(chain))
    rows += [None, "", "  ", "Same words here", "same WORDS here", "same words"]
    rng.shuffle(rows)
    return [(3 * k + 1, t) for k, t in enumerate(rows)]


@pytest.mark.parametrize("crowded, block", [(256, 2048), (2, 3)])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, crowded, block):
    monkeypatch.setattr(minhash, "CROWDED", crowded)
    monkeypatch.setattr(minhash, "BLOCK", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, n long, region string")
    for percent in (85, 60):
        found = {r.id: (r.n_shingles, r.component) for r in near_duplicates(docs, percent=percent).collect()}
        assert found == compared(rows, percent)


def test_report_over_the_documents(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_report(spark, small).collect()}
    assert found == compared(rows, 85)


def test_repeated_rows_long_texts_and_empty_tables(spark):
    long = " ".join(f"w{k % 70_001}" for k in range(200_000))
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (2, long), (9, long + " more"), (None, long), (7, None), (7, None)]
    found = sorted(tuple(r) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(2, 70_001, 2), (5, 2, 5), (5, 2, 5), (7, 0, 7), (7, 0, 7), (9, 70_002, 2)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
