"""SimHash fingerprints, the Hamming search and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tillroll.llm import simhash


def plain_fingerprint(text: str, n: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[k : k + n]) for k in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {k: k for k in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


@pytest.mark.parametrize("text", ["", " \n", "One", "Ünder ÜNDER two", "a b c d", "A b\tc  d e", " ".join(str(k % 50) for k in range(900))])
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode(), 4) == plain_fingerprint(text, 4)


@pytest.mark.parametrize("block", [4096, 20])
def test_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(block)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "print long"), 4)
    found = {r.node: r.root for r in simhash.components(links).collect()}
    expected = plain_components({v: v & (1 << 64) - 1 for v in values}, 4)
    groups = lambda root: sorted(sorted(k for k in values if root(k) == r) for r in {root(k) for k in values})
    assert groups(lambda k: found.get(k, k)) == groups(expected.get)


@pytest.mark.parametrize("total", [100, 10**7, 10**10])
def test_partitions_keep_the_pigeonhole_sum(total):
    sample = np.random.default_rng(0).integers(0, 1 << 62, 500).astype(np.uint64)
    searched = simhash.partitions(sample, total, 4)
    assert sum(t + 1 for _, t in searched) == 5
    assert sum(m for m, _ in searched) <= (1 << 64) - 1 and all(a & b == 0 for k, (a, _) in enumerate(searched) for b, _ in searched[:k])


def test_documents(spark):
    text = " ".join(f"word{k}" for k in range(400))
    rows = [(9, text, 0), (4, text.upper(), 0), (7, text + " more", 0), (3, None, 0), (5, "", 0), (8, "short", 0), (8, "short", 0)]
    result = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print int")).collect()
    assert sorted((r.id, r.component) for r in result) == [(3, 3), (4, 4), (5, 3), (7, 4), (8, 8), (8, 8), (9, 4)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
