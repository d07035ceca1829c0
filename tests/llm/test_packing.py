"""Packing plans, placed pieces and token ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.packing import pack, packed_documents, plan

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("seed, capacity, count", [(1, 50, 40), (2, 1024, 3000), (3, 7, 900), (4, 1024, 1), (5, 64, 0)])
def test_plan_places_everything_once(seed, capacity, count):
    rng = random.Random(seed)
    lengths = Counter(rng.choice([rng.randint(1, capacity), 1 + rng.randint(0, capacity // 9)]) for _ in range(count))
    sequences, placed = defaultdict(list), defaultdict(set)
    for length, start, n, first, offset in plan(dict(lengths), capacity):
        for k in range(n):
            assert start + k not in placed[length]
            placed[length].add(start + k)
            sequences[first + k].append((offset, length))
    assert {k: len(v) for k, v in placed.items()} == lengths and all(max(v) < len(v) for v in placed.values())
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= 1.05 * sum(k * n for k, n in lengths.items()) / capacity + 2


def test_pieces_and_ids(spark):
    rng = random.Random(8)
    texts = ["", None, "Grüße, 42 \t\n  it's", "a<|endoftext|>b", *(" ".join(rng.choice(["made", "up", "words", "ñandú"]) for _ in range(rng.randint(1, 90))) for _ in range(40))]
    rows = [(k, t, "x", 0) for k, t in enumerate(texts)]
    result = pack(spark.createDataFrame(rows, "doc_id long, text string, id string, length int"), FILE, capacity=32).collect()
    full = Tokenizer.from_file(FILE)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in result:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in enumerate(texts):
        ids = [*full.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for n, r in enumerate(sorted(pieces[key], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.tokens) == (n, at, ids[at : at + r.length])
            assert r.length == 32 or n == 0
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)]).tolist()[:-1] and sum(n for _, n in parts) <= 32


def test_report_holds_checksums_of_the_ids(spark, tmp_path):
    rows = [(k, "made up words " * k) for k in (0, 3, 900)] + [(3, "made up words " * 3)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    full, pieces = Tokenizer.from_file(FILE), defaultdict(list)
    for r in packed_documents(spark, str(tmp_path), FILE).collect():
        pieces[r.doc_id].append(r)
    assert [len(pieces[k]) for k in (0, 3)] == [1, 2] and len(pieces[900]) > 1
    for key, text in rows:
        ids = np.array([*full.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces[key])


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_long_runs_of_white_space(spark):
    text = "start" + " " * 1_000_000 + "end"
    pieces = pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), FILE).orderBy("piece").collect()
    with open(FILE) as definition:
        expected = Tokenizer.from_str(definition.read()).encode(text, add_special_tokens=False).ids
    assert [k for p in pieces for k in p.tokens][:-1] == expected
