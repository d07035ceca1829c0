"""Deduplication of repeated byte strings and word passages against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest

from tillroll.llm import repeats
from tillroll.llm.substring_dedup import drop_repeated_passages
from tillroll.llm.suffix_dedup import drop_repeated_bytes

SCHEMA = "id string, doc_id long, text string, start long, spans string"


def made_up_texts(seed: int) -> list[tuple[int, str | None]]:
    """Invented texts that share passages, with empty, null, periodic and repeated ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    passages = [" ".join(word() for _ in range(n)) for n in (9, 14, 30, 60)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(0, 5)):
            parts.append(rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(1, 40))))
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    texts += [None, "", " ", "a" * 700, "ab " * 300, "a" * 650, texts[3], texts[3]]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def covered(sequences: dict, length: int, across: bool) -> dict:
    """Positions to remove, by looking at every window."""
    seen, out = {}, {}
    for key in sorted(sequences):
        units, gone = sequences[key], set()
        for at in range(len(units) - length + 1):
            first = seen.setdefault(tuple(units[at : at + length]), (key, at))
            if first[0] != key or not across and first != (key, at):
                gone.update(range(at, at + length))
        out[key] = gone
    return out


@pytest.fixture(params=[1, 2])
def rows(request):
    return made_up_texts(request.param)


@pytest.fixture(params=[50_000, 2])
def wide(request, monkeypatch):
    monkeypatch.setattr(repeats, "WIDE_SEED", request.param)


def frame(spark, rows):
    return spark.createDataFrame([("x", k, t, None, "y") for k, t in rows], SCHEMA)


def test_bytes_match_brute_force(spark, rows, wide):
    texts = {k: (t or "").encode() for k, t in rows}
    expected = covered(texts, 40, across=False)
    result = drop_repeated_bytes(frame(spark, rows), 40).collect()
    assert len(result) == len(rows)
    for r in result:
        kept = bytes(b for i, b in enumerate(texts[r.id]) if i not in expected[r.id])
        assert (r.n_bytes, bytes(r.kept)) == (len(texts[r.id]), kept), r.id
        assert sum(s.stop - s.start for s in r.removed) == len(expected[r.id])


@pytest.mark.parametrize("copies", [1, 2])
def test_periodic_bytes_of_every_length(spark, copies):
    """Invented periodic texts, alone or inside others, that one or a few runs of windows cover."""
    rng = random.Random(6)
    other = lambda: "".join(rng.choice("cdefgh") for _ in range(rng.randint(0, 150)))
    rows = []
    for size in range(100, 261):
        unit = "".join(rng.choice("abAB") for _ in range(rng.choice([1, 2, 4, 30, 76, 77, 90]))) + chr(0x4E00 + size)
        texts = [chr(0x100 + size) * (size // 2), (unit * size)[:size], other() + (unit[::-1] * size)[:size] + other()]
        rows += [(len(rows) + k, t) for k, t in enumerate(texts * copies)]
    rows += [(len(rows) + k, "a" * size) for k, size in enumerate([150, 253] * copies)]
    texts = {k: t.encode() for k, t in rows}
    expected = covered(texts, 100, across=False)
    result = {r.id: bytes(r.kept) for r in drop_repeated_bytes(frame(spark, rows)).collect()}
    assert result == {k: bytes(b for i, b in enumerate(t) if i not in expected[k]) for k, t in texts.items()}


def test_words_match_brute_force(spark, rows, wide):
    texts = {k: (t or "").encode().split() for k, t in rows}
    expected = covered(texts, 13, across=True)
    result = drop_repeated_passages(frame(spark, rows)).collect()
    assert len(result) == len(rows)
    for r in result:
        kept = b" ".join(w for i, w in enumerate(texts[r.id]) if i not in expected[r.id])
        assert (r.n_words, r.n_removed, r.kept.encode()) == (len(texts[r.id]), len(expected[r.id]), kept)


def test_very_long_text_and_empty_table(spark):
    rng = random.Random(5)
    long = "".join(rng.choice("abcdefgh ") for _ in range(600_000))
    rows = [(1, long[300_000:300_200]), (2, long), (3, long)]
    result = {r.id: r for r in drop_repeated_bytes(frame(spark, rows)).collect()}
    assert [(s.start, s.stop) for s in result[2].removed] == [(300_000, 300_200)]
    assert bytes(result[3].kept) == b"" and hashlib.sha256(bytes(result[1].kept)).hexdigest() == hashlib.sha256(rows[0][1].encode()).hexdigest()
    assert drop_repeated_bytes(frame(spark, [])).count() == 0
    assert drop_repeated_passages(frame(spark, [])).count() == 0


def test_repeated_rows_count_once(spark):
    text = "one passage of made up words that is long enough to matter " * 3
    rows = [(1, text), (1, text), (2, text)]
    assert sorted(len(r.kept) for r in drop_repeated_bytes(frame(spark, rows), 150).collect())[0] == 0
