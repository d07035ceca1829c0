"""The back-off model against a plain count of the same invented texts."""

from __future__ import annotations

import random
from collections import Counter
from math import log10
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tillroll.llm import katz

SCHEMA = "doc_id long, text string, n long, key string"


def made_up_rows():
    rng = random.Random(12)
    common, rare = [f"w{k}" for k in range(30)], [f"R{k}" for k in range(4000)]
    text = lambda n: " ".join(rng.choice(rare) if rng.random() < 0.2 else common[min(int(rng.expovariate(0.15)), 29)] for _ in range(n))
    return [(k, text(rng.randint(0, 80)), 1, "x") for k in range(300)] + [(900, None, 1, "x"), (901, "never seen", 1, "x"), (902, " \n", 1, "x")]


def split(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in (text or "").split()] + [""]


def plain_model(texts, order=2):
    """The probability of a word after those before it, written as the recursion it is."""
    grams = {n: Counter() for n in range(1, order + 1)}
    for text in texts:
        line = ["", *text]
        for n in grams:
            grams[n].update(tuple(line[k - n + 1 : k + 1]) for k in range(max(1, n - 1), len(line)))
    factors = {n: katz.discounts(Counter(counts.values())) for n, counts in grams.items()}
    discounted = lambda n, count: count * (factors[n][count] if count <= katz.DISCOUNTED else 1)
    total = sum(grams[1].values())
    freed = total - sum(discounted(1, n) for n in grams[1].values())
    if freed < 1e-9:
        freed, total = 1, total + 1
    followers = {}
    for n in range(2, order + 1):
        for gram, count in grams[n].items():
            followers.setdefault(gram[:-1], {})[gram[-1]] = discounted(n, count) / grams[n - 1][gram[:-1]]
    for context, after in followers.items():
        times = grams[len(context)][context]
        excess = max(1, sum(after.values()) * (times + 1) / times)
        followers[context] = {w: share / excess for w, share in after.items()}
    weights = {}

    def probability(context, word):
        context = tuple(context)
        if not context:
            return (discounted(1, grams[1][(word,)]) if (word,) in grams[1] else freed) / total
        after = followers.get(context)
        if not after:
            return probability(context[1:], word)
        if context not in weights:
            weights[context] = (1 - sum(after.values())) / (1 - sum(probability(context[1:], w) for w in after))
        return after.get(word) or weights[context] * probability(context[1:], word)

    return probability


@pytest.mark.parametrize("order, chunk, bucket", [(2, 1 << 20, 1 << 21), (2, 500, 300), (1, 2000, 1 << 21), (3, 1000, 2000), (3, 1, 5000)])
def test_counts_and_scores(spark, monkeypatch, order, chunk, bucket):
    monkeypatch.setattr(katz, "CHUNK", chunk)
    monkeypatch.setattr(katz, "BUCKET", bucket)
    rows = made_up_rows()
    trained = Counter(w for k, t, *_ in rows if k % 5 and k < 900 for w in split(t))
    total, distinct = sum(trained.values()), len(trained)
    expected = plain_model([split(t) for k, t, *_ in rows if k % 5 and k < 900], order)

    def expected_score(words):
        line = ["", *words]
        return sum(log10(expected(line[max(0, k - order + 1) : k], line[k])) for k in range(1, len(line)))

    result = {r.id: r for r in katz.score_texts(spark.createDataFrame(rows, SCHEMA), (F.col("doc_id") % 5 != 0) & (F.col("doc_id") < 900), order=order).collect()}
    assert len(result) == len(rows)
    for key, text, *_ in rows:
        words, r = split(text), result[key]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in trained for w in words), total)
        assert abs(r.base_score - sum(log10((trained[w] + 1) / (total + distinct + 1)) for w in words)) < 1e-6
        assert abs(r.score - expected_score(words)) < 1e-6
    assert sum(r.score for r in result.values()) > sum(r.base_score for r in result.values())


@pytest.mark.parametrize("order", [2, 3])
def test_probabilities_sum_to_one(order):
    texts = [split(t) for _, t, *_ in made_up_rows()]
    probability, words = plain_model(texts, order), {w for t in texts for w in t}
    for context in [*sorted(words)[:20], "w1", "w2", "", "not a word"]:
        context = [context] if order == 2 else ["w0", context]
        assert abs(sum(probability(context, w) for w in words) + probability(context, "not a word") - 1) < 1e-9


def test_repeated_rows_and_a_very_long_text(spark):
    """Rows that share an id add up; a text of many chunks' length is scored whole."""
    long = "one two three " * 400_000
    rows = [(1, "one two", 1, "x"), (1, "one two", 1, "x"), (2, "one two", 1, "x"), (3, long, 1, "x"), (None, "one", 1, "x")]
    result = {r.id: r for r in katz.score_texts(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()}
    assert set(result) == {1, 2, 3}
    assert result[3].n_tokens == 1_200_001 and result[3].train_tokens == 1_200_010
    assert result[1].n_tokens == 6 and abs(result[1].score - 2 * result[2].score) < 1e-9


def test_report_follows_its_formula(spark, small):
    """Counts and base scores of the registered table, from a plain count of the same texts."""
    rows = [(r.doc_id, split(r.text)) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    held_out = lambda k: crc32(str(k).encode()) % 7 == 2
    trained = Counter(w for k, words in rows if not held_out(k) for w in words)
    total, distinct = sum(trained.values()), len(trained)
    result = {r.doc_id: r for r in katz.scores_report(spark, small).collect()}
    assert set(result) == {k for k, _ in rows}
    for key, words in rows:
        r = result[key]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(key), len(words), sum(w in trained for w in words), total)
        assert abs(r.base_score - sum(log10((trained[w] + 1) / (total + 1 * (distinct + 1))) for w in words)) < 1e-6 * len(words)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert katz.score_texts(none, F.lit(True)).count() == 0
    only = katz.score_texts(spark.createDataFrame([(1, "a b", 1, "x")], SCHEMA), F.lit(False)).first()
    assert (only.n_tokens, only.n_known, only.train_tokens) == (3, 0, 0)
