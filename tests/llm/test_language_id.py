"""Language identification: gradients, held-out accuracy and odd texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import language_id as li

SCHEMA = "doc_id long, text string, lang string, score string"
#: Invented languages: words of a few syllables each.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ei", "nd", "er"], "cc": ["ção", "que", "lh", "os"]}


def made_up_rows(count):
    rng = random.Random(6)
    rows = []
    for k in range(count):
        lang = rng.choice(list(SYLLABLES))
        word = lambda: "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        rows.append((k, " ".join(word() for _ in range(rng.choice([3, 40, 700]))), lang, "x"))
    return rows


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = li.ByteNetwork(["a", "b", "c"])
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    windows, labels = rng.integers(0, 9, (5, 20)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    loss = lambda: -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()
    for name, gradient in network.gradients(windows, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        low, kept = [], network.weights[name][at]
        for change in (-1e-6, 1e-6):
            network.weights[name][at] = kept + change
            low.append(loss())
        network.weights[name][at] = kept
        assert abs((low[1] - low[0]) / 2e-6 - gradient[at]) < 1e-5


def test_held_out_accuracy_and_odd_texts(spark):
    rows = made_up_rows(700)
    odd = [(1000, None, "aa", "x"), (1001, "", None, "x"), (1002, "12 !? \n", "bb", "x"), (1003, "ß", "cc", "x"), (1003, "ß", "cc", "x")]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    result = li.identify(docs, docs.where(~li.held_out(docs["doc_id"]))).withColumn("held", li.held_out(F.col("doc_id"))).collect()
    assert len(result) == len(rows) + len(odd)
    unseen = [r for r in result if r.held and r.doc_id < 1000]
    assert len(unseen) > 100 and sum(r.lang == r.lang_pred for r in unseen) > 0.97 * len(unseen)
    assert {r.doc_id: (r.lang_pred, r.score) for r in result if 1000 <= r.doc_id < 1003} == dict.fromkeys([1000, 1001, 1002], ("und", 0.0))
    assert all(0 < r.score <= 1 for r in result if r.lang_pred != "und")


def test_nothing_labelled_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "abc", None, "x")], SCHEMA)
    assert li.identify(docs, docs).first().lang_pred == "und"
    assert li.identify(docs.where("doc_id > 1"), spark.createDataFrame(made_up_rows(30), SCHEMA)).count() == 0


def test_long_text_is_read_whole():
    text = np.frombuffer(b"ab" * 1000 + b"c" * 7, np.uint8)
    windows, text_of = li.cut(text, np.array([0, 3, 3, len(text)]))
    assert text_of.tolist() == [0] + [2] * 8 and windows[0, :4].tolist() == [97, 98, 97, 0]
    assert windows[-1].tobytes() == text[-li.WINDOW :].tobytes()
