"""The corpus pipeline on a small invented corpus, stage by stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    passage = text(60)
    rows = [(k, text(120), "xx", f"s{k % 3}", 1) for k in range(60)]
    rows += [(100, rows[5][1], "xx", "s0", 1), (101, rows[5][1] + " end", None, None, None), (102, None, "xx", "s1", 0), (103, "...", "xx", "s1", 3)]
    rows += [(200 + k, f"{text(80)} {passage} {text(80)}", "xx", "s2", 1) for k in range(4)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        path = f"{folder}/{name}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = docs
    return passage, folder, kept


def test_decisions_take_effect(stages):
    passage, _, kept = stages
    ids = {name: {r.doc_id for r in docs.collect()} for name, docs in kept.items() if "doc_id" in docs.columns}
    assert {102, 103}.isdisjoint(ids["language_id"]) and len(ids["language_id"]) == 66
    assert ids["near_duplicates"] == ids["language_id"] - {100, 101}
    holders = [r.doc_id for r in kept["repeated_passages"].where(f"text like '%{passage}%'").collect()]
    assert holders == [200] and ids["repeated_passages"] == ids["near_duplicates"]
    assert all(kept[k].columns == kept["language_id"].columns for k in list(kept)[:-1])
    assert {r[0] for r in kept["source_mix"].groupBy("doc_id").count().select("count").collect()} <= {1, 2, 3}
    assert kept["packing"].where("piece = 0").count() == kept["source_mix"].count()
    assert ids["packing"] == ids["source_mix"] and not kept["packing"].where("size(tokens) != length").count()


def test_run_equals_the_stages(spark, stages):
    _, folder, kept = stages
    assert corpus_pipeline.run(spark, folder).count() == kept["packing"].count()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_own_columns_keep_their_values(spark, tmp_path):
    names = ["n", "score", "lang_pred", "target", "source_size", "copies", "id", "row", "component"]
    rows = [(k, " ".join(f"w{k}x{j}" for j in range(30)), "xx", f"s{k % 3}", 1, *[f"{c}{k}" for c in names]) for k in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {c} string" for c in names))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        before, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert docs.columns == before
        docs.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    kept = docs.collect()
    assert kept and all(r[c] == f"{c}{r.doc_id}" for r in kept for c in names)
