"""Sketches estimate overlap, and edited copies follow their definition."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, sketch string, next_text string"


def test_estimates_are_near_the_truth(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**9)}" for _ in range(24_000)]
    rows = [(" ".join(words[:12_000]), " ".join(words[6_000:18_000])), (" ".join(words[:2_000]), " ".join(words)), ("", None), ("a b", "a  b"), ("a b", "b a")]
    table = spark.createDataFrame(rows, "a string, b string").select(*(fp.sketch(F.coalesce(c, F.lit(""))).alias(c) for c in "ab"))
    found = table.select(fp.resemblance(F.col("a"), F.col("b")).alias("r"), fp.containment(F.col("a"), F.col("b")).alias("c"), F.size("a.hashes").alias("n")).collect()
    assert abs(found[0].r - 1 / 3) < 0.05 and abs(found[0].c - 0.5) < 0.05 and 1200 < found[0].n < 1800
    assert found[1].c > 0.98 and found[1].r < 0.12
    assert [x.r for x in found[2:]] == [1.0, 1.0, 0.0]


def test_parts_merge_and_excerpts_are_contained(spark):
    rng = random.Random(6)
    words = [f"w{rng.randrange(10**9)}" for _ in range(3_000)]
    text = " ".join(words)
    rows = [(" ".join(words[k : k + 6]), text) for k in range(0, 2_000, 10)] + [(" ".join(words[:1_500]), " ".join(words[1_496:]))]
    table = spark.createDataFrame(rows, "a string, b string").select(*(fp.sketch(F.col(c)).alias(c) for c in "ab"), fp.sketch(F.lit(text)).alias("whole"))
    *excerpts, halves = table.select(fp.containment(F.col("a"), F.col("b")).alias("c"), fp.merged(F.col("a"), F.col("b")).alias("m"), "whole").collect()
    assert {r.c for r in excerpts} == {1.0, None}
    assert halves.m == halves.whole and len(halves.whole.hashes) > 200


def test_long_text_and_repeated_rows(spark):
    long = " ".join(f"w{k}" for k in range(150_000))
    rows = [(3, long, "", ""), (1, "a b", "", ""), (1, "a b", "", "")]
    found = fp.edited_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.id for r in found) == [1, 1, 3] and max(len(r.sketch.hashes) for r in found) > 15_000


def test_edited_copies(spark):
    rng = random.Random(4)
    rows = [(k * k, rng.choice(["", None, "é" * rng.randrange(9), "some made up text %d" % k, "x y z " * 50])) for k in range(60)]
    result = {r.id: r for r in fp.edited_copies(spark.createDataFrame([(k, t, "", "") for k, t in rows], SCHEMA)).collect()}
    assert len(result) == len(rows)
    for n, (key, text) in enumerate(rows):
        text, following = text or "", rows[n - 1][1] or ""
        half = len(text) // 2
        assert result[key].edited == text[: len(text) - half] + following[:half]
        assert result[key].n_chars == len(text)
        if text == following:
            assert result[key].sketch == result[key].next_sketch


def test_one_document_and_none(spark):
    assert fp.edited_copies(spark.createDataFrame([(5, "abcd", "", "")], SCHEMA)).first().edited == "abab"
    assert fp.edited_copies(spark.createDataFrame([], SCHEMA)).count() == 0
