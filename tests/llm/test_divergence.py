"""The audit of sources against plain counting with Python's whole numbers."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tillroll.llm import divergence
from tillroll.llm.divergence import divergence_report

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def audited(rows, least=3, top=200):
    """(lang, source, part, item) -> (value, rank) by the definition."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        counts[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    result = {}
    for lang, held in holders.items():
        kept = sorted(w for w, n in held.items() if n >= least)
        sources = [s for l, s in counts if l == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 1_000_000_000 * (count[w] + 1) // (total + len(kept)) for w in kept}

        share = {s: shares(counts[lang, s]) for s in sources}
        q = shares(whole)
        excess = lambda p, q: (p - q) * (p - q) // q
        for s in sources:
            pairs = [(-sum(excess(share[s][w], share[o][w]) for w in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-excess(share[s][w], q[w]), w.encode(), w) for w in kept if counts[lang, s][w] and share[s][w] > q[w]]
            for part, found in (("pair", pairs), ("term", terms)):
                for rank, (value, _, item) in enumerate(sorted(found), 1):
                    if part == "pair" or rank <= top:
                        result[lang, s, part, item] = (-value, rank)
    return result


def collected(df):
    rows = df.collect()
    found = {(r.lang, r.source, r.part, r.item): (r.value, r.rank) for r in rows}
    assert len(found) == len(rows)
    return found


def test_made_up_sources(spark):
    rng = random.Random(4)
    words = ["Été", "ÉTÉ", "Word", "word", "日本", "x1y", "don't", "\U0001d49c", *(chr(97 + k) * 2 for k in range(26)), *(f"ü{chr(97 + k)}" for k in range(20))]
    rows = []
    for k in range(200):
        lang, source = rng.choice(["en", "de", None, ""]), rng.choice(["web", "books", None, "", "Books"])
        own = words if source == "web" else words[: 10 + len(source or "") * 5]
        rows.append((" ".join(rng.choice(own) for _ in range(rng.randint(0, 60))), lang, source))
    rows += [(None, "en", "silent"), ("12 34", "numbers", "a"), (None, "numbers", "b"), ("once", "fr", "a"), *[("same text", "it", "one")] * 4]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string")
    assert collected(divergence.divergence(docs, top=12)) == audited(rows, top=12)


def test_report_over_the_documents(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("text", "lang", "source").collect()]
    assert collected(divergence_report(spark, small)) == audited(rows)


def test_huge_counts_stay_exact(spark):
    from pyspark.sql import functions as F

    n, total, kept = 987_654_321_987, 5_000_000_000_321, 77
    row = spark.range(1).select(divergence.share(F.lit(n), F.lit(total), F.lit(kept)).alias("p")).first()
    assert row.p == 1 + 1_000_000_000 * (n + 1) // (total + kept)


def test_very_long_text_and_empty_table(spark):
    schema = "text string, lang string, source string"
    assert divergence.divergence(spark.createDataFrame([], schema)).count() == 0
    rows = [("long text " * 200_000, "en", "a"), ("long", "en", "b"), ("long text", "en", "b"), ("text", "en", "b")]
    assert collected(divergence.divergence(spark.createDataFrame(rows, schema))) == audited(rows)


def test_memory_of_a_task_does_not_follow_its_batch():
    codes = np.random.default_rng(3).integers(97, 123, (3_000_000, 8), dtype=np.uint8)  # made-up words of seven letters
    codes[:, 7] = 32
    texts = [t.tobytes().decode() for t in codes.reshape(10_000, -1)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * len(texts), "source": ["a", "b"] * (len(texts) // 2)})
    tracemalloc.start()
    counted = sum(sum(found.column("n").to_pylist()) for found in divergence._vectors(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 3_000_000
    assert peak < 300 << 20
