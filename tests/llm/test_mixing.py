"""Source targets and repetition against a plain computation."""

from __future__ import annotations

from collections import Counter

from tillroll.llm.mixing import mixed, source_targets, with_copies, word_count

SCHEMA = "doc_id long, text string, source string, size int, target string"


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: n % 3 + 1 for n, s in enumerate(order)}
    target, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * share > 3 * sizes[s]}
        if not full:
            return target | {s: weight[s] * share for s in open_}
        target |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    return target


def repeats_by_source(docs):
    sized = docs.withColumn("size", word_count(docs["text"]))
    targets = source_targets(sized.groupBy("source").agg({"size": "sum"}).withColumnRenamed("sum(size)", "source_size"))
    return with_copies(sized, targets)


def test_targets_and_copies(spark):
    counts = {"a": 3000, "b": 10, "é": 700, "z": 40, None: 300, "empty": 0}
    rows = []
    for source, n in counts.items():
        rows += [(len(rows) + k, "one  two\nthree" if source != "empty" else None, source, 1, "x") for k in range(max(n, 1))]
    result = repeats_by_source(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(result) == len(rows)
    targets = plain_targets({s: 3 * n for s, n in counts.items()})
    taken = Counter()
    for r in result:
        assert abs(r.target - targets[r.source]) < 1e-6 and r.size == (0 if r.source == "empty" else 3)
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.1 * target + 60
    mix = Counter(r.doc_id for r in mixed(spark.createDataFrame(rows, SCHEMA)).collect())
    assert mix == Counter({r.doc_id: r.copies for r in result if r.copies})
    again = repeats_by_source(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in result)


def test_empty_table(spark):
    assert repeats_by_source(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixed(spark.createDataFrame([], SCHEMA)).columns == ["doc_id", "text", "source", "size", "target"]
