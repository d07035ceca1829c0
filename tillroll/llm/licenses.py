"""Find out which licence each file of a source tree is under.

Around each word that licence notices use, stretches as long as a template are compared with it by the
cosine of sparse TF-IDF vectors, so other words beside a notice don't matter. Term weights come from all
files: those of usual terms go to every task, the others are looked up by a join. A file without a notice of its own inherits the licence of the nearest
directory above it that has a licence file, found by joining on its ancestor paths.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import written

#: Usual notices by SPDX identifier.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}
#: Words that notices are found by.
NOTICE = re.compile(r"licen[cs]e|hereby|redistribution", re.IGNORECASE)
TERM = re.compile(r"[^\W_]+(?:\.\d+)*")
#: Terms in at least this share of all files are usual; there are at most ``1 / USUAL`` times as many as in a file.
USUAL = 1 / 256
#: Names of files whose licence covers their directory.
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def terms(text: str) -> list[str]:
    return TERM.findall(text.lower())


def _present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a batch each term occurs in; the empty term counts all texts."""
    for batch in batches:
        found = Counter({"": batch.num_rows})
        for text in batch.column("text").to_pylist():
            found.update(set(terms(text or "")))
        yield pa.RecordBatch.from_pydict({"term": list(found), "files": list(found.values())}, pa.schema([("term", pa.string()), ("files", pa.int64())]))


def _excerpts(reach: int) -> Callable:
    """The terms up to ``reach`` before and after each notice word, in one list where they meet."""

    def around(text: str | None) -> list[list[str]]:
        if not text or not NOTICE.search(text):
            return []
        words, parts = terms(text), []
        for at in (k for k, word in enumerate(words) if NOTICE.search(word)):
            if parts and at - reach <= parts[-1][1]:
                parts[-1][1] = at + reach + 1
            else:
                parts.append([max(0, at - reach), at + reach + 1])
        return [words[a:b] for a, b in parts]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([around(text) for text in batch.column("text").to_pylist()], pa.list_(pa.list_(pa.string())))
            yield pa.RecordBatch.from_arrays([batch.column("path"), found], names=["path", "excerpts"])

    return cut


def _best(templates: dict[str, list[str]], usual: dict[str, int], total: int, least: float) -> Callable:
    """The template most like a stretch of its length that holds a notice word."""

    def vector(words: tuple[str, ...], files: dict[str, int]) -> dict[str, float]:
        weights = {t: n * (log((1 + total) / (1 + (usual.get(t) or files.get(t, 0)))) + 1) for t, n in Counter(words).items()}
        norm = sqrt(sum(w * w for w in weights.values())) or 1.0
        return {t: w / norm for t, w in weights.items()}

    known: dict[int, list[tuple[str, dict[str, float]]]] = {}
    for name, texts in sorted(templates.items()):
        for text in texts:
            known.setdefault(len(terms(text)), []).append((name, vector(tuple(terms(text)), {})))

    def match(excerpts: list[list[str]], files: dict[str, int]) -> tuple[str | None, float]:
        best = (0.0, None)
        for size, same in known.items():
            stretches = {
                tuple(words[a : a + size]): None
                for words in excerpts
                for at in (k for k, word in enumerate(words) if NOTICE.search(word))
                for a in range(max(0, at - size + 1), max(0, min(at, len(words) - size)) + 1)
            }
            for stretch in stretches:
                found = vector(stretch, files)
                for name, template in same:
                    best = max(best, (sum(w * found.get(t, 0.0) for t, w in template.items()), name), key=lambda x: x[0])
        return (best[1], min(best[0], 1.0)) if best[0] >= least else (None, min(best[0], 1.0))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("excerpts").to_pylist(), batch.column("files").to_pylist())
            names, scores = zip(*(match(excerpts, dict(files or [])) for excerpts, files in rows)) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["path", "own", "score"])

    return scan


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.6) -> DataFrame:
    """``path``, ``license``, ``score`` and ``origin`` of each file in ``files`` (``path``, ``text``).

    ``score`` is the similarity of the file's best notice; under ``least`` the file has none of its own.
    ``origin`` is the path that the licence comes from: the file itself, or the licence file in the
    nearest directory above (the most similar one, then the first by name), or null without any.
    Null and empty texts have no notice; a file with a null path can't inherit.
    """
    files = files.select(F.col("path").cast("string").alias("path"), "text")
    vocabulary = {t for texts in templates.values() for text in texts for t in terms(text)}
    reach = max((len(terms(text)) for texts in templates.values() for text in texts), default=1) - 1
    counts = files.select("text").mapInArrow(_present, "term string, files long").groupBy("term").agg(F.sum("files").alias("files"))
    counts = written(counts, "term-files")
    total = (counts.where("term = ''").first() or ("", 0))[1]
    is_usual = (F.col("files") >= F.lit(USUAL * total)) | F.col("term").isin(*vocabulary)
    usual = {r[0]: r[1] for r in counts.where(is_usual).collect()}

    excerpts = files.mapInArrow(_excerpts(reach), "path string, excerpts array<array<string>>")
    excerpts = written(excerpts.withColumn("row", F.monotonically_increasing_id()), "excerpts")
    around = excerpts.select("row", F.explode(F.array_distinct(F.flatten("excerpts"))).alias("term"))
    around = around.join(F.broadcast(counts.where(is_usual).select("term")), "term", "left_anti").join(counts.where(~is_usual), "term")
    around = around.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("term", "files"))).alias("files"))
    found = excerpts.join(around, "row", "left").select("path", "excerpts", "files")
    found = written(found.mapInArrow(_best(templates, usual, total, least), "path string, own string, score double"), "notices")

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    covers = found.where(F.col("own").isNotNull() & F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("folder"))
    covers = covers.agg(F.min_by(F.struct("own", "path"), F.struct(-F.col("score"), F.col("path"))).alias("cover"))
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    inheriting = found.where(F.col("own").isNull() & F.col("path").isNotNull()).select("path").distinct()
    inherited = inheriting.select("path", F.posexplode(above).alias("depth", "folder")).join(covers, "folder")
    inherited = inherited.groupBy("path").agg(F.max_by("cover", "depth").alias("cover"))
    result = found.join(inherited, "path", "left")
    return result.select(
        "path", F.coalesce("own", "cover.own").alias("license"), "score", F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("cover.path")).alias("origin")
    )
