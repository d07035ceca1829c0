"""Substring deduplication by seed and extend: drop word passages that an earlier document has.

Documents are joined on winnowed anchors (the seeds of :mod:`tillroll.llm.repeats`: the
least-hashed gram of every window). Matches are then extended to both sides of the anchor as far
as the word sequence stays the same, and the maximal repeats of at least ``length`` words are cut.
Extension works on all documents that share an anchor together, so groups of copies never turn
into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_table, texts
from tillroll.llm.repeats import Windows, with_spans

ANCHOR_WORDS = 4


def _without(key: int, text: bytes, spans: list[tuple[int, int]]) -> tuple:
    words = text.split()
    total = len(words)
    for start, stop in reversed(spans):
        del words[start:stop]
    return key, total, total - len(words), b" ".join(words).decode()


def drop_repeated_passages(docs: DataFrame, length: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each word covered by ``length`` words in a row that also stand in a document with a smaller id.

    Words are runs of anything but ASCII white space, compared as written; passages are judged on the
    input. Returns ``id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by single
    spaces. Null texts have no words, rows without an id are left out, repeats inside one document stay.
    """
    windows = Windows(length, min(ANCHOR_WORDS, length), words=True, across=True)
    return with_spans(texts(docs, id_column, text_column), windows, _without, "id long, n_words long, n_removed long, kept string")


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """What deduplicating all documents at 13 words removes from each, and a digest of what stays."""
    result = drop_repeated_passages(read_table(spark, folder, "documents"))
    return result.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
