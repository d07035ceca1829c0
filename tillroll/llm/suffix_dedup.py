"""Byte-level deduplication: drop every stretch of bytes that already occurred earlier.

Suffixes are not sorted: windows of ``length`` bytes are grouped by their least-hashed gram and
compared by hashes (:mod:`tillroll.llm.repeats`). Each group of equal ones keeps its earliest member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_table, texts
from tillroll.llm.repeats import Windows, with_spans

SEED_BYTES = 24


def _without(key: int, text: bytes, spans: list[tuple[int, int]]) -> tuple:
    kept, at = [], 0
    for start, stop in spans:
        kept.append(text[at:start])
        at = stop
    return key, len(text), b"".join([*kept, text[at:]]), [{"start": a, "stop": b} for a, b in spans]


def _valid(key: int, text: bytes, spans: list[tuple[int, int]]) -> tuple:
    return key, _without(key, text, spans)[2].decode(errors="ignore")


def drop_repeated_bytes(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a text with a smaller id, or before in the same text; strings are judged on the
    input, never across texts. Returns ``id``, ``n_bytes``, ``kept`` (binary: a cut may split a
    character) and ``removed``, the maximal removed (start, stop) stretches. Null texts are empty,
    rows without an id are left out, rows with the same id and text count as one text.
    """
    windows = Windows(length, min(SEED_BYTES, length), words=False, across=False)
    return with_spans(texts(docs, id_column, text_column), windows, _without, "id long, n_bytes long, kept binary, removed array<struct<start:long,stop:long>>")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """The same documents and columns, with ``text`` cut as in :func:`drop_repeated_bytes`.

    What a cut leaves of a split character goes too, and ``n_chars`` is counted anew. Documents whose
    text is all repeated stay with an empty one; of rows that share an id one stays.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    beside = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct(*(others or [F.lit(0)])).alias("other")).dropDuplicates(["id"])
    once = texts(docs).dropDuplicates(["id"])
    windows = Windows(length, min(SEED_BYTES, length), words=False, across=False)
    result = with_spans(once, windows, _valid, "id long, text string", beside)
    columns = {"doc_id": F.col("id").cast(docs.schema["doc_id"].dataType), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return result.select(*[columns.get(c, F.col("other")[c]).alias(c) for c in docs.columns])


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """What deduplicating all documents at 100 bytes removes from each, and a digest of what stays."""
    result = drop_repeated_bytes(read_table(spark, folder, "documents"))
    return result.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
