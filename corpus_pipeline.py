"""From a table of raw documents to packed training sequences, in five stages.

Each stage works on everything its predecessor kept, written as Parquet and read again:

1. ``language_id`` drops documents without a recognisable language (null, or not one letter);
2. ``near_duplicates`` keeps one document of each group of near-copies;
3. ``repeated_passages`` cuts byte strings of 100 or more that already occurred earlier;
4. ``source_mix`` repeats or thins out documents so that sources reach their target weights;
5. ``packing`` places their tokens in sequences of 1,024.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language_id, mixing, packing, simhash, suffix_dedup
from tillroll.llm.common import set_aside, written


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language could be told; learned from their own labels."""
    labelled = docs.where(~language_id.held_out(F.col("doc_id")))
    rows = set_aside(docs, "doc_id", "text")
    known = language_id.identify(rows, labelled).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return known.select(*rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.without_near_duplicates(docs, shingle=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return suffix_dedup.without_repeats(docs, length=100)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The last stage: one row for each piece of a document, with its token ids and place."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
