"""Frequent stock-code pairs for cross-selling (market-basket analysis).

A basket is the set of distinct stock codes on one invoice. A pair is frequent when
it appears together in at least ``max(min_baskets, ceil(min_share * B))`` of the B
baskets. The plan follows Apriori's pruning and counts co-occurrence per partition:

1. Distinct (invoice, code) memberships: a shuffle on both columns, so even an
   invoice holding a large share of all lines is spread over many tasks.
2. Codes in at least the threshold of baskets. A pair can only be frequent if both
   codes are, and the number of frequent codes is at most (memberships / threshold),
   i.e. at most ``1 / min_share`` times the average basket size, independent of the
   number of baskets; its measured count decides whether it is broadcast.
3. Memberships of frequent codes are clustered by invoice, and each task counts the
   pairs of its baskets into a local table keyed by pair (NumPy inside the task).
   Only those per-task partial counts, at most one row per distinct pair, leave the
   task; no pair rows per basket are ever produced as Spark rows.
4. Partial counts are summed by pair and thresholded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CLEAN_LINES_SQL

# Frequent-code tables up to this many rows are broadcast to the membership join.
BROADCAST_CODES_LIMIT = 200_000


def _count_pairs(items: np.ndarray, baskets: np.ndarray, num_codes: int) -> tuple[np.ndarray, np.ndarray]:
    """Count code pairs (a < b) over complete baskets; items are sorted within each basket."""
    if len(items) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    change = np.flatnonzero(baskets[1:] != baskets[:-1]) + 1
    starts = np.concatenate(([0], change))
    sizes = np.diff(np.concatenate((starts, [len(items)])))
    keys, counts = [], []
    for size in np.unique(sizes):
        if size < 2:
            continue
        chosen = starts[sizes == size]
        matrix = items[chosen[:, None] + np.arange(size)]
        upper_a, upper_b = np.triu_indices(size, 1)
        pair_keys = matrix[:, upper_a].astype(np.int64) * num_codes + matrix[:, upper_b]
        uniq, cnt = np.unique(pair_keys.ravel(), return_counts=True)
        keys.append(uniq)
        counts.append(cnt)
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(keys), np.concatenate(counts).astype(np.int64)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One count for each distinct pair."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)


def _pair_counter(num_codes: int):
    """Counts pairs over all batches of a task, holding at most about three entries per distinct pair and a batch."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key_parts, count_parts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        carry_baskets = np.empty(0, dtype=object)
        carry_items = np.empty(0, dtype=np.int64)
        for batch in batches:
            baskets = np.concatenate((carry_baskets, batch["InvoiceNo"].to_numpy(dtype=object)))
            items = np.concatenate((carry_items, batch["code_index"].to_numpy(dtype=np.int64)))
            if len(baskets) == 0:
                continue
            # The last basket may continue in the next batch; hold it back.
            tail = len(baskets) - 1
            while tail > 0 and baskets[tail - 1] == baskets[-1]:
                tail -= 1
            keys, counts = _count_pairs(items[:tail], baskets[:tail], num_codes)
            key_parts.append(keys)
            count_parts.append(counts)
            if sum(map(len, key_parts[1:])) > len(key_parts[0]):
                key_parts, count_parts = ([part] for part in _summed(key_parts, count_parts))
            carry_baskets, carry_items = baskets[tail:], items[tail:]
        keys, counts = _count_pairs(carry_items, carry_baskets, num_codes)
        key_parts.append(keys)
        count_parts.append(counts)
        uniq, summed = _summed(key_parts, count_parts)
        if len(uniq):
            yield pd.DataFrame({"a": uniq // num_codes, "b": uniq % num_codes, "n": summed})

    return count


def frequent_item_pairs(clean: DataFrame, min_share: float = 0.005, min_baskets: int = 2) -> DataFrame:
    """Unordered pairs of distinct stock codes (CodeA < CodeB) found together in many baskets."""
    memberships = (
        clean.filter(F.col("InvoiceNo").isNotNull() & F.col("StockCode").isNotNull())
        .select("InvoiceNo", "StockCode")
        .distinct()
        .checkpoint(eager=True)
    )
    code_counts = memberships.groupBy("StockCode").agg(F.count(F.lit(1)).alias("baskets"))
    totals = memberships.agg(F.count_distinct("InvoiceNo").alias("B")).first()
    num_baskets = int(totals["B"])
    threshold = max(min_baskets, math.ceil(min_share * num_baskets))

    frequent = code_counts.filter(F.col("baskets") >= threshold).select("StockCode")
    index = frequent.select(
        "StockCode", (F.row_number().over(Window.orderBy("StockCode")) - 1).cast("long").alias("code_index")
    ).checkpoint(eager=True)
    num_codes = index.count()
    if num_codes < 2:
        schema = "CodeA string, CodeB string, Baskets bigint, Support double"
        return clean.sparkSession.createDataFrame([], schema)
    codes = F.broadcast(index) if num_codes <= BROADCAST_CODES_LIMIT else index

    clustered = (
        memberships.join(codes, on="StockCode")
        .select("InvoiceNo", "code_index")
        .repartition("InvoiceNo")
        .sortWithinPartitions("InvoiceNo", "code_index")
    )
    partial = clustered.mapInPandas(_pair_counter(num_codes), "a long, b long, n long")
    pairs = partial.groupBy("a", "b").agg(F.sum("n").alias("Baskets")).filter(F.col("Baskets") >= threshold)
    names_a = codes.select(F.col("code_index").alias("a"), F.col("StockCode").alias("CodeA"))
    names_b = codes.select(F.col("code_index").alias("b"), F.col("StockCode").alias("CodeB"))
    return (
        pairs.join(names_a, on="a")
        .join(names_b, on="b")
        .select(
            "CodeA",
            "CodeB",
            F.col("Baskets").cast("long").alias("Baskets"),
            (F.col("Baskets") / F.lit(float(num_baskets))).alias("Support"),
        )
    )


# Reference SQL (DuckDB, over a view named invoice_lines): a direct self-join of baskets.
FREQUENT_ITEM_PAIRS_SQL = f"""WITH clean AS ({CLEAN_LINES_SQL}),
m AS (SELECT DISTINCT InvoiceNo, StockCode FROM clean WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL),
b AS (SELECT count(DISTINCT InvoiceNo) AS B FROM m),
p AS (
  SELECT x.StockCode AS CodeA, y.StockCode AS CodeB, count(*) AS Baskets
  FROM m x JOIN m y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode
  GROUP BY 1, 2
)
SELECT CodeA, CodeB, CAST(Baskets AS BIGINT) AS Baskets, Baskets / (SELECT B FROM b) AS Support
FROM p WHERE Baskets >= greatest(2, ceil(0.005 * (SELECT B FROM b)))
"""
