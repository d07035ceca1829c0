"""Column-name helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def strip_qualifiers(df: DataFrame) -> DataFrame:
    """Keep the part of each column name after its last dot (``t.invoiceno`` -> ``invoiceno``).

    Warehouse clients often return table-qualified names; values are untouched and a
    name without a dot stays as it is.
    """
    return df.toDF(*[name.split(".")[-1] for name in df.columns])
