"""The dashboard's country and date filters over clean lines.

Filters compare columns with literals, so over a Parquet fact table they reach the
scan as pushed filters and prune row groups. A condition that is NULL (a NULL
Country or date) drops the line, so no NULL handling wraps the comparisons; such a
wrapper would keep the predicate from being pushed down.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import midnight_literal
from tillroll.operators.cleaning import CLEAN_LINES_SQL

# The standard dashboard filter used by the dashboard queries.
STANDARD_COUNTRIES = ("United Kingdom", "France", "Germany")
STANDARD_START = dt.date(2023, 3, 1)
STANDARD_END = dt.date(2023, 9, 30)


def country_condition(countries: Sequence[str | None] | None) -> Column:
    """Country equals one of the names exactly; ``None`` means no country filter.

    An empty selection keeps nothing, NULL names match nothing, and a NULL Country
    never matches a name.
    """
    if countries is None:
        return F.lit(True)
    names = sorted({c for c in countries if c is not None})
    if not names:
        return F.lit(False)
    return F.col("Country").isin(names)


def date_condition(start: dt.date, end: dt.date, whole_end_day: bool = False) -> Column:
    """``start 00:00 <= InvoiceDate <= end 00:00`` (UTC), as the date picker compares.

    On the end day only a sale at exactly 0:00 passes, unless ``whole_end_day`` keeps
    every time before the next midnight. NULL dates never pass.
    """
    ts = F.col("InvoiceDate")
    if whole_end_day:
        upper = ts < midnight_literal(end + dt.timedelta(days=1))
    else:
        upper = ts <= midnight_literal(end)
    return (ts >= midnight_literal(start)) & upper


def filter_countries(clean: DataFrame, countries: Sequence[str | None] | None) -> DataFrame:
    """Clean lines whose Country is one of the selected names (exact text)."""
    return clean.filter(country_condition(countries))


def filter_date_range(clean: DataFrame, start: dt.date, end: dt.date, whole_end_day: bool = False) -> DataFrame:
    """Clean lines dated from the start day's midnight to the end day's midnight."""
    return clean.filter(date_condition(start, end, whole_end_day))


def filter_dashboard(
    clean: DataFrame,
    countries: Sequence[str | None] | None = STANDARD_COUNTRIES,
    start: dt.date = STANDARD_START,
    end: dt.date = STANDARD_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """The country and date filters together: the lines behind the preview, export and charts."""
    return clean.filter(country_condition(countries) & date_condition(start, end, whole_end_day))


_CLEAN_CTE = f"WITH clean AS ({CLEAN_LINES_SQL})"

# Reference SQL (DuckDB, over a view named invoice_lines) for the example filters.
FILTER_COUNTRIES_SQL = f"""{_CLEAN_CTE}
SELECT * FROM clean WHERE Country IN ('United Kingdom', 'France', 'Germany ', 'Atlantis')
"""

FILTER_DATE_RANGE_SQL = f"""{_CLEAN_CTE}
SELECT * FROM clean
WHERE InvoiceDate >= TIMESTAMP '2023-03-01 00:00:00' AND InvoiceDate <= TIMESTAMP '2023-09-30 00:00:00'
"""

# The standard dashboard filter as a view over clean lines, for the chart queries.
FILTERED_LINES_CTE = f"""{_CLEAN_CTE},
filtered AS (
  SELECT * FROM clean
  WHERE Country IN ('United Kingdom', 'France', 'Germany')
    AND InvoiceDate >= TIMESTAMP '2023-03-01 00:00:00' AND InvoiceDate <= TIMESTAMP '2023-09-30 00:00:00'
)"""

FILTER_DASHBOARD_SQL = f"""{FILTERED_LINES_CTE}
SELECT * FROM filtered
"""
