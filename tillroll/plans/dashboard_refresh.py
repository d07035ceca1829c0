"""Serve the whole sales dashboard for one filter choice.

A refresh builds every panel from the clean lines: the headline figures and date bounds (one
aggregate over all lines), the country choices, the five-line preview, the CSV export of the filtered
lines and the four charts. The three revenue charts share one aggregate by country and day. Filters
reach the Parquet scan, only chart-sized results leave the executors, and the export is written by
the executors in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.functions.money import as_double, format_count, format_euro, unrounded_amount
from tillroll.operators import dashboard
from tillroll.operators.filters import STANDARD_COUNTRIES, STANDARD_END, STANDARD_START, filter_dashboard
from tillroll.plans.export import export_csv

#: How times are written, in any session time zone.
UTC_TEXT = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss", "ignoreNullFields": "false"}


@dataclass
class DashboardView:
    """The DataFrames behind one dashboard view."""

    headline: DataFrame
    countries: DataFrame
    preview: DataFrame
    sales_by_country: DataFrame
    top_products: DataFrame
    daily_sales: DataFrame
    yearly_sales: DataFrame
    filtered: DataFrame

    def panels(self) -> DataFrame:
        """All panels as one tidy table: Panel, Label, Value (numbers) and Text.

        A preview row's Text is the whole line as JSON; times are in UTC.
        """

        def row(panel: str, label: Column, value: Column | None = None, text: Column | None = None) -> list[Column]:
            value = F.lit(None) if value is None else value
            text = F.lit(None) if text is None else text
            return [
                F.lit(panel).alias("Panel"), label.cast("string").alias("Label"),
                value.cast("double").alias("Value"), text.cast("string").alias("Text"),
            ]

        def time(name: str) -> Column:
            return F.when(F.col(name).isNotNull(), F.to_csv(F.struct(name), {**UTC_TEXT, "quote": ""}))

        figures = [
            F.struct(*row("kpi", F.lit("TotalTransactions"), F.col("TotalTransactions"))),
            F.struct(*row("kpi", F.lit("TotalQuantity"), F.col("TotalQuantity"))),
            F.struct(*row("kpi", F.lit("TotalRevenue"), F.col("TotalRevenue"))),
            F.struct(*row("kpi_text", F.lit("Quantity"), text=format_count(F.col("TotalQuantity")))),
            F.struct(*row("kpi_text", F.lit("Revenue"), text=format_euro(F.col("TotalRevenue")))),
            F.struct(*row("date_bounds", F.lit("MinDate"), text=time("MinDate"))),
            F.struct(*row("date_bounds", F.lit("MaxDate"), text=time("MaxDate"))),
        ]
        parts = [
            self.headline.select(F.inline(F.array(*figures))),
            self.countries.select(*row("country_choice", F.col("Country"))),
            self.preview.select(*row("preview", F.col("InvoiceNo"), F.col("TotalAmount"), F.to_json(F.struct("*"), UTC_TEXT))),
            self.sales_by_country.select(*row("sales_by_country", F.col("Country"), F.col("TotalAmount"))),
            self.top_products.select(*row("top_products", F.col("Description"), F.col("Quantity"))),
            self.daily_sales.select(*row("daily_sales", F.col("InvoiceDay"), F.col("TotalAmount"))),
            self.yearly_sales.select(*row("yearly_sales", F.col("Year"), F.col("TotalAmount"))),
        ]
        return reduce(DataFrame.union, parts)


def build_view(
    clean: DataFrame,
    countries: Sequence[str | None] | None = STANDARD_COUNTRIES,
    start: dt.date = STANDARD_START,
    end: dt.date = STANDARD_END,
) -> DashboardView:
    """Every panel of the dashboard for one filter choice, as lazy DataFrames."""
    filtered = filter_dashboard(clean, countries, start, end)
    revenue = F.sum(unrounded_amount(F.col("Quantity"), F.col("UnitPrice")))
    cells = filtered.groupBy("Country", "Year", utc_date(F.col("InvoiceDate")).alias("InvoiceDay"))
    cells = cells.agg(F.sum("TotalAmount").alias("TotalAmount"))
    total = as_double(F.sum("TotalAmount")).alias("TotalAmount")
    return DashboardView(
        headline=clean.agg(
            F.count(F.lit(1)).alias("TotalTransactions"),
            F.coalesce(F.sum("Quantity"), F.lit(0)).cast("long").alias("TotalQuantity"),
            as_double(F.coalesce(revenue, F.lit(0))).alias("TotalRevenue"),
            F.min("InvoiceDate").alias("MinDate"),
            F.max("InvoiceDate").alias("MaxDate"),
        ),
        countries=dashboard.distinct_countries(clean),
        preview=dashboard.preview_rows(filtered),
        sales_by_country=cells.groupBy("Country").agg(total),
        top_products=dashboard.top_products(filtered),
        daily_sales=cells.groupBy("InvoiceDay").agg(total),
        yearly_sales=cells.groupBy("Year").agg(total),
        filtered=filtered,
    )


def refresh_dashboard(
    clean: DataFrame,
    export_folder: str,
    countries: Sequence[str | None] | None = STANDARD_COUNTRIES,
    start: dt.date = STANDARD_START,
    end: dt.date = STANDARD_END,
) -> DataFrame:
    """Write the CSV export for the filter choice and return all panels as one tidy table."""
    view = build_view(clean, countries, start, end)
    export_csv(view.filtered, export_folder)
    return view.panels()
