"""One function per query over a folder of Parquet tables: ``(spark, folder) -> DataFrame``.

Each reads the tables it needs from ``folder`` and returns a DataFrame over all of their
rows. Most are lazy; the stored-request, RFM, k-means, basket and recommendation queries run Spark jobs
while they are built. Queries that need delivered files, a
catalog database or a stream are built from the functions in ``plans`` and
``streaming``, which take folders and table names as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, cleaning, dashboard, demand, filters, lifetime, marts, prices, quality, recommendations, returns
from tillroll.operators import segments, sketches, spelling, stored_requests, subtotals, unusual
from tillroll.sources.tables import dashboard_requests, feed_lines, invoice_lines


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_lines(invoice_lines(spark, folder))


def _filtered(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_dashboard(_clean(spark, folder))


# Cleaning

def parse_invoice_date(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.with_parsed_date(invoice_lines(spark, folder))


def derive_month(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.with_month(invoice_lines(spark, folder))


def derive_year(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.with_year(invoice_lines(spark, folder))


def line_amount(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.with_line_amount(invoice_lines(spark, folder))


def filter_valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.valid_lines(invoice_lines(spark, folder))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def coerce_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.with_coerced_timestamp(invoice_lines(spark, folder))


# Dashboard filters and figures

def filter_countries(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_countries(_clean(spark, folder), ["United Kingdom", "France", "Germany ", "Atlantis"])


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_date_range(_clean(spark, folder), filters.STANDARD_START, filters.STANDARD_END)


def filter_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return _filtered(spark, folder)


def kpi_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_transactions(_clean(spark, folder))


def kpi_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_quantity(_clean(spark, folder))


def kpi_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_revenue(_clean(spark, folder))


def format_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.format_kpis(_clean(spark, folder))


def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.distinct_countries(_clean(spark, folder))


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.date_bounds(_clean(spark, folder))


def filtered_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.filtered_sales_by_country(_filtered(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.daily_sales(_filtered(spark, folder))


def yearly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.yearly_sales(_filtered(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_products(_filtered(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.preview_rows(_filtered(spark, folder))


# Marts and summaries

def sales_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_per_country(_clean(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.monthly_sales(_clean(spark, folder))


def customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return marts.customer_metrics(_clean(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return marts.product_performance(_clean(spark, folder))


def country_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.country_month_sales(_clean(spark, folder))


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.invoice_totals(_clean(spark, folder))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_reconciliation(_clean(spark, folder))


# Stored dashboard requests

def dashboard_request_summary(spark: SparkSession, folder: str) -> DataFrame:
    return stored_requests.request_summary(_clean(spark, folder), dashboard_requests(spark, folder))


def request_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return stored_requests.request_sales_by_country(_clean(spark, folder), dashboard_requests(spark, folder))


def request_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return stored_requests.request_top_products(_clean(spark, folder), dashboard_requests(spark, folder))


def request_country_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    return stored_requests.request_country_month_sales(_clean(spark, folder), dashboard_requests(spark, folder))


def request_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return stored_requests.request_daily_sales(_clean(spark, folder), dashboard_requests(spark, folder))


# Data quality

def duplicate_line_groups(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_line_groups(invoice_lines(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_deliveries(feed_lines(spark, folder))


def delivery_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.delivery_quality(feed_lines(spark, folder))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_column_profile(invoice_lines(spark, folder))


def stock_code_description_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stock_code_description_variants(_clean(spark, folder))


def country_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.country_spelling_variants(invoice_lines(spark, folder))


# Customers, baskets and sketches

def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return segments.cohort_retention(_clean(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return segments.rfm_scores(_clean(spark, folder))


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.kmeans_segments(_clean(spark, folder))


def frequent_item_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_item_pairs(_clean(spark, folder))


def returns_matched_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    return returns.returns_matched_to_sales(invoice_lines(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return recommendations.recommend_products(_clean(spark, folder), dt.date(2023, 10, 1))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return demand.product_demand_forecast(_clean(spark, folder), dt.date(2023, 12, 4))


def approx_distinct_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_country(_clean(spark, folder))


def approx_line_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_line_amount_quantiles(_clean(spark, folder))


def price_periods(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_periods(prices.prices_of_the_day(_clean(spark, folder)))


def unusual_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    return unusual.unusual_sales_days(_clean(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return lifetime.customer_lifetime_value(_clean(spark, folder), dt.date(2023, 10, 1))


def sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return subtotals.sales_subtotals(_clean(spark, folder))


def description_typos(spark: SparkSession, folder: str) -> DataFrame:
    return spelling.description_typos(_clean(spark, folder))
