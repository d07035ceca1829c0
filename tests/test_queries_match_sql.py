"""Every query with reference SQL returns what that SQL returns, on the smallest tables and the odd ones."""

from __future__ import annotations

import pytest
from compare import assert_same

from tillroll import jobs
from tillroll.operators import baskets, cleaning, dashboard, demand, filters, marts, prices, quality, returns, segments, stored_requests, subtotals, unusual

# (query, reference SQL, whether row order is part of the answer)
CASES = {
    "parse_invoice_date": (jobs.parse_invoice_date, cleaning.PARSED_INVOICE_DATE_SQL, False),
    "derive_month": (jobs.derive_month, cleaning.MONTH_OF_INVOICE_SQL, False),
    "derive_year": (jobs.derive_year, cleaning.YEAR_OF_INVOICE_SQL, False),
    "line_amount": (jobs.line_amount, cleaning.LINE_AMOUNT_SQL, False),
    "filter_valid_lines": (jobs.filter_valid_lines, cleaning.VALID_LINES_SQL, False),
    "clean_lines": (jobs.clean_lines, cleaning.CLEAN_LINES_SQL, False),
    "coerce_timestamp": (jobs.coerce_timestamp, cleaning.COERCED_TIMESTAMP_SQL, False),
    "filter_countries": (jobs.filter_countries, filters.FILTER_COUNTRIES_SQL, False),
    "filter_date_range": (jobs.filter_date_range, filters.FILTER_DATE_RANGE_SQL, False),
    "filter_dashboard": (jobs.filter_dashboard, filters.FILTER_DASHBOARD_SQL, False),
    "kpi_transactions": (jobs.kpi_transactions, dashboard.KPI_TRANSACTIONS_SQL, False),
    "kpi_quantity": (jobs.kpi_quantity, dashboard.KPI_QUANTITY_SQL, False),
    "kpi_revenue": (jobs.kpi_revenue, dashboard.KPI_REVENUE_SQL, False),
    "format_kpis": (jobs.format_kpis, dashboard.FORMAT_KPIS_SQL, False),
    "distinct_countries": (jobs.distinct_countries, dashboard.DISTINCT_COUNTRIES_SQL, False),
    "date_bounds": (jobs.date_bounds, dashboard.DATE_BOUNDS_SQL, False),
    "filtered_sales_by_country": (jobs.filtered_sales_by_country, dashboard.FILTERED_SALES_BY_COUNTRY_SQL, True),
    "daily_sales": (jobs.daily_sales, dashboard.DAILY_SALES_SQL, True),
    "yearly_sales": (jobs.yearly_sales, dashboard.YEARLY_SALES_SQL, True),
    "top_products": (jobs.top_products, dashboard.TOP_PRODUCTS_SQL, True),
    "preview_rows": (jobs.preview_rows, dashboard.PREVIEW_ROWS_SQL, True),
    "sales_per_country": (jobs.sales_per_country, marts.SALES_PER_COUNTRY_SQL, True),
    "monthly_sales": (jobs.monthly_sales, marts.MONTHLY_SALES_SQL, True),
    "customer_metrics": (jobs.customer_metrics, marts.CUSTOMER_METRICS_SQL, False),
    "product_performance": (jobs.product_performance, marts.PRODUCT_PERFORMANCE_SQL, True),
    "country_month_sales": (jobs.country_month_sales, marts.COUNTRY_MONTH_SALES_SQL, False),
    "invoice_totals": (jobs.invoice_totals, marts.INVOICE_TOTALS_SQL, False),
    "mart_reconciliation": (jobs.mart_reconciliation, marts.MART_RECONCILIATION_SQL, False),
    "dashboard_request_summary": (jobs.dashboard_request_summary, stored_requests.REQUEST_SUMMARY_SQL, False),
    "request_sales_by_country": (jobs.request_sales_by_country, stored_requests.REQUEST_SALES_BY_COUNTRY_SQL, True),
    "request_top_products": (jobs.request_top_products, stored_requests.REQUEST_TOP_PRODUCTS_SQL, False),
    "request_daily_sales": (jobs.request_daily_sales, stored_requests.REQUEST_DAILY_SALES_SQL, True),
    "request_country_month_sales": (
        jobs.request_country_month_sales,
        stored_requests.REQUEST_COUNTRY_MONTH_SALES_SQL,
        False,
    ),
    "duplicate_line_groups": (jobs.duplicate_line_groups, quality.DUPLICATE_LINE_GROUPS_SQL, False),
    "duplicate_deliveries": (jobs.duplicate_deliveries, quality.DUPLICATE_DELIVERIES_SQL, False),
    "raw_column_profile": (jobs.raw_column_profile, quality.RAW_COLUMN_PROFILE_SQL, False),
    "stock_code_description_variants": (
        jobs.stock_code_description_variants,
        quality.STOCK_CODE_DESCRIPTION_VARIANTS_SQL,
        False,
    ),
    "country_spelling_variants": (jobs.country_spelling_variants, quality.COUNTRY_SPELLING_VARIANTS_SQL, False),
    "customer_cohort_retention": (jobs.customer_cohort_retention, segments.COHORT_RETENTION_SQL, False),
    "customer_rfm_scores": (jobs.customer_rfm_scores, segments.CUSTOMER_RFM_SCORES_SQL, False),
    "frequent_item_pairs": (jobs.frequent_item_pairs, baskets.FREQUENT_ITEM_PAIRS_SQL, False),
    "returns_matched_to_sales": (jobs.returns_matched_to_sales, returns.RETURNS_MATCHED_TO_SALES_SQL, False),
    "price_periods": (jobs.price_periods, prices.PRICE_PERIODS_SQL, False),
    "sales_subtotals": (jobs.sales_subtotals, subtotals.SALES_SUBTOTALS_SQL, False),
    "unusual_sales_days": (jobs.unusual_sales_days, unusual.UNUSUAL_SALES_DAYS_SQL, False),
    "product_demand_forecast": (jobs.product_demand_forecast, demand.PRODUCT_DEMAND_FORECAST_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_small(spark, small, name):
    query, sql, ordered = CASES[name]
    assert_same(query(spark, small), small, sql, ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd, name):
    query, sql, ordered = CASES[name]
    assert_same(query(spark, odd), odd, sql, ordered)
