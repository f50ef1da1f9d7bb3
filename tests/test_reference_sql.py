"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from helpers import assert_rows_close, duck, duck_rows, spark_rows

from salesframe import jobs
from salesframe.operators import changes, cleaning, customers, dimensions, marts, models, quality, rankings, slices, stats
from salesframe.plans import monthly, sql_slices

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "clean_order_lines": (jobs.clean_order_lines, cleaning.CLEAN_ORDER_LINES_SQL, False),
    "normalize_headers": (jobs.normalize_headers, cleaning.NORMALIZE_HEADERS_SQL, False),
    "mart_region_year": (jobs.mart_region_year, marts.MART_REGION_YEAR_SQL, False),
    "mart_region_year_weighted": (jobs.mart_region_year_weighted, marts.MART_REGION_YEAR_WEIGHTED_SQL, False),
    "mart_region_month": (jobs.mart_region_month, marts.MART_REGION_MONTH_SQL, False),
    "monthly_revenue": (jobs.monthly_revenue, marts.MONTHLY_REVENUE_SQL, True),
    "bi_measures": (jobs.bi_measures, marts.BI_MEASURES_SQL, False),
    "dataset_overview": (jobs.dataset_overview, marts.DATASET_OVERVIEW_SQL, False),
    "slice_orders": (jobs.slice_orders, slices.SLICE_ORDERS_SQL, False),
    "kpi_totals": (jobs.kpi_totals, slices.KPI_TOTALS_SQL, False),
    "monthly_trend": (jobs.monthly_trend, slices.MONTHLY_TREND_SQL, False),
    "category_totals": (jobs.category_totals, slices.CATEGORY_TOTALS_SQL, False),
    "segment_profit_share": (jobs.segment_profit_share, slices.SEGMENT_PROFIT_SHARE_SQL, False),
    "region_year_summary": (jobs.region_year_summary, slices.REGION_YEAR_SUMMARY_SQL, True),
    "revenue_by_region": (jobs.revenue_by_region, slices.REVENUE_BY_REGION_SQL, True),
    "filter_domains": (jobs.filter_domains, slices.FILTER_DOMAINS_SQL, False),
    "translate_values": (jobs.translate_values, slices.TRANSLATE_VALUES_SQL, False),
    "saved_slice_kpis": (jobs.saved_slice_kpis, slices.SAVED_SLICE_KPIS_SQL, False),
    "saved_dashboards": (jobs.saved_dashboards, slices.SAVED_DASHBOARDS_SQL, False),
    "yoy_growth": (jobs.yoy_growth, rankings.YOY_GROWTH_SQL, False),
    "top_subcategories": (jobs.top_subcategories, rankings.TOP_SUBCATEGORIES_SQL, False),
    "running_revenue_share": (jobs.running_revenue_share, rankings.RUNNING_REVENUE_SHARE_SQL, False),
    "top_region_category": (jobs.top_region_category, rankings.TOP_REGION_CATEGORY_SQL, True),
    "top_regions": (jobs.top_regions, rankings.TOP_REGIONS_SQL, True),
    "top_mart_rows": (jobs.top_mart_rows, rankings.TOP_MART_ROWS_SQL, True),
    "top_categories": (jobs.top_categories, rankings.TOP_CATEGORIES_SQL, False),
    "preview_rows": (jobs.preview_rows, rankings.PREVIEW_ROWS_SQL, False),
    "customer_dimension": (jobs.customer_dimension, dimensions.CUSTOMER_DIMENSION_SQL, False),
    "order_dimension": (jobs.order_dimension, dimensions.ORDER_DIMENSION_SQL, False),
    "product_dimension": (jobs.product_dimension, dimensions.PRODUCT_DIMENSION_SQL, False),
    "product_catalog": (jobs.product_catalog, dimensions.PRODUCT_CATALOG_SQL, False),
    "product_documents": (jobs.product_documents, dimensions.PRODUCT_DOCUMENTS_SQL, False),
    "quality_report": (jobs.quality_report, quality.QUALITY_REPORT_SQL, False),
    "constraint_violations": (jobs.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL, False),
    "summary_stats": (jobs.summary_stats, stats.SUMMARY_STATS_SQL, False),
    "six_number_summary": (jobs.six_number_summary, stats.SIX_NUMBER_SUMMARY_SQL, False),
    "winsorize_profit": (jobs.winsorize_profit, stats.WINSORIZE_PROFIT_SQL, False),
    "profit_histogram": (jobs.profit_histogram, stats.PROFIT_HISTOGRAM_SQL, True),
    "normal_fit": (jobs.normal_fit, stats.NORMAL_FIT_SQL, True),
    "median_margin_by_category": (jobs.median_margin_by_category, stats.MEDIAN_MARGIN_BY_CATEGORY_SQL, False),
    "segment_profiles": (jobs.segment_profiles, models.SEGMENT_PROFILES_SQL, False),
    "standardize_profiles": (jobs.standardize_profiles, models.STANDARDIZE_PROFILES_SQL, False),
    "sales_regression": (jobs.sales_regression, models.SALES_REGRESSION_SQL, False),
    "change_feed_upsert": (jobs.change_feed_upsert, changes.CHANGE_FEED_UPSERT_SQL, False),
    "change_feed_quarantine": (jobs.change_feed_quarantine, changes.CHANGE_FEED_QUARANTINE_SQL, False),
    "late_change_report": (jobs.late_change_report, changes.LATE_CHANGE_REPORT_SQL, False),
    "order_line_history": (jobs.order_line_history, changes.ORDER_LINE_HISTORY_SQL, False),
    "sales_outliers": (jobs.sales_outliers, customers.SALES_OUTLIERS_SQL, False),
    "current_mart_region_year": (jobs.current_mart_region_year, changes.CURRENT_MART_REGION_YEAR_SQL, False),
    "changed_months_refresh": (jobs.changed_months_refresh, monthly.CHANGED_MONTHS_REFRESH_SQL, False),
    "slice_sql_functions": (jobs.slice_sql_functions, sql_slices.REGION_TOTALS_SQL, False),
    "current_quality_report": (jobs.current_quality_report, changes.CURRENT_QUALITY_REPORT_SQL, False),
}

# Queries whose reference SQL covers all but the named trailing columns.
PARTIAL = {
    "welch_t_test": (jobs.welch_t_test, stats.WELCH_T_TEST_SQL, 4),
}


@pytest.fixture(scope="module", params=["scale", "odd"])
def tables(request, tables_dir, odd_dir):
    return tables_dir if request.param == "scale" else odd_dir


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables, name):
    job, sql, ordered = CASES[name]
    actual = spark_rows(job(spark, tables))
    expected = duck_rows(duck(tables), sql)
    assert_rows_close(actual, expected, ordered=ordered)


@pytest.mark.parametrize("name", sorted(PARTIAL))
def test_query_prefix_matches_reference_sql(spark, tables, name):
    job, sql, width = PARTIAL[name]
    actual = [r[:width] for r in spark_rows(job(spark, tables))]
    expected = duck_rows(duck(tables), sql)
    assert_rows_close(actual, expected)
