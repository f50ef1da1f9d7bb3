"""Ready-to-run jobs: each takes a session and the folder holding the input
tables (one ``<name>.parquet`` per table) and returns the job's result.

Jobs that publish tables write under the session's shared work folder
(``spark.checkpoint.dir``); see :mod:`salesframe.session`.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators import (
    changes,
    cleaning,
    customers,
    dimensions,
    marts,
    models,
    quality,
    rankings,
    search,
    slices,
    stats,
)
from salesframe.plans import current as plans_current
from salesframe.plans import monthly, refresh, reports, sql_slices, summaries, warehouse
from salesframe.session import work_dir
from salesframe.sources import versions
from salesframe.sources.tables import read_table


def extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_extract")


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean order lines over the extract, cleaned on the fly."""
    return cleaning.clean_order_lines(extract(spark, tables_dir))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "label_dictionary")


# Cleaning

def clean_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines(spark, tables_dir)


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.header_mapping(spark, extract(spark, tables_dir))


# Marts

def mart_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_region_year(lines(spark, tables_dir))


def mart_region_year_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_region_year_weighted(lines(spark, tables_dir))


def mart_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_region_month(lines(spark, tables_dir))


def approx_distinct_customers_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.approx_distinct_customers_month(lines(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.monthly_revenue(lines(spark, tables_dir))


def bi_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.bi_measures(lines(spark, tables_dir), ("region", "category"))


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.dataset_overview(lines(spark, tables_dir))


# Slices.  ``chosen`` takes year_from, year_to, region and categories; without any, the
# whole range of years is shown.

def slice_orders(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    return slices.slice_orders(lines(spark, tables_dir), **chosen)


def slice_by_labels(spark: SparkSession, tables_dir: str, region: str | None = None, categories=(),
                    **years) -> DataFrame:
    return slices.slice_by_labels(lines(spark, tables_dir), labels(spark, tables_dir), region_label=region,
                                  category_labels=categories, **years)


def translate_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.translate_values(lines(spark, tables_dir), labels(spark, tables_dir))


def kpi_totals(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    return slices.kpi_totals(slice_orders(spark, tables_dir, **chosen))


def monthly_trend(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    return slices.monthly_trend(slice_orders(spark, tables_dir, **chosen))


def category_totals(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    return slices.category_totals(slice_orders(spark, tables_dir, **chosen))


def segment_profit_share(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    return slices.segment_profit_share(slice_orders(spark, tables_dir, **chosen))


def region_year_summary(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    return slices.region_year_summary(slice_orders(spark, tables_dir, **chosen))


def display_table(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    """The region-year summary of a slice, as the dashboard shows it."""
    return slices.display_table(region_year_summary(spark, tables_dir, **chosen), labels(spark, tables_dir),
                                order_by=("region", "year"))


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.revenue_by_region(lines(spark, tables_dir), labels(spark, tables_dir))


def filter_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.filter_domains(lines(spark, tables_dir), labels(spark, tables_dir))


def saved_slice_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.saved_slice_kpis(lines(spark, tables_dir),
                                   read_table(spark, tables_dir, "dashboard_filters"),
                                   labels(spark, tables_dir))


def saved_slice_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores summaries of the lines, then answers all saved filters from them."""
    stored = summaries.store_summaries(lines(spark, tables_dir), os.path.join(_home(spark, tables_dir, "slice_summaries"), "cells"))
    return summaries.saved_slice_distributions(stored, read_table(spark, tables_dir, "dashboard_filters"), labels(spark, tables_dir))


def saved_dashboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.saved_dashboards(lines(spark, tables_dir), read_table(spark, tables_dir, "dashboard_filters"),
                                   labels(spark, tables_dir))


# Rankings

def yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.yoy_growth(lines(spark, tables_dir))


def top_subcategories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_subcategories(lines(spark, tables_dir))


def running_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.running_revenue_share(marts.mart_region_year(lines(spark, tables_dir)))


def top_region_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_region_category(lines(spark, tables_dir))


def top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_regions(lines(spark, tables_dir))


def top_mart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_mart_rows(marts.mart_region_year(lines(spark, tables_dir)))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_categories(lines(spark, tables_dir), labels(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.preview_rows(lines(spark, tables_dir))


# Dimensions and catalog

def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.customer_dimension(lines(spark, tables_dir))


def order_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.order_dimension(lines(spark, tables_dir))


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.product_dimension(lines(spark, tables_dir))


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.product_catalog(lines(spark, tables_dir))


def product_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.product_documents(dimensions.product_catalog(lines(spark, tables_dir)))


# Quality

def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(lines(spark, tables_dir))


def declared_schema(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    from pyspark.sql import functions as F
    return read_table(spark, tables_dir, "target_columns").filter(F.col("target") == target)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.constraint_violations(lines(spark, tables_dir),
                                         declared_schema(spark, tables_dir, "rowstore_orders"))


# Statistics

def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.summary_stats(lines(spark, tables_dir))


def six_number_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.six_number_summary(lines(spark, tables_dir))


def winsorize_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.winsorize_profit(lines(spark, tables_dir))


def profit_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.profit_histogram(stats.winsorize_profit(lines(spark, tables_dir)))


def normal_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.normal_fit(stats.winsorize_profit(lines(spark, tables_dir)))


def welch_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.welch_t_test(lines(spark, tables_dir))


def anova_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.anova_segments(lines(spark, tables_dir))


def median_margin_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.median_margin_by_category(lines(spark, tables_dir))


def approx_median_margin_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_median_margin_by_category(lines(spark, tables_dir))


def approx_summary_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_summary_percentiles(lines(spark, tables_dir))


# Models

def sales_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.sales_regression(lines(spark, tables_dir))


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.segment_profiles(lines(spark, tables_dir))


def standardize_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.standardize_profiles(models.segment_profiles(lines(spark, tables_dir)))


def pca_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.pca_profiles(models.segment_profiles(lines(spark, tables_dir)))


def customer_pca_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_pca_profiles(lines(spark, tables_dir))


# Change feed

def change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_line_changes")


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines: the clean extract with the whole change feed applied."""
    return changes.current_lines(lines(spark, tables_dir), change_feed(spark, tables_dir))


def change_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the current lines and the quarantine table; returns the lines."""
    return plans_current.apply_change_feed(spark, lines(spark, tables_dir), change_feed(spark, tables_dir),
                                           _home(spark, tables_dir, "change_feed"))


def change_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans_current.quarantine_table(spark, change_feed(spark, tables_dir),
                                          _home(spark, tables_dir, "change_feed"))


def order_line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.line_history(lines(spark, tables_dir), change_feed(spark, tables_dir))


def late_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.late_changes(changes.with_arrival(change_feed(spark, tables_dir)))


def current_mart_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_region_year(current(spark, tables_dir))


def current_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checks over the current lines; they gate the incremental refresh,
    which publishes the current lines only when every check passes (a failed
    gate is logged with the failed checks, and the report is returned)."""
    return plans_current.incremental_refresh(spark, lines(spark, tables_dir), change_feed(spark, tables_dir),
                                             _home(spark, tables_dir, "incremental_refresh"),
                                             raise_on_failure=False)


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the current lines if they pass every check; fail naming the checks otherwise."""
    return plans_current.incremental_refresh(spark, lines(spark, tables_dir), change_feed(spark, tables_dir),
                                             _home(spark, tables_dir, "incremental_refresh"))


def changed_months_refresh(spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2015, 1, 1)) -> DataFrame:
    """Which months the changes extracted from ``since`` on touch.

    The table by month is brought to its state before them, then up to date; only months that differ are rewritten.
    """
    path = os.path.join(_home(spark, tables_dir, "monthly_lines"), refresh.CLEAN_TABLE)
    base, feed = lines(spark, tables_dir), change_feed(spark, tables_dir)
    earlier = feed.where(F.col("extracted_at") < F.lit(since).cast("timestamp_ntz"))
    monthly.refresh_months(changes.replace_changed_lines(base, earlier), path)
    return monthly.refresh_months(changes.replace_changed_lines(base, feed), path)


# Publishing, reports and warehouse loads.  The reports write their side tables under
# <work folder>/<report>/<key of the input folder>, where later runs replace them.

def _home(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Stable output folder of a job for one input folder."""
    key = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return work_dir(spark, job, key)


def stored_table_path(spark: SparkSession, tables_dir: str) -> str:
    """Where :func:`etl_refresh` publishes the clean table for ``tables_dir``."""
    return os.path.join(_home(spark, tables_dir, "etl_refresh"), refresh.CLEAN_TABLE)


def etl_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.etl_refresh(spark, extract(spark, tables_dir), labels(spark, tables_dir),
                               _home(spark, tables_dir, "etl_refresh"))


def load_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.load_order_lines(spark, extract(spark, tables_dir),
                                    stored_table_path(spark, tables_dir))


def eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.eda_report(load_order_lines(spark, tables_dir), labels(spark, tables_dir),
                              _home(spark, tables_dir, "eda_report"))


def stats_models_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stats_models_report(load_order_lines(spark, tables_dir),
                                       _home(spark, tables_dir, "stats_models_report"))


def r_analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.r_analysis_report(load_order_lines(spark, tables_dir),
                                     _home(spark, tables_dir, "r_analysis_report"))


def targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "target_columns")


def rowstore_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.rowstore_warehouse_load(spark, lines(spark, tables_dir), targets(spark, tables_dir),
                                             _home(spark, tables_dir, "warehouse"))


def columnar_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.columnar_warehouse_load(spark, lines(spark, tables_dir), targets(spark, tables_dir),
                                             _home(spark, tables_dir, "warehouse"))


def warehouse_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.warehouse_star_load(spark, lines(spark, tables_dir), targets(spark, tables_dir),
                                         _home(spark, tables_dir, "warehouse"))


def segment_year_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, dim, _, _ = warehouse.star_tables(lines(spark, tables_dir), targets(spark, tables_dir))
    return warehouse.segment_year_sales(fact, dim)


# Product search

def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.product_documents(dimensions.product_catalog(lines(spark, tables_dir)))


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document of every product, without the catalog's cap."""
    return dimensions.product_documents(dimensions.product_dimension(lines(spark, tables_dir)))


def embed_documents(spark: SparkSession, tables_dir: str, encoder: search.Encoder | None = None) -> DataFrame:
    return search.embed_documents(search_documents(spark, tables_dir), encoder=encoder)


def _vectors_path(spark: SparkSession, tables_dir: str, encoder: search.Encoder | None) -> str:
    """Vectors of different encoders can't be compared, so each has its own table."""
    name = "product_vectors" if encoder is None else f"product_vectors_{encoder.__module__}.{encoder.__qualname__}"
    return os.path.join(_home(spark, tables_dir, "search"), re.sub(r"[^\w.]", "_", name))


def product_vector_table(spark: SparkSession, tables_dir: str, encoder: search.Encoder | None = None) -> DataFrame:
    return search.product_vector_table(spark, search_documents(spark, tables_dir),
                                       _vectors_path(spark, tables_dir, encoder), encoder=encoder)


def refresh_product_vectors(spark: SparkSession, tables_dir: str, encoder: search.Encoder | None = None) -> DataFrame:
    """Let the searches below find today's products; embeds only new and changed ones."""
    return search.refresh_vectors(spark, dimensions.first_documents(lines(spark, tables_dir)),
                                  _vectors_path(spark, tables_dir, encoder), encoder=encoder)


def product_search_requests(spark: SparkSession, tables_dir: str, encoder: search.Encoder | None = None) -> DataFrame:
    return search.product_search_requests(read_table(spark, tables_dir, "search_requests"),
                                          product_vector_table(spark, tables_dir, encoder), encoder=encoder)


def approx_product_search(spark: SparkSession, tables_dir: str, encoder: search.Encoder | None = None) -> DataFrame:
    """Near-nearest search through a stored cluster index over the vector table."""
    vectors = product_vector_table(spark, tables_dir, encoder)
    # The index lies within the version of the vectors that it belongs to, and is replaced with it.
    folder = versions.published_folder(spark, _vectors_path(spark, tables_dir, encoder))
    return search.approx_product_search(read_table(spark, tables_dir, "search_requests"), vectors,
                                        os.path.join(folder, "_index"), encoder=encoder)


def related_share_path(spark: SparkSession, tables_dir: str) -> str:
    """Where :func:`search_relevance_report` stores how many of all results are related to what was opened."""
    return os.path.join(_home(spark, tables_dir, "search_relevance_report"), "related_share")


def search_relevance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search results against the products opened afterwards.

    The overall share of related results is stored as a table of one row at ``related_share_path``.
    """
    report = search.search_relevance_report(
        product_search_requests(spark, tables_dir), read_table(spark, tables_dir, "search_requests"),
        read_table(spark, tables_dir, "search_choices"), dimensions.product_dimension(lines(spark, tables_dir)))
    work_dir(spark)
    report = report.checkpoint()
    totals = report.agg(F.coalesce(F.sum("related"), F.lit(0)).alias("related"), F.coalesce(F.sum("results"), F.lit(0)).alias("results"))
    (totals.withColumn("share", F.try_divide("related", "results")).coalesce(1)
     .write.mode("overwrite").parquet(related_share_path(spark, tables_dir)))
    return report


# Buying behaviour

def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_cohorts(lines(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.bought_together(lines(spark, tables_dir))


def sales_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.sales_outliers(lines(spark, tables_dir))


def quality_report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.with_labels(quality_report(spark, tables_dir), labels(spark, tables_dir))


def persistent_mart_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.persistent_mart_views(spark, lines(spark, tables_dir), _home(spark, tables_dir, "mart_views"))


def slice_sql_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defines the slice functions for SQL users; returns the totals of each region."""
    sql_slices.define_slice_functions(spark, lines(spark, tables_dir), _home(spark, tables_dir, "slice_functions"))
    return sql_slices.totals_by_region(spark)
