"""Report jobs: exploration, models and the statistical report.

Each returns its headline table as a DataFrame and, when given an output
folder, writes the tables behind its charts there as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.operators import models, slices, stats
from salesframe.operators.rankings import top_categories


def _write(df: DataFrame, out_dir: str | None, name: str) -> None:
    if out_dir:
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))


def eda_report(lines: DataFrame, dictionary: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Summary statistics; writes revenue by region, the profit histogram and
    normal fit, the top categories and the table shape alongside."""
    capped = stats.winsorize_profit(lines)
    _write(slices.revenue_by_region(lines, dictionary), out_dir, "revenue_by_region")
    _write(stats.profit_histogram(capped), out_dir, "profit_histogram")
    _write(stats.normal_fit(capped), out_dir, "normal_fit")
    _write(top_categories(lines, dictionary), out_dir, "top_categories")
    shape = lines.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(lines.columns)).alias("columns"))
    _write(shape, out_dir, "shape")
    return stats.summary_stats(lines)


def stats_models_report(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Welch test and sales regression in one row; writes the PCA profiles
    and their two explained variance ratios."""
    welch = stats.welch_t_test(lines).select("n_no_discount", "n_discount", "t", "p")
    reg = models.sales_regression(lines).select(
        "coef_quantity", "coef_discount", "coef_shipping_cost", "intercept", "r2")
    pca = models.pca_profiles(models.segment_profiles(lines))
    _write(pca, out_dir, "pca_profiles")
    _write(pca.select(F.round("explained_1", 4).alias("explained_1"),
                      F.round("explained_2", 4).alias("explained_2")).limit(1),
           out_dir, "explained_variance")
    return welch.crossJoin(reg)


def r_analysis_report(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """ANOVA of profit by segment; writes the six-number summary and the
    median margin by category."""
    _write(stats.six_number_summary(lines), out_dir, "six_number_summary")
    _write(stats.median_margin_by_category(lines), out_dir, "median_margin_by_category")
    return stats.anova_segments(lines)


# Reference SQL (DuckDB) for the report's headline table.
EDA_REPORT_SQL = stats.SUMMARY_STATS_SQL
