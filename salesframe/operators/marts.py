"""Sales marts over clean order lines.

All marts are hash aggregations with partial (map-side) aggregation, so the
shuffle carries one row per group and map task however skewed the keys are.
Revenue is the sum of sales; an aggregated profit is the sum of non-null
profit (NULL when every profit is NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.operators.cleaning import with_clean_lines

MART_KEYS = ("region", "country", "year")


def mart_region_year(lines: DataFrame) -> DataFrame:
    """Line count, revenue, profit and mean row margin per region, country, year."""
    return lines.groupBy(*MART_KEYS).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.avg("profit_margin").alias("avg_margin"),
    )


def mart_region_year_weighted(lines: DataFrame) -> DataFrame:
    """Same grain as :func:`mart_region_year`; margin is profit over revenue."""
    agg = lines.groupBy(*MART_KEYS).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    return agg.withColumn("margin", F.try_divide(F.col("profit"), F.col("revenue")))


def _month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month", F.trunc("order_date", "month").cast("date"))


def mart_region_month(lines: DataFrame) -> DataFrame:
    """Monthly revenue, profit and exact distinct customers per region.

    The distinct count runs in two explicit steps: first one row per
    (month, region, customer) carrying partial sums, shuffled on all three
    keys so a large region spreads over many tasks; then the small result is
    rolled up to (month, region).
    """
    per_customer = _month(lines).groupBy("month", "region", "customer_id").agg(
        F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"))
    return per_customer.groupBy("month", "region").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.count("customer_id").alias("customers"),
    )


# Sketch size for approximate distinct counts: 2^14 registers, about 0.8%
# standard error, and exact coupon lists for small groups.
HLL_LG_CONFIG_K = 14


def approx_distinct_customers_month(lines: DataFrame) -> DataFrame:
    """As :func:`mart_region_month`, with a mergeable HLL sketch for customers.

    One shuffle on (month, region) of partial sums and per-task sketches;
    no per-customer rows leave the map side.
    """
    return _month(lines).groupBy("month", "region").agg(
        F.sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K)).alias("customers"),
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per month in month order, the NULL month last."""
    return (_month(lines).groupBy("month").agg(F.sum("sales").alias("revenue"))
            .orderBy(F.col("month").asc_nulls_last()))


def bi_measures(lines: DataFrame, dims: tuple[str, ...] = ("region", "category")) -> DataFrame:
    """Total revenue and safe-divided margin under a caller-chosen grouping."""
    return lines.groupBy(*dims).agg(
        F.sum("sales").alias("total_revenue"),
        F.try_divide(F.sum("profit"), F.sum("sales")).alias("margin"),
    )


def dataset_overview(lines: DataFrame) -> DataFrame:
    """One row: shape, year span, mean sales, profit and discount, region count."""
    return lines.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(lines.columns)).cast("int").alias("columns"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("sales").alias("mean_sales"),
        F.avg("profit").alias("mean_profit"),
        F.avg("discount").alias("mean_discount"),
        F.count_distinct("region").alias("regions"),
    )


MART_REGION_YEAR_BODY = """
SELECT region, country, year, count(*) AS order_lines, sum(sales) AS revenue,
       sum(profit) AS profit, avg(profit_margin) AS avg_margin
FROM lines GROUP BY region, country, year
"""

# Reference SQL (DuckDB) for the main region-country-year mart.
MART_REGION_YEAR_SQL = with_clean_lines(MART_REGION_YEAR_BODY)

# Reference SQL (DuckDB) for the weighted-margin mart.
MART_REGION_YEAR_WEIGHTED_SQL = with_clean_lines("""
SELECT region, country, year, count(*) AS order_lines, sum(sales) AS revenue,
       sum(profit) AS profit,
       CASE WHEN sum(sales) = 0 THEN NULL ELSE sum(profit) / sum(sales) END AS margin
FROM lines GROUP BY region, country, year
""")

# Reference SQL (DuckDB) for the monthly region mart with exact customers.
MART_REGION_MONTH_SQL = with_clean_lines("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, region,
       sum(sales) AS revenue, sum(profit) AS profit,
       count(DISTINCT customer_id) AS customers
FROM lines GROUP BY 1, 2
""")

# Reference SQL (DuckDB) for revenue per month, null month last.
MONTHLY_REVENUE_SQL = with_clean_lines("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales) AS revenue
FROM lines GROUP BY 1 ORDER BY 1 ASC NULLS LAST
""")

# Reference SQL (DuckDB) for the two reporting measures by region and category.
BI_MEASURES_SQL = with_clean_lines("""
SELECT region, category, sum(sales) AS total_revenue,
       CASE WHEN sum(sales) = 0 THEN NULL ELSE sum(profit) / sum(sales) END AS margin
FROM lines GROUP BY region, category
""")

# Reference SQL (DuckDB) for the one-row dataset overview.
DATASET_OVERVIEW_SQL = with_clean_lines("""
SELECT count(*) AS rows, CAST(30 AS INTEGER) AS columns, min(year) AS first_year,
       max(year) AS last_year, avg(sales) AS mean_sales, avg(profit) AS mean_profit,
       avg(discount) AS mean_discount, count(DISTINCT region) AS regions
FROM lines
""")
