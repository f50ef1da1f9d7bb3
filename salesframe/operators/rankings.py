"""Growth, ranking and top-k reports.

Windows always run over already aggregated groups (a handful of rows per
region), never over raw lines, so their single-key partitions stay small.
Global top-k uses ``orderBy().limit()``, which Spark plans as a per-task
top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.functions.labels import relabel
from salesframe.operators.cleaning import with_clean_lines
from salesframe.operators.marts import MART_REGION_YEAR_SQL


def yoy_growth(lines: DataFrame) -> DataFrame:
    """Revenue growth in % per region against the previous year present.

    Years order ascending with a NULL year first; rows without a previous
    group are dropped and a zero previous revenue gives NULL.
    """
    per_year = lines.groupBy("region", "year").agg(F.sum("sales").alias("revenue"))
    w = Window.partitionBy("region").orderBy(F.col("year").asc_nulls_first())
    with_prev = per_year.withColumn("prev", F.lag("revenue").over(w))
    return (with_prev.filter(F.col("prev").isNotNull())
            .select("region", F.col("year").alias("yr"),
                    F.round("revenue", 2).alias("revenue"),
                    F.round(F.try_divide(F.lit(100.0) * (F.col("revenue") - F.col("prev")),
                                         F.col("prev")), 2).alias("yoy_pct")))


def top_subcategories(lines: DataFrame, k: int = 5) -> DataFrame:
    """Sub-categories ranked by profit within each region; ties share a rank.

    ``rank() <= k`` over a window is planned with a per-task group limit
    before the shuffle, so only k-ish rows per region and task move.
    """
    per_sub = lines.groupBy("region", "sub_category").agg(F.sum("profit").alias("profit"))
    w = Window.partitionBy("region").orderBy(F.col("profit").desc_nulls_last())
    return per_sub.withColumn("rnk", F.rank().over(w)).filter(F.col("rnk") <= k)


def running_revenue_share(mart: DataFrame) -> DataFrame:
    """Each mart row's revenue over its region's running revenue.

    The frame is a RANGE frame, so all rows of the same year fall in the
    denominator; a NULL year sorts last and so sees the whole region.
    """
    w = (Window.partitionBy("region").orderBy(F.col("year").asc_nulls_last())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (mart.withColumn("_den", F.sum("revenue").over(w))
            .select("region", "year", "revenue",
                    F.try_divide(F.col("revenue"), F.col("_den")).alias("cumulative_share"))
            .orderBy(F.col("region").asc_nulls_first(), F.col("year").asc_nulls_last()))


def top_region_category(lines: DataFrame, year_from: int = 2011, year_to: int = 2014,
                        k: int = 20) -> DataFrame:
    """The k region-category pairs with the highest rounded revenue."""
    agg = (lines.filter(F.col("year").between(year_from, year_to))
           .groupBy("region", "category")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.round(F.sum("sales"), 2).alias("revenue"),
                F.round(F.sum("profit"), 2).alias("profit"),
                F.round(F.avg("discount"), 4).alias("avg_discount")))
    return agg.orderBy(F.col("revenue").desc_nulls_last(), F.col("region").asc_nulls_first(),
                       F.col("category").asc_nulls_first()).limit(k)


def top_regions(lines: DataFrame, k: int = 8) -> DataFrame:
    """The k regions with the highest revenue, rounded to cents."""
    agg = lines.groupBy("region").agg(F.round(F.sum("sales"), 2).alias("revenue"))
    return agg.orderBy(F.col("revenue").desc_nulls_last(), F.col("region").asc_nulls_first()).limit(k)


def top_mart_rows(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k main-mart rows with the highest revenue."""
    return mart.orderBy(F.col("revenue").desc_nulls_last(), F.col("region").asc_nulls_first(),
                        F.col("country").asc_nulls_first(), F.col("year").asc_nulls_first()).limit(k)


def top_categories(lines: DataFrame, dictionary: DataFrame, k: int = 5) -> DataFrame:
    """The k most profitable categories, rounded after ranking, by display label."""
    agg = (lines.filter(F.col("category").isNotNull()).groupBy("category")
           .agg(F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit")))
    top = agg.orderBy(F.col("profit").desc(), F.col("category").asc()).limit(k)
    rounded = top.withColumn("profit", F.round("profit", 2))
    return relabel(rounded, "category", dictionary, "category").select("category", "profit")


def preview_rows(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k lines with the smallest row_id."""
    return lines.orderBy(F.col("row_id").asc_nulls_last()).limit(k)


# Reference SQL (DuckDB) for year-over-year growth per region.
YOY_GROWTH_SQL = with_clean_lines("""
SELECT region, yr, round(revenue, 2) AS revenue,
       round(CASE WHEN prev = 0 THEN NULL ELSE 100.0 * (revenue - prev) / prev END, 2) AS yoy_pct
FROM (SELECT region, year AS yr, revenue,
             lag(revenue) OVER (PARTITION BY region ORDER BY year ASC NULLS FIRST) AS prev
      FROM (SELECT region, year, sum(sales) AS revenue FROM lines GROUP BY 1, 2))
WHERE prev IS NOT NULL
""")

# Reference SQL (DuckDB) for the five most profitable sub-categories per region.
TOP_SUBCATEGORIES_SQL = with_clean_lines("""
SELECT * FROM (
  SELECT region, sub_category, profit,
         CAST(rank() OVER (PARTITION BY region ORDER BY profit DESC NULLS LAST) AS INTEGER) AS rnk
  FROM (SELECT region, sub_category, sum(profit) AS profit FROM lines GROUP BY 1, 2))
WHERE rnk <= 5
""")

# Reference SQL (DuckDB) for each mart row's share of its region's running revenue.
RUNNING_REVENUE_SHARE_SQL = f"""
WITH mart AS ({MART_REGION_YEAR_SQL})
SELECT region, year, revenue,
       CASE WHEN den = 0 THEN NULL ELSE revenue / den END AS cumulative_share
FROM (SELECT region, year, revenue,
             sum(revenue) OVER (PARTITION BY region ORDER BY year ASC NULLS LAST
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS den
      FROM mart)
ORDER BY region ASC NULLS FIRST, year ASC NULLS LAST
"""

# Reference SQL (DuckDB) for the top twenty region-category pairs, 2011-2014.
TOP_REGION_CATEGORY_SQL = with_clean_lines("""
SELECT region, category, count(*) AS lines, round(sum(sales), 2) AS revenue,
       round(sum(profit), 2) AS profit, round(avg(discount), 4) AS avg_discount
FROM lines WHERE year BETWEEN 2011 AND 2014 GROUP BY 1, 2
ORDER BY revenue DESC NULLS LAST, region ASC NULLS FIRST, category ASC NULLS FIRST LIMIT 20
""")

# Reference SQL (DuckDB) for the eight regions with the highest revenue.
TOP_REGIONS_SQL = with_clean_lines("""
SELECT region, round(sum(sales), 2) AS revenue FROM lines GROUP BY 1
ORDER BY revenue DESC NULLS LAST, region ASC NULLS FIRST LIMIT 8
""")

# Reference SQL (DuckDB) for the ten main-mart rows with the highest revenue.
TOP_MART_ROWS_SQL = f"""
WITH mart AS ({MART_REGION_YEAR_SQL})
SELECT * FROM mart
ORDER BY revenue DESC NULLS LAST, region ASC NULLS FIRST, country ASC NULLS FIRST,
         year ASC NULLS FIRST LIMIT 10
"""

# Reference SQL (DuckDB) for the five most profitable categories by display label.
TOP_CATEGORIES_SQL = with_clean_lines("""
SELECT coalesce(d.display_label, t.category) AS category, round(t.profit, 2) AS profit
FROM (SELECT category, coalesce(sum(profit), 0.0) AS profit FROM lines
      WHERE category IS NOT NULL GROUP BY 1 ORDER BY profit DESC, category ASC LIMIT 5) t
LEFT JOIN (SELECT stored_value, min(display_label) AS display_label FROM label_dictionary
           WHERE dimension = 'category' GROUP BY 1) d ON d.stored_value = t.category
""")

# Reference SQL (DuckDB) for the five lines with the smallest row_id.
PREVIEW_ROWS_SQL = with_clean_lines("SELECT * FROM lines ORDER BY row_id ASC NULLS LAST LIMIT 5")
