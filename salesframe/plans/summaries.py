"""Stored summaries of the order lines: percentiles and customers of any slice without its lines.

Each year, region and category has one row of mergeable sketches: KLL sketches of sales and margins, and a
theta sketch of the customers.  Merging the rows of a slice gives its figures; new lines are summarised on their own
and merged in.  Error bounds: ranks within 1 % of the values (about 0.3 % is usual), customers exact up to
16,384 and within 5 % above (0.8 % is usual).  NaN values count as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators.cleaning import with_clean_lines
from salesframe.operators.slices import SAVED_FILTERS_SQL, cell_choices, wanted_keys
from salesframe.session import work_dir
from salesframe.sources import versions

# Size of a KLL sketch; the rank error falls about as its inverse.
KLL_SIZE = 2000
# Binary logarithm of the customers that a theta sketch holds.
THETA_LOG_SIZE = 14
CELL = ("year", "region", "category")


def _customers(column: str) -> Column:
    # The bytes are counted, as a theta sketch passes over empty strings.
    return F.theta_sketch_agg(F.encode(F.concat(F.lit("="), F.col(column)), "UTF-8"), THETA_LOG_SIZE).alias("customers")


def summarise(lines: DataFrame) -> DataFrame:
    """One row of sketches per year, region and category; lines without a year are left out."""
    return (lines.where("year is not null").groupBy(*CELL)
            .agg(F.count(F.lit(1)).alias("lines"), _customers("customer_id"),
                 *[F.kll_sketch_agg_double(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(KLL_SIZE)).alias(c) for c in ("sales", "profit_margin")]))


def merge(summaries: DataFrame, *keys: str) -> DataFrame:
    """Summaries merged by ``keys``."""
    return (summaries.groupBy(*keys)
            .agg(F.sum("lines").alias("lines"), F.theta_union_agg("customers", THETA_LOG_SIZE).alias("customers"),
                 *[F.kll_merge_agg_double(c, F.lit(KLL_SIZE)).alias(c) for c in ("sales", "profit_margin")]))


def store_summaries(lines: DataFrame, path: str) -> DataFrame:
    """Summarise ``lines`` and replace the summaries stored at ``path``; returns them."""
    return _publish(summarise(lines), path)


def add_lines(new_lines: DataFrame, path: str) -> DataFrame:
    """Merge lines that came in since into the stored summaries; older lines aren't read.

    Calling it twice with the same lines counts them twice.
    """
    stored = stored_summaries(new_lines.sparkSession, path)
    return _publish(merge(stored.unionByName(summarise(new_lines)), *CELL), path)


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    folder = versions.published_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no summaries at {path}")
    return spark.read.parquet(folder)


def _publish(summaries: DataFrame, path: str) -> DataFrame:
    folder = versions.stage(summaries, path)
    versions.publish(summaries.sparkSession, path, folder)
    return summaries.sparkSession.read.parquet(folder)


def _quantile(column: str, rank: float) -> Column:
    return F.when(F.kll_sketch_get_n_double(column) > 0, F.kll_sketch_get_quantile_double(column, F.lit(rank)))


def figures(merged: DataFrame, *keys: str) -> DataFrame:
    """What merged summaries say: lines, customers, median and 95th percentile of sales, median margin."""
    return merged.select(*keys, "lines", F.theta_sketch_estimate("customers").alias("customers"),
                         _quantile("sales", 0.5).alias("sales_median"), _quantile("sales", 0.95).alias("sales_p95"),
                         _quantile("profit_margin", 0.5).alias("margin_median"))


def shared_customers(summaries: DataFrame, one: Column, other: Column) -> DataFrame:
    """Customers of two slices: of each, of both and of either, as one row.

    A slice is a condition on year, region and category.  The error is at most 5 % of ``either``.
    """
    union = [F.theta_union_agg(F.when(c, F.col("customers")), THETA_LOG_SIZE).alias(n) for c, n in ((one, "a"), (other, "b"))]
    return summaries.agg(*union).select(
        F.theta_sketch_estimate("a").alias("first"), F.theta_sketch_estimate("b").alias("second"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("both"),
        F.theta_sketch_estimate(F.theta_union("a", "b", THETA_LOG_SIZE)).alias("either"))


def saved_slice_distributions(summaries: DataFrame, filters: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Lines, customers, typical and extreme sales and the median margin of every saved dashboard filter.

    Sketches are merged once for each distinct choice of cells, so filters that choose the same show the same
    figures.  A filter that selects nothing has no lines, no customers and null percentiles.
    """
    work_dir(summaries.sparkSession)
    wanted = wanted_keys(filters, dictionary, summaries.select(F.col("year").alias("_year")).distinct())
    keys = ["year", "_region", "_category"]
    chosen = wanted.groupBy("filter_id").agg(F.array_sort(F.collect_set(F.struct(*keys))).alias("_cells"))
    chosen = chosen.select("filter_id", F.sha2(F.to_json("_cells"), 256).alias("_choice"), "_cells")
    cells = chosen.groupBy("_choice").agg(F.first("_cells").alias("_cells")).select("_choice", F.inline("_cells"))
    by_choice = merge(cell_choices(summaries), *keys)
    # Merging is randomised, so the figures are fixed before filters meet them.
    found = figures(merge(cells.join(by_choice, keys), "_choice"), "_choice").checkpoint()
    return (filters.select("filter_id").join(chosen.select("filter_id", "_choice"), "filter_id", "left").join(found, "_choice", "left")
            .select("filter_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "customers")],
                    "sales_median", "sales_p95", "margin_median"))


# Exact counterpart (DuckDB): the values of each filter's lines, in order.
SAVED_SLICE_VALUES_SQL = with_clean_lines(SAVED_FILTERS_SQL + """
SELECT f.filter_id, count(s.row_id) AS lines, count(DISTINCT s.customer_id) AS customers,
       list(s.sales ORDER BY s.sales) FILTER (WHERE s.sales IS NOT NULL) AS sales,
       list(s.profit_margin ORDER BY s.profit_margin) FILTER (WHERE s.profit_margin IS NOT NULL) AS margins
FROM f LEFT JOIN s USING (filter_id) GROUP BY 1
""")
