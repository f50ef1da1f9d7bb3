"""Descriptive statistics and hypothesis tests over clean order lines.

Moments come from one aggregation per table (Spark's central-moment
aggregates are single-pass and mergeable).  Exact quantiles use
:func:`salesframe.functions.quantiles.exact_percentiles`, which never holds a
whole group in one task; the approximate variants use mergeable GK sketches.
Test statistics are aggregated first and finished on the aggregated rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.functions.distributions import f_test_p, t_test_p
from salesframe.functions.quantiles import exact_percentiles
from salesframe.operators.cleaning import with_clean_lines

SUMMARY_VARIABLES = ("sales", "profit", "quantity", "profit_margin", "delivery_days")
SUMMARY_PROBS = (0.25, 0.5, 0.75, 0.95)
SIX_NUMBER_VARIABLES = ("sales", "profit", "discount")
WINSOR_PROB = 0.99
HISTOGRAM_BINS = 60
NORMAL_POINTS = 200
# Rank accuracy of the approximate percentile sketches: 1 / accuracy of n.
APPROX_ACCURACY = 10_000


def _long_values(lines: DataFrame, variables: tuple[str, ...]) -> DataFrame:
    """(variable, value) pairs, one per line and variable."""
    return lines.select(*[F.col(v).cast("double").alias(v) for v in variables]).unpivot(
        [], list(variables), "variable", "value")


def _skew(n: Column, g1: Column, sd_pop: Column) -> Column:
    corrected = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n < 3, F.lit(None)).when(sd_pop == 0, F.lit(0.0)).otherwise(corrected)


def _kurt(n: Column, g2: Column, sd_pop: Column) -> Column:
    corrected = (n - 1) * ((n + 1) * g2 + 6) / ((n - 2) * (n - 3))
    return F.when(n < 4, F.lit(None)).when(sd_pop == 0, F.lit(0.0)).otherwise(corrected)


def summary_stats(lines: DataFrame, variables: tuple[str, ...] = SUMMARY_VARIABLES) -> DataFrame:
    """Count, moments, quantiles and bias-corrected skew and kurtosis per variable."""
    long = _long_values(lines, variables).filter(F.col("value").isNotNull())
    moments = long.groupBy("variable").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.skewness("value").alias("_g1"),
        F.kurtosis("value").alias("_g2"),
        F.stddev_pop("value").alias("_sdp"),
    )
    pct = exact_percentiles(long, "value", list(SUMMARY_PROBS), ["variable"]).toDF(
        "variable", "p25", "p50", "p75", "p95")
    n = F.col("count").cast("double")
    names = lines.sparkSession.createDataFrame([(v,) for v in variables], "variable string")
    out = names.join(moments, "variable", "left").join(F.broadcast(pct), "variable", "left")
    return out.select(
        "variable", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
        "p25", "p50", "p75", "p95", "max",
        _skew(n, F.col("_g1"), F.col("_sdp")).alias("skew"),
        _kurt(n, F.col("_g2"), F.col("_sdp")).alias("kurtosis"),
    )


def six_number_summary(lines: DataFrame, variables: tuple[str, ...] = SIX_NUMBER_VARIABLES) -> DataFrame:
    """Minimum, quartiles, mean, maximum and missing count per variable."""
    long = _long_values(lines, variables)
    agg = long.groupBy("variable").agg(
        F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"),
        (F.count(F.lit(1)) - F.count("value")).alias("missing"))
    pct = exact_percentiles(long, "value", [0.25, 0.5, 0.75], ["variable"]).toDF(
        "variable", "q1", "median", "q3")
    names = lines.sparkSession.createDataFrame([(v,) for v in variables], "variable string")
    total = lines.agg(F.count(F.lit(1)).alias("_n"))
    out = (names.join(agg, "variable", "left").join(F.broadcast(pct), "variable", "left")
           .crossJoin(F.broadcast(total)))
    return out.select("variable", "min", "q1", "median", "mean", "q3", "max",
                      F.coalesce("missing", "_n").cast("bigint").alias("missing"))


def profit_cap(lines: DataFrame, prob: float = WINSOR_PROB) -> float | None:
    """The exact ``prob`` percentile of non-NULL profit (None without profit)."""
    row = exact_percentiles(lines, "profit", [prob]).first()
    return None if row is None else row["p0"]


def winsorize_profit(lines: DataFrame, prob: float = WINSOR_PROB) -> DataFrame:
    """row_id and profit capped at its upper percentile; NULL profit dropped."""
    cap = profit_cap(lines, prob)
    kept = lines.filter(F.col("profit").isNotNull())
    if cap is None:
        return kept.select("row_id", F.col("profit").alias("profit_capped"))
    return kept.select("row_id", F.least(F.col("profit"), F.lit(cap)).alias("profit_capped"))


def _range(values: DataFrame) -> DataFrame:
    b = values.agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0"), F.count("v").alias("_n"),
                   F.avg("v").alias("_mu"), F.stddev_samp("v").alias("_sigma"))
    same = F.col("_lo0") == F.col("_hi0")
    return b.select(F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                    F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
                    "_lo0", "_hi0", "_n", "_mu", "_sigma")


def profit_histogram(capped: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins of capped profit; every bin is present, even if empty."""
    values = capped.select(F.col("profit_capped").alias("v"))
    bounds = F.broadcast(_range(values))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = values.crossJoin(bounds).select(
        F.least(F.floor((F.col("v") - F.col("_lo")) / width) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spark = capped.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(bounds)
    out = grid.join(counts, "bin", "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_lo") + F.col("bin") * width).alias("upper"),
        cnt.alias("count"),
        F.try_divide(cnt.cast("double"), F.col("_n") * width).alias("density"),
    ).orderBy("bin")


def normal_fit(capped: DataFrame, points: int = NORMAL_POINTS) -> DataFrame:
    """Normal density with the sample mean and std, at evenly spaced points."""
    values = capped.select(F.col("profit_capped").alias("v"))
    stats = F.broadcast(_range(values))
    grid = capped.sparkSession.range(0, points).select(F.col("id").cast("int").alias("point"))
    x = F.col("_lo0") + F.col("point") * (F.col("_hi0") - F.col("_lo0")) / F.lit(float(points - 1))
    z = (F.col("x") - F.col("_mu")) / F.col("_sigma")
    dens = F.exp(F.lit(-0.5) * z * z) / (F.col("_sigma") * F.lit(math.sqrt(2 * math.pi)))
    return (grid.crossJoin(stats).withColumn("x", x)
            .select("point", "x", F.when(F.col("_sigma") > 0, dens).alias("density"))
            .orderBy("point"))


def welch_t_test(lines: DataFrame) -> DataFrame:
    """Unequal-variance t test of profit: no discount against discount."""
    has_profit = F.col("profit").isNotNull()
    a = has_profit & (F.col("discount") == 0)
    b = has_profit & (F.col("discount") > 0)
    agg = lines.agg(
        F.count_if(a).alias("n_no_discount"), F.count_if(b).alias("n_discount"),
        F.avg(F.when(a, F.col("profit"))).alias("_ma"), F.avg(F.when(b, F.col("profit"))).alias("_mb"),
        F.var_samp(F.when(a, F.col("profit"))).alias("_va"),
        F.var_samp(F.when(b, F.col("profit"))).alias("_vb"),
    )
    u = F.try_divide(F.col("_va"), F.col("n_no_discount"))
    v = F.try_divide(F.col("_vb"), F.col("n_discount"))
    stats = agg.select(
        "n_no_discount", "n_discount",
        F.try_divide(F.col("_ma") - F.col("_mb"), F.sqrt(u + v)).alias("_t"),
        F.try_divide((u + v) * (u + v),
                     F.try_divide(u * u, F.col("n_no_discount") - 1)
                     + F.try_divide(v * v, F.col("n_discount") - 1)).alias("df"),
    )
    return stats.select("n_no_discount", "n_discount", F.round("_t", 4).alias("t"), "df",
                        t_test_p(F.col("_t"), F.col("df")).alias("p"))


def anova_segments(lines: DataFrame) -> DataFrame:
    """One-way ANOVA of profit across segments: a segment row and a residual row."""
    groups = (lines.filter(F.col("profit").isNotNull() & F.col("segment").isNotNull())
              .groupBy("segment")
              .agg(F.count(F.lit(1)).alias("n"), F.avg("profit").alias("mean"),
                   F.var_pop("profit").alias("vp")))
    totals = groups.agg(F.sum("n").alias("_total"), F.count(F.lit(1)).alias("_k"),
                        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_grand"))
    sums = groups.crossJoin(F.broadcast(totals)).groupBy("_total", "_k").agg(
        F.sum(F.col("n") * (F.col("mean") - F.col("_grand")) ** 2).alias("ssb"),
        F.sum(F.col("n") * F.col("vp")).alias("ssw"))
    d1 = (F.col("_k") - 1).cast("bigint")
    d2 = (F.col("_total") - F.col("_k")).cast("bigint")
    ms_b = F.try_divide(F.col("ssb"), d1.cast("double"))
    ms_w = F.try_divide(F.col("ssw"), d2.cast("double"))
    f = F.try_divide(ms_b, ms_w)
    rows = sums.select(
        F.array(
            F.struct(F.lit("segment").alias("source"), d1.alias("df"), F.col("ssb").alias("sum_sq"),
                     ms_b.alias("mean_sq"), f.alias("f"), f_test_p(f, d1, d2).alias("p")),
            F.struct(F.lit("residuals").alias("source"), d2.alias("df"), F.col("ssw").alias("sum_sq"),
                     ms_w.alias("mean_sq"), F.lit(None).cast("double").alias("f"),
                     F.lit(None).cast("double").alias("p")),
        ).alias("rows"))
    return rows.select(F.inline("rows"))


def median_margin_by_category(lines: DataFrame) -> DataFrame:
    """Exact median row margin per category, ordered by that median."""
    margins = lines.filter(F.col("sales") > 0).select(
        "category", (F.col("profit") / F.col("sales")).alias("margin"))
    med = exact_percentiles(margins, "margin", [0.5], ["category"]).toDF("category", "margin")
    cats = margins.select("category").distinct()
    return (cats.join(F.broadcast(med), cats["category"].eqNullSafe(med["category"]), "left")
            .select(cats["category"], med["margin"]).orderBy(F.col("margin").asc_nulls_first()))


def approx_median_margin_by_category(lines: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Median margin per category from a mergeable sketch (rank error <= n/accuracy)."""
    margins = lines.filter(F.col("sales") > 0).select(
        "category", (F.col("profit") / F.col("sales")).alias("margin"))
    return (margins.groupBy("category")
            .agg(F.percentile_approx("margin", 0.5, accuracy).alias("margin"))
            .orderBy(F.col("margin").asc_nulls_first()))


def approx_summary_percentiles(lines: DataFrame, variables: tuple[str, ...] = SUMMARY_VARIABLES,
                               accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact counts and sketch-based quartiles and 95th percentile per variable."""
    long = _long_values(lines, variables)
    agg = long.groupBy("variable").agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", list(SUMMARY_PROBS), accuracy).alias("_p"))
    names = lines.sparkSession.createDataFrame([(v,) for v in variables], "variable string")
    out = names.join(agg, "variable", "left")
    return out.select("variable", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      *[F.col("_p")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p95"))])


def _duck_summary_row(var: str) -> str:
    v = f"CAST({var} AS DOUBLE)"
    return f"""
SELECT '{var}' AS variable, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std,
       min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50,
       quantile_cont({v}, 0.75) AS p75, quantile_cont({v}, 0.95) AS p95, max({v}) AS max,
       CASE WHEN count({v}) < 3 THEN NULL WHEN stddev_pop({v}) = 0 THEN 0.0 ELSE skewness({v}) END AS skew,
       CASE WHEN count({v}) < 4 THEN NULL WHEN stddev_pop({v}) = 0 THEN 0.0 ELSE kurtosis({v}) END AS kurtosis
FROM lines"""


# Reference SQL (DuckDB) for descriptive statistics of the five variables.
SUMMARY_STATS_SQL = with_clean_lines(" UNION ALL ".join(_duck_summary_row(v) for v in SUMMARY_VARIABLES))

# Reference SQL (DuckDB) for the six-number summary of sales, profit, discount.
SIX_NUMBER_SUMMARY_SQL = with_clean_lines(" UNION ALL ".join(f"""
SELECT '{v}' AS variable, min({v}) AS min, quantile_cont({v}, 0.25) AS q1,
       quantile_cont({v}, 0.5) AS median, avg({v}) AS mean, quantile_cont({v}, 0.75) AS q3,
       max({v}) AS max, count(*) - count({v}) AS missing FROM lines""" for v in SIX_NUMBER_VARIABLES))

_CAPPED = """capped AS (
  SELECT row_id, least(profit, (SELECT quantile_cont(profit, 0.99) FROM lines)) AS profit_capped
  FROM lines WHERE profit IS NOT NULL)"""

# Reference SQL (DuckDB) for profit capped at its 99th percentile.
WINSORIZE_PROFIT_SQL = with_clean_lines(f", {_CAPPED} SELECT * FROM capped")

# Reference SQL (DuckDB) for the sixty-bin histogram of capped profit.
PROFIT_HISTOGRAM_SQL = with_clean_lines(f""", {_CAPPED},
b0 AS (SELECT min(profit_capped) AS lo0, max(profit_capped) AS hi0, count(*) AS n FROM capped),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, n FROM b0),
c AS (SELECT CAST(least(floor((profit_capped - lo) / ((hi - lo) / 60.0)) + 1, 60) AS INTEGER) AS bin,
             count(*) AS cnt FROM capped, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / 60.0) AS lower,
       lo + g.bin * ((hi - lo) / 60.0) AS upper, coalesce(cnt, 0) AS count,
       coalesce(cnt, 0) / (n * ((hi - lo) / 60.0)) AS density
FROM (SELECT range AS bin FROM range(1, 61)) g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
ORDER BY bin
""")

# Reference SQL (DuckDB) for the normal curve fitted to capped profit.
NORMAL_FIT_SQL = with_clean_lines(f""", {_CAPPED},
s AS (SELECT avg(profit_capped) AS mu, stddev_samp(profit_capped) AS sigma,
             min(profit_capped) AS lo, max(profit_capped) AS hi FROM capped),
g AS (SELECT CAST(range AS INTEGER) AS point, lo + range * (hi - lo) / 199.0 AS x, mu, sigma
      FROM range(0, 200), s)
SELECT point, x, CASE WHEN sigma > 0 THEN exp(-0.5 * ((x - mu) / sigma) ^ 2) / (sigma * sqrt(2 * pi()))
                 END AS density
FROM g ORDER BY point
""")

# Reference SQL (DuckDB) for the Welch statistic and its degrees of freedom
# (the p-value column is computed from them; DuckDB has no t distribution).
WELCH_T_TEST_SQL = with_clean_lines("""
, a AS (SELECT count(*) AS n, avg(profit) AS m, var_samp(profit) AS v FROM lines
        WHERE profit IS NOT NULL AND discount = 0),
  b AS (SELECT count(*) AS n, avg(profit) AS m, var_samp(profit) AS v FROM lines
        WHERE profit IS NOT NULL AND discount > 0)
SELECT a.n AS n_no_discount, b.n AS n_discount,
       round((a.m - b.m) / sqrt(a.v / a.n + b.v / b.n), 4) AS t,
       (a.v / a.n + b.v / b.n) ^ 2 / ((a.v / a.n) ^ 2 / (a.n - 1) + (b.v / b.n) ^ 2 / (b.n - 1)) AS df
FROM a, b
""")

# Reference SQL (DuckDB) for the exact median margin per category.
MEDIAN_MARGIN_BY_CATEGORY_SQL = with_clean_lines("""
SELECT category, quantile_cont(profit / sales, 0.5) AS margin
FROM lines WHERE sales > 0 GROUP BY 1 ORDER BY margin ASC NULLS FIRST
""")
