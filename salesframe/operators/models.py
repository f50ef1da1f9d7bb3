"""Regression, profiles, standardisation and principal components.

Every pass over lines or profiles runs on Spark; only fixed-size results
(means and a features x features covariance matrix) reach the driver, where a
small dense solve finishes the model.  Scores are then
computed as lazy column arithmetic with the fitted constants.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.operators.cleaning import with_clean_lines

REGRESSION_FEATURES = ("quantity", "discount", "shipping_cost")
PROFILE_FEATURES = ("avg_sales", "avg_profit", "avg_discount", "avg_qty", "lines")


def sales_regression(lines: DataFrame) -> DataFrame:
    """OLS of sales on quantity, discount and shipping cost, with in-sample R².

    One aggregation computes the means and the population covariances of
    every feature pair and of each feature with sales (Spark's covariance
    aggregates are single-pass and numerically stable to merge).  The small
    centred normal equations are then solved on the driver:
    beta = Cov(x, x)^-1 Cov(x, y), intercept = mean(y) - beta . mean(x),
    R² = beta . Cov(x, y) / Var(y).
    """
    spark = lines.sparkSession
    feats = list(REGRESSION_FEATURES)
    cols = ("sales", *feats)
    data = lines.select(*[F.col(c).cast("double") for c in cols]).dropna()
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop("sales").alias("vy")]
    aggs += [F.avg(c).alias(f"m_{c}") for c in cols]
    aggs += [F.covar_pop(a, b).alias(f"c_{a}_{b}") for i, a in enumerate(feats) for b in feats[i:]]
    aggs += [F.covar_pop(a, "sales").alias(f"c_{a}_y") for a in feats]
    row = data.agg(*aggs).first()
    schema = ("coef_quantity double, coef_discount double, coef_shipping_cost double, "
              "intercept double, r2 double, rows bigint")
    n = int(row["n"])
    if n == 0:
        return spark.createDataFrame([(None, None, None, None, None, 0)], schema)
    d = len(feats)
    sxx = np.zeros((d, d))
    for i, a in enumerate(feats):
        for j in range(i, d):
            sxx[i, j] = sxx[j, i] = row[f"c_{a}_{feats[j]}"]
    sxy = np.array([row[f"c_{a}_y"] for a in feats])
    beta = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    intercept = row["m_sales"] - float(beta @ np.array([row[f"m_{a}"] for a in feats]))
    vy = row["vy"]
    r2 = float(beta @ sxy) / vy if vy else None
    values = [round(float(b), 4) for b in beta] + [round(float(intercept), 4),
                                                  None if r2 is None else round(r2, 4), n]
    return spark.createDataFrame([tuple(values)], schema)


def profiles(lines: DataFrame, key: str) -> DataFrame:
    """Per key: mean sales, profit, discount and quantity (0 when absent), line count."""
    return (lines.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.coalesce(F.avg("sales"), F.lit(0.0)).alias("avg_sales"),
                 F.coalesce(F.avg("profit"), F.lit(0.0)).alias("avg_profit"),
                 F.coalesce(F.avg("discount"), F.lit(0.0)).alias("avg_discount"),
                 F.coalesce(F.avg("quantity"), F.lit(0.0)).alias("avg_qty"),
                 F.count("order_id").alias("lines")))


def segment_profiles(lines: DataFrame) -> DataFrame:
    return profiles(lines, "segment")


def _feature_stats(prof: DataFrame) -> DataFrame:
    aggs = []
    for f in PROFILE_FEATURES:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"_m_{f}"),
                 F.stddev_pop(F.col(f).cast("double")).alias(f"_s_{f}")]
    return prof.agg(*aggs)


def _z(f: str):
    x = F.col(f).cast("double")
    return F.when(F.col(f"_s_{f}") == 0, F.lit(0.0)).otherwise(
        (x - F.col(f"_m_{f}")) / F.col(f"_s_{f}"))


def standardize(prof: DataFrame, key: str) -> DataFrame:
    """Z-scores of the profile features with the population std (0 if constant)."""
    stats = F.broadcast(_feature_stats(prof))
    return prof.crossJoin(stats).select(key, *[_z(f).alias(f) for f in PROFILE_FEATURES])


def standardize_profiles(prof: DataFrame) -> DataFrame:
    return standardize(prof, "segment")


def pca_scores(prof: DataFrame, key: str, k: int = 2) -> DataFrame:
    """Profiles with their first ``k`` principal-component scores.

    The standardised features are centred, so their covariance is one
    aggregation of pairwise products over all profile rows; the 5 x 5 matrix
    is decomposed on the driver.  Each axis is signed so its largest-magnitude
    loading is positive; explained ratios are the axes' variance shares.
    """
    stats = F.broadcast(_feature_stats(prof))
    z = prof.crossJoin(stats).select("*", *[_z(f).alias(f"_z_{f}") for f in PROFILE_FEATURES])
    d = len(PROFILE_FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = z.agg(*[F.sum(F.col(f"_z_{PROFILE_FEATURES[i]}") * F.col(f"_z_{PROFILE_FEATURES[j]}"))
                   .alias(f"_c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((d, d))
    for i, j in pairs:
        v = sums[f"_c{i}_{j}"] or 0.0
        cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = float(vals.sum())
    cols = []
    for c in range(k):
        axis = vecs[:, c]
        if axis[np.argmax(np.abs(axis))] < 0:
            axis = -axis
        score = None
        for f, w in zip(PROFILE_FEATURES, axis):
            term = F.col(f"_z_{f}") * F.lit(float(w))
            score = term if score is None else score + term
        cols.append(score.alias(f"pc{c + 1}"))
        ratio = float(vals[c]) / total if total > 0 else None
        cols.append(F.lit(ratio).cast("double").alias(f"explained_{c + 1}"))
    ordered = [x for c in range(k) for x in (f"pc{c + 1}",)] + [f"explained_{c + 1}" for c in range(k)]
    return z.select(key, *PROFILE_FEATURES, *cols).select(key, *PROFILE_FEATURES, *ordered)


def pca_profiles(prof: DataFrame) -> DataFrame:
    return pca_scores(prof, "segment")


def customer_pca_profiles(lines: DataFrame) -> DataFrame:
    """Customer profiles with two principal-component scores."""
    return pca_scores(profiles(lines, "customer_id"), "customer_id")


_PROFILE_SQL = """
SELECT segment, coalesce(avg(sales), 0.0) AS avg_sales, coalesce(avg(profit), 0.0) AS avg_profit,
       coalesce(avg(discount), 0.0) AS avg_discount, coalesce(avg(quantity), 0.0) AS avg_qty,
       count(order_id) AS lines
FROM lines WHERE segment IS NOT NULL GROUP BY 1
"""

# Reference SQL (DuckDB) for the segment profiles.
SEGMENT_PROFILES_SQL = with_clean_lines(_PROFILE_SQL)

# Reference SQL (DuckDB) for z-scores of the segment-profile features.
STANDARDIZE_PROFILES_SQL = with_clean_lines(f", p AS ({_PROFILE_SQL}) SELECT segment, " + ", ".join(
    f"CASE WHEN stddev_pop({f}) OVER () = 0 THEN 0.0 "
    f"ELSE ({f} - avg({f}) OVER ()) / stddev_pop({f}) OVER () END AS {f}" for f in PROFILE_FEATURES)
    + " FROM p")


def _det3(m: list[list[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = m
    return (f"(({a}) * (({e}) * ({i}) - ({f}) * ({h})) - ({b}) * (({d}) * ({i}) - ({f}) * ({g}))"
            f" + ({c}) * (({d}) * ({h}) - ({e}) * ({g})))")


def _regression_sql() -> str:
    q, d, c = REGRESSION_FEATURES
    cov = [[f"c_{q}_{q}", f"c_{q}_{d}", f"c_{q}_{c}"],
           [f"c_{q}_{d}", f"c_{d}_{d}", f"c_{d}_{c}"],
           [f"c_{q}_{c}", f"c_{d}_{c}", f"c_{c}_{c}"]]
    rhs = [f"c_{q}_y", f"c_{d}_y", f"c_{c}_y"]

    def replaced(col: int) -> list[list[str]]:
        return [[rhs[r] if k == col else cov[r][k] for k in range(3)] for r in range(3)]

    det = _det3(cov)
    betas = [f"{_det3(replaced(k))} / {det}" for k in range(3)]
    return with_clean_lines(f"""
, data AS (SELECT sales, {q}, {d}, {c} FROM lines
           WHERE sales IS NOT NULL AND {q} IS NOT NULL AND {d} IS NOT NULL AND {c} IS NOT NULL),
  m AS (SELECT count(*) AS n, var_pop(sales) AS vy, avg(sales) AS my, avg({q}) AS mq, avg({d}) AS md,
               avg({c}) AS mc,
               covar_pop({q}, {q}) AS c_{q}_{q}, covar_pop({q}, {d}) AS c_{q}_{d},
               covar_pop({q}, {c}) AS c_{q}_{c}, covar_pop({d}, {d}) AS c_{d}_{d},
               covar_pop({d}, {c}) AS c_{d}_{c}, covar_pop({c}, {c}) AS c_{c}_{c},
               covar_pop({q}, sales) AS c_{q}_y, covar_pop({d}, sales) AS c_{d}_y,
               covar_pop({c}, sales) AS c_{c}_y
        FROM data),
  b AS (SELECT *, {betas[0]} AS bq, {betas[1]} AS bd, {betas[2]} AS bc FROM m)
SELECT round(bq, 4) AS coef_quantity, round(bd, 4) AS coef_discount, round(bc, 4) AS coef_shipping_cost,
       round(my - bq * mq - bd * md - bc * mc, 4) AS intercept,
       round((bq * c_{q}_y + bd * c_{d}_y + bc * c_{c}_y) / vy, 4) AS r2, n AS rows
FROM b
""")


# Reference SQL (DuckDB) for the regression: the centred normal equations
# solved by Cramer's rule from covariance aggregates.
SALES_REGRESSION_SQL = _regression_sql()
