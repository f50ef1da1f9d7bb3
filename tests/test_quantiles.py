"""Exact percentiles against NumPy, and the sketch-based variants' bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from helpers import clean_lines

from salesframe.functions.quantiles import exact_percentiles
from salesframe.operators import marts, stats

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]


def _frame(spark, groups, values):
    return spark.createDataFrame(pd.DataFrame({"g": groups, "v": values}))


def test_exact_percentiles_with_a_hot_group_and_ties(spark):
    rng = np.random.default_rng(11)
    hot = np.concatenate([rng.lognormal(2, 2, 30000), np.repeat(7.25, 20000), [1e12, -1e12]])
    cold = rng.normal(0, 1, 500)
    values = np.concatenate([hot, cold, [3.0]])
    groups = ["hot"] * len(hot) + ["cold"] * len(cold) + [None]
    got = {r["g"]: [r[f"p{i}"] for i in range(len(PROBS))]
           for r in exact_percentiles(_frame(spark, groups, values), "v", PROBS, ["g"]).collect()}
    assert got["hot"] == pytest.approx(list(np.quantile(hot, PROBS)), rel=1e-12)
    assert got["cold"] == pytest.approx(list(np.quantile(cold, PROBS)), rel=1e-12)
    assert got[None] == [3.0] * len(PROBS)


def test_exact_percentiles_small_buckets_force_refinement(spark):
    rng = np.random.default_rng(2)
    values = rng.standard_cauchy(5000)
    df = _frame(spark, ["x"] * len(values), values)
    (row,) = exact_percentiles(df, "v", PROBS, ["g"], buckets=4, fetch_limit=10).collect()
    assert [row[f"p{i}"] for i in range(len(PROBS))] == pytest.approx(list(np.quantile(values, PROBS)))


def test_exact_percentiles_ignore_nulls_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "v double")
    (row,) = exact_percentiles(df, "v", [0.5]).collect()
    assert row["p0"] == 2.0
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_percentiles(empty, "v", [0.5]).collect() == []


def test_approximate_median_within_one_percent_of_rank(spark):
    rng = np.random.default_rng(4)
    margins = rng.normal(0.1, 0.3, 4000)
    lines = clean_lines(spark, [{"row_id": i, "order_id": "o", "category": "a" if i % 3 else "b",
                                 "sales": 10.0, "profit": float(m) * 10.0}
                                for i, m in enumerate(margins)])
    for r in stats.approx_median_margin_by_category(lines).collect():
        group = np.sort(margins[[(i % 3 != 0) == (r["category"] == "a") for i in range(len(margins))]])
        rank = np.searchsorted(group, r["margin"] - 1e-12)
        assert abs(rank - 0.5 * len(group)) <= 0.01 * len(group) + 1


def test_approximate_distinct_customers_exact_for_small_groups(spark):
    lines = clean_lines(spark, [{"row_id": i, "order_id": "o", "sales": 1.0, "region": "r",
                                 "order_date": pd.Timestamp("2012-03-05").date(),
                                 "customer_id": f"c{i % 97}"} for i in range(2000)])
    (row,) = marts.approx_distinct_customers_month(lines).collect()
    assert row["customers"] == 97


def test_sketch_counts_are_exact_for_small_groups(spark):
    from pyspark.sql import functions as F

    ids = spark.range(0, 300 * 120).select((F.col("id") % 300).alias("g"), (F.col("id") / 300).cast("int").alias("k"))
    rows = ids.filter(F.col("k") < (F.col("g") % 120) + 1).select(
        "g", F.concat(F.lit("C-"), F.col("g"), F.lit("-"), F.col("k")).alias("c"))
    got = rows.groupBy("g").agg(F.count_distinct("c").alias("exact"),
                                F.hll_sketch_estimate(F.hll_sketch_agg("c", marts.HLL_LG_CONFIG_K)).alias("est"))
    assert got.filter(F.col("exact") != F.col("est")).count() == 0


values_lists = st.lists(
    st.one_of(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False),
              st.sampled_from([0.0, -0.0, 1.5, 1.5000000000000002, -3.0, 1e-300])),
    min_size=1, max_size=300)


@settings(max_examples=25, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(values_lists, st.integers(min_value=2, max_value=64), st.integers(min_value=1, max_value=40))
def test_exact_percentiles_match_numpy_on_random_values(spark, values, buckets, fetch_limit):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    (row,) = exact_percentiles(df, "v", PROBS, buckets=buckets, fetch_limit=fetch_limit).collect()
    expected = np.quantile(np.array(values, dtype=float), PROBS)
    got = [row[f"p{i}"] for i in range(len(PROBS))]
    assert got == pytest.approx(list(expected), rel=1e-9, abs=1e-300)
