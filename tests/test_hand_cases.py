"""Hand-computed cases for marts, rankings, slices, quality and statistics."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from helpers import clean_lines

from salesframe.operators import marts, models, quality, rankings, slices, stats


def _line(**kw):
    base = {"row_id": 1, "order_id": "A-2011-1", "sales": 1.0, "year": 2011, "region": "R",
            "country": "C", "category": "K", "segment": "S", "order_date": dt.date(2011, 1, 1)}
    base.update(kw)
    return base


def test_mean_and_weighted_margins(spark):
    lines = clean_lines(spark, [
        _line(row_id=1, sales=100.0, profit=50.0, profit_margin=0.5),
        _line(row_id=2, sales=900.0, profit=90.0, profit_margin=0.1),
    ])
    (a,) = marts.mart_region_year(lines).collect()
    (w,) = marts.mart_region_year_weighted(lines).collect()
    assert a["avg_margin"] == pytest.approx(0.30)
    assert w["margin"] == pytest.approx(0.14)
    assert a["order_lines"] == 2 and a["revenue"] == 1000.0


def test_all_null_profit_sums_to_null_in_marts(spark):
    lines = clean_lines(spark, [_line(row_id=1, profit=None), _line(row_id=2, profit=None)])
    (a,) = marts.mart_region_year(lines).collect()
    assert a["profit"] is None and a["avg_margin"] is None


def test_kpi_margin_denominator_is_at_least_one(spark):
    lines = clean_lines(spark, [_line(sales=0.5, profit=0.25)])
    (k,) = slices.kpi_totals(lines).collect()
    assert k["margin_pct"] == pytest.approx(25.0)


def test_empty_slice_gives_zeros(spark):
    lines = clean_lines(spark, [_line(year=2011)])
    (k,) = slices.kpi_totals(slices.slice_orders(lines, 2012, 2012)).collect()
    assert (k["revenue"], k["profit"], k["margin_pct"], k["lines"]) == (0.0, 0.0, 0.0, 0)


def test_null_keys_dropped_or_kept_by_report(spark):
    lines = clean_lines(spark, [_line(row_id=1, category=None, region=None, sales=5.0),
                                _line(row_id=2, sales=7.0)])
    cats = {r["category"] for r in slices.category_totals(lines).collect()}
    regions = {r["region"] for r in rankings.top_regions(lines).collect()}
    assert cats == {"K"}
    assert regions == {None, "R"}


def test_yoy_growth_skips_missing_years(spark):
    lines = clean_lines(spark, [_line(row_id=1, year=2011, sales=100.0),
                                _line(row_id=2, year=2012, sales=150.0),
                                _line(row_id=3, year=2014, sales=75.0)])
    got = {r["yr"]: r["yoy_pct"] for r in rankings.yoy_growth(lines).collect()}
    assert got == {2012: 50.0, 2014: -50.0}


def test_top_subcategories_keeps_ties(spark):
    profits = [9, 8, 7, 6, 5, 5, 4]
    lines = clean_lines(spark, [_line(row_id=i, sub_category=f"s{i}", profit=float(p))
                                for i, p in enumerate(profits)])
    ranks = sorted(r["rnk"] for r in rankings.top_subcategories(lines).collect())
    assert ranks == [1, 2, 3, 4, 5, 5]


def test_running_share_uses_range_frame(spark):
    mart = spark.createDataFrame(
        [("R", "A", 2011, 1, 100.0, 0.0, 0.0), ("R", "B", 2011, 1, 300.0, 0.0, 0.0),
         ("R", "A", 2012, 1, 100.0, 0.0, 0.0)],
        "region string, country string, year int, order_lines bigint, revenue double, profit double, "
        "avg_margin double")
    got = sorted(r["cumulative_share"] for r in rankings.running_revenue_share(mart).collect())
    assert got == pytest.approx([0.2, 0.25, 0.75])


def test_quality_date_share_bound_is_strict(spark):
    rows = [_line(row_id=i, order_date=dt.date(2011, 1, 1)) for i in range(99)]
    rows.append(_line(row_id=99, order_date=None))
    report = {r["check"]: r for r in quality.quality_report(clean_lines(spark, rows), 1).collect()}
    assert report["order_dates_populated"]["ok"] is False
    assert report["order_dates_populated"]["value"] == pytest.approx(0.99)


def test_quality_on_empty_table(spark):
    report = {r["check"]: r["ok"] for r in quality.quality_report(clean_lines(spark, [])).collect()}
    assert report == {"row_count": False, "no_null_order_id": True, "positive_sales": True,
                      "profit_margin_range": False, "valid_years": True, "regions_present": False,
                      "order_dates_populated": False}


def test_quality_gate_names_failed_checks(spark):
    report = quality.quality_report(clean_lines(spark, [_line()]), min_rows=10)
    with pytest.raises(quality.QualityGateError) as err:
        quality.gate(report)
    assert "row_count" in str(err.value) and "regions_present" in str(err.value)


def test_summary_stats_corrections(spark):
    lines = clean_lines(spark, [_line(row_id=i, sales=v, profit=None, quantity=None,
                                      profit_margin=None, delivery_days=None)
                                for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 10.0])])
    got = {r["variable"]: r for r in stats.summary_stats(lines).collect()}
    s = got["sales"]
    assert s["mean"] == pytest.approx(4.0)
    assert s["std"] == pytest.approx(3.535534, rel=1e-6)
    assert s["p95"] == pytest.approx(8.8)
    assert s["skew"] == pytest.approx(1.697056, rel=1e-6)
    assert s["kurtosis"] == pytest.approx(3.152, rel=1e-6)
    assert got["profit"]["count"] == 0 and got["profit"]["mean"] is None


def test_constant_variable_has_zero_skew(spark):
    lines = clean_lines(spark, [_line(row_id=i, sales=2.0) for i in range(5)])
    s = {r["variable"]: r for r in stats.summary_stats(lines).collect()}["sales"]
    assert (s["skew"], s["kurtosis"]) == (0.0, 0.0)


def test_winsorize_caps_upper_tail_only(spark):
    lines = clean_lines(spark, [_line(row_id=i, profit=v) for i, v in
                                enumerate([1.0, 2.0, 3.0, 4.0, 10.0, None])])
    got = sorted(r["profit_capped"] for r in stats.winsorize_profit(lines).collect())
    assert got == pytest.approx([1.0, 2.0, 3.0, 4.0, 9.76])


def test_histogram_area_is_one_and_all_bins_present(spark):
    capped = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 2, 3, 7, 9, 9, 9])],
                                   "row_id bigint, profit_capped double")
    hist = stats.profit_histogram(capped).collect()
    assert [r["bin"] for r in hist] == list(range(1, 61))
    width = hist[0]["upper"] - hist[0]["lower"]
    assert sum(r["density"] * width for r in hist) == pytest.approx(1.0)
    assert sum(r["count"] for r in hist) == 8 and hist[-1]["count"] == 3


def test_histogram_constant_values_widen_range(spark):
    capped = spark.createDataFrame([(1, 5.0), (2, 5.0)], "row_id bigint, profit_capped double")
    hist = stats.profit_histogram(capped).collect()
    assert hist[0]["lower"] == 4.5 and hist[-1]["upper"] == pytest.approx(5.5)
    assert sum(r["count"] for r in hist) == 2


def test_welch_example(spark):
    rows = [_line(row_id=i, discount=0.0, profit=v) for i, v in enumerate([10.0, 12.0, 14.0, 16.0])]
    rows += [_line(row_id=10 + i, discount=0.2, profit=v) for i, v in enumerate([1.0, 5.0, 9.0])]
    rows += [_line(row_id=20, discount=None, profit=100.0), _line(row_id=21, discount=-0.1, profit=3.0)]
    (r,) = stats.welch_t_test(clean_lines(spark, rows)).collect()
    assert (r["n_no_discount"], r["n_discount"]) == (4, 3)
    assert r["t"] == pytest.approx(3.0237)
    assert r["df"] == pytest.approx(3.234719, rel=1e-6)
    assert r["p"] == pytest.approx(0.051358, rel=1e-4)


def test_anova_example(spark):
    groups = {"a": [1, 2, 3], "b": [2, 3, 4], "c": [6, 7, 8]}
    rows = [_line(row_id=i * 10 + j, segment=g, profit=float(v))
            for i, (g, vs) in enumerate(groups.items()) for j, v in enumerate(vs)]
    got = {r["source"]: r for r in stats.anova_segments(clean_lines(spark, rows)).collect()}
    assert got["segment"]["sum_sq"] == pytest.approx(42.0)
    assert got["residuals"]["sum_sq"] == pytest.approx(6.0)
    assert got["segment"]["f"] == pytest.approx(21.0)
    assert got["segment"]["p"] == pytest.approx(0.001953125, rel=1e-9)
    assert (got["segment"]["df"], got["residuals"]["df"]) == (2, 6)


def test_standardize_uses_population_std(spark):
    prof = spark.createDataFrame(
        [(s, v, 1.0, 0.0, 2.0, 3) for s, v in [("a", 1.0), ("b", 2.0), ("c", 6.0)]],
        "segment string, avg_sales double, avg_profit double, avg_discount double, avg_qty double, lines bigint")
    got = {r["segment"]: r for r in models.standardize_profiles(prof).collect()}
    assert [got[k]["avg_sales"] for k in "abc"] == pytest.approx([-0.925820, -0.462910, 1.388730], rel=1e-5)
    assert got["a"]["avg_profit"] == 0.0 and got["a"]["lines"] == 0.0


def test_regression_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    n = 300
    q = rng.integers(1, 10, n).astype(float)
    d = rng.choice([0.0, 0.1, 0.2, 0.5], n)
    c = rng.gamma(2.0, 10.0, n)
    y = 5.0 + 3.0 * q - 40.0 * d + 2.0 * c + rng.normal(0, 5, n)
    rows = [_line(row_id=i, sales=float(y[i]), quantity=float(q[i]), discount=float(d[i]),
                  shipping_cost=float(c[i])) for i in range(n)]
    rows.append(_line(row_id=999, sales=1.0, quantity=None, discount=0.0, shipping_cost=1.0))
    (r,) = models.sales_regression(clean_lines(spark, rows)).collect()
    x = np.column_stack([np.ones(n), q, d, c])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fitted = x @ beta
    r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r["rows"] == n
    assert [r["intercept"], r["coef_quantity"], r["coef_discount"], r["coef_shipping_cost"]] == \
        pytest.approx([round(b, 4) for b in beta], abs=2e-4)
    assert r["r2"] == pytest.approx(round(r2, 4), abs=1e-4)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(5)
    raw = rng.normal(size=(12, 5)) * [100, 10, 0.1, 3, 50]
    prof = spark.createDataFrame([(f"c{i}", *map(float, raw[i, :4]), int(abs(raw[i, 4])) + 1)
                                  for i in range(12)],
                                 "customer_id string, avg_sales double, avg_profit double, "
                                 "avg_discount double, avg_qty double, lines bigint")
    got = {r["customer_id"]: r for r in models.pca_scores(prof, "customer_id").collect()}
    x = np.array([[got[f"c{i}"][f] for f in models.PROFILE_FEATURES] for i in range(12)], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    vals, vecs = np.linalg.eigh(z.T @ z)
    order = np.argsort(vals)[::-1]
    for c in range(2):
        axis = vecs[:, order[c]]
        axis = axis if axis[np.argmax(np.abs(axis))] > 0 else -axis
        expected = z @ axis
        actual = [got[f"c{i}"][f"pc{c + 1}"] for i in range(12)]
        assert actual == pytest.approx(expected, abs=1e-9)
        share = vals[order[c]] / vals.sum()
        assert got["c0"][f"explained_{c + 1}"] == pytest.approx(share)


def test_three_segment_pca_explains_everything(spark):
    prof = spark.createDataFrame(
        [("a", 1.0, 2.0, 0.1, 3.0, 10), ("b", 2.0, 1.0, 0.2, 4.0, 20), ("c", 5.0, 7.0, 0.1, 1.0, 5)],
        "segment string, avg_sales double, avg_profit double, avg_discount double, avg_qty double, lines bigint")
    (r, *_) = models.pca_profiles(prof).collect()
    assert r["explained_1"] + r["explained_2"] == pytest.approx(1.0)


def test_segment_share_sums_to_one(spark):
    lines = clean_lines(spark, [_line(row_id=1, segment="a", profit=30.0),
                                _line(row_id=2, segment="b", profit=-10.0),
                                _line(row_id=3, segment=None, profit=99.0)])
    got = {r["segment"]: r["share"] for r in slices.segment_profit_share(lines).collect()}
    assert got == pytest.approx({"a": 1.5, "b": -0.5})
    assert math.isclose(sum(got.values()), 1.0)


def test_display_table_relabels_and_rejects_shared_names(spark):
    dictionary = spark.createDataFrame(
        [("region", "R", "Region R"), ("column", "region", "Where"), ("column", "revenue", "Money"),
         ("column", "sales", "Money")], "dimension string, stored_value string, display_label string")
    df = spark.createDataFrame([("R", 2011, 5.0), ("Q", 2012, 1.0)], "region string, year int, revenue double")
    shown = slices.display_table(df, dictionary)
    assert shown.columns == ["Where", "year", "Money"]
    assert sorted(r["Where"] for r in shown.collect()) == ["Q", "Region R"]
    both = spark.createDataFrame([(1.0, 2.0)], "sales double, revenue double")
    with pytest.raises(slices.DuplicateColumnLabelError):
        slices.display_table(both, dictionary)
