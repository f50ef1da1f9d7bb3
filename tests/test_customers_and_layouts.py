"""Buying behaviour, lasting views, file layouts, chosen slices and reports."""

from __future__ import annotations

import collections
import os
from datetime import date

import pytest
from helpers import assert_rows_close, clean_lines, duck, duck_rows, spark_rows

from salesframe import __main__ as command_line
from salesframe import jobs
from salesframe.operators import customers, quality, search
from salesframe.plans import refresh
from salesframe.sources.catalog import replace_bucketed_table


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["customer_cohorts", "bought_together"])
def test_buying_behaviour_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    sql = getattr(customers, name.upper() + "_SQL")
    assert_rows_close(spark_rows(getattr(jobs, name)(spark, tables)), duck_rows(duck(tables), sql))


def test_mart_views_outlive_the_session(spark, tables_dir):
    report = {r.view_name: r for r in jobs.persistent_mart_views(spark, tables_dir).collect()}
    again = jobs.persistent_mart_views(spark, tables_dir)
    assert {r.view_name: r.row_count for r in again.collect()} == {k: r.row_count for k, r in report.items()}
    later = spark.newSession()
    for name in refresh.MART_VIEWS:
        assert_rows_close(spark_rows(later.table(f"default.{name}")), spark_rows(getattr(jobs, name)(spark, tables_dir)))


def test_a_common_key_is_written_to_a_bounded_number_of_files(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, id, 0) as customer_id").repartition(16)
    replace_bucketed_table(rows, "bucket_layout", str(tmp_path / "t"), "customer_id", 4, files=3)
    buckets = collections.Counter(f.split("_")[-1] for f in os.listdir(tmp_path / "t") if f.startswith("part"))
    assert len(buckets) == 4 and max(buckets.values()) == 3 and spark.table("bucket_layout").count() == 20_000


def test_a_common_region_and_date_is_split(spark, tables_dir):
    one = jobs.lines(spark, tables_dir).selectExpr("'Delta' as region", "date'2012-01-01' as order_date", "row_id")
    sizes = one.repartitionByRange(4, "region", "order_date", "row_id").rdd.glom().map(len).collect()
    assert min(sizes) > 0.5 * max(sizes)


def test_a_failed_refresh_leaves_no_staged_copy(spark, tables_dir, tmp_path):
    with pytest.raises(quality.QualityGateError):
        refresh.etl_refresh(spark, jobs.extract(spark, tables_dir), jobs.labels(spark, tables_dir), str(tmp_path),
                            table="never_published", min_rows=10**9)
    assert not os.listdir(tmp_path / refresh.CLEAN_TABLE) and not spark.catalog.tableExists("never_published")


def test_the_incremental_refresh_names_failed_checks(spark, tables_dir):
    with pytest.raises(quality.QualityGateError, match="valid_years"):
        jobs.incremental_refresh(spark, tables_dir)


def test_slices_can_be_chosen(spark, tables_dir, capsys):
    lines = jobs.slice_orders(spark, tables_dir, year_from=2012, year_to=2012, categories=["Technology"]).collect()
    assert lines and {(r.year, r.category) for r in lines} == {(2012, "Technology")}
    assert jobs.kpi_totals(spark, tables_dir, year_from=2012, year_to=2012, categories=["Technology"]).first().lines == len(lines)
    label = jobs.labels(spark, tables_dir).filter("dimension = 'category' and stored_value = 'Technology'").first().display_label
    assert jobs.slice_by_labels(spark, tables_dir, categories=[label], year_from=2012, year_to=2012).count() == len(lines)
    assert command_line.main(["kpi_totals", tables_dir, "--year-from", "2012", "--year-to", "2012", "--category", "Technology"]) == 0
    assert str(len(lines)) in capsys.readouterr().out


def test_the_display_table_keeps_its_order(spark, tables_dir):
    stored = jobs.region_year_summary(spark, tables_dir).orderBy("region", "year").collect()
    shown = jobs.display_table(spark, tables_dir).collect()
    assert [r[1] for r in shown] == [r[1] for r in stored] and [r[2] for r in shown] == [r[2] for r in stored]


@pytest.mark.parametrize("report, tables", [
    (jobs.eda_report, ["revenue_by_region", "profit_histogram", "normal_fit", "top_categories", "shape"]),
    (jobs.stats_models_report, ["pca_profiles", "explained_variance"]),
    (jobs.r_analysis_report, ["six_number_summary", "median_margin_by_category"])])
def test_reports_deliver_their_tables(spark, tables_dir, report, tables):
    assert report(spark, tables_dir).count() > 0
    for name in tables:
        assert spark.read.parquet(os.path.join(jobs._home(spark, tables_dir, report.__name__), name)).count() > 0


def test_approximate_percentiles_are_close(spark, tables_dir):
    exact = {r.variable: r for r in jobs.summary_stats(spark, tables_dir).collect()}
    for row in jobs.approx_summary_percentiles(spark, tables_dir).collect():
        assert row.p50 == pytest.approx(exact[row.variable].p50, rel=0.05, abs=0.05)


def test_labels_and_relevance(spark, tables_dir):
    labelled = jobs.quality_report_labels(spark, tables_dir).collect()
    assert len(labelled) == 7 and any(r.label != r.check for r in labelled)
    products = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y"), ("d", None)], "product_id string, sub_category string")
    results = spark.createDataFrame([(1, 1, "b"), (1, 2, "a"), (1, 3, "c"), (2, 1, "d")], "request_id long, rank int, product_id string")
    requests = spark.createDataFrame([(1,), (2,), (3,), (4,)], "request_id long")
    choices = spark.createDataFrame([(1, "a"), (1, "a"), (2, "d"), (3, "zz"), (9, "a")], "request_id long, product_id string")
    got = search.search_relevance_report(results, requests, choices, products).collect()
    assert sorted(map(tuple, got)) == [(1, 3, 1, 1, 2, 2), (2, 1, 1, 1, 1, 0), (3, 0, 1, 0, None, 0)]
    report = jobs.search_relevance_report(spark, tables_dir)
    assert report.filter("found > chosen or found > results").count() == 0 < report.count()


def test_cohort_of_a_single_customer(spark):
    rows = [{"customer_id": "A", "order_date": d, "sales": 1.0} for d in
            (date(2012, 1, 31), date(2012, 3, 1))]
    got = customers.customer_cohorts(clean_lines(spark, rows)).orderBy("months_since").collect()
    assert [(r.months_since, r.customers, r.retention) for r in got] == [(0, 1, 1.0), (2, 1, 1.0)]
