"""Properties that hold for any input: layout invariance and conservation laws."""

from __future__ import annotations

import pytest
from helpers import assert_rows_close, spark_rows
from pyspark.sql import functions as F

from salesframe import jobs
from salesframe.functions.quantiles import exact_percentiles
from salesframe.operators import changes, marts, rankings
from salesframe.plans import warehouse


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    return jobs.lines(spark, odd_dir).cache()


def test_marts_do_not_depend_on_partitioning(spark, lines):
    once = spark_rows(marts.mart_region_year(lines))
    spread = spark_rows(marts.mart_region_year(lines.repartition(13, "row_id")))
    assert_rows_close(once, spread)


def test_percentiles_do_not_depend_on_partitioning(spark, lines):
    a = exact_percentiles(lines, "sales", [0.1, 0.5, 0.9], ["region"]).collect()
    b = exact_percentiles(lines.repartition(7), "sales", [0.1, 0.5, 0.9], ["region"]).collect()
    assert_rows_close([tuple(r) for r in a], [tuple(r) for r in b], rel=0)


def test_mart_conserves_lines_and_revenue(lines):
    (total,) = lines.agg(F.count(F.lit(1)), F.sum("sales")).collect()
    (mart,) = marts.mart_region_year(lines).agg(F.sum("order_lines"), F.sum("revenue")).collect()
    assert mart[0] == total[0]
    assert mart[1] == pytest.approx(total[1])


def test_star_join_keeps_every_line_with_a_customer(spark, odd_dir, lines):
    fact, dim, _, _ = warehouse.star_tables(lines, jobs.targets(spark, odd_dir))
    (with_customer,) = lines.filter(F.col("customer_id").isNotNull()).agg(F.count(F.lit(1))).collect()
    (joined,) = warehouse.segment_year_sales(fact, dim).agg(F.sum("order_lines")).collect()
    assert joined[0] == with_customer[0]
    assert dim.count() == dim.select("customer_id").distinct().count()


def test_month_mart_customers_never_exceed_lines(lines):
    bad = marts.mart_region_month(lines).join(
        lines.withColumn("month", F.trunc("order_date", "month").cast("date"))
        .groupBy("month", "region").agg(F.count(F.lit(1)).alias("n")),
        ["month", "region"]).filter(F.col("customers") > F.col("n"))
    assert bad.count() == 0


def test_top_k_is_a_prefix_of_the_full_ranking(lines):
    top = [r["region"] for r in rankings.top_regions(lines, k=3).collect()]
    full = [r["region"] for r in rankings.top_regions(lines, k=1000).collect()]
    assert top == full[:3]


def test_applying_the_feed_twice_changes_nothing(spark, odd_dir, lines):
    feed = jobs.change_feed(spark, odd_dir)
    once = changes.current_lines(lines, feed)
    twice = changes.current_lines(once, feed)
    assert_rows_close(spark_rows(once), spark_rows(twice))
