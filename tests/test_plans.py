"""Plan shapes: pushdown, no shuffle while cleaning, one exchange for the merge."""

from __future__ import annotations

from helpers import clean_lines
from test_changes import CHANGE_DDL, FEED

from salesframe import jobs
from salesframe.operators import changes, cleaning, slices


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_cleaning_is_one_stage_with_pushed_filters(spark, tables_dir):
    plan = _plan(jobs.clean_order_lines(spark, tables_dir))
    assert "Exchange" not in plan
    assert "IsNotNull(order_id)" in plan
    assert "order_date" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_slice_predicates_reach_the_scan(spark, tables_dir):
    lines = cleaning.clean_order_lines(jobs.extract(spark, tables_dir))
    plan = _plan(slices.slice_orders(lines, 2012, 2013, "Delta", ["Furniture", "Technology"]))
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    assert "EqualTo(region,Delta)" in pushed
    assert "In(category" in pushed


def test_labels_resolve_before_filtering(spark, tables_dir):
    lines = cleaning.clean_order_lines(jobs.extract(spark, tables_dir))
    by_label = slices.slice_by_labels(lines, jobs.labels(spark, tables_dir), 2011, 2014, "Дельта", ["Мебель и интерьер"])
    by_value = slices.slice_orders(lines, 2011, 2014, "Delta", ["Furniture"])
    assert by_label.count() == by_value.count() > 0
    assert "EqualTo(region,Delta)" in _plan(by_label)


def test_change_merge_shuffles_once_with_a_map_side_limit(spark, tables_dir):
    plan = _plan(changes.current_lines(jobs.lines(spark, tables_dir), jobs.change_feed(spark, tables_dir)))
    assert plan.count("Exchange hashpartitioning(row_id") == 1
    assert "WindowGroupLimit" in plan


def test_only_repeated_row_ids_are_compared_by_the_merge(spark, monkeypatch):
    # Made-up lines: row_ids 0 to 1999, of which 0 to 9 occur twice, and changes to 1, 3, 9 and others.
    base = clean_lines(spark, [{"row_id": i % 2000, "order_id": f"A-{i}", "sales": 1.0 + i} for i in range(2010)])
    compared, latest = [], changes.latest_versions
    monkeypatch.setattr(changes, "latest_versions", lambda rows, *keys: compared.append(rows) or latest(rows, *keys))
    current = changes.current_lines(base, spark.createDataFrame(FEED, CHANGE_DDL))
    assert current.count() == current.select("row_id").distinct().count() == 1999
    assert 20 <= compared[0].count() < 40


def test_unknown_label_selects_nothing(spark, tables_dir):
    lines = cleaning.clean_order_lines(jobs.extract(spark, tables_dir))
    assert slices.slice_by_labels(lines, jobs.labels(spark, tables_dir), region_label="Atlantis").count() == 0


def test_current_lines_are_keyed_by_row_id(spark, odd_dir):
    current = jobs.change_feed_upsert(spark, odd_dir)
    assert current.count() == current.select("row_id").distinct().count()


def test_dashboard_domains_and_saved_slices_scan_the_lines_once(spark, tables_dir):
    domains = _plan(jobs.filter_domains(spark, tables_dir))
    assert domains.count("order_extract.parquet") == 1
    kpis = jobs.saved_slice_kpis(spark, tables_dir)
    # The cube of the lines is checkpointed while the plan is built, so the
    # final plan reads only the checkpoint and the small filter tables.
    assert "order_extract.parquet" not in _plan(kpis)
    assert kpis.count() == jobs.read_table(spark, tables_dir, "dashboard_filters").count()
