"""Tables by month, stored summaries of slices, and slices as SQL functions."""

from __future__ import annotations

import bisect
import datetime as dt
import os

import pytest
from helpers import assert_rows_close, clean_lines, duck, duck_rows, spark_rows
from pyspark.sql import functions as F

from salesframe import jobs
from salesframe.operators import slices
from salesframe.plans import monthly, sql_slices, summaries
from salesframe.sources import versions


def _line(row_id, month, sales=1.0, **more):
    return {"row_id": row_id, "order_date": month and dt.date(2014, month, 1 + row_id % 28), "sales": sales, "year": 2014, **more}


FIRST = [_line(1, 1), _line(2, 1), _line(2, 1), _line(3, 2, city="X"), _line(4, 3), _line(5, None)]


def _files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def _refresh(spark, rows, path):
    return {r.month and r.month.month: (r.action, r.lines) for r in monthly.refresh_months(clean_lines(spark, rows), path).collect()}


def _stored(spark, path):
    return spark_rows(monthly.read_months(spark, path, clean_lines(spark, []).schema))


def test_only_changed_months_are_rewritten(spark, tmp_path):
    path = str(tmp_path / "lines")
    assert _refresh(spark, FIRST, path) == {1: ("added", 3), 2: ("added", 1), 3: ("added", 1), None: ("added", 1)}
    before = _files(path)
    assert _refresh(spark, FIRST[::-1], path) == {1: ("kept", 3), 2: ("kept", 1), 3: ("kept", 1), None: ("kept", 1)}
    assert _files(path) == before

    # One of two equal lines goes, a value moves to another column, a month ends and another begins.
    second = [_line(1, 1), _line(2, 1), _line(3, 2, state="X"), _line(5, None), _line(6, 4)]
    assert _refresh(spark, second, path) == {
        1: ("rewritten", 2), 2: ("rewritten", 1), 3: ("removed", 0), 4: ("added", 1), None: ("kept", 1)}
    assert {f for f in before if monthly.UNDATED in f} <= _files(path)
    assert_rows_close(_stored(spark, path), spark_rows(clean_lines(spark, second)))

    # Back to the first state: months return to places that hold older files.
    _refresh(spark, FIRST, path)
    assert_rows_close(_stored(spark, path), spark_rows(clean_lines(spark, FIRST)))
    assert {action for action, _ in _refresh(spark, [], path).values()} == {"removed"}
    assert _stored(spark, path) == [] and _refresh(spark, [], path) == {}


def test_a_stopped_refresh_leaves_the_months_as_they_were(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "lines")
    _refresh(spark, FIRST, path)

    def stop(*_):
        raise RuntimeError("stopped")

    second = [_line(1, 1, 9.0), _line(7, 3)]
    with monkeypatch.context() as patched:
        patched.setattr(versions, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            _refresh(spark, second, path)
    assert_rows_close(_stored(spark, path), spark_rows(clean_lines(spark, FIRST)))
    _refresh(spark, second, path)
    assert_rows_close(_stored(spark, path), spark_rows(clean_lines(spark, second)))


def _assert_rank(value, wanted, values):
    """``value`` is one of the sorted ``values`` and its rank is within 1 % of the wanted one."""
    if not values:
        assert value is None
        return
    first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
    slack = max(1, 0.01 * len(values))
    assert first <= last and first - slack <= wanted * len(values) <= last + slack


@pytest.mark.parametrize("which", ["scale", "odd"])
def test_saved_slices_from_summaries(spark, which, tables_dir, odd_dir):
    tables = tables_dir if which == "scale" else odd_dir
    found = {r.filter_id: r for r in jobs.saved_slice_distributions(spark, tables).collect()}
    exact = duck_rows(duck(tables), summaries.SAVED_SLICE_VALUES_SQL)
    assert len(found) == len(exact)
    for filter_id, lines, customers, sales, margins in exact:
        row = found[filter_id]
        assert row.lines == lines
        assert abs(row.customers - customers) <= (0.05 * customers if customers > 100 else 0)
        _assert_rank(row.sales_median, 0.5, sales)
        _assert_rank(row.sales_p95, 0.95, sales)
        _assert_rank(row.margin_median, 0.5, margins)


def _numbered(spark, start, end):
    """Lines with 30,000 customers, sales from 0 up and no margins."""
    return spark.range(start, end).select(
        (2012 + F.col("id") % 2).cast("int").alias("year"), F.lit("R").alias("region"), F.lit(None).cast("string").alias("category"),
        (F.col("id") % 30_000).cast("string").alias("customer_id"), F.col("id").cast("double").alias("sales"),
        F.lit(None).cast("double").alias("profit_margin"))


def test_new_lines_are_merged_into_the_summaries(spark, tmp_path):
    path = str(tmp_path / "cells")
    summaries.store_summaries(_numbered(spark, 0, 100_000), path)
    stored = summaries.add_lines(_numbered(spark, 100_000, 200_000), path)
    assert stored.count() == 2
    total = summaries.figures(summaries.merge(stored)).first()
    assert total.lines == 200_000 and total.margin_median is None
    assert total.customers == pytest.approx(30_000, rel=0.05)
    assert total.sales_median == pytest.approx(100_000, abs=2_000) and total.sales_p95 == pytest.approx(190_000, abs=2_000)


def test_customers_that_two_slices_share(spark):
    rows = [_line(i, 1, region=r, customer_id=f"c{c}") for i, (r, c) in enumerate([("A", 1), ("A", 2), ("A", ""), ("B", 2), ("B", 3), ("B", "")])]
    cells = summaries.summarise(clean_lines(spark, rows))
    shared = summaries.shared_customers(cells, F.col("region") == "A", F.col("region") == "B").first()
    assert tuple(shared) == (3, 3, 2, 4)


def test_slice_functions_follow_the_stored_table(spark, tmp_path):
    rows = [_line(1, 1, 10.0, region="A", category="x", profit=2.0), _line(2, 1, 30.0, region="A", category="y"),
            _line(3, 1, 50.0, region=None, category="x"), {"row_id": 4, "region": "B", "sales": 1.0}]
    for factor in (1, 2):
        lines = clean_lines(spark, [{**r, "sales": r["sales"] * factor} for r in rows])
        sql_slices.define_slice_functions(spark, lines, str(tmp_path), "function_lines")
        for region, categories in ((None, None), ("A", []), ("A", ["x"]), (None, ["x", "z"]), ("C", None)):
            call = "({}, {}, {}, {})".format(2011, 2014, f"'{region}'" if region else "NULL",
                                             "NULL" if categories is None else "array({})".format(", ".join(f"'{c}'" for c in categories)))
            expected = slices.slice_orders(lines, 2011, 2014, region, categories or ())
            assert_rows_close(spark_rows(spark.sql(f"SELECT * FROM order_slice{call}")), spark_rows(expected))
            assert_rows_close(spark_rows(spark.sql(f"SELECT * FROM order_slice_totals{call}")), spark_rows(slices.kpi_totals(expected)))
        totals = {r.region: (r.revenue, r.lines) for r in sql_slices.totals_by_region(spark, "function_lines").collect()}
        assert totals == {"A": (40.0 * factor, 2), "B": (0.0, 0)}


def test_filters_of_a_slice_function_reach_the_scan(spark, tmp_path, capsys):
    sql_slices.define_slice_functions(spark, clean_lines(spark, [_line(1, 1, region="A")]), str(tmp_path), "scanned_lines")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        spark.sql("SELECT * FROM order_slice_totals(2012, 2013, 'A', NULL)").explain()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    plan = capsys.readouterr().out
    assert "EqualTo(region,A)" in plan and "GreaterThanOrEqual(year,2012)" in plan
