"""Publishing jobs against their reference SQL on the sf0.01 tables.

The refresh gate needs at least 10,000 clean lines, which the smallest
scale does not have.
"""

from __future__ import annotations

import os

import pytest
from helpers import assert_rows_close, data_root, duck, duck_rows, spark_rows

from salesframe import jobs
from salesframe.plans import refresh, reports, warehouse

CASES = {
    "etl_refresh": (jobs.etl_refresh, refresh.ETL_REFRESH_SQL),
    "load_order_lines": (jobs.load_order_lines, refresh.LOAD_ORDER_LINES_SQL),
    "eda_report": (jobs.eda_report, reports.EDA_REPORT_SQL),
    "rowstore_warehouse_load": (jobs.rowstore_warehouse_load, warehouse.ROWSTORE_WAREHOUSE_LOAD_SQL),
    "columnar_warehouse_load": (jobs.columnar_warehouse_load, warehouse.COLUMNAR_WAREHOUSE_LOAD_SQL),
    "warehouse_star_load": (jobs.warehouse_star_load, warehouse.WAREHOUSE_STAR_LOAD_SQL),
    "segment_year_sales": (jobs.segment_year_sales, warehouse.SEGMENT_YEAR_SALES_SQL),
}


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("name", list(CASES))
def test_job_matches_reference_sql(spark, mid_dir, name):
    job, sql = CASES[name]
    assert_rows_close(spark_rows(job(spark, mid_dir)), duck_rows(duck(mid_dir), sql))


def test_stored_table_feeds_the_analyses(spark, mid_dir):
    jobs.etl_refresh(spark, mid_dir)
    assert os.path.exists(jobs.stored_table_path(spark, mid_dir))
    assert jobs.load_order_lines(spark, mid_dir).count() == jobs.lines(spark, mid_dir).count()
