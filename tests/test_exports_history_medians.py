"""Folders of exports, versions of lines over time, and medians of many groups."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from helpers import clean_lines, spark_rows

from salesframe.functions.quantiles import group_medians
from salesframe.operators import changes, customers
from salesframe.plans import refresh
from salesframe.schema import EXTRACT_COLUMNS

DISPLAY = {"sub_category": "Sub-Category", "ji_lu_shu": "ji_lu-shu", "market2": "Market2", "row_id": "Row ID",
           "order_id": " Order ID", "ship_mode": "Ship Mode"}


def test_exports_with_different_headers_make_one_table(spark, tmp_path):
    line = {c: "" for c in EXTRACT_COLUMNS} | {"order_id": "A-2012-1", "sales": "5", "sub_category": "Chairs", "market2": "EU"}
    shown = list(reversed(EXTRACT_COLUMNS))
    for name, columns, headers, row_id in [("a", EXTRACT_COLUMNS, EXTRACT_COLUMNS, "1"),
                                           ("b", shown, [DISPLAY.get(c, c.capitalize()) for c in shown], "2"),
                                           ("c", EXTRACT_COLUMNS, EXTRACT_COLUMNS, "3")]:
        cells = [(line | {"row_id": row_id, "product_name": '"Desk, ""big"""'})[c] for c in columns]
        (tmp_path / f"{name}.csv").write_text(",".join(headers) + "\n" + ",".join(cells) + "\n")
    (tmp_path / "empty.csv").write_text("")
    rows = refresh.load_exports(spark, str(tmp_path)).orderBy("row_id").collect()
    assert [r.row_id for r in rows] == [1, 2, 3]
    assert {(r.order_id, r.sales, r.sub_category, r.market_group, r.product_name, r.city) for r in rows} == {
        ("A-2012-1", 5.0, "Chairs", "EU", 'Desk, "big"', None)}


def test_exports_without_a_needed_column_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Row ID,Sales\n1,2\n")
    with pytest.raises(ValueError, match="order_id"):
        refresh.load_exports(spark, str(tmp_path))


def test_versions_of_a_line(spark):
    day = [datetime(2012, 1, d) for d in range(1, 10)]
    base = clean_lines(spark, [{"row_id": 1, "order_id": "A-2012-1", "sales": 1.0}])
    feed = spark.createDataFrame(
        [(5, day[3], "delete", "1", None, None), (3, day[1], "upsert", "1", "A-2012-1", "2"),
         (3, day[1], "upsert", "1", "A-2012-1", "2"), (4, day[1], " UPSERT", "1", "A-2012-1", "3"),
         (6, day[5], "upsert", "1", "A-2012-1", "4"), (7, day[6], "upsert", "1", "A-2012-1", "oops"),
         (8, day[2], "delete", "2", None, None)],
        "change_id long, extracted_at timestamp_ntz, op string, row_id string, order_id string, sales string")
    history = changes.line_history(base, feed).orderBy("row_id", "version")
    assert spark_rows(history.select("row_id", "version", "change_id", "valid_from", "valid_to", "sales")) == [
        (1, 1, None, None, day[1], 1.0), (1, 2, 4, day[1], day[3], 3.0), (1, 3, 6, day[5], None, 4.0)]


def test_medians_of_groups(spark):
    random = np.random.default_rng(1)
    groups = {"hot": random.lognormal(3, 2, 5_001), "even": random.lognormal(0, 1, 40), "one": np.array([7.0]),
              "equal": np.full(9, 3.5), "apart": np.array([1e-300, 1e300]), None: np.array([1.0, 2.0, 9.0])}
    rows = [(k, float(v)) for k, values in groups.items() for v in values]
    found = dict(spark_rows(group_medians(spark.createDataFrame(rows, "k string, v double"), "k", "v")))
    assert found == {k: pytest.approx(np.median(v), rel=1e-12) for k, v in groups.items() if k}


def test_scaling_all_sales_changes_no_ratio(spark):
    rows = [{"row_id": i, "product_id": "p", "quantity": 2.0, "sales": s} for i, s in enumerate([4.0, 6.0, 5.0, 900.0])]
    listed = customers.sales_outliers(clean_lines(spark, rows)).collect()
    scaled = customers.sales_outliers(clean_lines(spark, [r | {"sales": r["sales"] * 8} for r in rows])).collect()
    assert [r.row_id for r in listed] == [3] and listed[0].usual_price == 2.75
    assert [r.ratio for r in scaled] == [r.ratio for r in listed]
