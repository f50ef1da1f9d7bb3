"""Sources and sinks: CSV, the gated refresh, JDBC export and warehouse layouts."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from hypothesis import strategies as st
from helpers import clean_lines, extract_rows

from salesframe.operators.conform import SchemaLimitError
from salesframe.operators.quality import QualityGateError
from salesframe.plans import refresh, warehouse
from salesframe.sources import versions
from salesframe.sources.catalog import replace_catalog_table, stage_catalog_table
from salesframe.sources.tables import read_table

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def _extract(spark, n=40):
    regions = ["North", "South", "East", "West"]
    rows = [{"row_id": str(i), "order_id": f"AA-201{1 + i % 4}-{i}", "year": str(2011 + i % 4),
             "weeknum": str(1 + i % 50), "ship_mode": "Same Day", "sales": str(10 + i),
             "profit": str(i % 7 - 2), "region": regions[i % 4], "category": "Furniture",
             "segment": "Consumer", "customer_id": f"C{i % 5}", "discount": "0.1", "quantity": "2"}
            for i in range(n)]
    return extract_rows(spark, rows)


def test_refresh_publishes_only_after_the_gate(spark, tmp_path):
    out = os.path.join(str(tmp_path), "out")
    labels = spark.createDataFrame([], "dimension string, stored_value string, display_label string")
    with pytest.raises(QualityGateError):
        refresh.etl_refresh(spark, _extract(spark), labels, out, table="refresh_t", min_rows=1000,
                            run_reports=False)
    stored_at = os.path.join(out, "order_lines")
    assert not os.listdir(stored_at) and versions.published_folder(spark, stored_at) is None

    first = refresh.etl_refresh(spark, _extract(spark), labels, out, table="refresh_t", min_rows=10,
                                run_reports=False).collect()[0]
    assert (first["rows_read"], first["rows_written"]) == (40, 40)
    stored = sorted(tuple(r) for r in refresh.read_stored(spark, stored_at).collect())
    refresh.etl_refresh(spark, _extract(spark), labels, out, table="refresh_t", min_rows=10, run_reports=False)
    again = sorted(tuple(r) for r in refresh.read_stored(spark, stored_at).collect())
    assert stored == again
    assert spark.table("mart_region_year").count() > 0

    with pytest.raises(QualityGateError):
        refresh.etl_refresh(spark, _extract(spark, 5), labels, out, table="refresh_t", min_rows=10,
                            run_reports=False)
    kept = sorted(tuple(r) for r in refresh.read_stored(spark, stored_at).collect())
    assert kept == stored


def test_a_stopped_publication_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "t")

    def stored():
        return {spark.table("versioned").count(), spark.read.parquet(versions.published_folder(spark, path)).count()}

    for n in (3, 4, 5):
        replace_catalog_table(spark.range(n), "versioned", path)
        assert stored() == {n}
    # Stopped once before the new version shows, and once before the catalog learns of it.
    folder = stage_catalog_table(spark.range(6), "versioned", path)
    assert stored() == {5}
    versions.publish(spark, path, folder)
    assert stored() == {5, 6}
    stage_catalog_table(spark.range(7), "versioned", path)
    assert stored() == {6}
    # Other columns, and never more than two copies.
    replace_catalog_table(spark.range(8).selectExpr("id", "id AS twice"), "versioned", path)
    assert spark.table("versioned").columns == ["id", "twice"] and stored() == {8}
    assert sorted(os.listdir(path)) == ["a", "b"]


def test_validation_reports_failures_and_missing_tables(spark, tmp_path):
    path = os.path.join(str(tmp_path), "stored")
    with pytest.raises(refresh.MissingTableError) as err:
        refresh.quality_validation(spark, path)
    assert path in str(err.value)
    clean_lines(spark, [{"row_id": 1, "order_id": "A", "sales": 1.0, "year": 2011, "region": "R",
                         "order_date": dt.date(2011, 1, 1), "profit_margin": 0.1}]).write.parquet(path)
    with pytest.raises(QualityGateError) as err:
        refresh.quality_validation(spark, path, min_rows=1)
    assert err.value.failed == ["regions_present"]


def _targets(spark, tables_dir):
    return read_table(spark, tables_dir, "target_columns")


def test_columnar_load_defaults_and_layout(spark, tables_dir, tmp_path):
    lines = clean_lines(spark, [
        {"row_id": 1, "order_id": "A", "sales": 5.0, "quantity": -2.0, "year": 2012, "region": "R",
         "order_date": dt.date(2012, 1, 1)},
        {"row_id": 2, "order_id": "B", "sales": 6.0, "quantity": 2.5, "year": None, "region": None},
    ])
    out = os.path.join(str(tmp_path), "wh")
    rows = {r["order_id"]: r for r in warehouse.columnar_warehouse_load(
        spark, lines, _targets(spark, tables_dir), out).collect()}
    assert rows["A"]["quantity"] == 0 and rows["B"]["quantity"] == 0
    assert rows["B"]["year"] == 0 and rows["B"]["region"] == ""
    assert rows["B"]["order_date"] == dt.date(1970, 1, 1)
    assert rows["A"]["row_id"] == Decimal(1)
    assert spark.table("mart_region_month").count() == 2
    assert any(name.startswith("region=") for name in os.listdir(os.path.join(out, "columnar_orders")))


def test_rowstore_load_rounds_decimals_and_nulls_overflow(spark, tables_dir, tmp_path):
    lines = clean_lines(spark, [
        {"row_id": 1, "order_id": "A", "sales": 1.005, "profit": 2.675, "discount": 0.12345,
         "profit_margin": 123456.0, "region": "R", "order_date": dt.date(2012, 1, 1)},
    ])
    out = os.path.join(str(tmp_path), "wh")
    (r,) = warehouse.rowstore_warehouse_load(spark, lines, _targets(spark, tables_dir), out).collect()
    assert (r["sales"], r["profit"], r["discount"]) == (Decimal("1.01"), Decimal("2.68"), Decimal("0.1235"))
    assert r["profit_margin"] is None
    assert spark.table("mart_region_year_weighted").count() == 1


def test_star_load_buckets_both_sides_and_rejects_long_strings(spark, tables_dir, tmp_path):
    lines = clean_lines(spark, [
        {"row_id": i, "order_id": f"A-{i}", "sales": 1.0, "customer_id": f"C{i % 3}", "year": 2012,
         "customer_name": f"name {i % 3}", "segment": "Consumer", "country": "X"} for i in range(9)])
    out = os.path.join(str(tmp_path), "wh")
    sizes = {r["table_name"]: r["rows"] for r in warehouse.warehouse_star_load(
        spark, lines, _targets(spark, tables_dir), out, buckets=4).collect()}
    assert sizes == {"fact_orders": 9, "dim_customer": 3}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = spark.table("fact_orders").join(spark.table("dim_customer"), "customer_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 9
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")

    long_name = clean_lines(spark, [{"row_id": 1, "order_id": "x" * 40, "sales": 1.0, "customer_id": "C"}])
    with pytest.raises(SchemaLimitError):
        warehouse.warehouse_star_load(spark, long_name, _targets(spark, tables_dir), out, buckets=4)


def test_sql_views_serve_spark_sql(spark):
    lines = clean_lines(spark, [{"row_id": 1, "order_id": "A", "sales": 2.0, "region": "R", "year": 2012},
                                {"row_id": 2, "order_id": "B", "sales": 3.0, "region": "R", "year": 2012}])
    names = refresh.register_sql_views(spark, lines, shared=True)
    assert "mart_region_year" in names
    (row,) = spark.sql("SELECT revenue, order_lines FROM global_temp.mart_region_year").collect()
    assert (row["revenue"], row["order_lines"]) == (5.0, 2)


# Made-up field text for the test: quotes, commas, line breaks, blanks and
# non-ASCII letters, as product and customer names may hold.
field_text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\nÜçñ;#/-.0')), max_size=12))


def test_validation_passes_a_good_table(spark, tmp_path):
    path = os.path.join(str(tmp_path), "good")
    rows = [{"row_id": i, "order_id": f"A-{i}", "sales": 1.0 + i, "year": 2011 + i % 4,
             "region": ["N", "S", "E", "W"][i % 4], "order_date": dt.date(2011 + i % 4, 1, 1),
             "profit_margin": 0.1} for i in range(20)]
    clean_lines(spark, rows).write.parquet(path)
    assert refresh.quality_validation(spark, path, min_rows=10).count() == 0
