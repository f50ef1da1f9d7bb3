"""The full refresh: clean, stage, gate on quality, publish, then report.

Nothing is published until the staged copy passes every quality check, so a
failed run leaves the previous tables untouched.  Rows read and written are
counted with an ``Observation`` during the single staging pass instead of
extra scans.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesframe.operators import marts, quality
from salesframe.operators.cleaning import CLEAN_ORDER_LINES_SQL, clean_order_lines, with_clean_lines
from salesframe.plans import reports
from salesframe.sources import csv, versions
from salesframe.sources.catalog import (
    publish_catalog_table,
    register_view,
    replace_catalog_table,
    stage_catalog_table,
)
from salesframe.sources.tables import delete_own_path

log = logging.getLogger(__name__)

CLEAN_TABLE = "order_lines"


def etl_refresh(spark: SparkSession, extract: DataFrame, dictionary: DataFrame, out_dir: str,
                table: str = CLEAN_TABLE, min_rows: int = quality.DEFAULT_MIN_ROWS,
                run_reports: bool = True) -> DataFrame:
    """Refresh the clean table under ``out_dir``; one row (rows_read, rows_written).

    Layout: ``<out_dir>/order_lines`` (versions of the catalog table ``table``)
    and ``<out_dir>/reports/<report>/<table>``.  The lines are written once, as a version that
    readers see only after it has passed the checks; one that fails is removed.
    """
    path = os.path.join(out_dir, CLEAN_TABLE)
    seen_in, seen_out = Observation("rows_read"), Observation("rows_written")
    observed = extract.observe(seen_in, F.count(F.lit(1)).alias("n"))
    clean = clean_order_lines(observed).observe(seen_out, F.count(F.lit(1)).alias("n"))
    staging = stage_catalog_table(clean, table, path)
    rows_read, rows_written = seen_in.get["n"], seen_out.get["n"]
    report = quality.quality_report(spark.read.parquet(staging), min_rows).cache()
    try:
        quality.gate(report)
    except quality.QualityGateError:
        delete_own_path(spark, staging)
        raise
    finally:
        report.unpersist()
    publish_catalog_table(spark, table, path, staging)
    published = spark.table(table)
    register_view(spark, "mart_region_year", marts.mart_region_year(published))

    if run_reports:
        report_dir = os.path.join(out_dir, "reports")
        reports.eda_report(published, dictionary, os.path.join(report_dir, "eda_report")) \
            .write.mode("overwrite").parquet(os.path.join(report_dir, "eda_report", "summary_stats"))
        reports.stats_models_report(published, os.path.join(report_dir, "stats_models_report")) \
            .write.mode("overwrite").parquet(os.path.join(report_dir, "stats_models_report", "summary"))
    return spark.createDataFrame([(rows_read, rows_written)], "rows_read bigint, rows_written bigint")


def register_sql_views(spark: SparkSession, lines: DataFrame, shared: bool = False) -> list[str]:
    """Make the clean lines and the marts queryable with ``spark.sql``.

    Views are plans, not copies: a query over ``mart_region_year`` runs the
    mart's aggregation over the lines.  Returns the view names.
    """
    views = {
        "order_lines": lines,
        "mart_region_year": marts.mart_region_year(lines),
        "mart_region_year_weighted": marts.mart_region_year_weighted(lines),
        "mart_region_month": marts.mart_region_month(lines),
    }
    for name, df in views.items():
        register_view(spark, name, df, shared)
    return list(views)


# Definitions of the marts as lasting views; {lines} is the stored table.
MART_VIEWS = {
    "mart_region_year": """
        SELECT region, country, year, count(*) AS order_lines, sum(sales) AS revenue, sum(profit) AS profit,
               avg(profit_margin) AS avg_margin
        FROM {lines} GROUP BY region, country, year""",
    "mart_region_year_weighted": """
        SELECT region, country, year, count(*) AS order_lines, sum(sales) AS revenue, sum(profit) AS profit,
               try_divide(sum(profit), sum(sales)) AS margin
        FROM {lines} GROUP BY region, country, year""",
    "mart_region_month": """
        SELECT month, region, sum(revenue) AS revenue, sum(profit) AS profit, count(customer_id) AS customers
        FROM (SELECT CAST(trunc(order_date, 'month') AS DATE) AS month, region, customer_id,
                     sum(sales) AS revenue, sum(profit) AS profit
              FROM {lines} GROUP BY 1, 2, 3)
        GROUP BY month, region""",
}


def persistent_mart_views(spark: SparkSession, lines: DataFrame, out_dir: str, table: str = "mart_order_lines") -> DataFrame:
    """Store the clean lines and define the marts over them as views of the catalog.

    Any later session on the same catalog can query the views by name.  They hold no rows, so
    they follow the table when it is replaced.  Returns each view's rows and revenue.
    """
    database = spark.catalog.currentDatabase()
    replace_catalog_table(lines, table, os.path.join(out_dir, table))
    read_back = []
    for name, definition in MART_VIEWS.items():
        # The database is named, as a session's own view of the same name would hide this one.
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {definition.format(lines=f'{database}.{table}')}")
        read_back.append(spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"), F.sum("revenue").alias("revenue"))
                         .select(F.lit(name).alias("view_name"), "row_count", "revenue"))
    return reduce(DataFrame.unionAll, read_back)


class MissingTableError(FileNotFoundError):
    """Raised when a stored table is absent."""


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The last published version of the clean table stored at ``path``."""
    folder = versions.published_folder(spark, path)
    if folder is None:
        raise MissingTableError(f"no stored clean table at {path}")
    return spark.read.parquet(folder)


def quality_validation(spark: SparkSession, path: str,
                       min_rows: int = quality.DEFAULT_MIN_ROWS) -> DataFrame:
    """Validate the stored clean table: one row per failed check.

    Raises :class:`salesframe.operators.quality.QualityGateError` naming the
    failed checks; on success logs the row count and returns no rows.
    """
    stored = read_stored(spark, path)
    report = quality.quality_report(stored, min_rows).cache()
    try:
        failed = report.filter(~F.col("ok")).select("check")
        quality.gate(report)
        rows = report.filter(F.col("check") == "row_count").first()["value"]
        log.info("stored clean table at %s passed all checks with %d rows", path, int(rows))
        return spark.createDataFrame(failed.collect(), "check string")
    finally:
        report.unpersist()


def load_order_lines(spark: SparkSession, extract: DataFrame, stored_path: str) -> DataFrame:
    """The stored clean table when present, else the extract cleaned on the fly."""
    if versions.published_folder(spark, stored_path):
        return read_stored(spark, stored_path)
    return clean_order_lines(extract)


# Reference SQL (DuckDB) for the counts a refresh reports.
ETL_REFRESH_SQL = with_clean_lines(
    "SELECT (SELECT count(*) FROM order_extract) AS rows_read, (SELECT count(*) FROM lines) AS rows_written")

# Reference SQL (DuckDB) for the lines handed to analyses when nothing is stored yet.
LOAD_ORDER_LINES_SQL = CLEAN_ORDER_LINES_SQL


def load_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines of a folder of CSV exports, whatever style their headers have."""
    return clean_order_lines(csv.read_exports(spark, folder))
