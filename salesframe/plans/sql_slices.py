"""Dashboard slices for SQL users, as functions of the catalog.

    SELECT * FROM order_slice(2012, 2013, 'Oceania', array('Furniture'));
    SELECT * FROM order_slice_totals(2012, 2014, NULL, NULL);

A null region, and null or empty categories, mean all.  The functions hold no rows, so they follow the stored table
when it is replaced.  Spark writes their text into the query, so filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators.cleaning import with_clean_lines
from salesframe.operators.slices import DEFAULT_YEAR_FROM, DEFAULT_YEAR_TO
from salesframe.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from salesframe.sources.catalog import replace_catalog_table

SLICE_TABLE = "slice_order_lines"
_PARAMETERS = "year_from INT, year_to INT, region STRING, categories ARRAY<STRING>"

# {name} is the function, {lines} the stored table.
_SELECTED = """FROM {lines} l
    WHERE l.year BETWEEN {name}.year_from AND {name}.year_to
      AND ({name}.region IS NULL OR l.region = {name}.region)
      AND (coalesce(cardinality({name}.categories), 0) <= 0 OR array_contains({name}.categories, l.category))"""

SLICE_FUNCTIONS = {
    "order_slice": (", ".join(f"{name} {kind}" for name, kind in CLEAN_SCHEMA),
                    f"SELECT {', '.join(f'l.{c}' for c in CLEAN_COLUMNS)} {_SELECTED}"),
    "order_slice_totals": ("revenue DOUBLE, profit DOUBLE, margin_pct DOUBLE, lines BIGINT", f"""
    SELECT revenue, profit, 100.0D * profit / greatest(revenue, 1.0D), n
    FROM (SELECT coalesce(sum(l.sales), 0.0D) AS revenue, coalesce(sum(l.profit), 0.0D) AS profit, count(*) AS n {_SELECTED})"""),
}


def define_slice_functions(spark: SparkSession, lines: DataFrame, out_dir: str, table: str = SLICE_TABLE) -> None:
    """Store the clean lines as a catalog table and define (or replace) the functions over it."""
    database = spark.catalog.currentDatabase()
    replace_catalog_table(lines, table, os.path.join(out_dir, table))
    for name, (columns, body) in SLICE_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE FUNCTION {database}.{name}({_PARAMETERS}) RETURNS TABLE ({columns}) "
                  f"RETURN {body.format(name=name, lines=f'{database}.{table}')}")


def totals_by_region(spark: SparkSession, table: str = SLICE_TABLE, year_from: int = DEFAULT_YEAR_FROM,
                     year_to: int = DEFAULT_YEAR_TO) -> DataFrame:
    """``order_slice_totals`` of every region of the stored lines, in one query.

    The regions are a dashboard's choices, so few that they are listed first; Spark then knows
    that their list is small and scans the lines once, whatever their number.
    """
    regions = spark.table(table).select("region").where("region is not null").distinct().collect()
    return spark.sql("SELECT r.region, t.* FROM {regions} r, LATERAL order_slice_totals({a}, {b}, r.region, NULL) t",
                     regions=spark.createDataFrame(regions, "region string"), a=year_from, b=year_to)


# Reference SQL (DuckDB) for the totals of every region.
REGION_TOTALS_SQL = with_clean_lines(f"""
SELECT region, coalesce(sum(sales) FILTER (WHERE y), 0.0) AS revenue, coalesce(sum(profit) FILTER (WHERE y), 0.0) AS profit,
       100.0 * coalesce(sum(profit) FILTER (WHERE y), 0.0) / greatest(coalesce(sum(sales) FILTER (WHERE y), 0.0), 1.0) AS margin_pct,
       count(*) FILTER (WHERE y) AS lines
FROM (SELECT *, coalesce(year BETWEEN {DEFAULT_YEAR_FROM} AND {DEFAULT_YEAR_TO}, false) AS y FROM lines) WHERE region IS NOT NULL GROUP BY 1
""")
