"""Warehouse loads: row-store, columnar and star layouts of the clean lines.

Each load conforms the lines to a declared schema and writes them in a
layout that serves its queries without extra shuffles:

* the row-store copy is range-clustered on (region, order_date) and sorted
  within files, so region and date predicates skip files and row groups by
  their min/max statistics, with every value (empty strings included) kept
  as it is;
* the columnar copy is range-partitioned on (region, order_date) before
  writing, so a region holding a large share of the lines still spreads over
  many files, each sorted by (region, order_date, row_id);
* the star split buckets fact and dimension identically on customer_id, so
  joining them needs no exchange.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators import marts
from salesframe.operators.cleaning import with_clean_lines
from salesframe.operators.conform import check_lengths, conform, declared_fields
from salesframe.operators.dimensions import customer_dimension
from salesframe.sources.catalog import register_view, replace_bucketed_table, replace_catalog_table


def _declared(targets: DataFrame, target: str):
    return declared_fields(targets.filter(F.col("target") == target))


def rowstore_warehouse_load(spark: SparkSession, lines: DataFrame, targets: DataFrame,
                            out_dir: str, table: str = "rowstore_orders") -> DataFrame:
    """Conformed row-store table plus the weighted-margin mart view."""
    rows = conform(lines, _declared(targets, "rowstore_orders"))
    laid_out = (rows.repartitionByRange("region", "order_date", "row_id")
                .sortWithinPartitions("region", "order_date", "row_id"))
    replace_catalog_table(laid_out, table, os.path.join(out_dir, table))
    stored = spark.table(table)
    register_view(spark, "mart_region_year_weighted", marts.mart_region_year_weighted(stored))
    return stored.select(*rows.columns)


def columnar_warehouse_load(spark: SparkSession, lines: DataFrame, targets: DataFrame,
                            out_dir: str, table: str = "columnar_orders") -> DataFrame:
    """Conformed columnar table clustered by region, order date and row id,
    plus the monthly region mart view."""
    fields = _declared(targets, "columnar_orders")
    rows = conform(lines, fields)
    laid_out = (rows.repartitionByRange("region", "order_date", "row_id")
                .sortWithinPartitions("region", "order_date", "row_id"))
    replace_catalog_table(laid_out, table, os.path.join(out_dir, table), partition_by=("region",))
    # An empty partition value is stored as the default partition and reads
    # back as NULL; the declared NOT NULL default is restored on read.
    stored = conform(spark.table(table), fields)
    register_view(spark, "mart_region_month", marts.mart_region_month(stored))
    return stored


def star_tables(lines: DataFrame, targets: DataFrame) -> tuple[DataFrame, DataFrame, list, list]:
    """The line fact and the customer dimension, conformed to their schemas."""
    fact_fields = _declared(targets, "fact_orders")
    dim_fields = _declared(targets, "dim_customer")
    fact = conform(lines, fact_fields)
    dim = conform(customer_dimension(lines), dim_fields)
    return fact, dim, fact_fields, dim_fields


def warehouse_star_load(spark: SparkSession, lines: DataFrame, targets: DataFrame, out_dir: str,
                        buckets: int | None = None) -> DataFrame:
    """Write fact_orders and dim_customer bucketed on customer_id; report sizes.

    Strings longer than their declared length fail the load before anything
    is written.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fact, dim, fact_fields, dim_fields = star_tables(lines, targets)
    check_lengths(fact, fact_fields, "fact_orders")
    check_lengths(dim, dim_fields, "dim_customer")
    replace_bucketed_table(fact, "fact_orders", os.path.join(out_dir, "fact_orders"), "customer_id", buckets)
    replace_bucketed_table(dim, "dim_customer", os.path.join(out_dir, "dim_customer"), "customer_id", buckets)
    sizes = [(name, spark.table(name).count()) for name in ("fact_orders", "dim_customer")]
    return spark.createDataFrame(sizes, "table_name string, rows bigint")


def segment_year_sales(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Line count, revenue and profit per customer segment and year.

    The fact is first reduced to one row per (customer, year) with partial
    aggregation, so a customer holding a large share of the lines costs one
    row per map task; only that small result meets the dimension, and
    adaptive execution broadcasts whichever side turns out small.
    """
    per_customer = (fact.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id", "year")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("sales").alias("s"),
                         F.sum("profit").alias("p")))
    joined = per_customer.join(dim.select("customer_id", "segment"), "customer_id")
    return (joined.groupBy("segment", "year")
            .agg(F.sum("n").alias("order_lines"), F.sum("s").cast("double").alias("revenue"),
                 F.sum("p").cast("double").alias("profit"))
            .orderBy(F.col("order_lines").desc()))


def _money(col: str, p: int, s: int) -> str:
    return f"TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL({p},{s}))"


# Reference SQL (DuckDB) for the conformed row-store table.
ROWSTORE_WAREHOUSE_LOAD_SQL = with_clean_lines(f"""
SELECT row_id, order_id, order_date, ship_date, customer_id, customer_name, product_id,
       product_name, category, sub_category, region, country, state, city, segment, market,
       market_group, {_money("sales", 12, 2)} AS sales, {_money("profit", 12, 2)} AS profit,
       TRY_CAST(quantity AS INTEGER) AS quantity, {_money("discount", 5, 4)} AS discount,
       {_money("shipping_cost", 10, 2)} AS shipping_cost,
       {_money("profit_margin", 8, 4)} AS profit_margin, delivery_days, year
FROM lines
""")

# Reference SQL (DuckDB) for the conformed columnar table (NOT NULL defaults).
COLUMNAR_WAREHOUSE_LOAD_SQL = with_clean_lines("""
SELECT CAST(row_id AS DECIMAL(20,0)) AS row_id, coalesce(order_id, '') AS order_id,
       coalesce(order_date, DATE '1970-01-01') AS order_date,
       coalesce(ship_date, DATE '1970-01-01') AS ship_date,
       coalesce(customer_id, '') AS customer_id, coalesce(product_id, '') AS product_id,
       coalesce(product_name, '') AS product_name, coalesce(category, '') AS category,
       coalesce(sub_category, '') AS sub_category, coalesce(region, '') AS region,
       coalesce(country, '') AS country, coalesce(segment, '') AS segment,
       coalesce(sales, 0.0) AS sales, coalesce(profit, 0.0) AS profit,
       CASE WHEN quantity >= 0 AND quantity = floor(quantity) AND quantity <= 4294967295
            THEN CAST(quantity AS BIGINT) ELSE 0 END AS quantity,
       coalesce(discount, 0.0) AS discount,
       CASE WHEN year BETWEEN 0 AND 65535 THEN year ELSE 0 END AS year
FROM lines
""")

# Reference SQL (DuckDB) for the sizes of the star tables.
WAREHOUSE_STAR_LOAD_SQL = with_clean_lines("""
SELECT 'fact_orders' AS table_name, count(*) AS rows FROM lines
UNION ALL
SELECT 'dim_customer', count(DISTINCT customer_id) FROM lines
""")

# Reference SQL (DuckDB) for sales per segment and year over the star tables.
SEGMENT_YEAR_SALES_SQL = with_clean_lines(f"""
, fact AS (SELECT customer_id, year, {_money("sales", 12, 2)} AS sales,
                  {_money("profit", 12, 2)} AS profit
           FROM lines WHERE customer_id IS NOT NULL),
  dim AS (SELECT customer_id, min({{'r': row_id, 'n': customer_name, 's': segment, 'c': country}}).s AS segment
          FROM lines WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT d.segment, f.year, count(*) AS order_lines, CAST(sum(f.sales) AS DOUBLE) AS revenue,
       CAST(sum(f.profit) AS DOUBLE) AS profit
FROM fact f JOIN dim d USING (customer_id) GROUP BY 1, 2 ORDER BY order_lines DESC
""")
