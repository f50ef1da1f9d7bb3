"""Cleaning the raw order-line extract.

Every step is a narrow projection or filter, so cleaning runs in the same
stage as the Parquet or CSV scan with no shuffle: headers are normalised,
numbers parsed from text, order and ship dates rebuilt from year and week,
invalid lines dropped and the row margin added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.parsing import (
    MISSING_TOKENS,
    duckdb_missing_list,
    duckdb_parse_number,
    parse_number,
)
from salesframe.schema import CLEAN_SCHEMA, EXTRACT_COLUMNS

# Exact header renames applied before the generic rule (trim, lower-case,
# blanks to underscores).  Keys match exactly, so case matters.
HEADER_RENAMES = {
    "ji_lu_shu": "record_count",
    "market2": "market_group",
}

# Further spellings in exports with display-style headers.
EXPORT_RENAMES = HEADER_RENAMES | {
    "Sub-Category": "sub_category",
    "ji_lu-shu": "record_count",
    "Market2": "market_group",
}

# Days from order to shipment by lower-cased ship mode; any other mode,
# including a missing one, ships in DEFAULT_DELIVERY_DAYS.
DELIVERY_DAYS = {
    "same day": 0,
    "first class": 1,
    "second class": 3,
    "standard class": 5,
}
DEFAULT_DELIVERY_DAYS = 3

# Week used when the week number is missing, and the range weeks clamp to.
DEFAULT_WEEK = 26
FIRST_WEEK, LAST_WEEK = 1, 52


def clean_header(name: str, renames: dict[str, str] = HEADER_RENAMES) -> str:
    """Clean column name for one raw export header."""
    name = renames.get(name, name)
    return name.strip().lower().replace(" ", "_")


def header_mapping(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """One row per raw column: the header as stored and its clean name."""
    rows = [(c, clean_header(c)) for c in raw.columns]
    return spark.createDataFrame(rows, "source_header string, clean_name string")


def normalize_headers(raw: DataFrame) -> DataFrame:
    return raw.toDF(*[clean_header(c) for c in raw.columns])


def _text(df: DataFrame, name: str) -> Column:
    """A column by clean name, or a NULL string when the extract lacks it."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def _delivery_days(mode: Column) -> Column:
    lowered = F.lower(mode)
    expr = None
    for key, days in DELIVERY_DAYS.items():
        expr = (F.when(lowered == key, F.lit(days)) if expr is None
                else expr.when(lowered == key, F.lit(days)))
    return expr.otherwise(F.lit(DEFAULT_DELIVERY_DAYS))


def _line_values(df: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Parsed and derived values for every row, before any row is dropped.

    ``_keep`` tells whether cleaning keeps the row: an order id that is
    present and not a missing token, and sales above zero.  Columns named in
    ``passthrough`` are carried along unchanged after ``_keep``.
    """
    parsed = {c: parse_number(_text(df, c)) for c in
              ("sales", "profit", "quantity", "discount", "shipping_cost", "year", "weeknum")}
    order_id = _text(df, "order_id")
    year = parsed["year"].try_cast("int")
    year_from_id = F.regexp_extract(order_id, r"-([0-9]{4})-", 1).try_cast("int")
    base_year = F.coalesce(year, year_from_id)
    week = F.least(F.greatest(F.coalesce(parsed["weeknum"], F.lit(float(DEFAULT_WEEK))),
                              F.lit(float(FIRST_WEEK))), F.lit(float(LAST_WEEK)))
    offset = F.floor(F.lit(7.0) * (week - F.lit(1.0))).cast("int")
    jan_first = F.when(base_year.between(1, 9999), F.make_date(base_year, F.lit(1), F.lit(1)))
    order_date = F.date_add(jan_first, offset)
    delivery = _delivery_days(_text(df, "ship_mode"))
    keep = (order_id.isNotNull() & ~order_id.isin(*MISSING_TOKENS)
            & F.coalesce(parsed["sales"] > 0, F.lit(False)))
    values = {
        "row_id": _text(df, "row_id").try_cast("bigint"),
        "order_id": order_id,
        "order_date": order_date,
        "ship_date": F.date_add(order_date, delivery),
        "delivery_days": delivery,
        "sales": parsed["sales"],
        "quantity": parsed["quantity"],
        "discount": parsed["discount"],
        "profit": parsed["profit"],
        "shipping_cost": parsed["shipping_cost"],
        "weeknum": parsed["weeknum"],
        "year": year,
        "profit_margin": F.try_divide(parsed["profit"], parsed["sales"]),
    }
    cols = []
    for name, dtype in CLEAN_SCHEMA:
        expr = values.get(name, _text(df, name))
        cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols, keep.alias("_keep"), *[F.col(c) for c in passthrough])


def line_values(df: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Clean columns of every row of an extract-shaped frame plus ``_keep``.

    Used by the change feed, which must know which upserts cleaning would
    drop instead of silently losing them.  ``passthrough`` names columns
    (already in clean form) that are carried along unchanged.
    """
    return _line_values(normalize_headers(df), passthrough)


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Clean order lines from the raw extract; repeated rows stay."""
    return line_values(raw).filter("_keep").drop("_keep")


def duckdb_clean_sql(source: str, extra: tuple[str, ...] = ()) -> str:
    """DuckDB SQL of the cleaning rule over any extract-shaped ``source``;
    ``extra`` columns are carried through unchanged."""
    cols = ", ".join(c for c in (*EXTRACT_COLUMNS, *extra))
    tail = "".join(f", {c}" for c in extra)
    missing = duckdb_missing_list()
    case_days = " ".join(f"WHEN lower(ship_mode) = '{k}' THEN {v}" for k, v in DELIVERY_DAYS.items())
    return f"""
SELECT row_id, order_id, order_date,
       CAST(order_date + delivery_days AS DATE) AS ship_date,
       ship_mode, delivery_days, customer_id, customer_name, segment, city, state,
       country, postal_code, market, region, market_group, product_id, category,
       sub_category, product_name, sales, quantity, discount, profit, shipping_cost,
       order_priority, record_count, weeknum, year, profit / sales AS profit_margin{tail}
FROM (
  SELECT *,
         CAST(CASE WHEN base_year BETWEEN 1 AND 9999 THEN
              make_date(base_year, 1, 1)
              + CAST(floor(7.0 * (least(greatest(coalesce(weeknum, {DEFAULT_WEEK}.0), 1.0), 52.0) - 1.0)) AS INTEGER)
              END AS DATE) AS order_date,
         CAST(CASE {case_days} ELSE {DEFAULT_DELIVERY_DAYS} END AS INTEGER) AS delivery_days
  FROM (
    SELECT *, coalesce(year, TRY_CAST(regexp_extract(order_id, '-([0-9]{{4}})-', 1) AS INTEGER)) AS base_year
    FROM (
      SELECT TRY_CAST(row_id AS BIGINT) AS row_id, order_id, ship_mode, customer_id,
             customer_name, segment, city, state, country, postal_code, market, region,
             market2 AS market_group, product_id, category, sub_category, product_name,
             {duckdb_parse_number('sales')} AS sales,
             {duckdb_parse_number('quantity')} AS quantity,
             {duckdb_parse_number('discount')} AS discount,
             {duckdb_parse_number('profit')} AS profit,
             {duckdb_parse_number('shipping_cost')} AS shipping_cost,
             order_priority, ji_lu_shu AS record_count,
             {duckdb_parse_number('weeknum')} AS weeknum,
             TRY_CAST({duckdb_parse_number('year')} AS INTEGER) AS year{tail}
      FROM (SELECT {cols} FROM {source})
    )
    WHERE order_id IS NOT NULL AND order_id NOT IN ({missing}) AND sales > 0
  )
)"""


# Reference SQL (DuckDB) for the clean order lines over the raw extract.
CLEAN_ORDER_LINES_SQL = duckdb_clean_sql("order_extract")

# Reference SQL (DuckDB) for the header mapping of the extract.
NORMALIZE_HEADERS_SQL = """
SELECT column_name AS source_header,
       replace(lower(trim(CASE column_name WHEN 'ji_lu_shu' THEN 'record_count'
                                           WHEN 'market2' THEN 'market_group'
                                           ELSE column_name END)), ' ', '_') AS clean_name
FROM (DESCRIBE order_extract)
"""


def with_clean_lines(select_sql: str) -> str:
    """Wrap a query over ``lines`` so it reads the clean order lines."""
    return f"WITH lines AS ({CLEAN_ORDER_LINES_SQL})\n{select_sql}"
