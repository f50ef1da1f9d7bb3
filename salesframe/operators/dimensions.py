"""Dimensions of the star split and the product catalog for search.

Each dimension is one aggregation keyed on its id: the minimum of a struct
led by row_id keeps the attributes of the line with the lowest row_id
together (ties on row_id resolve deterministically by the attributes,
present values before NULL).  The
aggregation is partial on the map side, so a customer or product with a
large share of the lines contributes one row per map task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.operators.cleaning import with_clean_lines

CATALOG_LIMIT = 3000


def _first_line(lines: DataFrame, key: str, attrs: tuple[str, ...]) -> DataFrame:
    # Among lines sharing the lowest row_id, present values win over NULL:
    # each attribute is preceded by its null flag in the compared struct.
    fields = [F.col("row_id").alias("_r")]
    for a in attrs:
        fields += [F.col(a).isNull().alias(f"_null_{a}"), F.col(a)]
    return (lines.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min(F.struct(*fields)).alias("_a"), F.count(F.lit(1)).alias("lines"))
            .select(key, *[F.col(f"_a.{a}").alias(a) for a in attrs],
                    F.col("_a._r").alias("first_row_id"), "lines"))


def customer_dimension(lines: DataFrame) -> DataFrame:
    """One row per customer: name, segment and country of its earliest line."""
    return _first_line(lines, "customer_id", ("customer_name", "segment", "country")).select(
        "customer_id", "customer_name", "segment", "country")


def order_dimension(lines: DataFrame) -> DataFrame:
    """One row per order: dates of its earliest line and its line count."""
    return _first_line(lines, "order_id", ("order_date", "ship_date")).select(
        "order_id", "order_date", "ship_date", "lines")


def product_dimension(lines: DataFrame) -> DataFrame:
    """Every product with name and categories of its earliest line."""
    return _first_line(lines, "product_id", ("product_name", "category", "sub_category")).select(
        "product_id", "product_name", "category", "sub_category", "first_row_id")


def product_catalog(lines: DataFrame, limit: int | None = CATALOG_LIMIT) -> DataFrame:
    """The ``limit`` products first seen earliest (smallest first row_id)."""
    dim = product_dimension(lines)
    if limit is None:
        return dim
    return dim.orderBy("first_row_id", "product_id").limit(limit)


def _part(c: str):
    return F.coalesce(F.col(c), F.lit("nan"))


def product_documents(catalog: DataFrame, *also: str) -> DataFrame:
    """Search text per product: ``name | category / sub_category``; ``also`` names columns to keep."""
    doc = F.concat(_part("product_name"), F.lit(" | "), _part("category"), F.lit(" / "),
                   _part("sub_category"))
    return catalog.select(F.col("product_id").alias("id"), doc.alias("document"),
                          "category", "sub_category", *also)


def first_documents(lines: DataFrame) -> DataFrame:
    """Each product's search document, from its line with the lowest row_id.

    Of several such lines the document that comes first in code-point order counts, so repeated
    exports with the same lines give the same documents.
    """
    documents = product_documents(lines.where("product_id is not null")
                                  .select("product_id", "product_name", "category", "sub_category", "row_id"), "row_id")
    return (documents.groupBy("id").agg(F.min(F.struct("row_id", "document", "category", "sub_category")).alias("_a"))
            .select("id", "_a.document", "_a.category", "_a.sub_category"))


# Reference SQL (DuckDB) for the customer dimension.
CUSTOMER_DIMENSION_SQL = with_clean_lines("""
SELECT customer_id, a.customer_name AS customer_name, a.segment AS segment, a.country AS country
FROM (SELECT customer_id, min({'r': row_id, 'customer_name': customer_name, 'segment': segment,
                               'country': country}) AS a
      FROM lines WHERE customer_id IS NOT NULL GROUP BY 1)
""")

# Reference SQL (DuckDB) for the order dimension.
ORDER_DIMENSION_SQL = with_clean_lines("""
SELECT order_id, a.order_date AS order_date, a.ship_date AS ship_date, n AS lines
FROM (SELECT order_id, min({'r': row_id, 'order_date': order_date, 'ship_date': ship_date}) AS a,
             count(*) AS n
      FROM lines GROUP BY 1)
""")

_PRODUCT_SQL = """
SELECT product_id, a.product_name AS product_name, a.category AS category,
       a.sub_category AS sub_category, first_row_id
FROM (SELECT product_id, min({'r': row_id, 'product_name': product_name, 'category': category,
                              'sub_category': sub_category}) AS a,
             min(row_id) AS first_row_id
      FROM lines WHERE product_id IS NOT NULL GROUP BY 1)
"""

# Reference SQL (DuckDB) for the product dimension.
PRODUCT_DIMENSION_SQL = with_clean_lines(_PRODUCT_SQL)

# Reference SQL (DuckDB) for the earliest 3,000 products.
PRODUCT_CATALOG_SQL = with_clean_lines(
    f"SELECT * FROM ({_PRODUCT_SQL}) ORDER BY first_row_id, product_id LIMIT {CATALOG_LIMIT}")

# Reference SQL (DuckDB) for the search documents of catalog products.
PRODUCT_DOCUMENTS_SQL = with_clean_lines(f"""
SELECT product_id AS id,
       coalesce(product_name, 'nan') || ' | ' || coalesce(category, 'nan') || ' / '
       || coalesce(sub_category, 'nan') AS document, category, sub_category
FROM ({_PRODUCT_SQL}) ORDER BY first_row_id, product_id LIMIT {CATALOG_LIMIT}
""")
