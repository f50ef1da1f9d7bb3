"""Column layouts shared by the jobs."""

from __future__ import annotations

# Columns of the raw extract, in export order.
EXTRACT_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "city", "state", "country", "postal_code", "market",
    "region", "product_id", "category", "sub_category", "product_name", "sales",
    "quantity", "discount", "profit", "shipping_cost", "order_priority", "ji_lu_shu",
    "market2", "weeknum", "year",
)

# Clean order lines: name and Spark SQL type, in output order.
CLEAN_SCHEMA = (
    ("row_id", "bigint"),
    ("order_id", "string"),
    ("order_date", "date"),
    ("ship_date", "date"),
    ("ship_mode", "string"),
    ("delivery_days", "int"),
    ("customer_id", "string"),
    ("customer_name", "string"),
    ("segment", "string"),
    ("city", "string"),
    ("state", "string"),
    ("country", "string"),
    ("postal_code", "string"),
    ("market", "string"),
    ("region", "string"),
    ("market_group", "string"),
    ("product_id", "string"),
    ("category", "string"),
    ("sub_category", "string"),
    ("product_name", "string"),
    ("sales", "double"),
    ("quantity", "double"),
    ("discount", "double"),
    ("profit", "double"),
    ("shipping_cost", "double"),
    ("order_priority", "string"),
    ("record_count", "string"),
    ("weeknum", "double"),
    ("year", "int"),
    ("profit_margin", "double"),
)
CLEAN_COLUMNS = tuple(name for name, _ in CLEAN_SCHEMA)


# The columns every consumer of the clean table relies on.
REQUIRED_COLUMNS = ("order_id", "sales", "profit", "region", "category", "order_date", "profit_margin")
