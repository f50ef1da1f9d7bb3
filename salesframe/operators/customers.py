"""Buying behaviour: returning customers, products bought together, and prices out of line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions.quantiles import group_medians
from salesframe.operators.cleaning import with_clean_lines


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Customers by month of their first order, and how many of them buy again later.

    Lines are first summed up per customer and month, so that a customer with very many
    lines weighs no more than others afterwards.
    """
    months = (lines.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_id", F.trunc("order_date", "month").cast("date").alias("month"))
              .agg(F.sum("sales").alias("sales")))
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    apart = F.months_between("month", "cohort").cast("int")
    cells = (months.join(first, "customer_id").groupBy("cohort", apart.alias("months_since"))
             .agg(F.count(F.lit(1)).alias("customers"), F.sum("sales").alias("revenue")))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return cells.join(sizes, "cohort").select(
        "cohort", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and their lift over chance.

    Only products of the same order meet, and the pairs are counted before they
    are joined with the products' own counts.
    """
    held = lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    orders = held.agg(F.count_distinct("order_id").alias("n"))
    single = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (held.withColumnRenamed("product_id", "product_a")
             .join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    return (pairs.join(single.toDF("product_a", "orders_a"), "product_a")
            .join(single.toDF("product_b", "orders_b"), "product_b")
            .crossJoin(F.broadcast(orders))
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


# How many times its product's usual price a line's price must be to be listed.
LEAST_RATIO = 100.0


def sales_outliers(lines: DataFrame, min_ratio: float = LEAST_RATIO) -> DataFrame:
    """Lines whose price is at least ``min_ratio`` times the median price of their product."""
    priced = (lines.filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
              .select("row_id", "product_id", "sales", "quantity", (F.col("sales") / F.col("quantity")).alias("price")))
    usual = group_medians(priced, "product_id", "price").withColumnRenamed("median", "usual_price")
    return (priced.join(usual, "product_id").withColumn("ratio", F.try_divide("price", "usual_price"))
            .filter(F.col("ratio") >= min_ratio)
            .select("row_id", "product_id", "sales", "quantity", "usual_price", "ratio"))


# Reference SQL (DuckDB) for the outliers.
SALES_OUTLIERS_SQL = with_clean_lines(f"""
SELECT row_id, product_id, sales, quantity, usual_price, price / usual_price AS ratio
FROM (SELECT *, sales / quantity AS price, median(sales / quantity) OVER (PARTITION BY product_id) AS usual_price
      FROM lines WHERE product_id IS NOT NULL AND quantity > 0)
WHERE price / usual_price >= {LEAST_RATIO}
""")

# Reference SQL (DuckDB) for the cohorts.
CUSTOMER_COHORTS_SQL = with_clean_lines("""
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_since, count(DISTINCT customer_id) AS customers,
       any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) / any_value(cohort_size) AS retention,
       sum(sales) AS revenue
FROM (SELECT customer_id, sales, CAST(date_trunc('month', order_date) AS DATE) AS month FROM lines WHERE order_date IS NOT NULL)
JOIN (SELECT customer_id, cohort, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM (
          SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort FROM lines
          WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)) USING (customer_id)
GROUP BY 1, 2
""")

# Reference SQL (DuckDB) for products bought together.
BOUGHT_TOGETHER_SQL = with_clean_lines("""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.order_id) AS orders,
       any_value(pa.n) AS orders_a, any_value(pb.n) AS orders_b,
       count(DISTINCT a.order_id) * (SELECT count(DISTINCT order_id) FROM lines WHERE product_id IS NOT NULL)
           / (any_value(pa.n)::DOUBLE * any_value(pb.n)) AS lift
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN (SELECT product_id, count(DISTINCT order_id) AS n FROM lines GROUP BY 1) pa ON pa.product_id = a.product_id
JOIN (SELECT product_id, count(DISTINCT order_id) AS n FROM lines GROUP BY 1) pb ON pb.product_id = b.product_id
GROUP BY 1, 2
""")
