"""The clean lines stored by month, refreshed by rewriting only the months that changed.

A list of the months, itself a versioned table, says where each month's files are and what they hold.
A month that changed is written to the other of its two places, and readers go there once the next list is
published, which is a single step.  So they see the old table or the new one, the files of other months
stay as they are, and a refresh that stops leaves the old table whole.  One writer at a time.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators.changes import CHANGE_FEED_UPSERT_SQL, WINNING_CHANGES_SQL
from salesframe.operators.cleaning import CLEAN_ORDER_LINES_SQL
from salesframe.schema import CLEAN_COLUMNS
from salesframe.session import work_dir
from salesframe.sources import versions

ADDED, REMOVED, REWRITTEN, KEPT = "added", "removed", "rewritten", "kept"
MONTHS, FILES = "months", "files"
PLACES = ("a", "b")
# The folder of lines without an order date.
UNDATED = "undated"


def _month() -> Column:
    return F.trunc("order_date", "month")


def _month_folder(month: Column) -> Column:
    return F.coalesce(month.cast("string"), F.lit(UNDATED))


def month_digests(lines: DataFrame) -> DataFrame:
    """Lines, revenue and a digest of the rows of each month, whatever their order.

    The digest is the sum of two 64-bit hashes of each row, so repeated rows count.  Hashes pass over
    nulls, so the places of a row's nulls are hashed too.
    """
    nulls = reduce(add, [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
                         for i, c in enumerate(lines.columns)])
    hashes = [F.xxhash64(F.lit(salt), nulls, *lines.columns).cast("decimal(20,0)") for salt in PLACES]
    return (lines.groupBy(_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("revenue"),
                 F.concat_ws(":", *[F.sum(h).cast("string") for h in hashes]).alias("digest")))


def _listed(spark: SparkSession, path: str) -> DataFrame:
    """The published list of months; empty before the first refresh."""
    folder = versions.published_folder(spark, os.path.join(path, MONTHS))
    if folder is None:
        return spark.createDataFrame([], "month date, lines bigint, revenue double, digest string, place string")
    return spark.read.parquet(folder)


def _compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """What each month of either side needs, and the place of its files before."""
    old = before.select(F.col("month").alias("_month"), F.col("digest").alias("_digest"), F.col("lines").alias("_lines"), "place")
    action = (F.when(F.col("_lines").isNull(), ADDED).when(F.col("lines").isNull(), REMOVED)
              .when((F.col("digest") == F.col("_digest")) & (F.col("lines") == F.col("_lines")), KEPT).otherwise(REWRITTEN))
    return (old.join(after, F.col("_month").eqNullSafe(F.col("month")), "full")
            .select(F.coalesce("month", "_month").alias("month"), action.alias("action"),
                    F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "place"))


def refresh_months(lines: DataFrame, path: str) -> DataFrame:
    """Bring the table at ``path`` up to ``lines``; one row per month: month, action, lines, revenue.

    ``lines`` is read twice: for the digests of all months, then for the rows of those that
    changed.  The list takes its figures from the files written, so it is right even if the source
    moved between the two reads.  A month's rows are dealt to as many tasks as its size needs.
    """
    spark = lines.sparkSession
    work_dir(spark)
    before = _listed(spark, path)
    plan = _compare(before, month_digests(lines)).checkpoint()
    if plan.where(F.col("action") != KEPT).isEmpty():
        return plan.drop("place")

    # Months are few, at most twelve a year, so their list fits every task.
    free = F.when(F.col("place") == PLACES[0], PLACES[1]).otherwise(PLACES[0])
    due = F.broadcast(plan.where(F.col("action").isin(ADDED, REWRITTEN)).select(F.col("month").alias("_due"), free.alias("_place")))
    changed = (lines.join(due, _month().eqNullSafe(F.col("_due"))).withColumn("_month", _month_folder(F.col("_due"))).drop("_due"))
    files = os.path.join(path, FILES)
    (changed.hint("rebalance", "_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_place", "_month").parquet(files))

    moved = plan.where(F.col("action").isin(ADDED, REWRITTEN)).select("month", free.alias("place"))
    kept = before.join(F.broadcast(plan.where(F.col("action") == KEPT).select(F.col("month").alias("_kept"))),
                       F.col("month").eqNullSafe(F.col("_kept")), "left_semi")
    written = _read_places(spark, files, moved, lines.schema)
    if written is not None:
        places = moved.select(F.col("month").alias("_moved"), "place")
        kept = kept.unionByName(month_digests(written).join(F.broadcast(places), F.col("month").eqNullSafe(F.col("_moved"))).drop("_moved"))
    months = os.path.join(path, MONTHS)
    versions.publish(spark, months, versions.stage(kept.coalesce(1), months))
    return plan.drop("place")


def _read_places(spark: SparkSession, files: str, months: DataFrame, schema) -> DataFrame | None:
    """The rows of the listed months; None without any."""
    folders = [os.path.join(files, f"_place={r.place}", f"_month={r.folder}")
               for r in months.select("place", _month_folder(F.col("month")).alias("folder")).collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else None


def read_months(spark: SparkSession, path: str, schema) -> DataFrame:
    """The lines of the table at ``path`` as last published; ``schema`` is that of its lines."""
    rows = _read_places(spark, os.path.join(path, FILES), _listed(spark, path), schema)
    return spark.createDataFrame([], schema) if rows is None else rows


_COLUMNS = ", ".join(CLEAN_COLUMNS)


def _applied_sql(feed: str) -> str:
    """Clean lines, repeats kept, with the winning changes of ``feed`` in place of the lines they concern."""
    winners = WINNING_CHANGES_SQL.replace("order_line_changes", feed)
    return f"""
SELECT {_COLUMNS} FROM ({CLEAN_ORDER_LINES_SQL}) WHERE row_id NOT IN (
    SELECT row_id FROM ({winners}) WHERE change_id IS NOT NULL AND row_id IS NOT NULL)
UNION ALL SELECT {_COLUMNS} FROM ({winners}) WHERE change_id IS NOT NULL AND NOT deleted"""


# Reference SQL (DuckDB): months before and after the changes extracted from 2015 on.
CHANGED_MONTHS_REFRESH_SQL = f"""
WITH old AS ({_applied_sql("(SELECT * FROM order_line_changes WHERE extracted_at < TIMESTAMP '2015-01-01')")}),
new AS ({_applied_sql("order_line_changes")}),
rows AS (SELECT {_COLUMNS}, sum(o) AS o, sum(n) AS n
         FROM (SELECT *, 1 AS o, 0 AS n FROM old UNION ALL SELECT *, 0, 1 FROM new) GROUP BY ALL)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CASE WHEN sum(o) = 0 THEN 'added' WHEN sum(n) = 0 THEN 'removed' WHEN bool_and(o = n) THEN 'kept' ELSE 'rewritten' END AS action,
       CAST(sum(n) AS BIGINT) AS lines, coalesce(sum(sales * n), 0.0) AS revenue
FROM rows GROUP BY 1
"""
