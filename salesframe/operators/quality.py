"""Data-quality checks, the quality gate and declared-constraint counts.

The six counting checks are aggregate expressions evaluated together in one
scan; every check is computed, none short-circuits.  The margin check needs
an exact 99th percentile, found with bounded memory by
:func:`salesframe.functions.quantiles.exact_percentiles`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions.labels import relabel
from salesframe.functions.quantiles import exact_percentiles
from salesframe.operators.cleaning import with_clean_lines
from salesframe.schema import REQUIRED_COLUMNS

DEFAULT_MIN_ROWS = 10_000
VALID_YEARS = (2011, 2014)
MIN_REGIONS = 4
MAX_ABS_MARGIN_P99 = 5.0
MIN_DATED_SHARE = 0.99

# Check names, in report order.
CHECKS = ("row_count", "no_null_order_id", "positive_sales", "profit_margin_range",
          "valid_years", "regions_present", "order_dates_populated")


class QualityGateError(RuntimeError):
    """Raised when a quality gate finds failed checks."""

    def __init__(self, failed: list[str]):
        super().__init__("data-quality checks failed: " + ", ".join(failed))
        self.failed = failed


def quality_report(lines: DataFrame, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Seven rows (check, ok, value, passed); passed is the conjunction of ok."""
    lo, hi = VALID_YEARS
    counts = lines.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_ids"),
        F.count_if(~F.coalesce(F.col("sales") > 0, F.lit(False))).alias("bad_sales"),
        F.count_if(~F.coalesce(F.col("year").between(lo, hi), F.lit(False))).alias("bad_years"),
        F.count_distinct("region").alias("regions"),
        F.try_divide(F.count("order_date"), F.count(F.lit(1))).alias("dated"),
    )
    p99 = exact_percentiles(lines.select(F.abs("profit_margin").alias("m")), "m", [0.99]).first()
    p99_value = None if p99 is None else p99["p0"]
    margin_ok = F.lit(p99_value is not None and p99_value < MAX_ABS_MARGIN_P99)

    def check(name, ok, value):
        return F.struct(F.lit(name).alias("check"), F.coalesce(ok, F.lit(False)).alias("ok"),
                        value.cast("double").alias("value"))

    rows = counts.select(F.array(
        check("row_count", F.col("rows") >= min_rows, F.col("rows")),
        check("no_null_order_id", F.col("null_ids") == 0, F.col("null_ids")),
        check("positive_sales", F.col("bad_sales") == 0, F.col("bad_sales")),
        check("profit_margin_range", margin_ok, F.lit(p99_value).cast("double")),
        check("valid_years", F.col("bad_years") == 0, F.col("bad_years")),
        check("regions_present", F.col("regions") >= MIN_REGIONS, F.col("regions")),
        check("order_dates_populated", F.col("dated") > MIN_DATED_SHARE, F.col("dated")),
    ).alias("checks"))
    exploded = rows.select(F.inline("checks"))
    verdict = exploded.agg(F.bool_and("ok").alias("passed"))
    return exploded.crossJoin(verdict)


def failed_checks(report: DataFrame) -> list[str]:
    """Names of the failed checks of a materialised report (seven rows at most)."""
    return [r["check"] for r in report.filter(~F.col("ok")).select("check").collect()]


def with_labels(report: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The report with each check's display label, or its name where there is none."""
    return (relabel(report.withColumn("label", F.col("check")), "label", dictionary, "quality_check")
            .select("check", "label", "ok", "value", "passed"))


def gate(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` naming every failed check."""
    failed = failed_checks(report)
    if failed:
        raise QualityGateError(failed)


_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")


def constraint_violations(lines: DataFrame, declared: DataFrame) -> DataFrame:
    """Violations of a declared row-store schema, one row per constraint.

    ``declared`` holds (column_name, data_type) rows of the target schema;
    it is small schema metadata and is read to the driver to build the
    expressions.  Duplicate keys are counted by one aggregation on row_id.
    """
    spec = [(r["column_name"], r["data_type"]) for r in
            declared.orderBy("ordinal").select("column_name", "data_type").collect()]
    present = set(lines.columns)
    exprs = [
        F.count_if(F.col("row_id").isNull()).alias("row_id_null"),
        F.count_if(F.col("order_id").isNull()).alias("order_id_null"),
    ]
    decimal_names = []
    for name, dtype in spec:
        m = _DECIMAL.fullmatch(dtype.strip())
        if m and name in present:
            p, s = int(m.group(1)), int(m.group(2))
            limit = 10.0 ** (p - s)
            exprs.append(F.count_if(F.abs(F.round(F.col(name).cast("double"), s)) >= limit)
                         .alias(f"overflow_{name}"))
            decimal_names.append(f"overflow_{name}")
    counts = lines.agg(*exprs)
    dups = (lines.filter(F.col("row_id").isNotNull()).groupBy("row_id")
            .agg(F.count(F.lit(1)).alias("c")).filter(F.col("c") > 1)
            .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("row_id_duplicate")))
    missing = sum(1 for name, _ in spec if name not in present)
    required = sum(1 for name in REQUIRED_COLUMNS if name not in present)
    names = ["row_id_null", "row_id_duplicate", "order_id_null", *decimal_names]
    both = counts.crossJoin(dups)
    rows = both.select(F.array(
        *[F.struct(F.lit(n).alias("constraint"), F.col(n).cast("bigint").alias("violations")) for n in names],
        F.struct(F.lit("missing_columns").alias("constraint"), F.lit(missing).cast("bigint").alias("violations")),
        F.struct(F.lit("required_columns").alias("constraint"), F.lit(required).cast("bigint").alias("violations")),
    ).alias("rows"))
    return rows.select(F.inline("rows"))


QUALITY_REPORT_BODY = f"""
, m AS (SELECT count(*) AS rows,
               count(*) FILTER (WHERE order_id IS NULL) AS null_ids,
               count(*) FILTER (WHERE NOT coalesce(sales > 0, false)) AS bad_sales,
               quantile_cont(abs(profit_margin), 0.99) AS p99,
               count(*) FILTER (WHERE NOT coalesce(year BETWEEN 2011 AND 2014, false)) AS bad_years,
               count(DISTINCT region) AS regions,
               CASE WHEN count(*) = 0 THEN NULL ELSE count(order_date) / count(*) END AS dated
        FROM lines),
  c AS (SELECT 'row_count' AS "check", rows >= {DEFAULT_MIN_ROWS} AS ok, CAST(rows AS DOUBLE) AS value FROM m
        UNION ALL SELECT 'no_null_order_id', null_ids = 0, null_ids FROM m
        UNION ALL SELECT 'positive_sales', bad_sales = 0, bad_sales FROM m
        UNION ALL SELECT 'profit_margin_range', coalesce(p99 < 5, false), p99 FROM m
        UNION ALL SELECT 'valid_years', bad_years = 0, bad_years FROM m
        UNION ALL SELECT 'regions_present', regions >= 4, regions FROM m
        UNION ALL SELECT 'order_dates_populated', coalesce(dated > 0.99, false), dated FROM m)
SELECT "check", ok, value, bool_and(ok) OVER () AS passed FROM c
"""

# Reference SQL (DuckDB) for the seven quality checks.
QUALITY_REPORT_SQL = with_clean_lines(QUALITY_REPORT_BODY)

# Reference SQL (DuckDB) for violations of the declared row-store constraints.
CONSTRAINT_VIOLATIONS_SQL = with_clean_lines("""
, d AS (SELECT row_id, count(*) AS c FROM lines WHERE row_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT 'row_id_null' AS "constraint", count(*) FILTER (WHERE row_id IS NULL) AS violations FROM lines
UNION ALL SELECT 'row_id_duplicate', coalesce((SELECT sum(c) FROM d), 0)
UNION ALL SELECT 'order_id_null', count(*) FILTER (WHERE order_id IS NULL) FROM lines
UNION ALL SELECT 'overflow_sales', count(*) FILTER (WHERE abs(round(sales, 2)) >= 1e10) FROM lines
UNION ALL SELECT 'overflow_profit', count(*) FILTER (WHERE abs(round(profit, 2)) >= 1e10) FROM lines
UNION ALL SELECT 'overflow_discount', count(*) FILTER (WHERE abs(round(discount, 4)) >= 10) FROM lines
UNION ALL SELECT 'overflow_shipping_cost', count(*) FILTER (WHERE abs(round(shipping_cost, 2)) >= 1e8) FROM lines
UNION ALL SELECT 'overflow_profit_margin', count(*) FILTER (WHERE abs(round(profit_margin, 4)) >= 1e4) FROM lines
UNION ALL SELECT 'missing_columns', 0
UNION ALL SELECT 'required_columns', 0
""")
