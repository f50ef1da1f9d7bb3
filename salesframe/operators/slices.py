"""Dashboard slices and the headline figures computed over them.

A slice is a lazy filter over the clean lines.  Region and category pass
through cleaning unchanged, so their predicates reach the Parquet scan of the
extract; labels are resolved to stored values before filtering for the same
reason.  Each figure is one aggregation over the slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions.labels import bounded_broadcast, label_slice, relabel, resolve_labels, stored_slice
from salesframe.operators.cleaning import with_clean_lines
from salesframe.session import work_dir

DEFAULT_YEAR_FROM = 2011
DEFAULT_YEAR_TO = 2014


def slice_orders(lines: DataFrame, year_from: int = DEFAULT_YEAR_FROM,
                 year_to: int = DEFAULT_YEAR_TO, region: str | None = None,
                 categories: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Lines within an inclusive year range, one region and a category list.

    A NULL year never passes; a NULL region or an empty list means all.
    """
    cond = F.col("year").between(year_from, year_to)
    if region is not None:
        cond = cond & (F.col("region") == region)
    if categories:
        cond = cond & F.col("category").isin(*categories)
    return lines.filter(cond)


def slice_by_labels(lines: DataFrame, dictionary: DataFrame, year_from: int = DEFAULT_YEAR_FROM,
                    year_to: int = DEFAULT_YEAR_TO, region_label: str | None = None,
                    category_labels: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """:func:`slice_orders` with display labels resolved to stored values."""
    region = None
    if region_label is not None:
        region = resolve_labels(dictionary, "region", [region_label])[0]
    categories = resolve_labels(dictionary, "category", list(category_labels))
    return slice_orders(lines, year_from, year_to, region, categories)


# Dimensions recoded into display labels, in output order.
TRANSLATED_DIMENSIONS = ("category", "segment", "region", "ship_mode", "order_priority")


def translate_values(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """row_id plus each coded dimension replaced by its display label."""
    out = lines.select("row_id", *TRANSLATED_DIMENSIONS)
    for dim in TRANSLATED_DIMENSIONS:
        out = relabel(out, dim, dictionary, dim)
    return out.select("row_id", *TRANSLATED_DIMENSIONS)


class DuplicateColumnLabelError(ValueError):
    """Raised when two columns would get the same display name."""


def display_table(df: DataFrame, dictionary: DataFrame, translate: bool = True,
                  order_by: tuple[str, ...] = ()) -> DataFrame:
    """A table ready to show: coded values recoded, then columns renamed.

    Values of the coded dimensions present in ``df`` become display labels
    (unknown values are kept); column names are then replaced through the
    dictionary's ``column`` entries (names without an entry are kept).  Two
    columns mapping to the same display name are rejected rather than
    silently shadowing each other.  The column map is small metadata and is
    read to the driver.  Rows are shown in the order of the stored values of
    ``order_by``.
    """
    kept = [f"_stored_{c}" for c in order_by]
    out = df.withColumns({k: F.col(c) for k, c in zip(kept, order_by)}) if kept else df
    if translate:
        for dim in TRANSLATED_DIMENSIONS:
            if dim in out.columns:
                out = relabel(out, dim, dictionary, dim)
        out = out.select(*df.columns, *kept)
    names = {r["stored_value"]: r["display_label"] for r in
             dictionary.filter(F.col("dimension") == "column")
             .filter(F.col("stored_value").isin(*df.columns)).collect()}
    renamed = [names.get(c, c) for c in df.columns]
    dupes = sorted({n for n in renamed if renamed.count(n) > 1})
    if dupes:
        raise DuplicateColumnLabelError("columns share display names: " + ", ".join(dupes))
    out = out.toDF(*renamed, *kept)
    return out.orderBy(*kept).drop(*kept) if kept else out


def kpi_totals(slice_df: DataFrame) -> DataFrame:
    """Revenue, profit, margin % and line count; an empty slice gives zeros."""
    agg = slice_df.agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.select(
        "revenue", "profit",
        (F.lit(100.0) * F.col("profit") / F.greatest(F.col("revenue"), F.lit(1.0))).alias("margin_pct"),
        "lines",
    )


def monthly_trend(slice_df: DataFrame) -> DataFrame:
    """Revenue and profit per yyyy-MM month label; undated lines are dropped."""
    return (slice_df.filter(F.col("order_date").isNotNull())
            .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(F.sum("sales").alias("revenue"),
                 F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit")))


def category_totals(slice_df: DataFrame) -> DataFrame:
    """Revenue and profit per non-NULL category."""
    return (slice_df.filter(F.col("category").isNotNull()).groupBy("category")
            .agg(F.sum("sales").alias("revenue"),
                 F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit")))


def segment_profit_share(slice_df: DataFrame) -> DataFrame:
    """Profit per segment and its signed share of the total over all segments.

    The total is a one-row aggregate of the small per-segment result, joined
    back by broadcast.
    """
    per_segment = (slice_df.filter(F.col("segment").isNotNull()).groupBy("segment")
                   .agg(F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit")))
    total = per_segment.agg(F.sum("profit").alias("_total"))
    return (per_segment.crossJoin(F.broadcast(total))
            .select("segment", "profit",
                    F.when(F.col("_total") != 0, F.col("profit") / F.col("_total")).alias("share")))


def region_year_summary(slice_df: DataFrame) -> DataFrame:
    """Revenue, profit and line count per region and year, sorted."""
    return (slice_df.filter(F.col("region").isNotNull() & F.col("year").isNotNull())
            .groupBy("region", "year")
            .agg(F.sum("sales").alias("revenue"),
                 F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"),
                 F.count("order_id").alias("lines"))
            .orderBy("region", "year"))


def revenue_by_region(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Revenue per region with its display label, ascending by revenue."""
    per_region = (lines.filter(F.col("region").isNotNull()).groupBy("region")
                  .agg(F.sum("sales").alias("revenue")))
    labelled = relabel(per_region, "region", dictionary, "region", output="region_label")
    return labelled.select("region", "region_label", "revenue").orderBy("revenue")


def filter_domains(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct (dimension, value) choices: regions, years and category labels.

    One scan and one shuffle: the three columns are unpivoted to
    (dimension, value) and deduplicated together; category labels are then
    looked up for the small distinct result by a broadcast join that only
    matches category rows.
    """
    stacked = lines.select(
        F.col("region").alias("region"), F.col("year").cast("string").alias("year"),
        F.col("category").alias("category"),
    ).unpivot([], ["region", "year", "category"], "dimension", "value")
    distinct = stacked.filter(F.col("value").isNotNull()).distinct()
    lookup = bounded_broadcast(label_slice(dictionary, "category")).select(
        F.lit("category").alias("_dim"), F.col("stored_value").alias("_key"),
        F.col("display_label").alias("_label"))
    joined = distinct.join(lookup, (distinct["dimension"] == lookup["_dim"])
                           & (distinct["value"] == lookup["_key"]), "left")
    return joined.select("dimension", F.coalesce("_label", "value").alias("value")).distinct()


# Keys of the dashboard cube: every value, or a single one after its mark.
ALL, ONE = "*", "="


def _choices(column: str):
    """The keys under which a cell counts; the one of a missing value is null."""
    return F.array(F.lit(ALL), F.concat(F.lit(ONE), F.col(column)))


def cell_choices(cells: DataFrame) -> DataFrame:
    """Each cell under the keys that filters choose by, ``_region`` and ``_category``.

    Each cell also counts towards all regions and all categories, so that a filter without a
    choice has keys to join on like any other.
    """
    return (cells.withColumn("_region", F.explode(_choices("region"))).withColumn("_category", F.explode(_choices("category")))
            .filter("_region is not null and _category is not null"))


def _by_choice(cells: DataFrame, *also: str) -> DataFrame:
    """Sums of cells by year and the keys that filters choose by."""
    return (cell_choices(cells)
            .groupBy("year", "_region", "_category", *also)
            .agg(*[F.sum(c).alias(c) for c in ("c_revenue", "c_profit", "c_lines")]))


def wanted_keys(filters: DataFrame, dictionary: DataFrame, years: DataFrame) -> DataFrame:
    """The keys of the cells that each saved filter selects; ``years`` lists the present ones as ``_year``."""
    region_map = bounded_broadcast(stored_slice(dictionary, "region")).select(
        F.col("display_label").alias("_rl"), F.col("stored_value").alias("_rs"))
    cat_map = bounded_broadcast(stored_slice(dictionary, "category")).select(
        F.col("display_label").alias("_cl"), F.col("stored_value").alias("_cs"))

    f = filters.select("filter_id", "year_from", "year_to", "region_label", "category_labels")
    f = (f.join(region_map, f["region_label"] == region_map["_rl"], "left")
         .withColumn("f_region", F.coalesce("_rs", "region_label")).drop("_rl", "_rs"))
    cats = (f.select("filter_id", F.explode("category_labels").alias("_cl0"))
            .join(cat_map, F.col("_cl0") == cat_map["_cl"], "left")
            .groupBy("filter_id")
            .agg(F.collect_set(F.coalesce("_cs", "_cl0")).alias("f_categories")))
    f = f.join(cats, "filter_id", "left")
    # Each filter meets only the years present in the cube that its range
    # covers; the present years are few (a broadcast, range-conditioned join).
    years = (f.join(F.broadcast(years), F.col("_year").between(F.col("year_from"), F.col("year_to")))
             .withColumnRenamed("_year", "year"))
    chosen = F.when(F.coalesce(F.size("f_categories"), F.lit(0)) == 0, F.array(F.lit(ALL))).otherwise(
        F.transform("f_categories", lambda c: F.concat(F.lit(ONE), c)))
    return (years.withColumn("_region", F.coalesce(F.concat(F.lit(ONE), "f_region"), F.lit(ALL)))
            .withColumn("_category", F.explode(chosen))
            .select("filter_id", "year", "_region", "_category"))


def saved_dashboards(lines: DataFrame, filters: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every panel of the dashboard for every saved filter.

    ``panel`` is month, category, segment or region_year; ``item`` is what a figure belongs to, and ``year``
    is set in region_year only.  As in :func:`saved_slice_kpis`, filters meet a cube of the lines, never
    the lines themselves.
    """
    cells = (lines.filter(F.col("year").isNotNull())
             .groupBy("year", "region", "category", "segment", F.date_format("order_date", "yyyy-MM").alias("month"))
             .agg(F.sum("sales").alias("c_revenue"), F.sum("profit").alias("c_profit"),
                  F.count(F.lit(1)).alias("c_lines")))
    work_dir(lines.sparkSession)
    cells = cells.checkpoint(eager=True)
    panels = F.explode(F.create_map(*[x for panel, item in (
        ("month", "month"), ("category", "category"), ("segment", "segment"), ("region_year", "region"))
        for x in (F.lit(panel), F.col(item))])).alias("panel", "item")
    cube = _by_choice(cells.select("*", panels).filter("item is not null"), "panel", "item")
    wanted = wanted_keys(filters, dictionary, cells.select(F.col("year").alias("_year")).distinct())
    return (wanted.join(cube, ["year", "_region", "_category"])
            .withColumn("year", F.when(F.col("panel") == "region_year", F.col("year")))
            .groupBy("filter_id", "panel", "item", "year")
            .agg(F.sum("c_revenue").alias("revenue"), F.coalesce(F.sum("c_profit"), F.lit(0.0)).alias("profit"),
                 F.sum("c_lines").alias("lines")))


def saved_slice_kpis(lines: DataFrame, filters: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Headline figures for every saved dashboard filter.

    Lines are first rolled up into a cube of (year, region, category) cells,
    whose size depends on the value domains and not on the number of lines.
    Each filter is paired with the cube years its range covers and
    equi-joined to the cube on year, region and category.  No line is ever paired with a filter, and the lines are
    scanned once.
    """
    cube = (lines.filter(F.col("year").isNotNull())
            .groupBy("year", "region", "category")
            .agg(F.sum("sales").alias("c_revenue"), F.sum("profit").alias("c_profit"),
                 F.count(F.lit(1)).alias("c_lines")))
    # The cube is small and used twice; a reliable checkpoint in the shared
    # folder keeps the lines to one scan and cuts the lineage.
    work_dir(lines.sparkSession)
    cube = cube.checkpoint(eager=True)
    years = cube.select(F.col("year").alias("_year")).distinct()
    wanted = wanted_keys(filters, dictionary, years)
    # The cube's size is known once its shuffle stage finishes; adaptive
    # execution then turns this join into a broadcast join when it is small.
    matched = wanted.join(_by_choice(cube), ["year", "_region", "_category"])
    sums = matched.groupBy("filter_id").agg(
        F.sum("c_revenue").alias("revenue"), F.sum("c_profit").alias("profit"),
        F.sum("c_lines").alias("lines"))
    out = filters.select("filter_id").join(sums, "filter_id", "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0.0))
    profit = F.coalesce(F.col("profit"), F.lit(0.0))
    return out.select(
        "filter_id", revenue.alias("revenue"), profit.alias("profit"),
        (F.lit(100.0) * profit / F.greatest(revenue, F.lit(1.0))).alias("margin_pct"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


_SLICE = "WHERE year BETWEEN 2011 AND 2014"

# Reference SQL (DuckDB) for the default slice.
SLICE_ORDERS_SQL = with_clean_lines(f"SELECT * FROM lines {_SLICE}")

# Reference SQL (DuckDB) for headline figures of the default slice.
KPI_TOTALS_SQL = with_clean_lines(f"""
SELECT coalesce(sum(sales), 0.0) AS revenue, coalesce(sum(profit), 0.0) AS profit,
       100.0 * coalesce(sum(profit), 0.0) / greatest(coalesce(sum(sales), 0.0), 1.0) AS margin_pct,
       count(*) AS lines
FROM lines {_SLICE}
""")

# Reference SQL (DuckDB) for the monthly trend of the default slice.
MONTHLY_TREND_SQL = with_clean_lines(f"""
SELECT strftime(order_date, '%Y-%m') AS month, sum(sales) AS revenue,
       coalesce(sum(profit), 0.0) AS profit
FROM lines {_SLICE} AND order_date IS NOT NULL GROUP BY 1
""")

# Reference SQL (DuckDB) for category totals of the default slice.
CATEGORY_TOTALS_SQL = with_clean_lines(f"""
SELECT category, sum(sales) AS revenue, coalesce(sum(profit), 0.0) AS profit
FROM lines {_SLICE} AND category IS NOT NULL GROUP BY 1
""")

# Reference SQL (DuckDB) for segment profit shares of the default slice.
SEGMENT_PROFIT_SHARE_SQL = with_clean_lines(f"""
SELECT segment, profit, CASE WHEN sum(profit) OVER () = 0 THEN NULL
                             ELSE profit / sum(profit) OVER () END AS share
FROM (SELECT segment, coalesce(sum(profit), 0.0) AS profit
      FROM lines {_SLICE} AND segment IS NOT NULL GROUP BY 1)
""")

# Reference SQL (DuckDB) for the region-year summary of the default slice.
REGION_YEAR_SUMMARY_SQL = with_clean_lines(f"""
SELECT region, year, sum(sales) AS revenue, coalesce(sum(profit), 0.0) AS profit,
       count(order_id) AS lines
FROM lines {_SLICE} AND region IS NOT NULL AND year IS NOT NULL
GROUP BY 1, 2 ORDER BY region, year
""")

# Reference SQL (DuckDB) for revenue per region with display labels.
REVENUE_BY_REGION_SQL = with_clean_lines("""
SELECT r.region, coalesce(d.display_label, r.region) AS region_label, r.revenue
FROM (SELECT region, sum(sales) AS revenue FROM lines WHERE region IS NOT NULL GROUP BY 1) r
LEFT JOIN (SELECT stored_value, min(display_label) AS display_label FROM label_dictionary
           WHERE dimension = 'region' GROUP BY 1) d ON d.stored_value = r.region
ORDER BY r.revenue
""")

# Reference SQL (DuckDB) for the dashboard's filter choices.
FILTER_DOMAINS_SQL = with_clean_lines("""
SELECT DISTINCT dimension, value FROM (
  SELECT 'region' AS dimension, region AS value FROM lines WHERE region IS NOT NULL
  UNION ALL
  SELECT 'year', CAST(year AS VARCHAR) FROM lines WHERE year IS NOT NULL
  UNION ALL
  SELECT 'category', coalesce(d.display_label, l.category)
  FROM lines l LEFT JOIN (SELECT stored_value, min(display_label) AS display_label
                          FROM label_dictionary WHERE dimension = 'category' GROUP BY 1) d
    ON d.stored_value = l.category
  WHERE l.category IS NOT NULL)
""")


def _label_join(dim: str, col: str) -> str:
    return (f"LEFT JOIN (SELECT stored_value, min(display_label) AS display_label FROM label_dictionary "
            f"WHERE dimension = '{dim}' GROUP BY 1) d_{dim} ON d_{dim}.stored_value = l.{col}")


# Reference SQL (DuckDB) for display labels of each line.
TRANSLATE_VALUES_SQL = with_clean_lines(
    "SELECT l.row_id, "
    + ", ".join(f"coalesce(d_{d}.display_label, l.{d}) AS {d}" for d in TRANSLATED_DIMENSIONS)
    + " FROM lines l " + " ".join(_label_join(d, d) for d in TRANSLATED_DIMENSIONS)
)

# The saved filters with their labels resolved, and what makes a line belong to one.
SAVED_FILTERS_SQL = """
, rl AS (SELECT display_label, min(stored_value) AS stored_value FROM label_dictionary
         WHERE dimension = 'region' GROUP BY 1),
  cl AS (SELECT display_label, min(stored_value) AS stored_value FROM label_dictionary
         WHERE dimension = 'category' GROUP BY 1),
  fc AS (SELECT u.filter_id, list(coalesce(cl.stored_value, u.label)) AS cats
         FROM (SELECT filter_id, unnest(category_labels) AS label FROM dashboard_filters) u
         LEFT JOIN cl ON cl.display_label = u.label GROUP BY 1),
  f AS (SELECT d.filter_id, d.year_from, d.year_to,
               coalesce(rl.stored_value, d.region_label) AS region, coalesce(fc.cats, []) AS cats
        FROM dashboard_filters d LEFT JOIN rl ON rl.display_label = d.region_label
        LEFT JOIN fc ON fc.filter_id = d.filter_id),
  s AS (SELECT f.filter_id, l.*
        FROM f JOIN lines l
          ON l.year BETWEEN f.year_from AND f.year_to
         AND (f.region IS NULL OR l.region = f.region)
         AND (len(f.cats) = 0 OR list_contains(f.cats, l.category)))
"""

# Reference SQL (DuckDB) for headline figures of every saved filter.
SAVED_SLICE_KPIS_SQL = with_clean_lines(SAVED_FILTERS_SQL + """
, m AS (SELECT filter_id, sum(sales) AS revenue, sum(profit) AS profit, count(row_id) AS n FROM s GROUP BY 1)
SELECT f.filter_id, coalesce(m.revenue, 0.0) AS revenue, coalesce(m.profit, 0.0) AS profit,
       100.0 * coalesce(m.profit, 0.0) / greatest(coalesce(m.revenue, 0.0), 1.0) AS margin_pct,
       coalesce(m.n, 0) AS lines
FROM f LEFT JOIN m USING (filter_id)
""")

# Reference SQL (DuckDB) for the dashboards of every saved filter.
SAVED_DASHBOARDS_SQL = with_clean_lines(SAVED_FILTERS_SQL + " UNION ALL ".join(f"""
SELECT filter_id, '{panel}' AS panel, {item} AS item, {year} AS year, sum(sales) AS revenue,
       coalesce(sum(profit), 0.0) AS profit, count(*) AS lines
FROM s WHERE {item} IS NOT NULL GROUP BY 1, 2, 3, 4
""" for panel, item, year in (
    ("month", "strftime(order_date, '%Y-%m')", "CAST(NULL AS INT)"), ("category", "category", "CAST(NULL AS INT)"),
    ("segment", "segment", "CAST(NULL AS INT)"), ("region_year", "region", "year"))))
