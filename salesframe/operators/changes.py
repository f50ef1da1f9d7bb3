"""Applying the order-line change feed.

A change is an ``upsert`` carrying a whole new line or a ``delete`` carrying
only a row_id; replays are exact copies.  Per row_id the valid change with
the greatest (extracted_at, change_id) wins, so the merge is a max over a
total order: it is commutative and idempotent, which is what makes arrival
order, replays and re-runs irrelevant.

The current lines are the union of the starting lines and the valid
changes, reduced to one row per row_id.  Most lines have a single version, and
these stay where they are: a first pass over the row_ids alone marks those that occur
more than once, and only versions of marked row_ids are shuffled and compared by
a ``row_number() = 1`` window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.functions.parsing import DECIMAL_TEXT_DUCKDB, duckdb_missing_list
from salesframe.operators.cleaning import CLEAN_ORDER_LINES_SQL, duckdb_clean_sql, line_values
from salesframe.operators.marts import MART_REGION_YEAR_BODY
from salesframe.operators.quality import QUALITY_REPORT_BODY
from salesframe.schema import CLEAN_COLUMNS, EXTRACT_COLUMNS

UPSERT, DELETE, BASE = "upsert", "delete", "base"
UNKNOWN_OP, INVALID_LINE = "unknown_op", "invalid_line"

# Columns that carry a change's version and kind next to its line values.
VERSION_COLUMNS = ("_op", "_t", "_c")


def classify_changes(changes: DataFrame) -> DataFrame:
    """Every change row with its clean line values, normalised op and reason.

    ``_reason`` is NULL for an applicable change, ``unknown_op`` for an op
    other than upsert or delete after trimming and lower-casing, and
    ``invalid_line`` for an upsert whose line cleaning would drop.
    """
    line_cols = [c for c in EXTRACT_COLUMNS if c in changes.columns]
    framed = changes.select(
        *line_cols,
        F.lower(F.trim(F.col("op"))).alias("_op"),
        F.col("extracted_at").alias("_t"),
        F.col("change_id").alias("_c"),
        F.col("row_id").alias("_row_text"),
    )
    values = line_values(framed, passthrough=("_op", "_t", "_c", "_row_text"))
    reason = (F.when(~F.col("_op").isin(UPSERT, DELETE), F.lit(UNKNOWN_OP))
              .when((F.col("_op") == UPSERT) & ~F.col("_keep"), F.lit(INVALID_LINE)))
    return values.withColumn("_reason", reason)


def applicable_changes(classified: DataFrame) -> DataFrame:
    """Clean line columns plus (_op, _t, _c) of the changes that apply."""
    return classified.filter(F.col("_reason").isNull()).select(*CLEAN_COLUMNS, *VERSION_COLUMNS)


def quarantined_changes(classified: DataFrame) -> DataFrame:
    """One row per distinct change that cannot be applied, with the reason.

    Replays are exact copies, so a plain distinct removes them.
    """
    return (classified.filter(F.col("_reason").isNotNull())
            .select(F.col("_c").alias("change_id"), F.col("_row_text").alias("row_id"),
                    F.col("_t").alias("extracted_at"), F.col("_reason").alias("reason"))
            .distinct())


def as_versioned(lines: DataFrame) -> DataFrame:
    """Starting lines in the versioned layout: no change time, kind ``base``."""
    return lines.select(*CLEAN_COLUMNS, F.lit(BASE).alias("_op"),
                        F.lit(None).cast("timestamp_ntz").alias("_t"),
                        F.lit(None).cast("bigint").alias("_c"))


# Columns that break ties among starting lines sharing a row_id, so the pick
# is the same on every run.
TIE_BREAK = ("sales", "profit") + tuple(c for c in CLEAN_COLUMNS if c not in ("row_id", "sales", "profit"))


def version_order(columns=TIE_BREAK):
    """Winner first: latest change time, then highest change id; starting
    lines come after every change, ties among them broken by their values."""
    return [F.col("_t").desc_nulls_last(), F.col("_c").desc_nulls_last(),
            *[F.col(c).desc_nulls_last() for c in TIE_BREAK if c in columns]]


def latest_versions(versioned: DataFrame, keys: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """One row per row_id: its winning version, tombstones included.

    Only the line columns that ``versioned`` has are read.  ``keys`` may add a column that
    depends on the row_id, to keep rows that are already dealt by it in place.
    """
    w = Window.partitionBy(*keys).orderBy(*version_order(versioned.columns))
    return (versioned.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


# Repeated row_ids are marked in a table of 2^27 bits, 16 MB at any size, cut into rows of 2^15 bits.
# A single version whose bit is set by another row_id is merely compared in vain.
MARK_BITS, MARK_ROW_BITS = 27, 15


def merged_versions(versioned: DataFrame, changes: DataFrame, unique: bool = False) -> DataFrame:
    """The latest version of each row_id in either frame; rows of ``versioned`` that are alone under their row_id don't move.

    ``unique`` says that no row_id occurs twice in ``versioned``, which then needn't be counted.
    """
    hashed = F.xxhash64("row_id")
    repeated = changes.select(hashed.alias("_h"))
    if not unique:
        repeated = repeated.union(versioned.groupBy(hashed.alias("_h")).count().filter(F.col("count") > 1).select("_h"))
    place = F.shiftrightunsigned(F.col("_h"), 64 - MARK_BITS)
    part, bit = F.shiftright("_place", MARK_ROW_BITS), F.col("_place").bitwiseAND(F.lit((1 << MARK_ROW_BITS) - 1))
    marks = (repeated.select(place.alias("_place")).groupBy(part.alias("_part"))
             .agg(F.bitmap_construct_agg(bit).alias("_marks")))
    placed = (versioned.withColumn("_h", hashed).withColumn("_place", place).withColumn("_part", part)
              .join(F.broadcast(marks), "_part", "left"))
    byte = F.conv(F.hex(F.substring("_marks", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    compared = placed.filter(marked).select(*versioned.columns).unionByName(changes.select(*versioned.columns))
    return placed.filter(~marked).select(*versioned.columns).unionByName(latest_versions(compared))


def current_lines(base_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Clean lines after the change feed: one row per remaining row_id."""
    applicable = applicable_changes(classify_changes(changes))
    return merged_versions(as_versioned(base_lines), applicable).filter(F.col("_op") != DELETE).select(*CLEAN_COLUMNS)


def replace_changed_lines(base_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """The lines with each winning change in place of all lines of its row_id; other lines stay, repeats too."""
    winners = latest_versions(applicable_changes(classify_changes(changes)))
    return (base_lines.select(*CLEAN_COLUMNS).join(winners.select("row_id"), "row_id", "left_anti")
            .unionByName(winners.filter(F.col("_op") != DELETE).select(*CLEAN_COLUMNS)))


def line_history(base_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each line with the time it was valid.

    The starting line, if any, is the first version and has no start.  Each upsert begins a
    version and ends the one before it; a delete only ends one.  Of several changes
    to a line at the same time the one with the greatest change_id counts, which also leaves out
    replays.  All windows work on one shuffle by row_id.
    """
    versions = as_versioned(base_lines).unionByName(applicable_changes(classify_changes(changes)))
    same_time = Window.partitionBy("row_id", "_t").orderBy(*version_order()[1:])
    in_time = Window.partitionBy("row_id").orderBy(F.col("_t").asc_nulls_first())
    return (versions.repartition("row_id")
            .withColumn("_rn", F.row_number().over(same_time)).filter(F.col("_rn") == 1)
            .withColumn("valid_to", F.lead("_t").over(in_time))
            .filter(F.col("_op") != DELETE)
            .select("row_id", F.row_number().over(in_time).alias("version"), F.col("_c").alias("change_id"),
                    F.col("_t").alias("valid_from"), "valid_to", *CLEAN_COLUMNS[1:]))


def with_arrival(changes: DataFrame) -> DataFrame:
    """Adds the arrival position of each change: file path and row index.

    Arrival order is the order of rows in the files of the feed (files in
    name order), read from the scan's ``_metadata`` columns.
    """
    return changes.select("*", F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.row_index").alias("_row_index"))


# Rows per block of the arrival-order prefix scan.
ARRIVAL_BLOCK = 1 << 16


def late_changes(arrivals: DataFrame, block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Changes that arrived after a change with a later event time.

    The running maximum of extracted_at in arrival order is a prefix scan,
    computed without funnelling the feed through one task: blocks of
    ``block`` consecutive rows get their maximum and count in one
    aggregation; an exclusive prefix over the small block table gives what
    came before each block; a window bounded to one block finishes each row.
    lateness_seconds is how far the change's event time lies behind the
    latest event time seen before it.
    """
    rows = arrivals.select("change_id", "row_id", "op", "extracted_at", "_file", "_row_index",
                           (F.col("_row_index") / F.lit(block)).cast("bigint").alias("_blk"))
    blocks = rows.groupBy("_file", "_blk").agg(F.max("extracted_at").alias("_bmax"),
                                               F.count(F.lit(1)).alias("_bn"))
    order = Window.orderBy("_file", "_blk")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("_file", "_blk", F.max("_bmax").over(before).alias("_prior_blocks"),
                           F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_offset"))
    in_block = Window.partitionBy("_file", "_blk").orderBy("_row_index")
    scanned = (rows.join(prefix, ["_file", "_blk"])
               .withColumn("_prior_in_block",
                           F.max("extracted_at").over(in_block.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("arrival", F.col("_offset") + F.row_number().over(in_block) - 1))
    prior = F.greatest("_prior_blocks", "_prior_in_block")
    return (scanned.withColumn("latest_seen_at", prior)
            .filter(F.col("extracted_at") < F.col("latest_seen_at"))
            .select("arrival", "change_id", "row_id", "op", "extracted_at", "latest_seen_at",
                    (F.timestamp_diff("MICROSECOND", F.col("extracted_at"), F.col("latest_seen_at"))
                     / F.lit(1e6)).alias("lateness_seconds")))


def _duck_quarantine_sql() -> str:
    return f"""
WITH ops AS (SELECT DISTINCT change_id, row_id AS row_text, extracted_at, lower(trim(op)) AS op_n,
                    order_id, sales FROM order_line_changes)
SELECT change_id, row_text AS row_id, extracted_at,
       CASE WHEN op_n NOT IN ('upsert', 'delete') THEN 'unknown_op' ELSE 'invalid_line' END AS reason
FROM ops
WHERE op_n NOT IN ('upsert', 'delete')
   OR (op_n = 'upsert' AND NOT (order_id IS NOT NULL AND order_id NOT IN ({duckdb_missing_list()})
       AND coalesce(CASE WHEN regexp_full_match(sales, '{DECIMAL_TEXT_DUCKDB}')
                         THEN TRY_CAST(sales AS DOUBLE) END > 0, false)))
"""


# Reference SQL (DuckDB) for the changes that cannot be applied.
CHANGE_FEED_QUARANTINE_SQL = _duck_quarantine_sql()


def _duck_versions_sql() -> str:
    """Starting lines and valid changes as the common table ``versions``."""
    cols = ", ".join(CLEAN_COLUMNS)
    nulls = ", ".join("NULL" for _ in CLEAN_COLUMNS[1:])
    upserts = duckdb_clean_sql(
        "(SELECT * FROM order_line_changes WHERE lower(trim(op)) = 'upsert')",
        extra=("extracted_at", "change_id"))
    return f"""
WITH base AS ({CLEAN_ORDER_LINES_SQL}),
ups AS ({upserts}),
dels AS (SELECT TRY_CAST(row_id AS BIGINT) AS row_id, extracted_at, change_id
         FROM order_line_changes WHERE lower(trim(op)) = 'delete'),
versions AS (
  SELECT {cols}, 'base' AS op, NULL::TIMESTAMP AS t, NULL::BIGINT AS c FROM base
  UNION ALL SELECT {cols}, 'upsert', extracted_at, change_id FROM ups
  UNION ALL SELECT row_id, {nulls}, 'delete', extracted_at, change_id FROM dels)"""


_DUCK_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in TIE_BREAK)


def _duck_current_sql() -> str:
    return f"""{_duck_versions_sql()},
ranked AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY t DESC NULLS LAST,
                      c DESC NULLS LAST, {_DUCK_TIE_BREAK}) AS rn
           FROM versions)
SELECT {", ".join(CLEAN_COLUMNS)} FROM ranked WHERE rn = 1 AND op <> 'delete'
"""


# Reference SQL (DuckDB) for the current lines after the change feed.
CHANGE_FEED_UPSERT_SQL = _duck_current_sql()

# Reference SQL (DuckDB) for the winning change of every line; deleted ones keep their key only.
WINNING_CHANGES_SQL = f"""{_duck_versions_sql()},
ranked AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY t DESC NULLS LAST,
                      c DESC NULLS LAST, {_DUCK_TIE_BREAK}) AS rn
           FROM versions)
SELECT row_id, op = 'delete' AS deleted, c AS change_id, t AS extracted_at, {", ".join(CLEAN_COLUMNS[1:])}
FROM ranked WHERE rn = 1
"""

# Reference SQL (DuckDB) for all versions of the lines.
ORDER_LINE_HISTORY_SQL = f"""{_duck_versions_sql()},
picked AS (SELECT *, row_number() OVER (PARTITION BY row_id, t ORDER BY c DESC NULLS LAST, {_DUCK_TIE_BREAK}) AS rn
           FROM versions),
ended AS (SELECT *, lead(t) OVER (PARTITION BY row_id ORDER BY t NULLS FIRST) AS valid_to FROM picked WHERE rn = 1)
SELECT row_id, CAST(row_number() OVER (PARTITION BY row_id ORDER BY t NULLS FIRST) AS INT) AS version,
       c AS change_id, t AS valid_from, valid_to, {", ".join(CLEAN_COLUMNS[1:])}
FROM ended WHERE op <> 'delete'
"""


def with_current_lines(select_sql: str) -> str:
    """Wrap a query over ``lines`` so it reads the current lines."""
    return f"WITH lines AS ({CHANGE_FEED_UPSERT_SQL})\n{select_sql}"


# Reference SQL (DuckDB) for the main mart over the current lines.
CURRENT_MART_REGION_YEAR_SQL = with_current_lines(MART_REGION_YEAR_BODY)

# Reference SQL (DuckDB) for the quality checks over the current lines.
CURRENT_QUALITY_REPORT_SQL = with_current_lines(QUALITY_REPORT_BODY)


# Reference SQL (DuckDB) for late arrivals: arrival order is the file's row
# order, which DuckDB keeps when scanning a single Parquet file.
LATE_CHANGE_REPORT_SQL = """
WITH arrived AS (SELECT *, row_number() OVER () - 1 AS arrival FROM order_line_changes),
seen AS (SELECT *, max(extracted_at) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   AS latest_seen_at
         FROM arrived)
SELECT arrival, change_id, row_id, op, extracted_at, latest_seen_at,
       (epoch_us(latest_seen_at) - epoch_us(extracted_at)) / 1e6 AS lateness_seconds
FROM seen WHERE extracted_at < latest_seen_at
"""
