"""Structured Streaming over the order-line change feed.

The feed is read as a file stream.  Every micro-batch is handled in
``foreachBatch`` and writes only to folders named by its batch id, in
overwrite mode, so a batch replayed after a failure rewrites exactly the
same files; the checkpoint records which batches are done.  Because a
change's effect is decided by the total order (extracted_at, change_id), the
outcome does not depend on how the feed is cut into batches, on replays or
on late rows.

Target folder layout::

    lines/               the winning version of each row_id, delete tombstones included, as a
                         snapshot and a log of batches (see ``logged_table``)
    quarantine/batch=<id>/   the batch's changes that cannot be applied
    cells/               (monthly mart) sums per month, region and customer, kept the same way

Logs are folded into new snapshots whenever they outgrow a tenth of the snapshot, at the start of a
batch, when all earlier ones are committed.  The current lines are the latest version per row_id, without
tombstones.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesframe.operators import changes as cf
from salesframe.schema import CLEAN_COLUMNS
from salesframe.sources.tables import path_exists
from salesframe.streaming.logged_table import LoggedTable

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# For the monthly mart the stored base is cut into buckets of row_ids, and a micro-batch reads only those
# that its row_ids fall in.  Their number follows the size of the base when a target is made, so what a
# change costs stays the same up to LINES_PER_BUCKET * MOST_BUCKETS lines.
LINES_PER_BUCKET = 250_000
FEWEST_BUCKETS, MOST_BUCKETS = 16, 20_000
# A stream folds its log once that has more than this share of the snapshot's rows.
FOLD_SHARE = 0.1
# What the monthly mart needs of a line.
MART_COLUMNS = ("row_id", "order_date", "region", "customer_id", "sales", "profit")


@contextmanager
def stream_settings(spark: SparkSession, state_partitions: int | None):
    """Settings a streaming query captures when it starts.

    The number of state partitions is fixed by the first start of a query and
    kept in its checkpoint; RocksDB keeps large state off the JVM heap.  The
    session's own values are restored once the query has started.
    """
    wanted = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def read_change_stream(spark: SparkSession, feed_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The change feed folder as a stream of Parquet files, oldest first."""
    schema = spark.read.parquet(feed_dir).schema
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def _paths(target: str) -> dict[str, str]:
    return {k: os.path.join(target, k) for k in ("lines", "quarantine", "cells", "layout")}


def row_buckets(spark: SparkSession, target: str, wanted: int = FEWEST_BUCKETS) -> int:
    """The target's bucket count: recorded on first use, read back afterwards."""
    layout = _paths(target)["layout"]
    if path_exists(spark, os.path.join(layout, "_SUCCESS")):
        return int(spark.read.parquet(layout).first()["row_buckets"])
    spark.createDataFrame([(wanted,)], "row_buckets int").coalesce(1).write.mode("overwrite").parquet(layout)
    return wanted


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("_bucket", F.pmod(F.xxhash64(F.col("row_id")), F.lit(max(buckets, 1))).cast("int"))


def _latest_in_buckets(versions: DataFrame, buckets: int) -> DataFrame:
    """The winning versions; a single shuffle gives each bucket one file."""
    return cf.latest_versions(_with_bucket(versions, buckets).repartition(buckets, "_bucket"), ("_bucket", "row_id"))


def line_versions(spark: SparkSession, target: str) -> LoggedTable:
    """The winning version of each row_id held by a target, tombstones included."""
    def merge(snapshot: DataFrame, logged: DataFrame) -> DataFrame:
        if "_bucket" not in snapshot.columns:
            return cf.merged_versions(snapshot, logged, unique=True)
        return _latest_in_buckets(snapshot.unionByName(logged), row_buckets(spark, target))

    return LoggedTable(spark, _paths(target)["lines"], merge, ("_bucket",))


def ensure_base(spark: SparkSession, base_lines: DataFrame, target: str, buckets: int | None = None) -> int:
    """Write the starting lines once; later runs keep the stored copy.

    Returns the target's bucket count, which follows the number of lines unless given.  With 0 there are
    no buckets, and only lines that share their row_id are shuffled, here and when changes are folded in.
    """
    lines = line_versions(spark, target)
    if lines.folder:
        return row_buckets(spark, target)
    if buckets is None:
        buckets = min(max(base_lines.count() // LINES_PER_BUCKET, FEWEST_BUCKETS), MOST_BUCKETS)
    buckets = row_buckets(spark, target, buckets)
    base = cf.as_versioned(base_lines)
    lines.replace(_latest_in_buckets(base, buckets) if buckets else cf.merged_versions(base, base.where(F.lit(False))))
    return buckets


def _log_batch(batch: DataFrame, batch_id: int, target: str, buckets: int, lines: LoggedTable) -> DataFrame:
    """Write the batch's winning versions and quarantined changes; returns
    the winning versions (read back from the log, with their bucket)."""
    classified = cf.classify_changes(batch)
    cf.quarantined_changes(classified).write.mode("overwrite").parquet(
        os.path.join(_paths(target)["quarantine"], f"batch={batch_id}"))
    # Folding keeps the log short, so it isn't cut into buckets, which would give each change a file.
    return lines.append(_with_bucket(cf.latest_versions(cf.applicable_changes(classified)), buckets), batch_id)


def _versions(spark: SparkSession, target: str, before: int | None = None,
              only_buckets: list[int] | None = None, columns: tuple[str, ...] = tuple(CLEAN_COLUMNS)) -> DataFrame:
    """Snapshot plus logged change batches (all, or those with id < ``before``),
    optionally restricted to some row-id buckets and line columns."""
    versions = line_versions(spark, target).rows(before)
    if only_buckets is not None and "_bucket" in versions.columns:
        versions = versions.filter(F.col("_bucket").isin(*only_buckets))
    return versions.select(*columns, *cf.VERSION_COLUMNS)


def compact_change_log(spark: SparkSession, target: str) -> int:
    """Fold every logged batch into a new snapshot; returns the number of changes folded.

    For targets whose stream has stopped; a running one folds its own log.
    """
    return line_versions(spark, target).fold()


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """The current lines held by a change-feed target folder."""
    table = line_versions(spark, target)
    logged = table.logged()
    current = table.snapshot() if logged is None else cf.merged_versions(table.snapshot(), logged, unique=True)
    return current.filter(F.col("_op") != cf.DELETE).select(*CLEAN_COLUMNS)


def snapshot_table(spark: SparkSession, target: str) -> DataFrame:
    """The last snapshot: each row_id with its winning change, and its line unless it is deleted."""
    deleted = F.col("_op") == cf.DELETE
    return line_versions(spark, target).snapshot().select(
        "row_id", deleted.alias("deleted"), F.col("_c").alias("change_id"), F.col("_t").alias("extracted_at"),
        *[F.when(~deleted, F.col(c)).alias(c) for c in CLEAN_COLUMNS if c != "row_id"])


def quarantine_table(spark: SparkSession, target: str) -> DataFrame:
    p = _paths(target)["quarantine"]
    if not path_exists(spark, p):
        return spark.createDataFrame([], "change_id bigint, row_id string, extracted_at timestamp_ntz, reason string")
    return spark.read.parquet(p).drop("batch").distinct()


def change_feed_stream(spark: SparkSession, base_lines: DataFrame, feed: DataFrame, target: str,
                       checkpoint: str, available_now: bool = True,
                       buckets: int = 0, fold_share: float = FOLD_SHARE) -> StreamingQuery:
    """Start the stream that keeps ``target`` current; returns the query.

    With ``available_now`` the query processes what the feed holds and
    stops; otherwise it keeps running on the default trigger.  The change log is
    folded once it has more than ``fold_share`` of the snapshot's rows.
    """
    buckets = ensure_base(spark, base_lines, target, buckets)
    lines = line_versions(spark, target)

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines.fold(fold_share, before=batch_id)
        _log_batch(batch, batch_id, target, buckets, lines)

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_change_counts(feed: DataFrame, checkpoint: str, out_dir: str,
                         available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Distinct changes per event day and normalised op, kept in ``out_dir``.

    Replays are removed by a stateful dedup on change_id (no watermark, so a
    replay is caught however late it comes), then counted in complete mode;
    each batch rewrites the small result table in full.
    """
    op = F.lower(F.trim(F.col("op")))
    counts = (feed.select("change_id", "extracted_at", op.alias("op"))
              .filter(F.col("op").isin(cf.UPSERT, cf.DELETE))
              .dropDuplicates(["change_id"])
              .groupBy(F.to_date("extracted_at").alias("day"), "op")
              .agg(F.count(F.lit(1)).alias("changes")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with stream_settings(feed.sparkSession, state_partitions):
        return writer.start()


# Monthly mart kept current by retracting and adding line contributions.

def _contributions(lines: DataFrame, sign: int) -> DataFrame:
    live = lines.filter(F.col("_op") != cf.DELETE)
    s = F.lit(sign)
    return live.select(
        F.trunc("order_date", "month").cast("date").alias("month"), "region", "customer_id",
        (s * F.col("sales")).alias("revenue"),
        (s * F.coalesce(F.col("profit"), F.lit(0.0))).alias("profit"),
        (s * F.when(F.col("profit").isNotNull(), 1).otherwise(0)).cast("bigint").alias("profit_n"),
        s.cast("bigint").alias("lines"))


def _cells(contribs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Sums per (month, region, customer).  Deltas keep every changed cell;
    totals drop cells whose lines have all gone."""
    keys = [F.col("month"), F.col("region"), F.col("customer_id")]
    summed = (contribs.groupBy(*keys)
              .agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
                   F.sum("profit_n").alias("profit_n"), F.sum("lines").alias("lines")))
    if keep_empty:
        return summed
    return summed.filter(F.col("lines") != 0)


def mart_from_cells(cells: DataFrame) -> DataFrame:
    """Monthly region mart from (month, region, customer) cells."""
    live = cells.filter(F.col("lines") > 0)
    return live.groupBy("month", "region").agg(
        F.sum("revenue").alias("revenue"),
        F.when(F.sum("profit_n") > 0, F.sum("profit")).alias("profit"),
        F.count("customer_id").alias("customers"))


def _cell_table(spark: SparkSession, target: str) -> LoggedTable:
    """Sums per month, region and customer; each batch adds the differences it makes."""
    return LoggedTable(spark, _paths(target)["cells"], lambda snapshot, logged: _cells(snapshot.unionByName(logged)))


def compact_cells(spark: SparkSession, target: str) -> int:
    """Fold the cell differences into a new snapshot of a stopped stream; returns their number."""
    return _cell_table(spark, target).fold()


def current_month_mart(spark: SparkSession, target: str) -> DataFrame:
    """The monthly region mart held by a streaming target: the starting cells
    and all batch deltas summed per cell, then rolled up."""
    return mart_from_cells(_cells(_cell_table(spark, target).rows()))


def stream_current_mart_region_month(spark: SparkSession, base_lines: DataFrame, feed: DataFrame,
                                     target: str, checkpoint: str, available_now: bool = True,
                                     buckets: int | None = None, fold_share: float = FOLD_SHARE) -> StreamingQuery:
    """Keep the monthly region mart current as changes stream in.

    Per batch: log the batch's winning versions; for the row_ids it touches,
    take their current version before and after the batch; write the old
    contributions subtracted and the new ones added, summed per (month,
    region, customer), as the batch's cell delta.  Cells per customer keep
    exact distinct customers under retraction.  Of the base, a batch reads the
    buckets its row_ids fall in, and only the columns the mart needs.  The logs of lines and
    of cells are folded once they have more than ``fold_share`` of their snapshot's rows.
    """
    buckets = ensure_base(spark, base_lines, target, buckets)
    lines, cells = line_versions(spark, target), _cell_table(spark, target)
    if not cells.folder:
        start = cf.latest_versions(_versions(spark, target, columns=MART_COLUMNS))
        cells.replace(_cells(_contributions(start, 1)))

    def apply(batch: DataFrame, batch_id: int) -> None:
        for table in (lines, cells):
            table.fold(fold_share, before=batch_id)
        winners = _log_batch(batch, batch_id, target, buckets, lines)
        touched = sorted(r["_bucket"] for r in winners.select("_bucket").distinct().collect())
        keys = winners.select("row_id").distinct()
        stored = _versions(spark, target, before=batch_id, only_buckets=touched, columns=MART_COLUMNS)
        before = cf.latest_versions(stored.join(keys, "row_id", "left_semi"))
        after = cf.latest_versions(before.unionByName(winners.select(*before.columns)))
        cells.append(_cells(_contributions(before, -1).unionByName(_contributions(after, 1)), keep_empty=True), batch_id)

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
