"""Streaming change feed: results equal the batch merge across restarts and replays."""

from __future__ import annotations

import os

import pytest
from helpers import assert_rows_close, clean_lines, spark_rows
from pyspark.errors import StreamingQueryException
from test_changes import CHANGE_DDL, FEED, _base

from salesframe.operators import changes, marts
from salesframe.streaming import change_feed as stream


def _write_feed(spark, rows, folder, start, stop):
    for row in rows[start:stop]:
        spark.createDataFrame([row], CHANGE_DDL).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()


@pytest.fixture()
def dirs(tmp_path):
    return {k: os.path.join(str(tmp_path), k) for k in ("feed", "ck", "target", "ck2", "counts", "ck3", "mart")}


def test_stream_equals_batch_merge_after_restart(spark, dirs):
    base = _base(spark)
    _write_feed(spark, FEED, dirs["feed"], 0, 4)
    _run(stream.change_feed_stream(spark, base, stream.read_change_stream(spark, dirs["feed"], 1),
                                   dirs["target"], dirs["ck"]))
    _write_feed(spark, FEED, dirs["feed"], 4, len(FEED))
    _run(stream.change_feed_stream(spark, base, stream.read_change_stream(spark, dirs["feed"], 2),
                                   dirs["target"], dirs["ck"]))
    expected = changes.current_lines(base, spark.createDataFrame(FEED, CHANGE_DDL))
    assert_rows_close(spark_rows(stream.current_table(spark, dirs["target"])), spark_rows(expected))
    reasons = {r["change_id"]: r["reason"] for r in stream.quarantine_table(spark, dirs["target"]).collect()}
    assert reasons == {7: "unknown_op", 8: "invalid_line", 9: "invalid_line"}


def test_reading_the_current_lines_compares_only_changed_ones(spark, dirs, monkeypatch):
    # Made-up lines, of which the feed changes a few.
    base = clean_lines(spark, [{"row_id": i, "order_id": f"A-{i}", "sales": 1.0 + i} for i in range(2000)])
    feed = spark.createDataFrame(FEED, CHANGE_DDL)
    feed.coalesce(1).write.parquet(dirs["feed"])
    _run(stream.change_feed_stream(spark, base, stream.read_change_stream(spark, dirs["feed"]), dirs["target"], dirs["ck"]))
    compared, latest = [], changes.latest_versions
    monkeypatch.setattr(changes, "latest_versions", lambda rows, *keys: compared.append(rows) or latest(rows, *keys))
    current = spark_rows(stream.current_table(spark, dirs["target"]))
    assert compared[0].count() < 20
    assert_rows_close(current, spark_rows(changes.current_lines(base, feed)))


def test_storing_and_folding_compare_only_lines_with_several_versions(spark, dirs, monkeypatch):
    # Made-up lines, one of them twice, of which the feed changes a few.
    base = clean_lines(spark, [{"row_id": i % 1999, "order_id": f"A-{i}", "sales": 1.0 + i} for i in range(2000)])
    feed = spark.createDataFrame(FEED, CHANGE_DDL)
    feed.coalesce(1).write.parquet(dirs["feed"])
    compared, latest = [], changes.latest_versions
    monkeypatch.setattr(changes, "latest_versions", lambda rows, *keys: compared.append(rows.count()) or latest(rows, *keys))
    _run(stream.change_feed_stream(spark, base, stream.read_change_stream(spark, dirs["feed"]), dirs["target"], dirs["ck"]))
    assert stream.compact_change_log(spark, dirs["target"]) > 0
    assert len(compared) == 3 and max(compared) < 30, compared
    live = [r for r in stream.snapshot_table(spark, dirs["target"]).collect() if not r.deleted]
    assert {(r.row_id, r.order_id, r.sales) for r in live} == {
        (r.row_id, r.order_id, r.sales) for r in changes.current_lines(base, feed).collect()}


def test_the_mart_continues_a_target_without_buckets(spark, dirs):
    base = _base(spark)
    _write_feed(spark, FEED, dirs["feed"], 0, len(FEED))
    _run(stream.change_feed_stream(spark, base, stream.read_change_stream(spark, dirs["feed"], 4), dirs["mart"], dirs["ck"]))
    stream.compact_change_log(spark, dirs["mart"])
    _run(stream.stream_current_mart_region_month(spark, base, stream.read_change_stream(spark, dirs["feed"], 4),
                                                 dirs["mart"], dirs["ck3"]))
    current = changes.current_lines(base, spark.createDataFrame(FEED, CHANGE_DDL))
    assert_rows_close(spark_rows(stream.current_month_mart(spark, dirs["mart"])), spark_rows(marts.mart_region_month(current)))


def test_replayed_batch_is_applied_once(spark, dirs):
    base = _base(spark)
    _write_feed(spark, FEED, dirs["feed"], 0, len(FEED))
    _run(stream.change_feed_stream(spark, base, stream.read_change_stream(spark, dirs["feed"], 3),
                                   dirs["target"], dirs["ck"]))
    # Forget the last commit so the restarted query runs that batch again.
    commits = os.path.join(dirs["ck"], "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _run(stream.change_feed_stream(spark, base, stream.read_change_stream(spark, dirs["feed"], 3),
                                   dirs["target"], dirs["ck"]))
    expected = changes.current_lines(base, spark.createDataFrame(FEED, CHANGE_DDL))
    assert_rows_close(spark_rows(stream.current_table(spark, dirs["target"])), spark_rows(expected))


def test_stream_counts_distinct_changes(spark, dirs):
    _write_feed(spark, FEED, dirs["feed"], 0, 5)
    _run(stream.stream_change_counts(stream.read_change_stream(spark, dirs["feed"], 1), dirs["ck2"],
                                     dirs["counts"]))
    _write_feed(spark, FEED, dirs["feed"], 5, len(FEED))
    _run(stream.stream_change_counts(stream.read_change_stream(spark, dirs["feed"], 1), dirs["ck2"],
                                     dirs["counts"]))
    got = {(str(r["day"]), r["op"]): r["changes"] for r in spark.read.parquet(dirs["counts"]).collect()}
    assert sum(got.values()) == 8  # nine distinct ids, one with an unknown op
    assert got[("2012-01-05", "upsert")] == 2


def test_stream_month_mart_retracts_replaced_lines(spark, dirs):
    import datetime as dt

    from helpers import clean_lines

    base = clean_lines(spark, [
        {"row_id": r, "order_id": "A-2012-1", "sales": s, "profit": 1.0, "region": "R",
         "customer_id": c, "order_date": dt.date(2012, 1, 15)}
        for r, s, c in [(1, 10.0, "x"), (2, 20.0, "y"), (3, 30.0, "y")]])
    _write_feed(spark, FEED, dirs["feed"], 0, 3)
    _run(stream.stream_current_mart_region_month(spark, base, stream.read_change_stream(spark, dirs["feed"], 1),
                                                 dirs["mart"], dirs["ck3"]))
    _write_feed(spark, FEED, dirs["feed"], 3, len(FEED))
    _run(stream.stream_current_mart_region_month(spark, base, stream.read_change_stream(spark, dirs["feed"], 2),
                                                 dirs["mart"], dirs["ck3"]))
    current = changes.current_lines(base, spark.createDataFrame(FEED, CHANGE_DDL))
    expected = spark_rows(marts.mart_region_month(current))
    assert_rows_close(spark_rows(stream.current_month_mart(spark, dirs["mart"])), expected)


def test_a_change_reads_as_much_of_a_larger_base(spark, tmp_path, monkeypatch):
    from helpers import clean_lines

    monkeypatch.setattr(stream, "LINES_PER_BUCKET", 20)
    monkeypatch.setattr(stream, "FEWEST_BUCKETS", 1)
    read = []
    for n in (400, 4_000):
        target = str(tmp_path / str(n))
        base = clean_lines(spark, [{"row_id": 1, "order_id": "A-2012-1", "sales": 1.0}]).drop("row_id").crossJoin(
            spark.range(n).withColumnRenamed("id", "row_id"))
        buckets = stream.ensure_base(spark, base, target)
        touched = stream._with_bucket(spark.range(5).withColumnRenamed("id", "row_id"), buckets)
        touched = [r["_bucket"] for r in touched.select("_bucket").distinct().collect()]
        read.append(stream._versions(spark, target, only_buckets=touched, columns=stream.MART_COLUMNS).count())
    assert 5 <= read[1] <= 2 * read[0] < 400


def test_streams_fold_their_logs(spark, dirs):
    base = _base(spark)
    _write_feed(spark, FEED, dirs["feed"], 0, len(FEED))
    _run(stream.stream_current_mart_region_month(spark, base, stream.read_change_stream(spark, dirs["feed"], 2),
                                                 dirs["mart"], dirs["ck3"]))
    for name in ("lines", "cells"):
        assert sorted(os.listdir(os.path.join(dirs["mart"], name))) == ["a", "b"]
    current = changes.current_lines(base, spark.createDataFrame(FEED, CHANGE_DDL))
    assert_rows_close(spark_rows(stream.current_table(spark, dirs["mart"])), spark_rows(current))
    assert_rows_close(spark_rows(stream.current_month_mart(spark, dirs["mart"])),
                      spark_rows(marts.mart_region_month(current)))


def test_compaction_keeps_the_current_lines(spark, dirs):
    base = _base(spark)
    _write_feed(spark, FEED, dirs["feed"], 0, 6)
    _run(stream.change_feed_stream(spark, base, stream.read_change_stream(spark, dirs["feed"], 2),
                                   dirs["target"], dirs["ck"]))
    before = spark_rows(stream.current_table(spark, dirs["target"]))
    assert stream.compact_change_log(spark, dirs["target"]) > 0
    assert_rows_close(spark_rows(stream.current_table(spark, dirs["target"])), before)
    _write_feed(spark, FEED, dirs["feed"], 6, len(FEED))
    _run(stream.change_feed_stream(spark, base, stream.read_change_stream(spark, dirs["feed"], 2),
                                   dirs["target"], dirs["ck"]))
    expected = changes.current_lines(base, spark.createDataFrame(FEED, CHANGE_DDL))
    assert_rows_close(spark_rows(stream.current_table(spark, dirs["target"])), spark_rows(expected))


def test_folding_cell_deltas_keeps_the_mart(spark, dirs):
    import datetime as dt

    from helpers import clean_lines

    base = clean_lines(spark, [
        {"row_id": r, "order_id": "A-2012-1", "sales": s_, "profit": 1.0, "region": "R",
         "customer_id": c, "order_date": dt.date(2012, 1, 15)}
        for r, s_, c in [(1, 10.0, "x"), (2, 20.0, "y"), (3, 30.0, "y")]])
    _write_feed(spark, FEED, dirs["feed"], 0, 5)
    _run(stream.stream_current_mart_region_month(spark, base, stream.read_change_stream(spark, dirs["feed"], 2),
                                                 dirs["mart"], dirs["ck3"], fold_share=100.0))
    before = spark_rows(stream.current_month_mart(spark, dirs["mart"]))
    assert stream.compact_cells(spark, dirs["mart"]) > 0
    assert_rows_close(spark_rows(stream.current_month_mart(spark, dirs["mart"])), before)
    _write_feed(spark, FEED, dirs["feed"], 5, len(FEED))
    _run(stream.stream_current_mart_region_month(spark, base, stream.read_change_stream(spark, dirs["feed"], 2),
                                                 dirs["mart"], dirs["ck3"]))
    current = changes.current_lines(base, spark.createDataFrame(FEED, CHANGE_DDL))
    assert_rows_close(spark_rows(stream.current_month_mart(spark, dirs["mart"])),
                      spark_rows(marts.mart_region_month(current)))


def _snapshot(spark, target):
    return {r.row_id: r for r in stream.snapshot_table(spark, target).collect()}


def test_folding_survives_stops_and_late_changes(spark, dirs, monkeypatch):
    base = _base(spark)

    def run():
        _run(stream.change_feed_stream(spark, base, stream.read_change_stream(spark, dirs["feed"], 1), dirs["target"], dirs["ck"],
                                       fold_share=0.0))

    def stored_files():
        return sum(len(files) for _, _, files in os.walk(os.path.join(dirs["target"], "lines")))

    _write_feed(spark, FEED, dirs["feed"], 0, 3)
    run()
    # Stopped during a fold, after the new snapshot was written but before it counts.
    _write_feed(spark, FEED, dirs["feed"], 3, 5)
    with monkeypatch.context() as patch:
        patch.setattr("salesframe.sources.versions.publish", lambda *a: 1 / 0)
        with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
            run()
    _write_feed(spark, FEED, dirs["feed"], 5, len(FEED))
    run()
    stream.compact_change_log(spark, dirs["target"])
    expected = changes.current_lines(base, spark.createDataFrame(FEED, CHANGE_DDL))
    assert_rows_close(spark_rows(stream.current_table(spark, dirs["target"])), spark_rows(expected))
    kept = _snapshot(spark, dirs["target"])
    live = {r.row_id for r in expected.collect()}
    assert {i for i, r in kept.items() if not r.deleted} == live
    gone = next(r for r in kept.values() if r.deleted)
    assert gone.change_id is not None and gone.order_id is None

    # A change older than the folded delete arrives late and loses, also over many folds of bounded size.
    before, files = _snapshot(spark, dirs["target"]), []
    for i in range(6):
        row = (10_000 + i, gone.extracted_at.replace(year=2001), "upsert", str(gone.row_id), *FEED[0][4:])
        spark.createDataFrame([row], CHANGE_DDL).coalesce(1).write.mode("append").parquet(dirs["feed"])
        run()
        stream.compact_change_log(spark, dirs["target"])
        files.append(stored_files())
    assert _snapshot(spark, dirs["target"]) == before
    assert files[5] <= files[3], files
