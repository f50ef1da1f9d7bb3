"""Change-feed merge: ordering, replays, deletes and quarantine."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from helpers import clean_lines

from salesframe.operators import changes
from salesframe.schema import EXTRACT_COLUMNS
from salesframe.sources import versions

CHANGE_DDL = "change_id bigint, extracted_at timestamp_ntz, op string, " + ", ".join(
    f"{c} string" for c in EXTRACT_COLUMNS)


def _change(cid, when, op, row_id, sales=None, order_id="A-2012-1", region="R"):
    line = {c: None for c in EXTRACT_COLUMNS}
    line["row_id"] = str(row_id)
    if op.strip().lower() == "upsert":
        line.update({"order_id": order_id, "sales": sales, "year": "2012", "weeknum": "3",
                     "region": region, "ship_mode": "Same Day", "profit": "1"})
    return (cid, dt.datetime(2012, 1, 1) + dt.timedelta(days=when), op) + tuple(line[c] for c in EXTRACT_COLUMNS)


def _base(spark):
    return clean_lines(spark, [
        {"row_id": 1, "order_id": "A-2011-1", "sales": 10.0, "region": "R"},
        {"row_id": 2, "order_id": "A-2011-2", "sales": 20.0, "region": "R"},
        {"row_id": 2, "order_id": "A-2011-2", "sales": 25.0, "region": "R"},
        {"row_id": 3, "order_id": "A-2011-3", "sales": 30.0, "region": "R"},
    ])


# A made-up change feed for the test, covering late, replayed, unknown and
# invalid changes.
FEED = [
    _change(1, 1, "upsert", 1, "11"),
    _change(2, 5, "UPSERT ", 1, "15"),
    _change(3, 3, "upsert", 1, "13"),       # arrives late, loses to change 2
    _change(4, 2, "delete", 3),
    _change(5, 1, "upsert", 3, "31"),       # older than the delete: stays deleted
    _change(6, 4, "upsert", 9, "90"),       # a new line
    _change(7, 4, "merge", 2, "99"),        # unknown op
    _change(8, 4, "upsert", 2, "oops"),     # invalid line
    _change(9, 6, "upsert", 9, "0"),        # invalid line, does not remove row 9
    _change(6, 4, "upsert", 9, "90"),       # replay
]


def _current(spark, rows):
    feed = spark.createDataFrame(rows, CHANGE_DDL)
    return {r["row_id"]: r["sales"] for r in changes.current_lines(_base(spark), feed).collect()}


def test_latest_valid_change_wins(spark):
    got = _current(spark, FEED)
    assert got[1] == 15.0
    assert 3 not in got
    assert got[9] == 90.0
    assert got[2] in (20.0, 25.0)
    assert sorted(got) == [1, 2, 9]


def test_arrival_order_and_replays_do_not_matter(spark):
    expected = _current(spark, FEED)
    assert _current(spark, list(reversed(FEED))) == expected
    assert _current(spark, FEED + FEED) == expected


def test_starting_duplicates_resolve_the_same_way_every_run(spark):
    a = _current(spark, FEED)[2]
    b = _current(spark, list(reversed(FEED)))[2]
    assert a == b


def test_quarantine_reasons(spark):
    feed = spark.createDataFrame(FEED, CHANGE_DDL)
    got = {r["change_id"]: r["reason"] for r in
           changes.quarantined_changes(changes.classify_changes(feed)).collect()}
    assert got == {7: "unknown_op", 8: "invalid_line", 9: "invalid_line"}


def test_late_changes_match_a_running_maximum(spark, tmp_path):
    rows = [_change(i, d, "delete", i) for i, d in enumerate([1, 5, 3, 7, 2, 8, 8, 1])]
    path = os.path.join(str(tmp_path), "feed.parquet")
    spark.createDataFrame(rows, CHANGE_DDL).coalesce(1).write.parquet(path)
    arrivals = changes.with_arrival(spark.read.parquet(path))
    got = {r["change_id"]: r["lateness_seconds"] for r in changes.late_changes(arrivals, block=3).collect()}
    days = pd.Series([1, 5, 3, 7, 2, 8, 8, 1])
    prior = days.cummax().shift(1)
    expected = {i: (prior[i] - days[i]) * 86400.0 for i in range(len(days)) if days[i] < prior[i]}
    assert got == pytest.approx(expected)


def test_incremental_refresh_publishes_only_when_checks_pass(spark, tmp_path):
    from salesframe.operators.quality import QualityGateError
    from salesframe.plans import current

    out = os.path.join(str(tmp_path), "inc")
    feed = spark.createDataFrame(FEED, CHANGE_DDL)
    with pytest.raises(QualityGateError):
        current.incremental_refresh(spark, _base(spark), feed, out, min_rows=1)
    assert versions.published_folder(spark, os.path.join(out, current.CURRENT_TABLE)) is None
    report = current.incremental_refresh(spark, _base(spark), feed, out, min_rows=1, raise_on_failure=False)
    assert {r["check"] for r in report.collect() if not r["ok"]} >= {"regions_present"}
    assert versions.published_folder(spark, os.path.join(out, current.CURRENT_TABLE)) is None


def test_apply_change_feed_writes_both_tables(spark, tmp_path):
    from salesframe.plans import current

    out = os.path.join(str(tmp_path), "applied")
    feed = spark.createDataFrame(FEED, CHANGE_DDL)
    first = sorted(tuple(r) for r in current.apply_change_feed(spark, _base(spark), feed, out).collect())
    assert [r[0] for r in first] == [1, 2, 9]
    again = sorted(tuple(r) for r in current.apply_change_feed(spark, _base(spark), feed, out).collect())
    assert again == first
    assert spark.read.parquet(os.path.join(out, current.QUARANTINE_TABLE)).count() == 3


def _brute_force(base_sales: dict[int, float], feed: list[tuple]) -> dict[int, float]:
    """Current sales per row_id by the stated rule, one change at a time."""
    def number(text):
        return float(text) if text is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) else None

    best: dict[int, tuple] = {}
    for cid, when, op, row_id, sales in feed:
        op_n = op.strip().lower()
        value = number(sales)
        valid = op_n == "delete" or (op_n == "upsert" and value is not None and value > 0)
        if valid and (row_id not in best or (when, cid) > best[row_id][:2]):
            best[row_id] = (when, cid, op_n, value)
    out = dict(base_sales)
    for row_id, (_w, _c, op_n, value) in best.items():
        if op_n == "delete":
            out.pop(row_id, None)
        else:
            out[row_id] = value
    return out


# Made-up random change feeds for the test: ops with odd case and blanks,
# unparsable or non-positive sales, tied event times and replayed changes.
change_rows = st.lists(
    st.tuples(st.integers(0, 6), st.sampled_from(["upsert", "UPSERT ", "delete", "merge"]),
              st.integers(1, 6), st.sampled_from(["5", "7.5", "0", "-2", "oops", "12"])),
    min_size=1, max_size=25)


@settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(change_rows, st.randoms())
def test_merge_matches_brute_force_on_random_feeds(spark, raw, rnd):
    feed = [(i + 1, when, op, row_id, None if op.strip().lower() == "delete" else sales)
            for i, (when, op, row_id, sales) in enumerate(raw)]
    feed += feed[::3]
    rnd.shuffle(feed)
    start = {1: 10.0, 3: 30.0, 4: 40.0}
    base = clean_lines(spark, [{"row_id": r, "order_id": f"A-2011-{r}", "sales": v, "region": "R"}
                               for r, v in start.items()])
    rows = spark.createDataFrame([_change(*c) for c in feed], CHANGE_DDL)
    got = {r["row_id"]: r["sales"] for r in changes.current_lines(base, rows).collect()}
    assert got == _brute_force(start, feed)


def test_incremental_refresh_publishes_when_checks_pass(spark, tmp_path):
    from salesframe.plans import current

    start = clean_lines(spark, [{"row_id": i, "order_id": f"A-2012-{i}", "sales": 5.0, "year": 2012,
                                 "region": ["N", "S", "E", "W"][i % 4], "order_date": dt.date(2012, 1, 1),
                                 "profit_margin": 0.2} for i in range(10, 30)])
    feed = spark.createDataFrame([_change(1, 1, "delete", 10)], CHANGE_DDL)
    out = os.path.join(str(tmp_path), "inc_ok")
    report = current.incremental_refresh(spark, start, feed, out, min_rows=5)
    assert all(r["passed"] for r in report.collect())
    published = spark.read.parquet(versions.published_folder(spark, os.path.join(out, current.CURRENT_TABLE)))
    assert published.count() == 19 and published.filter("row_id = 10").count() == 0
