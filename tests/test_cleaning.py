"""Cleaning rules on hand-sized extracts, and the header mapping."""

from __future__ import annotations

import datetime as dt

from helpers import extract_rows

from salesframe.operators.cleaning import clean_header, clean_order_lines, normalize_headers


def _row(order_id, year, week, mode, sales, profit, **extra):
    base = {"row_id": extra.pop("row_id", "1"), "order_id": order_id, "year": year, "weeknum": week,
            "ship_mode": mode, "sales": sales, "profit": profit}
    base.update(extra)
    return base


def test_cleaning_rebuilds_dates_and_derives_shipping(spark):
    # Made-up extract rows with broken years, weeks, modes and profits.
    rows = [
        _row("AA-2011-1", "2011", "1", "Same Day", "100", "20", row_id="1"),
        _row("AA-2012-2", None, None, "FIRST CLASS", "50", "-25", row_id="2"),
        _row("AA-2013-3", "2014", "53", "Standard Class", "10", "oops", row_id="3"),
        _row("AA-2013-4", "2013.0", "0", "Drone", "8", "2", row_id="4"),
        _row("NOYEAR", "oops", "10", None, "4", "0", row_id="5"),
    ]
    out = {r["row_id"]: r for r in clean_order_lines(extract_rows(spark, rows)).collect()}
    expect = {
        1: (dt.date(2011, 1, 1), dt.date(2011, 1, 1), 0, 0.2),
        2: (dt.date(2012, 6, 24), dt.date(2012, 6, 25), 1, -0.5),
        3: (dt.date(2014, 12, 24), dt.date(2014, 12, 29), 5, None),
        4: (dt.date(2013, 1, 1), dt.date(2013, 1, 4), 3, 0.25),
        5: (None, None, 3, 0.0),
    }
    for key, (od, sd, days, margin) in expect.items():
        r = out[key]
        assert (r["order_date"], r["ship_date"], r["delivery_days"]) == (od, sd, days)
        assert r["profit_margin"] == margin
    assert out[2]["year"] is None and out[5]["year"] is None
    assert out[4]["year"] == 2013
    assert out[3]["weeknum"] == 53.0


def test_cleaning_drops_invalid_lines_and_keeps_repeats(spark):
    # Made-up rows with deliberately broken order ids and sales for the test.
    rows = [
        _row(None, "2011", "1", "Same Day", "100", "1", row_id="1"),
        _row("NA", "2011", "1", "Same Day", "100", "1", row_id="2"),
        _row("AA-2011-3", "2011", "1", "Same Day", "0", "1", row_id="3"),
        _row("AA-2011-4", "2011", "1", "Same Day", "-1", "1", row_id="4"),
        _row("AA-2011-5", "2011", "1", "Same Day", "oops", "1", row_id="5"),
        _row("AA-2011-6", "2011", "1", "Same Day", "NaN", "1", row_id="6"),
        _row("AA-2011-7", "2011", "1", "Same Day", "1221,77", "1", row_id="7"),
        _row("AA-2011-8", "2011", "1", "Same Day", "12.5", "1", row_id="8"),
        _row("AA-2011-8", "2011", "1", "Same Day", "12.5", "1", row_id="8"),
    ]
    out = clean_order_lines(extract_rows(spark, rows)).collect()
    assert [r["row_id"] for r in out] == [8, 8]


def test_fractional_week_floors_to_whole_days(spark):
    rows = [_row("AA-2012-1", "2012", "12.5", "Same Day", "5", "1")]
    (r,) = clean_order_lines(extract_rows(spark, rows)).collect()
    assert r["order_date"] == dt.date(2012, 1, 1) + dt.timedelta(days=80)


def test_year_falls_back_to_order_id_and_ignores_case_variants(spark):
    rows = [_row(" wr-2013-77", None, "2", "second class ", "5", "1")]
    (r,) = clean_order_lines(extract_rows(spark, rows)).collect()
    assert r["order_date"] == dt.date(2013, 1, 8)
    # The untrimmed mode is not a known mode.
    assert r["delivery_days"] == 3
    assert r["order_id"] == " wr-2013-77"


def test_header_mapping():
    assert clean_header("ji_lu_shu") == "record_count"
    assert clean_header("market2") == "market_group"
    assert clean_header(" Ship Mode ") == "ship_mode"
    assert clean_header("Market2") == "market2"


def test_normalize_headers_renames_columns(spark):
    df = spark.createDataFrame([("1", "x")], "ji_lu_shu string, `Order ID` string")
    assert normalize_headers(df).columns == ["record_count", "order_id"]
