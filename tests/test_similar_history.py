"""Similar stretches and industry indices: blocks, ties, scaling, suspended and missing stocks."""

from __future__ import annotations

import datetime as dt

import pytest

from barsignals.operators import industry

BARS = "symbol string, date date, close double"
START = dt.date(2024, 1, 1)


def _bars(spark, closes: dict):
    rows = [
        (symbol, START + dt.timedelta(i), None if close is None else float(close))
        for symbol, mine in closes.items()
        for i, close in enumerate(mine)
    ]
    return spark.createDataFrame(rows, BARS)


def _found(matches):
    columns = ["symbol", "rank", "match_symbol", "match_start", "match_end"]
    return sorted(tuple(r) for r in matches.select(columns).collect())


def test_joining_and_suspended_stocks_do_not_move_an_index(spark):
    listing = "code string, short_name string, industry string, float_shares string, row_no long"
    sz = spark.createDataFrame(
        [
            ("000001", "one", "mines", " 1,000 ", 1),
            ("000002", "two", "ships", "10", 2),
            ("000002", "two", "mines", "3,000", 3),
            ("000003", "no shares", "mines", "-", 4),
        ],
        listing,
    )
    sh = spark.createDataFrame([("000002", "two", 1)], "code string, short_name string, row_no long")
    stocks = industry.members(sh, sz)
    assert sorted(map(tuple, stocks.collect())) == [("sh000002", "mines", 3000.0), ("sz000001", "mines", 1000.0)]
    bars = _bars(spark, {"sz000001": [10, 11, None, 11, 22], "sh000002": [None, None, 500, 500, 500]})
    rows = industry.index_bars(bars.selectExpr("*", "close as high", "close as low"), stocks).collect()
    found = {(r.date - START).days: (r.members, r.close) for r in rows}
    last = 1100 * (1000 * 22 + 3000 * 500) / (1000 * 11 + 3000 * 500)
    assert {day: n for day, (n, _) in found.items()} == {1: 1, 3: 2, 4: 2}
    assert [found[day][1] for day in (1, 3, 4)] == pytest.approx([1100, 1100, last])
