"""Restated prices and past screens against plain Python loops over the landed feed."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from statistics import median

import pytest

from barsignals.operators.point_in_time import past_screens
from barsignals.plans import jobs, market
from barsignals.sources import tables
from test_strategy import _j, _number, _signals

PRICES = ["open", "high", "low", "close", "volume", "amount", "turnover"]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def landed(request, spark):
    """A table folder with its feed rows by symbol, in the order in which they landed."""
    folder = request.getfixturevalue(request.param)
    rows = defaultdict(list)
    for r in tables.read_bar_feed(spark, folder).collect():
        rows[r.symbol].append((r.fetched_at, r.date, *(_number(r[c]) for c in PRICES)))
    return folder, {symbol: sorted(mine, key=lambda r: r[:2]) for symbol, mine in rows.items()}


def _near(found, expected) -> bool:
    if found is None or expected is None:
        return found is expected
    return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)


def _repaired(rows):
    """{date: (prices, factor)} of one symbol."""
    started, current = defaultdict(dict), {}
    for fetched, date, *prices in rows:
        started[date].setdefault(prices[3], fetched)
        current[date] = prices
    ratios = defaultdict(list)
    for closes in started.values():
        served = sorted((at, close) for close, at in closes.items() if close is not None and close > 0)
        for (_, old), (at, new) in zip(served, served[1:]):
            ratios[at.date()].append(new / old)
    factors = {day: median(found) for day, found in ratios.items()}
    out = {}
    for date, prices in current.items():
        since = started[date][prices[3]].date()
        factor = math.prod(factors[day] for day in sorted(factors) if day > since)
        out[date] = [p if p is None else p * factor for p in prices[:4]] + prices[4:], factor
    return out


def test_restated_price_repair(spark, landed):
    folder, rows = landed
    found = defaultdict(dict)
    for r in market.restated_price_repair(spark, folder).collect():
        found[r.symbol][r.date] = r
    assert set(found) == set(rows)
    moved = 0
    for symbol, mine in rows.items():
        expected = _repaired(mine)
        days = sorted(expected)
        assert set(found[symbol]) == set(days)
        j = _j([(p[1], p[2], p[3]) for p, _ in map(expected.get, days)])
        for day, j_of_day in zip(days, j):
            prices, factor = expected[day]
            row = found[symbol][day]
            assert _near(row.factor, factor) and _near(row.j, j_of_day)
            assert all(_near(row[c], p) for c, p in zip(PRICES, prices))
            moved += factor != 1
    assert moved


def test_fetching_the_same_bars_again_changes_no_repair(spark, sf001, tmp_path):
    feed = tables.read_bar_feed(spark, sf001)
    last = feed.selectExpr("max(fetched_at) + interval 40 days as at").first().at
    newest = feed.selectExpr("*", "max(fetched_at) over (partition by symbol, date) as newest")
    again = newest.where("fetched_at = newest").drop("newest", "fetched_at").crossJoin(
        spark.createDataFrame([(last,)], "fetched_at timestamp_ntz")
    )
    once = jobs.repair_restated_prices(spark, feed, str(tmp_path / "once"))
    twice = jobs.repair_restated_prices(spark, feed.unionByName(again), str(tmp_path / "twice"))
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_past_screens_know_only_what_had_landed(spark, landed):
    folder, rows = landed
    first, last = dt.date(2024, 9, 20), dt.date(2024, 11, 5)
    found = market.point_in_time_screen(spark, folder, first, last).collect()
    run_days = sorted({r[1] for mine in rows.values() for r in mine if first <= r[1] <= last})

    def last_signal(mine):
        bars = {date: (prices[1], prices[2], prices[3]) for _, date, *prices in mine}
        days = sorted(bars)
        j = _j([bars[day] for day in days])
        return days, j, _signals(j)

    expected = {}
    for symbol, mine in rows.items():
        final = dict(zip(*(lambda days, _, signals: (days, signals))(*last_signal(mine))))
        for day in run_days:
            known = [r for r in mine if r[0].date() <= day]
            if known:
                days, j, signals = last_signal(known)
                if signals[-1]:
                    expected[day, symbol] = (days[-1], j[-1], signals[-1], final[days[-1]] or "HOLD")
    assert len(found) == len(expected)
    for r in found:
        date, j, *signals = expected[r.run_date, r.symbol]
        assert (r.date, r.signal, r.later_signal) == (date, *signals) and _near(r.j, j)
    assert all(r.message.startswith(f"{r.date} J") for r in found)
    assert any(r.signal != r.later_signal for r in found)


def test_later_fetches_leave_past_screens_alone(spark, sf001):
    feed = tables.read_bar_feed(spark, sf001)
    day = dt.date(2024, 10, 15)
    columns = ["run_date", "symbol", "date", "j", "signal", "message"]
    early = past_screens(feed.where("fetched_at < '2024-10-16'"), day, day).select(columns)
    assert sorted(early.collect()) == sorted(past_screens(feed, day, day).select(columns).collect())
