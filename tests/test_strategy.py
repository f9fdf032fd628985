"""Backtest, tuning, weekly agreement and refetch ranges against plain Python loops."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from barsignals.plans import market, store
from barsignals.sources import tables


def _number(value):
    return value if value is not None and math.isfinite(value) else None


@pytest.fixture(scope="module", params=["sf001", "odd"])
def landed(request, spark):
    """A table folder with its current bars: {symbol: {date: (high, low, close)}}."""
    folder = request.getfixturevalue(request.param)
    bars = defaultdict(dict)
    feed = tables.read_bar_feed(spark, folder).select("symbol", "date", "high", "low", "close", "fetched_at")
    for r in sorted(feed.collect(), key=lambda r: r.fetched_at):
        bars[r.symbol][r.date] = tuple(map(_number, (r.high, r.low, r.close)))
    return folder, bars


def _smooth(values, m):
    out, y, w = [], None, 1.0
    for x in values:
        if y is None:
            y = x
        elif x is None:
            w *= 1 - 1 / m
        else:
            w *= 1 - 1 / m
            y, w = (y if x == y else (w * y + x / m) / (w + 1 / m)), 1.0
        out.append(y)
    return out


def _j(bars, n=9, m=3):
    rsv = []
    for i in range(len(bars)):
        span = bars[max(0, i + 1 - n) : i + 1]
        high, low, close = [b[0] for b in span], [b[1] for b in span], bars[i][2]
        full = len(span) == n and None not in high + low + [close] and max(high) != min(low)
        rsv.append((close - min(low)) / (max(high) - min(low)) * 100 if full else None)
    k = _smooth(rsv, m)
    return [None if a is None else 3 * a - 2 * b for a, b in zip(k, _smooth(k, m))]


def _signals(j):
    found = [None]
    for before, now in zip(j, j[1:]):
        known = before is not None and now is not None
        found.append("BUY" if known and now < 20 and before <= now else
                     "SELL" if known and now > 80 and before >= now else None)
    return found


def _returns_and_held(days, n=9, m=3):
    bars = [days[d] for d in sorted(days)]
    last, held, out = None, False, []
    for (_, _, close), signal in zip(bars, _signals(_j(bars, n, m))):
        out.append((close / last - 1 if close is not None and last else None, held))
        last = last if close is None else close
        held = held if signal is None else signal == "BUY"
    return out


def test_backtest(spark, landed):
    folder, bars = landed
    by_day = defaultdict(list)
    for days in bars.values():
        for day, row in zip(sorted(days), _returns_and_held(days)):
            by_day[day].append(row)
    rows = sorted(market.signal_strategy_backtest(spark, folder).collect())
    assert [r.date for r in rows] == sorted(by_day)
    growth = [1.0, 1.0]
    for r in rows:
        everyone = [x for x, _ in by_day[r.date] if x is not None]
        held = [x for x, h in by_day[r.date] if h and x is not None]
        means = [sum(x) / len(x) if x else 0.0 for x in (held, everyone)]
        growth = [g * (1 + x) for g, x in zip(growth, means)]
        assert r.held == len(held)
        assert list(r)[2:] == pytest.approx(means + growth, rel=1e-9, abs=1e-12)


def test_tuning(spark, landed):
    folder, bars = landed
    split, expected = dt.date(2024, 7, 1), {}
    for symbol, days in bars.items():
        old = [d < split for d in sorted(days)]
        if len(set(old)) < 2:
            continue
        runs = {s: _returns_and_held(days, *s) for s in market.TUNING_SETTINGS}

        def growth(rows, is_old, always=False):
            return math.prod(1 + x for (x, h), o in zip(rows, old) if o == is_old and x is not None and (h or always))

        train = {s: growth(rows, True) for s, rows in runs.items()}
        top = max(train.values())
        best = min(s for s, g in train.items() if abs(g - top) <= 1e-9 * abs(top))
        expected[symbol[2:]] = [*best, train[best], growth(runs[best], False), growth(runs[9, 3], False),
                                growth(runs[9, 3], False, True)]
    found = {r.code: list(r)[1:] for r in market.kdj_param_tuning(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for code, row in expected.items():
        assert found[code] == pytest.approx(row, rel=1e-9)


def test_weekly_confirmation(spark, landed):
    folder, bars = landed
    expected = {}
    for symbol, days in bars.items():
        weeks = defaultdict(list)
        for day in sorted(days):
            weeks[day - dt.timedelta(day.weekday())].append(days[day])
        starts = sorted(weeks)
        merged = []
        for week in starts:
            high, low, close = ([x for x in column if x is not None] for column in zip(*weeks[week]))
            merged.append((max(high, default=None), min(low, default=None), close[-1] if close else None))
        weekly, daily = _j(merged), _j([days[d] for d in sorted(days)])
        for day, signal in zip(sorted(days), _signals(daily)):
            if signal:
                i = starts.index(day - dt.timedelta(day.weekday())) - 1
                now, before = (weekly[i] if i >= 0 else None), (weekly[i - 1] if i >= 1 else None)
                agrees = None not in (now, before) and (now >= before if signal == "BUY" else now <= before)
                expected[symbol[2:], day] = (signal, starts[i] if i >= 0 else None, now, agrees)
    rows = market.weekly_confirmed_signals(spark, folder).collect()
    assert len(rows) == len(expected)
    for r in rows:
        signal, week, weekly_j, agrees = expected[r.code, r.date]
        assert (r.signal, r.week_start, r.confirmed) == (signal, week, agrees)
        assert r.weekly_j == (None if weekly_j is None else pytest.approx(weekly_j, abs=1e-6))


def test_refetch_ranges(spark, landed):
    folder, bars = landed
    calendar = sorted({day for days in bars.values() for day in days})
    listed = {r.symbol for r in store.refresh_plan(spark, folder).collect()}
    expected = set()
    for symbol in listed & bars.keys():
        run, days = [], bars[symbol]
        for day in [d for d in calendar if min(days) <= d <= max(days)] + [None]:
            if day and None in days.get(day, (None,)):
                run.append(day)
            elif run:
                expected.add((symbol[2:], symbol, run[0], run[-1], len(run)))
                run = []
    rows = store.refetch_plan(spark, folder).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
