"""What was known on each past day: K, D and J over the bars landed by then.

A symbol's bars are learnt in the order in which they landed. A new or changed bar
leaves everything before it as it was, so K, D and J continue from there: one step for
a bar at the end, and a whole history only after a restatement.

This module imports nothing from the rest of the package so that Spark can ship it to
Python workers by value.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

#: High, low and close; None where one is missing.
Bar = tuple[float | None, float | None, float | None]

BATCH_ROWS = 50_000


class SignalRule(NamedTuple):
    """Names of the signals, and the J below or above which a bar can give one."""

    buy: str
    sell: str
    hold: str
    oversold: float
    overbought: float


def smooth(
    value: float | None, weight: float, new: float | None, m: int
) -> tuple[float | None, float]:
    """One step of the recursive smoother that K and D share."""
    if value is None:
        return new, weight
    decayed = weight * (1.0 - 1.0 / m)
    if new is None:
        return value, decayed
    if new == value:
        return value, 1.0
    return (decayed * value + 1.0 / m * new) / (decayed + 1.0 / m), 1.0


class KnownBars:
    """One symbol's bars so far, with K, D and J up to date for as many as possible."""

    def __init__(self, n: int, m: int):
        self.n, self.m = n, m
        self.dates: list[dt.date] = []
        self.bars: list[Bar] = []
        self.smoothed: list[tuple] = []

    def learn(self, date: dt.date, bar: Bar) -> None:
        """Take in a bar, or its newest version."""
        at = bisect_left(self.dates, date)
        if at == len(self.dates) or self.dates[at] != date:
            self.dates.insert(at, date)
            self.bars.insert(at, bar)
        elif self.bars[at] == bar:
            return
        else:
            self.bars[at] = bar
        del self.smoothed[at:]

    def _rsv(self, at: int) -> float | None:
        span = self.bars[max(0, at + 1 - self.n) : at + 1]
        close = self.bars[at][2]
        if len(span) < self.n or close is None:
            return None
        highs, lows = [bar[0] for bar in span], [bar[1] for bar in span]
        if None in highs or None in lows:
            return None
        high, low = max(highs), min(lows)
        return (close - low) / (high - low) * 100.0 if high != low else None

    def settle(self) -> None:
        """Bring K and D up to date for the bars behind the last change."""
        k, k_weight, d, d_weight = self.smoothed[-1] if self.smoothed else (None, 1.0, None, 1.0)
        for at in range(len(self.smoothed), len(self.bars)):
            k, k_weight = smooth(k, k_weight, self._rsv(at), self.m)
            d, d_weight = smooth(d, d_weight, k, self.m)
            self.smoothed.append((k, k_weight, d, d_weight))

    def j(self, at: int) -> float | None:
        """J of the bar at a place counted from either end, once settled."""
        if not -len(self.smoothed) <= at < len(self.smoothed):
            return None
        k, _, d, _ = self.smoothed[at]
        return None if k is None or d is None else 3.0 * k - 2.0 * d

    def signals(self, since: dt.date, rule: SignalRule) -> dict[dt.date, tuple[str, float | None]]:
        """Signal and J of each bar from ``since`` on, once settled."""
        found = {}
        for at in range(bisect_left(self.dates, since), len(self.dates)):
            j, before = self.j(at), self.j(at - 1) if at else None
            signal = rule.hold
            if j is not None and before is not None:
                if j < rule.oversold and before <= j:
                    signal = rule.buy
                elif j > rule.overbought and before >= j:
                    signal = rule.sell
            found[self.dates[at]] = signal, j
        return found


def corrections(
    known: KnownBars, arrived: list[tuple[dt.date, Bar]], rule: SignalRule
) -> list[tuple[dt.date, str, str, float | None]]:
    """Take in bars that arrive together; returns (date, old signal, signal, j) where it changed."""
    since = min(date for date, _ in arrived)
    known.settle()
    before = known.signals(since, rule)
    for date, bar in arrived:
        known.learn(date, bar)
    known.settle()
    changes = []
    for date, (signal, j) in known.signals(since, rule).items():
        old = before[date][0] if date in before else rule.hold
        if signal != old:
            changes.append((date, old, signal, j))
    return changes


def latest_by_day(
    batches: Iterator[pa.RecordBatch], run_days: list[dt.date], n: int, m: int
) -> Iterator[pa.RecordBatch]:
    """(run_date, symbol, date, j, prev_j) of the last known bar on each of ``run_days``.

    Rows are (symbol, landed, date, high, low, close), sorted by symbol and landing day.
    """
    rows: list[tuple] = []
    symbol, known, done = None, KnownBars(n, m), 0

    def report(before: dt.date | None) -> None:
        """Add the run days that end before ``before``, or all that are left."""
        nonlocal done
        end = len(run_days) if before is None else bisect_left(run_days, before)
        if known.dates and end > done:
            known.settle()
            last = (symbol, known.dates[-1], known.j(-1), known.j(-2))
            rows.extend((day, *last) for day in run_days[done:end])
        done = max(done, end)

    for batch in batches:
        for name, landed, date, *bar in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if name != symbol:
                report(None)
                symbol, known, done = name, KnownBars(n, m), 0
            report(landed)
            known.learn(date, tuple(bar))
        if len(rows) > BATCH_ROWS:
            yield _latest_batch(rows)
            rows.clear()
    report(None)
    yield _latest_batch(rows)


def _latest_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.date32(), pa.string(), pa.date32(), pa.float64(), pa.float64()]
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
        ["run_date", "symbol", "date", "j", "prev_j"],
    )
