"""Streamed signal corrections against a plain replay of the feed, fetch by fetch."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from barsignals.sources import tables
from barsignals.streaming.corrections import stream_corrections
from test_strategy import _j, _number, _signals


def _replayed(rows):
    """Each change of one symbol's signals, and the signals that remain."""
    bars, signals, changes = {}, {}, {}
    for fetched_at, together in groupby(rows, key=lambda r: r[0]):
        bars.update({date: bar for _, date, *bar in together})
        days = sorted(bars)
        j = _j([bars[day] for day in days])
        for day, j_of_day, signal in zip(days, j, _signals(j)):
            if signal != signals.get(day):
                changes[day, fetched_at] = signals.get(day) or "HOLD", signal or "HOLD", j_of_day
            signals[day] = signal
    return changes


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corrections(spark, request, tmp_path, folder):
    feed = tables.read_bar_feed(spark, request.getfixturevalue(folder)).where("date >= '2024-05-01'")
    symbols = [r.symbol for r in feed.groupBy("symbol").count().orderBy("count", "symbol").limit(12).collect()]
    feed = feed.where(F.col("symbol").isin(symbols))
    edges = ["2000-01-01", "2024-08-01", "2024-08-20", "2024-12-01", "2100-01-01"]
    for begin, end in zip(edges, edges[1:]):
        part = feed.where(f"fetched_at >= '{begin}' and fetched_at < '{end}'")
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "landed"))
    found = defaultdict(dict)
    for r in stream_corrections(spark, str(tmp_path / "landed"), str(tmp_path / "out")).collect():
        assert (r.date, r.fetched_at) not in found[r.symbol]
        found[r.symbol][r.date, r.fetched_at] = r.old_signal, r.signal, r.j
    rows = defaultdict(list)
    for r in feed.collect():
        rows[r.symbol].append((r.fetched_at, r.date, *(_number(r[c]) for c in ("high", "low", "close"))))
    withdrawn = 0
    for symbol, mine in rows.items():
        expected = _replayed(sorted(mine, key=lambda r: r[:2]))
        assert set(found[symbol]) == set(expected)
        for key, (*signals, j) in expected.items():
            *now, j_now = found[symbol][key]
            assert now == signals and (j is j_now or math.isclose(j, j_now, rel_tol=1e-9, abs_tol=1e-9))
            withdrawn += signals[1] == "HOLD"
    assert withdrawn
