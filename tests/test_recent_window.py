"""The recent-window indicator against the full history, around long flat stretches."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barsignals.operators import indicators as I
from barsignals.plans.market import RECENT_VALUES, recent_bars


@pytest.mark.parametrize("flat", [0, 55, 70, 255, 400])
def test_recent_bars_pin_the_latest_values_after_flat_stretches(spark, flat):
    closes = [100 + 9 * math.sin(i / 3) + i % 7 for i in range(300)]
    closes += [closes[-1]] * flat + [101.0, 99.5, 103.25, 98.0, 100.5]
    rows = []
    for i, close in enumerate(closes):
        spread = 0.0 if 300 <= i < 300 + flat else 1.5
        day = dt.date(2020, 1, 1) + dt.timedelta(days=i)
        rows.append(("000001", day, close + spread, close - spread, close))
    bars = spark.createDataFrame(rows, "code string, date date, high double, low double, close double")
    exact = I.with_kdj(bars).where(F.col("is_last")).first()
    recent = I.with_kdj(recent_bars(bars, RECENT_VALUES)).where(F.col("is_last")).first()
    for name in ("k", "d", "j"):
        assert recent[name] == pytest.approx(exact[name], abs=1e-6)
