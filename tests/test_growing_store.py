"""Streamed bars in a store that only grows. All bars are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from barsignals import schemas
from barsignals.operators.refresh import recompute
from barsignals.plans import appending
from barsignals.sources import batches
from barsignals.streaming.growing_store import later_bars, stream_into_batches


def day(i: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=i)


def fetch(spark, hour: int, *bars: tuple[str, int, float]):
    """One fetch of (symbol, day, price) bars."""
    at = dt.datetime(2024, 6, 1) + dt.timedelta(hours=hour)
    rows = [(s, day(i), p, p + 1, p - 1, p, 1.0, 1.0, 1.0, 0.1, at) for s, i, p in bars]
    return spark.createDataFrame(rows, schemas.BAR_FEED)


def dated(df):
    return sorted((r["code"], (r["date"] - day(0)).days, r["close"]) for r in df.collect())


def test_only_bars_later_than_all_before_count(spark):
    recent = spark.createDataFrame([("000001", day(4))], "code string, date date")
    rows = fetch(spark, 1, ("sz000001", 4, 9.0), ("sz000001", 6, 1.0), ("sh600000", 2, 5.0)).union(
        fetch(
            spark, 2, ("sz000001", 5, 2.0), ("sz000001", 6, 3.0), ("sz000001", 7, 4.0), ("sz000001", 7, 4.0)
        )
    )
    assert dated(later_bars(rows, recent)) == [("000001", 6, 1.0), ("000001", 7, 4.0), ("600000", 2, 5.0)]


def test_stream_goes_on_after_a_restart_and_ignores_replays(spark):
    root = tempfile.mkdtemp(prefix="barsignals-growing-")
    source, store, checkpoint = (os.path.join(root, d) for d in ("landing", "store", "checkpoint"))
    first = fetch(spark, 1, *[("sz000001", i, 10.0 + i % 7) for i in range(12)])
    second = fetch(spark, 2, *[("sz000001", i, 20.0 + i % 5) for i in range(8, 25)])
    first.coalesce(1).write.parquet(source)
    stream_into_batches(spark, source, store, checkpoint)
    second.coalesce(1).write.mode("append").parquet(source)
    grown = stream_into_batches(spark, source, store, checkpoint)
    expected = [("000001", i, 10.0 + i % 7 if i < 12 else 20.0 + i % 5) for i in range(25)]
    assert dated(grown) == expected
    assert sorted(map(tuple, grown.collect())) == sorted(map(tuple, recompute(grown).collect()))

    number = batches.last_batch(spark, store)
    recent = appending.read_recent(spark, store)
    appending.append_bars(store, recent, later_bars(second, recent))
    assert batches.last_batch(spark, store) == number
