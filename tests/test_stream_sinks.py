"""Streaming sinks give the same result when a micro-batch is replayed.

The rows are made up for the tests; handlers are called directly with a
static batch, the way ``foreachBatch`` calls them.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from barsignals import schemas
from barsignals.streaming import feed_stream as FS


def day(i: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=i - 1)


def scored_batch(spark, code, closes, start=1):
    rows = []
    for i, c in enumerate(closes, start):
        rows.append(
            (f"sz{code}", code, day(i), float(c), c + 1.0, c - 1.0, float(c), 100.0, 1000.0, 1e6, 0.01,
             dt.datetime(2024, 3, 1), True, None, None, None, None)
        )
    return spark.createDataFrame(rows, FS.SCORED_SCHEMA)


def history(spark, code, closes):
    rows = [
        (code, day(i), float(c), c + 1.0, c - 1.0, float(c), 100.0, 1000.0, 0.01, None, None, None)
        for i, c in enumerate(closes, 1)
    ]
    return spark.createDataFrame(rows, schemas.HISTORY)


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_breadth_replay_does_not_double_count(spark):
    root = tempfile.mkdtemp(prefix="barsignals-breadth-")
    breadth_dir = os.path.join(root, "breadth")
    handle = FS.update_breadth(spark, breadth_dir)
    first = scored_batch(spark, "000001", [10, 11])
    second = scored_batch(spark, "000002", [10, 11])
    handle(first, 0)
    handle(second, 1)
    handle(second, 1)
    got = {r["date"]: r["bars"] for r in FS.read_breadth(spark, breadth_dir).collect()}
    assert got == {day(1): 2, day(2): 2}


def test_latest_upsert_keeps_one_row_per_code(spark):
    root = tempfile.mkdtemp(prefix="barsignals-latest-")
    latest_dir = os.path.join(root, "latest")
    handle = FS.upsert_latest(spark, latest_dir)
    handle(scored_batch(spark, "000001", [10, 11]), 0)
    handle(scored_batch(spark, "000001", [12], start=3), 1)
    handle(scored_batch(spark, "000001", [12], start=3), 1)
    rows = FS.read_latest(spark, latest_dir).where(F.col("code") == "000001").collect()
    assert [(r["code"], r["date"]) for r in rows] == [("000001", day(3))]


def test_small_tables_keep_two_versions_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="barsignals-versions-")
    for i in range(5):
        batch = scored_batch(spark, f"00000{i}", [10 + i], start=1 + i)
        for _ in range(2):  # a new handler each time, as after a restart; the second run is a replay
            FS.upsert_latest(spark, f"{root}/latest")(batch, i)
            FS.update_breadth(spark, f"{root}/breadth")(batch, i)
    assert sorted(os.listdir(f"{root}/latest")) == ["slot=0", "slot=1"]
    assert sorted(os.listdir(f"{root}/breadth")) == ["slot=0", "slot=1"]
    latest = {(r["code"], r["date"]) for r in FS.read_latest(spark, f"{root}/latest").collect()}
    assert latest == {(f"00000{i}", day(1 + i)) for i in range(5)}
    bars = {r["date"]: r["bars"] for r in FS.read_breadth(spark, f"{root}/breadth").collect()}
    assert bars == {day(1 + i): 1 for i in range(5)}
