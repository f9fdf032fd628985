"""Listing, refresh and storage cases on small tables.

All listings, bars and stored rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from barsignals import schemas, session
from barsignals.operators import refresh as R
from barsignals.operators import universe as U
from barsignals.operators.bars import current_bars
from barsignals.plans import jobs

BASIC_CLOSES = [10, 11, 12, 13, 14, 15, 14, 13, 12, 10, 9, 9, 9, 13, 16, 18, 18, 17]


def day(i: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=i - 1)


def listings(spark, sh_rows, sz_rows):
    sh = spark.createDataFrame(
        [(c, n, n, None, i) for i, (c, n) in enumerate(sh_rows)], schemas.LISTING_SH
    )
    sz = spark.createDataFrame(
        [(c, "主板", n, None, None, None, "C", i) for i, (c, n) in enumerate(sz_rows)], schemas.LISTING_SZ
    )
    return sh, sz


def feed_rows(symbol, closes, start=1, fetched=dt.datetime(2024, 2, 1, 16, 0)):
    return [
        (symbol, day(i), float(c), c + 1.0, c - 1.0, float(c), 100.0, 1000.0, 1e6, 0.01, fetched)
        for i, c in enumerate(closes, start)
    ]


def feed_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.BAR_FEED)


def history_frame(spark, code, closes, start=1):
    rows = [
        (code, day(i), float(c), c + 1.0, c - 1.0, float(c), 100.0, 1000.0, 0.01, None, None, None)
        for i, c in enumerate(closes, start)
    ]
    return spark.createDataFrame(rows, schemas.HISTORY)


@pytest.fixture
def run_dir():
    return tempfile.mkdtemp(prefix="barsignals-case-")


def test_collision_takes_sz_name_and_sh_symbol(spark):
    sh, sz = listings(spark, [("600000", "A")], [("600000", "B")])
    rows = U.universe(sh, sz).collect()
    assert [(r["code"], r["name"], r["exchange"], r["symbol"]) for r in rows] == [
        ("600000", "B", "sh", "sh600000")
    ]


def test_last_listing_line_wins(spark):
    sh, sz = listings(spark, [("600001", "old"), ("600001", "new")], [("000002", "x")])
    names = {r["code"]: r["name"] for r in U.union_names(sh, sz).collect()}
    assert names == {"600001": "new", "000002": "x"}


@pytest.mark.parametrize("which", ["sh", "sz"])
def test_empty_listing_aborts_before_writing(spark, run_dir, which):
    sh, sz = listings(spark, [("600000", "A")], [("000001", "B")])
    if which == "sh":
        sh = sh.limit(0)
    else:
        sz = sz.limit(0)
    out = os.path.join(run_dir, "universe")
    with pytest.raises(U.EmptyListingError):
        jobs.ingest_listings(spark, sh, sz, out)
    assert not os.path.exists(out)


def test_cold_start_and_leap_day(spark):
    sh, sz = listings(spark, [("600000", "A")], [("000001", "B")])
    history = spark.createDataFrame(
        [("000001", dt.date(2024, 2, 29)) + (None,) * 10], schemas.HISTORY
    )
    plan = {r["code"]: r for r in R.refresh_plan(U.universe(sh, sz), history).collect()}
    assert plan["600000"]["start_date"] == dt.date(1991, 1, 1)
    assert plan["000001"]["start_date"] == dt.date(2024, 3, 1)
    texts = {r["code"]: r["start_text"] for r in R.next_start_texts(history).collect()}
    assert texts == {"000001": "20240301"}


def test_piecewise_refresh_equals_full_computation(spark, run_dir):
    sh, sz = listings(spark, [], [("000001", "B")])
    sh = spark.createDataFrame([("600999", "x", "x", None, 0)], schemas.LISTING_SH)
    store_dir = os.path.join(run_dir, "store")
    jobs.import_history(history_frame(spark, "000001", BASIC_CLOSES[:12]), store_dir)
    feed = feed_frame(spark, feed_rows("sz000001", BASIC_CLOSES))
    refreshed = jobs.refresh_store(spark, store_dir, sh, sz, feed)
    built = R.recompute(current_bars(feed).select(*schemas.BAR_COLUMNS)).collect()
    got = {r["date"]: (r["k"], r["d"], r["j"]) for r in refreshed.collect()}
    want = {r["date"]: (r["k"], r["d"], r["j"]) for r in built}
    assert got == want and len(got) == 18


def test_late_correction_is_ignored(spark, run_dir):
    sh = spark.createDataFrame([("600999", "x", "x", None, 0)], schemas.LISTING_SH)
    sz = spark.createDataFrame([("000001", "主板", "B", None, None, None, "C", 0)], schemas.LISTING_SZ)
    store_dir = os.path.join(run_dir, "store")
    jobs.import_history(history_frame(spark, "000001", BASIC_CLOSES[:12]), store_dir)
    restated = feed_rows("sz000001", [99], start=5, fetched=dt.datetime(2024, 2, 2, 16, 0))
    feed = feed_frame(spark, feed_rows("sz000001", BASIC_CLOSES) + restated)
    out = {r["date"]: r for r in jobs.refresh_store(spark, store_dir, sh, sz, feed).collect()}
    assert out[day(5)]["close"] == float(BASIC_CLOSES[4]) and len(out) == 18


def test_unlisted_stock_is_kept_and_screened(spark, run_dir):
    sh = spark.createDataFrame([("600999", "x", "x", None, 0)], schemas.LISTING_SH)
    sz = spark.createDataFrame([("000002", "主板", "B", None, None, None, "C", 0)], schemas.LISTING_SZ)
    store_dir = os.path.join(run_dir, "store")
    history = history_frame(spark, "000001", BASIC_CLOSES)
    jobs.import_history(history, store_dir)
    feed = feed_frame(spark, feed_rows("sz000001", BASIC_CLOSES + [20, 21]))
    store = jobs.refresh_store(spark, store_dir, sh, sz, feed)
    assert store.count() == 18
    screen = jobs.screen_store(store).collect()
    assert [(r["code"], r["signal"]) for r in screen] == [("000001", "SELL")]


def test_conflicting_stored_rows_abort(spark, run_dir):
    sh = spark.createDataFrame([("600999", "x", "x", None, 0)], schemas.LISTING_SH)
    sz = spark.createDataFrame([("000001", "主板", "B", None, None, None, "C", 0)], schemas.LISTING_SZ)
    store_dir = os.path.join(run_dir, "store")
    history = history_frame(spark, "000001", BASIC_CLOSES[:5])
    clash = history.where(F.col("date") == F.lit(day(3))).withColumn("close", F.lit(1.0))
    jobs.import_history(history.unionByName(clash), store_dir)
    feed = feed_frame(spark, feed_rows("sz000001", BASIC_CLOSES))
    with pytest.raises(ValueError, match="conflicting"):
        jobs.refresh_store(spark, store_dir, sh, sz, feed)


def test_repeated_feed_rows_collapse(spark):
    rows = feed_rows("sz000001", BASIC_CLOSES[:3])
    bars = current_bars(feed_frame(spark, rows + rows)).collect()
    assert len(bars) == 3


def test_store_gap_finds_feed_bar_missing_inside_span(spark):
    from barsignals.operators.analytics import store_gaps
    from barsignals.operators.bars import stored_bars

    history = history_frame(spark, "000001", BASIC_CLOSES[:6]).where(F.col("date") != F.lit(day(3)))
    feed = feed_frame(spark, feed_rows("sz000001", BASIC_CLOSES[:8]))
    gaps = store_gaps(stored_bars(history), current_bars(feed, keep_fetched_at=True)).collect()
    assert [(r["code"], r["date"], r["stored_from"], r["stored_to"]) for r in gaps] == [
        ("000001", day(3), day(1), day(6))
    ]


def test_follow_through_looks_five_bars_ahead(spark):
    from barsignals.operators.analytics import signal_follow_through

    closes = list(range(10, 20)) + [21, 22, 23, 24, 25]
    rows = [("000001", day(i), float(c), float(c), c - 1.0, float(c), 1.0, 1.0, 0.01) for i, c in enumerate(closes, 1)]
    bars = spark.createDataFrame(rows, schemas.BARS)
    out = {r["date"]: r for r in signal_follow_through(bars).collect()}
    assert out[day(10)]["signal"] == "SELL"
    assert out[day(10)]["close_after"] == 25.0
    assert abs(out[day(10)]["change"] - (25.0 / 19.0 - 1.0)) < 1e-12
    assert out[day(15)]["close_after"] is None and out[day(15)]["change"] is None


def test_feed_ingest_quarantines_malformed_rows(spark, run_dir):
    good = feed_rows("sh600000", [10, 11])
    stamp = dt.datetime(2024, 2, 1, 16, 0)
    # Deliberately malformed symbols and a missing date, made up for this test.
    bad = [
        ("SH600000", day(1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.01, stamp),
        ("sh60000", day(1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.01, stamp),
        ("sh600000 ", day(1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.01, stamp),
        ("sh600000\n", day(1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.01, stamp),
        ("bj600000", day(1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.01, stamp),
        ("sh600000", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.01, stamp),
    ]
    feed = feed_frame(spark, good + good + bad)
    bars_dir = os.path.join(run_dir, "bars")
    quarantine_dir = os.path.join(run_dir, "quarantine")
    bars = jobs.ingest_feed(spark, feed, bars_dir, quarantine_dir).collect()
    assert sorted((r["code"], r["exchange"], r["date"]) for r in bars) == [
        ("600000", "sh", day(1)),
        ("600000", "sh", day(2)),
    ]
    held = spark.read.parquet(quarantine_dir).collect()
    assert sorted(repr(r["symbol"]) for r in held) == sorted(repr(r[0]) for r in bad)


def test_stored_bars_that_differ_only_in_stale_indicators_count_once(spark, tmp_path):
    history = history_frame(spark, "000001", BASIC_CLOSES)
    again = history.withColumns({name: F.lit(50.0) for name in ("k", "d", "j")})
    clean, doubled = str(tmp_path / "clean"), str(tmp_path / "doubled")
    jobs.import_history(history, clean)
    jobs.import_history(history.unionByName(again), doubled)
    assert spark.read.parquet(doubled).count() == len(BASIC_CLOSES)
    both = jobs.screen_store(history.unionByName(again)).collect()
    assert both == jobs.screen_store(history).collect()


def test_staged_rows_survive_a_failed_write(spark):
    with pytest.raises(ValueError) as caught:
        with session.materialized(spark, spark.range(3).toDF("id"), "failing"):
            raise ValueError("made up for the test")
    path = caught.value.__notes__[0].rpartition(" ")[2]
    assert spark.read.parquet(path).count() == 3
