"""The appending store against a full recomputation, with equal bits.

All listings and bars of the small cases are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from barsignals import schemas
from barsignals.operators import refresh as R
from barsignals.operators import universe as U
from barsignals.plans import appending, jobs
from barsignals.sources import batches, tables

FETCHED = dt.datetime(2024, 6, 1, 16, 0)


def day(i: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=i)


def feed_row(symbol: str, i: int, price: float | None, spread: float = 1.0):
    low, high = (None, None) if price is None else (price - spread, price + spread)
    return (symbol, day(i), price, high, low, price, 1.0, 1.0, 1.0, 0.1, FETCHED)


def made_up_feed(spark):
    """A long series with missing and flat stretches, a short one and a late one."""
    rows = []
    for i in range(60):
        price = None if i in (15, 16, 40) else 10.0 + (i * 7 % 11) / 3
        flat = 22 <= i < 36
        rows.append(feed_row("sh600000", i, 12.0 if flat else price, 0.0 if flat else 1.0))
    rows += [feed_row("sz000001", i, 5.0 + i % 4) for i in range(4)]
    rows += [feed_row("sz000002", i, 8.0 + i % 5) for i in range(30, 60)]
    return spark.createDataFrame(rows, schemas.BAR_FEED)


def listings(spark):
    sh = spark.createDataFrame([("600000", "A", "A", None, 0)], schemas.LISTING_SH)
    sz = spark.createDataFrame(
        [(c, "主板", c, None, None, None, "C", i) for i, c in enumerate(["000001", "000002", "000003"])],
        schemas.LISTING_SZ,
    )
    return sh, sz


@pytest.fixture
def store_dir():
    return os.path.join(tempfile.mkdtemp(prefix="barsignals-appending-"), "store")


def snapshot(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


def files(folder: str) -> dict[str, int]:
    return {
        os.path.join(root, name): os.stat(os.path.join(root, name)).st_mtime_ns
        for root, _, names in os.walk(folder)
        for name in names
    }


@pytest.mark.parametrize("n, m", [(9, 3), (1, 1), (2, 5)])
def test_any_steps_equal_one_computation(spark, store_dir, n, m):
    feed, (sh, sz) = made_up_feed(spark), listings(spark)
    for last in (3, 4, 16, 17, 30, 41, 59):
        appending.append_refresh(spark, store_dir, sh, sz, feed, day(last), n, m)
    stored = batches.read_bars(spark, store_dir)
    whole = R.recompute(R.feed_bars(feed), n, m)
    assert snapshot(stored) == snapshot(whole)
    screen = appending.screen_recent(batches.read_recent(spark, store_dir))
    assert snapshot(screen) == snapshot(jobs.screen_store(stored, n, m))


def test_market_in_steps_equals_one_computation(spark, sf001, store_dir):
    sh, sz = tables.read_listing_sh(spark, sf001), tables.read_listing_sz(spark, sf001)
    feed = tables.read_bar_feed(spark, sf001)
    appending.start_store(spark, store_dir, tables.read_stock_history(spark, sf001))
    end = jobs.resolve_as_of(feed, None)
    for back in (20, 1, 0):
        appending.append_refresh(spark, store_dir, sh, sz, feed, end - dt.timedelta(days=back))
    stored = batches.read_bars(spark, store_dir)
    assert snapshot(stored) == snapshot(R.recompute(stored))
    screen = appending.screen_recent(batches.read_recent(spark, store_dir))
    assert snapshot(screen) == snapshot(jobs.screen_store(stored))


def test_one_more_day_writes_only_its_bars(spark, store_dir):
    feed, (sh, sz) = made_up_feed(spark), listings(spark)
    appending.append_refresh(spark, store_dir, sh, sz, feed, day(58))
    before = files(store_dir)
    appending.append_refresh(spark, store_dir, sh, sz, feed.where("date >= '2024-02-20'"), day(59))
    after = files(store_dir)
    assert before.items() <= after.items()
    added = spark.read.parquet(f"{store_dir}/bars/batch=1")
    assert sorted(r["code"] for r in added.collect()) == ["000002", "600000"]


def test_rerun_adds_nothing(spark, store_dir):
    feed, (sh, sz) = made_up_feed(spark), listings(spark)
    appending.append_refresh(spark, store_dir, sh, sz, feed)
    first = snapshot(batches.read_bars(spark, store_dir))
    appending.append_refresh(spark, store_dir, sh, sz, feed)
    assert batches.last_batch(spark, store_dir) == 0
    assert snapshot(batches.read_bars(spark, store_dir)) == first


def test_unfinished_batch_is_unseen_and_written_again(spark, store_dir, monkeypatch):
    feed, (sh, sz) = made_up_feed(spark), listings(spark)
    appending.append_refresh(spark, store_dir, sh, sz, feed, day(30))
    first = snapshot(batches.read_bars(spark, store_dir))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(batches, "write_recent", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            appending.append_refresh(spark, store_dir, sh, sz, feed, day(50))
    assert snapshot(batches.read_bars(spark, store_dir)) == first
    appending.append_refresh(spark, store_dir, sh, sz, feed)
    assert snapshot(batches.read_bars(spark, store_dir)) == snapshot(R.recompute(R.feed_bars(feed)))


def test_refuses_other_settings_empty_listings_and_loaded_stores(spark, store_dir):
    feed, (sh, sz) = made_up_feed(spark), listings(spark)
    with pytest.raises(U.EmptyListingError):
        appending.append_refresh(spark, store_dir, sh.limit(0), sz, feed)
    assert not os.path.exists(store_dir)
    appending.append_refresh(spark, store_dir, sh, sz, feed, day(30))
    with pytest.raises(ValueError, match="not built with n=5"):
        appending.append_refresh(spark, store_dir, sh, sz, feed, n=5)
    with pytest.raises(ValueError, match="already holds bars"):
        appending.start_store(spark, store_dir, spark.createDataFrame([], schemas.HISTORY))


def test_empty_history_and_feed(spark, store_dir):
    sh, sz = listings(spark)
    appending.start_store(spark, store_dir, spark.createDataFrame([], schemas.HISTORY))
    appending.append_refresh(spark, store_dir, sh, sz, spark.createDataFrame([], schemas.BAR_FEED))
    assert batches.read_bars(spark, store_dir).isEmpty()
    assert appending.screen_recent(batches.read_recent(spark, store_dir)).isEmpty()
