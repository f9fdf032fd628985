"""Reports called with explicit parameters on the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barsignals.plans import market, store


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_replay_range_is_the_full_replay_cut_to_that_range(spark, sf001):
    first, last = dt.date(2024, 6, 1), dt.date(2024, 6, 30)
    full = market.daily_report_replay(spark, sf001).where(
        (F.col("run_date") >= F.lit(first)) & (F.col("run_date") <= F.lit(last))
    )
    assert snapshot(market.daily_report_replay(spark, sf001, first, last)) == snapshot(full)


def test_replay_of_an_empty_range_has_no_rows(spark, sf001):
    assert market.daily_report_replay(spark, sf001, dt.date(2030, 1, 1), dt.date(2030, 1, 31)).count() == 0


def test_range_scan_of_one_symbol(spark, sf001):
    start, end = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    one = market.bar_range_scan(spark, sf001, "sh600100", start, end)
    every = market.bar_range_scan_all(spark, sf001, start).where(
        (F.col("symbol") == "sh600100") & (F.col("date") <= F.lit(end))
    )
    rows = snapshot(one)
    assert rows and rows == snapshot(every)
    assert market.bar_range_scan(spark, sf001, "SH600100", start, end).count() == 0
    assert market.bar_range_scan(spark, sf001, "sh600100", end, start).count() == 0


def test_lookup_of_stored_and_unknown_codes(spark, sf001):
    codes = [r[0] for r in store.market_history(spark, sf001).select("code").distinct().collect()]
    code = min(codes)
    one = store.stock_lookup(spark, sf001, code)
    assert one.count() > 0 and {r["code"] for r in one.collect()} == {code}
    assert store.stock_lookup(spark, sf001, "999999").count() == 0
    # Leading zeros are part of the code: the same digits without them match nothing.
    assert code.startswith("0")
    assert store.stock_lookup(spark, sf001, code.lstrip("0")).count() == 0
