"""Whole-market properties of the refresh and the indicator pass on real tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from barsignals.operators import indicators as I
from barsignals.operators.bars import feed_bars
from barsignals.plans import jobs
from barsignals.sources import tables


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_with_same_as_of_changes_nothing(spark, sf001):
    sh = tables.read_listing_sh(spark, sf001)
    sz = tables.read_listing_sz(spark, sf001)
    feed = tables.read_bar_feed(spark, sf001)
    store_dir = os.path.join(tempfile.mkdtemp(prefix="barsignals-rerun-"), "store")
    jobs.import_history(tables.read_stock_history(spark, sf001), store_dir)
    first = snapshot(jobs.refresh_store(spark, store_dir, sh, sz, feed))
    assert snapshot(jobs.refresh_store(spark, store_dir, sh, sz, feed)) == first


def test_kdj_ignores_row_order_partitions_and_batch_size(spark, sf001):
    bars = feed_bars(tables.read_bar_feed(spark, sf001))
    baseline = snapshot(I.with_kdj(bars).select("code", "date", "k", "d", "j", "prev_j"))
    shuffled = bars.orderBy(F.rand(7)).repartition(3)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        other = snapshot(I.with_kdj(shuffled).select("code", "date", "k", "d", "j", "prev_j"))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert other == baseline
