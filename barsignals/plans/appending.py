"""Refresh and screen of a store that only grows.

``jobs.refresh_store`` rewrites the whole history of each stock that gained a
bar, which on an ordinary trading day is every stock. The jobs here write the
new bars only: K, D and J continue from each stock's last few bars, which the
store keeps apart (see ``barsignals.sources.batches``). The results equal a
full recomputation to the last bit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals import schemas, session
from barsignals.operators import refresh as R
from barsignals.operators import universe as U
from barsignals.operators.bars import require_unique_bars, stored_bars
from barsignals.operators.indicators import DEFAULT_M, DEFAULT_N, by_date, continued_kdj
from barsignals.operators.signals import actionable, with_signals
from barsignals.plans import jobs
from barsignals.sources import batches, tables


def read_recent(
    spark: SparkSession, store_dir: str, n: int = DEFAULT_N, m: int = DEFAULT_M
) -> DataFrame:
    """Every stock's last bars; refuses a store that was built with other settings."""
    recent = batches.read_recent(spark, store_dir)
    if not recent.where((F.col("n") != n) | (F.col("m") != m)).isEmpty():
        raise ValueError(f"{store_dir} was not built with n={n}, m={m}")
    return recent


def append_bars(
    store_dir: str, recent: DataFrame, new: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M
) -> None:
    """Score ``new`` bars after the store's ``recent`` ones and store both as its next batch.

    ``new`` holds one row per (code, date), each later than its stock's recent
    bars. Stored per stock are as many recent bars as a rolling range spans, at
    least two, since a signal compares the last J with the one before.
    """
    batch = batches.last_batch(new.sparkSession, store_dir) + 1
    written = batches.write_bars(continued_kdj(recent, new, n, m), store_dir, batch)
    if batch and written.isEmpty():
        return
    newest_first = Window.partitionBy("code").orderBy(F.desc("date"))
    settings = {"n": F.lit(n), "m": F.lit(m)}
    last_bars = (
        recent.drop("n", "m")
        .unionByName(written.select(*[c for c in recent.columns if c not in settings]))
        .withColumn("age", F.row_number().over(newest_first))
        .where(F.col("age") <= max(n, 2))
    )
    batches.write_recent(last_bars.withColumns(settings), store_dir, batch)


def start_store(
    spark: SparkSession, store_dir: str, history: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M
) -> None:
    """Load a history table as the first batch, with K, D and J computed anew.

    Identical rows count once; two differing bars for one (code, date) abort the
    job before it writes, and so does a store that already holds bars.
    """
    if batches.last_batch(spark, store_dir) >= 0:
        raise ValueError(f"{store_dir} already holds bars")
    bars = stored_bars(history)
    require_unique_bars(bars)
    append_bars(store_dir, batches.read_recent(spark, store_dir), bars, n, m)


def append_refresh(
    spark: SparkSession,
    store_dir: str,
    sh: DataFrame,
    sz: DataFrame,
    feed: DataFrame,
    as_of: dt.date | None = None,
    n: int = DEFAULT_N,
    m: int = DEFAULT_M,
) -> None:
    """Append each listed stock's feed bars after its last stored date, through ``as_of``.

    Reads the stocks' recent bars and the feed; writes the new bars and the next
    recent ones. ``feed`` need not reach back further than the oldest bar that
    any stock still lacks, so a daily run can pass what landed since the last
    one. A rerun with the same ``as_of`` changes nothing. Aborts before writing
    when a listing is empty or the store was built with other settings.
    """
    U.require_listings(sh, sz)
    recent = read_recent(spark, store_dir, n, m)
    as_of = jobs.resolve_as_of(feed, as_of)
    if as_of is None:
        return
    new = R.delta_bars(R.refresh_plan(U.universe(sh, sz), recent), feed, as_of)
    append_bars(store_dir, recent, new, n, m)


def screen_recent(recent: DataFrame) -> DataFrame:
    """Every stock's actionable latest signal, read from its recent bars alone."""
    in_order = by_date(order=["date"])
    latest = recent.select(
        "code",
        "date",
        "j",
        F.lag("j").over(in_order).alias("prev_j"),
        F.lead("date").over(in_order).isNull().alias("is_last"),
    ).where("is_last")
    return jobs.with_report_line(
        actionable(with_signals(latest)).select(*schemas.SIGNALS.fieldNames())
    )


def _refreshed_store(spark: SparkSession, tables_dir: str, as_of: dt.date | None) -> str:
    """A fresh store started from ``stock_history`` and refreshed from the feed."""
    sh, sz = tables.read_listing_sh(spark, tables_dir), tables.read_listing_sz(spark, tables_dir)
    U.require_listings(sh, sz)
    store_dir = session.new_run_dir(spark, "appending-store")
    start_store(spark, store_dir, tables.read_stock_history(spark, tables_dir))
    append_refresh(spark, store_dir, sh, sz, tables.read_bar_feed(spark, tables_dir), as_of)
    return store_dir


def incremental_refresh_append(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """All stored and new bars with K, D and J, the new ones appended without a rewrite."""
    return batches.read_bars(spark, _refreshed_store(spark, tables_dir, as_of))


def market_screen_append(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """The daily screen after an appending refresh, without reading the history."""
    return screen_recent(batches.read_recent(spark, _refreshed_store(spark, tables_dir, as_of)))
