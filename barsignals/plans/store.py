"""Bar store queries and refresh jobs over the landed tables.

Functions that write take their output location from the session's shared
checkpoint folder: each call works in a fresh folder under it, loads the
landed ``stock_history`` table into a store there, and runs the job
against that store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals import session
from barsignals.operators import refresh as R
from barsignals.operators import universe as U
from barsignals.operators.bars import (
    distinct_history,
    drop_stale_indicators as drop_indicators,
    stored_bars,
)
from barsignals.plans import jobs
from barsignals.sources import tables


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        tables.read_listing_sh(spark, tables_dir),
        tables.read_listing_sz(spark, tables_dir),
        tables.read_bar_feed(spark, tables_dir),
        tables.read_stock_history(spark, tables_dir),
    )


def last_stored_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored stock's latest stored date."""
    return R.last_stored_dates(tables.read_stock_history(spark, tables_dir))


def next_start_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First date to request per stored stock, as yyyyMMdd."""
    return R.next_start_texts(tables.read_stock_history(spark, tables_dir))


def refresh_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start date and feed symbol of every listed stock."""
    sh, sz, _, history = _inputs(spark, tables_dir)
    return R.refresh_plan(U.universe(sh, sz), history)


def delta_bars(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """New feed bars of every planned stock through ``as_of``."""
    sh, sz, feed, history = _inputs(spark, tables_dir)
    as_of = jobs.resolve_as_of(feed, as_of)
    plan = R.refresh_plan(U.universe(sh, sz), history)
    return R.delta_bars(plan, feed, as_of)


def append_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows stacked with new bars; new rows have no K, D, J yet."""
    sh, sz, feed, history = _inputs(spark, tables_dir)
    as_of = jobs.resolve_as_of(feed, None)
    plan = R.refresh_plan(U.universe(sh, sz), history)
    return R.append_bars(distinct_history(history), R.delta_bars(plan, feed, as_of))


def refresh_changed_codes(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Stocks a refresh will rewrite, with how many new bars each receives."""
    sh, sz, feed, history = _inputs(spark, tables_dir)
    as_of = jobs.resolve_as_of(feed, as_of)
    plan = R.refresh_plan(U.universe(sh, sz), history)
    return R.changed_code_summary(plan, R.delta_bars(plan, feed, as_of))


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date ranges to request again because a listed stock's bars are missing or lack prices."""
    sh, sz, feed, _ = _inputs(spark, tables_dir)
    return R.refetch_plan(U.universe(sh, sz), feed)


def drop_stale_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows without their stale K, D and J."""
    return drop_indicators(tables.read_stock_history(spark, tables_dir))


def attach_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars with freshly computed K, D and J joined back on."""
    return R.attach_indicators(stored_bars(tables.read_stock_history(spark, tables_dir)))


def latest_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored stock's own last stored row."""
    history = tables.read_stock_history(spark, tables_dir)
    last = history.groupBy("code").agg(
        F.max_by(F.struct(*[c for c in history.columns if c != "code"]), "date").alias("row")
    )
    return last.select("code", "row.*")


def stock_lookup(spark: SparkSession, tables_dir: str, code: str) -> DataFrame:
    """One stock's stored history, or no rows for a code that is not stored."""
    history = tables.read_stock_history(spark, tables_dir)
    return distinct_history(history.where(F.col("code") == F.lit(code)))


def stock_lookup_all(spark: SparkSession, tables_dir: str, codes: DataFrame | None = None) -> DataFrame:
    """The lookup for many codes at once: a semi join instead of one scan per code.

    ``codes`` holds a ``code`` column; by default every stored code plus one
    that is never stored. Unknown codes contribute no rows.
    """
    history = tables.read_stock_history(spark, tables_dir)
    if codes is None:
        codes = history.select("code").unionByName(spark.createDataFrame([("999999",)], "code string"))
    return distinct_history(history.join(codes.distinct(), "code", "left_semi"))


def market_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row, identical rows collapsed, listed or not."""
    return distinct_history(tables.read_stock_history(spark, tables_dir))


def _loaded_store(spark: SparkSession, history: DataFrame, label: str) -> str:
    store_dir = f"{session.new_run_dir(spark, label)}/store"
    jobs.import_history(history, store_dir)
    return store_dir


def incremental_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Refresh a store loaded from ``stock_history``; returns the refreshed store."""
    sh, sz, feed, history = _inputs(spark, tables_dir)
    U.require_listings(sh, sz)
    store_dir = _loaded_store(spark, history, "incremental-refresh")
    return jobs.refresh_store(spark, store_dir, sh, sz, feed, as_of)


def initial_history_build(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Build a store from the feed alone; returns it as written."""
    sh, sz, feed, _ = _inputs(spark, tables_dir)
    store_dir = f"{session.new_run_dir(spark, 'initial-build')}/store"
    return jobs.build_store(spark, store_dir, sh, sz, feed, as_of)


def full_history_rebuild(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Replace a store loaded from ``stock_history`` with one rebuilt from the feed."""
    sh, sz, feed, history = _inputs(spark, tables_dir)
    U.require_listings(sh, sz)
    store_dir = _loaded_store(spark, history, "full-rebuild")
    return jobs.rebuild_store(spark, store_dir, sh, sz, feed, as_of)


def market_screen(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Refresh a store loaded from ``stock_history`` and screen every stored stock."""
    sh, sz, feed, history = _inputs(spark, tables_dir)
    U.require_listings(sh, sz)
    run_dir = session.new_run_dir(spark, "market-screen")
    store_dir = f"{run_dir}/store"
    jobs.import_history(history, store_dir)
    return jobs.market_screen(spark, store_dir, run_dir, sh, sz, feed, as_of)
