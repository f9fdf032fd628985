"""Indicator, signal and feed reports over the landed tables.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame. Bars come from the feed: the latest fetched version of
each (symbol, date), with NaN and infinities as NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals import session
from barsignals.functions import signals as S
from barsignals.operators import analytics as A
from barsignals.operators import indicators as I
from barsignals.operators import industry, point_in_time, similar_history, strategy
from barsignals.operators.bars import bar_projection as project_bars
from barsignals.operators.bars import clean_prices, current_bars, feed_bars, stored_bars
from barsignals.operators.signals import (
    SIGNAL_COLUMNS,
    actionable,
    bar_signals,
    latest_signals,
    with_signals,
)
from barsignals.plans import jobs
from barsignals.schemas import BAR_COLUMNS
from barsignals.sources import tables

# (n, m) settings compared by the parameter sweep.
SWEEP_SETTINGS = [(9, 3), (5, 3), (14, 3), (9, 2), (9, 5)]

# (n, m) settings among which each stock's best is chosen.
TUNING_SETTINGS = [(n, m) for n in (5, 9, 14, 21) for m in (2, 3, 5)]

# Valid RSVs per stock that the recent-window approximation of the latest KDJ smooths.
# What lies before 64 of them weighs less than 64 * (2/3)**64, about 4e-10, in K and D.
RECENT_VALUES = 64


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current feed bars with the columns the indicator needs.

    Current bars are unique per (code, date), so ordering by date alone is
    total and the remaining price columns are never read.
    """
    return feed_bars(tables.read_bar_feed(spark, tables_dir)).select("code", "date", "high", "low", "close")


def kdj(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K, D and J for every current bar of every stock."""
    return I.with_kdj(_bars(spark, tables_dir)).select("code", "date", "k", "d", "j")


def rolling_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest low of each bar and its eight predecessors, NULL unless all nine exist."""
    bars = _bars(spark, tables_dir)
    return bars.select("code", "date", I.rolling_low(order=I.order_for(bars)).alias("low_n"))


def rolling_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest high of each bar and its eight predecessors, NULL unless all nine exist."""
    bars = _bars(spark, tables_dir)
    return bars.select("code", "date", I.rolling_high(order=I.order_for(bars)).alias("high_n"))


def rsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw stochastic value of every bar over the nine-bar range."""
    bars = _bars(spark, tables_dir)
    order = I.order_for(bars)
    value = I.rsv_of(F.col("close"), I.rolling_low(order=order), I.rolling_high(order=order))
    return bars.select("code", "date", value.alias("rsv"))


def j_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """J = 3K - 2D for every bar, from freshly smoothed K and D."""
    k_d = I.with_kdj(_bars(spark, tables_dir)).select("code", "date", "k", "d")
    return k_d.select("code", "date", S.j_line(F.col("k"), F.col("d")).alias("j"))


def recursive_ewm(spark: SparkSession, tables_dir: str, m: int = I.DEFAULT_M) -> DataFrame:
    """The recursive smoother alone, over stored closes with gaps punched in.

    Closes on days of the month divisible by 7 or one past are treated as
    missing, so the run exercises the rule that discounts the old value
    across gaps.
    """
    bars = stored_bars(tables.read_stock_history(spark, tables_dir))
    gapped = F.when(~(F.dayofmonth("date") % 7).isin(0, 1), F.col("close"))
    series = bars.select(*BAR_COLUMNS, gapped.alias("x"))
    return I.smooth_series(series, "x", m, "y").select("code", "date", "y")


def previous_j(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar's J with the J of the stock's preceding bar."""
    return I.with_kdj(_bars(spark, tables_dir)).select("code", "date", "j", "prev_j")


def signal_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BUY, SELL or HOLD for every bar."""
    return bar_signals(_bars(spark, tables_dir)).select("code", "date", "j", "prev_j", "signal")


def signal_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert text for every BUY or SELL bar."""
    return actionable(bar_signals(_bars(spark, tables_dir))).select(
        "code", "date", "signal", "message"
    )


def latest_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock's signal on its own latest bar."""
    return latest_signals(_bars(spark, tables_dir))


def signal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every BUY or SELL any stock gave on any bar."""
    return actionable(bar_signals(_bars(spark, tables_dir))).select(*SIGNAL_COLUMNS)


def actionable_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest signals that are BUY or SELL."""
    return actionable(latest_signals(_bars(spark, tables_dir)))


def signal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines for actionable latest signals, written as text and read back."""
    report_dir = session.new_run_dir(spark, "signal-report")
    screen = jobs.with_report_line(actionable(latest_signals(_bars(spark, tables_dir))))
    jobs.write_report(screen, report_dir)
    return jobs.read_report(spark, report_dir)


def screen_from_bars(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Actionable latest signals straight from the feed; the report is written as text."""
    out_dir = session.new_run_dir(spark, "screen-from-bars")
    return jobs.screen_feed(spark, tables.read_bar_feed(spark, tables_dir), out_dir, as_of)


def daily_signal_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading day: stocks, stocks with a J, BUY and SELL counts."""
    return A.daily_breadth(bar_signals(_bars(spark, tables_dir)))


def _latest_with_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = current_bars(tables.read_bar_feed(spark, tables_dir))
    bars = bars.select("code", "symbol", "date", "high", "low", "close")
    return bar_signals(bars).where(F.col("is_last"))


def exchange_signal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest signals per exchange and signal, with mean J."""
    return A.exchange_summary(_latest_with_symbol(spark, tables_dir))


def most_oversold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty stocks with the lowest latest J."""
    return A.most_oversold(latest_signals(_bars(spark, tables_dir)))


def insufficient_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stocks whose latest signal is blocked by a missing J."""
    return A.insufficient_history(bar_signals(_bars(spark, tables_dir)))


def market_j_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of J per trading day."""
    return A.market_j_quantiles(I.with_kdj(_bars(spark, tables_dir)))


def kdj_param_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest signal of every stock under several (n, m) settings, in one pass."""
    swept = I.with_kdj_sweep(_bars(spark, tables_dir), SWEEP_SETTINGS).where(F.col("is_last"))
    per_setting = [
        F.struct(
            F.lit(n).alias("n"),
            F.lit(m).alias("m"),
            F.col(f"j_{n}_{m}").alias("j"),
            S.classify(F.col(f"j_{n}_{m}"), F.col(f"prev_j_{n}_{m}")).alias("signal"),
        )
        for n, m in SWEEP_SETTINGS
    ]
    return swept.select("code", "date", F.inline(F.array(*per_setting))).select(
        "n", "m", "code", "date", "j", "signal"
    )


def latest_kdj_recent_window(
    spark: SparkSession, tables_dir: str, recent: int = RECENT_VALUES
) -> DataFrame:
    """Latest K, D, J and signal per stock from its most recent bars only."""
    latest = with_signals(I.with_kdj(recent_bars(_bars(spark, tables_dir), recent)))
    return latest.where(F.col("is_last")).select("code", "date", "k", "d", "j", "signal")


def recent_bars(bars: DataFrame, values: int) -> DataFrame:
    """Each stock's latest bars that hold its last ``values`` valid RSVs, with their range.

    The smoother forgets geometrically per valid input, so these bars pin the
    latest K, D, J. Flat stretches give no RSV; a stock with long ones keeps
    more bars, and one with too few values keeps them all.
    """
    order = I.order_for(bars)
    rsv = I.rsv_of(F.col("close"), I.rolling_low(order=order), I.rolling_high(order=order))
    newest_first = Window.partitionBy("code").orderBy(F.col("date").desc())
    return (
        bars.withColumn("rsv", rsv)
        .withColumn("valid", F.count("rsv").over(newest_first))
        .withColumn("later", F.lag("valid", I.DEFAULT_N, 0).over(newest_first))
        .where(F.col("later") < values)
        .select(bars.columns)
    )


def daily_report_replay(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """What the daily screen would have listed on each trading day in a range."""
    bars = _bars(spark, tables_dir)
    days = tables.read_bar_feed(spark, tables_dir).select("date").distinct()
    return A.replay_signals(bar_signals(bars), days, first, last)


def bar_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row cut to the fixed bar columns, values cleaned."""
    return project_bars(tables.read_bar_feed(spark, tables_dir))


def bar_range_scan(
    spark: SparkSession,
    tables_dir: str,
    symbol: str,
    start: dt.date,
    end: dt.date | None = None,
) -> DataFrame:
    """One symbol's current bars between two dates, both inclusive.

    The symbol and date bounds are literals, so they reach the Parquet scan
    as pushed filters before the latest-version pick.
    """
    feed = tables.read_bar_feed(spark, tables_dir)
    if end is None:
        end = jobs.resolve_as_of(feed, None)
    scoped = feed.where(
        (F.col("symbol") == F.lit(symbol))
        & (F.col("date") >= F.lit(start))
        & (F.col("date") <= F.lit(end))
    )
    return current_bars(scoped).select("symbol", *BAR_COLUMNS[1:])


def bar_range_scan_all(
    spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """The range scan for every feed symbol at once, from ``start`` to the last date.

    One scan with a date predicate replaces one scan per symbol; the result
    is the union of the per-symbol scans.
    """
    feed = tables.read_bar_feed(spark, tables_dir)
    end = jobs.resolve_as_of(feed, None)
    scoped = feed.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))
    return current_bars(scoped).select("symbol", *BAR_COLUMNS[1:])


def feed_symbol_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, dates, fetches and share of all rows per feed symbol."""
    return A.feed_symbol_profile(tables.read_bar_feed(spark, tables_dir))


def feed_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed bars served in more than one version."""
    return A.feed_restatements(tables.read_bar_feed(spark, tables_dir))


def monthly_active_stocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct symbols with feed rows per calendar month."""
    return A.monthly_active_stocks(tables.read_bar_feed(spark, tables_dir))


def late_correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars whose current feed version differs."""
    stored = clean_prices(stored_bars(tables.read_stock_history(spark, tables_dir)))
    current = current_bars(tables.read_bar_feed(spark, tables_dir), keep_fetched_at=True)
    return A.late_corrections(stored, current)


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine malformed feed rows and write one current bar per (symbol, date)."""
    out_dir = session.new_run_dir(spark, "feed-ingest")
    return jobs.ingest_feed(
        spark, tables.read_bar_feed(spark, tables_dir), f"{out_dir}/bars", f"{out_dir}/quarantine"
    )


def signal_follow_through(spark: SparkSession, tables_dir: str, horizon: int = 5) -> DataFrame:
    """Close change over the next five bars after every BUY or SELL bar."""
    return A.signal_follow_through(_bars(spark, tables_dir), horizon)


def store_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current feed bars missing from the store within each stored stock's span."""
    stored = stored_bars(tables.read_stock_history(spark, tables_dir))
    current = current_bars(tables.read_bar_feed(spark, tables_dir), keep_fetched_at=True)
    return A.store_gaps(stored, current)


def signal_strategy_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day, holding stocks from BUY to SELL against holding every stock."""
    return strategy.backtest(_bars(spark, tables_dir))


def kdj_param_tuning(
    spark: SparkSession, tables_dir: str, split: dt.date = dt.date(2024, 7, 1)
) -> DataFrame:
    """Each stock's best indicator setting before ``split``, and how it did afterwards."""
    return strategy.tune_settings(_bars(spark, tables_dir), TUNING_SETTINGS, split)


def weekly_confirmed_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily signal checked against the indicator on weeks finished before it."""
    return strategy.weekly_confirmation(_bars(spark, tables_dir))


def restated_price_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock's history on the vendor's newest price basis, with K, D and J."""
    out_dir = session.new_run_dir(spark, "restated-prices")
    return jobs.repair_restated_prices(spark, tables.read_bar_feed(spark, tables_dir), out_dir)


def point_in_time_screen(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """What the screen would have reported on each past day, from the bars landed by then."""
    return point_in_time.past_screens(tables.read_bar_feed(spark, tables_dir), first, last)


def industry_index_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A share-weighted index of every Shenzhen industry, read for signals like a stock."""
    stocks = industry.members(
        tables.read_listing_sh(spark, tables_dir), tables.read_listing_sz(spark, tables_dir)
    )
    bars = current_bars(tables.read_bar_feed(spark, tables_dir))
    return industry.index_signals(bars.select("symbol", "date", "high", "low", "close"), stocks)


def similar_price_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past stretches of any stock most like each stock's last 20 bars, and what followed."""
    feed = tables.read_bar_feed(spark, tables_dir)
    symbols = feed.select("symbol").distinct().count()
    return similar_history.similar_stretches(
        current_bars(feed).select("symbol", "date", "close"), symbols
    )
