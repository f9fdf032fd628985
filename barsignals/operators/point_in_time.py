"""The daily screen as it really was: each past day judged by the bars landed by then."""

from __future__ import annotations

import datetime as dt

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions import signals as S
from barsignals.operators import known_bars
from barsignals.operators.bars import clean_prices, current_bars
from barsignals.operators.indicators import DEFAULT_M, DEFAULT_N, with_kdj
from barsignals.operators.signals import actionable, with_signals

cloudpickle.register_pickle_by_value(known_bars)


def landed_versions(feed: DataFrame) -> DataFrame:
    """(symbol, landed, date, high, low, close): each bar as each calendar day's last fetch left it."""
    prices = ["high", "low", "close"]
    landed = F.to_date("fetched_at").alias("landed")
    return clean_prices(
        feed.groupBy("symbol", landed, "date").agg(
            *(F.max_by(c, "fetched_at").alias(c) for c in prices)
        )
    )


def past_screens(
    feed: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
    n: int = DEFAULT_N,
    m: int = DEFAULT_M,
) -> DataFrame:
    """Each run day's BUY and SELL signals, from only what had landed by the end of that day.

    Run days are the feed's trading days from ``first`` to ``last``; their list is
    as long as the calendar. ``later_signal`` is what the whole feed says of the same bar.
    """
    within = [F.col("date") >= F.lit(first)] if first else []
    within += [F.col("date") <= F.lit(last)] if last else []
    days = feed.select("date").distinct()
    for condition in within:
        days = days.where(condition)
    run_days = sorted(row.date for row in days.where("date is not null").collect())

    def screen(batches):
        return known_bars.latest_by_day(batches, run_days, n, m)

    seen = (
        landed_versions(feed)
        .repartition("symbol")
        .sortWithinPartitions("symbol", "landed", "date")
        .mapInArrow(screen, "run_date date, symbol string, date date, j double, prev_j double")
    )
    bars = current_bars(feed).select("symbol", "date", "high", "low", "close")
    later = with_kdj(bars, n, m, code_col="symbol").select(
        "symbol", "date", S.classify(F.col("j"), F.col("prev_j")).alias("later_signal")
    )
    return actionable(with_signals(seen)).join(later, ["symbol", "date"]).select(
        "run_date", "symbol", "date", "j", "signal", "message", "later_signal"
    )
