"""Judging the screen on past bars: returns while held, settings per stock, weekly agreement.

A stock is *held* on a bar when the last BUY or SELL on its earlier bars was a
BUY, so positions open and close at the close of the bar that signalled. Costs
are not counted. A bar's *return* compares its close with the stock's last
earlier close; it is missing without either one, or after a close of zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions import signals as S
from barsignals.operators.indicators import DEFAULT_M, DEFAULT_N, by_date, with_kdj, with_kdj_sweep
from barsignals.operators.signals import actionable, bar_signals

#: Growths closer than this share of the best one count as equal.
GROWTH_TOLERANCE = 1e-9


def _earlier(code_col: str = "code") -> Window:
    return by_date(code_col, ["date"]).rowsBetween(Window.unboundedPreceding, -1)


def bar_return() -> Column:
    """Change of the close since the stock's last earlier close."""
    before = F.last("close", ignorenulls=True).over(_earlier())
    return F.try_divide(F.col("close"), before) - F.lit(1.0)


def is_held(signal: Column) -> Column:
    """Whether the last BUY or SELL before a bar was a BUY."""
    turn = F.when(S.is_actionable(signal), signal == F.lit(S.BUY))
    return F.coalesce(F.last(turn, ignorenulls=True).over(_earlier()), F.lit(False))


def backtest(bars: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M) -> DataFrame:
    """Per trading day: mean return of held stocks and of all stocks, and both compounded.

    The running products go over one row per trading day, so that last window
    stays small however many stocks there are.
    """
    signals = bar_signals(bars, n, m).select("code", "date", "close", "signal")
    returns = signals.select("date", bar_return().alias("change"), is_held(F.col("signal")).alias("in"))
    held = F.when(F.col("in"), F.col("change"))
    daily = returns.groupBy("date").agg(
        F.count(held).alias("held"),
        F.coalesce(F.avg(held), F.lit(0.0)).alias("strategy_return"),
        F.coalesce(F.avg("change"), F.lit(0.0)).alias("market_return"),
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "*",
        *[
            F.product(F.col(f"{who}_return") + F.lit(1.0)).over(so_far).alias(f"{who}_growth")
            for who in ("strategy", "market")
        ],
    )


def _growth(included: Column) -> Column:
    factor = F.when(included, F.col("change") + F.lit(1.0))
    return F.coalesce(F.product(factor), F.lit(1.0))


def tune_settings(
    bars: DataFrame, settings: Sequence[tuple[int, int]], split: dt.date
) -> DataFrame:
    """Each stock's best (n, m) before ``split``, and its growth from then on.

    All settings share one indicator pass and one window pass. Of settings that
    grew alike, the one with the smallest n, then m, wins. Stocks without bars
    on both sides of ``split`` are left out.
    """
    default = (DEFAULT_N, DEFAULT_M)
    settings = sorted({*settings, default}) if default not in settings else sorted(settings)
    swept = with_kdj_sweep(bars, settings)
    signals = [
        S.classify(F.col(f"j_{n}_{m}"), F.col(f"prev_j_{n}_{m}")).alias(f"signal_{n}_{m}")
        for n, m in settings
    ]
    held = [is_held(F.col(f"signal_{n}_{m}")).alias(f"held_{n}_{m}") for n, m in settings]
    days = swept.select("code", "date", "close", *signals).select(
        "code", (F.col("date") < F.lit(split)).alias("old"), bar_return().alias("change"), *held
    )
    old, new = F.col("old"), ~F.col("old")
    results = [
        F.struct(
            F.lit(n).alias("n"),
            F.lit(m).alias("m"),
            _growth(old & F.col(f"held_{n}_{m}")).alias("train"),
            _growth(new & F.col(f"held_{n}_{m}")).alias("test"),
        )
        for n, m in settings
    ]
    per_code = days.groupBy("code").agg(
        F.array(*results).alias("results"),
        _growth(new).alias("hold_growth"),
        (F.max(old) & F.max(new)).alias("on_both_sides"),
    )
    top = F.array_max(F.transform("results", lambda r: r["train"]))
    ties = F.filter(
        "results", lambda r: F.abs(r["train"] - top) <= F.abs(top) * F.lit(GROWTH_TOLERANCE)
    )
    return per_code.where("on_both_sides").withColumn("best", ties[0]).select(
        "code",
        F.col("best.n").alias("best_n"),
        F.col("best.m").alias("best_m"),
        F.col("best.train").alias("train_growth"),
        F.col("best.test").alias("test_growth"),
        F.col("results")[settings.index(default)]["test"].alias("default_growth"),
        "hold_growth",
    )


def weekly_bars(bars: DataFrame) -> DataFrame:
    """One bar per stock and week with any bar, dated by the week's Monday."""
    closed = F.when(F.col("close").isNotNull(), F.col("date"))
    return (
        bars.groupBy("code", F.trunc("date", "week").alias("week"))
        .agg(F.max("high").alias("high"), F.min("low").alias("low"), F.max_by("close", closed).alias("close"))
        .withColumnRenamed("week", "date")
    )


def weekly_confirmation(bars: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M) -> DataFrame:
    """Every daily BUY or SELL with the weekly J of the last week finished before it.

    A signal's own week has a weekly bar, so the one before it is found by
    joining on each weekly bar's successor instead of a range of dates.
    """
    daily = actionable(bar_signals(bars, n, m)).select(
        "code", "date", "signal", "j", F.trunc("date", "week").alias("week")
    )
    weekly = with_kdj(weekly_bars(bars), n, m).select(
        "code",
        F.col("next_date").alias("week"),
        F.col("date").alias("week_start"),
        F.col("j").alias("weekly_j"),
        F.col("prev_j").alias("weekly_prev_j"),
    )
    agrees = F.when(
        F.col("signal") == F.lit(S.BUY), F.col("weekly_j") >= F.col("weekly_prev_j")
    ).otherwise(F.col("weekly_j") <= F.col("weekly_prev_j"))
    return daily.join(weekly, ["code", "week"], "left").select(
        "code", "date", "signal", "j", "week_start", "weekly_j",
        F.coalesce(agrees, F.lit(False)).alias("confirmed"),
    )
