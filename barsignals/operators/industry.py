"""Industry indices: each industry of a listing as one series of bars, weighted by tradable shares.

A day's index moves by what the members' shares were worth that day against what they
were worth at their last earlier closes. A stock that joins, leaves or is suspended
therefore never moves the index by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions import signals as S
from barsignals.functions.columns import finite_or_null
from barsignals.operators.indicators import DEFAULT_M, DEFAULT_N, by_date, with_kdj
from barsignals.operators.universe import exchange_routing

#: Level of every index before its first bar.
FIRST_LEVEL = 1000.0


def members(sh: DataFrame, sz: DataFrame) -> DataFrame:
    """(symbol, industry, shares) of every Shenzhen code with a positive number of tradable shares."""
    newest = sz.groupBy("code").agg(
        F.max_by(F.struct("industry", "float_shares"), "row_no").alias("line")
    )
    number = F.regexp_replace("line.float_shares", r"^\s+|\s+$|,", "").try_cast("double")
    return (
        newest.select("code", "line.industry", finite_or_null(number).alias("shares"))
        .where(F.col("shares") > 0)
        .join(exchange_routing(sh, sz), "code")
        .select("symbol", "industry", "shares")
    )


def index_bars(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """(industry, date, members, high, low, close) from current bars and ``members``.

    The sums combine before the shuffle, so an industry that holds much of the
    market ships one row per date from each task. What follows goes over one row
    per industry and trading day.
    """
    before = F.last("close", ignorenulls=True).over(
        by_date("symbol", ["date"]).rowsBetween(Window.unboundedPreceding, -1)
    )
    counting = (
        bars.join(stocks, "symbol")
        .withColumn("before", before)
        .where((F.col("before") > 0) & F.col("close").isNotNull())
        .where(F.col("high").isNotNull() & F.col("low").isNotNull())
    )
    worth = {c: F.sum(F.col("shares") * F.col(c)) for c in ("high", "low", "close")}
    daily = counting.groupBy("industry", "date").agg(
        F.count(F.lit(1)).alias("members"),
        *((total / F.sum(F.col("shares") * F.col("before"))).alias(c) for c, total in worth.items()),
    )
    earlier = by_date("industry", ["date"]).rowsBetween(Window.unboundedPreceding, -1)
    level = F.lit(FIRST_LEVEL) * F.coalesce(F.product("close").over(earlier), F.lit(1.0))
    return daily.withColumn("level", level).select(
        "industry", "date", "members", *((F.col("level") * F.col(c)).alias(c) for c in worth)
    )


def index_signals(
    bars: DataFrame, stocks: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M
) -> DataFrame:
    """``index_bars`` with K, D, J and the signal of each bar."""
    return with_kdj(index_bars(bars, stocks), n, m, code_col="industry").select(
        "industry", "date", "members", "high", "low", "close", "k", "d", "j",
        S.classify(F.col("j"), F.col("prev_j")).alias("signal"),
    )
