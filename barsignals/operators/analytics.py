"""Market-wide reports over bars, indicators and signals.

Every report is a grouped aggregate or a window over data already keyed by
stock, so each costs at most one shuffle on its grouping key, and the
aggregates combine partially before that shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsignals.functions import signals as S
from barsignals.functions.columns import exchange_of_symbol
from barsignals.operators.bars import FEED_VALUE_COLUMNS
from barsignals.operators.indicators import by_date, order_for
from barsignals.operators.signals import bar_signals as signals_per_bar
from barsignals.schemas import BAR_COLUMNS, PRICE_COLUMNS, SIGNALS

REPLAY_SCHEMA = T.StructType([T.StructField("run_date", T.DateType())] + SIGNALS.fields)


def daily_breadth(bar_signals: DataFrame) -> DataFrame:
    """Per trading day: stocks with a bar, stocks with a J, BUY and SELL counts."""
    return bar_signals.groupBy("date").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.count("j").alias("with_j"),
        F.count_if(F.col("signal") == F.lit(S.BUY)).alias("buy"),
        F.count_if(F.col("signal") == F.lit(S.SELL)).alias("sell"),
    )


def exchange_summary(latest: DataFrame) -> DataFrame:
    """Latest signals counted per (exchange, signal), with the mean of non-null J.

    ``latest`` needs a ``symbol`` column to take the exchange from.
    """
    return (
        latest.withColumn("exchange", exchange_of_symbol("symbol"))
        .groupBy("exchange", "signal")
        .agg(F.count(F.lit(1)).alias("stocks"), F.avg("j").alias("avg_j"))
    )


def most_oversold(latest: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` stocks with the lowest latest J, ties broken by code.

    A global top-k: each partition keeps its own best ``top`` rows before the
    single final merge, so only ``top`` rows per partition move.
    """
    ranked = latest.where(F.col("j").isNotNull()).orderBy("j", "code").limit(top)
    order = Window.orderBy("j", "code")
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "code", "date", "j", "signal"
    )


def insufficient_history(bar_signals: DataFrame, n: int = 9) -> DataFrame:
    """Stocks whose latest bar or the bar before it has no J.

    ``bar_signals`` carries ``is_last`` and ``prev_j`` from the KDJ pass; the
    bar count per stock comes from the same scan.
    """
    per_code = bar_signals.groupBy("code").agg(
        F.count(F.lit(1)).alias("bars"),
        F.max("date").alias("last_date"),
        F.max(F.when(F.col("is_last"), F.col("j").isNull() | F.col("prev_j").isNull())).alias(
            "blocked"
        ),
    )
    return per_code.where("blocked").select(
        "code", "bars", "last_date", (F.col("bars") < F.lit(n + 1)).alias("short")
    )


def feed_symbol_profile(feed: DataFrame) -> DataFrame:
    """Per symbol: rows, distinct dates and fetches, date span and share of all rows.

    The grand total is one scalar aggregate, turned into a literal, so no
    window ever pulls all symbols into one partition.
    """
    per_symbol = feed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("date").alias("dates"),
        F.count_distinct("fetched_at").alias("fetches"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    total = feed.count()
    share = F.col("rows") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return per_symbol.withColumn("share", share)


def feed_restatements(feed: DataFrame) -> DataFrame:
    """(symbol, date) keys served in two or more distinct versions.

    Versions are compared on every value column, NULL equal to NULL and NaN
    equal to NaN. Identical repeats of a version are collapsed before the
    shuffle by the partial aggregate, which keeps a hot, often re-fetched
    symbol cheap.
    """
    values = F.struct(*[F.col(c) for c in FEED_VALUE_COLUMNS])
    per_version = feed.groupBy("symbol", "date", values.alias("v")).agg(
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    per_key = per_version.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"),
        F.min_by(F.col("v.close"), "first_fetched").alias("first_close"),
        F.max_by(F.col("v.close"), "last_fetched").alias("last_close"),
    )
    nan_null = {c: F.when(~F.isnan(c), F.col(c)) for c in ("first_close", "last_close")}
    return per_key.where(F.col("versions") >= 2).withColumns(nan_null)


def late_corrections(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Stored bars whose current feed version differs in any price column.

    ``stored`` holds distinct stored bars; ``current`` one cleaned row per
    (code, date) with ``fetched_at``. NULL equals NULL.
    """
    s = stored.select(*BAR_COLUMNS)
    c = current.select(
        "code", "date", *[F.col(p).alias(f"feed_{p}") for p in PRICE_COLUMNS], "fetched_at"
    )
    joined = s.join(c, ["code", "date"], "inner")
    differs = F.lit(False)
    for p in PRICE_COLUMNS:
        differs = differs | ~F.col(p).eqNullSafe(F.col(f"feed_{p}"))
    return joined.where(differs).select(
        "code",
        "date",
        F.col("close").alias("stored_close"),
        F.col("feed_close").alias("feed_close"),
        "fetched_at",
    )


def market_j_quantiles(bar_kdj: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per trading day: count of stocks with a J and its approximate 10/50/90th percentiles.

    ``percentile_approx`` keeps a bounded sketch per day and merges sketches
    across partitions, so a day's values are never gathered in one place.
    The rank error is at most ``1/accuracy`` of the day's count.
    """
    q = F.percentile_approx("j", [0.1, 0.5, 0.9], accuracy)
    return (
        bar_kdj.where(F.col("j").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("stocks"), q.alias("q"))
        .select("date", "stocks", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p90"))
    )


def monthly_active_stocks(feed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct symbols with a feed row per calendar month.

    A HyperLogLog++ sketch per month; partial sketches merge after the
    shuffle, so the cost does not grow with repeats of a symbol.
    """
    return feed.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.approx_count_distinct("symbol", rsd).alias("stocks")
    )


def replay_signals(
    bar_signals: DataFrame,
    trading_days: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """What the daily screen would have reported on each past trading day.

    ``bar_signals`` carries ``next_date`` from the KDJ pass. A bar's signal
    stands from its own date until the stock's next bar. Each
    actionable bar is expanded to the calendar days it stands for, within the
    run range, and matched to trading days by an equi-join; no pair of bar and
    day outside that span is ever formed.
    """
    days = trading_days.select(F.col("date").alias("run_date"))
    if first is not None:
        days = days.where(F.col("run_date") >= F.lit(first))
    if last is not None:
        days = days.where(F.col("run_date") <= F.lit(last))
    lo, hi = days.agg(F.min("run_date"), F.max("run_date")).first()
    if lo is None:
        return bar_signals.sparkSession.createDataFrame([], REPLAY_SCHEMA)
    stands = bar_signals.select("code", "date", "j", "signal", "message", "next_date").where(
        S.is_actionable(F.col("signal"))
    )
    spans = stands.select(
        "code", "date", "j", "signal", "message",
        F.greatest(F.col("date"), F.lit(lo)).alias("from_day"),
        F.least(F.coalesce(F.date_sub("next_date", 1), F.lit(hi)), F.lit(hi)).alias("to_day"),
    ).where(F.col("from_day") <= F.col("to_day"))
    expanded = spans.select(
        "code", "date", "j", "signal", "message",
        F.explode(F.sequence("from_day", "to_day")).alias("run_date"),
    )
    return expanded.join(days, "run_date", "inner").select(
        "run_date", "code", "date", "j", "signal", "message"
    )


def signal_follow_through(bars: DataFrame, horizon: int = 5, n: int = 9, m: int = 3) -> DataFrame:
    """Close change over the next ``horizon`` bars after every BUY or SELL bar.

    The later close is a ``lead`` over the stock's bars in date order. It is
    computed in a window partitioned by code, which the K/D/J pass then
    reuses, so the look-ahead adds no shuffle. ``change`` is NULL when the
    stock has fewer than ``horizon`` later bars or either close is missing.
    """
    ahead = bars.withColumn("close_after", F.lead("close", horizon).over(by_date(order=order_for(bars))))
    signals = signals_per_bar(ahead, n, m).where(S.is_actionable(F.col("signal")))
    change = F.try_divide(F.col("close_after"), F.col("close")) - F.lit(1.0)
    return signals.select("code", "date", "signal", "j", "close", "close_after", change.alias("change"))


def store_gaps(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Feed bars missing from the store inside each stored stock's own date span.

    A stored stock's span runs from its first to its last stored date; any
    current feed bar of that stock dated inside the span but absent from the
    store is a hole that distorts the rolling range. The spans are one row per
    stock; the anti join against stored keys shuffles by (code, date).
    """
    spans = stored.groupBy("code").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    inside = current.join(spans, "code", "inner").where(
        (F.col("date") > F.col("first")) & (F.col("date") < F.col("last"))
    )
    keys = stored.select("code", "date").distinct()
    return inside.join(keys, ["code", "date"], "left_anti").select(
        "code", "date", "close", "fetched_at", "first", "last"
    ).withColumnRenamed("first", "stored_from").withColumnRenamed("last", "stored_to")
