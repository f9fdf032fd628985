"""Restated prices: when the vendor moved a stock to a new price basis, and by how much.

After an ex-dividend day the vendor serves a stock's older bars again at lower
prices, but not all of them. A bar that was never sent again keeps the old basis and
leaves a false jump. Each re-sent bar shows the ratio between two bases, and the
median ratio of a stock and day is that day's factor. A bar is brought to the newest
basis by the factors of all days after the one its close came from.

Versions of a bar are combined before the shuffle, so a symbol that is polled over
and over ships each version once from each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.operators.bars import clean_prices
from barsignals.operators.indicators import DEFAULT_M, DEFAULT_N, with_kdj
from barsignals.schemas import INDICATOR_COLUMNS, PRICE_COLUMNS

REBASED_COLUMNS = ["open", "high", "low", "close"]


def price_versions(feed: DataFrame) -> DataFrame:
    """Every current bar by (symbol, date), with what its closes were before.

    ``started`` is when the current close was first served. ``closes`` holds each
    positive close of the bar as (started, close), oldest first.
    """
    others = [c for c in PRICE_COLUMNS if c != "close"]
    versions = (
        clean_prices(feed.select("symbol", "date", "fetched_at", *PRICE_COLUMNS))
        .groupBy("symbol", "date", "close")
        .agg(
            *(F.max_by(c, "fetched_at").alias(c) for c in others),
            F.min("fetched_at").alias("started"),
            F.max("fetched_at").alias("served"),
        )
    )
    positive = F.when(F.col("close") > 0, F.struct("started", "close"))
    return versions.groupBy("symbol", "date").agg(
        *(F.max_by(c, "served").alias(c) for c in (*PRICE_COLUMNS, "started")),
        F.array_sort(F.collect_list(positive)).alias("closes"),
    )


def restatements(versions: DataFrame) -> DataFrame:
    """(symbol, day, factor): days on which closes were replaced, with the median ratio new / old."""
    replaced = F.transform(
        F.sequence(F.lit(1), F.size("closes") - 1),
        lambda i: F.struct(
            F.to_date(F.col("closes")[i]["started"]).alias("day"),
            (F.col("closes")[i]["close"] / F.col("closes")[i - 1]["close"]).alias("ratio"),
        ),
    )
    return (
        versions.where(F.size("closes") > 1)
        .select("symbol", F.inline(replaced))
        .groupBy("symbol", "day")
        .agg(F.median("ratio").alias("factor"))
    )


def rebased_bars(versions: DataFrame, restated: DataFrame) -> DataFrame:
    """Current bars on the newest price basis, with the ``factor`` that brought them there.

    A symbol's restatements fit in one row: there are a few each year.
    """
    steps = restated.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct("day", "factor"))).alias("steps")
    )
    later = F.filter("steps", lambda step: step["day"] > F.to_date("started"))
    factor = F.aggregate(later, F.lit(1.0), lambda product, step: product * step["factor"])
    bars = versions.join(steps, "symbol", "left").withColumn("factor", F.coalesce(factor, F.lit(1.0)))
    return bars.select(
        "symbol",
        "date",
        *(
            (F.col(c) * F.col("factor")).alias(c) if c in REBASED_COLUMNS else F.col(c)
            for c in PRICE_COLUMNS
        ),
        "factor",
    )


def repaired_history(
    versions: DataFrame, restated: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M
) -> DataFrame:
    """``rebased_bars`` with K, D and J recomputed over them."""
    return with_kdj(rebased_bars(versions, restated), n, m, code_col="symbol").select(
        "symbol", "date", *PRICE_COLUMNS, *INDICATOR_COLUMNS, "factor"
    )
