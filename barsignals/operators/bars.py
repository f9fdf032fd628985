"""Bars from the landed feed and from the bar store.

The feed holds every version of every bar the vendor ever returned: the
same bar again on overlapping fetches, exact duplicates, and restated
prices after ex-dividend days. The *current* bar of a (symbol, date) is the
one from the latest fetch.

The selection is a hash aggregate keyed by (symbol, date) with ``max_by``
per column. Its partial aggregation runs before the shuffle, so a symbol
that is polled over and over (one hot symbol can hold a large share of all
feed rows) is combined map-side and ships one row per date, not one per
fetch. Rows equal in (symbol, date, fetched_at) are copies, so the
per-column picks always come from one consistent row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.columns import code_of_symbol, finite_or_null
from barsignals.schemas import BAR_COLUMNS, HISTORY_COLUMNS, INDICATOR_COLUMNS, PRICE_COLUMNS

FEED_VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "amount", "outstanding_share", "turnover"]


def clean_prices(df: DataFrame, columns: list[str] = PRICE_COLUMNS) -> DataFrame:
    """Replace NaN and infinite values by NULL in the given columns."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: finite_or_null(c) for c in present})


def bar_projection(feed: DataFrame) -> DataFrame:
    """Feed rows cut to the fixed bar columns, in fixed order, values cleaned.

    Every row is kept, repeats and versions included.
    """
    return clean_prices(feed.select("symbol", "date", *PRICE_COLUMNS))


def current_bars(feed: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """One row per (symbol, date): the version from the latest fetch.

    Output columns: code, symbol, date, the seven price columns and, if asked,
    fetched_at. NaN and infinities are NULL.
    """
    picks = [F.max_by(c, "fetched_at").alias(c) for c in PRICE_COLUMNS]
    latest = feed.groupBy("symbol", "date").agg(*picks, F.max("fetched_at").alias("fetched_at"))
    cols = [code_of_symbol("symbol").alias("code"), "symbol", "date", *PRICE_COLUMNS]
    if keep_fetched_at:
        cols.append("fetched_at")
    return clean_prices(latest.select(*cols))


def feed_bars(feed: DataFrame) -> DataFrame:
    """Current bars in the store's bar layout: code, date and prices."""
    return current_bars(feed).select(*BAR_COLUMNS)


def drop_stale_indicators(history: DataFrame) -> DataFrame:
    """Remove stored K, D and J; a frame without them is returned as is."""
    return history.drop(*INDICATOR_COLUMNS)


def distinct_history(history: DataFrame) -> DataFrame:
    """Stored rows with identical rows collapsed, all columns kept."""
    return history.select(*HISTORY_COLUMNS).dropDuplicates()


def stored_bars(history: DataFrame) -> DataFrame:
    """Stored bars without K, D and J, identical rows collapsed."""
    return drop_stale_indicators(history).select(*BAR_COLUMNS).dropDuplicates()


def conflicting_keys(bars: DataFrame) -> DataFrame:
    """(code, date) keys that hold more than one distinct bar."""
    return (
        bars.dropDuplicates()
        .groupBy("code", "date")
        .count()
        .where(F.col("count") > 1)
        .select("code", "date", F.col("count").alias("versions"))
    )


def require_unique_bars(bars: DataFrame, what: str = "stored bars") -> None:
    """Raise if any (code, date) holds two differing rows."""
    bad = conflicting_keys(bars).limit(5).collect()
    if bad:
        keys = ", ".join(f"{r['code']}@{r['date']}" for r in bad)
        raise ValueError(f"conflicting {what} for one (code, date): {keys}")
