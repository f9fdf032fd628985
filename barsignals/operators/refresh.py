"""Incremental refresh of the bar store.

A refresh asks the feed only for bars after each listed stock's last stored
date, appends them, and recomputes K, D and J over the whole history of the
stocks that gained bars. Stocks that gained nothing, listed or not, keep
their stored rows untouched.

All steps are set operations over every stock at once:

* ``last_stored_dates``: one hash aggregate over the store.
* ``refresh_plan``: universe left-joined to those dates.
* ``delta_bars``: an equi-join on symbol with a range condition on date. The
  plan has one row per listed stock; adaptive execution broadcasts it when it
  is small and shuffles both sides by symbol otherwise.
* The changed stocks' stored rows are selected with a semi join, the others
  with an anti join, so the two parts never overlap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions.dates import COLD_START, start_date, start_text
from barsignals.operators.bars import current_bars, distinct_history, feed_bars, stored_bars
from barsignals.operators.indicators import DEFAULT_M, DEFAULT_N, with_kdj
from barsignals.schemas import BAR_COLUMNS, HISTORY_COLUMNS, INDICATOR_COLUMNS


def last_stored_dates(history: DataFrame) -> DataFrame:
    """(code, last_date): each stored stock's greatest date, null prices included."""
    return history.groupBy("code").agg(F.max("date").alias("last_date"))


def next_start_texts(history: DataFrame) -> DataFrame:
    """(code, start_text): the day after the last stored date as yyyyMMdd."""
    return last_stored_dates(history).select("code", start_text(F.col("last_date")).alias("start_text"))


def refresh_plan(universe: DataFrame, history: DataFrame) -> DataFrame:
    """(code, symbol, start_date) for every listed stock.

    The start date is the calendar day after the stock's last stored bar, or
    the cold-start date when nothing is stored. Stored codes that are no
    longer listed get no plan.
    """
    return universe.join(last_stored_dates(history), "code", "left").select(
        "code", "symbol", start_date(F.col("last_date")).alias("start_date")
    )


def latest_feed_date(current: DataFrame) -> dt.date | None:
    """Greatest bar date in a frame of bars; the default as-of date."""
    return current.agg(F.max("date")).first()[0]


def delta_bars(plan: DataFrame, feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Current feed bars of planned symbols from their start date through ``as_of``.

    Landed feed rows meet the plan before their latest versions are picked, so
    only new bars reach that aggregate. The literal upper bound can reach the
    feed scan. A start date after ``as_of`` is an empty range.
    """
    starts = plan.select(F.col("symbol").alias("plan_symbol"), "start_date")
    wanted = (F.col("symbol") == F.col("plan_symbol")) & (F.col("date") >= F.col("start_date"))
    landed = feed.where(F.col("date") <= F.lit(as_of))
    return feed_bars(landed.join(starts, wanted, "left_semi"))


def append_bars(stored: DataFrame, new_bars: DataFrame) -> DataFrame:
    """UNION ALL by column name; new rows carry NULL k, d and j."""
    return stored.select(*HISTORY_COLUMNS).unionByName(
        new_bars.select(*BAR_COLUMNS), allowMissingColumns=True
    )


def kdj_rows(bars: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M) -> DataFrame:
    """(code, date, k, d, j) for every bar."""
    return with_kdj(bars, n, m).select("code", "date", *INDICATOR_COLUMNS)


def attach_indicators(bars: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M) -> DataFrame:
    """Bars with freshly computed k, d, j, joined back on (code, date).

    Any stale k, d, j on the input are ignored.
    """
    plain = bars.select(*BAR_COLUMNS)
    return plain.join(kdj_rows(plain, n, m), ["code", "date"], "inner").select(*HISTORY_COLUMNS)


def recompute(bars: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M) -> DataFrame:
    """Bars with k, d, j added in the same pass, in store column order.

    Equivalent to ``attach_indicators`` on bars keyed by (code, date), without
    the join: the smoother appends the columns to the rows it already holds.
    """
    return with_kdj(bars.select(*BAR_COLUMNS), n, m).select(*HISTORY_COLUMNS)


class RefreshParts:
    """The two disjoint parts of a refreshed store.

    ``rebuilt`` holds every row of the stocks that gained bars, with fresh
    k, d, j; ``kept`` holds every other stored stock's rows as stored;
    ``changed`` lists the codes of ``rebuilt``.
    """

    def __init__(self, rebuilt: DataFrame, kept: DataFrame, changed: DataFrame):
        self.rebuilt = rebuilt
        self.kept = kept
        self.changed = changed

    def store(self) -> DataFrame:
        """The whole refreshed store."""
        return self.rebuilt.unionByName(self.kept)


def incremental_parts(
    history: DataFrame, new: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M
) -> RefreshParts:
    """Append ``new`` bars and recompute the stocks that gain any."""
    changed = new.select("code").distinct()
    stored = stored_bars(history)
    rebuilt = recompute(stored.join(changed, "code", "left_semi").unionByName(new), n, m)
    kept = distinct_history(history).join(changed, "code", "left_anti")
    return RefreshParts(rebuilt, kept, changed)


def changed_code_summary(plan: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Per stock that gains bars: symbol, start date, count and date span of new bars."""
    per_code = new_bars.groupBy("code").agg(
        F.count(F.lit(1)).alias("new_bars"),
        F.min("date").alias("first_new"),
        F.max("date").alias("last_new"),
    )
    return plan.join(per_code, "code", "inner").select(
        "code", "symbol", "start_date", "new_bars", "first_new", "last_new"
    )


def feed_history(
    universe: DataFrame, current: DataFrame, as_of: dt.date
) -> DataFrame:
    """Every listed stock's current feed bars from the cold-start date through ``as_of``."""
    routed = universe.select("code", F.col("symbol").alias("plan_symbol"))
    feed = current.where(F.col("date").between(F.lit(COLD_START), F.lit(as_of))).drop("code")
    return feed.join(routed, feed["symbol"] == routed["plan_symbol"], "inner").select(*BAR_COLUMNS)


def rebuild_parts(
    universe: DataFrame,
    history: DataFrame,
    current: DataFrame,
    as_of: dt.date,
    n: int = DEFAULT_N,
    m: int = DEFAULT_M,
) -> DataFrame:
    """Whole store rebuilt from the feed, keeping stocks the feed does not cover.

    Listed stocks with feed bars take all their bars from the current feed;
    every other stored stock keeps its stored bars. K, D, J are recomputed for
    every stock.
    """
    from_feed = feed_history(universe, current, as_of)
    covered = from_feed.select("code").distinct()
    others = stored_bars(history).join(covered, "code", "left_anti")
    return recompute(from_feed.unionByName(others), n, m)


def refetch_plan(universe: DataFrame, feed: DataFrame) -> DataFrame:
    """Date ranges to request again: trading days inside a stock's history without a full bar.

    A day counts as missing when the stock has no current bar on it or one
    without high, low or close. Trading days are numbered, so a run of missing
    days is the distance between two full bars; nothing is expanded per day.
    The numbering window holds one row per trading day.
    """
    days = feed.select("date").distinct().select(
        "date", F.row_number().over(Window.orderBy("date")).alias("day")
    )
    listed = feed.join(universe.select("symbol"), "symbol", "left_semi")
    full = F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull()
    bars = current_bars(listed).select("code", "symbol", "date", full.alias("full")).join(days, "date")
    in_order = Window.partitionBy("code", "symbol").orderBy("day")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    last_full = F.last(F.when(F.col("full"), F.col("day")), ignorenulls=True).over(earlier)
    first_day = F.first("day").over(in_order)
    runs = (
        bars.select(
            "code",
            "symbol",
            "full",
            F.lead("day").over(in_order).isNull().alias("is_last"),
            (F.coalesce(last_full, first_day - 1) + 1).alias("first_missing"),
            F.when(F.col("full"), F.col("day") - 1).otherwise(F.col("day")).alias("last_missing"),
        )
        .where("(full or is_last) and first_missing <= last_missing")
    )
    starts = days.select(F.col("day").alias("first_missing"), F.col("date").alias("start_date"))
    ends = days.select(F.col("day").alias("last_missing"), F.col("date").alias("end_date"))
    return runs.join(starts, "first_missing").join(ends, "last_missing").select(
        "code",
        "symbol",
        "start_date",
        "end_date",
        (F.col("last_missing") - F.col("first_missing") + 1).cast("long").alias("missing"),
    )
