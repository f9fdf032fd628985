"""KDJ stochastic indicator over a long table of bars of many stocks.

Plan shape (one shuffle): ``Exchange hashpartitioning(code)`` -> ``Sort
(code, date)`` -> ``Window`` (rolling extrema, RSV, last-row flag) ->
``MapInArrow`` (recursive K and D, J, previous J). The explicit repartition
and sort satisfy the window's distribution and ordering, so Spark adds no
second exchange or sort, and the Arrow pass sees each stock's rows
contiguous and in date order.

A stock's rows never exceed its number of trading days, so the sequential
part of the work per stock is bounded by the calendar; scale comes from the
number of stocks, spread over partitions by hash of the code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsignals.operators import smoother
from barsignals.operators.smoother import SmoothSpec

# Ship the kernel to Python workers by value, so workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(smoother)

DEFAULT_N = 9
DEFAULT_M = 3

# Tie-breakers after date keep the row order deterministic when a stock
# holds two differing rows for one date: every bar column takes part, so only
# fully identical rows tie.
ORDER_COLUMNS = ["date", "high", "low", "close", "open", "volume", "amount", "turnover"]


def _check_params(n: int, m: int) -> None:
    if int(n) < 1 or int(m) < 1:
        raise ValueError(f"KDJ parameters must be at least 1, got n={n}, m={m}")


def order_for(df: DataFrame) -> list[str]:
    """The ordering columns ``df`` carries: date, then whichever bar columns exist."""
    return [c for c in ORDER_COLUMNS if c in df.columns]


def by_date(code_col: str = "code", order: Sequence[str] = ORDER_COLUMNS) -> Window:
    """Rows of one stock in date order."""
    return Window.partitionBy(code_col).orderBy(*order)


def rolling_extreme(
    value: str, n: int, fn, code_col: str = "code", order: Sequence[str] = ORDER_COLUMNS
) -> Column:
    """min/max of ``value`` over a row and its n-1 predecessors by position.

    NULL unless all n rows exist and hold a value: Spark's min and max skip
    NULLs and accept short frames, so the non-null count must equal n.
    """
    frame = by_date(code_col, order).rowsBetween(1 - n, 0)
    return F.when(F.count(value).over(frame) == n, fn(value).over(frame))


def rolling_low(
    n: int = DEFAULT_N, code_col: str = "code", order: Sequence[str] = ORDER_COLUMNS
) -> Column:
    """Lowest low over the last ``n`` bars, NULL unless all are present."""
    return rolling_extreme("low", n, F.min, code_col, order)


def rolling_high(
    n: int = DEFAULT_N, code_col: str = "code", order: Sequence[str] = ORDER_COLUMNS
) -> Column:
    """Highest high over the last ``n`` bars, NULL unless all are present."""
    return rolling_extreme("high", n, F.max, code_col, order)


def rsv_of(close: Column, low_n: Column, high_n: Column) -> Column:
    """Where the close sits in the rolling range, times 100 (divide first).

    NULL when any input is NULL or the range is zero; not clamped.
    """
    return F.try_divide(close - low_n, high_n - low_n) * F.lit(100.0)


def partition_by_code(bars: DataFrame, code_col: str = "code") -> DataFrame:
    """Hash partition by stock and sort each partition by stock and date.

    Price columns, where present, break ties between two rows of one date so
    the order never depends on how rows arrived.
    """
    order = order_for(bars)
    return bars.repartition(code_col).sortWithinPartitions(code_col, *order)


def _apply_smoother(df: DataFrame, specs: Sequence[SmoothSpec], code_col: str) -> DataFrame:
    """Run the Arrow smoother over a frame already partitioned and sorted by code."""
    fields = list(df.schema.fields)
    for spec in specs:
        fields += [T.StructField(name, T.DoubleType()) for name in spec.outputs()]
    out_schema = T.StructType(fields)
    spec_list = list(specs)

    def run(batches):
        return smoother.smooth_partition(batches, code_col, spec_list)

    return df.mapInArrow(run, out_schema)


def with_kdj(
    bars: DataFrame,
    n: int = DEFAULT_N,
    m: int = DEFAULT_M,
    code_col: str = "code",
    keep_intermediate: bool = False,
) -> DataFrame:
    """Add k, d, j, prev_j, next_date and is_last to every bar of every stock.

    ``bars`` needs ``code``, ``date``, ``high``, ``low`` and ``close`` with one
    row per (code, date); other columns pass through. ``prev_j`` is the J of
    the stock's preceding bar, ``next_date`` the date of its following bar and
    ``is_last`` marks its latest bar, all from the same single pass. With
    ``keep_intermediate`` the rolling ``low_n``, ``high_n`` and ``rsv`` stay as
    columns too.
    """
    _check_params(n, m)
    order = order_for(bars)
    low_n = rolling_low(n, code_col, order)
    high_n = rolling_high(n, code_col, order)
    staged = partition_by_code(bars, code_col).select(
        "*",
        low_n.alias("low_n"),
        high_n.alias("high_n"),
        F.lead("date").over(by_date(code_col, order)).alias("next_date"),
    )
    staged = staged.withColumn("is_last", F.col("next_date").isNull()).withColumn(
        "rsv", rsv_of(F.col("close"), F.col("low_n"), F.col("high_n"))
    )
    if not keep_intermediate:
        staged = staged.drop("low_n", "high_n")
    spec = SmoothSpec("rsv", m, "k", "d", "j", "prev_j")
    out = _apply_smoother(staged, [spec], code_col)
    return out if keep_intermediate else out.drop("rsv")


def continued_kdj(
    recent: DataFrame, new: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M
) -> DataFrame:
    """K, D, J and the weight of K for ``new`` bars only, continuing from ``recent`` ones.

    ``recent`` holds each stock's last bars (at least ``n - 1`` where it has as
    many) with code, date, high, low, k, d and k_weight as this function gave
    them; a stock without any starts afresh. ``new`` bars must be later than
    those. Results equal ``with_kdj`` over the whole history to the last bit,
    while the work grows with the new bars alone.

    The recent bars fill the rolling ranges of the first new ones. Each stock's
    last recent bar also hands its K, weight and D to the row after it, where the
    smoother picks them up.
    """
    _check_params(n, m)
    carried = ["k", "k_weight", "d"]
    bars = new.drop(*carried, "j").withColumn("is_new", F.lit(True)).unionByName(
        recent.select("code", "date", "high", "low", *carried, F.lit(False).alias("is_new")),
        allowMissingColumns=True,
    )
    order = order_for(bars)
    before = [f"{c}_before" for c in carried]
    rsv = rsv_of(F.col("close"), rolling_low(n, order=order), rolling_high(n, order=order))
    staged = (
        partition_by_code(bars)
        .select(
            *[c for c in bars.columns if c not in carried],
            rsv.alias("rsv"),
            *[F.lag(c).over(by_date(order=order)).alias(b) for c, b in zip(carried, before)],
        )
        .where("is_new")
        .drop("is_new")
    )
    spec = SmoothSpec("rsv", m, "k", "d", "j", "prev_j", "k_weight", tuple(before))
    return _apply_smoother(staged, [spec], "code").drop("rsv", *before)


def with_kdj_sweep(
    bars: DataFrame, settings: Sequence[tuple[int, int]], code_col: str = "code"
) -> DataFrame:
    """K, D, J and previous J for several (n, m) settings in one pass.

    All rolling windows share one Window operator and all smoothers one
    Arrow pass, so a sweep costs one shuffle however many settings it has.
    Columns are suffixed ``_<n>_<m>``.
    """
    for n, m in settings:
        _check_params(n, m)
    windows = sorted({n for n, _ in settings})
    order = order_for(bars)
    cols = ["*", F.lead("date").over(by_date(code_col, order)).isNull().alias("is_last")]
    for n in windows:
        cols.append(
            rsv_of(
                F.col("close"), rolling_low(n, code_col, order), rolling_high(n, code_col, order)
            ).alias(
                f"rsv_{n}"
            )
        )
    staged = partition_by_code(bars, code_col).select(*cols)
    specs = [
        SmoothSpec(f"rsv_{n}", m, f"k_{n}_{m}", f"d_{n}_{m}", f"j_{n}_{m}", f"prev_j_{n}_{m}")
        for n, m in settings
    ]
    return _apply_smoother(staged, specs, code_col)


def smooth_series(
    df: DataFrame, value_col: str, m: int = DEFAULT_M, out_col: str = "y", code_col: str = "code"
) -> DataFrame:
    """Recursive smoother alone: ``out_col`` smooths ``value_col`` per stock by date."""
    _check_params(1, m)
    staged = partition_by_code(df, code_col)
    spec = SmoothSpec(value_col, m, out_col, "__d", "__j")
    return _apply_smoother(staged, [spec], code_col).drop("__d", "__j")
