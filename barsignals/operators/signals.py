"""Per-bar and latest-bar signals over a KDJ table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions import signals as S
from barsignals.operators.indicators import DEFAULT_M, DEFAULT_N, with_kdj

SIGNAL_COLUMNS = ["code", "date", "j", "signal", "message"]


def with_signals(kdj: DataFrame) -> DataFrame:
    """Add ``signal`` and ``message`` to rows that carry ``j`` and ``prev_j``."""
    signal = S.classify(F.col("j"), F.col("prev_j"))
    return kdj.withColumn("signal", signal).withColumn(
        "message", S.message(F.col("signal"), F.col("date"), F.col("j"))
    )


def bar_signals(bars: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M) -> DataFrame:
    """Every bar with k, d, j, prev_j, is_last, signal and message."""
    return with_signals(with_kdj(bars, n, m))


def latest_signals(bars: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M) -> DataFrame:
    """One row per stock for its own latest bar: code, date, j, signal, message.

    The latest bar is flagged inside the KDJ pass, so picking it is a plain
    filter with no further shuffle.
    """
    return bar_signals(bars, n, m).where(F.col("is_last")).select(*SIGNAL_COLUMNS)


def actionable(signals: DataFrame) -> DataFrame:
    """Keep BUY and SELL rows, all columns unchanged."""
    return signals.where(S.is_actionable(F.col("signal")))


def report_lines(signals: DataFrame) -> DataFrame:
    """(code, line) for every actionable signal."""
    return actionable(signals).select(
        "code", S.report_line(F.col("code"), F.col("signal"), F.col("message")).alias("line")
    )
