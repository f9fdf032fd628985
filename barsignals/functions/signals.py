"""Signal rules and alert text as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUY = "BUY"
SELL = "SELL"
HOLD = "HOLD"

# Thresholds on J: oversold below, overbought above.
OVERSOLD = 20.0
OVERBOUGHT = 80.0

# Alert phrases: "J rebounds from a bottom" and "J falls from a top".
BUY_PHRASE = " J值触底回升："
SELL_PHRASE = " J值见顶回落："

# Report line pieces, with full-width colon and comma:
# "stock code:<code>, signal type:<signal>, <message>".
REPORT_CODE = "股票代码："
REPORT_SIGNAL = "，信号类型："
REPORT_SEPARATOR = "，"


def j_line(k: Column, d: Column) -> Column:
    """J = 3K - 2D, not clamped; NULL when either input is NULL."""
    return F.lit(3.0) * k - F.lit(2.0) * d


def classify(j: Column, prev_j: Column) -> Column:
    """BUY, SELL or HOLD from a bar's J and the preceding bar's J.

    Thresholds are strict and the slope tests let ties fire. Any NULL
    comparison falls through to HOLD.
    """
    buy = (j < F.lit(OVERSOLD)) & (prev_j <= j)
    sell = (j > F.lit(OVERBOUGHT)) & (prev_j >= j)
    return (
        F.when(F.coalesce(buy, F.lit(False)), F.lit(BUY))
        .when(F.coalesce(sell, F.lit(False)), F.lit(SELL))
        .otherwise(F.lit(HOLD))
    )


def two_decimals(v: Column) -> Column:
    """J as text with two decimals, correctly rounded from the exact double.

    ``format_number`` with an explicit pattern uses Java's decimal formatting,
    which rounds the exact binary value half-to-even (0.125 -> 0.12,
    2.675 -> 2.67) and keeps the sign of a negative value that rounds to
    zero (-0.001 -> -0.00). ``format_string('%.2f')`` would round half-up.
    """
    return F.call_function("format_number", v, F.lit("0.00"))


def message(signal: Column, date: Column, j: Column) -> Column:
    """Alert text: the date, a fixed phrase and J; NULL for HOLD."""
    day = F.date_format(date, "yyyy-MM-dd")
    return (
        F.when(signal == F.lit(BUY), F.concat(day, F.lit(BUY_PHRASE), two_decimals(j)))
        .when(signal == F.lit(SELL), F.concat(day, F.lit(SELL_PHRASE), two_decimals(j)))
    )


def report_line(code: Column, signal: Column, msg: Column) -> Column:
    """One report line per actionable signal."""
    return F.concat(
        F.lit(REPORT_CODE), code, F.lit(REPORT_SIGNAL), signal, F.lit(REPORT_SEPARATOR), msg
    )


def is_actionable(signal: Column) -> Column:
    """True for BUY and SELL."""
    return signal.isin(BUY, SELL)
