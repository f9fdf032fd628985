"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOL_PATTERN = r"^(sh|sz)[0-9]{6}$"


def finite_or_null(c: Column | str) -> Column:
    """NaN and +/- infinity become NULL; every other value passes unchanged.

    NaN compares greater than any number in Spark, so a NaN J would read as
    overbought; turning it into NULL keeps such bars out of every signal.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def code_of_symbol(symbol: Column | str) -> Column:
    """Stock code of a feed symbol: the symbol without its two-letter prefix."""
    symbol = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.substring(symbol, 3, 1 << 20)


def exchange_of_symbol(symbol: Column | str) -> Column:
    """Two-letter exchange prefix of a feed symbol."""
    symbol = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.substring(symbol, 1, 2)

