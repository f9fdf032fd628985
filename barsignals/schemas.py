"""Explicit schemas for every table the library reads or writes.

Nothing is inferred: codes are six-digit strings whose leading zeros matter,
so every read passes one of these schemas. Feed timestamps are exchange-local
wall-clock times with no zone, hence ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import types as T

LISTING_SH = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("list_date", T.DateType()),
        T.StructField("row_no", T.LongType()),
    ]
)

LISTING_SZ = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("board", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("list_date", T.DateType()),
        T.StructField("total_shares", T.StringType()),
        T.StructField("float_shares", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("row_no", T.LongType()),
    ]
)

PRICE_COLUMNS = ["open", "high", "low", "close", "volume", "amount", "turnover"]
INDICATOR_COLUMNS = ["k", "d", "j"]

BAR_FEED = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("outstanding_share", T.DoubleType()),
        T.StructField("turnover", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

BARS = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS]
)

HISTORY = T.StructType(
    BARS.fields + [T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS]
)

BAR_COLUMNS = BARS.fieldNames()
HISTORY_COLUMNS = HISTORY.fieldNames()

# Stored CSV files carry no code column; the code comes from the file or
# folder name. Header as the tracker writes it.
CSV_HISTORY = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS]
    + [T.StructField(c.upper(), T.DoubleType()) for c in INDICATOR_COLUMNS]
)

SIGNALS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("j", T.DoubleType()),
        T.StructField("signal", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

UNIVERSE = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)
