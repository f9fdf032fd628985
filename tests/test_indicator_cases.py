"""Hand-computed indicator and signal cases.

The bar series are made up for the tests; expected values are worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barsignals.functions import signals as S
from barsignals.operators import indicators as I
from barsignals.operators.signals import bar_signals, latest_signals
from barsignals.schemas import BARS

CODE = "000001"


def day(i: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=i - 1)


def bars_frame(spark, rows, code=CODE):
    """Bars from (i, high, low, close) tuples, dated 2024-01-i."""
    def num(v):
        return None if v is None else float(v)

    data = [(code, day(i), num(c), num(h), num(lo), num(c), 100.0, 1000.0, 0.01) for i, h, lo, c in rows]
    return spark.createDataFrame(data, BARS)


def by_date(df):
    return {r["date"]: r for r in df.collect()}


def close_to(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


BASIC_CLOSES = [10, 11, 12, 13, 14, 15, 14, 13, 12, 10, 9, 9, 9, 13, 16, 18, 18, 17]

# i: (low_n, high_n, rsv, k, d, j, signal if the series ended there)
BASIC_EXPECTED = {
    9: (9, 16, 42.857143, 42.857143, 42.857143, 42.857143, "HOLD"),
    10: (9, 16, 14.285714, 33.333333, 39.682540, 20.634921, "HOLD"),
    11: (8, 16, 12.5, 26.388889, 35.251323, 8.664021, "HOLD"),
    12: (8, 16, 12.5, 21.759259, 30.753968, 3.769841, "HOLD"),
    13: (8, 16, 12.5, 18.672840, 26.726925, 2.564668, "HOLD"),
    14: (8, 16, 62.5, 33.281893, 28.911915, 42.021850, "HOLD"),
    15: (8, 17, 88.888889, 51.817558, 36.547129, 82.358417, "HOLD"),
    16: (8, 19, 90.909091, 64.848069, 45.980776, 102.582656, "HOLD"),
    17: (8, 19, 90.909091, 73.535076, 55.165543, 110.274144, "HOLD"),
    18: (8, 19, 81.818182, 76.296112, 62.209066, 104.470203, "SELL"),
}


def basic(spark):
    return bars_frame(spark, [(i + 1, c + 1.0, c - 1.0, float(c)) for i, c in enumerate(BASIC_CLOSES)])


def test_basic_series_matches_hand_values(spark):
    out = by_date(I.with_kdj(basic(spark), keep_intermediate=True))
    for i in range(1, 9):
        r = out[day(i)]
        assert r["low_n"] is None and r["k"] is None and r["j"] is None
    for i, (low_n, high_n, rsv, k, d, j, _) in BASIC_EXPECTED.items():
        r = out[day(i)]
        assert (r["low_n"], r["high_n"]) == (low_n, high_n)
        assert close_to(r["rsv"], rsv) and close_to(r["k"], k)
        assert close_to(r["d"], d) and close_to(r["j"], j)


def test_basic_signal_on_each_prefix(spark):
    frame = basic(spark)
    for i, expected in BASIC_EXPECTED.items():
        latest = latest_signals(frame.where(F.col("date") <= F.lit(day(i)))).collect()
        assert [r["signal"] for r in latest] == [expected[-1]]


def test_report_line_for_basic_series(spark):
    from barsignals.operators.signals import report_lines

    lines = report_lines(latest_signals(basic(spark))).collect()
    assert [r["line"] for r in lines] == ["股票代码：000001，信号类型：SELL，2024-01-18 J值见顶回落：104.47"]


def test_flat_window_carries_k_and_decays_d(spark):
    rows = [(1, 12, 8, 10), (2, 12, 8, 9), (3, 11, 11, 11), (4, 11, 11, 11), (5, 15, 11, 12)]
    frame = bars_frame(spark, [(i, float(h), float(lo), float(c)) for i, h, lo, c in rows])
    out = by_date(I.with_kdj(frame, n=2, keep_intermediate=True))
    expected = {
        1: (None, None, None, None),
        2: (25, 25, 25, 25),
        3: (75, 41.666667, 30.555556, 63.888889),
        4: (None, 41.666667, 34.259259, 56.481481),
        5: (25, 34.523810, 34.347443, 34.876543),
    }
    for i, (rsv, k, d, j) in expected.items():
        r = out[day(i)]
        assert close_to(r["rsv"], rsv) and close_to(r["k"], k)
        assert close_to(r["d"], d) and close_to(r["j"], j)


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_missing_prices_blank_rsv(spark, missing):
    from barsignals.operators.bars import clean_prices

    rows = [(1, 12, 8, 10), (2, 12, 8, 9), (3, 12, missing, 11), (4, 12, 8, 11),
            (5, 12, 8, 11), (6, 12, 8, missing), (7, 12, 8, 12)]
    frame = clean_prices(bars_frame(spark, rows))
    out = by_date(I.with_kdj(frame, n=2, keep_intermediate=True))
    expected = {
        1: (None, None, None, None),
        2: (25, 25, 25, 25),
        3: (None, 25, 25, 25),
        4: (None, 25, 25, 25),
        5: (75, 51.470588, 33.823529, 86.764706),
        6: (None, 51.470588, 39.705882, 75),
        7: (100, 72.268908, 50.560224, 115.686275),
    }
    for i, (rsv, k, d, j) in expected.items():
        r = out[day(i)]
        assert close_to(r["rsv"], rsv) and close_to(r["k"], k), (i, r)
        assert close_to(r["d"], d) and close_to(r["j"], j), (i, r)


def test_ewm_gap_rule(spark):
    values = [None, 0.0, None, 90.0, 30.0]
    data = [(CODE, day(i + 1), 1.0, 1.0, v) for i, v in enumerate(values)]
    frame = spark.createDataFrame(data, "code string, date date, high double, low double, x double")
    out = by_date(I.smooth_series(frame, "x", 3, "y"))
    got = [out[day(i + 1)]["y"] for i in range(5)]
    for g, e in zip(got, [None, 0.0, 0.0, 38.571429, 35.714286]):
        assert close_to(g, e)


def test_steady_rise_is_exactly_100_and_sells(spark):
    frame = bars_frame(spark, [(i, float(c), c - 1.0, float(c)) for i, c in enumerate(range(10, 20), 1)])
    out = by_date(bar_signals(frame))
    for i in (9, 10):
        r = out[day(i)]
        assert r["k"] == 100.0 and r["d"] == 100.0 and r["j"] == 100.0
    assert out[day(10)]["signal"] == "SELL"


def test_steady_fall_is_exactly_0_and_buys(spark):
    frame = bars_frame(spark, [(i, c + 1.0, float(c), float(c)) for i, c in enumerate(range(20, 10, -1), 1)])
    out = by_date(bar_signals(frame))
    for i in (9, 10):
        r = out[day(i)]
        assert r["k"] == 0.0 and r["d"] == 0.0 and r["j"] == 0.0
    assert out[day(10)]["signal"] == "BUY"


def test_all_flat_is_null_and_holds(spark):
    frame = bars_frame(spark, [(i, 10.0, 10.0, 10.0) for i in range(1, 13)])
    out = bar_signals(frame).collect()
    assert all(r["k"] is None and r["j"] is None and r["signal"] == "HOLD" for r in out)


def test_one_row_holds(spark):
    frame = bars_frame(spark, [(1, 11.0, 9.0, 10.0)])
    assert [r["signal"] for r in latest_signals(frame).collect()] == ["HOLD"]


@pytest.mark.parametrize(
    "prev_j, j, expected",
    [
        (5.0, 10.0, "BUY"), (10.0, 10.0, "BUY"), (-20.0, -5.0, "BUY"), (15.0, 10.0, "HOLD"),
        (10.0, 20.0, "HOLD"), (95.0, 90.0, "SELL"), (90.0, 90.0, "SELL"), (85.0, 90.0, "HOLD"),
        (90.0, 80.0, "HOLD"), (None, 10.0, "HOLD"), (None, 90.0, "HOLD"),
    ],
)
def test_signal_rules(spark, prev_j, j, expected):
    df = spark.createDataFrame([(j, prev_j)], "j double, prev_j double")
    assert df.select(S.classify(F.col("j"), F.col("prev_j"))).first()[0] == expected


def test_nan_previous_j_is_cleaned_before_classifying(spark):
    from barsignals.functions.columns import finite_or_null

    df = spark.createDataFrame([(90.0, float("nan"))], "j double, prev_j double")
    prev = finite_or_null("prev_j")
    assert df.select(S.classify(F.col("j"), prev)).first()[0] == "HOLD"


@pytest.mark.parametrize(
    "value, text",
    [(0.125, "0.12"), (0.375, "0.38"), (2.675, "2.67"), (19.999, "20.00"), (-0.001, "-0.00"),
     (104.470203, "104.47"), (1234567.891, "1234567.89")],
)
def test_two_decimal_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "j double")
    assert df.select(S.two_decimals(F.col("j"))).first()[0] == text


def test_message_text(spark):
    df = spark.createDataFrame([("BUY", day(5), 3.14159), ("HOLD", day(5), 50.0)], "signal string, date date, j double")
    got = [r[0] for r in df.select(S.message(F.col("signal"), F.col("date"), F.col("j"))).collect()]
    assert got == ["2024-01-05 J值触底回升：3.14", None]


def test_stocks_do_not_affect_each_other(spark):
    one = basic(spark)
    other = bars_frame(spark, [(i, 50.0 + i, 40.0, 45.0) for i in range(1, 30)], code="600000")
    alone = by_date(I.with_kdj(one))
    together = {r["date"]: r for r in I.with_kdj(one.unionByName(other)).where(F.col("code") == CODE).collect()}
    for d, r in alone.items():
        assert (r["k"], r["d"], r["j"]) == (together[d]["k"], together[d]["d"], together[d]["j"])


def test_parameters_are_checked(spark):
    with pytest.raises(ValueError):
        I.with_kdj(basic(spark), n=0)
    with pytest.raises(ValueError):
        I.with_kdj(basic(spark), m=0)


def test_no_nan_leaks_into_j(spark):
    out = I.with_kdj(basic(spark)).collect()
    assert not any(r["j"] is not None and math.isnan(r["j"]) for r in out)
