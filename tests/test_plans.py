"""Physical plan checks: shuffles, pushed filters and pruned columns."""

from __future__ import annotations

import datetime as dt
import re

from barsignals.plans import market


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def exchanges(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", text, flags=re.M))


def test_kdj_shuffles_twice_with_map_side_combine(spark, sf001):
    text = formatted(market.kdj(spark, sf001))
    # One shuffle picks the latest version of each bar (after a partial
    # aggregate that collapses re-fetched copies), one groups bars by stock.
    assert exchanges(text) == 2, text
    assert "partial_max_by" in text


def test_range_scan_pushes_symbol_and_dates_to_parquet(spark, sf001):
    df = market.bar_range_scan(spark, sf001, "sh600100", dt.date(2024, 1, 1), dt.date(2024, 3, 1))
    text = formatted(df)
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    assert "EqualTo(symbol,sh600100)" in pushed
    assert "GreaterThanOrEqual(date,2024-01-01)" in pushed
    assert "LessThanOrEqual(date,2024-03-01)" in pushed


def test_rolling_low_reads_only_needed_columns(spark, sf001):
    text = formatted(market.rolling_low(spark, sf001))
    schema = re.search(r"ReadSchema: struct<(.*)>", text).group(1)
    assert "low" in schema and "volume" not in schema and "amount" not in schema


def test_latest_signal_adds_no_shuffle_after_the_smoother(spark, sf001):
    text = formatted(market.latest_signal(spark, sf001))
    assert exchanges(text) == 2, text


def test_follow_through_look_ahead_adds_no_shuffle(spark, sf001):
    text = formatted(market.signal_follow_through(spark, sf001))
    assert exchanges(text) == 2, text
