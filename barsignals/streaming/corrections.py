"""Signals that late and restated bars add, change or withdraw, as they stream in.

No row is rejected. Each symbol's state holds its bars as last fetched, as many as there
are trading days. Fetches are taken in order, and each is compared with what was known
before it, so the split into micro-batches changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupStateTimeout

from barsignals.functions import signals as S
from barsignals.operators import known_bars
from barsignals.operators.bars import clean_prices
from barsignals.operators.indicators import DEFAULT_M, DEFAULT_N
from barsignals.streaming.feed_stream import read_feed_stream, run_append

cloudpickle.register_pickle_by_value(known_bars)

PRICES = ["high", "low", "close"]
CORRECTIONS = "symbol string, date date, fetched_at timestamp_ntz, old_signal string, signal string, j double"
STATE = "dates array<date>, high array<double>, low array<double>, close array<double>"

RULE = known_bars.SignalRule(S.BUY, S.SELL, S.HOLD, S.OVERSOLD, S.OVERBOUGHT)


def signal_corrections(stream: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M) -> DataFrame:
    """One row for each bar and fetch that changed the bar's signal; a new bar was on HOLD."""
    columns, rule = ["symbol", "date", "fetched_at", "old_signal", "signal", "j"], RULE
    prices = PRICES

    def step(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        known = known_bars.KnownBars(n, m)
        if state.exists:
            dates, *values = state.get
            known.dates, known.bars = list(dates), list(zip(*values, strict=True))
        rows = pd.concat(list(frames), ignore_index=True).dropna(subset="fetched_at")
        rows = rows.sort_values("fetched_at", kind="stable")
        values = rows[prices].astype(object).where(rows[prices].notna(), None)
        bars = zip(rows["fetched_at"], rows["date"], values.itertuples(index=False, name=None), strict=True)
        found = []
        for fetched_at, together in groupby(bars, itemgetter(0)):
            changes = known_bars.corrections(known, [bar[1:] for bar in together], rule)
            found += [(key[0], date, fetched_at, *change) for date, *change in changes]
        state.update((known.dates, *map(list, zip(*known.bars, strict=True))))
        yield pd.DataFrame(found, columns=columns).astype({"j": "float64"})

    rows = clean_prices(stream.select("symbol", "date", "fetched_at", *PRICES))
    return rows.groupBy("symbol").applyInPandasWithState(
        step, CORRECTIONS, STATE, "append", GroupStateTimeout.NoTimeout
    )


def stream_corrections(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Corrections from landed feed files, appended once each to ``out_dir/corrections``."""
    found = signal_corrections(read_feed_stream(spark, source_dir))
    run_append(found, f"{out_dir}/corrections", f"{out_dir}/checkpoint")
    return spark.read.schema(found.schema).parquet(f"{out_dir}/corrections")
