"""State machine for streamed feed rows of many symbols (pandas, no Spark imports).

A streamed row is *accepted* when its date is later than every date already
accepted for its symbol; rows are taken in fetch order and, within one
fetch, in date order, so a repeated, restated or late bar is rejected. For
accepted bars the state also carries what K, D and J need to continue: the
last ``n - 1`` highs and lows, the two smoother values and their weights, and
the last J.

This module imports nothing from the rest of the package so that Spark can
ship it to Python workers by value.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd

# A symbol's state, in order: accepted-date mark, last n - 1 lows and highs,
# K and its weight, D and its weight, last J. Spark's schema for it is
# ``STATE_SCHEMA`` in the stream module.

#: A missing date as a number.
NO_DAY = np.iinfo(np.int64).min


def _nan(v: float | None) -> float:
    return math.nan if v is None else v


def _nullable(values: list[float]) -> list[float | None]:
    return [None if math.isnan(x) else x for x in values]


def _smooth(y: float, w: float, x: float, a: float) -> tuple[float, float]:
    """One step of the recursive smoother; NaN is a missing value."""
    keep = 1.0 - a
    if math.isnan(y):
        return x, w
    if math.isnan(x):
        return y, w * keep
    if x == y:
        return y, 1.0
    decayed = w * keep
    return (decayed * y + a * x) / (decayed + a), 1.0


def _in_line(
    kept: list[list], values: np.ndarray, places: np.ndarray, first: np.ndarray, held: int
) -> np.ndarray:
    """All stocks' new ``values`` at their ``places``, each stock's last ``held`` earlier ones before them.

    NaN stands for earlier ones that do not exist.
    """
    line = np.full(len(values) + held * len(kept), np.nan)
    line[places] = values
    for begin, earlier in zip(places[first], kept, strict=True):
        line[begin - len(earlier) : begin] = earlier
    return line


def _rsv(low_n: np.ndarray, high_n: np.ndarray, close: np.ndarray) -> np.ndarray:
    """Where each close sits in its rolling range, times 100; NaN if a value is missing or the range is zero."""
    return (close - low_n) / np.where(high_n == low_n, np.nan, high_n - low_n) * 100.0


def _accepted(days: np.ndarray, stock: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which rows, in order by stock, have a later day than their stock's mark and all its rows before."""
    known = np.concatenate((days[days > NO_DAY], marks[marks > NO_DAY]))
    if not len(known):
        return np.zeros(len(days), bool)
    first = known.min() - 1
    begin = stock * (known.max() - first + 1)
    # Days on one line, each stock's after all those of the stock before.
    place = begin + np.maximum(days, first) - first
    before = begin + np.maximum(marks[stock], first) - first
    before[1:] = np.maximum(before[1:], np.maximum.accumulate(place)[:-1])
    return place > before


def fresh_state(seed_mark: dt.date | None) -> tuple:
    """The state of a stock without accepted bars; only dates after ``seed_mark`` count."""
    return seed_mark, [], [], None, 1.0, None, 1.0, None


def advance_stocks(
    rows: pd.DataFrame, stock: np.ndarray, states: list[tuple], n: int, m: int
) -> tuple[pd.DataFrame, list[tuple]]:
    """Accept and score the rows of many stocks that one micro-batch brings.

    ``stock`` tells for each row which of ``states`` is its stock's. Returns the rows in
    order by stock, fetch and date, with ``accepted``, ``k``, ``d``, ``j`` and ``prev_j``
    added, and the new states.

    A batch brings few rows of each stock, so all stocks' columns are handled as one
    array each; only the smoothing goes from bar to bar.
    """
    columns = {name: rows[name].array for name in rows.columns}
    days = columns["date"].to_numpy().astype("datetime64[D]")
    order = np.lexsort((days, columns["fetched_at"].to_numpy(), stock))
    columns = {name: values.take(order) for name, values in columns.items()}
    days, stock = days[order].astype(np.int64), stock[order]
    marks = np.array([state[0] for state in states], "datetime64[D]").astype(np.int64)
    accepted = _accepted(days, stock, marks)

    high, low, close = (
        columns[c].to_numpy(dtype=float, na_value=np.nan)[accepted] for c in ("high", "low", "close")
    )
    gaining, first, counts = np.unique(stock[accepted], return_index=True, return_counts=True)
    held = n - 1
    places = np.arange(len(close)) + held * (np.repeat(np.arange(len(gaining)), counts) + 1)
    lines = [
        _in_line([states[i][field] for i in gaining], values, places, first, held)
        for field, values in ((1, low), (2, high))
    ]
    low_n, high_n = (
        pick(np.lib.stride_tricks.sliding_window_view(line, n), axis=1)[places - held]
        if len(places)
        else line
        for pick, line in zip((np.min, np.max), lines)
    )
    rsv = _rsv(low_n, high_n, close).tolist()

    a = 1.0 / m
    scored, new_days, states = [], days[accepted].astype("datetime64[D]"), list(states)
    for number, begin, end in zip(gaining.tolist(), first.tolist(), (first + counts).tolist()):
        k, wk, d, wd, last_j = map(_nan, states[number][3:])
        for value in rsv[begin:end]:
            k, wk = _smooth(k, wk, value, a)
            d, wd = _smooth(d, wd, k, a)
            j = 3.0 * k - 2.0 * d
            scored.append((k, d, j, last_j))
            last_j = j
        stop = places[end - 1] + 1
        ranges = [_nullable(line[stop - held : stop].tolist()) for line in lines]
        states[number] = (new_days[end - 1].item(), *ranges, *_nullable([k, wk, d, wd, last_j]))
    scores = np.full((len(rows), 4), np.nan)
    if scored:
        scores[accepted] = scored
    columns |= {"accepted": accepted, **dict(zip(("k", "d", "j", "prev_j"), scores.T))}
    return pd.DataFrame(columns, copy=False), states


def advance(
    rows: pd.DataFrame, state: tuple | None, seed_mark: dt.date | None, n: int, m: int
) -> tuple[pd.DataFrame, tuple]:
    """``advance_stocks`` for the rows and the state of one stock."""
    one = [fresh_state(seed_mark) if state is None else state]
    scored, (new_state,) = advance_stocks(rows, np.zeros(len(rows), np.int64), one, n, m)
    return scored, new_state


def run_group(
    key: tuple, frames: Iterator[pd.DataFrame], state, n: int, m: int, columns: list[str]
) -> Iterator[pd.DataFrame]:
    """applyInPandasWithState body for a group of symbols."""
    frames = list(frames)
    rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    if rows.empty:
        return
    stock, symbols = pd.factorize(rows["symbol"], use_na_sentinel=False)
    symbols = [None if pd.isna(symbol) else symbol for symbol in symbols]
    seeded = rows[rows["seed_mark"].notna()].drop_duplicates("symbol")
    seeds = dict(zip(seeded["symbol"], seeded["seed_mark"]))
    known = {symbol: tuple(values) for symbol, *values in state.get[0]} if state.exists else {}
    states = [known.get(symbol) or fresh_state(seeds.get(symbol)) for symbol in symbols]
    scored, states = advance_stocks(rows, stock, states, n, m)
    known |= zip(symbols, states)
    state.update(([(symbol, *values) for symbol, values in known.items()],))
    yield scored[columns]
