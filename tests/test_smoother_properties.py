"""Properties of the recursive smoother kernel, against a plain scalar loop."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barsignals.operators import smoother
from barsignals.streaming import kernel

values = st.one_of(st.none(), st.floats(-50, 150, allow_nan=False), st.sampled_from([0.0, 100.0]))
series = st.lists(values, min_size=0, max_size=40)


def scalar_smooth(xs, m):
    y, w, out = np.nan, 1.0, []
    a = 1.0 / m
    for x in xs:
        x = np.nan if x is None else x
        y, w = kernel._smooth(y, w, x, a)
        out.append(y)
    return out


def same(a, b):
    return all((np.isnan(p) and np.isnan(q)) or p == q for p, q in zip(a, b)) and len(a) == len(b)


@settings(max_examples=200, deadline=None)
@given(st.lists(series, min_size=1, max_size=6), st.integers(1, 6))
def test_lockstep_equals_scalar_loop(groups, m):
    flat = np.array([np.nan if v is None else v for g in groups for v in g], dtype=float)
    lengths = np.array([len(g) for g in groups if g], dtype=np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64) if len(lengths) else lengths
    got = smoother.ewm_lockstep(flat, starts, lengths, m)
    want = [v for g in groups if g for v in scalar_smooth(g, m)]
    assert same(list(got), want)


@settings(max_examples=100, deadline=None)
@given(st.lists(series.filter(len), min_size=1, max_size=5), st.integers(1, 7))
def test_batch_boundaries_do_not_matter(groups, cut):
    codes = [f"{i:06d}" for i, g in enumerate(groups) for _ in g]
    xs = [v for g in groups for v in g]
    table = pa.table({"code": codes, "x": pa.array(xs, type=pa.float64())})
    spec = [smoother.SmoothSpec("x", 3, "k", "d", "j", "prev_j")]
    whole = smoother.smooth_table(table, "code", spec)
    old_chunk = smoother.CHUNK_ROWS
    smoother.CHUNK_ROWS = cut
    try:
        pieces = pa.Table.from_batches(
            list(smoother.smooth_partition(iter(table.to_batches(max_chunksize=cut)), "code", spec))
        )
    finally:
        smoother.CHUNK_ROWS = old_chunk
    for col in ("k", "d", "j", "prev_j"):
        a = whole.column(col).to_pylist()
        b = pieces.column(col).to_pylist()
        assert [None if v is None else v for v in a] == [None if v is None else v for v in b]


def test_gap_example():
    assert np.allclose(scalar_smooth([None, 0.0, None, 90.0, 30.0], 3)[1:], [0, 0, 38.571429, 35.714286])


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.floats(1, 100, allow_nan=False)), min_size=1, max_size=30),
    st.integers(1, 29),
)
def test_stream_state_split_anywhere_equals_one_pass(closes, split):
    import datetime as dt

    import pandas as pd

    rows = pd.DataFrame(
        {
            "date": [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(len(closes))],
            "fetched_at": pd.to_datetime(["2024-03-01"] * len(closes)),
            "high": [None if c is None else c + 1 for c in closes],
            "low": [None if c is None else c - 1 for c in closes],
            "close": closes,
        }
    )
    one, _ = kernel.advance(rows, None, None, 3, 3)
    cut = min(split, len(rows))
    first, state = kernel.advance(rows.iloc[:cut], None, None, 3, 3)
    second, _ = kernel.advance(rows.iloc[cut:], state, None, 3, 3)
    both = pd.concat([first, second], ignore_index=True)
    for col in ("k", "d", "j", "prev_j"):
        assert same(list(one[col]), list(both[col]))


def test_stream_rows_in_any_order_are_taken_by_fetch_and_date():
    import datetime as dt

    import pandas as pd

    days = [dt.date(2024, 1, day) for day in (1, 2, 3, 4, 2, 5)]  # the second 2 January comes later
    rows = pd.DataFrame(
        {
            "date": days,
            "fetched_at": pd.to_datetime(["2024-03-01"] * 4 + ["2024-03-02"] * 2),
            "high": [3.0, 4.0, 5.0, 6.0, 9.0, 7.0],
            "low": [1.0, 2.0, 2.0, 3.0, 8.0, 4.0],
            "close": [2.0, 3.0, 4.0, 5.0, 8.5, 5.0],
        }
    )
    scored, state = kernel.advance(rows, None, None, 3, 3)
    assert scored["accepted"].tolist() == [True, True, True, True, False, True]
    mixed, same_state = kernel.advance(rows.iloc[[5, 2, 4, 0, 3, 1]], None, None, 3, 3)
    pd.testing.assert_frame_equal(mixed, scored)
    assert same_state == state
    assert state[0] == dt.date(2024, 1, 5)


def test_stocks_scored_together_equal_each_alone():
    import datetime as dt

    import pandas as pd

    def fetched(symbol, start, closes):
        days = [dt.date(2024, 1, 1) + dt.timedelta(days=start + i) for i in range(len(closes))]
        frame = pd.DataFrame({"symbol": symbol, "date": days, "close": closes})
        frame["fetched_at"] = pd.Timestamp("2024-03-01")
        return frame.assign(high=frame["close"] + 1, low=frame["close"] - 2)

    # Made up for the test: the second batch repeats bars of two stocks and brings a new one.
    batches = [
        pd.concat([fetched("sh1", 0, [5.0, 6, 7, 3]), fetched("sz2", 3, [9.0])]),
        pd.concat([fetched("sz3", 0, [1.0, 2]), fetched("sz2", 2, [9.0, 9, 4, 5]), fetched("sh1", 1, [6.0, 7, 8])]),
    ]
    symbols = ["sz2", "sh1", "sz3"]
    together = [kernel.fresh_state(None)] * 3
    alone = dict.fromkeys(symbols)
    for rows in batches:
        stock = np.array([symbols.index(symbol) for symbol in rows["symbol"]])
        scored, together = kernel.advance_stocks(rows, stock, together, 3, 3)
        for i, symbol in enumerate(symbols):
            own = rows[rows["symbol"] == symbol]
            if len(own):
                want, alone[symbol] = kernel.advance(own, alone[symbol], None, 3, 3)
                got = scored[scored["symbol"] == symbol].reset_index(drop=True)
                pd.testing.assert_frame_equal(got, want)
                assert together[i] == alone[symbol]
