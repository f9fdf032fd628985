"""Recursive exponential smoother, run on Arrow batches of code-sorted rows.

Each output depends on the previous output, which no window frame can
express, so this is the one step that leaves the JVM. The caller hash
partitions rows by stock code and sorts them by (code, date); this module
then walks every partition once.

Within a chunk of rows all stocks advance in lockstep: step ``p`` updates
the ``p``-th bar of every stock at once with vectorised numpy operations,
so the Python loop runs once per bar *position* (bounded by the trading
calendar), not once per row. Each stock still sees exactly the scalar
operations of the sequential definition, in the same order, so results are
bit-identical to a row-by-row loop.

The update rule for input ``x`` with state ``y`` (initially missing) and
weight ``w`` (initially 1), ``a = 1/m``:

* ``y`` missing: ``y = x``
* ``x`` missing: ``w = w * (1 - a)``, ``y`` carries forward
* ``x == y``: ``w = 1``
* otherwise: ``w = w * (1 - a)``; ``y = (w*y + a*x) / (w + a)``; ``w = 1``

This module imports nothing from the rest of the package so that Spark can
ship its functions to Python workers by value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows buffered per lockstep pass. Larger chunks vectorise better; memory per
# Python worker stays around a few tens of megabytes.
CHUNK_ROWS = 1 << 18


@dataclass(frozen=True)
class SmoothSpec:
    """One K/D/J computation: smooth ``source`` into ``k``, ``k`` into ``d``.

    ``prev_j`` (optional) receives the J of the stock's preceding row and
    ``weight`` (optional) the weight of K after each row. ``before`` (optional)
    names the columns that hold K, its weight and D ahead of a stock's first
    row, so that a series continues where it stopped. D needs no stored weight:
    once it has a value K always has one too, which keeps its weight at 1.
    """

    source: str
    m: int
    k: str
    d: str
    j: str
    prev_j: str | None = None
    weight: str | None = None
    before: tuple[str, str, str] | None = None

    def outputs(self) -> list[str]:
        """Names of the columns this computation appends, in order."""
        return [name for name in (self.k, self.d, self.j, self.prev_j, self.weight) if name]


def _group_bounds(codes: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and lengths of runs of equal codes in a sorted column."""
    n = len(codes)
    if n == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    if isinstance(codes, pa.ChunkedArray):
        codes = codes.combine_chunks()
    changed = pc.not_equal(codes[1:], codes[:-1]).to_numpy(zero_copy_only=False)
    starts = np.concatenate(([0], np.flatnonzero(changed) + 1)).astype(np.int64)
    lengths = np.diff(np.append(starts, n))
    return starts, lengths


def _lockstep_order(starts: np.ndarray, lengths: np.ndarray):
    """Groups ordered longest first, and how many are alive at each step."""
    order = np.argsort(-lengths, kind="stable")
    s_sorted = starts[order]
    l_sorted = lengths[order]
    max_len = int(l_sorted[0]) if len(l_sorted) else 0
    # alive[p] = number of groups whose length exceeds p
    alive = np.searchsorted(-l_sorted, -np.arange(max_len), side="left")
    return order, s_sorted, alive


def ewm_lockstep(
    x: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    m: int,
    before: tuple[np.ndarray, np.ndarray] | None = None,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Smooth ``x`` (NaN = missing) independently within each group.

    ``before`` holds each group's value and weight ahead of its first row;
    ``weights``, when given, is filled with the weight after each row.
    """
    out = np.full(len(x), np.nan)
    if len(x) == 0:
        return out
    a = 1.0 / m
    keep = 1.0 - a
    order, s_sorted, alive = _lockstep_order(starts, lengths)
    if before is None:
        y, w = np.full(len(order), np.nan), np.ones(len(order))
    else:
        y, w = before[0][order], before[1][order]
    with np.errstate(invalid="ignore"):
        for p, na in enumerate(alive):
            idx = s_sorted[:na] + p
            xv = x[idx]
            yv = y[:na]
            wv = w[:na]
            y_missing = np.isnan(yv)
            x_missing = np.isnan(xv)
            decayed = wv * keep
            blended = (decayed * yv + a * xv) / (decayed + a)
            hold = x_missing | (xv == yv)
            new_y = np.where(y_missing, xv, np.where(hold, yv, blended))
            new_w = np.where(y_missing, wv, np.where(x_missing, decayed, 1.0))
            y[:na] = new_y
            w[:na] = new_w
            out[idx] = new_y
            if weights is not None:
                weights[idx] = new_w
    return out


def previous_in_group(v: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Value of the preceding row of the same group; NaN on a group's first row."""
    prev = np.empty_like(v)
    if len(v) == 0:
        return prev
    prev[0] = np.nan
    prev[1:] = v[:-1]
    prev[starts] = np.nan
    return prev


def _as_float(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)


def _nullable(v: np.ndarray) -> pa.Array:
    return pa.array(v, type=pa.float64(), mask=np.isnan(v))


def smooth_table(table: pa.Table, code_col: str, specs: list[SmoothSpec]) -> pa.Table:
    """Append each computation's columns to a (code, date)-sorted table."""
    starts, lengths = _group_bounds(table.column(code_col))
    for spec in specs:
        src = _as_float(table.column(spec.source))
        k_before = d_before = None
        if spec.before:
            k0, w0, d0 = (_as_float(table.column(c))[starts] for c in spec.before)
            k_before = k0, np.where(np.isnan(w0), 1.0, w0)
            d_before = d0, np.ones(len(starts))
        weights = np.ones(len(src)) if spec.weight else None
        k = ewm_lockstep(src, starts, lengths, spec.m, k_before, weights)
        d = ewm_lockstep(k, starts, lengths, spec.m, d_before)
        j = 3.0 * k - 2.0 * d
        table = table.append_column(spec.k, _nullable(k))
        table = table.append_column(spec.d, _nullable(d))
        table = table.append_column(spec.j, _nullable(j))
        if spec.prev_j is not None:
            prev_j = previous_in_group(j, starts)
            if spec.before:
                prev_j[starts] = 3.0 * k0 - 2.0 * d0
            table = table.append_column(spec.prev_j, _nullable(prev_j))
        if spec.weight is not None:
            table = table.append_column(spec.weight, _nullable(weights))
    return table


def _trailing_run_start(codes: pa.ChunkedArray) -> int:
    """Offset where the run of the table's last code begins."""
    starts, _ = _group_bounds(codes)
    return int(starts[-1]) if len(starts) else 0


def smooth_partition(
    batches: Iterator[pa.RecordBatch], code_col: str, specs: list[SmoothSpec]
) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: smooth a partition of rows sorted by (code, date).

    Batches are buffered into chunks; the last stock of a chunk may continue
    in the next batch, so its rows are held back and processed with the next
    chunk. Every stock is therefore processed whole and exactly once.
    """
    held: list[pa.RecordBatch] = []
    held_rows = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        held_rows += batch.num_rows
        if held_rows < CHUNK_ROWS:
            continue
        table = pa.Table.from_batches(held)
        cut = _trailing_run_start(table.column(code_col))
        if cut == 0:
            # One stock fills the whole chunk; keep gathering its rows.
            continue
        yield from smooth_table(table.slice(0, cut), code_col, specs).to_batches()
        rest = table.slice(cut)
        held = rest.to_batches()
        held_rows = rest.num_rows
    if held_rows:
        table = pa.Table.from_batches(held)
        yield from smooth_table(table, code_col, specs).to_batches()
