"""Removal of passages that repeat anywhere in a corpus, with a count-min prefilter.

A window is a run of ``window`` consecutive words of one document. Every word
covered by a window whose words also start somewhere else is removed, copies
included.

1. Each partition counts its text in a count-min sketch, and the sketches
   merge. A window is counted under the smallest hash among its eight-word
   runs, which all its copies share; so a sketch sees a fraction of the words
   and its counts are never below the window's own.
2. A second pass takes only windows that the sketch counts twice and groups
   them exactly. The sketch overestimates, so no repeat is lost.

The sketch grows with the text up to ``MOST_CELLS``. Beyond that it lets more
unique windows through to the exact step, and results stay the same.

Odd input: null texts and texts shorter than a window lose nothing. Copies of
a row repeat each other, so what they share goes. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals.llm.linkage import whole_groups
from barsignals.llm.word_hashes import (
    Words,
    find_words,
    hash_windows,
    hash_words,
    inner_windows,
    mix,
    small_batches,
    text_slices,
)
from barsignals.llm.work_tables import WorkTables

WINDOW = 35

#: Words in the runs under which windows are counted.
GRAM = 8

SKETCH_ROWS = 2
SEGMENT_BITS = 20

#: Cells of one sketch row at most; merged, a cell is one bit, so two rows take 128 MB.
MOST_CELLS = 1 << 29

SLICE_CHARS = 300_000


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``size`` values."""
    length = 1
    while length * 2 <= size:
        values = pick(values[:-length], values[length:])
        length *= 2
    rest = size - length
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def window_keys(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash among its runs of ``GRAM`` words."""
    gram = min(GRAM, window)
    if len(hashes) < window:
        return np.zeros(0, np.uint64)
    return _sliding(hash_windows(hashes, gram), window - gram + 1, np.minimum)


def counted_runs(hashes: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """Hashes of the runs that are smallest in some window of their text, once per place."""
    gram = min(GRAM, window)
    starts = inner_windows(first, window)
    if not len(starts):
        return np.zeros(0, np.uint64)
    runs, span = hash_windows(hashes, gram), window - gram + 1
    smallest = np.zeros(len(hashes) - window + 1, np.uint64)
    smallest[starts] = window_keys(hashes, window)[starts]
    edge = np.zeros(span - 1, np.uint64)
    best = _sliding(np.concatenate([edge, smallest, edge]), span, np.maximum)
    return runs[best == runs]


def _cells(keys: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each key in each sketch row."""
    mask = np.uint64(cells - 1)
    return [mix(keys + np.uint64(row)) & mask for row in range(SKETCH_ROWS)]


def _count_partition(window: int, cells: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            for part in text_slices(texts, SLICE_CHARS):
                words = find_words(texts[part])
                held.append(counted_runs(hash_words(words), words.first, window))
            if sum(map(len, held)) > 1_000_000:
                yield _segments(np.concatenate(held), cells)
                held = []
        if held:
            yield _segments(np.concatenate(held), cells)

    return count


def _segments(keys: np.ndarray, cells: int) -> pa.RecordBatch:
    """A partition's sketch by segment; a cell's count stops at two."""
    segments, counts = [], []
    for row, found in enumerate(_cells(keys, cells)):
        found, times = np.unique(found, return_counts=True)
        found = np.repeat(found, np.minimum(times, 2))
        segment = (found >> np.uint64(SEGMENT_BITS)).astype(np.int64)
        inside = (found & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.uint32)
        edges = np.flatnonzero(np.diff(segment, prepend=-1))
        segments += [row * (cells >> SEGMENT_BITS) + int(segment[edge]) for edge in edges]
        counts += [part.tobytes() for part in np.split(inside, edges[1:])] if len(edges) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(segments, pa.int64()), pa.array(counts, pa.binary())], ["segment", "cells"]
    )


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in whole_groups(batches, ["segment"]):
        total = np.zeros(1 << SEGMENT_BITS, np.uint8)
        for part in group.column("cells").to_pylist():
            cells, times = np.unique(np.frombuffer(part, np.uint32), return_counts=True)
            total[cells] = np.minimum(total[cells] + times, 2)
        yield pa.RecordBatch.from_arrays(
            [
                group.column("segment").combine_chunks().slice(0, 1),
                pa.array([np.packbits(total > 1, bitorder="little").tobytes()], pa.binary()),
            ],
            ["segment", "repeated"],
        )


def sketch_cells(docs: DataFrame) -> int:
    """Cells per sketch row: a power of two with about ten for each run counted."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MOST_CELLS, 1 << max(SEGMENT_BITS, int(size // 8).bit_length()))


def repeated_cells(docs: DataFrame, window: int, cells: int) -> Broadcast:
    """The merged sketch as bits: which cells were counted at least twice."""
    merged = (
        docs.select("text")
        .mapInArrow(_count_partition(window, cells), "segment long, cells binary")
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(_merge_segments, "segment long, repeated binary")
    )
    bits = np.zeros(SKETCH_ROWS * cells // 8, np.uint8)
    for row in merged.toLocalIterator():
        begin = row["segment"] << (SEGMENT_BITS - 3)
        bits[begin : begin + (1 << (SEGMENT_BITS - 3))] = np.frombuffer(row["repeated"], np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bits)


def _estimated_repeats(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    cells = len(bits) * 8 // SKETCH_ROWS
    repeated = np.ones(len(keys), bool)
    for row, cell in enumerate(_cells(keys, cells)):
        byte = bits[(cell >> np.uint64(3)).astype(np.int64) + row * cells // 8]
        repeated &= (byte >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return repeated


def _candidates(window: int, sketch: Broadcast):
    """Windows that the sketch counts twice, as 96-bit hashes with their places.

    Windows that repeat within a batch are known repeats. One row with the
    start -1 tells the other batches of each.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in small_batches(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            texts = batch.column("text").to_pylist()
            for part in text_slices(texts, SLICE_CHARS):
                words = find_words(texts[part])
                hashes = hash_words(words)
                starts = inner_windows(words.first, window)
                starts = starts[_estimated_repeats(window_keys(hashes, window)[starts], bits)]
                if len(starts):
                    yield _places(ids[part], words, hashes, starts, window)

    return find


def _places(
    ids: np.ndarray, words: Words, hashes: np.ndarray, starts: np.ndarray, window: int
) -> pa.RecordBatch:
    one = hash_windows(hashes, window)[starts]
    two = hash_windows(mix(hashes + np.uint64(1)), window)[starts]
    _, lead, code, times = np.unique(
        one, return_index=True, return_inverse=True, return_counts=True
    )
    known = (times > 1)[code]
    text = np.searchsorted(words.first, starts, side="right") - 1
    telling = lead[times > 1]
    # A known repeat needs no partner: each gets a hash of its own place, twice, off the hot key.
    own = np.flatnonzero(known & _ends_or_steps(starts, known, window))
    place = mix(starts[own].astype(np.uint64) + one[own])
    open_ = ~known
    begin = starts - words.first[text]
    told = np.full(len(own) + len(telling), -1)
    columns = {
        "hash_a": np.concatenate([one[open_], place, place, one[telling]]).view(np.int64),
        "hash_b": np.concatenate([two[open_], two[own], two[own], two[telling]])
        .astype(np.uint32)
        .view(np.int32),
        "doc_id": ids[np.concatenate([text[open_], text[own], text[own], text[telling]])],
        "start": np.concatenate([begin[open_], begin[own], told]).astype(np.int32),
    }
    return pa.RecordBatch.from_pydict({name: pa.array(x) for name, x in columns.items()})


def _ends_or_steps(starts: np.ndarray, known: np.ndarray, window: int) -> np.ndarray:
    """Of each run of known windows, every ``window``-th and the last: they cover the same words."""
    follows = np.zeros(len(starts), bool)
    follows[1:] = known[:-1] & known[1:] & (starts[1:] == starts[:-1] + 1)
    index = np.arange(len(starts))
    run_start = np.maximum.accumulate(np.where(follows, 0, index))
    last = np.append(~follows[1:], True)
    return ((index - run_start) % window == 0) | last


def repeated_windows(docs: DataFrame, window: int, sketch: Broadcast) -> DataFrame:
    """(doc_id, starts): where windows begin whose words also begin elsewhere."""
    places = docs.select("doc_id", "text").mapInArrow(
        _candidates(window, sketch),
        "hash_a long, hash_b int, doc_id long, start int",
    )
    same = Window.partitionBy("hash_a", "hash_b")
    return (
        places.withColumn("places", F.count("*").over(same))
        .where("start >= 0 and places > 1")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
    )


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, starts = batch.column("text").to_pylist(), batch.column("starts")
            counts, removed, kept = [], [], []
            for i, text in enumerate(texts):
                words = find_words([text])
                covered = np.zeros(len(words.begin) + 1, np.int32)
                if starts[i].is_valid:
                    begin = np.unique(starts[i].values.to_numpy())
                    covered[begin] += 1
                    covered[begin + window] -= 1
                gone = np.cumsum(covered[:-1]) > 0
                counts.append(len(gone))
                removed.append(int(gone.sum()))
                kept.append(_without(text, words, gone) if gone.any() else text)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return cut


def _without(text: str, words: Words, gone: np.ndarray) -> str:
    """The text without some words, each cut with the white space after it."""
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    places = np.append(words.begin, len(words.data) - 1)[edges]
    ends = [0, *places.tolist(), len(words.data) - 1]
    pieces = (words.data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))
    return b"".join(pieces).decode("utf-8", "surrogatepass")


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text) without repeated passages: doc_id, n_words, n_removed, text.

    The white space around kept words stays as it was.
    """
    with WorkTables(spark, "repeats") as work:
        sketch = repeated_cells(docs, window, sketch_cells(docs))
        repeats = work.keep(repeated_windows(docs, window, sketch))
        sketch.destroy()
    return (
        docs.select("doc_id", "text")
        .join(repeats, "doc_id", "left")
        .mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, text string")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``remove_repeats`` leaves of every document, as a digest of the kept words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(spark, docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )
