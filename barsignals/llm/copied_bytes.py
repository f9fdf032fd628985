"""Removal of byte strings that an earlier document already holds, found in sorted suffixes.

A window is ``window`` consecutive bytes of one document. Every byte covered by a window
that also stands in a document with a smaller id is removed; windows are judged on the
input, not on what is left.

1. Each window is dealt out by its anchor, the run of ``GRAM`` bytes with the smallest hash
   in it, so that equal windows meet. A piece is all of a document's windows on one anchor.
   Only anchors that two documents hold go on.
2. The distinct pieces of a bucket of anchors form a collection. ``SuffixColumns`` sorts all
   of its suffixes column by column. Neighbours that share ``window`` bytes hold the same
   window, and the smallest id among them tells which documents lose it. A piece that is
   alone on its anchor stays out of the collection, as no other can hold its windows.

A passage in a third of all documents meets once for each batch of documents, since later
copies within a batch are settled there. Anchors on which very many differing pieces meet
are dealt out again, window by window.

Odd input: a null text has no bytes. A null id counts as the smallest. Rows with one id do
not count against each other, so repeated rows all stay. Extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.linkage import whole_groups
from barsignals.llm.suffix_columns import SuffixColumns
from barsignals.llm.word_hashes import inner_windows, mix, small_batches, text_slices
from barsignals.llm.work_tables import WorkTables, shuffle_files_freed

WINDOW = 50

#: Bytes of an anchor: 24 for windows of 48 bytes or more, else 8.
GRAM = 24

SLICE_BYTES = 200_000

#: Text for each bucket of anchors, and for each bucket of documents.
BUCKET_BYTES = 8 << 20

#: Pieces, and bytes of them, that a task holds before it deals them out.
HELD_PIECES, HELD_BYTES = 1_000_000, 16 << 20

#: An anchor with more pieces than this is dealt out window by window.
CROWD = 200_000

NO_ID = -(1 << 63)

Columns = dict[str, np.ndarray]

TEXT = {"doc": "<i8", "key": "<i4"}
PIECES = TEXT | {"anchor": "<u4", "start": "<u4", "windows": "<u2"}
SHARED = TEXT | {"anchor": "<u8", "start": "<u4", "windows": "<u2"}
PLACES = TEXT | {"start": "<u4", "piece": "<u4"}
REMOVED = TEXT | {"start": "<u4", "windows": "<u4"}


def _schema(kinds: dict[str, str], *more: str) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in (*kinds, *more))])


def _join(parts: list[Columns]) -> Columns:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _pick(columns: Columns, which: np.ndarray) -> Columns:
    return {name: values[which] for name, values in columns.items()}


def _dealt(bucket: np.ndarray, columns: Columns, kinds: dict[str, str]) -> pa.RecordBatch:
    """One row for each bucket, with its part of each column as bytes."""
    order = np.lexsort((columns["doc"], bucket))
    bucket = bucket[order]
    edges = np.flatnonzero(np.diff(bucket, prepend=-2)) if len(bucket) else order
    ends = np.append(edges[1:], len(bucket))
    packed = [pa.array(bucket[edges].astype(np.int64))]
    for name, kind in kinds.items():
        values = columns[name][order].astype(kind)
        parts = [values[a:b].tobytes() for a, b in zip(edges, ends, strict=len(edges) > 0)]
        packed.append(pa.array(parts, pa.binary()))
    return pa.RecordBatch.from_arrays(packed, ["bucket", *kinds])


def _met(group: pa.Table, kinds: dict[str, str]) -> Columns:
    """The columns of all rows of a bucket."""
    return {
        name: np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
        for name, kind in kinds.items()
    }


def _shard(columns: Columns, shards: int) -> np.ndarray:
    mixed = mix((columns["doc"] ^ columns["key"]).view(np.uint64))
    return (mixed % np.uint64(shards)).astype(np.int64)


def find_pieces(texts: list[bytes], window: int, buckets: int) -> Columns:
    """Each run of windows with one anchor: its text's number, start, windows and anchor.

    An anchor is its bucket in the upper half of a number, and a hash in the lower half.
    """
    data = b"".join([*texts, bytes(GRAM)])
    eights = np.empty(len(data) - 7, np.uint64)
    for shift in range(8):
        eights[shift::8] = np.frombuffer(data, "<u8", (len(data) - shift) // 8, shift)
    gram = GRAM if window >= 2 * GRAM else 8
    hashes = mix(eights)
    for more in range(8, gram, 8):
        hashes = mix(hashes[:-8] + eights[more:])
    first = np.cumsum([0, *map(len, texts)])
    starts = inner_windows(first, window)
    low = np.uint64(0xFFFFFFFF)
    least, length, span = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1, window - gram + 1
    while length < span:
        step = min(length, span - length)
        least = np.minimum(least[:-step], least[step:])
        length += step
    lead = (least[starts] & low).astype(np.int64)
    edges = np.flatnonzero((np.diff(lead, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    found = hashes[lead[edges]]
    text = np.searchsorted(first, starts[edges], side="right") - 1
    return {
        "text": text,
        "start": starts[edges] - first[text],
        "windows": np.diff(np.append(edges, len(starts))),
        "anchor": ((found >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (found & low),
    }


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys begins."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _ask(window: int, buckets: int):
    """Deals out each document's pieces by anchor.

    Pieces whose anchor two documents of a batch hold need no answer, and go to the
    bucket -1 - n. One row without windows tells the anchor's bucket how many those were.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in small_batches(batches):
            ids, keys = (batch.column(name).to_numpy() for name in ("doc", "key"))
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            for part in text_slices(texts, SLICE_BYTES):
                found = find_pieces(texts[part], window, buckets)
                text = found.pop("text")
                held.append({"doc": ids[part][text], "key": keys[part][text], **found})
                size += len(text)
            if size > HELD_PIECES:
                yield settle(_join(held))
                held, size = [], 0
        if size:
            yield settle(_join(held))

    def settle(pieces: Columns) -> pa.RecordBatch:
        pieces = _pick(pieces, np.argsort(pieces["anchor"], kind="stable"))
        doc, anchor = pieces["doc"], pieces["anchor"]
        edges = _runs(anchor)
        counts = np.diff(np.append(edges, len(doc)))
        shared = np.minimum.reduceat(doc, edges) < np.maximum.reduceat(doc, edges)
        telling = _pick(pieces, edges[shared])
        telling |= {"start": counts[shared], "windows": np.zeros(shared.sum(), np.int64)}
        bucket = (anchor >> np.uint64(32)).astype(np.int64)
        known = np.repeat(shared, counts)
        sent = _join([pieces, telling])
        return _dealt(
            np.concatenate([np.where(known, -1 - bucket, bucket), bucket[edges[shared]]]), sent, PIECES
        )

    return ask


def _answer(shards: int, crowd: int):
    """Pieces on anchors that two documents hold, dealt out by document; crowded anchors go to -1."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["bucket"]):
            pieces, bucket = _met(group, PIECES), group.column("bucket")[0].as_py()
            anchor = pieces["anchor"].astype(np.uint64)
            pieces["anchor"] = anchor | np.uint64((bucket if bucket >= 0 else -1 - bucket) << 32)
            shard = _shard(pieces, shards)
            if bucket >= 0:
                pieces = _pick(pieces, np.argsort(anchor, kind="stable"))
                edges = _runs(pieces["anchor"])
                doc, told = pieces["doc"], pieces["windows"] == 0
                shared = np.minimum.reduceat(doc, edges) < np.maximum.reduceat(doc, edges)
                shared |= np.logical_or.reduceat(told, edges)
                weight = np.where(told, pieces["start"], 1).astype(np.int64)
                crowded = _pick(pieces, edges[np.add.reduceat(weight, edges) > crowd])
                pieces = _pick(pieces, np.repeat(shared, np.diff(np.append(edges, len(doc)))) & ~told)
                shard = np.append(_shard(pieces, shards), np.full(len(crowded["doc"]), -1))
                pieces = _join([pieces, crowded])
            yield _dealt(shard, pieces, SHARED)

    return answer


def _by_text(kinds: dict[str, str]):
    """One row for each text, with all that buckets sent for it."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["bucket"]):
            found = _met(group, kinds)
            found = _pick(found, np.lexsort((found["start"], found["key"], found["doc"])))
            edges = _runs(found["doc"], found["key"])
            columns = [pa.array(found["doc"][edges]), pa.array(found["key"][edges])]
            for name in list(kinds)[2:]:
                offsets = np.append(edges, len(found["doc"])) * found[name].itemsize
                columns.append(
                    pa.BinaryArray.from_buffers(
                        pa.binary(),
                        len(edges),
                        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(found[name].tobytes())],
                    )
                )
            yield pa.RecordBatch.from_arrays(columns, list(kinds))

    return collect


def _send(window: int, buckets: int, crowded: np.ndarray):
    """Deals out the bytes of shared pieces by anchor.

    What a batch holds in an earlier document too is known to go, and passes by in the
    bucket -1 - n.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pieces, size = [], [], 0
        for batch in small_batches(batches):
            ids, keys = (batch.column(name).to_numpy() for name in ("doc", "key"))
            lists = [batch.column(name).to_pylist() for name in ("text", "anchor", "start", "windows")]
            for doc, key, text, *found in zip(ids, keys, *lists, strict=True):
                anchor, start, windows = (
                    np.frombuffer(part, SHARED[name])
                    for part, name in zip(found, ("anchor", "start", "windows"), strict=True)
                )
                start, windows = start.astype(np.int64), windows.astype(np.int64)
                bucket = (anchor >> np.uint64(32)).astype(np.int64)
                alone = np.isin(anchor, crowded)
                if alone.any():
                    many = windows[alone]
                    inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                    single = np.repeat(start[alone], many) + inside
                    dealt = np.array([zlib.crc32(text[at : at + window]) for at in single.tolist()])
                    start = np.append(start[~alone], single)
                    windows = np.append(windows[~alone], np.ones_like(single))
                    bucket = np.append(bucket[~alone], dealt % buckets).astype(np.int64)
                    anchor = np.append(anchor[~alone], dealt.astype(np.uint64))
                ends = start + windows + (window - 1)
                pieces += [text[a:b] for a, b in zip(start.tolist(), ends.tolist(), strict=True)]
                size += int((ends - start).sum())
                held.append({
                    "doc": np.full(len(start), doc), "key": np.full(len(start), key),
                    "start": start, "windows": windows, "bucket": bucket, "anchor": anchor,
                })
                if size > HELD_BYTES:
                    yield settle(_join(held), pieces)
                    held, pieces, size = [], [], 0
        if pieces:
            yield settle(_join(held), pieces)

    def settle(places: Columns, pieces: list[bytes]) -> pa.RecordBatch:
        pack = zstandard.ZstdCompressor(1).compress
        distinct = pa.array(pieces, pa.binary()).dictionary_encode()
        piece, texts = distinct.indices.to_numpy(), distinct.dictionary.to_pylist()
        first = _least(places["doc"], piece, len(texts))
        anchors = np.zeros(len(texts), "<u4")
        anchors[piece] = places["anchor"] & np.uint64(0xFFFFFFFF)
        known = places["doc"] > first[piece]
        places["piece"] = np.where(known, places["windows"], piece)
        bucket = np.where(known, -1 - places["bucket"], places["bucket"])
        order = np.lexsort((places["doc"], bucket))
        places, bucket = _pick(places, order), bucket[order]
        edges = _runs(bucket)
        sent = _dealt(bucket, places, PLACES)
        blobs, sizes, hashes, numbers = [], [], [], []
        for a, b in zip(edges, np.append(edges[1:], len(bucket)), strict=True):
            used, number = np.unique(places["piece"][a:b], return_inverse=True)
            mine = [texts[i] for i in used.tolist()] if bucket[a] >= 0 else []
            blobs.append(pack(b"".join(mine)))
            sizes.append(np.array(list(map(len, mine)), "<u2").tobytes())
            hashes.append(anchors[used].tobytes() if bucket[a] >= 0 else b"")
            number = number if bucket[a] >= 0 else places["piece"][a:b]
            numbers.append(number.astype("<u4").tobytes())
        columns = [*sent.columns[:-1], *(pa.array(part, pa.binary()) for part in (numbers, sizes, hashes, blobs))]
        return pa.RecordBatch.from_arrays(columns, ["bucket", *PLACES, "sizes", "anchors", "texts"])

    return send


def _least(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    least = np.full(groups, np.iinfo(np.int64).max)
    np.minimum.at(least, group, values)
    return least


def first_holders(
    texts: list[bytes], anchors: np.ndarray, first: np.ndarray, window: int
) -> np.ndarray:
    """The smallest id that holds each window of each of ``texts``; one row for each text.

    ``first`` is the smallest id that holds a whole text. Places without a window hold
    the largest number.
    """
    windows = np.array([len(text) - window + 1 for text in texts])
    holders = np.repeat(first[:, None], windows.max(initial=1), axis=1)
    holders[np.arange(holders.shape[1]) >= windows[:, None]] = np.iinfo(np.int64).max
    _, anchor, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    met = np.flatnonzero(counts[anchor] > 1)
    if len(met):
        found = SuffixColumns([texts[i] for i in met.tolist()]).least_of_equals(window, first[met])
        holders[met, : found.shape[1]] = found
    return holders


def _match(window: int, shards: int):
    """Windows that go, as runs, from the sorted suffixes of each bucket; dealt out by document."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["bucket"]):
            places = _met(group, PLACES)
            if group.column("bucket")[0].as_py() < 0:
                places["windows"] = places["piece"]
            else:
                places = removed(group, places)
            yield _dealt(_shard(places, shards), places, REMOVED)

    def removed(group: pa.Table, places: Columns) -> Columns:
        texts, shifts = [], []
        for sizes, blob, numbers in zip(
            *(group.column(name).to_pylist() for name in ("sizes", "texts", "piece")), strict=True
        ):
            ends = np.cumsum(np.frombuffer(sizes, "<u2"), dtype=np.int64).tolist()
            blob = zstandard.decompress(blob)
            shifts.append(np.full(len(numbers) // 4, len(texts)))
            texts += [blob[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        distinct = pa.array(texts, pa.binary()).dictionary_encode()
        piece = distinct.indices.to_numpy()[places["piece"] + np.concatenate(shifts)]
        texts = distinct.dictionary.to_pylist()
        first = _least(places["doc"], piece, len(texts))
        anchors = np.zeros(len(texts), np.uint32)
        anchors[distinct.indices.to_numpy()] = _met(group, {"anchors": "<u4"})["anchors"]
        holders = first_holders(texts, anchors, first, window)
        runs = []
        for begin in range(0, len(piece), 100_000):
            part = slice(begin, begin + 100_000)
            gone = holders[piece[part]] < places["doc"][part, None]
            edges = np.diff(gone.astype(np.int8), axis=1, prepend=0, append=0)
            place, start = np.nonzero(edges == 1)
            stop = np.nonzero(edges == -1)[1]
            mine = _pick(places, place + begin)
            runs.append({"doc": mine["doc"], "key": mine["key"], "start": mine["start"] + start, "windows": stop - start})
        return _join(runs)

    return match


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text, *runs in zip(
                *(batch.column(name).to_pylist() for name in ("text", "start", "windows")), strict=True
            ):
                text = text or b""
                if runs[0] is None:
                    rows.append((len(text), 0, 0, text))
                    continue
                start, windows = (np.frombuffer(part, "<u4").astype(np.int64) for part in runs)
                depth = np.bincount(start, minlength=len(text) + 1)
                depth -= np.bincount(start + windows + (window - 1), minlength=len(text) + 1)
                gone = np.cumsum(depth[:-1]) > 0
                spans = np.count_nonzero(np.diff(gone, prepend=False) & gone)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((len(text), len(text) - len(kept), spans, kept))
            sizes, removed, spans, kept = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(part, pa.int64()) for part in (sizes, removed, spans)),
                 pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return cut


def _together(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket").sortWithinPartitions("bucket")


def remove_copied_bytes(spark: SparkSession, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text) without what earlier documents hold.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept, the bytes left.
    ``window`` is from 8 to 254 bytes.
    """
    if not 8 <= window <= 254:
        raise ValueError(f"a window has 8 to 254 bytes, not {window}")
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
        (F.lit(0) if repeated.isEmpty() else F.hash("text")).alias("key"),
        F.col("text").cast("binary").alias("text"),
    )
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    crowd = max(CROWD, size // 10_000_000)  # so that at most about a million anchors are crowded
    with WorkTables(spark, "copied-bytes") as work, shuffle_files_freed(spark):
        asked = texts.mapInArrow(_ask(window, buckets), _schema(PIECES))
        shared = work.save(_together(asked).mapInArrow(_answer(buckets, crowd), _schema(SHARED)), "shared")
        crowded = [np.frombuffer(row.anchor, "<u8") for row in shared.where("bucket = -1").collect()]
        crowded = np.concatenate([np.zeros(0, np.uint64), *crowded])
        pieces = _together(shared.where("bucket >= 0")).mapInArrow(
            _by_text(SHARED), "doc long, key int, anchor binary, start binary, windows binary"
        )
        sent = texts.join(pieces, ["doc", "key"]).mapInArrow(
            _send(window, buckets, crowded), _schema(PLACES, "sizes", "anchors", "texts")
        )
        removed = work.save(_together(sent).mapInArrow(_match(window, buckets), _schema(REMOVED)), "removed")
        work.drop("shared")
        runs = _together(removed).mapInArrow(
            _by_text(REMOVED), "doc long, key int, start binary, windows binary"
        )
        kept = work.keep(
            texts.join(runs, ["doc", "key"], "left").mapInArrow(
                _cut(window), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
            )
        )
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def documents_without_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``remove_copied_bytes`` leaves of every document, as a digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_copied_bytes(spark, docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
