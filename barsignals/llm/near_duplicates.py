"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

1. Each text becomes the set of its distinct five-word shingles and a
   HyperMinHash sketch of that set. Equal sets form one class.
2. Bands of compressed registers bring similar classes together. A
   collision-corrected estimate of the Jaccard similarity keeps those that may
   reach the threshold; they form candidate groups.
3. Within a candidate group, full shingle sets decide.

Odd input: null and word-free texts have an empty set and link with nothing; a
text of fewer than five words is one shingle. Rows that repeat a document id
count as one document. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm import linkage
from barsignals.llm.hyperminhash import MANTISSA_BITS, distinct_per_text, registers
from barsignals.llm.word_hashes import (
    find_words,
    hash_windows,
    hash_words,
    inner_windows,
    mix,
    small_batches,
    text_slices,
)
from barsignals.llm.work_tables import WorkTables, broadcast_if_small

SHINGLE = 5

#: 24 bands of 5 registers miss a pair of similarity 0.8 with probability 8e-5, of 0.85 with 8e-7.
BANDS, ROWS = 24, 5

#: Estimates this far below the threshold still count: over four standard errors of 120 registers.
MARGIN = 0.16

SLICE_CHARS = 300_000

#: Members of a group that one task compares at once.
GROUP_ROWS = 4000

#: Ids up to which a join side is broadcast (about 20 MB).
BROADCAST_ROWS = 500_000


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts and each text's count, in order."""
    words = find_words(texts)
    hashes = hash_words(words, fold_case=True)
    text_of = words.text_of
    starts = inner_windows(words.first, SHINGLE)
    values, owners = hash_windows(hashes, SHINGLE)[starts], text_of[starts]
    counts = np.diff(words.first)
    for text in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        begin, end = words.first[text], words.first[text + 1]
        values = np.append(values, hash_windows(hashes[begin:end], int(end - begin)))
        owners = np.append(owners, text)
    values, owners = distinct_per_text(values, owners)
    return values, np.bincount(owners, minlength=len(texts))


def _per_text_sum(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return totals[ends] - totals[ends - counts]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
        for part in text_slices(texts, SLICE_CHARS):
            values, counts = shingle_sets(texts[part])
            owners = np.repeat(np.arange(len(counts)), counts)
            sketch = registers(values, owners, len(counts), BANDS * ROWS)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(part.start, len(counts)),
                    pa.array(counts.astype(np.int64)),
                    pa.array(_per_text_sum(values, counts).view(np.int64)),
                    pa.array(_per_text_sum(mix(values), counts).view(np.int64)),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
            )


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, sketch); set_a and set_b identify the set in 128 bits."""
    return docs.select("doc_id", "text").mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary"
    )


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16)
        rows = rows.reshape(batch.num_rows, BANDS, ROWS).astype(np.uint64)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
        for i in range(ROWS):
            keys = mix(keys * np.uint64(0x10001) + rows[:, :, i] + np.uint64(1))
        used = rows.any(axis=2)
        ids = np.repeat(batch.column("id").to_numpy(), BANDS).reshape(used.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[used].view(np.int64)), pa.array(ids[used])], ["group", "id"]
        )


def band_groups(classes: DataFrame) -> DataFrame:
    """(group, id, group_size) of the classes (id, sketch) that agree on a whole band."""
    keys = classes.select("id", "sketch").mapInArrow(_band_keys, "group long, id long")
    shared = keys.groupBy("group").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return keys.join(shared, "group")


def similarity_estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard estimates of a sketch with others, corrected for registers that agree by chance.

    Registers of different smallest hashes agree when both their leading
    zeros (a third of the time) and their mantissas do.
    """
    used = (others != 0) | (one != 0)
    equal = ((others == one) & used).sum(axis=1)
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return (equal / np.maximum(used.sum(axis=1), 1) - chance) / (1 - chance)


def _likely(least: float):
    def compare(group: pa.Table) -> linkage.LinksOf:
        rows = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint16)
        rows = rows.reshape(group.num_rows, BANDS * ROWS)
        return lambda i, others: similarity_estimate(rows[i], rows[others]) >= least

    return compare


def _confirmed(percent: int):
    def compare(group: pa.Table) -> linkage.LinksOf:
        sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        stops = np.cumsum(sizes)
        present = np.zeros(len(distinct), bool)

        def links(i: int, others: np.ndarray) -> np.ndarray:
            low, high = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
            linked = 100 * low >= percent * high
            near = others[linked]
            if len(near):
                own = codes[stops[i] - sizes[i] : stops[i]]
                present[own] = True
                shared = np.array(
                    [np.count_nonzero(present[codes[stops[j] - sizes[j] : stops[j]]]) for j in near]
                )
                present[own] = False
                linked[linked] = 100 * shared >= percent * (sizes[i] + sizes[near] - shared)
            return linked

        return links

    return compare


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = batch.column("text").to_pylist()
        for part in text_slices(texts, SLICE_CHARS):
            values, counts = shingle_sets(texts[part])
            stops = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("group").slice(part.start, len(counts)),
                    batch.column("id").slice(part.start, len(counts)),
                    batch.column("group_size").slice(part.start, len(counts)),
                    pa.array(
                        [values[b - n : b].tobytes() for b, n in zip(stops, counts, strict=True)],
                        pa.binary(),
                    ),
                ],
                ["group", "id", "group_size", "shingles"],
            )


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that near-duplicate links connect.

    Two documents link when their shingle sets' intersection is at least
    ``percent`` hundredths of their union. Returns doc_id, n_shingles,
    component_id (the smallest doc_id reachable) and kept (it is its own).
    """
    with WorkTables(spark, "near-duplicates") as work:
        sketched = work.save(sketches(docs), "sketches")
        classes = work.save(
            sketched.where("n_shingles > 0")
            .groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("id"), F.min("sketch").alias("sketch")),
            "classes",
        )
        bands = work.save(band_groups(classes), "bands")
        likely = linkage.forest_of_groups(
            bands.join(classes.select("id", "sketch"), "id"),
            _likely(percent / 100 - MARGIN),
            GROUP_ROWS,
        )
        groups = linkage.connected_components(work, likely, "groups")
        groups = work.save(groups.withColumnRenamed("component_id", "group"), "candidates")
        sizes = groups.groupBy("group").agg(F.count("*").alias("group_size"))
        members = broadcast_if_small(groups.join(sizes, "group"), BROADCAST_ROWS)
        texts = docs.select(F.col("doc_id").alias("id"), "text").join(members, "id")
        sets = texts.select("group", "id", "group_size", "text").mapInArrow(
            _sets, "group long, id long, group_size long, shingles binary"
        )
        links = linkage.forest_of_groups(sets, _confirmed(percent), GROUP_ROWS)
        found = work.save(linkage.connected_components(work, links, "links"), "components")
        by_set = classes.join(found, "id").select("set_a", "set_b", "component_id")
        by_set = classes.select("set_a", "set_b", "id").join(by_set, ["set_a", "set_b"], "left")
        by_set = by_set.select("set_a", "set_b", F.coalesce("component_id", "id").alias("root"))
        component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
        return work.keep(
            sketched.drop("sketch")
            .join(by_set, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``near_duplicates`` of all documents, linked at 85 hundredths of shared shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(spark, docs, percent=85)
