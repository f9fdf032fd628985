"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Unit vectors with a cosine of at least c lie within a squared distance of
2 - 2c. After a random rotation the dimensions are cut into blocks. Two such
vectors must then be close in some block: within that block's proportional
share of the squared distance. Each block is range-joined by cells as wide as
its share allows, and the exact cosine decides on the union of what meets.

Odd input: vectors that are null, empty or zero, or that hold null or
non-finite components, link with nothing, and neither do vectors without a
label. Equal vectors form one class and count as linked. Only vectors of equal
length and label are compared. Rows that repeat a vector id count as further
copies. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.linkage import block_pairs, connected_components, whole_groups
from barsignals.llm.work_tables import WorkTables

BLOCK_DIMENSIONS = 16

#: Vectors that one task compares at once.
PART_ROWS = 8000

#: Rows of a similarity matrix computed at a time.
STRIPE = 500

#: Room for rounding when a distance is held against its share.
SLACK = 1e-6


@cache
def rotation(dimensions: int) -> np.ndarray:
    """The same random rotation in every process."""
    normal = np.random.default_rng(dimensions).standard_normal((dimensions, dimensions))
    return np.linalg.qr(normal)[0]


def _blocks(dimensions: int) -> list[slice]:
    return [
        slice(at, min(at + BLOCK_DIMENSIONS, dimensions))
        for at in range(0, dimensions, BLOCK_DIMENSIONS)
    ]


def _shares(dimensions: int, cosine: float) -> list[float]:
    """Each block's part of the squared distance."""
    total = 2 - 2 * cosine
    return [total * (b.stop - b.start) / dimensions + SLACK for b in _blocks(dimensions)]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as unit rows in double precision."""
    rows = np.stack([np.asarray(row, np.float64) for row in column.to_pylist()])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(cosine: float):
    """A row for each block and cell in which a vector is compared.

    Close vectors share a cell or lie in adjacent ones, so a vector visits its
    own cell and, as a guest, the next.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                turned = _matrix(rows.column("embedding")) @ rotation(int(size))
                for number, (block, share) in enumerate(
                    zip(_blocks(int(size)), _shares(int(size), cosine), strict=True)
                ):
                    cell = np.floor(turned[:, block.start] / np.sqrt(share)).astype(np.int64)
                    for guest in (False, True):
                        extra = {
                            "number": pa.array(np.full(len(cell), number, np.int32)),
                            "cell": pa.array(cell + guest),
                            "guest": pa.array(np.full(len(cell), guest)),
                        }
                        yield pa.RecordBatch.from_arrays(
                            [*rows.columns, *extra.values()], [*rows.schema.names, *extra]
                        )

    return deal


def _links(part: pa.Table, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a part whose cosine suffices and whose first close block is this one."""
    vectors = _matrix(part.column("embedding"))
    size, number = vectors.shape[1], part.column("number")[0].as_py()
    turned = vectors @ rotation(size)
    block, guest = part.column("block").to_numpy(), part.column("guest").to_numpy()
    home = part.column("home").to_numpy()
    earlier = list(zip(_blocks(size), _shares(size, cosine), strict=True))[:number]
    for begin in range(0, len(vectors), STRIPE):
        near = vectors[begin : begin + STRIPE] @ vectors[begin:].T >= cosine
        a, b = np.nonzero(near)
        a, b = a + begin, b + begin
        once = (a < b) & ~(guest[a] & guest[b]) & ((block[a] != block[b]) | home[a])
        a, b = a[once], b[once]
        for span, share in earlier:
            away = ((turned[a, span] - turned[b, span]) ** 2).sum(axis=1) > share
            a, b = a[away], b[away]
        own, share = _blocks(size)[number], _shares(size, cosine)[number]
        close = ((turned[a, own] - turned[b, own]) ** 2).sum(axis=1) <= share
        yield a[close], b[close]


def _connected(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the lowest connected member of each, after links between ``a`` and ``b``.

    Only roots are lowered, so whatever was connected before stays so.
    """
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while ((above := root[root]) != root).any():
            root = above
    return root


def _count_links(cosine: float):
    """Per part: how many vectors each class links with, and a class it is connected to."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, ["group", "part"]):
            ids, copies = part.column("id").to_numpy(), part.column("copies").to_numpy()
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for a, b in _links(part, cosine):
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                root = _connected(root, a, b)
            linked = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[root][linked]), pa.array(links[linked])],
                ["id", "near", "links"],
            )

    return count


def usable(embedding: str) -> F.Column:
    """Whether a vector has a direction: components all finite, and not all zero."""
    return F.expr(
        f"coalesce(exists({embedding}, x -> x <> 0) and forall({embedding}, "
        "x -> x is not null and not isnan(x) and abs(x) < double('infinity')), false)"
    )


def near_vectors(spark: SparkSession, vectors: DataFrame, cosine: float) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding, label) whose cosine is at least ``cosine``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept (it is its own).
    """
    schema = "id long, copies long, embedding array<float>, size int, label_key long"
    with WorkTables(spark, "near-vectors") as work:
        rows = vectors.select("vec_id", "embedding", "label")
        classes = work.save(
            rows.where(usable("embedding") & F.col("label").isNotNull())
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
            "classes",
        )
        cells = classes.select(
            "id", "copies", "embedding", F.size("embedding").alias("size"),
            F.xxhash64("label").alias("label_key"),
        ).mapInArrow(_cells(cosine), f"{schema}, number int, cell long, guest boolean")
        keyed = cells.withColumn("group", F.xxhash64("label_key", "size", "number", "cell"))
        keyed = work.save(keyed.drop("label_key", "size", "cell"), "cells")
        sizes = keyed.groupBy("group").agg(F.count("*").alias("group_size")).where("group_size > 1")
        parts = block_pairs(keyed.join(sizes, "group"), PART_ROWS)
        counted = work.save(
            parts.repartition("group", "part")
            .sortWithinPartitions("group", "part")
            .mapInArrow(_count_links(cosine), "id long, near long, links long"),
            "links",
        )
        links = counted.groupBy("id").agg(F.sum("links").alias("links"))
        components = connected_components(work, counted.select("id", "near"), "components")
        found = classes.join(links, "id", "left").join(components, "id", "left").select(
            "label", "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        return work.keep(
            rows.join(found, ["label", "embedding"], "left")
            .select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"),
            )
            .withColumn("kept", F.col("vec_id") == F.col("component_id"))
        )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``near_vectors`` of all embeddings, linked at a cosine of 0.93."""
    return near_vectors(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 0.93)
