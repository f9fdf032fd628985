"""Links within groups of similar rows, and the components that links form.

Groups are split into blocks of bounded size, and a task compares one pair of
blocks at a time. It reports a spanning forest of the links it finds, never
all pairs, so the output stays proportional to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.work_tables import WorkTables

#: For member ``i`` and the numbers of other members, tells which of those it links with.
LinksOf = Callable[[int, np.ndarray], np.ndarray]


def block_pairs(members: DataFrame, most: int) -> DataFrame:
    """Deal each group's members out so that every two of them share a ``part``.

    ``members`` has the columns group, id and group_size. A group of up to
    ``most`` rows is one part. A larger one is hashed into blocks of about
    half that size, and each two blocks form a part. ``home`` is set on rows
    whose own block is to be compared within itself in this part, so that each
    pair can be counted once.
    """
    blocks = F.when(F.col("group_size") <= most, 1).otherwise(
        F.ceil(F.col("group_size") * 2 / most)
    )
    own = F.pmod(F.xxhash64("id"), blocks)
    others = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1),
        lambda other: F.least(own, other) * blocks + F.greatest(own, other),
    )
    skip_lone_blocks = F.filter(
        others, lambda part: (blocks == 1) | (part % blocks != F.floor(part / blocks))
    )
    part = F.col("part")
    next_block = (own + 1) % blocks
    home = part == F.least(own, next_block) * blocks + F.greatest(own, next_block)
    dealt = members.withColumn("block", own).withColumn("part", F.explode(skip_lone_blocks))
    return dealt.withColumn("home", home).drop("group_size")


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Each run of rows with equal ``keys``, joined across the batches of a sorted partition."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        change = np.zeros(batch.num_rows, bool)
        for column in columns:
            change[1:] |= column[1:] != column[:-1]
        edges = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            key = tuple(column[begin] for column in columns)
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(begin, end - begin))
            last = key
    if held:
        yield pa.concat_tables(held)


def spanning_links(count: int, links_of: LinksOf) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among ``count`` members.

    Breadth first: a member is compared only with those not reached yet, so a
    dense group of near copies costs a few passes and not all its pairs.
    """
    unreached = np.arange(1, count)
    queue = [0]
    while queue or len(unreached):
        if not queue:
            queue, unreached = [int(unreached[0])], unreached[1:]
        member = queue.pop()
        if len(unreached):
            linked = links_of(member, unreached)
            found = unreached[linked]
            unreached = unreached[~linked]
            yield from ((member, int(other)) for other in found)
            queue.extend(found.tolist())


def forest_of_groups(
    members: DataFrame, compare: Callable[[pa.Table], LinksOf], most: int
) -> DataFrame:
    """Links (src, dst) that connect whatever ``compare`` links within each group.

    ``members`` has group, id, group_size and what ``compare`` reads.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: list[tuple[int, int]] = []
        for group in whole_groups(batches, ["group", "part"]):
            ids = group.column("id").to_numpy()
            if len(ids) > 1:
                pairs += [(ids[a], ids[b]) for a, b in spanning_links(len(ids), compare(group))]
            if len(pairs) > 50_000:
                yield _link_batch(pairs)
                pairs = []
        yield _link_batch(pairs)

    parts = block_pairs(members, most)
    return (
        parts.repartition("group", "part")
        .sortWithinPartitions("group", "part")
        .mapInArrow(link, "src long, dst long")
    )


def _link_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["src", "dst"])


def connected_components(work: WorkTables, links: DataFrame, name: str) -> DataFrame:
    """(id, component_id) of every linked id; the component id is its smallest member.

    Alternates large-star and small-star steps, which end in one star per
    component after a logarithmic number of rounds. Hubs are aggregated before
    the shuffle, and their edges meet them again in a join that can be split.
    """
    edges = work.save(_downward(links).distinct(), f"{name}-0")
    state, step = None, 0
    while True:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        both = both.toDF("id", "other")
        lowest = both.groupBy("id").agg(F.least("id", F.min("other")).alias("root"))
        large = (
            both.where("other > id").join(lowest, "id").select(F.col("other"), "root")
        )
        large = _downward(large).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(lowest, "high").select("low", "root")
        small = _downward(small).union(lowest.select("high", "root")).distinct()
        step += 1
        edges = work.save(small.toDF("high", "low"), f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("low").alias("id")).distinct()
    return edges.toDF("id", "component_id").union(
        roots.select("id", F.col("id").alias("component_id"))
    )


def _downward(links: DataFrame) -> DataFrame:
    """Links as (high, low), without loops."""
    a, b = (F.col(f"`{name}`") for name in links.columns)
    return links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        "high > low"
    )
