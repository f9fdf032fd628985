"""Address filtering by lists as they stood when each page was fetched.

List changes, each dated, become validity intervals: an entry holds from its
addition until its next change. A capture is checked against the entries that
were active at its fetch time, for its host and every domain above it.
Everything runs as DataFrame operations.

Odd input: captures without a fetch time or a readable host match nothing and
stay. Repeated changes count once; of changes to one entry at the same time, a
removal wins. Rows that repeat a capture id count as one capture, and match if
any of them does. Extra columns are ignored. With empty lists nothing matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.llm.work_tables import broadcast_if_small

#: Intervals up to which they are broadcast (about 20 MB).
BROADCAST_ROWS = 200_000


def host_of(url: Column) -> Column:
    """The lower-case host of an address, without user, port and final dot."""
    host = F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def host_and_domains(host: Column) -> Column:
    """The host and each domain above it: a.b.c gives a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda first: F.array_join(F.slice(labels, first, F.size(labels)), "."),
    )


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list_name, domain, valid_from, valid_to) from ``changes``.

    ``changes`` has list_name, domain, changed_at and listed (false for a
    removal). ``valid_to`` is null while an entry still holds.
    """
    at_once = (
        changes.where(F.col("domain").isNotNull() & F.col("changed_at").isNotNull())
        .groupBy("list_name", F.lower("domain").alias("domain"), "changed_at")
        .agg(F.bool_and("listed").alias("listed"))
    )
    by_time = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    return (
        at_once.withColumn("valid_to", F.lead("changed_at").over(by_time))
        .where("listed")
        .select("list_name", "domain", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def check_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Check ``captures`` (capture_id, url, fetched_at) against dated list ``changes``.

    Returns capture_id, lists (names of the lists that held its host or a
    domain above it at fetch time) and blocked.
    """
    intervals = broadcast_if_small(validity_intervals(changes), BROADCAST_ROWS)
    keyed = captures.select(
        "capture_id", "fetched_at",
        F.explode_outer(host_and_domains(host_of(F.col("url")))).alias("domain"),
    )
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    lists = F.array_sort(F.collect_set(F.when(active, F.col("list_name"))))
    return (
        keyed.join(intervals, "domain", "left")
        .groupBy("capture_id")
        .agg(lists.alias("lists"))
        .withColumn("blocked", F.size("lists") > 0)
    )
