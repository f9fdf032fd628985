"""Exchange listings and the stock universe built from them.

Each exchange publishes a listing snapshot; a code may appear more than once
in one snapshot (a rename), in which case the line with the greatest
``row_no`` is the newer one. The universe merges both exchanges: the Shenzhen
name wins for a code listed on both, while the feed symbol is ``sh`` whenever
the Shanghai listing has the code, whatever its digits.

Listings grow with the number of stocks on a market (thousands of rows), not
with the bar history. No join here carries a broadcast hint: adaptive
execution measures each side at run time and turns a join into a broadcast
join only when that side is below ``spark.sql.autoBroadcastJoinThreshold``,
falling back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SH = "sh"
SZ = "sz"


def listing_lines(sh: DataFrame, sz: DataFrame) -> DataFrame:
    """Every line of both listings, repeats kept, values copied exactly.

    Columns: exchange, code, name, listed_on, row_no.
    """

    def lines(listing: DataFrame, exchange: str) -> DataFrame:
        return listing.select(
            F.lit(exchange).alias("exchange"),
            "code",
            F.col("short_name").alias("name"),
            F.col("list_date").alias("listed_on"),
            "row_no",
        )

    return lines(sh, SH).unionByName(lines(sz, SZ))


def latest_names(listing: DataFrame) -> DataFrame:
    """One (code, name) per code of one listing: the name on the greatest row_no.

    Lines equal in ``row_no`` are copies, so the pick is deterministic. The
    aggregate combines partially before its shuffle.
    """
    return listing.groupBy("code").agg(F.max_by("short_name", "row_no").alias("name"))


def listing_names(sh: DataFrame, sz: DataFrame) -> DataFrame:
    """One (exchange, code, name) per code of each listing; a code on both gives two rows."""
    return latest_names(sh).select(F.lit(SH).alias("exchange"), "code", "name").unionByName(
        latest_names(sz).select(F.lit(SZ).alias("exchange"), "code", "name")
    )


def _paired(sh: DataFrame, sz: DataFrame) -> DataFrame:
    """Full outer join of both normalised listings on code."""
    a = latest_names(sh).select("code", F.col("name").alias("sh_name"), F.lit(True).alias("in_sh"))
    b = latest_names(sz).select("code", F.col("name").alias("sz_name"), F.lit(True).alias("in_sz"))
    return a.join(b, "code", "full_outer").select(
        "code",
        "sh_name",
        "sz_name",
        F.coalesce("in_sh", F.lit(False)).alias("in_sh"),
        F.coalesce("in_sz", F.lit(False)).alias("in_sz"),
    )


def universe(sh: DataFrame, sz: DataFrame) -> DataFrame:
    """One row per listed code: code, name, exchange, symbol.

    The name is the Shenzhen one when the code is listed there; the exchange
    is ``sh`` when the Shanghai listing has the code, else ``sz``.
    """
    pairs = _paired(sh, sz)
    exchange = F.when(F.col("in_sh"), F.lit(SH)).otherwise(F.lit(SZ))
    return pairs.select(
        "code",
        F.when(F.col("in_sz"), F.col("sz_name")).otherwise(F.col("sh_name")).alias("name"),
        exchange.alias("exchange"),
        F.concat(exchange, F.col("code")).alias("symbol"),
    )


def union_names(sh: DataFrame, sz: DataFrame) -> DataFrame:
    """The code-to-name universe: code, name."""
    return universe(sh, sz).select("code", "name")


def exchange_routing(sh: DataFrame, sz: DataFrame) -> DataFrame:
    """Feed symbol per listed code: code, exchange, symbol."""
    return universe(sh, sz).select("code", "exchange", "symbol")


def collisions(sh: DataFrame, sz: DataFrame) -> DataFrame:
    """Codes listed on both exchanges with both names and what the universe keeps."""
    return (
        _paired(sh, sz)
        .where(F.col("in_sh") & F.col("in_sz"))
        .select(
            "code",
            "sh_name",
            "sz_name",
            F.col("sz_name").alias("name"),
            F.concat(F.lit(SH), F.col("code")).alias("symbol"),
        )
    )


def listing_counts(sh: DataFrame, sz: DataFrame) -> DataFrame:
    """Row count per listing, repeats counted: exchange, rows."""
    return sh.select(F.lit(SH).alias("exchange")).unionByName(
        sz.select(F.lit(SZ).alias("exchange"))
    ).groupBy("exchange").agg(F.count(F.lit(1)).alias("rows"))


class EmptyListingError(RuntimeError):
    """An exchange listing came back with no rows."""


def require_listings(sh: DataFrame, sz: DataFrame) -> None:
    """Raise before any work when either listing is empty.

    An empty response means the exchange call failed; running on would treat
    every stock of that exchange as delisted.
    """
    empty = [name for name, df in ((SH, sh), (SZ, sz)) if df.isEmpty()]
    if empty:
        raise EmptyListingError(f"empty exchange listing: {', '.join(empty)}")


def guarded_counts(sh: DataFrame, sz: DataFrame) -> DataFrame:
    """Listing row counts, after refusing to run on an empty listing."""
    require_listings(sh, sz)
    return listing_counts(sh, sz)
