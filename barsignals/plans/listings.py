"""Listing and universe reports over the landed tables.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals import session
from barsignals.operators import universe as U
from barsignals.operators.bars import distinct_history
from barsignals.operators.refresh import last_stored_dates
from barsignals.plans import jobs
from barsignals.sources import tables


def _listings(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_listing_sh(spark, tables_dir), tables.read_listing_sz(spark, tables_dir)


def listing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of both listings in one normalised shape."""
    return U.listing_lines(*_listings(spark, tables_dir))


def listing_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per code and exchange, the last listing line winning."""
    return U.listing_names(*_listings(spark, tables_dir))


def listing_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per listing; raises when either listing is empty."""
    return U.guarded_counts(*_listings(spark, tables_dir))


def universe_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code-to-name universe of both exchanges."""
    return U.union_names(*_listings(spark, tables_dir))


def exchange_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed symbol of every listed code."""
    return U.exchange_routing(*_listings(spark, tables_dir))


def universe_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes listed on both exchanges."""
    return U.collisions(*_listings(spark, tables_dir))


def listing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check both listings and write the universe; returns it as written."""
    out_dir = session.new_run_dir(spark, "universe")
    return jobs.ingest_listings(spark, *_listings(spark, tables_dir), out_dir)


def stale_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored stocks that neither exchange lists any more."""
    sh, sz = _listings(spark, tables_dir)
    listed = sh.select("code").unionByName(sz.select("code"))
    history = distinct_history(tables.read_stock_history(spark, tables_dir))
    per_code = history.groupBy("code").agg(
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows")
    )
    return per_code.join(listed, "code", "left_anti")


def listed_without_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed stocks for which neither the store nor the feed holds a bar."""
    uni = U.universe(*_listings(spark, tables_dir))
    stored = last_stored_dates(tables.read_stock_history(spark, tables_dir)).select("code")
    # Distinct symbols first: the partial aggregate collapses a hot symbol's
    # many feed rows before anything is shuffled.
    fed = tables.read_bar_feed(spark, tables_dir).select("symbol").distinct()
    return (
        uni.join(stored, "code", "left_anti")
        .join(fed, "symbol", "left_anti")
        .select("code", "exchange", "name")
    )
