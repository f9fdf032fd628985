"""Typed scans of the landed tables.

Every reader takes the folder that holds the tables and applies an explicit
schema, so Parquet column pruning and filter pushdown reach the scan and no
type is ever inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barsignals import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_listing_sh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shanghai listing snapshot, one row per line of the exchange response."""
    return spark.read.schema(schemas.LISTING_SH).parquet(table_path(tables_dir, "listing_sh"))


def read_listing_sz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shenzhen A-share listing snapshot."""
    return spark.read.schema(schemas.LISTING_SZ).parquet(table_path(tables_dir, "listing_sz"))


def read_bar_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed vendor bar, one row per bar per fetch."""
    return spark.read.schema(schemas.BAR_FEED).parquet(table_path(tables_dir, "bar_feed"))


def read_stock_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar store written by an earlier run, stale K, D and J included."""
    return spark.read.schema(schemas.HISTORY).parquet(table_path(tables_dir, "stock_history"))
