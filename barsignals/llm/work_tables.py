"""Intermediate tables in the cluster's shared folder, removed once a result no longer needs them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.session import new_run_dir, remove_own_folder


#: Results that operators have written and left to their callers, in this process.
_kept: list[str] = []


class WorkTables:
    """Tables that one operator run writes; a lost executor re-reads them instead of recomputing.

    Used as a context manager. ``save`` writes an intermediate table and
    ``keep`` the result. Leaving the block without an error removes the
    intermediate tables; the result stays for the caller.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.label = label
        self.root = new_run_dir(spark, label)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        return self._write(df, f"{self.root}/{name}")

    def keep(self, df: DataFrame) -> DataFrame:
        path = new_run_dir(self.spark, f"{self.label}-result")
        _kept.append(path)
        return self._write(df, path)

    def folder(self, name: str) -> str:
        """A path of this run for files that tasks write themselves."""
        return f"{self.root}/{name}"

    def drop(self, name: str) -> None:
        """Remove one intermediate table of this run before the block ends."""
        remove_own_folder(self.spark, f"{self.root}/{name}")

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, error_type, error, trace) -> None:
        if error_type is None:
            remove_own_folder(self.spark, self.root)


@contextmanager
def results_removed(spark: SparkSession) -> Iterator[None]:
    """Removes what operators kept within the block, once it ends without an error.

    For callers that have written all they need from those results.
    """
    before = len(_kept)
    yield
    for path in _kept[before:]:
        remove_own_folder(spark, path)
    del _kept[before:]


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark removes a write's shuffle files as soon as it ends.

    Otherwise they stay until the driver collects its garbage. For blocks that
    run no plan a second time.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """Hint a broadcast when a count shows at most ``most_rows`` rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
