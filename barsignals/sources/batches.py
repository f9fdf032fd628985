"""A bar store that only grows: every refresh appends one batch.

Layout::

    bars/batch=<i>/     the bars that refresh i added, K, D and J included
    recent/batch=<i>/   every stock's last few bars as of refresh i

The recent bars are all that the next refresh and the daily screen need, so
neither reads the history. They are written last: batch i counts only once
its recent bars are complete. A refresh that stops part-way leaves nothing a
reader sees, and the next one writes the same batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsignals import schemas

# A stored bar also keeps the weight of K, from which its smoothing continues.
BATCH_BARS = T.StructType(schemas.HISTORY.fields + [T.StructField("k_weight", T.DoubleType())])

# The settings stand beside the recent bars, since other settings cannot continue from them.
RECENT = T.StructType(
    [f for f in BATCH_BARS.fields if f.name in ("code", "date", "high", "low", "k", "d", "j", "k_weight")]
    + [T.StructField("n", T.IntegerType()), T.StructField("m", T.IntegerType())]
)


def last_batch(spark: SparkSession, store_dir: str) -> int:
    """Number of the newest complete batch, or -1 for a store without any."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store_dir, "recent/batch=*/_SUCCESS")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    names = [f.getPath().getParent().getName() for f in files or []]
    return max((int(name.removeprefix("batch=")) for name in names), default=-1)


def read_bars(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every bar of every complete batch, in the store's column order."""
    last = last_batch(spark, store_dir)
    if last < 0:
        return spark.createDataFrame([], schemas.HISTORY)
    schema = T.StructType(schemas.HISTORY.fields + [T.StructField("batch", T.IntegerType())])
    bars = spark.read.schema(schema).parquet(f"{store_dir}/bars")
    return bars.where(F.col("batch") <= last).select(*schemas.HISTORY_COLUMNS)


def read_recent(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every stock's last bars as of the newest complete batch."""
    last = last_batch(spark, store_dir)
    if last < 0:
        return spark.createDataFrame([], RECENT)
    return spark.read.schema(RECENT).parquet(f"{store_dir}/recent/batch={last}")


def write_bars(bars: DataFrame, store_dir: str, batch: int) -> DataFrame:
    """Write one batch of bars, not yet visible to readers, and return it as written."""
    path = f"{store_dir}/bars/batch={batch}"
    bars.select(*BATCH_BARS.fieldNames()).write.mode("overwrite").parquet(path)
    return bars.sparkSession.read.schema(BATCH_BARS).parquet(path)


def write_recent(recent: DataFrame, store_dir: str, batch: int) -> None:
    """Write the recent bars of a batch, which completes it."""
    path = f"{store_dir}/recent/batch={batch}"
    recent.select(*RECENT.fieldNames()).write.mode("overwrite").parquet(path)
