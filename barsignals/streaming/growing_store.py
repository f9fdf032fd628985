"""Streamed bars appended to a store that only grows.

The store itself is the state: each stock's last stored bars tell which rows of
a micro-batch are new and from where K, D and J go on. A micro-batch costs what
its new bars and one small row set per stock cost, however long the history is.
A micro-batch replayed after a failure finds its bars stored and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals.functions.columns import code_of_symbol
from barsignals.operators.bars import clean_prices
from barsignals.operators.indicators import DEFAULT_M, DEFAULT_N
from barsignals.operators.refresh import last_stored_dates
from barsignals.plans import appending
from barsignals.schemas import BAR_COLUMNS
from barsignals.sources import batches
from barsignals.streaming.feed_stream import read_feed_stream, run_batches


def later_bars(rows: DataFrame, recent: DataFrame) -> DataFrame:
    """The feed rows dated after everything their stock brought before, as bars.

    Rows count in the order of their fetch and, within one fetch, of their dates;
    repeated, late and restated bars fall away. Rows that the store already covers
    go first, so a stock that is fetched over and over sends few rows to the sort.
    """
    landed = rows.withColumn("code", code_of_symbol("symbol"))
    unseen = landed.join(last_stored_dates(recent), "code", "left").where(
        F.col("last_date").isNull() | (F.col("date") > F.col("last_date"))
    )
    earlier = (
        Window.partitionBy("code")
        .orderBy("fetched_at", "date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newest_before = F.max("date").over(earlier)
    later = unseen.withColumn("newest_before", newest_before).where(
        F.col("newest_before").isNull() | (F.col("date") > F.col("newest_before"))
    )
    return clean_prices(later.select(*BAR_COLUMNS))


def stream_into_batches(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    n: int = DEFAULT_N,
    m: int = DEFAULT_M,
) -> DataFrame:
    """Append landed feed files to the store until none is left; returns all its bars.

    Restarting with the same ``checkpoint_dir`` goes on with the next files.
    """

    def handle(rows: DataFrame, batch_id: int) -> None:
        recent = appending.read_recent(spark, store_dir, n, m)
        appending.append_bars(store_dir, recent, later_bars(rows, recent), n, m)

    run_batches(read_feed_stream(spark, source_dir), handle, checkpoint_dir)
    return batches.read_bars(spark, store_dir)
