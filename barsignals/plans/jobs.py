"""End-to-end jobs that read the landed tables and write the bar store.

Each job is one entry point with explicit inputs and output folders. Jobs
check their preconditions (non-empty listings, a consistent store) before
writing anything. A job that replaces files it also reads first writes the new
rows to a table in the shared ``spark.checkpoint.dir`` folder, so a lost
executor re-reads that table instead of the replaced files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsignals import schemas, session
from barsignals.functions import signals as S
from barsignals.operators import refresh as R
from barsignals.operators import restatements
from barsignals.operators import universe as U
from barsignals.operators.bars import (
    current_bars,
    require_unique_bars,
    stored_bars,
)
from barsignals.operators.indicators import DEFAULT_M, DEFAULT_N
from barsignals.operators.signals import actionable, latest_signals
from barsignals.sources.store import (
    read_csv_store,
    read_parquet_store,
    write_flat_csv_store,
    write_parquet_store,
)

# A well-formed feed symbol: exchange prefix and six ASCII digits, nothing else.
WELL_FORMED_SYMBOL = r"^(sh|sz)[0-9]{6}\z"

SCREEN_SCHEMA = T.StructType(schemas.SIGNALS.fields + [T.StructField("line", T.StringType())])


def resolve_as_of(feed: DataFrame, as_of: dt.date | None) -> dt.date | None:
    """The given as-of date, or the latest date in the feed."""
    if as_of is not None:
        return as_of
    return feed.agg(F.max("date")).first()[0]


def ingest_listings(spark: SparkSession, sh: DataFrame, sz: DataFrame, out_dir: str) -> DataFrame:
    """Check both listings, write the universe and return it as written."""
    U.require_listings(sh, sz)
    U.universe(sh, sz).write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(schemas.UNIVERSE).parquet(out_dir)


def ingest_feed(
    spark: SparkSession, feed: DataFrame, bars_dir: str, quarantine_dir: str
) -> DataFrame:
    """Split landed feed rows into quarantine and one current bar per (symbol, date).

    A row is malformed when its date is missing or its symbol is not an
    exchange prefix followed by six digits; such rows go to quarantine only.
    Returns the current bars as written.
    """
    ok = F.coalesce(
        F.col("date").isNotNull() & F.col("symbol").rlike(WELL_FORMED_SYMBOL), F.lit(False)
    )
    feed.where(~ok).write.mode("overwrite").parquet(quarantine_dir)
    bars = current_bars(feed.where(ok), keep_fetched_at=True)
    (
        bars.select(
            "code",
            F.substring("symbol", 1, 2).alias("exchange"),
            "symbol",
            "date",
            *schemas.PRICE_COLUMNS,
            "fetched_at",
        )
        .sortWithinPartitions("symbol", "date")
        .write.mode("overwrite")
        .parquet(bars_dir)
    )
    return spark.read.parquet(bars_dir)


def import_history(history: DataFrame, store_dir: str) -> None:
    """Load a flat history table into a store, replacing it whole.

    The store holds each bar once. Of rows that differ only in their stale K,
    D, J, the greatest (k, d, j) stays.
    """
    stale = F.max(F.struct(*schemas.INDICATOR_COLUMNS)).alias("stale")
    rows = history.groupBy(*schemas.BAR_COLUMNS).agg(stale)
    rows = rows.select(*schemas.BAR_COLUMNS, "stale.*")
    write_parquet_store(
        rows.repartition("code").sortWithinPartitions("code", "date"), store_dir, replace_all=True
    )


def refresh_store(
    spark: SparkSession,
    store_dir: str,
    sh: DataFrame,
    sz: DataFrame,
    feed: DataFrame,
    as_of: dt.date | None = None,
    n: int = DEFAULT_N,
    m: int = DEFAULT_M,
) -> DataFrame:
    """Bring the store up to date and return it as stored afterwards.

    Aborts before writing when a listing is empty or the store holds two
    differing bars for one (code, date). Only stocks that gained bars are
    rewritten. A rerun with the same ``as_of`` finds no new
    bars and writes nothing, so a refresh that stopped part-way resumes by
    simply running again.
    """
    return _refresh(spark, store_dir, sh, sz, feed, as_of, n, m, read_parquet_store, write_parquet_store)


def refresh_csv_store(
    spark: SparkSession,
    store_dir: str,
    sh: DataFrame,
    sz: DataFrame,
    feed: DataFrame,
    as_of: dt.date | None = None,
    n: int = DEFAULT_N,
    m: int = DEFAULT_M,
) -> DataFrame:
    """``refresh_store`` for a folder of ``<code>.csv`` files, refreshed in place.

    Only the files of stocks that gained bars are replaced. A folder that does
    not exist is an empty store.
    """

    def replace_files(rebuilt: DataFrame, store_dir: str) -> None:
        with session.materialized(spark, rebuilt, "refresh-rebuilt") as staged:
            write_flat_csv_store(staged, store_dir)

    return _refresh(spark, store_dir, sh, sz, feed, as_of, n, m, read_csv_store, replace_files)


def _refresh(spark, store_dir, sh, sz, feed, as_of, n, m, read_store, write_store) -> DataFrame:
    U.require_listings(sh, sz)
    history = read_store(spark, store_dir)
    require_unique_bars(stored_bars(history))
    as_of = resolve_as_of(feed, as_of)
    if as_of is None:
        return history
    delta = R.delta_bars(R.refresh_plan(U.universe(sh, sz), history), feed, as_of)
    with session.materialized(spark, delta, "refresh-new") as new:
        write_store(R.incremental_parts(history, new, n, m).rebuilt, store_dir)
    return read_store(spark, store_dir)


def build_store(
    spark: SparkSession,
    store_dir: str,
    sh: DataFrame,
    sz: DataFrame,
    feed: DataFrame,
    as_of: dt.date | None = None,
    n: int = DEFAULT_N,
    m: int = DEFAULT_M,
) -> DataFrame:
    """First run: every listed stock's full feed history with K, D, J."""
    U.require_listings(sh, sz)
    as_of = resolve_as_of(feed, as_of)
    bars = R.feed_history(U.universe(sh, sz), current_bars(feed), as_of)
    write_parquet_store(R.recompute(bars, n, m), store_dir, replace_all=True)
    return read_parquet_store(spark, store_dir)


def rebuild_store(
    spark: SparkSession,
    store_dir: str,
    sh: DataFrame,
    sz: DataFrame,
    feed: DataFrame,
    as_of: dt.date | None = None,
    n: int = DEFAULT_N,
    m: int = DEFAULT_M,
) -> DataFrame:
    """Replace the whole store from the current feed, keeping uncovered stocks."""
    U.require_listings(sh, sz)
    history = read_parquet_store(spark, store_dir)
    as_of = resolve_as_of(feed, as_of)
    rebuilt = R.rebuild_parts(U.universe(sh, sz), history, current_bars(feed), as_of, n, m)
    # Every stored stock is among them, so this replaces the whole store.
    write_parquet_store(rebuilt, store_dir)
    return read_parquet_store(spark, store_dir)


def repair_restated_prices(
    spark: SparkSession, feed: DataFrame, out_dir: str, n: int = DEFAULT_N, m: int = DEFAULT_M
) -> DataFrame:
    """Bring every stock's whole history to the vendor's newest price basis.

    Writes the restatements found under ``out_dir/restatements`` and the repaired
    bars with K, D and J under ``out_dir/history``; returns the latter.
    """
    found_dir, history_dir = f"{out_dir}/restatements", f"{out_dir}/history"
    with session.materialized(spark, restatements.price_versions(feed), "price-versions") as versions:
        restatements.restatements(versions).write.mode("overwrite").parquet(found_dir)
        found = spark.read.parquet(found_dir)
        repaired = restatements.repaired_history(versions, found, n, m)
        repaired.write.mode("overwrite").parquet(history_dir)
    return spark.read.schema(repaired.schema).parquet(history_dir)


def with_report_line(signals: DataFrame) -> DataFrame:
    """Add the report line to actionable signal rows."""
    return signals.withColumn(
        "line", S.report_line(F.col("code"), F.col("signal"), F.col("message"))
    )


def write_report(screen: DataFrame, report_dir: str) -> None:
    """Write one text line per actionable signal."""
    screen.select("line").write.mode("overwrite").text(report_dir)


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """Report lines as (code, line), the code read from the line itself."""
    lines = spark.read.text(report_dir).select(F.col("value").alias("line"))
    code = F.regexp_extract("line", "^" + S.REPORT_CODE + "(.*?)" + S.REPORT_SIGNAL, 1)
    return lines.select(code.alias("code"), "line")


def screen_store(store: DataFrame, n: int = DEFAULT_N, m: int = DEFAULT_M) -> DataFrame:
    """Actionable latest signals over stored bars, K, D, J recomputed."""
    return with_report_line(actionable(latest_signals(stored_bars(store), n, m)))


def market_screen(
    spark: SparkSession,
    store_dir: str,
    out_dir: str,
    sh: DataFrame,
    sz: DataFrame,
    feed: DataFrame,
    as_of: dt.date | None = None,
    n: int = DEFAULT_N,
    m: int = DEFAULT_M,
) -> DataFrame:
    """Refresh the store, then report every stored stock's actionable latest signal.

    Writes the refreshed store, the screen table under ``out_dir/screen`` and
    the report lines as text under ``out_dir/report``; returns the screen.
    """
    store = refresh_store(spark, store_dir, sh, sz, feed, as_of, n, m)
    screen_dir = f"{out_dir}/screen"
    screen_store(store, n, m).write.mode("overwrite").parquet(screen_dir)
    screen = spark.read.schema(SCREEN_SCHEMA).parquet(screen_dir)
    write_report(screen, f"{out_dir}/report")
    return screen


def screen_feed(
    spark: SparkSession,
    feed: DataFrame,
    out_dir: str,
    as_of: dt.date | None = None,
    n: int = DEFAULT_N,
    m: int = DEFAULT_M,
) -> DataFrame:
    """Actionable latest signals straight from the feed, with no store.

    Writes the signal table under ``out_dir/screen`` and the report lines
    under ``out_dir/report``; returns the signal table.
    """
    as_of = resolve_as_of(feed, as_of)
    # Current bars are unique per (code, date): the indicator needs no other column.
    bars = current_bars(feed).where(F.col("date") <= F.lit(as_of)).select(
        "code", "date", "high", "low", "close"
    )
    screen_dir = f"{out_dir}/screen"
    with_report_line(actionable(latest_signals(bars, n, m))).write.mode("overwrite").parquet(
        screen_dir
    )
    screen = spark.read.schema(SCREEN_SCHEMA).parquet(screen_dir)
    write_report(screen, f"{out_dir}/report")
    return screen.select(*schemas.SIGNALS.fieldNames())
