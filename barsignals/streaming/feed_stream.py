"""Structured Streaming over landed feed files.

Landed feed files are read as a stream, one or more whole fetches per file
and files arriving in fetch order. One stateful operator,
``applyInPandasWithState`` over groups of symbols, decides which rows are
accepted (a date later than every date already accepted for the symbol) and
carries K, D and J forward bar by bar, so each accepted bar's values are final
when emitted. Everything downstream is ordinary column expressions and sinks.

Sinks are written so that a micro-batch replayed after a failure leaves the
same result:

* append sinks use Spark's file sink, whose commit log records each batch
  exactly once;
* ``foreachBatch`` sinks overwrite a folder named by the batch id, whole
  stocks of the bar store, or the older of a small table's two versions,
  with values that do not depend on how often the batch ran.

Each micro-batch is bounded by ``maxFilesPerTrigger``, which also bounds how
many rows of one hot symbol a single state update sees.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from barsignals import schemas, session
from barsignals.functions import signals as S
from barsignals.functions.columns import code_of_symbol
from barsignals.operators.bars import clean_prices, require_unique_bars, stored_bars
from barsignals.operators.indicators import DEFAULT_M, DEFAULT_N
from barsignals.operators.refresh import last_stored_dates, recompute
from barsignals.sources.store import read_parquet_store, write_parquet_store
from barsignals.streaming import kernel

cloudpickle.register_pickle_by_value(kernel)

FEED_VALUES = ["open", "high", "low", "close", "volume", "amount", "outstanding_share", "turnover"]

#: Groups that share out the symbols. A state update costs much the same for one symbol
#: as for hundreds. A stream's checkpoint depends on this number.
SYMBOL_GROUPS = 64

SYMBOL_STATE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("mark", T.DateType()),
        T.StructField("lows", T.ArrayType(T.DoubleType())),
        T.StructField("highs", T.ArrayType(T.DoubleType())),
        T.StructField("k", T.DoubleType()),
        T.StructField("wk", T.DoubleType()),
        T.StructField("d", T.DoubleType()),
        T.StructField("wd", T.DoubleType()),
        T.StructField("last_j", T.DoubleType()),
    ]
)

STATE_SCHEMA = T.StructType([T.StructField("symbols", T.ArrayType(SYMBOL_STATE))])

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in FEED_VALUES]
    + [
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("k", T.DoubleType()),
        T.StructField("d", T.DoubleType()),
        T.StructField("j", T.DoubleType()),
        T.StructField("prev_j", T.DoubleType()),
    ]
)


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed feed files as a stream, oldest file first, with the fixed feed schema."""
    return (
        spark.readStream.schema(schemas.BAR_FEED)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def scored_rows(
    stream: DataFrame,
    marks: DataFrame | None = None,
    n: int = DEFAULT_N,
    m: int = DEFAULT_M,
) -> DataFrame:
    """Every streamed row with ``accepted`` and, for accepted rows, k, d, j, prev_j.

    ``marks`` (code, last_date) seeds the accepted-date mark of codes that
    already have stored bars; it is joined to the stream as a static table.
    """
    rows = clean_prices(stream, FEED_VALUES).withColumn("code", code_of_symbol("symbol"))
    if marks is None:
        rows = rows.withColumn("seed_mark", F.lit(None).cast("date"))
    else:
        seeds = marks.select("code", F.col("last_date").alias("seed_mark"))
        rows = rows.join(seeds, "code", "left")
    group = F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_GROUPS)).alias("symbol_group")
    rows = rows.select("symbol", "code", "date", *FEED_VALUES, "fetched_at", "seed_mark", group)
    columns = SCORED_SCHEMA.fieldNames()

    def step(key, frames, state):
        return kernel.run_group(key, frames, state, n, m, columns)

    return rows.groupBy("symbol_group").applyInPandasWithState(
        step, SCORED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def with_stream_signals(scored: DataFrame) -> DataFrame:
    """Accepted rows with signal and message, as in the batch screen."""
    accepted = scored.where(F.col("accepted"))
    signal = S.classify(F.col("j"), F.col("prev_j"))
    return accepted.withColumn("signal", signal).withColumn(
        "message", S.message(F.col("signal"), F.col("date"), F.col("j"))
    )


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def run_append(frame: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Append rows to a Parquet file sink until the source is drained."""
    _run(frame.writeStream.format("parquet").option("path", sink_dir).outputMode("append"), checkpoint_dir)


def run_batches(
    frame: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_dir: str
) -> None:
    """Run ``handle(batch, batch_id)`` on every micro-batch until the source is drained."""
    _run(frame.writeStream.foreachBatch(handle).outputMode("append"), checkpoint_dir)


def kdj_stream(scored: DataFrame) -> DataFrame:
    """(code, date, k, d, j) of every accepted bar."""
    return scored.where(F.col("accepted")).select("code", "date", "k", "d", "j")


def alert_stream(scored: DataFrame) -> DataFrame:
    """Accepted bars that signal BUY or SELL, with the fetch that brought them."""
    return with_stream_signals(scored).where(S.is_actionable(F.col("signal"))).select(
        "code", "date", "j", "signal", "message", "fetched_at"
    )


def _newest_version(
    spark: SparkSession, table_dir: str, schema: T.StructType, below: int | None = None
) -> tuple[DataFrame, int | None]:
    """Rows of a table's newest version, older than batch ``below`` if given, and its slot.

    Only committed output is visible to a read, so a version that a failed
    batch left half-written never shows up here.
    """
    stored = T.StructType(
        [*schema.fields, T.StructField("version", T.LongType()), T.StructField("slot", T.IntegerType())]
    )
    nothing = spark.createDataFrame([], schema)
    try:
        versions = spark.read.schema(stored).parquet(table_dir)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or ""):
            return nothing, None
        raise
    if below is not None:
        versions = versions.where(F.col("version") < below)
    newest = versions.agg(F.max(F.struct("version", "slot"))).first()[0]
    if newest is None:
        return nothing, None
    rows = versions.where((F.col("slot") == newest.slot) & (F.col("version") == newest.version))
    return rows.select(*schema.fieldNames()), newest.slot


def _write_version(rows: DataFrame, table_dir: str, batch_id: int, prior_slot: int | None) -> None:
    """Write a whole table as the version of one batch, beside the version it was made from.

    Versions alternate between two slots. The one that a replay of this batch
    reads stays, the one before it is overwritten, and so a table never holds
    more than two, restarts included.
    """
    slot = 0 if prior_slot is None else 1 - prior_slot
    (
        rows.withColumn("version", F.lit(batch_id).cast("long"))
        .coalesce(1)
        .write.mode("overwrite")
        .parquet(f"{table_dir}/slot={slot}")
    )


def upsert_latest(spark: SparkSession, latest_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler keeping one row per code: its latest accepted bar's signal.

    The table has one row per stock, so every batch writes it whole.
    """
    columns = schemas.SIGNALS.fieldNames()
    values = [column for column in columns if column != "code"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        prior, slot = _newest_version(spark, latest_dir, schemas.SIGNALS, batch_id)
        signals = prior.unionByName(with_stream_signals(batch).select(*columns))
        last = signals.groupBy("code").agg(F.max_by(F.struct(*values), "date").alias("row"))
        _write_version(last.select("code", "row.*"), latest_dir, batch_id, slot)

    return handle


def read_latest(spark: SparkSession, latest_dir: str) -> DataFrame:
    """The latest-signal table kept by ``upsert_latest``."""
    return _newest_version(spark, latest_dir, schemas.SIGNALS)[0]


BREADTH_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("bars", T.LongType()),
        T.StructField("buy", T.LongType()),
        T.StructField("sell", T.LongType()),
    ]
)


def update_breadth(spark: SparkSession, breadth_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler adding a batch's per-day counts to the breadth table.

    The table has one row per trading day, so every batch writes it whole,
    from the newest version older than itself plus its own counts. A replayed
    batch therefore counts nothing twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        prior, slot = _newest_version(spark, breadth_dir, BREADTH_SCHEMA, batch_id)
        signals = with_stream_signals(batch)
        counts = signals.groupBy("date").agg(
            F.count(F.lit(1)).alias("bars"),
            F.count_if(F.col("signal") == F.lit(S.BUY)).alias("buy"),
            F.count_if(F.col("signal") == F.lit(S.SELL)).alias("sell"),
        )
        totals = [F.sum(c).alias(c) for c in ("bars", "buy", "sell")]
        counts = prior.unionByName(counts).groupBy("date").agg(*totals)
        _write_version(counts, breadth_dir, batch_id, slot)

    return handle


def read_breadth(spark: SparkSession, breadth_dir: str) -> DataFrame:
    """The newest committed version of the breadth table."""
    return _newest_version(spark, breadth_dir, BREADTH_SCHEMA)[0]


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)


ACCEPTED_SCHEMA = T.StructType(
    [f for f in SCORED_SCHEMA.fields if f.name in ("symbol", "date", *FEED_VALUES)]
    + [T.StructField("batch", T.LongType())]
)


def quarantine_rejects(spark: SparkSession, accepted_dir: str, quarantine_dir: str):
    """foreachBatch handler diverting rejected rows, with a reason, to quarantine.

    Accepted bars are kept per batch (``batch=<id>`` folders) so a rejected
    row can be compared with the bar accepted for its (symbol, date), which
    was accepted in this batch or an earlier one. Later batches hold later bars,
    so the dates of the rejected rows tell the scan which files to skip, and
    refetched recent bars cost the same however long the stream has run. A
    rejected row is a
    ``repeat`` of an equal accepted bar, ``restated`` if that bar differs, and
    ``late`` if no bar of its date was accepted.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Written once: each use of the batch itself would run the state step again.
        with session.materialized(spark, batch, f"feed-batch-{batch_id}") as rows:
            divert(rows, batch_id)

    def divert(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("accepted")).select("symbol", "date", *FEED_VALUES)
        kept.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(accepted_dir)
        rejected = batch.where(~F.col("accepted"))
        first, last = rejected.agg(F.min("date"), F.max("date")).first()
        known = spark.read.schema(ACCEPTED_SCHEMA).parquet(accepted_dir).where(
            (F.col("batch") <= batch_id) & F.col("date").between(F.lit(first), F.lit(last))
        )
        near = known.join(rejected.select("symbol", "date").distinct(), ["symbol", "date"], "left_semi")
        ref = near.select(
            "symbol", "date", F.lit(True).alias("seen"), *[F.col(c).alias(f"acc_{c}") for c in FEED_VALUES]
        )
        joined = rejected.join(ref, ["symbol", "date"], "left")
        same = F.lit(True)
        for c in FEED_VALUES:
            same = same & F.col(c).eqNullSafe(F.col(f"acc_{c}"))
        reason = (
            F.when(F.col("seen").isNull(), F.lit("late"))
            .when(same, F.lit("repeat"))
            .otherwise(F.lit("restated"))
        )
        (
            joined.select("symbol", "date", "fetched_at", reason.alias("reason"))
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(quarantine_dir)
        )

    return handle


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Every quarantined row with its reason."""
    try:
        df = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_dir)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or ""):
            return spark.createDataFrame([], QUARANTINE_SCHEMA)
        raise
    return df.select(*QUARANTINE_SCHEMA.fieldNames())


def merge_into_store(spark: SparkSession, store_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler merging accepted bars into the bar store.

    For the codes that gained bars, stored bars and new bars are unioned by
    (code, date), K, D, J are recomputed over each such code's whole history
    and only those codes are rewritten. Identical rows collapse, so
    a replayed batch leaves the store as it was.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted = batch.where(F.col("accepted")).select(*schemas.BAR_COLUMNS)
        # Written once: each use of the batch itself would run the state step again.
        with session.materialized(spark, accepted, f"store-batch-{batch_id}") as new:
            merge(new)

    def merge(new: DataFrame) -> None:
        changed = new.select("code").distinct()
        old = read_parquet_store(spark, store_dir).select(*schemas.BAR_COLUMNS)
        old = old.join(changed, "code", "left_semi")
        # One distinct over stored and new bars together drops stale K, D, J
        # duplicates and any bar a replayed batch already merged.
        write_parquet_store(recompute(old.unionByName(new).dropDuplicates()), store_dir)

    return handle


def store_marks(spark: SparkSession, store_dir: str) -> DataFrame:
    """(code, last_date) of every stored code: where each code's stream starts."""
    return last_stored_dates(read_parquet_store(spark, store_dir))


def stream_kdj(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """K, D, J of every accepted streamed bar, appended to ``out_dir/kdj``."""
    scored = scored_rows(read_feed_stream(spark, source_dir))
    run_append(kdj_stream(scored), f"{out_dir}/kdj", f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/kdj").select("code", "date", "k", "d", "j")


def stream_alerts(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """One alert per accepted BUY or SELL bar, appended to ``out_dir/alerts``."""
    scored = scored_rows(read_feed_stream(spark, source_dir))
    run_append(alert_stream(scored), f"{out_dir}/alerts", f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/alerts").select(
        "code", "date", "j", "signal", "message", "fetched_at"
    )


def stream_latest_signal(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Latest signal per code, upserted into ``out_dir/latest`` batch by batch."""
    scored = scored_rows(read_feed_stream(spark, source_dir))
    run_batches(scored, upsert_latest(spark, f"{out_dir}/latest"), f"{out_dir}/checkpoint")
    return read_latest(spark, f"{out_dir}/latest")


def stream_breadth(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Per-day bar, BUY and SELL counts of accepted bars, kept in ``out_dir/breadth``."""
    scored = scored_rows(read_feed_stream(spark, source_dir))
    run_batches(scored, update_breadth(spark, f"{out_dir}/breadth"), f"{out_dir}/checkpoint")
    return read_breadth(spark, f"{out_dir}/breadth")


def stream_quarantine(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Rejected streamed rows with their reason, in ``out_dir/quarantine``."""
    scored = scored_rows(read_feed_stream(spark, source_dir))
    handler = quarantine_rejects(spark, f"{out_dir}/accepted", f"{out_dir}/quarantine")
    run_batches(scored, handler, f"{out_dir}/checkpoint")
    return read_quarantine(spark, f"{out_dir}/quarantine")


def stream_into_store(
    spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Merge streamed bars into the bar store; returns the store afterwards.

    Each code's accepted-date mark starts at its last stored date. Restarting
    with the same ``checkpoint_dir`` resumes after the last committed batch.
    Refuses a store that holds two differing bars for one (code, date).
    """
    require_unique_bars(stored_bars(read_parquet_store(spark, store_dir)))
    # Frozen before the stream starts: the store's files change as batches merge.
    with session.materialized(spark, store_marks(spark, store_dir), "store-marks") as marks:
        scored = scored_rows(read_feed_stream(spark, source_dir), marks)
        run_batches(scored, merge_into_store(spark, store_dir), checkpoint_dir)
    return read_parquet_store(spark, store_dir)
