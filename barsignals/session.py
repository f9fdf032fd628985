"""Session settings and shared work folders.

Jobs that write intermediate tables put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local temporary
folder, so a lost executor can always re-read them.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names, made active for ``checkpoint()``.

    On a cluster the folder must be configured (``spark.checkpoint.dir``), so
    that every executor can reach what a job writes there. A local-mode
    session runs on one machine, so when it names no folder a fresh local one
    is taken.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; configure a shared folder for job outputs"
            )
        root = tempfile.mkdtemp(prefix="barsignals-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"barsignals-{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def materialized(spark: SparkSession, df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written once to a fresh Parquet table in the shared folder, read back.

    This cuts the lineage in a single pass (``DataFrame.checkpoint()`` would
    run the plan once to count and again to write its files); a lost
    executor re-reads the written files instead of recomputing the plan. The
    table is removed when the block succeeds, since this call made it. After an
    error it stays, as it may hold the only copy of rows that a failed write
    had already replaced; a note on the error names its path.
    """
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    except Exception as error:
        error.add_note(f"the staged rows are kept in {path}")
        raise
    remove_own_folder(spark, path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_path.getFileSystem(conf).delete(hadoop_path, True)


def tuned_builder(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Settings the jobs rely on: adaptive execution, skew splitting, UTC."""
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
