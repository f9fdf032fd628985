"""Prepares a corpus for training: five stages, each over all that the one before kept.

Every stage takes (spark, docs, tables_dir), where ``docs`` has the columns of
the documents table, and returns a DataFrame. ``run`` writes each stage's
result to the shared folder and reads it again for the next.

Rows that repeat a document's id and text count once. Different texts under
one id are documents of their own and keep that id.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.byte_pairs import encode_and_decode
from barsignals.llm.language_evidence import (
    UNDETERMINED,
    document_texts,
    fit_text_model,
    identify_languages,
)
from barsignals.llm.near_duplicates import near_duplicates
from barsignals.llm.phrase_index import contamination
from barsignals.llm.repeated_passages import remove_repeats
from barsignals.llm.work_tables import WorkTables, broadcast_if_small, results_removed

#: Ids up to which a list of rejected documents is broadcast (about 20 MB).
BROADCAST_ROWS = 500_000


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _each_text_once(stage: Stage) -> Stage:
    """Gives ``stage`` one row per id and text, and no id twice.

    Where an id has several texts, all but one go by a hash of id and text
    within the stage.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        if repeated.isEmpty():
            return stage(spark, docs, tables_dir)
        repeated = broadcast_if_small(repeated, BROADCAST_ROWS)
        others = [name for name in docs.columns if name not in ("doc_id", "text")]
        with WorkTables(spark, "repeated-ids") as work:
            texts = work.save(
                docs.join(repeated, "doc_id", "left_semi")
                .groupBy("doc_id", "text")
                .agg(F.min(F.struct(*others)).alias("others"))
                .withColumn("hash", F.xxhash64("doc_id", "text")),
                "texts",
            )
            first = texts.groupBy("doc_id").agg(F.min("hash").alias("first"))
            own_id = F.when(F.col("hash") == F.col("first"), F.col("doc_id")).otherwise(F.col("hash"))
            texts = work.keep(
                texts.join(first, "doc_id").select(own_id.alias("own_id"), "doc_id", "text", "others")
            )
        single = docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
        found = stage(
            spark,
            single.unionByName(texts.select(F.col("own_id").alias("doc_id"), "text", "others.*")),
            tables_dir,
        )
        shared_id = "_".join(["shared_id", *found.columns])  # a name that no column has
        renamed = texts.where("own_id <> doc_id").select(
            F.col("own_id").alias("doc_id"), F.col("doc_id").alias(shared_id)
        )
        return (
            found.join(broadcast_if_small(renamed, BROADCAST_ROWS), "doc_id", "left")
            .withColumn("doc_id", F.coalesce(shared_id, "doc_id"))
            .select(found.columns)
        )

    return run_stage


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(rejected, BROADCAST_ROWS), "doc_id", "left_anti").select(
        docs.columns
    )


@_each_text_once
def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in no known language. Without labelled documents none is known, and all stay."""
    model = fit_text_model(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    if model.languages == [UNDETERMINED]:
        return docs
    found = identify_languages(spark, document_texts(docs), model)
    rejected = found.where(F.col("language") == UNDETERMINED).select(F.col("id").alias("doc_id"))
    return _without(docs, rejected)


@_each_text_once
def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return _without(docs, near_duplicates(spark, docs).where("not kept").select("doc_id"))


@_each_text_once
def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that repeat across documents; documents of nothing else go."""
    kept = remove_repeats(spark, docs).where("n_removed = 0 or n_removed < n_words")
    others = docs.drop("text", "n_chars")
    return (
        others.join(kept.select("doc_id", "text"), "doc_id")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(docs.columns)
    )


@_each_text_once
def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that share a run of ten words with a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, contamination(spark, docs, items).where("contaminated").select("doc_id"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, as little-endian unsigned 32-bit integers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_and_decode(docs, ranks).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    )


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    with WorkTables(spark, "corpus") as work:
        for name, stage in STAGES[:-1]:
            with results_removed(spark):
                docs = work.save(stage(spark, docs, tables_dir), name)
        return work.keep(STAGES[-1][1](spark, docs, tables_dir))
