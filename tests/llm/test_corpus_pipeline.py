"""Stages of the corpus pipeline on repeated rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from barsignals.session import checkpoint_root
from corpus_pipeline import STAGES


def words(count: int, seed: int) -> str:
    picks = random.Random(seed)
    return " ".join(f"{picks.choice('abcdefgh')}{picks.randrange(60)}" for _ in range(count))


def test_stages_keep_repeated_rows_once_and_each_text_of_an_id(spark, sf001):
    long, short, one, other = words(80, 1), words(9, 2), words(60, 3), words(70, 4)
    texts = [(1, long), (1, long), (2, short), (2, short), (3, one), (3, other), (4, other), (5, None), (5, None)]
    docs = spark.createDataFrame(
        [(i, text, "en", "made up", text and len(text)) for i, text in texts],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    stages = dict(STAGES)
    for name in ("near_duplicates", "repeated_passages", "benchmarks"):
        docs = spark.createDataFrame(stages[name](spark, docs, sf001).collect(), docs.schema)
        found = [(r.doc_id, r.text) for r in docs.collect()]
        assert sorted(text or "" for _, text in found) == sorted([long, short, one, other, ""])
        assert {(1, long), (2, short), (3, one)} <= set(found)


@pytest.mark.parametrize("label", ["en", None])
def test_whole_run(spark, tmp_path, label):
    copy, item, own = words(60, 5), words(12, 6), words(70, 7)
    texts = [copy, copy, f"{own} {item}", own + " end", None, words(40, 8)]
    docs = [(i, text, label, "made up", 1, i) for i, text in enumerate(texts)]
    docs += [docs[0], (1, words(45, 9), label, "made up", 1, 7)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, own_id long"
    spark.createDataFrame(docs, columns).write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    shared = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(shared))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.n_tokens == len(r.ids) // 4 for r in found)
    assert len([r for r in found if r.doc_id in (0, 1)]) == 2
    assert not [r for r in found if r.doc_id == 2] and [r for r in found if r.doc_id == 5]
    left = set(os.listdir(shared)) - before
    assert left and all("result" in name for name in left)


def test_run_without_documents(spark, tmp_path):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], columns).write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([], "item_id string, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
