"""Token ids of a corpus in files of directly addressable codes, in document order.

Odd input: a null text counts as empty, and every document ends with the end
id. Rows that repeat a document id stay apart, each with its own ids. Extra
columns are ignored. An empty table gives no files.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals.llm.addressable_codes import CodeReader, write_codes
from barsignals.llm.shared_files import new_file, one_task_per_file, open_file
from barsignals.llm.word_hashes import text_slices
from barsignals.llm.word_memory import WordMemory
from barsignals.llm.work_tables import WorkTables

#: Ids after which a task starts its next file.
FILE_TOKENS = 8_000_000

SLICE_CHARS = 4_000_000

#: Words whose ids a worker remembers; about 100 MB.
MOST_REMEMBERED = 500_000

FILES = "path string, first_doc long, n_docs long, n_tokens long"


@functools.lru_cache(maxsize=1)
def _word_memory(definition: str) -> WordMemory:
    """The tokenizer in ``definition``, kept with its words for a worker's later tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def encode(words: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", word.ids).tobytes() for word in found]

    return WordMemory(encode, MOST_REMEMBERED)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write the ids to ``folder``, by ascending doc_id.

    ``tokenizer_path`` is a JSON file of the tokenizers library with a byte-level
    vocabulary. Running the
    returned frame writes the files; it describes each: path, first_doc,
    n_docs, n_tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _word_memory(definition.value)
        end = np.uint32(end_id).tobytes()
        task, number = TaskContext.get().partitionId(), 0
        keys: list[int] = []
        ids: list[np.ndarray] = []
        total = 0

        def finish() -> pa.RecordBatch:
            path = f"{folder}/tokens-{task:06d}-{number:04d}.dac"
            with new_file(path) as file:
                write_codes(file, keys, [len(x) for x in ids], np.concatenate(ids))
            row = {"path": path, "first_doc": keys[0], "n_docs": len(keys), "n_tokens": total}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            texts = batch.column("text").to_pylist()
            doc_ids = batch.column("doc_id").to_pylist()
            for part in text_slices(texts, SLICE_CHARS):
                for found in memory.ids(texts[part]):
                    ids.append(np.frombuffer(found + end, "<u4"))
                    total += len(ids[-1])
                keys += doc_ids[part]
                if total >= FILE_TOKENS:
                    yield finish()
                    keys, ids, total, number = [], [], 0, number + 1
        if keys:
            yield finish()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id").mapInArrow(write, FILES)


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in ``files``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    codes = CodeReader(file)
                    starts = np.concatenate([[0], codes.ends[:-1]])
                    for some in np.array_split(np.arange(len(starts)), len(starts) // 500 + 1):
                        ids = codes.range(int(starts[some[0]]), int(codes.ends[some[-1]]))
                        lists = np.split(ids, codes.ends[some[:-1]] - starts[some[0]])
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(codes.keys[some]),
                                pa.array(starts[some] + row["start"]),
                                pa.array([x.astype("<u4").tobytes() for x in lists], pa.binary()),
                            ],
                            ["doc_id", "start", "ids"],
                        )

    columns = placed.select("path", "start", "first_doc")
    return one_task_per_file(columns, "path").mapInArrow(read, "doc_id long, start long, ids binary")


def document_token_ranges(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from their files.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with WorkTables(spark, "token-files") as work:
        written = write_token_files(docs, work.folder("files"), tokenizer, end_id=2)
        ids = read_token_files(work.save(written, "written"))
        return work.keep(
            ids.select(
                "doc_id",
                "start",
                (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                F.crc32("ids").alias("ids_crc32"),
            )
        )
