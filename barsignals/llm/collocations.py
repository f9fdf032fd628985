"""Words that stand together more often than their own counts suggest, for each language.

Texts are read by prefix-free parsing. A word whose hash ends in zeros starts a new
chunk, so equal passages fall into equal chunks wherever they stand. Each chunk also
holds the first words of the next one, as many as the longest phrase may reach over.
Equal chunks become one row of a dictionary with the number of times they occur in
the parse. Phrases are then counted inside each distinct chunk, times that number. A
phrase belongs to the chunk in which it starts, so none counts twice.

Words are compared with A-Z in lower case. They are split by spaces and tabs, and a
phrase never reaches over a line end or one of ``.,;:!?``.

Odd input: null texts have no words, and a null language counts as ``und``. Repeated
rows count each time. Extra columns are ignored. A phrase that fills a third of a
corpus reaches the merge once from each batch of chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals.llm.linkage import whole_groups
from barsignals.llm.word_hashes import Words, hash_words, mix, small_batches, text_slices
from barsignals.llm.work_tables import WorkTables

NO_LANGUAGE = "und"

#: One word in this many starts a chunk.
CHUNK_WORDS = 32

SLICE_CHARS = 1_000_000

#: Bytes of distinct chunks that a task counts at once.
COUNTED_BYTES = 8 << 20

#: Text for each bucket in which counts of a language are merged.
BUCKET_BYTES = 1 << 20

_TEXT_END = 0xFF  # no byte of UTF-8
_NORMAL = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n"
)


def read_words(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """The words of ``texts``, and for each whether one space joins it to the next.

    Pieces end in line ends afterwards, and there is one space between words of a piece.
    """
    end = bytes([_TEXT_END])
    data = np.frombuffer(end.join([b"", *texts, b""]).translate(_NORMAL), np.uint8)
    gap = (data == 0x20) | (data == 0x0A) | (data == _TEXT_END)
    needed = np.ones(len(data), bool)
    needed[1:] = (data[1:] != 0x20) | ~gap[:-1]
    data, gap = data[needed], gap[needed]
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    begin, stop = edges[::2], edges[1::2]
    first = np.searchsorted(begin, np.flatnonzero(data == _TEXT_END))
    joined = np.zeros(len(begin), bool)
    joined[:-1] = (begin[1:] == stop[:-1] + 1) & (data[stop[:-1]] == 0x20)
    normal = np.where(data == _TEXT_END, np.uint8(0x0A), data)
    return Words(normal.tobytes(), begin, stop, first), joined


def _parse(overlap: int):
    """Chunks of each text: language, the chunk's text, and how many of its words are its own."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, langs = batch.column("text").to_pylist(), batch.column("lang")
            for part in text_slices(texts, SLICE_CHARS):
                yield _chunks(texts[part], langs.slice(part.start, part.stop - part.start), overlap)

    return parse


def _chunks(texts: list[str | None], langs: pa.Array, overlap: int) -> pa.RecordBatch:
    words, _ = read_words([(text or "").encode("utf-8", "surrogatepass") for text in texts])
    opens = hash_words(words) % np.uint64(CHUNK_WORDS) == 0
    filled = np.flatnonzero(np.diff(words.first))
    opens[words.first[filled]] = True
    start = np.flatnonzero(opens)
    stop = np.append(start[1:], len(opens))
    text = np.searchsorted(words.first, start, side="right") - 1
    last = np.minimum(stop + overlap, words.first[text + 1]) - 1
    begin, end = words.begin[start].tolist(), words.end[last].tolist()
    chunks = [words.data[a:b] for a, b in zip(begin, end, strict=True)]
    return pa.RecordBatch.from_arrays(
        [langs.take(pa.array(text)), pa.array(chunks, pa.binary()), pa.array(stop - start, pa.int64())],
        ["lang", "chunk", "own"],
    )


def chunk_dictionary(docs: DataFrame, overlap: int) -> DataFrame:
    """(lang, chunk, own, times): each distinct chunk and its frequency in the parse."""
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    chunks = texts.mapInArrow(_parse(overlap), "lang string, chunk binary, own long")
    return chunks.groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


def _count(longest: int, buckets: int):
    """Counts of all phrases in distinct chunks, packed by the bucket that merges them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("chunk").nbytes
            if size > COUNTED_BYTES:
                yield from _packed(pa.Table.from_batches(held), longest, buckets)
                held, size = [], 0
        if held:
            yield from _packed(pa.Table.from_batches(held), longest, buckets)
        pa.default_memory_pool().release_unused()

    return count


def _packed(chunks: pa.Table, longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    langs = chunks.column("lang").combine_chunks().dictionary_encode()
    codes = langs.indices.to_numpy()
    for code, lang in enumerate(langs.dictionary.to_pylist()):
        of_lang = chunks.filter(pa.array(codes == code))
        for data, begin, end, counts, hashes in phrase_counts(of_lang, longest):
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.flatnonzero(np.diff(bucket[order], prepend=-1)).tolist()
            phrases, packed = [], []
            for a, b in zip(edges, [*edges[1:], len(order)], strict=True):
                mine = order[a:b]
                places = zip(begin[mine].tolist(), end[mine].tolist(), strict=True)
                phrases.append(b"\n".join([*(data[i:j] for i, j in places), b""]))
                packed.append(counts[mine].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(packed), pa.string()),
                    pa.array(bucket[order[edges]]),
                    pa.array(phrases, pa.binary()),
                    pa.array(packed, pa.binary()),
                ],
                ["lang", "bucket", "phrases", "counts"],
            )


def phrase_counts(
    chunks: pa.Table, longest: int
) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: distinct phrases as begins and ends in a text, their counts and hashes.

    The empty phrase, which comes first, occurs once for each word.
    """
    words, joined = read_words(chunks.column("chunk").to_pylist())
    own, times = (chunks.column(name).to_numpy() for name in ("own", "times"))
    text = words.text_of
    start = np.flatnonzero(np.arange(len(text)) - words.first[text] < own[text])
    times = times[text]
    none = np.zeros(1, np.int64)
    yield b"", none, none, np.array([times[start].sum()], np.int64), none.view(np.uint64)
    hashes = hash_words(words)
    word = pd.factorize(hashes)[0].astype(np.int64)
    known = int(word.max(initial=0)) + 1
    phrase, hashed = word[start], hashes[start]
    for length in range(1, longest + 1):
        if length > 1:
            more = joined[start + length - 2]
            start = start[more]
            added = start + length - 1
            phrase = pd.factorize(phrase[more] * known + word[added])[0].astype(np.int64)
            hashed = mix(hashed[more] + np.uint64(length)) + hashes[added]
        if not len(start):
            return
        counts = np.bincount(phrase, times[start]).astype(np.int64)
        example = np.zeros(len(counts), np.int64)
        example[phrase[::-1]] = np.arange(len(phrase))[::-1]
        used = np.flatnonzero(counts)
        example = example[used]
        begin, end = words.begin[start[example]], words.end[start[example] + length - 1]
        yield words.data, begin, end, counts[used], mix(hashed[example])


def _merge(least: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["lang", "bucket"]):
            data = b"".join(group.column("phrases").to_pylist())
            ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 0x0A) + 1
            offsets = np.append(0, ends).astype(np.int64)
            phrases = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            )
            counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), np.int64)
            total = pa.table({"phrase": phrases, "n": counts}).group_by("phrase").aggregate([("n", "sum")])
            total = total.filter(pa.array(total.column("n_sum").to_numpy() >= least))
            lang = group.column("lang")[0].as_py()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(total), pa.string()),
                    pa.array([phrase[:-1] for phrase in total.column("phrase").to_pylist()], pa.binary()),
                    total.column("n_sum").combine_chunks(),
                ],
                ["lang", "phrase", "n"],
            )

    return merge


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, phrase, n): phrases of up to ``longest`` words that occur ``least`` times or more.

    The empty phrase stands for all words of a language.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = chunk_dictionary(docs, longest - 1).mapInArrow(
        _count(longest, size // BUCKET_BYTES + 1), "lang string, bucket long, phrases binary, counts binary"
    )
    return (
        counts.repartition("lang", "bucket")
        .sortWithinPartitions("lang", "bucket")
        .mapInArrow(_merge(least), "lang string, phrase binary, n long")
        .withColumn("phrase", F.col("phrase").cast("string"))
    )


def _inner_phrases(words: F.Column) -> F.Column:
    """All shorter runs of two words or more inside ``words``."""
    return F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size(words) - 1),
            lambda length: F.transform(
                F.sequence(F.lit(1), F.size(words) - length + 1),
                lambda at: F.concat_ws(" ", F.slice(words, at, length)),
            ),
        )
    )


def collocations(
    spark: SparkSession,
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    share: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has lang and text. A phrase of two words or more is a candidate if it
    occurs ``least`` times. It is cut in two where ``a * a / (l * r)`` is lowest, in
    millionths: a counts the phrase, l and r its parts, n all words. Candidates go if
    one longer candidate around them has ``share`` percent of their count.
    """
    with WorkTables(spark, "collocations") as work:
        counted = work.save(frequent_phrases(docs, longest, least), "phrases")
        words = F.split("phrase", " ")
        found = counted.where(F.size(words) > 1).withColumnRenamed("n", "a")
        cut = F.explode(F.sequence(F.lit(1), F.size(words) - 1))
        cuts = found.withColumn("cut", cut).select(
            "lang",
            "phrase",
            "a",
            "cut",
            F.concat_ws(" ", F.slice(words, 1, F.col("cut"))).alias("left"),
            F.concat_ws(" ", F.slice(words, F.col("cut") + 1, F.size(words))).alias("right"),
        )
        for side, count in (("left", "l"), ("right", "r")):
            part = counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
            cuts = cuts.join(part, ["lang", side])
        exact = {name: f"cast({name} as decimal(18, 0))" for name in "alr"}
        score = F.expr("1000000 * {a} * {a} div ({l} * {r})".format(**exact))
        scored = (
            cuts.withColumn("score", score)
            .groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        )
        around = (
            found.where(F.size(words) > 2)
            .select("lang", F.explode(_inner_phrases(words)).alias("phrase"), "a")
            .groupBy("lang", "phrase")
            .agg(F.max("a").alias("longer"))
        )
        alone = scored.join(around, ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))
        )
        best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
        totals = counted.where("phrase = ''").select("lang", "n")
        ranked = alone.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        return work.keep(
            ranked.join(totals, "lang").select(
                "lang",
                F.col("rank").cast("long"),
                "phrase",
                "a",
                "weakest.l",
                "weakest.r",
                "n",
                "weakest.score",
            )
        )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of the documents table."""
    return collocations(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
