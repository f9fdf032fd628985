"""Benchmark decontamination with a positional inverted index of the training text.

The index holds, for every word that a test phrase uses, the documents and
positions where it stands. A phrase is found by shifting the position lists of
its rarest words to the phrase's start and intersecting them; the few
survivors are compared with the text itself, so matches are exact.

Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z.
Everything runs as DataFrame operations.

Odd input: a null or word-free text has no words and no matches. Rows that
repeat a document id count as one document, and so do repeated phrases. Extra
columns are ignored. Without phrases, no document matches.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals.llm.work_tables import WorkTables, broadcast_if_small

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Stands behind every document's last word, so each document has a posting that carries its length.
END_MARK = "\x00"

#: Rows up to which a side of a join is broadcast (about 20 MB of keys).
BROADCAST_ROWS = 500_000


def word_array(text: Column) -> Column:
    """The words of a text, A-Z folded; the first and last entry may be empty."""
    text = F.coalesce(text, F.lit(""))
    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    is_ascii = F.length(text) == F.octet_length(text)
    folded = F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, upper, lower))
    return F.split(folded, NOT_A_WORD)


def word_count(words: Column) -> Column:
    """Number of non-empty entries of a ``word_array``."""
    count = F.size(words)
    empty_first = (F.element_at(words, 1) == "").cast("long")
    empty_last = ((F.element_at(words, -1) == "") & (count > 1)).cast("long")
    return count.cast("long") - empty_first - empty_last


def phrase_windows(items: DataFrame, size: int) -> DataFrame:
    """(item_id, phrase_id, phrase) for each run of ``size`` words of each item.

    An item of fewer words is one phrase; an item without words has none.
    """
    words = F.filter(word_array(F.col("text")), lambda word: word != "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        items.select("item_id", words.alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), size).alias("phrase"))
        .distinct()
        .withColumn("phrase_id", F.xxhash64("phrase"))
    )


def build_index(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Postings (term, doc_id, position, n_words) of the words that ``phrases`` use, by term.

    Each task sorts its postings by term, so a scan for a few terms skips the
    other row groups. ``term`` is a hash of the word.
    """
    terms = (
        phrases.select(F.explode("phrase").alias("word"))
        .union(phrases.sparkSession.createDataFrame([(END_MARK,)], "word string"))
        .select(F.xxhash64("word").alias("term"))
        .distinct()
    )
    words = docs.select("doc_id", word_array(F.col("text")).alias("words"))
    marked = F.concat("words", F.array(F.lit(END_MARK)))
    return (
        words.select("doc_id", word_count(F.col("words")).alias("n_words"), marked.alias("words"))
        .select("doc_id", "n_words", F.posexplode("words").alias("position", "word"))
        .select(F.xxhash64("word").alias("term"), "doc_id", "position", "n_words")
        .join(broadcast_if_small(terms, BROADCAST_ROWS), "term", "left_semi")
        .sortWithinPartitions("term")
    )


def document_lengths(index: DataFrame) -> DataFrame:
    """(doc_id, n_words) of every indexed document."""
    ends = index.where(F.col("term") == F.xxhash64(F.lit(END_MARK)))
    return ends.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))


def rarest_terms(index: DataFrame, phrases: DataFrame, lists: int) -> DataFrame:
    """(phrase_id, term, offset, rank, n_lists): each phrase's ``lists`` rarest words by postings."""
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    by_rarity = Window.partitionBy("phrase_id").orderBy("postings", "offset")
    return (
        phrases.dropDuplicates(["phrase_id"])
        .select("phrase_id", F.size("phrase").alias("size"), F.posexplode("phrase"))
        .select("phrase_id", "size", F.col("pos").alias("offset"), F.xxhash64("col").alias("term"))
        .join(counts, "term", "left")
        .fillna(0, ["postings"])
        .withColumn("rank", F.row_number().over(by_rarity))
        .where(F.col("rank") <= lists)
        .select("phrase_id", "term", "offset", "rank", F.least("size", F.lit(lists)).alias("n_lists"))
    )


def intersect_lists(index: DataFrame, lead: DataFrame) -> DataFrame:
    """(doc_id, phrase_id, start) where all of a phrase's ``lead`` words stand at their offsets."""
    start = F.col("position") - F.col("offset")
    return (
        index.select("term", "doc_id", "position")
        .join(broadcast_if_small(lead, BROADCAST_ROWS), "term")
        .select("doc_id", "phrase_id", start.alias("start"), "rank", "n_lists")
        .where(F.col("start") >= 0)
        .groupBy("doc_id", "phrase_id", "start")
        .agg(F.expr("bit_or(shiftleft(1L, rank))").alias("seen"), F.max("n_lists").alias("n_lists"))
        .where(F.bit_count("seen") == F.col("n_lists"))
        .select("doc_id", "phrase_id", "start")
    )


def confirm_phrases(docs: DataFrame, phrases: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidates (doc_id, phrase, start) whose whole phrase stands in the text."""
    wanted = (
        candidates.join(phrases.select("phrase_id", "phrase").distinct(), "phrase_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "phrase_id", "phrase")).alias("found"))
    )
    few = broadcast_if_small(candidates.select("doc_id").distinct(), BROADCAST_ROWS)
    stands = F.filter(
        "found",
        lambda x: F.slice("words", x["start"] + 1, F.size(x["phrase"])) == x["phrase"],
    )
    return (
        docs.select("doc_id", "text")
        .join(few, "doc_id", "left_semi")
        .join(wanted, "doc_id")
        .withColumn("words", word_array(F.col("text")))
        .select("doc_id", F.explode(stands).alias("hit"))
        .select("doc_id", "hit.start", "hit.phrase")
        .distinct()
    )


def phrase_matches(
    spark: SparkSession, work: WorkTables, docs: DataFrame, phrases: DataFrame, lists: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Exact matches (doc_id, start, phrase) and the saved index they came from.

    ``lists`` position lists, 63 at most, are intersected before the text is consulted.
    """
    index = work.save(build_index(docs, phrases), "postings")
    lead = work.save(rarest_terms(index, phrases, lists), "lead")
    candidates = work.save(intersect_lists(index, lead), "candidates")
    return confirm_phrases(docs, phrases, candidates), index


def proximity_matches(index: DataFrame, pairs: DataFrame, within: int) -> DataFrame:
    """(doc_id, left, right, n_near): how often two words stand at most ``within`` words apart.

    ``pairs`` has the words ``left`` and ``right``, which the index must
    cover. Positions meet in blocks of ``within`` words, so a frequent word
    never pairs with all of a document's positions. ``n_near`` counts
    positions of ``left`` that have ``right`` nearby.
    """
    block = F.floor(F.col("position") / within)
    lefts = index.join(
        pairs.select(F.xxhash64("left").alias("term"), "left", "right"), "term"
    ).select("doc_id", "left", "right", F.col("position").alias("at"), block.alias("block"))
    rights = index.join(
        pairs.select(F.xxhash64("right").alias("term"), "left", "right"), "term"
    ).select(
        "doc_id", "left", "right", "position",
        F.explode(F.array(block - 1, block, block + 1)).alias("block"),
    )
    near = (F.abs(F.col("at") - F.col("position")) <= within) & (F.col("at") != F.col("position"))
    return (
        lefts.join(rights, ["doc_id", "left", "right", "block"])
        .where(near)
        .groupBy("doc_id", "left", "right")
        .agg(F.count_distinct("at").alias("n_near"))
    )


def covered_words(matches: DataFrame) -> DataFrame:
    """(doc_id, n_hit): words inside any match, overlapping matches counted once."""
    stop = F.col("start") + F.size("phrase")
    before = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reached = F.coalesce(F.max("stop").over(before), F.lit(0))
    return (
        matches.select("doc_id", "start", stop.alias("stop"))
        .withColumn("new", F.greatest(F.col("stop") - F.greatest("start", reached), F.lit(0)))
        .groupBy("doc_id")
        .agg(F.sum("new").cast("long").alias("n_hit"))
    )


def contamination(
    spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = 10
) -> DataFrame:
    """Per document of ``docs`` (doc_id, text), what it shares with ``items`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside a shared run of ``window``
    words), n_items, items_sha256 (of the sorted, comma-joined item ids) and
    contaminated.
    """
    with WorkTables(spark, "phrases") as work:
        phrases = work.save(phrase_windows(items, window), "windows")
        matches, index = phrase_matches(spark, work, docs, phrases)
        matches = work.save(matches, "matches")
        item_ids = (
            matches.select("doc_id", "phrase").distinct()
            .join(phrases.select("phrase", F.col("item_id").cast("string")), "phrase")
            .groupBy("doc_id")
            .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
        )
        items_found = F.coalesce("items", F.array().cast("array<string>"))
        return work.keep(
            document_lengths(index)
            .join(covered_words(matches), "doc_id", "left")
            .join(item_ids, "doc_id", "left")
            .select(
                "doc_id",
                "n_words",
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.size(items_found).cast("long").alias("n_items"),
                F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
                (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
            )
        )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``contamination`` of every document by the benchmark items, over runs of ten words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return contamination(spark, docs, items)
