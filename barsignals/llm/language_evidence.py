"""Language identification by fusing evidence about a text with Bayes' rule.

Four kinds of evidence meet: the text itself (a naive Bayes model over byte
trigrams), the language its markup declares, the suffix of its address, and
the host that served it. How far each of the last three can be trusted is
counted from the corpus by grouped aggregation: the texts' own posteriors are
summed per declaration, suffix and host. Host counts are smoothed towards the
host's domain, and those towards the whole corpus.

A text that random letters explain better than any known language is ``und``. So
is every text where no labelled document shows what a language looks like.

Odd input: a null or letterless text says nothing, so the other evidence
decides, and ``und`` results where there is none. Missing declarations, suffixes
and hosts are neutral. Rows that repeat an id each get a row. Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.word_hashes import small_batches, text_slices
from barsignals.llm.work_tables import WorkTables, broadcast_if_small

UNDETERMINED = "und"

#: Labelled documents that the text model is fitted on, at most.
TRAINING_DOCUMENTS = 4000

TRIGRAMS = 1 << 16

#: Neighbouring trigrams overlap, so a text counts as a third of its trigrams.
INDEPENDENCE = 1 / 3

#: Weight of a prior against counts from the corpus, in texts.
PRIOR_TEXTS = 5.0

SLICE_CHARS = 500_000

BROADCAST_ROWS = 200_000


@dataclass
class TextModel:
    """Languages and the log-probability of each hashed trigram in them."""

    languages: list[str]
    log_probability: np.ndarray


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of letters and single spaces, and each text's number of them."""
    clean = [" ".join("".join(c if c.isalpha() else " " for c in (t or "").lower()).split())
             for t in texts]
    parts = [f" {text} ".encode() if text else b"" for text in clean]
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    counts = np.array([max(0, len(part) - 2) for part in parts])
    begin = np.cumsum([0, *map(len, parts)])[:-1]
    places = np.arange(counts.sum()) + np.repeat(begin - (np.cumsum(counts) - counts), counts)
    mixed = data[places] * 0x10001 + data[places + 1] * 0x101 + data[places + 2]
    return (mixed * np.uint32(0x9E3779B1)) >> np.uint32(16), counts


def fit_text_model(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> TextModel:
    """Fit on at most ``most`` of the labelled ``docs`` (doc_id, text, lang), picked by hash."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    picked = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = labelled.join(F.broadcast(picked), "doc_id", "left_semi").select("lang", "text")
    counts: dict[str, np.ndarray] = {}
    for lang, text in rows.toLocalIterator():
        found = np.bincount(_trigrams([text])[0], minlength=TRIGRAMS)
        counts[lang] = counts.get(lang, 0) + found
    languages = sorted(counts)
    smoothed = np.array([counts[lang] + 0.5 for lang in languages]).reshape(-1, TRIGRAMS)
    model = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    random_letters = np.full((1, TRIGRAMS), -np.log(27.0**3))
    return TextModel([*languages, UNDETERMINED], np.concatenate([model, random_letters]))


def text_evidence(texts: DataFrame, model: TextModel) -> DataFrame:
    """``texts`` (id, text, ...) with a column per language: the text's log-likelihood in it.

    The best language has 0. Other columns stay, the text goes.
    """
    table = texts.sparkSession.sparkContext.broadcast(model.log_probability.T.astype(np.float32))
    names = [_text_column(lang) for lang in model.languages]
    others = [name for name in texts.columns if name != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            column = batch.column("text").to_pylist()
            for part in text_slices(column, SLICE_CHARS):
                trigrams, counts = _trigrams(column[part])
                totals = np.cumsum(table.value[trigrams], axis=0, dtype=np.float64)
                totals = np.concatenate([np.zeros((1, len(names))), totals])
                ends = np.cumsum(counts)
                scores = INDEPENDENCE * (totals[ends] - totals[ends - counts])
                scores -= scores.max(axis=1, keepdims=True)
                rows = batch.slice(part.start, len(counts))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(name) for name in others), *map(pa.array, scores.T)],
                    [*others, *names],
                )

    kept = [f"`{name}` {kind}" for name, kind in texts.dtypes if name != "text"]
    return texts.mapInArrow(score, ", ".join([*kept, *(f"`{name}` double" for name in names)]))


def _text_column(lang: str) -> str:
    return f"text_{lang}"


def _posteriors(scores: dict[str, Column]) -> dict[str, Column]:
    total = reduce(Column.__add__, (F.exp(score) for score in scores.values()))
    return {lang: F.exp(score) / total for lang, score in scores.items()}


def _shares(scored: DataFrame, key: str, languages: list[str], prior: dict[str, Column]) -> DataFrame:
    """Per value of ``key``, each language's smoothed share of the texts, as ``<key>_<lang>``."""
    soft = _posteriors({lang: F.col(_text_column(lang)) for lang in languages})
    sums = [F.sum(soft[lang]).alias(f"sum_{lang}") for lang in languages]
    above = [prior[lang].alias(f"prior_{lang}") for lang in languages]
    counted = scored.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count("*").alias("texts"), *sums, *(F.first(column).alias(f"prior_{lang}")
                                             for lang, column in zip(languages, above, strict=True))
    )
    return counted.select(
        key,
        *(
            (
                (F.col(f"sum_{lang}") + PRIOR_TEXTS * F.col(f"prior_{lang}"))
                / (F.col("texts") + PRIOR_TEXTS)
            ).alias(f"{key}_{lang}")
            for lang in languages
        ),
    )


def identify_languages(
    spark: SparkSession, texts: DataFrame, model: TextModel
) -> DataFrame:
    """The language of each of ``texts`` (id, text, declared, suffix, domain, host).

    Returns id, language, probability and text_language, which the text alone
    suggests.
    """
    languages = model.languages
    with WorkTables(spark, "languages") as work:
        columns = ["id", "text", "declared", "suffix", "domain", "host"]
        scored = work.save(text_evidence(texts.select(columns), model), "text")
        soft = _posteriors({lang: F.col(_text_column(lang)) for lang in languages})
        means = scored.agg(*(F.avg(soft[lang]) for lang in languages)).first()
        overall = {
            lang: F.lit(max(mean or 0.0, 1e-4)) for lang, mean in zip(languages, means, strict=True)
        }
        fused = scored
        for key in ("declared", "suffix", "domain"):
            shares = _shares(scored, key, languages, overall)
            fused = fused.join(broadcast_if_small(shares, BROADCAST_ROWS), key, "left")
        by_domain = {
            lang: F.coalesce(f"domain_{lang}", overall[lang]) for lang in languages
        }
        hosts = _shares(fused, "host", languages, by_domain)
        fused = fused.join(broadcast_if_small(hosts, BROADCAST_ROWS), "host", "left")

        def weight(lang: str) -> Column:
            """Log of prior times likelihoods; P(declared | lang) is P(lang | declared) / P(lang)."""
            host = F.coalesce(f"host_{lang}", by_domain[lang])
            trust = [F.coalesce(F.col(f"{key}_{lang}") / overall[lang], F.lit(1.0))
                     for key in ("declared", "suffix")]
            return F.col(_text_column(lang)) + F.log(host) + F.log(trust[0]) + F.log(trust[1])

        found = _posteriors({lang: weight(lang) for lang in languages})

        def best(values: dict[str, Column]) -> Column:
            pairs = [
                F.struct(value.alias("p"), F.lit(lang).alias("lang")) for lang, value in values.items()
            ]
            return F.greatest(*pairs) if len(pairs) > 1 else pairs[0]

        alone = best({lang: F.col(_text_column(lang)) for lang in languages})
        return work.keep(
            fused.select("id", best(found).alias("best"), alone.alias("alone")).select(
                "id",
                F.col("best.lang").alias("language"),
                F.col("best.p").alias("probability"),
                F.col("alone.lang").alias("text_language"),
            )
        )


def page_texts(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as input of ``identify_languages``."""
    markup = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&\w+;"
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang=[\"']?([a-z]{2,3})", 1))
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select(
        F.col("page_id").alias("id"),
        F.regexp_replace("html", markup, " ").alias("text"),
        F.nullif(declared, F.lit("")).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"),
    ).select(
        "*",
        F.substring_index("host", ".", -1).alias("suffix"),
        F.substring_index("host", ".", -2).alias("domain"),
    )


def document_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, source) as input of ``identify_languages``: the source is the host."""
    nothing = F.lit(None).cast("string")
    return docs.select(
        F.col("doc_id").alias("id"), "text", F.col("source").alias("host"),
        nothing.alias("declared"), nothing.alias("suffix"), nothing.alias("domain"),
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, by a text model fitted on labelled documents."""
    model = fit_text_model(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return identify_languages(spark, page_texts(pages), model).withColumnRenamed("id", "page_id")
