"""Round trips through files and codes, near vectors, languages and address lists.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from barsignals.llm import byte_pairs
from barsignals.llm.addressable_codes import CodeReader, write_codes
from barsignals.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairs,
    encode_and_decode,
    merge_table,
    parse_ranks,
    read_ranks,
)
from barsignals.llm.language_evidence import fit_text_model, identify_languages
from barsignals.llm.near_vectors import near_vectors, rotation
from barsignals.llm.token_files import read_token_files, write_token_files
from barsignals.llm.url_lists import check_captures
from barsignals.llm.web_archive import page_of_urn, read_archives, record_urn, write_archives

TEXTS = [None, "", " ", "a  b\n\n c", "it's we'LL 12 34½", "日本語 テキスト" * 20, "a" * 2000,
         "<|endoftext|> x", "\x1ca\x85 q", "two words", "two words"]


def test_codes_give_every_integer_and_range(tmp_path):
    values = np.random.default_rng(0).integers(0, 1 << 18, 3000).astype(np.uint32)
    values[::5] = (1 << 32) - 1
    path = str(tmp_path / "codes")
    with pa.OSFile(path, "wb") as file:
        write_codes(file, [7, 8], [1000, 2000], values)
    codes = CodeReader(pa.OSFile(path))
    assert [codes[i] for i in range(3000)] == values.tolist()
    for begin, end in [(0, 3000), (511, 513), (2999, 3000), (5, 5)]:
        assert codes.range(begin, end).tolist() == values[begin:end].tolist()


def test_byte_pairs_agree_with_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(read_ranks(path)), special_tokens={}
    )
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in encode_and_decode(docs, path).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded.decode() == text


def test_long_words_agree_with_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = parse_ranks(read_ranks(path))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = BytePairs(ranks, merge_table(ranks))
    pick = np.random.default_rng(5).choice
    # Words made up for the test: one letter, few letters, all letters, word parts, no spaces.
    texts = ["a" * 100_000, "=" * 70, " " * 5000, "漢字" * 900]
    for parts, count in [("ACGT", 100_000), ("abcdefghijklmnopqrstuvwxyzABCXYZ", 50_000),
                         (["the", "ing", "s", "tion", "er", "aa", "ab"], 10_000)]:
        texts.append("".join(pick(list(parts), count)))
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_a_word_is_merged_once_whatever_sign_follows():
    ranks = parse_ranks(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    coder = BytePairs(ranks, merge_table(ranks))
    before = coder.encode(["a zorbulanty, b"])[0]  # a word made up for the test
    coder._merged = None
    after = coder.encode(["a zorbulanty; b"])[0]
    assert coder.decode([before, after]) == [b"a zorbulanty, b", b"a zorbulanty; b"]


def test_an_idle_worker_forgets_its_vocabulary(monkeypatch):
    monkeypatch.setattr(byte_pairs, "IDLE_SECONDS", 0.5)
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    with byte_pairs._kept_coder(ranks) as first:
        pass
    with byte_pairs._kept_coder(ranks) as second:
        assert second is first
    byte_pairs._forgetting.join(30)
    assert byte_pairs._coder.cache_info().currsize == 0


def test_token_files_keep_document_order(spark, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    files = write_token_files(docs.orderBy("text"), str(tmp_path), tokenizer, end_id=2).collect()
    rows = sorted(read_token_files(spark.createDataFrame(files)).collect())
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    sizes = [len(r.ids) // 4 for r in rows]
    assert [r.start for r in rows] == [0, *itertools.accumulate(sizes)][:-1]
    library = Tokenizer.from_file(tokenizer)
    library.encode_special_tokens = True
    for row in rows:
        expected = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == [*expected, 2]


def test_archives_keep_pages_and_link_revisits(spark, tmp_path):
    body = "<p>é</p>" * 200
    pages = [(1, "http://a.example/x y", body), (2, None, body), (3, "http://b.example/", "short"),
             (4, "http://c.example/", "short"), (5, "http://d.example/", None), (9, "http://e.example/", body)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    written = write_archives(table, str(tmp_path), "2024-01-01T00:00:00Z").collect()
    rows = read_archives(spark.createDataFrame(written, "path string")).collect()
    found = {r.page_id: r for r in rows}
    assert {i: r.refers_to for i, r in found.items()} == {1: 9, 2: 9, 3: None, 4: None, 5: None, 9: None}
    for i, _, html in pages:
        assert found[i].payload_bytes == len((html or "").encode())
        assert found[i].payload in (None, (html or "").encode())
    assert all(page_of_urn(record_urn(i)) == i for i in (0, 65536, -1, 2**63 - 1))


def test_near_vectors_match_all_pairs(spark):
    picks = np.random.default_rng(3)
    base = picks.standard_normal((40, 24))
    near = base[picks.integers(0, 40, 80)] + 0.25 * picks.standard_normal((80, 24))
    vectors = [row.tolist() for row in np.concatenate([base, near, base[:5]]).astype(np.float32)]
    rows = [(i, vector, i % 2) for i, vector in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] * 24]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(odd)] + [(2000, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in near_vectors(spark, table, 0.93).collect()}
    units = np.array(vectors, np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    same = np.add.outer(np.arange(len(units)), np.arange(len(units))) % 2 == 0
    links = (units @ units.T >= 0.93) & same
    assert [found[i].n_links for i in range(len(units))] == (links.sum(axis=1) - 1).tolist()
    reach = np.linalg.matrix_power(links.astype(float), 30) > 0
    assert [found[i].component_id for i in range(len(units))] == reach.argmax(axis=1).tolist()
    assert all(r.n_links == 0 and r.kept for i, r in found.items() if i >= 1000)


def test_near_vectors_follow_long_chains_through_one_cell(spark):
    # 3000 vectors share a cell: the first dimension after the rotation hardly varies.
    picks = np.random.default_rng(5)
    turn = picks.standard_normal((2, 150, 15))
    steps = np.arange(20)[:, None, None] * 0.2
    chains = (np.cos(steps) * turn[0] + np.sin(steps) * turn[1]).reshape(-1, 15)
    chains /= np.linalg.norm(chains, axis=1, keepdims=True)
    flat = np.concatenate([np.full((3000, 1), 0.05), chains], axis=1)
    units = picks.permutation(flat @ rotation(16).T).astype(np.float32)
    table = spark.createDataFrame(
        [(i, row.tolist(), 0) for i, row in enumerate(units)], "vec_id long, embedding array<float>, label int"
    )
    found = {r.vec_id: r.component_id for r in near_vectors(spark, table, 0.93).collect()}
    units = units / np.linalg.norm(units.astype(np.float64), axis=1, keepdims=True)
    links, lowest = units @ units.T >= 0.93, np.arange(3000)
    while (lower := np.where(links, lowest, 3000).min(axis=1)).tolist() != lowest.tolist():
        lowest = lower
    assert [found[i] for i in range(3000)] == lowest.tolist()


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit_text_model(docs.where("doc_id < 700"))
    held_out = docs.where("doc_id >= 700").selectExpr(
        "doc_id id", "text", "source host", "cast(null as string) declared",
        "cast(null as string) suffix", "cast(null as string) domain",
    )
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    rows = identify_languages(spark, held_out, model).collect()
    assert sum(r.language == truth[r.id] for r in rows) >= 0.97 * len(rows)


def test_each_kind_of_evidence_can_decide(spark):
    # Made-up texts: each site's pages are plainly in one language, but for one without letters.
    english, german = "the cat and the dog sat on the mat " * 3, "der hund und die katze auf der matte " * 3
    docs = spark.createDataFrame(
        [(i, text, lang) for i, (text, lang) in enumerate([(english, "en"), (german, "de")] * 5)],
        "doc_id long, text string, lang string",
    )
    columns = ["declared", "suffix", "domain", "host"]
    rows = []
    for at, name in enumerate(columns):
        for lang, text in (("en", english), ("de", german)):
            shown = [None] * 4
            shown[at] = f"{name}-{lang}"
            rows += [(f"{name}-{lang}-{i}", text, *shown) for i in range(40)] + [(f"{name}-{lang}", "123", *shown)]
    texts = spark.createDataFrame(rows, "id string, text string, " + ", ".join(f"{c} string" for c in columns))
    found = {r.id: r.language for r in identify_languages(spark, texts, fit_text_model(docs)).collect()}
    assert all(found[f"{name}-{lang}"] == lang for name in columns for lang in ("en", "de"))
    unknown = identify_languages(spark, texts, fit_text_model(docs.withColumn("lang", F.lit(None).cast("string"))))
    assert {r.language for r in unknown.collect()} == {"und"}
    assert identify_languages(spark, texts.limit(0), fit_text_model(docs)).count() == 0


def test_address_lists_as_of_the_fetch(spark):
    day = [dt.datetime(2024, 1, n) for n in range(1, 10)]
    changes = [("spam", "Bad.example", day[1], True), ("spam", "bad.example", day[4], False),
               ("spam", "bad.example", day[4], True), ("ads", "example", day[6], True), ("ads", None, day[0], True)]
    captures = [(1, "http://x.bad.example/", day[0]), (2, "http://x.bad.example:80/", day[1]),
                (3, "https://u@BAD.example./a", day[4]), (4, "http://bad.example", day[7]),
                (5, None, day[7]), (6, "http://notbad.example2/", day[7]), (7, "http://bad.example/", None)]
    found = check_captures(
        spark.createDataFrame(captures, "capture_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "list_name string, domain string, changed_at timestamp, listed boolean"),
    ).collect()
    assert {r.capture_id: r.lists for r in found} == {
        1: [], 2: ["spam"], 3: [], 4: ["ads"], 5: [], 6: [], 7: []
    }
