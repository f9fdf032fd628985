"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside each partition.

A worker splits its texts into words, encodes each distinct word once and
remembers it for later batches and tasks. New words enter a recursive query
together, as rows of (word, position, token). A step joins neighbouring tokens
with the merge table and contracts every word's leftmost pair of least rank,
until nothing merges. Decoding joins token ids with their bytes and aggregates
them in order.

Words are first cut between bytes that stand together in no token. What is still
long goes through a query of its own, which contracts all places of the least pair
in one step up to the first place where that would make a pair of lower rank. The
ids are the same, but a word takes about as many steps as it has kinds of pairs.

Odd input: null and empty texts have no ids and decode to nothing. Copies of a
row are encoded alike. Extra columns are ignored. A single word may be of any length.
"""

from __future__ import annotations

import base64
import functools
import gc
import os
import threading
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.word_hashes import give_back_memory, small_batches, text_slices
from barsignals.llm.word_memory import RecentIds, WordMemory

#: What the rank file's tokenizer encodes separately: contractions, words, numbers, signs, spaces.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

SLICE_CHARS = 500_000

#: Seconds without a task after which a worker forgets its vocabulary and words.
IDLE_SECONDS = 5.0

#: Bytes of words that enter one query, or one word. It keeps the rows of all its steps in memory.
QUERY_LETTERS = 150_000

#: Bytes from which a word without a cut counts as long.
LONG_WORD = 64

#: Steps of one query over long words. It keeps the rows of all its steps in memory.
LONG_STEPS = 16

ENCODE = """
WITH RECURSIVE step(turn, word, pos, stop, token) AS (
    SELECT 0, word, pos, stop, token FROM letters
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT a.turn, a.word, a.pos, a.stop, a.token, b.stop AS after,
               (m.merged::BIGINT << 32) | a.pos AS choice
        FROM step a
        LEFT JOIN step b ON a.stop = b.pos
        LEFT JOIN merges m ON a.token = m.first AND b.token = m.second
    ), best AS (
        SELECT word, min(choice) AS choice, arg_min(stop, choice) AS gone
        FROM pairs WHERE choice IS NOT NULL GROUP BY word
    )
    SELECT turn + 1, word, pos,
           CASE WHEN p.choice = best.choice THEN after ELSE stop END,
           CASE WHEN p.choice = best.choice THEN (best.choice >> 32)::INTEGER ELSE token END
    FROM pairs p JOIN best USING (word)
    WHERE pos <> gone)
), ended AS (
    SELECT word, max(turn) AS turn FROM step GROUP BY word
)
SELECT pos, token FROM step JOIN ended USING (word, turn)
"""

ENCODE_LONG = f"""
WITH RECURSIVE step(turn, word, pos, token) AS (
    SELECT 0, word, pos, token FROM letters
    UNION ALL
    (WITH pairs AS (
        SELECT *, lag(token) OVER w AS before, lead(token) OVER w AS next,
               lead(token, 2) OVER w AS after, row_number() OVER w AS place
        FROM step WHERE turn < {LONG_STEPS} WINDOW w AS (PARTITION BY word ORDER BY pos)
    ), ranked AS MATERIALIZED (
        SELECT p.*, m.merged
        FROM pairs p LEFT JOIN merges m ON p.token = m.first AND p.next = m.second
    ), best AS MATERIALIZED (
        SELECT word, min(merged) AS merged FROM ranked WHERE merged IS NOT NULL GROUP BY word
    ), hits AS (
        SELECT r.word, r.place, r.merged,
               row_number() OVER (PARTITION BY r.word ORDER BY r.place) AS hit,
               least(a.merged, b.merged, c.merged) < r.merged AS makes_lower
        FROM ranked r JOIN best USING (word, merged)
        LEFT JOIN lower_merges a ON a.first = r.before AND a.second = r.merged
        LEFT JOIN lower_merges b ON b.first = r.merged AND b.second = r.after
        LEFT JOIN lower_merges c ON c.first = r.merged AND c.second = r.merged
    ), chosen AS MATERIALIZED (
        SELECT word, place, merged FROM hits
        QUALIFY row_number() OVER (PARTITION BY word, place - hit ORDER BY place) % 2 = 1
            AND NOT coalesce(bool_or(makes_lower) OVER (
                PARTITION BY word ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ), false)
    )
    SELECT turn + 1, word, pos, coalesce(chosen.merged, token)
    FROM ranked SEMI JOIN best USING (word)
    LEFT JOIN chosen USING (word, place)
    ANTI JOIN (SELECT word, place + 1 AS place FROM chosen) gone USING (word, place))
), ended AS (
    SELECT word, max(turn) AS turn FROM step GROUP BY word
)
SELECT turn, word, pos, token FROM step JOIN ended USING (word, turn)
"""

DECODE = """
SELECT text, string_agg(piece, '' ORDER BY pos) AS bytes
FROM ids JOIN tokens USING (token) GROUP BY text
"""


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a line per token with its bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_table(ranks: dict[bytes, int]) -> np.ndarray:
    """Rows (first, second, merged) of every two tokens whose bytes together are a token."""
    merges = [
        (ranks[token[:i]], ranks[token[i:]], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    return np.array(merges, np.int32).reshape(-1, 3)


def neighbours(ranks: dict[bytes, int]) -> np.ndarray:
    """Whether any token holds byte i directly before byte j."""
    together = np.zeros((256, 256), bool)
    for token in ranks:
        letters = np.frombuffer(token, np.uint8)
        together[letters[:-1], letters[1:]] = True
    return together


class BytePairs:
    """Encodes and decodes with one vocabulary; remembers words between batches."""

    def __init__(self, ranks: dict[bytes, int], merges: np.ndarray):
        self.ranks = ranks
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self._load("merges", merges, ["first", "second", "merged"])
        self.db.execute(
            "CREATE TABLE lower_merges AS SELECT * FROM merges WHERE merged < greatest(first, second)"
        )
        self.together = neighbours(ranks)
        pieces = [token.decode("latin-1") for token in ranks]
        self.db.register("pieces", pa.table({"token": list(ranks.values()), "piece": pieces}))
        self.db.execute("CREATE TABLE tokens AS SELECT token::INTEGER AS token, piece FROM pieces")
        self.byte_tokens = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN)
        self.pieces = RecentIds(self._encode_pieces)
        self.memory = WordMemory(self._encode_words)

    def _load(self, name: str, rows: np.ndarray, columns: list[str]) -> None:
        table = pa.table({column: rows[:, i] for i, column in enumerate(columns)})
        self.db.register("loaded", table)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM loaded")
        self.db.unregister("loaded")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return self.memory.ids(texts)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        pieces = [self.split.findall(word) for word in words]
        distinct = list(set().union(*pieces))
        ids = dict(zip(distinct, self.pieces.look_up(distinct), strict=True))
        return [b"".join([ids[piece] for piece in found]) for found in pieces]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        data = [piece.encode("utf-8") for piece in pieces]
        ids = [self.ranks[x].to_bytes(4, "little") if x in self.ranks else b"" for x in data]
        rest = [i for i, x in enumerate(data) if x not in self.ranks]
        if not rest:
            return ids
        query = np.cumsum([len(data[i]) for i in rest]) // QUERY_LETTERS
        for some in np.split(np.array(rest), np.flatnonzero(np.diff(query)) + 1):
            for i, found in zip(some, self._merge_pieces([data[i] for i in some]), strict=True):
                ids[i] = found
        return ids

    def _merge_pieces(self, pieces: list[bytes]) -> list[bytes]:
        piece = np.repeat(np.arange(len(pieces)), [len(x) for x in pieces])
        places, tokens = self._merged(np.frombuffer(b"".join(pieces), np.uint8), piece)
        encoded = tokens[np.argsort(places)].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(piece[places], minlength=len(pieces)))).tolist()
        return [encoded[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _merged(self, letters: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First places and ids of the tokens that ``letters`` merge to within each piece."""
        begins = np.ones(len(letters), bool)
        begins[1:] = (piece[1:] != piece[:-1]) | ~self.together[letters[:-1], letters[1:]]
        word = np.cumsum(begins, dtype=np.int32) - 1
        place = np.arange(len(letters), dtype=np.int32)
        stop = np.where(np.append(begins[1:], True), -1, place + 1)
        rows = np.stack([word, place, stop, self.byte_tokens[letters]], axis=1, dtype=np.int32)
        is_long = (np.bincount(word) >= LONG_WORD)[word]
        self._load("letters", rows[~is_long], ["word", "pos", "stop", "token"])
        found = self.db.execute(ENCODE).fetchnumpy()
        done = [(found["pos"], found["token"])]
        rows = rows[is_long][:, [0, 1, 3]]
        while len(rows):
            self._load("letters", rows, ["word", "pos", "token"])
            found = self.db.execute(ENCODE_LONG).fetchnumpy()
            ended = found["turn"] < LONG_STEPS
            done.append((found["pos"][ended], found["token"][ended]))
            rows = np.stack([found[column][~ended] for column in ("word", "pos", "token")], axis=1)
        places, tokens = zip(*done)
        return np.concatenate(places), np.concatenate(tokens)

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        tokens = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
        text = np.repeat(np.arange(len(encoded), dtype=np.int32), [len(ids) // 4 for ids in encoded])
        place = np.arange(len(tokens), dtype=np.int32)
        self._load("ids", np.stack([text, place, tokens], axis=1), ["text", "pos", "token"])
        found = self.db.execute(DECODE).fetchnumpy()
        decoded = [b""] * len(encoded)
        for i, piece in zip(found["text"].tolist(), found["bytes"], strict=True):
            decoded[i] = piece.encode("latin-1")
        return decoded


@functools.lru_cache(maxsize=1)
def _coder(rank_file: bytes) -> BytePairs:
    """The vocabulary in ``rank_file``, kept with its words for a worker's later tasks."""
    ranks = parse_ranks(rank_file)
    return BytePairs(ranks, merge_table(ranks))


def _forget() -> None:
    _coder.cache_clear()
    gc.collect()
    give_back_memory()


#: Runs ``_forget`` unless another task begins before.
_forgetting = threading.Timer(IDLE_SECONDS, _forget)


@contextmanager
def _kept_coder(rank_file: bytes) -> Iterator[BytePairs]:
    """The vocabulary for one task, left to tasks that follow soon.

    Spark keeps workers while other steps run, which may need the memory.
    """
    global _forgetting
    _forgetting.cancel()
    try:
        yield _coder(rank_file)
    finally:
        _forgetting = threading.Timer(IDLE_SECONDS, _forget)
        _forgetting.daemon = True
        _forgetting.start()


def encode_and_decode(docs: DataFrame, rank_path: str) -> DataFrame:
    """(doc_id, ids, decoded) of ``docs`` (doc_id, text), by the vocabulary in ``rank_path``.

    ``ids`` holds little-endian unsigned 32-bit integers, without special
    tokens; ``decoded`` holds the bytes that these ids stand for.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _kept_coder(vocabulary.value) as coder:
            for batch in small_batches(batches):
                texts = batch.column("text").to_pylist()
                for part in text_slices(texts, SLICE_CHARS):
                    ids = coder.encode(texts[part])
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").slice(part.start, len(ids)),
                            pa.array(ids, pa.binary()),
                            pa.array(coder.decode(ids), pa.binary()),
                        ],
                        ["doc_id", "ids", "decoded"],
                    )

    return docs.select("doc_id", "text").mapInArrow(code, "doc_id long, ids binary, decoded binary")


def document_codes(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_and_decode(docs, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
