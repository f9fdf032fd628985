"""WARC archives compressed record by record with a Zstandard dictionary.

Each file trains a dictionary on its own first records and carries it in a
leading skippable frame; then follows one Zstandard frame per record, so a
reader can start at any record. Repeated payloads are stored once, as a
response that the other records revisit.

Odd input: a null payload counts as empty, and a null address as ``about:blank``.
Rows that repeat a page id give a record each; copies of a response are
responses too. Extra columns are ignored. Files with too few records to train
on have no dictionary frame. An empty table gives no files.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.shared_files import new_file, one_task_per_file, open_file
from barsignals.llm.work_tables import WorkTables

#: Payloads from this many bytes on are stored once.
LEAST_SHARED = 1000

#: Magic number of the skippable frame that holds a WARC file's dictionary.
DICTIONARY_FRAME = 0x184D2A5D

DICTIONARY_BYTES = 64 * 1024

#: Bytes of records that a dictionary is trained on.
SAMPLE_BYTES = 4_000_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME = struct.Struct("<II")


def record_urn(page_id: int) -> str:
    """A record id whose version-8 UUID carries the page id."""
    value = page_id % (1 << 64)
    return uuid.UUID(int=value >> 16 << 80 | 8 << 76 | 2 << 62 | value & 0xFFFF).urn


def page_of_urn(urn: str) -> int:
    """The page id inside a ``record_urn``."""
    number = uuid.UUID(urn).int
    value = number >> 80 << 16 | number & 0xFFFF
    return value - (1 << 64) if value >> 63 else value


def archive_record(
    page_id: int, url: str | None, payload: bytes, original: int | None, date: str
) -> bytes:
    """One WARC/1.1 record: a response, or a revisit of the page ``original``."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    block = http.encode() if original is not None else http.encode() + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{record_urn(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        head |= {"WARC-Refers-To": f"<{record_urn(original)}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these, or none where they are too few or too short."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return None


def write_archive(file: pa.NativeFile, records: Iterator[bytes]) -> None:
    """Write records, the dictionary first; holds ``SAMPLE_BYTES`` of them in memory."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = train_dictionary(sample)
    if dictionary:
        content = dictionary.as_bytes()
        file.write(_FRAME.pack(DICTIONARY_FRAME, len(content)) + content)
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=True)
    for part in (sample, records):
        for record in part:
            file.write(packer.compress(record))


def read_archive(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's head and block."""
    magic, length = _FRAME.unpack(file.read_at(_FRAME.size, 0).ljust(_FRAME.size, b"\0"))
    dictionary, begin = None, 0
    if magic == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(file.read_at(length, _FRAME.size))
        begin = _FRAME.size + length
    file.seek(begin)
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    with unpacker.stream_reader(file, read_across_frames=True) as stream:
        held = b""
        while True:
            while b"\r\n\r\n" not in held:
                more = stream.read(1 << 16)
                if not more:
                    return
                held += more
            head, _, held = held.partition(b"\r\n\r\n")
            lines = head.decode().split("\r\n")[1:]
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            parts, size = [held], len(held)
            while size < length + 4:
                parts.append(stream.read(max(1 << 16, length + 4 - size)))
                if not parts[-1]:
                    raise EOFError("the archive ends inside a record")
                size += len(parts[-1])
            held = b"".join(parts)
            yield fields, held[:length]
            held = held[length + 4 :]


def with_originals(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, original): the page that holds an equal payload, where another does."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = F.when(F.octet_length("payload") >= LEAST_SHARED, F.sha2("payload", 256))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", digests)
    originals = (
        rows.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    original = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    joined = rows.join(originals, "digest", "left")
    return joined.select("page_id", "url", "payload", original.alias("original"))


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to ``folder``; running the frame writes the files.

    Returns the path of each. ``date`` is the capture date of all records, as
    in 2024-01-31T00:00:00Z.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.zst"

        records = (archive_record(**row, date=date) for row in chain([first], rows))
        with new_file(path) as file:
            write_archive(file, records)
        yield pa.RecordBatch.from_pydict({"path": [path]})

    return with_originals(pages).mapInArrow(write, "path string")


def read_archives(files: DataFrame) -> DataFrame:
    """The records of all ``files`` (path).

    Returns page_id, url, payload_bytes, payload_digest (SHA-1 in hex),
    record_type, refers_to and payload, which is null for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as file:
                    rows, size = [], 0
                    for head, block in read_archive(file):
                        rows.append(_row(head, block))
                        size += len(block)
                        if size > 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)

    return one_task_per_file(files, "path").mapInArrow(
        read,
        "page_id long, url string, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long, payload binary",
    )


_RECORDS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def _row(head: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    refers_to = head.get("WARC-Refers-To")
    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:"))
    return {
        "page_id": page_of_urn(head["WARC-Record-ID"].strip("<>")),
        "url": head["WARC-Target-URI"],
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest.hex(),
        "record_type": head["WARC-Type"],
        "refers_to": page_of_urn(refers_to.strip("<>")) if refers_to else None,
        "payload": None if refers_to else payload,
    }


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record after a round trip through the archives.

    The sizes and digests of responses come from the payloads read back.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    with WorkTables(spark, "web-archive") as work:
        written = write_archives(pages, work.folder("files"), "2024-01-01T00:00:00Z")
        records = read_archives(work.save(written, "written"))
        size = F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes")
        return work.keep(
            records.select(
                "page_id",
                size.alias("payload_bytes"),
                F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
                "record_type",
                "refers_to",
            )
        )
