"""Web archives (WARC 1.1) written and read as tables of payload chunks.

A payload is a row per chunk, with the record's identifier, the chunk's number,
and the length and digest of everything up to its end. So an oversized payload
is read, shuffled, written and checked piece by piece, and no step holds it
whole.

Archives are gzip files that Spark's text source writes and reads, so they can
lie wherever Spark reaches. A payload is stored in the chunks of HTTP's chunked
transfer coding, which bounds the length of a line. A page whose payload equals
that of another page is a revisit record and stores no payload.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CHUNK_BYTES = 1 << 20
#: Bytes that a worker collects before it hands rows on.
BATCH_BYTES = 8 << 20
#: Keys over which pages with equal payloads are spread.
SPREAD = 64
#: Written where the time of capture isn't known.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS_SCHEMA = "page_id long, version long, url string, chunk_no int, data binary, payload_bytes long, digest string, last boolean"
RECORDS_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, "
    "chunk_no int, data binary, payload_bytes long, digest string, last boolean, intact boolean"
)
_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}


def numbered_chunks(pieces: Iterable[memoryview], chunk_bytes: int) -> Iterator[tuple[int, bytes, int, str, bool]]:
    """Cut a stream of bytes into chunks: number, data, and length and digest so far; the last one is marked.

    The digest is SHA-1 in base 32. An empty payload is one empty chunk.
    """
    digest, total, number, held = sha1(), 0, 0, bytearray()

    def chunk(last: bool) -> tuple[int, bytes, int, str, bool]:
        digest.update(held)
        return number, bytes(held), total, b32encode(digest.digest()).decode(), last

    for piece in pieces:
        while len(piece):
            if len(held) == chunk_bytes:
                yield chunk(False)
                number, held = number + 1, bytearray()
            part = piece[: chunk_bytes - len(held)]
            held += part
            total, piece = total + len(part), piece[len(part) :]
    yield chunk(True)


def _batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    names, kinds = zip(*[field.split() for field in schema.split(", ")], strict=True)
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True) if held else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[k]) for c, k in zip(columns, kinds, strict=True)], names=list(names))

    for row in rows:
        held.append(row)
        size += 200 + sum(len(value) for value in row if isinstance(value, bytes))
        if size >= BATCH_BYTES:
            yield batch()
            held, size = [], 0
    yield batch()


def chunk_payloads(pages: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The html of all pages in UTF-8 as rows of at most ``chunk_bytes``.

    ``version`` tells apart pages that share an id; a null html is empty.
    Without data, only the last chunk of each page is returned, which has the
    length and the digest of the payload.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            keys = zip(*[batch.column(name).to_pylist() for name in ("page_id", "version", "url")], strict=True)
            for (page_id, version, url), payload in zip(keys, batch.column("payload"), strict=True):
                for number, data, size, digest, last in numbered_chunks([memoryview(payload.as_buffer())], chunk_bytes):
                    if with_data:
                        yield page_id, version, None, number, data, size, digest, last
                    elif last:
                        yield page_id, version, url, number, None, size, digest, last

    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.xxhash64("url", "html").alias("version"), "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    return payloads.mapInArrow(lambda batches: _batches(rows(batches), CHUNKS_SCHEMA), CHUNKS_SCHEMA)


def record_heads(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """What to store for each page: adds refers_to_page and refers_to_version, null for responses.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the least id (null last) is the response and the others revisit it. Pages
    with the same payload are first reduced under ``SPREAD`` keys, so no task
    gets all pages of a very common payload.
    """
    heads = chunk_payloads(pages, with_data=False).withColumn("spread", F.pmod("version", F.lit(SPREAD)))
    page = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "version")
    first = (
        heads.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest", "payload_bytes", "spread").agg(F.min(page).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("digest", "payload_bytes")))
    )
    other = ~F.col("first").eqNullSafe(page)
    return heads.join(first, ["digest", "payload_bytes", "spread"], "left").select(
        *[F.col(name) for name in ("page_id", "version", "url", "payload_bytes", "digest")],
        F.when(other, F.col("first.page_id")).alias("refers_to_page"),
        F.when(other, F.col("first.version")).alias("refers_to_version"),
    )


def record_name(page_id: int | None, version: int) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}:{version % (1 << 64):016x}>"


def page_of(record: Column) -> Column:
    """The page id in a record's name, null if it has none."""
    return F.nullif(F.regexp_extract(record, "^<urn:x-page:(-?[0-9]*):", 1), F.lit("")).cast("long")


def _chunked_length(payload_bytes: int, chunk_bytes: int) -> int:
    """Bytes of a payload in chunked transfer coding."""
    full, rest = divmod(payload_bytes, chunk_bytes)
    sizes = [chunk_bytes, rest] if rest else [chunk_bytes]
    lengths = [size + len(f"{size:x}") + 4 for size in sizes]
    return full * lengths[0] + sum(lengths[1:]) + 5


def _headers(lines: Iterable[str]) -> str:
    """Header lines; the line end that follows them in the file makes the blank line."""
    return "".join(f"{line}\r\n" for line in lines)


def _record_texts(batches: Iterator[pa.RecordBatch], date: str, chunk_bytes: int) -> Iterator[tuple[bytes]]:
    """The parts of all records, each of which the file ends with a line end.

    Rows come by record: its head (chunk number -1), then its chunks. Repeated
    rows follow each other and are written once.
    """
    before, stores = None, False
    for batch in batches:
        heads = batch.column("head").to_pylist()
        keys = zip(*[batch.column(name).to_pylist() for name in ("page_id", "version", "chunk_no", "last")], strict=True)
        for (page_id, version, number, last), head, data in zip(keys, heads, batch.column("data"), strict=True):
            if before == (page_id, version, number):
                continue
            before = page_id, version, number
            if head is not None:
                stores = head["refers_to_version"] is None
                size = head["payload_bytes"]
                coding = "Transfer-Encoding: chunked" if stores else f"Content-Length: {size}"
                http = _headers(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", coding])
                refers = [] if stores else [
                    f"WARC-Refers-To: {record_name(head['refers_to_page'], head['refers_to_version'])}", f"WARC-Profile: {SAME_PAYLOAD}",
                ]
                url = [] if head["url"] is None else [f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda c: quote(c[0]), head['url'])}"]
                yield (_headers([
                    "WARC/1.1", f"WARC-Type: {'response' if stores else 'revisit'}", f"WARC-Record-ID: {record_name(page_id, version)}",
                    f"WARC-Date: {date}", *url, *refers, f"WARC-Payload-Digest: sha1:{head['digest']}",
                    "Content-Type: application/http; msgtype=response",
                    f"Content-Length: {len(http) + 2 + (_chunked_length(size, chunk_bytes) if stores else 0)}",
                ]).encode("utf-8", "replace"),)
                yield (http.encode(),)
                if not stores:
                    yield (b"\r\n",)
            elif stores:
                payload = data.as_buffer()
                if payload.size:
                    yield (b"%x\r\n%b" % (payload.size, memoryview(payload)),)
                if last:
                    yield (b"0\r\n",)
                    yield (b"\r\n",)


def write_archives(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = UNKNOWN_DATE, chunk_bytes: int = CHUNK_BYTES
) -> None:
    """Write a record for every page to gzip archives in the new folder ``path``.

    ``pages`` has page_id, url and html. Each record is a response with the html
    in UTF-8, or a revisit that refers to the response with the same payload.
    Rows that are equal in all three columns are one record; a null html is
    empty, a null url is left out, and other columns are ignored. An empty
    table gives archives without records.
    """
    heads = record_heads(pages, min_revisit_bytes)
    fields = ["url", "payload_bytes", "digest", "refers_to_page", "refers_to_version"]
    head = F.struct(*fields)
    key = ["page_id", "version", "chunk_no"]
    rows = heads.select(
        "page_id", "version", F.lit(-1).alias("chunk_no"), F.lit(False).alias("last"), head.alias("head"), F.lit(None).cast("binary").alias("data")
    ).unionByName(
        chunk_payloads(pages, chunk_bytes=chunk_bytes).select(*key, "last", F.lit(None).cast(heads.select(head.alias("h")).schema["h"].dataType).alias("head"), "data")
    )
    texts = (
        rows.repartition("page_id", "version").sortWithinPartitions(*key)
        .mapInArrow(lambda batches: _batches(_record_texts(batches, date, chunk_bytes), "value binary"), "value binary")
    )
    texts.select(F.col("value").cast("string")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


class ByteStream:
    """Lines and counted bytes from a sequence of byte strings."""

    def __init__(self, parts: Iterator[bytes]):
        self.parts, self.held, self.at, self.taken = parts, b"", 0, 0

    def _more(self) -> bool:
        self.held, self.at = next(self.parts, b""), 0
        return bool(self.held)

    def line(self) -> bytes:
        """The next line with its end; empty when nothing is left."""
        found = []
        while not found or not found[-1].endswith(b"\n"):
            if self.at == len(self.held) and not self._more():
                break
            end = self.held.find(b"\n", self.at) + 1 or len(self.held)
            found.append(self.held[self.at : end])
            self.taken, self.at = self.taken + end - self.at, end
        return b"".join(found)

    def pieces(self, size: int) -> Iterator[memoryview]:
        while size:
            if self.at == len(self.held) and not self._more():
                raise EOFError("the archive ends within a record")
            piece = memoryview(self.held)[self.at : self.at + size]
            self.at, self.taken, size = self.at + len(piece), self.taken + len(piece), size - len(piece)
            yield piece

    def headers(self) -> dict[str, str]:
        """Named fields up to the next blank line, names in lower case; a line without a name continues the one before."""
        fields, name = {}, ""
        while line := self.line().decode("utf-8", "replace").rstrip("\r\n"):
            if line[0] not in " \t":
                name, _, line = line.partition(":")
                fields[name := name.lower()] = ""
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        return fields


def _payload(stream: ByteStream, end: int, http: dict[str, str]) -> Iterator[memoryview]:
    """The payload of a record whose block ends at ``end``, free of chunked transfer coding."""
    if "chunked" in http.get("transfer-encoding", "").lower():
        while stream.taken < end and (size := int(stream.line().partition(b";")[0] or b"0", 16)):
            yield from stream.pieces(size)
            stream.line()
        yield from (piece[:0] for piece in stream.pieces(max(0, end - stream.taken)))
    else:
        yield from stream.pieces(max(0, end - stream.taken))


def _records(stream: ByteStream, with_data: bool, chunk_bytes: int) -> Iterator[tuple]:
    """Rows of all records of one archive; one that is cut off or damaged ends with a row that isn't intact."""
    while line := stream.line():
        if not line.startswith(b"WARC/"):
            continue
        warc = stream.headers()
        name = [warc.get(field) for field in ("warc-record-id", "warc-type", "warc-refers-to", "warc-target-uri")]
        end = stream.taken + int(warc.get("content-length", 0))
        http = stream.headers() if warc.get("content-type", "").startswith("application/http") else {}
        declared = warc.get("warc-payload-digest", "").removeprefix("sha1:") or None
        number = size = 0
        try:
            if name[1] == "revisit":
                size = int(http["content-length"]) if "content-length" in http else None
                for _ in stream.pieces(max(0, end - stream.taken)):
                    pass
                yield *name, 0, None, size, declared, True, True
                continue
            for number, data, size, digest, last in numbered_chunks(_payload(stream, end, http), chunk_bytes):
                if with_data or last:
                    intact = declared in (None, digest) if last else None
                    yield *name, number, data if with_data else None, size, digest, last, intact
        except (EOFError, ValueError):
            yield *name, number + 1, None, size, None, True, False


def _archive_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """The bytes of each archive in order, with a number that tells the archives apart."""
    for batch in batches:
        lines, archive = batch.column("line"), batch.column("archive").to_numpy()
        starts = np.frombuffer(lines.buffers()[1], "i4")[lines.offset :] if len(lines) else []
        cuts = [0, *(np.flatnonzero(np.diff(archive)) + 1).tolist(), len(lines)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a < b:
                yield int(archive[a]), lines.buffers()[2][int(starts[a]) : int(starts[b])].to_pybytes()


def read_archives(spark: SparkSession, path: str, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of all gzip archives under ``path`` as rows of payload chunks.

    Returns record_id, record_type, refers_to, target_uri, chunk_no, data,
    payload_bytes and digest (both up to the end of the chunk), last, and, for
    the last chunk, intact: whether the record is whole and its payload has the
    digest that its header states. A revisit has one row without data, with the
    length and digest that it states. Without data, only last chunks are
    returned. Gzip archives aren't split, so each is read in order by one task.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("line"), F.xxhash64("_metadata.file_path").alias("archive")
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, parts in groupby(_archive_parts(batches), itemgetter(0)):
            yield from _records(ByteStream(part for _, part in parts), with_data, chunk_bytes)

    return lines.mapInArrow(lambda batches: _batches(rows(batches), RECORDS_SCHEMA), RECORDS_SCHEMA)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives that ``write_archives`` made.

    Returns page_id, payload_bytes, payload_digest (SHA-1 in base 32, of the
    full payload also for revisits), record_type, refers_to (the page with the
    stored payload, null for responses) and intact.
    """
    return read_archives(spark, path, with_data=False).select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type",
        page_of(F.col("refers_to")).alias("refers_to"), "intact",
    )
