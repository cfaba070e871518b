"""Write web pages to WARC archives and read archives back record by record.

Every record is a gzip member of its own.  The reader goes through an archive once, from front to
back: it unpacks a member piece by piece, takes the record's block by its Content-Length and adds up
the digests on the way, so that it holds one piece in memory, or one payload where payloads are asked
for.  A damaged record becomes a row that says what is wrong, and reading goes on at the next member.

Pages with the same payload are written once: the page with the largest ``page_id`` becomes a
``response``, the others become ``revisit`` records, which keep the payload's HTTP header and digest
and name the response.

Null and empty payloads are payloads of 0 bytes.  A null ``page_id`` counts as smaller than any other
and is read back as null; a null URL is left out of the header.  Repeated rows give repeated records.
Very long payloads must fit a row.  An empty table gives no archive and an empty result.

Each task writes files under new names, and only the list that Spark commits says which of them count,
so a task that is lost or runs twice leaves nothing that is read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kiln import session
from kiln.llm.text import table

ARCHIVE_BYTES = 1 << 30
PIECE = 1 << 18
LONGEST_HEADER = 1 << 20
BATCH_RECORDS = 1000
BATCH_BYTES = 16 << 20
BREAK = b"\r\n\r\n"
PAGE = "urn:page:"
RECORDS = pa.schema({
    "archive": pa.string(),
    "position": pa.int64(),
    "record_id": pa.string(),
    "record_type": pa.string(),
    "url": pa.string(),
    "refers_to": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "payload": pa.binary(),
    "error": pa.string(),
})
WRITTEN = pa.schema({"archive": pa.string(), "n_records": pa.int64()})
Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class DamagedRecord(ValueError):
    """A record that cannot be unpacked, or that breaks the format or its own digests."""


def base32_sha1(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def _header(first: str, fields: dict[str, object]) -> bytes:
    """Header lines; control characters in values are percent-encoded, and null values left out."""
    safe = {k: re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", str(v)) for k, v in fields.items() if v is not None}
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in safe.items())]).encode("utf-8", "replace") + BREAK


def pack_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """The gzip member of one page: a response, or a revisit where ``refers_to`` names the response."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to else http + payload
    same_payload = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": same_payload if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(hashlib.sha1(payload))}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(hashlib.sha1(block))}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    pack = zlib.compressobj(wbits=31)
    return pack.compress(_header("WARC/1.1", fields) + block + BREAK) + pack.flush()


class Members:
    """The gzip members of a stream, unpacked one after the other in bounded pieces."""

    def __init__(self, stream):
        self.stream, self.packed, self.read, self.unpack = stream, b"", 0, None

    def _more(self) -> bool:
        data = self.stream.read(PIECE)
        self.read += len(data)
        self.packed += data
        return bool(data)

    def start(self) -> int | None:
        """Begin the next member and return its position, or None at the end of the stream."""
        if not self.packed and not self._more():
            return None
        self.unpack = zlib.decompressobj(wbits=31)
        return self.read - len(self.packed)

    def piece(self) -> bytes:
        """The next bytes of this member; none at its end."""
        while not self.unpack.eof:
            more = bool(self.packed) or self._more()
            try:
                out = self.unpack.decompress(self.packed, PIECE)
            except zlib.error as e:
                raise DamagedRecord(f"bad gzip member: {e}") from e
            self.packed = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
            if out:
                return out
            if not more and not self.unpack.eof:
                raise DamagedRecord("the archive ends within a record")
        return b""

    def skip(self) -> None:
        """Leave a damaged member: unpack the rest of it, or search for the next one where that fails."""
        try:
            while self.piece():
                pass
        except DamagedRecord:
            at = self.packed.find(b"\x1f\x8b\x08", 1)
            while at < 0:
                self.packed = self.packed[-2:]
                if not self._more():
                    self.packed = b""
                    return
                at = self.packed.find(b"\x1f\x8b\x08", 1 if len(self.packed) < 3 else 0)
            self.packed = self.packed[at:]


def _split_header(members: Members, data: bytes = b"", left: int = LONGEST_HEADER) -> tuple[str, dict[str, str], bytes]:
    """First line, fields by lower-case name, and the bytes read beyond a header of at most ``left`` bytes."""
    while BREAK not in data:
        piece = members.piece() if len(data) < left else b""
        if not piece:
            raise DamagedRecord("a header has no end")
        data += piece
    head, rest = data.split(BREAK, 1)
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, rest


def read_record(members: Members, keep_payload: bool) -> dict[str, object]:
    """The record of the member just begun, checked against its length and digests."""
    version, fields, data = _split_header(members)
    length = fields.get("content-length", "")
    if not version.startswith("WARC/") or not length.isdecimal():
        raise DamagedRecord("not a WARC record with a length")
    left, block, payload, kept, size, http = int(length), hashlib.sha1(), hashlib.sha1(), [], 0, {}
    head = b"" if fields.get("content-type", "").startswith("application/http") else None
    while left:
        data = data or members.piece()
        if not data:
            raise DamagedRecord("the block is shorter than its Content-Length")
        part, data = data[:left], data[left:]
        left -= len(part)
        block.update(part)
        if head is not None:
            head += part
            if BREAK not in head:
                if len(head) > LONGEST_HEADER:
                    raise DamagedRecord("a header has no end")
                continue
            _, http, part = _split_header(members, head)
            head = None
        payload.update(part)
        size += len(part)
        if keep_payload:
            kept.append(part)
    while len(data) <= len(BREAK) and (piece := members.piece()):
        data += piece
    if data != BREAK:
        raise DamagedRecord("the record does not end where its Content-Length says")
    found, declared = base32_sha1(payload), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields.get("warc-type") == "revisit"
    if fields.get("warc-block-digest", "").removeprefix("sha1:") not in ("", base32_sha1(block)):
        raise DamagedRecord("the block does not match its digest")
    if not revisit and declared not in ("", found):
        raise DamagedRecord("the payload does not match its digest")
    known = http.get("content-length", "")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": size if not revisit else int(known) if known.isdecimal() else None,
        "payload_digest": declared if revisit else found,
        "payload": b"".join(kept) if keep_payload and not revisit else None,
    }


def _records(path: str, keep_payload: bool) -> Iterator[dict[str, object]]:
    filesystem, inner = fs.FileSystem.from_uri(path)
    with filesystem.open_input_stream(inner, compression=None) as stream:
        members = Members(stream)
        while (position := members.start()) is not None:
            place = {"archive": path, "position": position}
            try:
                yield place | read_record(members, keep_payload)
            except DamagedRecord as e:
                yield place | {"error": str(e)}
                members.skip()


def _reader(keep_payload: bool) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["archive"].to_pylist():
                rows, held = [], 0
                for record in _records(path, keep_payload):
                    rows.append(record)
                    held += len(record.get("payload") or b"")
                    if len(rows) == BATCH_RECORDS or held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return run


def read_archives(archives: DataFrame, keep_payload: bool = True) -> DataFrame:
    """A row per record of the files that column ``archive`` names, a task per file.

    ``error`` is null where length and digests are right.  A revisit has its response's digest and size, but no payload.
    """
    session.ship_library(archives.sparkSession)
    # A fixed number of tasks: the paths are so short that Spark would hand them all to one.
    paths = archives.select("archive").repartition(max(1, archives.count()))
    return paths.mapInArrow(_reader(keep_payload), from_arrow_schema(RECORDS))


def _writer(folder: str, date: str, archive_bytes: int) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, inner = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(inner, recursive=True)
        name, out, size, count = None, None, 0, 0
        for batch in batches:
            for record_id, url, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = filesystem.open_output_stream(f"{inner}/{name}", compression=None)
                size += out.write(pack_record(record_id, url, payload, refers_to, date))
                count += 1
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "n_records": count}], WRITTEN)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "n_records": count}], WRITTEN)

    return run


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``record_id, url, payload, refers_to`` of every page; payloads below ``min_bytes`` are never shared."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("same"))
    shared = rows.where(F.octet_length("payload") >= min_bytes).groupBy("same")
    shared = shared.agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    record = lambda c: F.concat(F.lit(PAGE), F.coalesce(F.col(c).cast("string"), F.lit("")))
    other = F.col("response").isNotNull() & ~F.col("response").eqNullSafe(F.col("page_id"))
    return rows.join(shared, "same", "left").select(
        record("page_id").alias("record_id"), "url", "payload", F.when(other, record("response")).alias("refers_to")
    )


def write_archives(records: DataFrame, folder: str, date: str | None = None, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``record_id, url, payload, refers_to`` rows as WARC files; returns ``archive, n_records`` per file.

    ``folder`` must be one that every executor reaches, and new to this call.  ``date`` is the records' time stamp.
    """
    spark = records.sparkSession
    session.ship_library(spark)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = records.select("record_id", "url", "payload", "refers_to")
    rows.mapInArrow(_writer(folder, date, archive_bytes), from_arrow_schema(WRITTEN)).write.parquet(f"{folder}/written")
    return spark.read.parquet(f"{folder}/written")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list what reading the archives back gives; fails where a record is damaged."""
    written = write_archives(with_revisits(table(spark, data_dir, "pages")), session.fresh_folder(spark, "web_archives"))
    found = read_archives(written, keep_payload=False)
    page = lambda c: F.expr(f"try_cast(substring({c}, {len(PAGE) + 1}) AS BIGINT)")
    sound = F.when(F.col("error").isNull(), page("record_id")).otherwise(F.raise_error(F.concat_ws(": ", "archive", "error")).cast("long"))
    return found.select(
        sound.alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "url"
    )
