"""Web archives: pages written as WARC records, and read as a table of chunks.

Payloads stream in chunks of bounded size, both ways.  On reading, a large
payload becomes several rows of record id and chunk number, each with the size
and digest of the payload so far, so that no record is ever held whole.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import new_folder, stored

CHUNK_BYTES = 1 << 20
#: A new archive begins after so many bytes, so that many tasks can read.
ARCHIVE_BYTES = 1 << 26
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Identifies revisits whose payload has the same digest as the referred record.
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with ``sha1`` and ``refers_to``.

    Of equal payloads of at least ``least_bytes``, that of the largest
    ``page_id`` is kept and the others refer to it.  Null counts as empty.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    last = pages.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    last = last.where("n > 1").select("sha1", "last")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))
    return pages.join(last, "sha1", "left").withColumn("refers_to", refers).drop("last")


def _header(fields: dict[str, object]) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def _record(page_id: int | None, url: str | None, payload: memoryview, sha1: str, refers_to: int | None) -> Iterator[bytes | memoryview]:
    """The record's bytes, payload in chunks."""
    revisit = refers_to is not None
    yield _header({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Target-URI": "".join((url or "").split()) or None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(_HTTP) + (0 if revisit else len(payload)),
        "Page-ID": page_id,
        "Page-Refers-To": refers_to,
        "Page-Length": len(payload),
    })
    yield _HTTP
    if not revisit:
        for at in range(0, len(payload), CHUNK_BYTES):
            yield payload[at : at + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes the pages as gzipped WARC files below ``folder``; returns their paths, stored.

    A task that runs twice leaves a second file, which the paths don't list.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        names, out = [], None
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "html", "sha1", "refers_to")]
            for page_id, url, html, sha1, refers_to in zip(*columns):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{root}/{names[-1]}", compression=None)
                packed = zlib.compressobj(1, wbits=31)
                payload = memoryview(html.as_buffer())
                for part in _record(page_id.as_py(), url.as_py(), payload, sha1.as_py(), refers_to.as_py()):
                    out.write(packed.compress(part))
                out.write(packed.flush())
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{n}" for n in names]}, pa.schema([("path", pa.string())]))

    return stored(pages.mapInArrow(write, "path string"), "archives")


def _chunks(file: io.BufferedIOBase) -> Iterator[dict]:
    """A row for each chunk of each record of an open archive."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        left = int(fields["content-length"])
        while left and (line := file.readline(left)):  # the HTTP header
            left -= len(line)
            if line == b"\r\n":
                break
        row = {
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "record_type": fields["warc-type"],
            "refers_to": int(fields["page-refers-to"]) if "page-refers-to" in fields else None,
        }
        if row["record_type"] == "revisit":
            digest = fields["warc-payload-digest"].partition(":")[2]
            yield row | {"chunk_no": 0, "content": None, "payload_bytes": int(fields["page-length"]), "payload_digest": digest, "is_last": True}
            continue
        digest, done, number = hashlib.sha1(), 0, 0
        while True:
            content = file.read(min(left, CHUNK_BYTES))
            if left and not content:
                raise EOFError("the archive ends within a record")
            left -= len(content)
            done += len(content)
            digest.update(content)
            so_far = base64.b32encode(digest.digest()).decode()
            yield row | {"chunk_no": number, "content": content, "payload_bytes": done, "payload_digest": so_far, "is_last": not left}
            number += 1
            if not left:
                break


_CHUNK = pa.schema([
    ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk_no", pa.int64()),
    ("content", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("is_last", pa.bool_()),
])


def read_archives(paths: DataFrame) -> DataFrame:
    """The chunk table of the archives in column ``path``.

    A row for each chunk of each payload: ``page_id``, ``record_type``,
    ``refers_to``, ``chunk_no``, ``content``, and the payload's size and
    SHA-1 up to the chunk's end; ``is_last`` marks those of the whole payload.
    An empty payload has one chunk; a revisit has one without content.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression="gzip", buffer_size=CHUNK_BYTES) as stream:
                    for row in _chunks(io.BufferedReader(stream, CHUNK_BYTES)):
                        rows.append(row)
                        size += len(row["content"] or b"") + 100
                        if size >= 4 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _CHUNK)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _CHUNK)

    schema = "page_id long, record_type string, refers_to long, chunk_no long, content binary, payload_bytes long, payload_digest string, is_last boolean"
    return paths.repartition(max(1, paths.count())).mapInArrow(read, schema)


def archived(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes ``pages`` to archives (in a new shared folder by default) and returns their chunk table."""
    folder = folder or new_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(with_revisits(pages), folder))
