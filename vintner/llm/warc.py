"""Web archives: writing pages as WARC files and reading such files in parallel byte ranges.

An archive is a chain of gzip members, one per record.  Nothing in it says where
records start, so a reader that begins in the middle looks for the gzip signature
and tries to decode a WARC header there.  Each task owns the records that start
inside its range and reads the last of them past the range's end.

Files are reached through Arrow's file systems, so the folder may be any shared
location that both the driver and the executors can open by its URI.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.session import new_work_dir

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
NO_PAGE = "none"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "page_id long, record_type string, target_uri string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{NO_PAGE if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def build_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One gzip member: the page as a response, or a revisit of ``original`` that keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:?#[]@!$&'()*+,;=~-._"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(original)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record; returns the files: ``path``, ``size``, ``records``.

    Payloads are the html in UTF-8 (null: empty).  Of records with equal payloads of at
    least ``min_revisit_bytes`` bytes the one with the greatest ``page_id`` holds the
    payload and the others refer to it; rows that repeat that id hold it too.  Rows
    without an id refer to a known one if there is any.  A task that runs again
    writes a new file, and only the files of finished tasks are listed.
    """
    folder = folder or new_work_dir(pages.sparkSession, "archives")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("same", F.sha1(F.col("html").cast("binary")))
    shared = (
        keyed.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("same").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").select("same", "original").checkpoint()
    )
    refers = F.when(F.col("page_id").eqNullSafe(F.col("original")), None).otherwise(F.col("original"))
    rows = keyed.join(shared, "same", "left").select("page_id", "url", "html", refers.alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, records, size, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0, None
        for batch in batches:
            for page_id, url, html, original in zip(*(batch.column(i) for i in range(4)), strict=True):
                out = out or store.open_output_stream(path, compression=None)
                member = build_record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), original.as_py(), date)
                out.write(member)
                records, size = records + 1, size + len(member)
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size]), pa.array([records])], ["path", "size", "records"])

    # The list is stored at once: computing it again would write the files again.
    files = rows.mapInArrow(write, "path string, size long, records long").checkpoint()
    return files.withColumn("folder", F.lit(folder))


class _Range:
    """A file read forwards from ``start``, a chunk at a time, dropping what lies behind."""

    def __init__(self, source: pa.NativeFile, start: int):
        self.source, self.base, self.held = source, start, b""
        source.seek(start)

    def more(self) -> bool:
        chunk = self.source.read(CHUNK)
        self.held += chunk
        return bool(chunk)

    def forget(self, upto: int) -> None:
        self.held, self.base = self.held[upto - self.base :], upto


def _member(view: _Range) -> tuple[bytes, int] | None:
    """The unpacked gzip member at the start of ``view`` and its length, if it holds a WARC record; else None."""
    unpack, parts, used = zlib.decompressobj(31), [], 0
    try:
        while not unpack.eof:
            if used == len(view.held) and not view.more():
                return None
            piece = view.held[used:]
            parts.append(unpack.decompress(piece))
            used += len(piece) - len(unpack.unused_data)
            if len(head := b"".join(parts[:2])[:5]) == 5 and head != b"WARC/":
                return None
    except zlib.error:
        return None
    return b"".join(parts), used


def _parse(record: bytes) -> dict | None:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    if "warc-type" not in fields or not fields.get("content-length", "").isdigit():
        return None
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    full = fields["warc-type"] != "revisit"
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    return {
        "page_id": _page_id(fields.get("warc-record-id")),
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": _page_id(fields.get("warc-refers-to")),
        "payload_bytes": len(payload) if full else int(length[1]) if length else None,
        "payload_digest": payload_digest(payload) if full else fields.get("warc-payload-digest", "").removeprefix("sha1:"),
        "payload": payload if full else None,
    }


def records_in_range(source: pa.NativeFile, start: int, stop: int) -> Iterator[dict]:
    """The records whose gzip member starts at ``start`` or later but before ``stop``; damaged ones are passed over."""
    view = _Range(source, start)
    while view.base < stop:
        at = view.held.find(MAGIC)
        if at < 0:
            # The signature may straddle two chunks.
            view.forget(view.base + max(0, len(view.held) - len(MAGIC) + 1))
            if not view.more():
                return
            continue
        view.forget(view.base + at)
        if view.base >= stop:
            return
        found = _member(view)
        record = _parse(found[0]) if found else None
        if record:
            yield record
        view.forget(view.base + (found[1] if record else 1))


def read_archives(files: DataFrame, range_bytes: int = 16 << 20) -> DataFrame:
    """Every record of the archives in ``files`` (``folder``: any URI in their store, ``path``, ``size``), read in ranges of ``range_bytes``.

    A response's size and digest are taken from its payload, a revisit's from its
    headers, and its payload is null.  Empty archives hold no records.
    """
    ranges = files.where("size > 0").select(
        "folder", "path", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))).alias("start")
    )
    names = [x.split(" ")[0] for x in RECORD_SCHEMA.split(", ")]
    schema = pa.schema(dict(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()], strict=True)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, _ = pafs.FileSystem.from_uri(row["folder"])
                held, size = [], 0
                with store.open_input_file(row["path"]) as source:
                    for record in records_in_range(source, row["start"], row["start"] + range_bytes):
                        held.append(record)
                        size += record["payload_bytes"] or 0
                        if size > CHUNK:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    return ranges.repartition("path", "start").mapInArrow(read, RECORD_SCHEMA)
