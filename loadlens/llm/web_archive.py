"""Web pages as WARC records in ZIP packages, and reading single records out of them.

A package is a ZIP file with two stored members: ``archive/data.warc.gz``, whose
records are compressed one by one, and ``indexes/index.jsonl``, which has the
place of each. The reader parses the ZIP directory (also ZIP64), reads the index
and then the byte range of each record; nothing is unpacked.
"""

from __future__ import annotations

import io
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import staging

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


def members(source) -> dict[str, tuple[int, int]]:
    """Start and size of every stored member of a ZIP file, from its central directory."""
    size = source.size()
    tail = source.read_at(min(size, 65_557), max(0, size - 65_557))
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if at >= 20 and tail[at - 20:at - 16] == b"PK\x06\x07":
        end = source.read_at(56, struct.unpack_from("<Q", tail, at - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", end, 32)
    directory, found, at = source.read_at(length, start), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, offset = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, offset))
            extra = extra[4 + n:]
        if method == 0:
            name_size_here, extra_size_here = struct.unpack_from("<HH", source.read_at(30, offset), 26)
            found[name] = offset + 30 + name_size_here + extra_size_here, packed
        at += 46 + name_size + extra_size + note_size
    return found


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    block = HTTP + payload
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        block = HTTP
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(packed: bytes) -> dict:
    """One compressed record as a row of ``RECORD``; a revisit has no payload."""
    raw = zlib.decompress(packed, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields else None
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "url": None if url is None else url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None,
    }


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> list[str]:
    """Write a record for each row of ``pages`` (``page_id, url, html``) and return the packages' places.

    Of equal payloads of ``least_bytes`` or more, the one with the smallest ``page_id`` is stored
    and the others are revisits of it. A NULL html is an empty payload; rows without ``page_id``
    are left out, as a record must have a name.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    large = pages.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").drop("last")
    revisits = large.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()

    def rows(batches):
        name = f"{folder}/pages-{TaskContext.get().partitionId():06d}.zip"
        index, at = io.StringIO(), 0
        with staging.create(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED, allowZip64=True) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                for batch in batches:
                    for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                        record = _record(page_id, url, payload.encode(), digest, refers_to, date)
                        data.write(record)
                        index.write(json.dumps({"page_id": page_id, "offset": at, "length": len(record)}) + "\n")
                        at += len(record)
            package.writestr(INDEX, index.getvalue())
        yield pa.RecordBatch.from_pydict({"file": [name]})

    made = pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "digest", "refers_to").mapInArrow(rows, "file string")
    return sorted(r.file for r in made.collect())


def read_package(uri: str) -> Iterator[dict]:
    """The records of one package, each by its own byte range."""
    source = staging.read(uri)
    found = members(source)
    start, size = found[INDEX]
    for line in source.read_at(size, start).splitlines():
        place = json.loads(line)
        yield parse_record(source.read_at(place["length"], found[DATA][0] + place["offset"]))


def read_archives(spark: SparkSession, files: list[str]) -> DataFrame:
    """All records of the packages ``files``; a revisit's payload is NULL."""
    def rows(batches):
        for batch in batches:
            for k in batch.column(0).to_pylist():
                held, size = [], 0
                for record in read_package(files[k]):
                    held.append(record)
                    size += len(record["payload"] or b"")
                    if size > 4 << 20 or len(held) == 2_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(rows, RECORD)
