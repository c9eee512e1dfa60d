"""Web archives: WARC records packed in ZIP files, read back without unpacking them.

A package is a ZIP file with two stored (uncompressed) members: ``archive/pages.warc.gz``, in which each
record is compressed by itself, and ``indexes/pages.cdxj``, which says where each record lies. A reader
finds both through the ZIP directory at the end of the file, and then reads only the ranges it needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.storage import create, reopen, run_folder, stored

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/pages.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payloads below this size are always stored in full.
REVISIT_BYTES = 1000
IN_ZIP64 = 0xFFFFFFFF


class Member(NamedTuple):
    """Where the bytes of a stored ZIP member lie."""

    start: int
    size: int


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``original`` names the page that has the same one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7F]", lambda x: f"%{ord(x[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if original is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if original is None else f"<urn:page:{original}>",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""

    def headers(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


def members(file: BinaryIO) -> dict[str, Member]:
    """The stored members of a ZIP file, also of one that needs ZIP64 for its size or number of members."""
    size = file.seek(0, 2)
    tail_start = max(0, size - 22 - 0xFFFF)
    file.seek(tail_start)
    tail = file.read(size - tail_start)
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("not a ZIP file: its directory is missing")
    length, start = struct.unpack_from("<II", tail, at + 12)
    if at >= 20 and tail[at - 20 : at - 16] == b"PK\6\7":
        file.seek(struct.unpack_from("<Q", tail, at - 12)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    while at < len(directory):
        method, packed, full, name_size, extra_size, note_size = struct.unpack_from("<10xH8xIIHHH", directory, at)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, used = struct.unpack_from("<HH", extra)
            if kind == 1:  # the fields that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{used // 8}Q", extra, 4))
                full, packed, header = (next(wide) if value == IN_ZIP64 else value for value in (full, packed, header))
            extra = extra[4 + used :]
        at += 46 + name_size + extra_size + note_size
        if method == zipfile.ZIP_STORED:
            file.seek(header + 26)
            found[name] = Member(header + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
    return found


def records(file: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """All records of a package, each read by its range."""
    inside = members(file)
    file.seek(inside[INDEX].start)
    index = file.read(inside[INDEX].size).decode().splitlines()
    for line in index:
        place = json.loads(line.split(" ", 2)[2])
        file.seek(inside[RECORDS].start + place["offset"])
        yield parse(gzip.decompress(file.read(place["length"])))


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page (page_id, url, html; NULL html as empty) as a record; returns the paths of the packages.

    Of pages with the same payload of at least REVISIT_BYTES bytes, the one with the largest page_id keeps it
    and the others refer to it; if that id repeats, each of its rows keeps it. ``date`` is the capture time.
    """
    folder = folder or run_folder(pages.sparkSession, "web-archives")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    shared = rows.filter(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n"))
    joined = rows.join(shared.filter("n > 1").select("digest", "last"), "digest", "left")
    records_ = joined.select("page_id", "url", "html", F.when(F.col("last") != F.coalesce("page_id", F.lit(-1)), F.col("last")).alias("original"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, package, member, index, offset = f"{folder}/{uuid.uuid4().hex}.wacz", None, None, None, [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    if file is None:
                        file = create(path)
                        package = zipfile.ZipFile(file, "w", zipfile.ZIP_STORED)
                        member = package.open(RECORDS, "w", force_zip64=True)
                    packed = gzip.compress(record(row["page_id"], row["url"], row["html"].encode(), row["original"], date), 5, mtime=0)
                    member.write(packed)
                    index.append(f"page:{row['page_id']} {date} " + json.dumps({"offset": offset, "length": len(packed)}))
                    offset += len(packed)
        if file:
            member.close()
            package.writestr(INDEX, "\n".join(index))
            package.close()
            file.close()
            yield pa.RecordBatch.from_pylist([{"path": path}])

    return stored(records_.mapInArrow(written, "path string"), "web-archive-list")


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record in the packages: page_id, payload_bytes and payload_digest (SHA-1 in hex), both of the full payload,
    record_type, and refers_to, the page that has a revisit's payload."""

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                with reopen(path) as file:
                    for warc, http, payload in records(file):
                        digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:"))
                        if warc["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
                            raise ValueError(f"{path}: the payload of {warc['WARC-Record-ID']} is damaged")
                        rows.append((page(warc["WARC-Record-ID"]), int(http["Content-Length"]), digest.hex(), warc["WARC-Type"], page(warc.get("WARC-Refers-To"))))
                yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, row, strict=True)) for row in rows], kinds)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return packages.repartition(max(1, packages.count())).mapInArrow(read, schema)
