"""Web archives in ZIP packages: write pages as WARC records, and read records by range without unpacking.

A package holds ``archive/data.warc.gz``, where each record is a gzip member of its own, and ``indexes/index.cdxj`` with the
place of each record. Both are stored uncompressed, so a record is one range of the package file. The reader finds the
members by the package's central directory, with 64-bit sizes where needed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import posixpath
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as fs
from pyspark.sql import DataFrame, functions as F

from pagewise.llm.arrow_text import map_batches, slices, utf8

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Uncompressed payload after which a writer starts its next package.
PACKAGE_BYTES = 256 << 20
END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"


def sha1_name(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """One record. With ``original``, the page whose payload is the same, it is a revisit without a payload of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    target = quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case; ``http-content-length`` is the page's own) and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[:int(headers["content-length"])].partition(b"\r\n\r\n")
    for line in http.decode().split("\r\n"):
        if line.lower().startswith("content-length: "):
            headers["http-content-length"] = line.split(": ")[1]
    return headers, payload


@dataclass(frozen=True)
class Member:
    """A stored member of a package: where its bytes begin in the file, and how many they are."""

    start: int
    size: int


def stored_members(source) -> dict[str, Member]:
    """Name and place of each stored member, from the central directory of a seekable file opened for reading."""
    length = source.size() if hasattr(source, "size") else source.seek(0, io.SEEK_END)

    def read(at: int, size: int) -> bytes:
        source.seek(at)
        return source.read(size)

    tail_at = max(0, length - 65_557 - 20)
    tail = read(tail_at, length - tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, _, at = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in struct.unpack_from("<II", tail, end + 12):
        if tail[end - 20:end - 16] != LOCATOR64:
            raise ValueError("the package's 64-bit directory locator is missing")
        record = read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        if record[:4] != END64:
            raise ValueError("the package's 64-bit end record is missing")
        count, _, at = struct.unpack_from("<QQQ", record, 32)
    members, directory = {}, read(at, tail_at + end - at)
    at = 0
    for _ in range(count):
        if directory[at:at + 4] != ENTRY:
            raise ValueError("the package's directory is damaged")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, size, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values of those fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                size = next(wide) if size == 0xFFFFFFFF else size
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0 and packed == size:
            local = read(header, 30)
            if local[:4] != LOCAL:
                raise ValueError(f"{name} has no local header")
            members[name] = Member(header + 30 + sum(struct.unpack_from("<HH", local, 26)), size)
        at += 46 + name_size + extra_size + note_size
    return members


class PackageWriter:
    """Writes one package file, record by record."""

    def __init__(self, folder: str, files: fs.FileSystem):
        self.path = posixpath.join(folder, f"pages-{uuid.uuid4().hex}.wacz")
        self.stream = files.open_output_stream(self.path)
        self.package = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.data = self.package.open(DATA, "w", force_zip64=True)
        self.index, self.at, self.payload = [], 0, 0

    def add(self, record: bytes) -> None:
        member = gzip.compress(record, 4, mtime=0)
        self.data.write(member)
        self.index.append(json.dumps({"offset": self.at, "length": len(member)}))
        self.at += len(member)
        self.payload += len(record)

    def close(self) -> tuple[str, int]:
        self.data.close()
        self.package.writestr(INDEX, "\n".join(self.index))
        self.package.close()
        self.stream.close()
        return self.path, len(self.index)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that an address names, and the path there; a plain path is local."""
    if ":/" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder if "://" in folder else folder.replace(":/", ":///", 1))


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write every page as a WARC record into packages under ``folder``; returns path and records of each package.

    The payload is the html in UTF-8; null counts as empty. Of pages with equal payloads of at least ``min_payload`` bytes,
    that with the smallest page_id is stored, and the others refer to it. Rows that repeat the smallest id are stored as well;
    a null id counts as the largest. Packages are written when the result is read, each attempt under new names, so
    read it once and keep it. ``folder`` may be any address that pyarrow's file systems know.
    """
    digest = F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary"))
    slim = pages.select("page_id", "url", "html", digest.alias("digest"))
    first = (pages.select("page_id", digest.alias("digest")).groupBy("digest")
             .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("pages")).where("pages > 1"))
    rows = slim.join(first, "digest", "left").select("page_id", "url", "html", "original")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        writer, done = None, []
        for batch in batches:
            for part in slices(batch, "html"):
                for page_id, url, payload, original in zip(part.column("page_id").to_pylist(), part.column("url").to_pylist(),
                                                           utf8(part.column("html")), part.column("original").to_pylist()):
                    writer = writer or PackageWriter(root, files)
                    revisits = original is not None and original != page_id and len(payload) >= min_payload
                    writer.add(warc_record(page_id, url, payload, sha1_name(payload), original if revisits else None))
                    if writer.payload >= package_bytes:
                        done.append(writer.close())
                        writer = None
        if writer:
            done.append(writer.close())
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
                                         ["path", "records"])

    return map_batches(rows, write, "path string, records bigint")


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """The records of the packages (path) that ``write_archives`` wrote under ``folder``, each by one range read.

    Columns: page_id, url, record_type (response or revisit), refers_to (page id, for revisits), payload_bytes and
    payload_digest (base32 SHA-1) of the full payload, payload (null for revisits).
    """
    number = lambda name: int(name.removeprefix("<urn:page:").rstrip(">")) if name and name != "<urn:page:>" else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = file_system(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with files.open_input_file(path) as source:
                members = stored_members(source)
                index = source.read_at(members[INDEX].size, members[INDEX].start).decode().split("\n")
                rows, size = [], 0
                for place in map(json.loads, filter(None, index)):
                    headers, payload = parse_record(gzip.decompress(
                        source.read_at(place["length"], members[DATA].start + place["offset"])))
                    stored = headers["warc-type"] == "response"
                    rows.append({"page_id": number(headers["warc-record-id"]), "url": headers["warc-target-uri"],
                                 "record_type": headers["warc-type"], "refers_to": number(headers.get("warc-refers-to")),
                                 "payload_bytes": len(payload) if stored else int(headers["http-content-length"]),
                                 "payload_digest": sha1_name(payload) if stored else headers["warc-payload-digest"][5:],
                                 "payload": payload.decode() if stored else None})
                    size += len(payload)
                    if size > 4 << 20 or len(rows) >= 4096:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kind)

    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string())])
    return map_batches(packages.select("path"), read, "page_id bigint, url string, record_type string, refers_to bigint, "
                       "payload_bytes bigint, payload_digest string, payload string")
