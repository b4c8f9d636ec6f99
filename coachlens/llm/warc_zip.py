"""Web archives packed in ZIP files.

``write_archives`` stores pages as WARC records, each compressed alone, in ZIP
files that also hold an index of the records.  The reader finds its way by the
ZIP directory, plain or ZIP64: it locates the stored members, reads the index,
and fetches ranges of records straight from the file.  Nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.llm.shared import checkpointed, slices, text_bytes
from coachlens.session import shared_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes of an archive that one read covers.
RANGE_BYTES = 4 << 20

END, END64, LOCATOR64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
ENTRY, LOCAL = b"PK\x01\x02", b"PK\x03\x04"


@dataclass(frozen=True)
class Member:
    """A stored file in a ZIP archive: where its bytes begin and how many there are."""

    name: str
    start: int
    size: int


def members(file: BinaryIO) -> list[Member]:
    """The members of a ZIP file, from its central directory.

    Sizes and places of 4 GB or more come from the ZIP64 records.  Members
    that are not stored as they are cannot be read by range and are an error.
    """
    length = file.seek(0, 2)
    tail_start = max(0, length - 65_557)  # the end record and the longest comment
    file.seek(tail_start)
    tail = file.read()
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    size, start = struct.unpack_from("<II", tail, at + 12)
    if at >= 20 and tail[at - 20:at - 16] == LOCATOR64:
        file.seek(struct.unpack_from("<Q", tail, at - 12)[0])
        record = file.read(56)
        if record[:4] != END64:
            raise ValueError("damaged ZIP64 end of central directory")
        size, start = struct.unpack_from("<QQ", record, 40)
    file.seek(start)
    directory, found, at = file.read(size), [], 0
    while directory[at:at + 4] == ENTRY:
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        place, = struct.unpack_from("<I", directory, at + 42)
        at += 46
        name = directory[at:at + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + name_size:at + name_size + extra_size]
        at += name_size + extra_size + comment_size
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: holds only the values that overflowed, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                place = next(wide) if place == 0xFFFFFFFF else place
            extra = extra[4 + width:]
        if method:
            raise ValueError(f"{name} is compressed in the ZIP file")
        file.seek(place)
        header = file.read(30)
        if header[:4] != LOCAL:
            raise ValueError(f"damaged header of {name}")
        found.append(Member(name, place + 30 + sum(struct.unpack_from("<HH", header, 26)), packed))
    return found


def record_ranges(file: BinaryIO, range_bytes: int = RANGE_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of runs of whole records, by the archive's index.

    An archive without an index gives each of its record files as one range.
    """
    found = {m.name: m for m in members(file)}
    indexes = [m for name, m in found.items() if name.startswith("indexes/") and name.endswith(".cdxj")]
    if not indexes:
        yield from ((m.start, m.size) for name, m in found.items() if name.endswith(".warc.gz"))
        return
    for index in indexes:
        file.seek(index.start)
        entries = [json.loads(line.split(b" ", 2)[2]) for line in file.read(index.size).splitlines()]
        places = sorted((found[f"archive/{e['filename']}"].start + int(e["offset"]), int(e["length"])) for e in entries)
        start = end = None
        for offset, length in places:
            if start is not None and (offset != end or end - start >= range_bytes):
                yield start, end - start
                start = None
            start = offset if start is None else start
            end = offset + length
        if start is not None:
            yield start, end - start


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records in a run of compressed ones: their headers and their blocks."""
    while data:
        unpack = zlib.decompressobj(wbits=31)
        record = unpack.decompress(data)
        data = unpack.unused_data
        head, _, block = record.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, block[:int(headers["Content-Length"])]


def digest(payload: bytes) -> str:
    """A payload's SHA-1 in base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(key: object, url: str | None, payload: bytes, refers_to: object) -> bytes:
    """A compressed response record, or a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{key}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest(payload)}",
            "Content-Type: application/http; msgtype=response"]
    if url:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    block = http if revisit else http + payload
    head.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def _open(path: str, write: bool = False) -> BinaryIO:
    system, name = fs.FileSystem.from_uri(path)
    return system.open_output_stream(name) if write else system.open_input_file(name)


def write_archives(pages: DataFrame, folder: str | None = None, least_revisit_bytes: int = 0,
                   id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write every page to ZIP-packed archives below ``folder``; returns their ``path``.

    Of equal payloads of at least ``least_revisit_bytes``, the page with the
    smallest id is stored and the others refer to it.  Null html is an empty
    payload.  ``folder`` must be shared by all executors and defaults to the
    checkpoint folder.  Each attempt of a task writes a file of its own and
    only finished ones are returned, so lost executors leave no gap.
    """
    folder = folder or shared_path(pages.sparkSession, f"archives-{uuid.uuid4().hex}")
    if "://" not in folder:
        folder = "file://" + folder
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    payload = text_bytes(html_column)
    known = pages.select(F.col(id_column).alias("copy"), F.sha1(payload).alias("sha1"),
                         F.octet_length(payload).alias("size")).where(F.col("size") >= least_revisit_bytes)
    groups = (known.groupBy("sha1", "size").agg(F.min("copy").alias("refers_to"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    # Small rows in a table of their own: adaptive execution splits a payload with very many copies.
    revisits = known.join(checkpointed(groups), ["sha1", "size"]).where("copy > refers_to").dropDuplicates(["copy", "sha1"])
    rows = (pages.select(id_column, url_column, payload.alias("payload"), F.sha1(payload).alias("own_sha1"))
            .join(revisits, (F.col(id_column) == F.col("copy")) & (F.col("own_sha1") == F.col("sha1")), "left")
            .select(id_column, url_column, "payload", "refers_to"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, index, offset = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
        with _open(path, write=True) as out, zipfile.ZipFile(out, "w") as packed:
            with packed.open(RECORDS, "w", force_zip64=True) as data:
                for batch in batches:
                    for part in slices(batch):
                        for key, url, body, refers_to in zip(*(c.to_pylist() for c in part.columns)):
                            record = make_record(key, url, body, refers_to)
                            data.write(record)
                            place = {"offset": offset, "length": len(record), "filename": RECORDS.split("/")[1]}
                            index.append(f"{key} 19700101000000 {json.dumps(place)}\n")
                            offset += len(record)
            packed.writestr(INDEX, "".join(index))
        yield pa.RecordBatch.from_pydict({"path": [path]})

    return checkpointed(rows.mapInArrow(write, "path string"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records of the archives in column ``path``, by range.

    One row per record: ``record_id``, ``url``, ``record_type`` (response or
    revisit), ``refers_to``, ``payload_digest``, ``payload_bytes`` (of the full
    payload, also for a revisit) and, on request, ``payload``.  A payload that
    does not match its digest is an error.
    """
    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with _open(path) as file:
                    places = list(record_ranges(file))
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path] * len(places), pa.string()),
                    "start": pa.array([start for start, _ in places], pa.int64()),
                    "length": pa.array([length for _, length in places], pa.int64())})

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                with _open(path) as file:
                    file.seek(start)
                    data = file.read(length)
                rows = []
                for headers, block in records(data):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, said = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and digest(payload) != said:
                        raise ValueError(f"{path}: damaged payload of {headers['WARC-Record-ID']}")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    rows.append((headers["WARC-Record-ID"], headers.get("WARC-Target-URI"), kind,
                                 headers.get("WARC-Refers-To"), said, size, payload if payloads else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, type_) for column, type_ in zip(zip(*rows), types)], names)

    names = ["record_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (archives.select("path").mapInArrow(locate, "path string, start long, length long").repartition(tasks)
             .mapInArrow(read, "record_id string, url string, record_type string, refers_to string, "
                               "payload_digest string, payload_bytes long, payload binary"))
    return found if payloads else found.drop("payload")
