"""Web pages in WARC records inside ZIP packages, read by range without unpacking.

A package is one ZIP file that stores, uncompressed, an archive member of
gzipped WARC records and an index member with the place of every record.
``write_packages`` writes one or more packages per task.  Reading goes from the
outside in: the end of the file gives the central directory (ZIP64 where sizes
need it), the directory gives the members, the index gives the records, and
each record is then one range of the file.  Records are dealt to tasks by
range, so a single huge package is read in parallel too.

Pages with equal payloads are stored once: the one with the smallest id is a
response record, the others are revisit records that refer to it.
"""

from __future__ import annotations

import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipaudit.llm.stores import open_store
from shipaudit.operators import bounded_broadcast
from shipaudit.session import materialize

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Shorter payloads are always stored, as a reference would not save room.
MIN_REVISIT_BYTES = 100
PACKAGE_BYTES = 512 << 20
#: Bytes of a package whose records one task reads.
RANGE_BYTES = 8 << 20

_URI_CHARS = "%/:=&?~#+!$,;'@()*[]"
_END, _END64, _LOCATE64 = b"PK\5\6", b"PK\6\6", b"PK\6\7"


def plan_records(pages: DataFrame, page_id: str, url: str, html: str) -> DataFrame:
    """``id, url, payload, digest, refers_to``: revisits have the id of the response they refer to.

    Payloads are the html in UTF-8, empty where it is null.  A null id never
    becomes the record that others refer to.  Rows that repeat both the
    smallest id and its payload are responses too.
    """
    payload = F.coalesce(pages[html].cast("binary"), F.lit(b""))
    rows = pages.select(pages[page_id].alias("id"), pages[url].alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= MIN_REVISIT_BYTES
    firsts = rows.where(large).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    # Few payloads repeat; where that table is too large to broadcast, the join shuffles the pages.
    repeated = bounded_broadcast(materialize(firsts.where("n > 1 AND first IS NOT NULL").drop("n")))
    joined = rows.join(repeated, "digest", "left")
    refers = F.when(large & ~F.col("first").eqNullSafe(F.col("id")), F.col("first"))
    return joined.select("id", "url", "payload", "digest", refers.alias("refers_to"))


def _uri(value: object) -> str:
    return f"<urn:page:{quote(str(value))}>" if value is not None else "<urn:page>"


def _record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header of its page, but not the payload."""
    revisit = row["refers_to"] is not None
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(row['payload'])}\r\n\r\n"
    ).encode()
    block = http if revisit else http + row["payload"]
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_uri(row['id'])}",
        f"WARC-Target-URI: {quote(row['url'] or '', safe=_URI_CHARS)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {_uri(row['refers_to'])}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(data) + packer.flush()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            yield from batch.slice(first, 256).to_pylist()


def write_packages(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one WARC record per page into packages in ``folder``; returns their ``path`` and ``bytes``.

    The folder must be in a store that all executors share.  A task that runs
    again writes new packages; only those in the returned table count.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        rows = _rows(batches)
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            index: list[str] = []
            at = 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True) as member:
                    while row is not None and at < package_bytes:
                        data = _gzip(_record(row, date))
                        member.write(data)
                        place = {"url": row["url"], "digest": row["digest"], "offset": at, "length": len(data)}
                        index.append(json.dumps(place | {"filename": ARCHIVE}))
                        at += len(data)
                        row = next(rows, None)
                with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as member:
                    for line in index:
                        member.write(line.encode() + b"\n")
            size = store.get_file_info(f"{root}/{name}").size
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    return materialize(plan_records(pages, page_id, url, html).mapInArrow(write, "path string, bytes long"))


def _directory(file, size: int) -> tuple[int, int, int]:
    """Offset, length and entries of a ZIP file's central directory."""
    begin = max(0, size - 65557)
    tail = file.read_at(size - begin, begin)
    at = tail.rfind(_END)
    while at >= 0 and at + 22 + int.from_bytes(tail[at + 20 : at + 22], "little") != len(tail):
        at = tail.rfind(_END, 0, at)
    if at < 0:
        raise ValueError("not a ZIP file: it has no end record")
    entries, length, offset = struct.unpack_from("<HII", tail, at + 10)
    if tail[max(at - 20, 0) : at][:4] == _LOCATE64:
        place = struct.unpack_from("<Q", tail, at - 12)[0]
        end = file.read_at(56, place)
        if end[:4] != _END64:
            raise ValueError("the ZIP64 end record is not where its locator points")
        entries, length, offset = struct.unpack_from("<QQQ", end, 32)
    return offset, length, entries


def members(file, size: int) -> Iterator[tuple[str, int, int, int]]:
    """Name, compression method, place of the data and its length, of each member of a ZIP file."""
    offset, length, entries = _directory(file, size)
    table, at = file.read_at(length, offset), 0
    for _ in range(entries):
        method = struct.unpack_from("<H", table, at + 10)[0]
        packed, full, names, extras, notes = struct.unpack_from("<IIHHH", table, at + 20)
        header = struct.unpack_from("<I", table, at + 42)[0]
        name = table[at + 46 : at + 46 + names].decode()
        extra, where = table[at + 46 + names : at + 46 + names + extras], 0
        while where + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, where)
            if kind == 1:  # ZIP64: only the fields that are full in the entry, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, where + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            where += 4 + n
        own = struct.unpack("<HH", file.read_at(4, header + 26))
        yield name, method, header + 30 + sum(own), packed
        at += 46 + names + extras + notes


def find_records(packages: DataFrame) -> DataFrame:
    """``path, offset, length`` of every record that the packages' indexes list, as ranges of the package."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            store, path = open_store(row["path"])
            with store.open_input_file(path) as file:
                found = {name: rest for name, *rest in members(file, file.size())}
                for name, (method, begin, size) in found.items():
                    if not name.startswith("indexes/"):
                        continue
                    if method:
                        raise ValueError(f"{name} in {row['path']} is compressed; ranges need stored members")
                    lines = [json.loads(x) for x in file.read_at(size, begin).splitlines()]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "path": pa.array([row["path"]] * len(lines), pa.string()),
                            "offset": pa.array([found[x["filename"]][1] + x["offset"] for x in lines], pa.int64()),
                            "length": pa.array([x["length"] for x in lines], pa.int64()),
                        }
                    )

    return packages.select("path").mapInArrow(find, "path string, offset long, length long")


def _parse(data: bytes) -> dict:
    head, _, block = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sent = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    page = lambda name: unquote(fields[name][10:-1]) if fields.get(name, "<urn:page>") != "<urn:page>" else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_type": fields["WARC-Type"],
        "page": page("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(sent["Content-Length"]),
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": None if revisit else payload,
    }


def read_records(packages: DataFrame) -> DataFrame:
    """All records of the packages, each read as one range.

    Returns ``record_type``, ``page`` (the page's id as text), ``url``,
    ``refers_to``, ``payload_bytes`` and ``digest`` (both of the full payload,
    also for revisits) and ``payload`` (null for revisits).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                found = []
                for row in batch.slice(first, 256).to_pylist():
                    if row["path"] != path:
                        store, inner = open_store(path := row["path"])
                        file = store.open_input_file(inner)
                    found.append(_parse(file.read_at(row["length"], row["offset"])))
                yield pa.RecordBatch.from_pylist(found, schema=kinds)

    text = ["record_type", "page", "url", "refers_to", "digest"]
    kinds = pa.schema(
        [(k, pa.string()) for k in text] + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )
    part = F.floor(F.col("offset") / RANGE_BYTES)
    ranges = find_records(packages).repartition("path", part).sortWithinPartitions("path", "offset")
    return ranges.mapInArrow(
        read,
        "record_type string, page string, url string, refers_to string, digest string, payload_bytes long, payload binary",
    )
