"""WARC archives of web pages: write them, make each record readable alone, read them back.

Archives compressed as one gzip stream can only be read from the start.  The
normaliser inflates such a stream once, writes every record again as a gzip
member of its own and lists offsets, lengths and types in a file beside the
archive, so a reader can fetch one record with one ranged read.

Pages with equal content are stored once: the page with the largest page_id is
the response, the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climstar.llm import shared_files
from climstar.llm.tables import stored
from climstar.session import fresh_work_dir

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit (``refers_to`` given) keeps the HTTP header and leaves the payload out."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    address = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {address or 'about:blank'}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
             *([f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {_PROFILE}"] if revisit else []),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record of an inflated stream: its header fields, its block and all its bytes; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    raw, fields = [line], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("the archive ends inside a record header")
        raw.append(line)
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.strip().lower()] = value.strip()
    block = stream.read(int(fields["content-length"]))
    if len(block) < int(fields["content-length"]):
        raise ValueError("the archive ends inside a record")
    return fields, block, b"".join(raw) + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per partition, each a single gzip stream; one row per file: file, records.

    ``pages`` has page_id, url and html.  Null html counts as empty.  Of pages
    with equal html of at least ``min_revisit_bytes`` bytes, those that do not
    have the largest page_id become revisits; rows that repeat both page_id and
    html are all responses; a page without an id can only refer to others.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("sha"))
    ids = rows.select("page_id", "sha", F.octet_length("payload").alias("bytes")).distinct()
    first = ids.groupBy("sha").agg(F.max("page_id").alias("response"))
    # Only ids and digests move here; a page's text moves once at most, spread by its own id.
    revisits = (ids.where(F.col("bytes") >= min_revisit_bytes).join(first, on="sha")
                .where("not (page_id <=> response) and response is not null")
                .select(F.col("page_id").alias("of"), F.col("sha").alias("of_sha"), "response"))
    placed = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("of")) & (F.col("sha") == F.col("of_sha")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, count = None, 0
        for batch in batches:
            for page_id, url, data, refers_to in zip(*(batch.column(i) for i in range(4))):
                if out is None:
                    uri, out = shared_files.create(folder, ".warc.gz")
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                out.write(packer.compress(record_bytes(page_id.as_py(), url.as_py(), data.as_py(), refers_to.as_py(), date)))
                count += 1
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [uri], "records": [count]})

    return stored(placed.select("page_id", "url", "payload", "response").mapInArrow(run, "file string, records long"),
                  "warc-files")


def _each_file(files: DataFrame) -> DataFrame:
    return files.select("file").repartition(max(1, files.count()))


def normalise_archives(files: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the archives in column ``file`` with one gzip member per record; columns file, index, records.

    The index file holds one JSON line per record: offset, length, type, id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                uri, out = shared_files.create(folder, ".warc.gz")
                index_uri, index = shared_files.create(folder, ".warc.idx")
                count, offset = 0, 0
                with shared_files.open_file(source) as packed, io.BufferedReader(gzip.GzipFile(fileobj=packed)) as stream:
                    while record := read_record(stream):
                        fields, _, raw = record
                        packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                        member = packer.compress(raw) + packer.flush()
                        out.write(member)
                        index.write(json.dumps({"offset": offset, "length": len(member), "type": fields["warc-type"],
                                                "id": fields["warc-record-id"]}).encode() + b"\n")
                        offset += len(member)
                        count += 1
                out.close()
                index.close()
                yield pa.RecordBatch.from_pydict({"file": [uri], "index": [index_uri], "records": [count]})
    return stored(_each_file(files).mapInArrow(run, "file string, index string, records long"), "warc-members")


def read_archives(files: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to of every record, through the indexes.

    A response whose payload does not match its digest raises an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, index_uri in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                with shared_files.open_file(uri) as packed, shared_files.open_file(index_uri) as index:
                    for line in io.BufferedReader(index):
                        place = json.loads(line)
                        packed.seek(place["offset"])
                        fields, block, _ = read_record(io.BytesIO(gzip.decompress(packed.read(place["length"]))))
                        head, _, payload = block.partition(b"\r\n\r\n")
                        size = int(head.lower().rpartition(b"content-length:")[2].split()[0])
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        if fields["warc-type"] == "response" and digest != payload_digest(payload):
                            raise ValueError(f"{uri}: damaged payload of {fields['warc-record-id']}")
                        rows.append((_page_of(fields["warc-record-id"]), size, digest, fields["warc-type"],
                                     _page_of(fields.get("warc-refers-to"))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return files.select("file", "index").repartition(max(1, files.count())).mapInArrow(run, schema)


def archive_and_read_pages(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages``, normalise the archives and return what they hold; see :func:`write_archives`."""
    folder = folder or fresh_work_dir(pages.sparkSession, "warc")
    packed = write_archives(pages, f"{folder}/streams", min_revisit_bytes)
    return read_archives(normalise_archives(packed, f"{folder}/records"))
