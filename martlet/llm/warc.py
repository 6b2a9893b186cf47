"""Web pages in WARC archives, with an index that comes before any reading.

Each task writes its pages as one or more archives of separately compressed
records. What it returns is the index: for every record its archive, offset,
length, URL and digest. To read records, select rows of the index; their byte
ranges are sorted, near ones are fetched in one read, and nothing else of the
archives is touched. A page whose payload equals another's is stored as a revisit
record that refers to the page kept in full.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.spans import small_batches
from martlet.llm.tables import read_table, stored
from martlet.session import new_work_dir

#: Size at which a task begins another archive.
ARCHIVE_BYTES = 1 << 30
#: Equal payloads of at least so many bytes are stored once.
SHARED_BYTES = 1000
#: Unwanted bytes between two records that are read over rather than skipped, and the most bytes of one read.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Bytes of an archive whose selected records one task reads.
PART_BYTES = 128 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("archive string, offset long, length long, page_id long, url string, payload_digest string, "
         "record_type string, refers_to long")
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
          "payload binary")


def _schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    schema = _schema(columns)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _open(uri: str) -> tuple[FileSystem, str]:
    """The file system of a folder that executors share, and the path in it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _name(page: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page is None else page}:{digest}>"


def _page(name: str) -> int | None:
    page = name.split(":")[2]
    return int(page) if page else None


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record: a response, or a revisit without payload if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_name(page, digest)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        # a URL with white space or control characters would break the header's lines
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_name(refers_to, digest)}"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse(packed: bytes) -> tuple[int | None, str | None, int, str, str, int | None, bytes | None]:
    """The fields of RECORD from one compressed record; a damaged payload raises ValueError."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rsplit(b": ", 1)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return (_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"],
            _page(fields["WARC-Refers-To"]) if revisit else None, None if revisit else payload)


def find_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of (page_id, digest, bytes, check) rows whose payload a larger page_id repeats."""
    long = pages.where(F.col("bytes") >= SHARED_BYTES)
    payload = ["digest", "bytes", "check"]
    kept = (long.groupBy(*payload).agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
            .where("n > 1 AND refers_to IS NOT NULL").drop("n"))
    return (long.join(kept, payload).where("page_id IS NULL OR page_id < refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of `pages` (page_id, url, html) as a WARC record below `folder`; returns the index.

    A null html counts as empty. Among equal payloads of SHARED_BYTES or more,
    the row with the largest page_id is a response and the others revisit it; rows
    that repeat the largest page_id too are responses each. A null page_id or url
    stays null. The index has the columns INDEX and is stored before it is
    returned. An archive that a failed task left behind is in no index.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         payload.alias("payload"))
    digests = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes"),
                           F.xxhash64("payload").alias("check"))
    revisits = stored(find_revisits(digests), "revisits")
    made = (pages.withColumn("digest", F.sha1("payload")).alias("p").join(
        revisits.alias("r"), F.col("p.page_id").eqNullSafe(F.col("r.page_id"))
        & (F.col("p.digest") == F.col("r.digest")), "left").select("p.*", "r.refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        out, archive = None, ""
        for batch in small_batches(batches, "payload"):
            rows = []
            for page, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    archive = f"{uuid.uuid4().hex}.warc.gz"
                    files.create_dir(path, recursive=True)
                    out = files.open_output_stream(f"{path}/{archive}", compression=None)
                packed = record(page, url, payload, digest, refers_to, date)
                rows.append((f"{folder}/{archive}", out.tell(), len(packed), page, url, digest,
                             "response" if refers_to is None else "revisit", refers_to))
                out.write(packed)
            yield _batch(rows, INDEX)
        if out is not None:
            out.close()

    return stored(made.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that the rows of `index` name, with the columns RECORD.

    Every payload is checked against its digest. A revisit's payload is null: it
    is that of the page it refers to. Without `payloads` all are null, and only the
    other columns, taken from the records, are returned.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))))
            for archive, start, end, spans in coalesce(places):
                if archive != name:
                    files, path = _open(archive)
                    name, source = archive, files.open_input_file(path)
                data = source.read_at(end - start, start)
                rows = [parse(data[offset - start:offset - start + length]) for offset, length in spans]
                yield _batch(rows if payloads else [(*row[:-1], None) for row in rows], RECORD)

    part = F.floor(F.col("offset") / PART_BYTES)
    return (index.select("archive", "offset", "length").repartition("archive", part)
            .sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD))


def coalesce(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """(archive, start, end, records) of each read for sorted (archive, offset, length) records."""
    held: tuple[str, int, int, list[tuple[int, int]]] | None = None
    for archive, offset, length in places:
        if held and held[0] == archive and offset - held[2] <= GAP_BYTES and offset + length - held[1] <= READ_BYTES:
            held = (archive, held[1], max(held[2], offset + length), held[3])
        else:
            if held:
                yield held
            held = (archive, offset, offset + length, [])
        held[3].append((offset, length))
    if held:
        yield held


def archived_pages(spark: SparkSession, data: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report what each record holds."""
    index = write_archives(read_table(spark, data, "pages"), new_work_dir(spark, "warc"))
    return read_records(index, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
