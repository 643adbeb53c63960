"""WARC archives of web pages: writing, indexing and reading by byte ranges.

An archive is read through its index, a table with the place, URL and digest of
every record. Selecting records is a query on that table; the selected ones are
sorted by their place and neighbouring records are fetched with one read.

Archives lie in a folder that all executors share. A file name is new for every
attempt to write a partition, and only files named in the returned table count,
so a lost executor leaves no half-written archive behind in a result.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.storage import materialized, one_row_a_task
from tripweave.session import fresh_workspace
from tripweave.sources.catalog import read_table

# Equal payloads of at least this many bytes are stored once.
MIN_SHARED_BYTES = 100

# Selected records this close together are fetched with one read of at most READ_BYTES.
MAX_GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
# Bytes read at a time while looking for the ends of records.
SCAN_BYTES = 64 << 10
# Records of a large archive are read by several tasks, each for about this many bytes.
STRETCH_BYTES = 64 << 20

_HEAD_BYTES = 64 << 10
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "file string, offset long, length long, url string, digest string, record_type string, page_id long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path; the Hadoop name of an object store reads as its plain one."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _record_id(page_id: object, digest: str) -> str:
    return f"<urn:uuid:{uuid.UUID(hashlib.md5(f'{page_id} {digest}'.encode()).hexdigest())}>"


def _optional(value: object) -> object:
    return None if pd.isna(value) else value


def record_bytes(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, written: str) -> bytes:
    """One record; with ``refers_to`` it holds the HTTP header alone and points to the record with the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": written,
        "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if revisit else None,
        "Page-Id": page_id,
        "Refers-To-Page-Id": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.split(b"\r\n\r\n", 1)[0].decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``page_id, url, html`` and return the ``file`` names.

    The payload is the page in UTF-8, NULL being empty. Of pages with equal
    payloads of at least ``MIN_SHARED_BYTES`` bytes, the one with the smallest
    id holds the payload and the others refer to it. Repeated rows give a record
    each; rows that share the smallest id all hold the payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    ids = materialized(rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).select("page_id", "digest"), "warc")
    firsts = ids.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = (
        ids.join(firsts, "digest").where("page_id <> refers_to")
        .select(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "refers_to")
        .distinct()
    )
    same = (F.col("page_id") == F.col("revisit_id")) & (F.col("digest") == F.col("revisit_digest"))
    chosen = rows.join(revisits, same, "left").select("page_id", "url", "payload", "digest", "refers_to")
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    system, path = _filesystem(name)
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path, compression=None)
                record = record_bytes(
                    _optional(row.page_id), row.url, row.payload, row.digest, _optional(row.refers_to), written
                )
                gzip = zlib.compressobj(1, zlib.DEFLATED, 31)  # every record is a gzip member of its own
                out.write(gzip.compress(record) + gzip.flush())
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [name]})

    nullable = chosen.select(F.col("page_id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
    return materialized(nullable.mapInPandas(write, "file string"), "warc")


def _members(name: str) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and first bytes of every gzip member of an archive."""
    system, path = _filesystem(name)
    with system.open_input_stream(path, compression=None) as source:
        data, at = source.read(SCAN_BYTES), 0
        while data:
            gzip, head, length = zlib.decompressobj(31), b"", 0
            while not gzip.eof:
                if not data:
                    data = source.read(SCAN_BYTES)
                    if not data:
                        raise EOFError(f"{name} ends within the record at byte {at}")
                part = gzip.decompress(data)
                length += len(data) - len(gzip.unused_data)
                data = gzip.unused_data
                if len(head) < _HEAD_BYTES:
                    head += part[: _HEAD_BYTES - len(head)]
            yield at, length, head
            at += length
            data = data or source.read(SCAN_BYTES)


def index_archives(files: DataFrame) -> DataFrame:
    """The index of the archives in column ``file``: one row per record with its place, URL, digest and type."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
        for batch in batches:
            for name in batch["file"]:
                rows = []
                for offset, length, head in _members(name):
                    f = _fields(head)
                    digest = f.get("warc-payload-digest", "").removeprefix("sha256:") or None
                    rows.append((name, offset, length, f.get("warc-target-uri"), digest, f.get("warc-type"), f.get("page-id")))
                    if len(rows) == 10_000:
                        yield _index_rows(rows, columns)
                        rows = []
                yield _index_rows(rows, columns)

    return materialized(one_row_a_task(files.distinct(), "file").mapInPandas(scan, INDEX_SCHEMA), "warc")


def _index_rows(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64"})


def _runs(places: pd.DataFrame) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Neighbouring places of one file as one range each: name, start, end and the places in it."""
    name, start, end, held = None, 0, 0, []
    for file, offset, length in zip(places["file"], places["offset"].tolist(), places["length"].tolist()):
        if file != name or offset > end + MAX_GAP_BYTES or offset + length - start > READ_BYTES:
            if held:
                yield name, start, end, held
            name, start, held = file, offset, []
        held.append((offset, length))
        end = offset + length
    if held:
        yield name, start, end, held


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of an index name, with their payloads; a revisit's payload is NULL.

    ``payload_bytes`` and ``payload_digest`` are those of the whole page for
    revisits too.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start, end, places in _runs(batch):
                system, path = _filesystem(name)
                with system.open_input_file(path) as source:
                    data = source.read_at(end - start, start)
                yield pd.DataFrame(
                    [_record(zlib.decompress(data[a - start : a - start + n], 31)) for a, n in places],
                    columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")],
                ).astype({"page_id": "Int64", "refers_to": "Int64"})

    # Places are a few bytes a row, so the number of tasks follows the archives and the bytes to read.
    size = index.agg(F.count_distinct("file"), F.coalesce(F.sum("length"), F.lit(0))).first()
    tasks = max(size[0], size[1] // STRETCH_BYTES, 1)
    places = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
    return places.sortWithinPartitions("file", "offset").mapInPandas(fetch, RECORD_SCHEMA)


def _record(data: bytes) -> tuple:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    return (
        _number(fields.get("page-id")), fields.get("warc-target-uri"), fields["warc-type"], _number(fields.get("refers-to-page-id")),
        digest if revisit else hashlib.sha256(payload).hexdigest(), int(_fields(http)["content-length"]), None if revisit else payload,
    )


def _number(value: str | None) -> int | None:
    return None if value is None else int(value)


def archived_pages_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every web page and return what the archives hold, as read back from them."""
    files = write_archives(read_table(spark, source_dir, "pages"), fresh_workspace(spark, "archives"))
    return read_records(index_archives(files)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
