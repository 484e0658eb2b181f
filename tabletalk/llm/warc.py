"""Web archives (WARC) written and read by Spark tasks, with a two-level capture index.

Archives hold one gzip member per record.  The index lists captures by reversed-host URL key
("org,example,www)/path"), sorted over all its files; each file is a run of compressed blocks
followed by a sparse directory with the first key of every block.  A look-up finds the file by
its key range, the block by binary search in the file's directory, and the record by the
offset stored in the block, so it reads only byte ranges.

Tasks write straight to the shared folder.  Every attempt writes files of its own, and only
files named by the stored manifest of successful tasks are ever read, so lost executors and
repeated attempts leave nothing behind but unused files.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.llm.common import materialise
from tabletalk.session import new_run_folder

BLOCK_LINES = 1000
ARCHIVE_BYTES = 1 << 30
BATCH_ROWS = 500
GZIP = 31  # zlib's window setting for the gzip format
MANIFEST = "page_id long, url_key string, file string, offset long, length long"
INDEX_FILES = "first_key string, last_key string, file string, directory_at long, directory_length long"


def url_key(url: Column) -> Column:
    """Sort key of an address: the host's labels in reverse, then the rest; "-" for none."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?(.*)$"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    return F.when(F.coalesce(url, F.lit("")) == "", F.lit("-")).otherwise(
        F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2)))


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _packed(data: bytes, level: int = 4) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP header alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
              "Content-Type: application/http; msgtype=response",
              f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}", f"Content-Length: {len(block)}"]
    if url:
        fields.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if refers_to is not None:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Read a record back; a response's payload is checked against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "").startswith("<urn:page:") else None
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base32_sha1(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_digest": digest,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload": None if revisit else payload}


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


MANIFEST_ARROW = pa.schema([("page_id", pa.int64()), ("url_key", pa.string()), ("file", pa.string()),
                            ("offset", pa.int64()), ("length", pa.int64())])
INDEX_ARROW = pa.schema([("first_key", pa.string()), ("last_key", pa.string()), ("file", pa.string()),
                         ("directory_at", pa.int64()), ("directory_length", pa.int64())])
RECORD_ARROW = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                          ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def write_archives(spark: SparkSession, pages: DataFrame, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write one record per row and return the stored manifest of where each record lies.

    Of rows with equal payloads the one with the smallest page_id becomes a response and the
    others revisit it.  A null html is an empty payload; rows that repeat the smallest page_id
    are all responses, as are rows whose copies all lack a page_id.
    """
    folder = new_run_folder(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(pages[html], F.lit("")).cast("binary")
    rows = pages.select(pages[page_id].cast("long").alias("page_id"), pages[url].alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    copied = materialise(spark, rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                         .filter("n > 1 AND first IS NOT NULL").select(F.col("digest").alias("same"), "first"), "copies")
    planned = rows.join(copied, rows["digest"] == copied["same"], "left").select(
        "page_id", "url", url_key(F.col("url")).alias("url_key"), "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = fs.FileSystem.from_uri(folder)
        store.create_dir(at, recursive=True)
        out, path, offset = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page, address, key, body, first in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        path, offset = f"{at}/{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(path, compression=None)
                    data = _packed(record(page, address, body, first, date))
                    out.write(data)
                    rows.append((page, key, path, offset, len(data)))
                    offset += len(data)
                yield _batch(rows, MANIFEST_ARROW)
        finally:
            if out is not None:
                out.close()

    return materialise(spark, planned.mapInArrow(written, MANIFEST), "manifest")


def build_index(spark: SparkSession, manifest: DataFrame) -> tuple[str, DataFrame]:
    """Write the sorted index files; returns their folder and the stored table of key ranges."""
    folder = new_run_folder(spark, "capture-index")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = fs.FileSystem.from_uri(folder)
        store.create_dir(at, recursive=True)
        path = f"{at}/{uuid.uuid4().hex}.cdx"
        out, offset, directory, lines, last = None, 0, [], [], ""

        def close_block() -> None:
            nonlocal offset
            data = _packed("\n".join(json.dumps(x) for x in lines).encode())
            out.write(data)
            directory.append((lines[0][0], offset, len(data)))
            offset += len(data)
            lines.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or store.open_output_stream(path, compression=None)
                key, page, file, start, length = row
                lines.append((key, page, file, start, length))
                last = key
                if len(lines) == BLOCK_LINES:
                    close_block()
        if out is not None:
            if lines:
                close_block()
            data = _packed(json.dumps(directory).encode())
            out.write(data)
            out.close()
            yield _batch([(directory[0][0], last, path, offset, len(data))], INDEX_ARROW)

    ordered = manifest.select("url_key", "page_id", "file", "offset", "length").repartitionByRange(
        "url_key", "page_id", "file", "offset").sortWithinPartitions("url_key", "page_id", "file", "offset")
    return folder, materialise(spark, ordered.mapInArrow(written, INDEX_FILES), "index-files")


def find_captures(folder: str, index_files: DataFrame, keys: DataFrame) -> DataFrame:
    """All captures of the distinct URL keys in column ``url_key`` of ``keys``.

    A key is sent to every index file whose range holds it, so one address with very many
    captures is read by as many tasks as it has files.  The key ranges, one per file, are all
    that travels to the tasks.
    """
    files = sorted(index_files.select("first_key", "last_key", "file", "directory_at", "directory_length").collect())
    firsts, lasts = [f.first_key for f in files], [f.last_key for f in files]

    @F.pandas_udf("array<int>")
    def holding(keys: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_left(lasts, k), bisect_right(firsts, k))) for k in keys])

    requests = keys.select("url_key").distinct().select("url_key", F.explode(holding("url_key")).alias("number"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        source = opened = block_at = None
        directory, firsts, lines = [], [], []
        for batch in batches:
            rows = []
            for key, number in zip(*(c.to_pylist() for c in batch.columns)):
                if number != opened:
                    file = files[number]
                    source = store.open_input_file(file.file)
                    directory = json.loads(zlib.decompress(source.read_at(file.directory_length, file.directory_at), GZIP))
                    opened, block_at, firsts = number, None, [d[0] for d in directory]
                # A key may begin in the block before the first one that starts with it.
                at = bisect_right(firsts, key) - 1
                while at > 0 and firsts[at] == key:
                    at -= 1
                for k in range(max(at, 0), len(directory)):
                    if firsts[k] > key:
                        break
                    if k != block_at:
                        packed = source.read_at(directory[k][2], directory[k][1])
                        lines, block_at = list(map(json.loads, zlib.decompress(packed, GZIP).split(b"\n"))), k
                    begin = bisect_right(lines, key, key=lambda x: x[0])
                    while begin > 0 and lines[begin - 1][0] == key:
                        begin -= 1
                        rows.append((lines[begin][1], key, *lines[begin][2:]))
                    if len(rows) >= 10 * BLOCK_LINES:
                        yield _batch(rows, MANIFEST_ARROW)
                        rows = []
            yield _batch(rows, MANIFEST_ARROW)

    return requests.repartition("number").sortWithinPartitions("number", "url_key").mapInArrow(found, MANIFEST)


def read_records(folder: str, captures: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records at the byte ranges of ``captures``; revisits have no payload of their own."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        source = path = None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != path:
                    source, path = store.open_input_file(file), file
                found = parse_record(zlib.decompress(source.read_at(length, offset), GZIP))
                if not with_payload:
                    found["payload"] = None
                rows.append(tuple(found[name] for name in RECORD_ARROW.names))
                if len(rows) == BATCH_ROWS:
                    yield _batch(rows, RECORD_ARROW)
                    rows = []
            yield _batch(rows, RECORD_ARROW)

    # A stated number of tasks: capture rows are small, so adaptive execution would merge them into
    # one task, though the records that they point to are large.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return captures.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions(
        "file", "offset").mapInArrow(read, "page_id long, record_type string, refers_to long, payload_digest string, "
                                           "payload_bytes long, payload binary")
