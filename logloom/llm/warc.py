"""WARC archives: writing pages, and reading byte ranges of archives side by side.

Every record is a gzip member of its own, so a reader can begin at any of
them. A task that is given a byte range looks for gzip's magic number in it.
A place counts as a record only if it decompresses to a WARC header. The task
owns the records that start in its range and reads the last one to its end.

Archives are written by Spark's text writer, one record a row, and so under
its commit protocol. The writer ends each row with a byte of its own. A gzip
member ends with its size in four bytes, of which the last is 0 below 16 MiB,
and 0 is the byte that the writer is told to add.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import bitmap
from logloom.session import ensure_checkpoint_dir, scratch_dir, source_path

#: Payloads of fewer bytes are always stored, however often they come.
REVISIT_BYTES = 1000
MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
#: Pages of a batch that are packed at once.
_PAGES = 64
#: Tasks that share the ranges at most.
MOST_TASKS = 10_000
_READ_BYTES = 1 << 20
_VERSION = b"WARC/1."
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
RECORD = "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, refers_to string, payload binary"


def make_record(record_id: str, uri: str | None, payload: bytes, digest: str, size: int, refers_to: str | None, date: str) -> bytes:
    """One compressed record; with `refers_to` a revisit, which has no payload."""
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((uri or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        # Not of the standard, which allows further fields: a revisit's payload size can't be told otherwise.
        "X-Payload-Length": str(size),
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else "",
        "Content-Type": "text/html",
        "Content-Length": str(len(payload)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    member = gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n", 6, mtime=0)
    return member if member[-1] == 0 else member + _EMPTY_MEMBER


def parse_record(content: bytes) -> dict | None:
    """The fields of a decompressed record; None for anything else, such as an empty member."""
    head, found, rest = content.partition(b"\r\n\r\n")
    if not head.startswith(_VERSION) or not found:
        return None
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    payload = rest[: int(fields.get("content-length", 0))]
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": int(fields.get("x-payload-length", len(payload))),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload": payload,
    }


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write page_id, url and html of all rows as one record each.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at
    least `revisit_bytes` the largest page_id is stored, and the others refer
    to it. Rows that repeat a page_id are records of their own. An empty table
    gives archives without records.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    may_revisit = F.col("size") >= revisit_bytes
    stored = pages.where(may_revisit).groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies").checkpoint()
    # Only pages that may be copies need to meet the stored ones; a filter of fixed size spares most others the shuffle.
    bits = pages.sparkSession.sparkContext.broadcast(bitmap.build(stored.select(F.xxhash64("digest").alias("h"))))

    def may_be_copies(batch: pa.RecordBatch) -> np.ndarray:
        passes = bitmap.passes(bits.value, batch["h"].to_numpy(zero_copy_only=False).view(np.uint64))
        return passes & (batch["size"].to_numpy(zero_copy_only=False) >= revisit_bytes)

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            yield batch.filter(pa.array(may_be_copies(batch)))

    def recorded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            records = []
            for page_id, url, digest, size, refers_to, html in zip(*(batch[c] for c in columns), strict=True):
                other = f"urn:page:{refers_to}" if refers_to.is_valid else None
                payload = b"" if other else html.as_py().encode()
                records.append(make_record(f"urn:page:{page_id}", url.as_py(), payload, digest.as_py(), size.as_py(), other, date)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return recorded(batch.filter(pa.array(~may_be_copies(batch))) for batch in _few(batches))

    columns = ["page_id", "url", "digest", "size", "refers_to", "html"]
    hashed = pages.withColumns({"h": F.xxhash64("digest"), "refers_to": F.lit(None).cast(pages.schema["page_id"].dataType)})
    met = hashed.mapInArrow(copies, hashed.schema).join(stored, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") != F.col("stored_id"), F.col("stored_id")))
    records = hashed.mapInArrow(alone, "record binary").unionByName(met.select(*columns).mapInArrow(recorded, "record binary"))
    records.select(F.col("record").cast("string")).write.option("lineSep", "\0").text(path)


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in small batches, so that little is packed at once."""
    return (batch.slice(at, _PAGES) for batch in batches for at in range(0, len(batch), _PAGES))


def _members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decompressed records that begin from `start` on and before `end`."""
    at, known = start, False
    while at < end:
        if not known:
            file.seek(at)
            window = file.read(min(_READ_BYTES, end - at) + len(MAGIC) - 1)
            found = window.find(MAGIC)
            if found < 0:
                at += max(1, len(window) - len(MAGIC) + 1)
                continue
            at += found
        content, size = _decompressed(file, at)
        # After a whole record the next member begins right behind it.
        known = content is not None
        at += size if known else 1
        if content:
            yield content


def _decompressed(file: pa.NativeFile, at: int) -> tuple[bytes | None, int]:
    """Content and compressed size of the member at a place; None if that isn't a record (or an empty member)."""
    file.seek(at)
    member, parts, size, checked = zlib.decompressobj(31), [], 0, False
    try:
        while not member.eof:
            block = file.read(_READ_BYTES if checked else 1 << 14)
            if not block:
                return None, 0
            parts.append(member.decompress(block))
            size += len(block)
            if not checked and (parts[0] or member.eof):
                if parts[0] and not parts[0].startswith(_VERSION):
                    return None, 0
                checked = True
    except zlib.error:
        return None, 0
    return b"".join(parts), size - len(member.unused_data)


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives below a folder, each file read in ranges of `range_bytes`.

    Any file system will do that pyarrow knows by its URI. Bytes that belong
    to no WARC record are passed over.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if k == "long" else pa.binary() if k == "binary" else pa.string()) for n, k in map(str.split, RECORD.split(", "))])
        for batch in batches:
            for name, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, inner = pafs.FileSystem.from_uri(name)
                with system.open_input_file(inner) as file:
                    rows, held = [], 0
                    for record in filter(None, map(parse_record, _members(file, start, end))):
                        rows.append(record)
                        held += len(record["payload"])
                        if held > _READ_BYTES << 3:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(F.regexp_replace("path", "^file:/+", "file:///").alias("path"), "length")
    ranges = files.select("path", F.explode(starts).alias("start"), "length").select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    # The rows are tiny, so Spark would merge them into one task unless told their number.
    tasks = files.agg(F.sum(F.ceil(F.col("length") / range_bytes))).first()[0] or 1
    return ranges.repartition(min(int(tasks), MOST_TASKS), F.col("path"), F.col("start")).mapInArrow(scanned, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole pages table as archives, and list what their records say."""
    ensure_checkpoint_dir(spark)
    path = scratch_dir(spark, "archives")
    write_archives(spark.read.parquet(source_path(data_dir, "pages")), path)

    def number(field: str):
        return F.regexp_extract(field, r"(-?\d+)$", 1).cast("long")

    records = read_archives(spark, path)
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest"))
    return records.select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
    )
