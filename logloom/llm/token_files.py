"""Token-id files: a corpus as compact binary files in document order.

A file holds the ids of consecutive documents. Each file ranks the ids by how
often it has them, and stores the ranks in one to four bytes each. The byte
counts stand apart, four to a control byte, so that numpy finds all ranks by
table lookup. Layout (little-endian): the numbers of ranked ids, documents
and tokens (8 bytes each); the ids by rank (4 each); for each document its id
and token count (8 each); the control bytes; the ranks' bytes; a line feed.
Spark's text writer adds that last byte, and so its commit protocol applies:
an interrupted or repeated task leaves no half-written file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.byte_bpe import encode_texts
from logloom.session import scratch_dir, source_path

END_ID = 0
#: Tokens of a file after which the next document begins a new one.
FILE_TOKENS = 1 << 21
#: Bytes of each of the four ranks that a control byte describes.
_WIDTHS = np.array([[(control >> 2 * k & 3) + 1 for k in range(4)] for control in range(256)], np.uint8)


def pack(doc_ids: list[int], documents: list[np.ndarray]) -> bytes:
    """One file without its last byte."""
    ids = np.concatenate(documents)
    counts = np.bincount(ids)
    known = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    place = np.zeros(len(counts), np.uint32)
    place[known] = np.arange(len(known), dtype=np.uint32)
    ranks = place[ids]
    widths = 1 + sum((ranks >= 1 << 8 * k).astype(np.uint8) for k in (1, 2, 3))
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = widths - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    spread = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = spread[np.arange(4) < widths[:, None]]
    head = np.array([len(known), len(documents), len(ids)], "<i8")
    sizes = np.array([*zip(doc_ids, map(len, documents), strict=True)], "<i8")
    return b"".join(a.tobytes() for a in (head, known.astype("<u4"), sizes, control.astype(np.uint8), data))


def unpack(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their token counts, and all token ids of a file."""
    n_known, n_documents, n_tokens = np.frombuffer(content, "<i8", 3)
    known = np.frombuffer(content, "<u4", n_known, at := 24)
    sizes = np.frombuffer(content, "<i8", 2 * n_documents, at := at + 4 * int(n_known)).reshape(-1, 2)
    control = np.frombuffer(content, np.uint8, -(-n_tokens // 4), at := at + 16 * int(n_documents))
    data = np.frombuffer(content, np.uint8, -1, at + len(control))
    widths = _WIDTHS[control].ravel()[:n_tokens]
    begins = np.cumsum(widths, dtype=np.int64) - widths
    ranks = data[begins].astype(np.uint32)
    for k in (1, 2, 3):
        wide = np.flatnonzero(widths > k)
        ranks[wide] |= data[begins[wide] + k].astype(np.uint32) << np.uint32(8 * k)
    return sizes[:, 0], sizes[:, 1], known[ranks]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode doc_id and text of all rows and write the ids, `end_id` after each text, in order of doc_id.

    Null and empty texts are stored as the end id alone. Rows need a doc_id;
    repeated ones are stored side by side. An empty table gives no token file.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, documents, size = [], [], 0

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pack(doc_ids, documents)], pa.binary())], ["content"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode_texts(batch["text"], vocabulary), strict=True):
                doc_ids.append(doc_id)
                documents.append(np.append(ids, np.uint32(end_id)))
                size += len(ids) + 1
                if size >= FILE_TOKENS:
                    yield file()
                    doc_ids, documents, size = [], [], 0
        if documents:
            yield file()

    ordered = docs.where("doc_id IS NOT NULL").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(packed, "content binary")
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (tokens of all documents before it), n_tokens and ids_crc32."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                doc_ids, sizes, ids = unpack(content.as_buffer())
                ends = np.cumsum(sizes)
                checks = [zlib.crc32(ids[end - size : end].astype("<u4")) for size, end in zip(sizes, ends, strict=True)]
                columns = [pa.array([name] * len(sizes)), pa.array(doc_ids), pa.array(ends - sizes), pa.array(sizes), pa.array(checks, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["path", "doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).where("length > 24").select("path", "content")
    stored = files.mapInArrow(unpacked, "path string, doc_id long, start long, n_tokens long, ids_crc32 long").checkpoint()
    # One row for each file, which holds millions of tokens.
    totals = stored.groupBy("path").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy("first", "path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("path", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    return stored.join(offsets, "path").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write the whole documents table as token files, and list what the files hold."""
    path = scratch_dir(spark, "token-files")
    docs = spark.read.parquet(source_path(data_dir, "documents"))
    write_token_files(docs, path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path)
