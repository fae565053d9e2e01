"""Benchmark passages in documents: a prefix-filtered containment join.

Every ten consecutive words of a benchmark item form a window (a shorter item
is one window). A document contains a window only if it has all of the
window's shingles, so it must have the rarest one. The steps:

1.  One scan of the documents finds the places of all benchmark shingles. A
    bitmap of fixed size drops nearly all other places at once.
2.  The places found give each shingle's frequency over the whole corpus. Each
    window is joined by its rarest shingle alone.
3.  The shingle's position in the window tells where the window would begin
    and end. It must fit into the document (position and length bound), and
    all of its words must be there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import bitmap
from logloom.llm.words import ALPHANUMERIC, hash_words, text_blocks, window_hashes
from logloom.session import ensure_checkpoint_dir, source_path

WINDOW_WORDS = 10
SHINGLE_WORDS = 5


def benchmark_windows(items: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(item_id, words, shingles): hashed words and shingles of each window of item_id and text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, windows, shingles = [], [], []
            for first, data, offsets in text_blocks(batch["text"]):
                words, bounds = hash_words(data, offsets, ALPHANUMERIC)
                for i, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    for at in range(begin, max(begin + (end > begin), end - window + 1)):
                        own = words[at : min(end, at + window)]
                        ids.append(batch["item_id"][first + i].as_py())
                        windows.append(own.view(np.int64))
                        shingles.append(window_hashes(own, min(shingle, len(own))).view(np.int64))
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(windows, kind), pa.array(shingles, kind)], ["item_id", "words", "shingles"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(cut, "item_id string, words array<long>, shingles array<long>")


def _places(docs: DataFrame, bits: np.ndarray, sizes: list[int], window: int) -> DataFrame:
    """(doc_id, n_words, places): where shingles that pass the bitmap begin, with the words around them."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        place = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("context_at", pa.int64()), ("context", pa.list_(pa.int64()))])
        for batch in batches:
            counts, places = [], []
            for _, data, offsets in text_blocks(batch["text"]):
                words, bounds = hash_words(data, offsets, ALPHANUMERIC)
                counts.append(np.diff(bounds))
                found: list[list[dict]] = [[] for _ in counts[-1]]
                for size in sizes:
                    shingles = window_hashes(words, size)
                    at = np.flatnonzero(bitmap.passes(bits, shingles))
                    owner = np.searchsorted(bounds, at, "right") - 1
                    inside = at + size <= bounds[owner + 1]
                    for a, d in zip(at[inside].tolist(), owner[inside].tolist(), strict=True):
                        begin, low = int(bounds[d]), max(int(bounds[d]), a + size - window)
                        context = words[low : min(int(bounds[d + 1]), a + window)].view(np.int64)
                        found[d].append({"shingle": int(shingles[a].view(np.int64)), "at": a - begin, "context_at": low - begin, "context": context})
                places += found
            n_words = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], n_words, pa.array(places, pa.list_(place))], ["doc_id", "n_words", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scanned, f"doc_id {kind}, n_words long, places array<struct<shingle: long, at: long, context_at: long, context: array<long>>>"
    )


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of `docs` (doc_id, text) what it has of the benchmark `items` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside an occurrence of a window)
    and items (sorted ids of the items that such windows belong to). Words are
    runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    Null or empty texts have no words, and items without words no windows.
    Rows that share a doc_id get the hits of all of them. Items without an id
    count for n_hit but aren't listed.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(items, window, shingle).checkpoint()
    distinct = windows.select("words", "shingles").distinct()
    entries = distinct.select("words", F.posexplode("shingles").alias("offset", "shingle"))
    sizes = [row[0] for row in distinct.select(F.least(F.size("words"), F.lit(shingle))).distinct().collect()]
    scanned = _places(docs, bitmap.build(entries.select("shingle")), sizes, window).checkpoint()
    places = scanned.where(F.size("places") > 0).select("doc_id", "n_words", F.inline("places"))

    frequencies = places.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest = F.min(F.struct("frequency", "shingle", "offset"))
    # A window with a shingle that no document has can't occur.
    prefixes = (
        entries.join(frequencies, "shingle", "left")
        .groupBy("words")
        .agg(rarest.alias("r"), F.count("*").alias("all"), F.count("frequency").alias("met"))
        .where(F.col("all") == F.col("met"))
        .select("words", "r.shingle", "r.offset")
    )
    start, length = F.col("at") - F.col("offset"), F.size("words")
    fits = (start >= F.col("context_at")) & (start + length <= F.col("n_words"))
    met = places.join(prefixes, "shingle").where(fits)
    same = F.slice("context", (start - F.col("context_at") + 1).cast("int"), length) == F.col("words")
    hits = met.where(same).select("doc_id", "words", start.alias("start"))

    covered = hits.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.size("words") - 1)).alias("word")).distinct()
    found = hits.select("doc_id", "words").distinct().join(windows.select("item_id", "words").distinct(), "words")
    listed = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    result = scanned.select("doc_id", "n_words").join(covered.groupBy("doc_id").agg(F.count("*").alias("n_hit")), "doc_id", "left").join(listed, "doc_id", "left")
    return result.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every whole document."""
    docs, items = (spark.read.parquet(source_path(data_dir, name)) for name in ("documents", "benchmark"))
    found = find_benchmark_passages(docs, items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
