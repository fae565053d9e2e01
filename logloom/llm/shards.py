"""Contiguous shards of nearly equal size that keep equal texts together.

Groups of equal texts are put in the order of their hash and counted in
consecutive ranges, which are finer where a cut falls, down to single groups.
The ranges' sizes are few, so the driver can search the smallest capacity with
which all of them, taken in order, fit into the shards, and cuts there. The
rows never leave the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.session import ensure_checkpoint_dir, source_path

SHARDS = 24
#: Ranges of hashes that are counted first, and into how many a range is split where it matters.
RANGES, PIECES = 1 << 16, 1 << 12
#: Ranges of more than this part of a shard are split too.
LARGE = 16
#: Parts of a shard that are numbered side by side.
PARTS = 1 << 12
#: Stored beside each text.
ROW_BYTES = 8


def _reach(ends: np.ndarray, start: int, capacity: int) -> int:
    """How many groups fit when those up to `start` are gone; `ends` are running totals from 0."""
    return int(np.searchsorted(ends, ends[start] + capacity, "right")) - 1


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which consecutive groups fill at most `shards` shards, by binary search."""
    ends = np.r_[0, np.cumsum(sizes)]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = _reach(ends, at, capacity)
        return at == len(sizes)

    low, high = int(max(sizes, default=0)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The first group of each shard and the number of groups: no shard is over the smallest capacity.

    Within what the capacity allows, each cut is as near as can be to an even share.
    """
    ends, capacity = np.r_[0, np.cumsum(sizes)], smallest_capacity(sizes, shards)
    earliest = [len(sizes)]
    for _ in range(shards):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity)))
    cuts = [0]
    for shard in range(1, shards + 1):
        even = int(np.abs(ends - ends[-1] * shard / shards).argmin())
        cuts.append(min(max(even, earliest[shards - shard], cuts[-1]), _reach(ends, cuts[-1], capacity)))
    return np.array(cuts)


def with_shards(docs: DataFrame, text: str = "text", shards: int = SHARDS, row_bytes: int = ROW_BYTES) -> DataFrame:
    """`docs` without the text, with _size, _shard and _slot; equal texts (all nulls count as one) are in the same shard.

    _size is the text's UTF-8 bytes (none for null) and `row_bytes`; _slot
    counts the rows of a shard from 0 without gaps. Repeated rows are all
    kept. An empty table gives an empty one. Shards may be empty where single
    groups are larger than an even share. Columns with the three names are
    replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text, "_size", "_shard", "_slot")]
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + row_bytes
    # The other columns travel in a struct, where their names can't meet those used here.
    rows = docs.select(F.struct(*kept).alias("_doc"), size.alias("_size"), F.xxhash64(text).alias("_place"), F.monotonically_increasing_id().alias("_row"))
    return _placed(rows.checkpoint(), shards).select("_doc.*", "_size", "_shard", "_slot")


def _counted(rows: DataFrame, start: Column) -> pd.DataFrame:
    """Size of each cell, named by where it starts, and whether it is a single group."""
    single = F.min("_place") == F.max("_place")
    return rows.groupBy(start.alias("start")).agg(F.sum("_size").alias("size"), single.alias("single")).where("start IS NOT NULL").toPandas()


def shard_starts(rows: DataFrame, shards: int) -> list[int]:
    """Where each shard after the first starts, in the order of _place, between two groups.

    The places are first counted in RANGES cells. Cells beside a cut, or large
    against a shard, are then counted in PIECES finer ones, until those left
    there are single groups. So what comes to the driver is bounded, however
    many groups there are.
    """
    width = (1 << 64) // RANGES
    shift = width.bit_length() - 1
    cells = _counted(rows, F.shiftleft(F.shiftright("_place", shift), shift)).assign(width=width)
    while len(cells):
        cells = cells.sort_values("start", ignore_index=True)
        sizes = cells["size"].to_numpy(np.int64)
        cuts = cut(sizes, shards)[1:-1]
        open_cells = sizes * shards * LARGE > sizes.sum()
        open_cells[np.r_[cuts[cuts > 0] - 1, cuts[cuts < len(cells)]].astype(int)] = True
        open_cells &= ~cells["single"].to_numpy(bool)
        if not open_cells.any():
            return [int(cells["start"][i]) for i in cuts if i < len(cells)]
        wide = cells[open_cells]
        finer = _counted(rows, _finer(F.col("_place"), wide["start"].to_numpy(np.int64), wide["width"].to_numpy(np.int64)))
        widths = wide["width"].to_numpy(np.int64)[np.searchsorted(wide["start"], finer["start"], "right") - 1]
        cells = pd.concat([cells[~open_cells], finer.assign(width=np.maximum(widths // PIECES, 1))])
    return []


def _finer(place: Column, starts: np.ndarray, widths: np.ndarray) -> Column:
    """Start of the finer cell that holds a place; null outside the given cells."""

    @F.arrow_udf("long")
    def found(places: pa.Array) -> pa.Array:
        places = places.to_numpy(zero_copy_only=False)
        at = np.maximum(np.searchsorted(starts, places, "right") - 1, 0)
        inside = (places >= starts[at]) & (places <= starts[at] + (widths[at] - 1))
        return pa.array(places & -np.maximum(widths[at] // PIECES, 1), mask=~inside)

    return found(place)


def _placed(rows: DataFrame, shards: int) -> DataFrame:
    placed = rows.withColumn("_shard", _shard_of(F.col("_place"), shard_starts(rows, shards)))
    # Number the rows within each part of a shard, then shift by the parts before it.
    placed = placed.withColumn("_part", F.pmod(F.hash("_row"), F.lit(PARTS)))
    counts = placed.groupBy("_shard", "_part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_shard", "_part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("_shard", "_part").orderBy("_row"))
    numbered = placed.withColumn("_slot", within - 1).join(offsets, ["_shard", "_part"])
    return numbered.withColumn("_slot", F.col("_slot") + F.col("offset"))


def _shard_of(place: Column, starts: list[int]) -> Column:
    """The last shard that begins at or before a place."""
    return sum(((place >= start).cast("int") for start in starts), F.lit(0))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, shards being nearly equal in bytes."""
    docs = spark.read.parquet(source_path(data_dir, "documents"))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    placed = with_shards(docs.select("doc_id", "text", checksum.alias("text_crc32")))
    return placed.select(
        "doc_id",
        F.col("_size").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("_shard").alias("shard"),
        F.col("_slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
