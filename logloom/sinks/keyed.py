"""A keyed target stored as files: one row per primary key.

The layout follows a wide-column table.  Rows are grouped by the partition
key: every value's rows live in one hash bucket (a folder ``key_bucket=<b>``)
and, inside each file, rows are ordered by the partition key and then the
clustering keys, compared as text.  The number of buckets is fixed when the
target is created and grows with its size, so the folder count never
follows the number of distinct keys (no small-file explosion), while a
merge still rewrites only the buckets it touches.

A hidden version column (``_version``) remembers the change time of each row
so later loads can decide which row wins.

* :func:`reload` replaces the whole target.  A target has two slots; the new
  rows are written to the free one, and a marker then names it as current.
* :func:`upsert` merges a batch into the buckets it touches (dynamic
  partition overwrite).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logloom import fs
from logloom.operators.inventory import latest_per_key

VERSION = "_version"
PRIORITY = "_priority"
BUCKET = "key_bucket"
SLOTS = ("rows_a", "rows_b")
MIN_BUCKETS = 16
TARGET_BUCKET_BYTES = 128 << 20


def _bucket_of(partition_key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(partition_key)), F.lit(buckets)).cast("int")


def _marker(path: str) -> str:
    return f"{path}/_current"


def _current(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """(slot, number of buckets) of the rows in force, None when nothing was loaded yet."""
    text = fs.read_marker(spark, _marker(path))
    if not text:
        return None
    slot, buckets = text.split()
    return slot, int(buckets)


def rows_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the rows in force, for readers of other kinds; None when nothing was loaded yet."""
    found = _current(spark, path)
    return f"{path}/{found[0]}" if found else None


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """Number of buckets of an existing target (None when there is none)."""
    found = _current(spark, path)
    return found[1] if found else None


def placed(df: DataFrame, partition_key: str, clustering: Sequence[str], size_bytes: int) -> DataFrame:
    """``df`` with its bucket, in ranges of bucket and key, for a target of about ``size_bytes``.

    Grouping by ``BUCKET`` and the key, and then :func:`reload`, need no other
    shuffle.  A large section spans several ranges, but all rows of one key
    meet in one task: use it for rows with few copies of a key.
    """
    return df.withColumn(BUCKET, _bucket_of(partition_key, buckets_for(size_bytes))).repartitionByRange(BUCKET, partition_key, *clustering)


def _write_layout(
    df: DataFrame, folder: str, partition_key: str, clustering: Sequence[str], buckets: int, dynamic: bool = False
) -> int:
    """Write rows in the keyed layout; returns the number of rows written."""
    # Rebalancing by bucket gives each bucket few files, and adaptive
    # execution splits a large one over several tasks.  Unlike ranges it
    # takes no sampling pass, so the rows are computed once.
    written = Observation("keyed-layout")
    if BUCKET not in df.columns:
        df = df.withColumn(BUCKET, _bucket_of(partition_key, buckets)).hint("rebalance", BUCKET)
    laid = (
        df.sortWithinPartitions(BUCKET, partition_key, *clustering)
        .observe(written, F.count(F.lit(1)).alias("rows"))
    )
    overwrite = "dynamic" if dynamic else "static"
    laid.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy(BUCKET).parquet(folder)
    rows = int(written.get["rows"])
    if not rows and not dynamic:
        # A table without rows has no folders; an empty file keeps its columns.
        df.drop(BUCKET).limit(0).write.mode("overwrite").parquet(f"{folder}/{BUCKET}=0")
    return rows


def read(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Full scan of the target (without the hidden bucket and version columns)."""
    df = spark.read.parquet(rows_path(spark, path))
    cols = list(columns) if columns else [c for c in df.columns if c not in (VERSION, BUCKET)]
    return df.select(*cols)


def buckets_for(size_bytes: int) -> int:
    """Bucket count for a target of about ``size_bytes``: one per 128 MB, at least 16."""
    return max(MIN_BUCKETS, math.ceil(size_bytes / TARGET_BUCKET_BYTES))


def reload(
    df: DataFrame,
    path: str,
    partition_key: str,
    clustering: Sequence[str],
    version: str | None = None,
    size_bytes: int = 0,
) -> int:
    """Replace the target with ``df`` (already one row per key); returns its row count.

    The rows go to the slot not in force, and readers are pointed at it once
    it is complete, so a failure at any moment leaves the old rows readable.
    ``size_bytes``, about the size of the rows, sets the number of buckets.
    Rows that :func:`placed` has laid out for the same size stay where they are.
    """
    spark = df.sparkSession
    rows = df.withColumnRenamed(version, VERSION) if version else df.withColumn(VERSION, F.lit(None).cast("timestamp"))
    found = _current(spark, path)
    slot = SLOTS[1] if found and found[0] == SLOTS[0] else SLOTS[0]
    n = buckets_for(size_bytes)
    target_rows = _write_layout(rows, f"{path}/{slot}", partition_key, clustering, n)
    fs.write_marker(spark, _marker(path), f"{slot} {n}")
    return target_rows


def upsert(
    batch: DataFrame,
    path: str,
    partition_key: str,
    clustering: Sequence[str],
    version: str,
    batch_wins: bool = True,
) -> None:
    """Merge ``batch`` into the target at ``path`` by key.

    ``batch`` may hold several rows per key; the latest by ``version`` (then
    by its other columns) is taken.  With ``batch_wins`` the batch row
    replaces the target row of the same key; otherwise the later version
    wins, which makes loading batches in any order give the same table.

    A batch may carry only some of the target's columns.  These are replaced,
    also by a NULL it supplies, and the others keep their stored values; a new
    key has NULL in them.  Re-applying a batch changes nothing.  Only the
    buckets holding the batch's partition keys are read and rewritten; their
    number is bounded by the target's bucket count.
    """
    spark = batch.sparkSession
    key = [partition_key, *clustering]
    n = bucket_count(spark, path)
    if n is None:
        reload(latest_per_key(batch, key, [version]), path, partition_key, clustering, version)
        return
    folder = rows_path(spark, path)
    incoming = batch.withColumnRenamed(version, VERSION).withColumn(PRIORITY, F.lit(1 if batch_wins else 0))
    touched = [r[0] for r in incoming.select(_bucket_of(partition_key, n)).distinct().collect()]
    if not touched:
        return
    stored = spark.read.parquet(folder).where(F.col(BUCKET).isin(touched)).drop(BUCKET).withColumn(PRIORITY, F.lit(0))
    kept = [c for c in stored.columns if c not in incoming.columns]
    merged = latest_per_key(incoming.unionByName(stored.select(*incoming.columns)), key, [PRIORITY, VERSION]).drop(PRIORITY)
    if kept:
        merged = _with_kept_cells(incoming, stored, key, kept)
    # Spark writes the touched buckets aside and moves them in when all are complete.
    _write_layout(merged, folder, partition_key, clustering, n, dynamic=True)


def _with_kept_cells(incoming: DataFrame, stored: DataFrame, key: Sequence[str], kept: Sequence[str]) -> DataFrame:
    """The latest supplied columns of each key beside the stored values of the columns in ``kept``.

    Both are maxima over one grouping, so a key with very many rows in the
    batch is combined before the shuffle and nothing is joined.
    """
    supplied = [PRIORITY, VERSION, *[c for c in incoming.columns if c not in (PRIORITY, VERSION, *key)]]
    rows = incoming.withColumn("_stored", F.lit(False)).unionByName(stored.withColumn("_stored", F.lit(True)), allowMissingColumns=True)
    cells = rows.groupBy(*key).agg(F.max(F.struct(*supplied)).alias("_new"), F.max(F.struct("_stored", *kept)).alias("_old"))
    columns = {c: F.col(c) for c in key} | {c: F.col("_new")[c] for c in supplied} | {c: F.col("_old")[c] for c in kept}
    return cells.select(*[columns[c].alias(c) for c in stored.columns if c != PRIORITY])
