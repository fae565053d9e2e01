"""Network-inventory transforms: conform, de-duplicate by key, sample, batch, extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import strip_blanks
from logloom.schemas import OCCUPANCY_COLUMNS, OCCUPANCY_KEY, SECTION_COLUMNS, SECTION_KEY


def conform_by_position(df: DataFrame, names: Sequence[str], casts: dict[int, str] | None = None) -> DataFrame:
    """Rename the first ``len(names)`` columns by position, casting some of them."""
    casts = casts or {}
    src = df.columns
    return df.select(
        *[
            (F.col(src[i]).cast(casts[i]) if i in casts else F.col(src[i])).alias(n)
            for i, n in enumerate(names)
        ],
        *[F.col(c) for c in src[len(names):]],
    )


def conform_occupancy(report: DataFrame) -> DataFrame:
    """The 48 report columns by position, all text (occupancy level and channel cast).

    No value is trimmed.  Columns after the 48th (the change time) are kept.
    """
    return conform_by_position(report, OCCUPANCY_COLUMNS, {10: "string", 11: "string"})


def split_null_keys(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with a complete key, rows with a NULL in any key column)."""
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    return df.where(complete), df.where(~complete)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = (), payload: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the greatest by ``order`` columns, then by the payload.

    Ties on ``order`` go to the row whose other columns, compared in column
    order with NULL lowest, are greatest -- so the choice never depends on row
    order.  ``max(struct)`` combines map-side: copies of a hot key shrink
    before the shuffle.
    """
    payload = list(payload) if payload is not None else [c for c in df.columns if c not in key and c not in order]
    best = df.groupBy(*key).agg(F.max(F.struct(*order, *payload)).alias("_best"))
    return best.select(*key, *[F.col("_best")[c].alias(c) for c in [*order, *payload]]).select(*df.columns)


def conform_cable_sections(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sections, rejected): the keyed cable-section table from the element table.

    Distinct combinations of the eight section columns are taken first; each
    value is then stripped of characters up to U+0020.  Rows with a NULL cable or section
    are rejected; where trimming leaves several rows for a key, the greatest
    by its other columns is kept.
    """
    distinct = elements.select(*SECTION_COLUMNS).distinct()
    trimmed = distinct.select(*[strip_blanks(F.col(c)).alias(c) for c in SECTION_COLUMNS])
    good, rejected = split_null_keys(trimmed, SECTION_KEY)
    return latest_per_key(good, SECTION_KEY), rejected


def distinct_extract(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct projection (NULLs equal)."""
    return df.select(*columns).distinct()


def uniform(seed: int, id_cols: Sequence[Column]) -> Column:
    """A uniform draw in [0, 1) from a seeded 64-bit hash of the row identity.

    Unlike ``rand(seed)`` it does not depend on how rows are partitioned.
    """
    h = F.xxhash64(F.lit(seed), *id_cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def sample_rows(df: DataFrame, n: int, count: int, seed: int, id_cols: Sequence[Column]) -> DataFrame:
    """Keep each row independently with probability min(1, n / count); 0 keeps all."""
    if n <= 0 or n >= count:
        return df
    return df.where(uniform(seed, id_cols) < F.lit(n / count))


def assign_batches(df: DataFrame, n: int, count: int, seed: int, id_cols: Sequence[Column]) -> DataFrame:
    """Add ``batch`` in 0 .. ceil(count / n) - 1: each row falls into exactly one.

    Every batch but the last holds about ``n`` rows; the last gets the rest.
    """
    if count == 0:
        return df.withColumn("batch", F.lit(0))
    b = F.floor(uniform(seed, id_cols) * F.lit(count / n)).cast("int")
    return df.withColumn("batch", F.least(b, F.lit(max(0, -(-count // n) - 1))))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, as one union of aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


OCCUPANCY_PAYLOAD = [c for c in OCCUPANCY_COLUMNS if c not in OCCUPANCY_KEY]
