"""Delimited exports: the ``;`` visit table, positional scans and the light CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.functions.text import blank_to_null, field, split_fields
from logloom.schemas import LIGHT_SCHEMA, VISIT_FIELDS, VISIT_HEADER, VISIT_TYPES


def parse_visit_rows(rows: DataFrame, row_col: str = "row", sep: str = ";") -> DataFrame:
    """Type the raw ``;``-separated visit rows into the nine-field visit table.

    Empty rows and header rows are skipped.  Each row is split without quoting;
    the first nine fields are kept (missing ones NULL, extras ignored), each is
    stripped of characters up to U+0020, and an empty field is NULL.  The
    client text ``null`` means no address.  Numbers that are not integers are
    NULL.  Other columns of ``rows`` (file name, row number) are kept in front.
    """
    parts = split_fields(F.col(row_col), sep)
    vals: dict[str, Column] = {}
    for i, name in enumerate(VISIT_FIELDS):
        v = blank_to_null(field(parts, i))
        if name == "client_ip":
            v = F.when(v != "null", v)
        if VISIT_TYPES[name] != "string":
            v = v.try_cast(VISIT_TYPES[name])
        vals[name] = v.alias(name)
    keep = [c for c in rows.columns if c != row_col]
    return rows.where((F.col(row_col) != "") & (F.col(row_col) != VISIT_HEADER)).select(
        *keep, *vals.values()
    )


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    sep: str = ";",
    header: bool = False,
    quote: str = "",
) -> DataFrame:
    """Read delimited text with an explicit schema (never inferred).

    ``quote=""`` reads unquoted files, where a separator inside a value adds a
    field; use :func:`parse_visit_rows` on the raw lines to repair those.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("quote", quote if quote else "\u0000")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def positional_fields(rows: DataFrame, picks: dict[str, int], row_col: str = "row", sep: str = ";") -> DataFrame:
    """Schema-less scan: name fields by their 0-based position in a split row.

    Fields are taken as written (no trimming); past the end they are NULL.
    ``n_fields`` carries the field count so callers can drop short rows.
    """
    parts = split_fields(F.col(row_col), sep)
    return rows.select(
        *[field(parts, i).alias(name) for name, i in picks.items()],
        F.size(parts).alias("n_fields"),
    )


def read_light_log(spark: SparkSession, path: str | list[str], header: bool = True) -> DataFrame:
    """Read the light visit CSV (IP, site, month, request) in and below ``path``, names from the schema.

    Quotes inside a quoted field are doubled; backslashes are ordinary text.
    """
    return (
        spark.read.schema(LIGHT_SCHEMA)
        .options(header=str(header).lower(), escape='"', recursiveFileLookup="true")
        .csv(path)
        .withColumn("file_name", F.col("_metadata.file_path"))
    )
