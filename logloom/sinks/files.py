"""File sinks: delimited text, compressed text, Avro, Parquet and partitioned tables.

Every writer replaces earlier output at its path (``mode="overwrite"``) unless
told to append, so reruns are idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# How delimited files written here spell NULL (distinct from the empty string).
NULL_TOKEN = "\\N"

# Avro ships inside Spark but is not registered under a short name here.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def delimited_options(sep: str = ";", header: bool = False) -> dict[str, str]:
    """CSV options that round-trip values exactly.

    Fields holding the separator, quotes or line breaks are quoted and quotes
    doubled; white space is kept; NULL is written as ``\\N`` and the empty
    string as a quoted empty field, so the two stay apart when read back.
    """
    return {
        "sep": sep,
        "header": str(header).lower(),
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": NULL_TOKEN,
        "emptyValue": '""',
    }


def write_delimited(
    df: DataFrame, path: str, sep: str = ";", header: bool = False, codec: str | None = None, mode: str = "overwrite"
) -> None:
    """Write delimited text (optionally compressed: snappy, gzip, ...)."""
    w = df.write.mode(mode).options(**delimited_options(sep, header))
    if codec:
        w = w.option("compression", codec)
    w.csv(path)


def read_delimited_exact(
    spark: SparkSession, path: str, schema: StructType, sep: str = ";", header: bool = False, line_breaks: bool = True
) -> DataFrame:
    """Read back what :func:`write_delimited` wrote, with an explicit schema.

    Quoted values may hold line breaks, so records are read in multi-line
    mode (one task per written part file, which Spark sized when writing).
    Where no value can hold one, ``line_breaks=False`` lets many tasks share a file.
    """
    opts = delimited_options(sep, header)
    opts["emptyValue"] = ""
    return spark.read.schema(schema).options(**opts).option("multiLine", str(line_breaks).lower()).option("mode", "FAILFAST").csv(path)


def export_single_file(df: DataFrame, path: str, sep: str = ";", header: bool = True) -> None:
    """Write exactly one delimited data file (with one header line) into ``path``.

    Only the final write is a single task; everything before it stays parallel.
    Earlier output at ``path`` is replaced.
    """
    write_delimited(df.repartition(1), path, sep=sep, header=header)


def write_avro(df: DataFrame, path: str, codec: str = "snappy", mode: str = "overwrite") -> None:
    """Write Avro files with compressed blocks."""
    df.write.mode(mode).format(AVRO_FORMAT).option("compression", codec).save(path)


def read_avro(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    r = spark.read.format(AVRO_FORMAT)
    return (r.schema(schema) if schema else r).load(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: list[str],
    fmt: str = "parquet",
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
    spread: list[str] | None = None,
) -> None:
    """Write a table partitioned by ``by`` (one folder per value).

    Rows are range-partitioned on the partition columns, then on ``spread``
    columns (by default the other columns), so each task writes whole runs
    of partition values -- about one file per value instead of one per value
    per task -- while a value holding a large share of the rows is still split
    over several tasks.
    """
    spread = spread if spread is not None else [c for c in df.columns if c not in by][:2]
    laid = df.repartitionByRange(*by, *spread).sortWithinPartitions(*by)
    laid.write.mode(mode).format(fmt).options(**(options or {})).partitionBy(*by).save(path)


def load_partition(df: DataFrame, path: str, values: Mapping[str, str], fmt: str = "parquet") -> None:
    """Write rows as the partition named by ``values`` of a table partitioned by these columns.

    The values are assigned by the load, not read from the rows.  Only this
    partition is replaced, so a load that names itself in one of the values
    can be repeated after a stop without doubling its rows.
    """
    named = df.withColumns({column: F.lit(value) for column, value in values.items()})
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt).partitionBy(*values).save(path)
