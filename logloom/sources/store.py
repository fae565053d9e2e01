"""Keyed and relational stores, and exported profiler documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.schemas import PROFILE_SCHEMA_DDL


def read_store(spark: SparkSession, fmt: str, path: str | None = None, **options: str) -> DataFrame:
    """Scan a table in full from any Spark data source (Parquet, ORC, JDBC, ...).

    The format and its options are parameters, so a keyed store with a Spark
    connector on the classpath reads the same way as files.
    """
    reader = spark.read.format(fmt).options(**options)
    return reader.load(path) if path else reader.load()


def read_profile(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Profiler documents exported as JSON lines (or Parquet), with a fixed schema."""
    if fmt == "json":
        return spark.read.schema(PROFILE_SCHEMA_DDL).json(path)
    return spark.read.format(fmt).load(path)
