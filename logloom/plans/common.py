"""Helpers shared by the jobs: derived tables that are built once and reused."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logloom import fs
from logloom.session import source_path, table_dir


def materialized(
    spark: SparkSession,
    name: str,
    inputs: list[str],
    build: Callable[[str], None],
    read: Callable[[str], DataFrame],
    rebuild: bool = False,
) -> DataFrame:
    """Build a derived table once per version of its inputs and reuse it.

    The table is stored under a fingerprint of the input files, so a changed
    input gets a new table and later runs over unchanged input read the stored
    one instead of recomputing it.  ``rebuild`` forces a new build.
    """
    path = table_dir(spark, name, fs.fingerprint(spark, *inputs))
    if rebuild or not fs.exists(spark, f"{path}/_SUCCESS"):
        build(path)
    return read(path)


def sources(data_dir: str, *tables: str) -> list[str]:
    return [source_path(data_dir, t) for t in tables]
