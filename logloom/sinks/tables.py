"""Catalog tables: declare, bucket, append, update and compact.

File tables cannot be updated in place, so updates and compactions write a
complete new version beside the table's folder and then point the table at
it.  If the new version cannot be written, the table still holds its old rows.
The version before the current one stays until the next rewrite takes its
folder, so a rewritten table needs twice its size.
"""

from __future__ import annotations

import math
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import fs

#: Ending of the folder that holds every other version of a rewritten table.
OTHER_VERSION = "__other"


def location(spark: SparkSession, name: str) -> str:
    """Storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").select("data_type").collect()
    return rows[0][0]


def bucket_spec(spark: SparkSession, name: str) -> tuple[int, list[str]] | None:
    """(number of buckets, bucket columns) of a catalog table, or None."""
    cols = [c.name for c in spark.catalog.listColumns(name) if c.isBucket]
    if not cols:
        return None
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Num Buckets'").select("data_type").collect()
    return int(info[0][0]), cols


def save_bucketed(df: DataFrame, name: str, path: str, buckets: int, by: list[str], fmt: str = "orc") -> None:
    """Create or replace a table hashed into ``buckets`` buckets by ``by``."""
    (
        df.write.mode("overwrite")
        .format(fmt)
        .bucketBy(buckets, *by)
        .option("path", path)
        .saveAsTable(name)
    )


def append_rows(df: DataFrame, name: str) -> None:
    """Insert rows into an existing table; existing rows are not rewritten."""
    df.select(*df.sparkSession.table(name).columns).write.insertInto(name)


def _rewrite(spark: SparkSession, name: str, new_rows: DataFrame, tasks: int | None) -> None:
    spec = bucket_spec(spark, name)
    fmt = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Provider'").collect()[0][1]
    old = location(spark, name).rstrip("/")
    new = old.removesuffix(OTHER_VERSION) if old.endswith(OTHER_VERSION) else old + OTHER_VERSION
    rows = new_rows if tasks is None else new_rows.repartition(tasks)
    writer = rows.write.mode("overwrite").format(fmt).option("path", new)
    if spec:
        writer = writer.bucketBy(spec[0], *spec[1])
    written = f"{name}__{uuid.uuid4().hex[:8]}"
    writer.saveAsTable(written)
    # Dropping an external table keeps its files, which now become the table's own.
    spark.sql(f"DROP TABLE {written}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new}'")
    spark.catalog.refreshTable(name)


def update_where(spark: SparkSession, name: str, condition: Column, assignments: dict[str, Column]) -> None:
    """Set columns on rows matching ``condition``; other rows stay unchanged.

    Changing a bucketing column is allowed: the rewrite re-buckets the rows.
    """
    t = spark.table(name)
    cols = [
        F.when(condition, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in t.columns
    ]
    _rewrite(spark, name, t.select(*cols), None)


def compact_table(spark: SparkSession, name: str, target_file_bytes: int = 256 << 20) -> None:
    """Rewrite a table's many small files as few files holding the same rows.

    The number of writing tasks follows the table's size, and rows are dealt
    round-robin over them, so a bucket (or a group of identical rows) holding
    most of the data is still written by many tasks.  Each task writes at
    most one file per bucket.
    """
    t = spark.table(name)
    size = fs.total_bytes(spark, location(spark, name))
    tasks = max(1, math.ceil(size / target_file_bytes))
    _rewrite(spark, name, t, tasks)


def refresh_table(spark: SparkSession, name: str, partitioned: bool = False) -> None:
    """Make files written into a table by another process visible to queries."""
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def run_sql(spark: SparkSession, text: str | None = None, path: str | None = None, views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run user SQL (text, or a UTF-8 file) over catalog tables and temp views.

    ``views`` registers DataFrames as temporary views first; later views may
    query earlier ones.  The text may hold several statements, each ended by
    a ``;`` at the end of a line (so a ``;`` inside a quoted value is kept);
    the result of the last one is returned.
    """
    for vname, vdf in (views or {}).items():
        vdf.createOrReplaceTempView(vname)
    if path is not None:
        text = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    statements = [s.strip() for s in re.split(r";[ \t]*(?:\r?\n|$)", text or "") if s.strip()]
    if not statements:
        raise ValueError("no SQL statement given")
    result = None
    for s in statements:
        result = spark.sql(s)
    return result


def create_table(spark: SparkSession, name: str, schema: str, fmt: str = "csv", path: str | None = None, options: dict[str, str] | None = None) -> None:
    """Declare a table with an explicit schema (``"a STRING, b INT"``) over files."""
    opts = dict(options or {})
    using = f"USING {fmt}"
    if opts:
        using += " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in opts.items()) + ")"
    loc = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) {using}{loc}")


def load_table(spark: SparkSession, name: str, rows: DataFrame, overwrite: bool = False) -> None:
    """Load rows into a declared table (columns matched by name)."""
    rows.select(*spark.table(name).columns).write.insertInto(name, overwrite=overwrite)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
