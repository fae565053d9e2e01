"""Network-inventory feed: warehouse tables to keyed targets.

The occupancy report (``section_occupancy``) is loaded into a keyed target
partitioned by section (``troncon``) and ordered by the other key columns;
the cable-section table comes from the distinct section columns of the
element warehouse (``cable_elements``).  Rows with a NULL key are quarantined
next to each target.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from logloom import fs
from logloom.operators import inventory as inv
from logloom.schemas import ELEMENT_COLUMNS, OCCUPANCY_COLUMNS, OCCUPANCY_KEY, OCCUPANCY_VERSION, SECTION_COLUMNS, SECTION_KEY
from logloom.session import scratch_dir, source_path, table_dir
from logloom.sinks import keyed
from logloom.sources.tables import read_table
from logloom.plans.common import sources

PARTITION_KEY = OCCUPANCY_KEY[0]
CLUSTERING = OCCUPANCY_KEY[1:]
BATCH_SEED = 42
UPSERT_SPLIT = "2016-01-01 00:00:00"  # UTC


def _report_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with a stable identity per physical row (file and row index)."""
    return read_table(spark, data_dir, "section_occupancy").select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def conformed_occupancy(report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to load, rows with a NULL key): 48 text columns plus the change time."""
    conformed = inv.conform_occupancy(report).select(*OCCUPANCY_COLUMNS, OCCUPANCY_VERSION)
    return inv.split_null_keys(conformed, OCCUPANCY_KEY)


def latest_occupancy(rows: DataFrame, *within: str) -> DataFrame:
    """One row per key (for each value of the columns ``within``): latest change time, ties to the greatest other columns."""
    return inv.latest_per_key(rows, [*within, *OCCUPANCY_KEY], [OCCUPANCY_VERSION], inv.OCCUPANCY_PAYLOAD)


def _quarantine(rejected: DataFrame, name: str) -> None:
    rejected.write.mode("overwrite").parquet(table_dir(rejected.sparkSession, "rejected", name))


def _null_key(columns: list[str]):
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def write_load_report(spark: SparkSession, path: str, source_rows: int, rejected_rows: int, target_rows: int) -> dict:
    """Record source, rejected and target row counts beside the target.

    The report is a small JSON file (``_load_report.json``) that readers of
    the target ignore; it lets a load be checked like the source and target
    counts of the original loader.  The counts are observed while the load
    writes, so they cost no extra pass.
    """
    report = {"source_rows": int(source_rows), "rejected_rows": int(rejected_rows), "target_rows": int(target_rows)}
    fs.write_marker(spark, f"{path}/_load_report.json", json.dumps(report))
    return report


def load_report(spark: SparkSession, path: str) -> dict | None:
    """The counts recorded by the last load into the target at ``path``."""
    text = fs.read_marker(spark, f"{path}/_load_report.json")
    return json.loads(text) if text else None


def reload_occupancy_into(spark: SparkSession, report: DataFrame, path: str, max_rows: int = 0, seed: int = BATCH_SEED) -> None:
    """Replace the keyed target at ``path`` with the report (or a sample of it), then count both sides.

    The report is conformed once into a stage, split by whether the key is
    complete; the quarantine, the counts and the keyed load all read that
    stage, so the source is scanned once.
    """
    if max_rows:
        report = inv.sample_rows(report, max_rows, report.count(), seed, [F.col("_file"), F.col("_row")])
    conformed = inv.conform_occupancy(report).select(*OCCUPANCY_COLUMNS, OCCUPANCY_VERSION)
    stage = scratch_dir(spark, "occupancy-conformed")
    null_key = _null_key(OCCUPANCY_KEY)
    counted = Observation("occupancy-source")
    (
        conformed.observe(counted, F.count(F.lit(1)).alias("source"), F.count_if(null_key).alias("rejected"))
        .withColumn("_outcome", F.when(null_key, "null_key").otherwise("good"))
        .write.mode("overwrite")
        .partitionBy("_outcome")
        .parquet(stage)
    )
    staged = spark.read.schema(conformed.withColumn("_outcome", F.lit("")).schema).parquet(stage)
    rejected = staged.where(F.col("_outcome") == "null_key").drop("_outcome")
    _quarantine(rejected, "section_occupancy")
    good = staged.where(F.col("_outcome") == "good").drop("_outcome")
    size = fs.total_bytes(spark, stage)
    target_rows = keyed.reload(latest_occupancy(good), path, PARTITION_KEY, CLUSTERING, version=OCCUPANCY_VERSION, size_bytes=size)
    write_load_report(spark, path, counted.get["source"], counted.get["rejected"], target_rows)
    fs.delete(spark, stage)


def occupancy_target_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the keyed occupancy target loaded from ``data_dir``'s report."""
    return table_dir(spark, "occupancy_target", fs.fingerprint(spark, *sources(data_dir, "section_occupancy")))


def reload_section_occupancy(spark: SparkSession, data_dir: str, max_rows: int = 0) -> DataFrame:
    """Reload the keyed occupancy target from the whole report (``max_rows=0``) and read it back.

    A trial load of some ``max_rows`` rows has a target of its own.
    """
    path = occupancy_target_path(spark, data_dir) + (f"-trial-{max_rows}" if max_rows else "")
    reload_occupancy_into(spark, _report_with_ids(spark, data_dir), path, max_rows)
    return keyed.read(spark, path, OCCUPANCY_COLUMNS)


def read_occupancy_target(spark: SparkSession, data_dir: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Full scan of the keyed occupancy target (loaded first when absent)."""
    from logloom.sources.store import read_store

    path = occupancy_target_path(spark, data_dir)
    if keyed.rows_path(spark, path) is None:
        reload_section_occupancy(spark, data_dir)
    return read_store(spark, fmt, keyed.rows_path(spark, path), **options).select(*OCCUPANCY_COLUMNS)


def upsert_section_occupancy(spark: SparkSession, data_dir: str, split: str = UPSERT_SPLIT) -> DataFrame:
    """Merge the rows changed from ``split`` on into a target loaded with the earlier rows."""
    report = _report_with_ids(spark, data_dir)
    # The split is a UTC instant whatever the session time zone.
    before = F.col(OCCUPANCY_VERSION) < F.to_timestamp(F.lit(f"{split} +0000"), "yyyy-MM-dd HH:mm:ss Z")
    path = table_dir(spark, "occupancy_upsert")
    reload_occupancy_into(spark, report.where(before), path)
    good, _ = conformed_occupancy(report.where(~before))
    keyed.upsert(good, path, PARTITION_KEY, CLUSTERING, OCCUPANCY_VERSION, batch_wins=True)
    return keyed.read(spark, path, OCCUPANCY_COLUMNS)


def sample_occupancy_rows(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = BATCH_SEED) -> DataFrame:
    """About ``n`` report rows by a seeded uniform draw (each row kept independently)."""
    report = _report_with_ids(spark, data_dir)
    out = inv.sample_rows(report, n, report.count(), seed, [F.col("_file"), F.col("_row")])
    return out.select(*OCCUPANCY_COLUMNS, OCCUPANCY_VERSION)


def assign_load_batches(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = BATCH_SEED) -> DataFrame:
    """Disjoint random batches of about ``n`` rows, stored partitioned by batch."""
    report = _report_with_ids(spark, data_dir)
    batched = inv.assign_batches(report, n, report.count(), seed, [F.col("_file"), F.col("_row")])
    path = table_dir(spark, "occupancy_batches", fs.fingerprint(spark, *sources(data_dir, "section_occupancy")), f"n{n}-s{seed}")
    batched = batched.drop("_file", "_row")
    batched.repartition("batch").write.mode("overwrite").partitionBy("batch").parquet(path)
    return spark.read.schema(batched.schema).parquet(path).select(*OCCUPANCY_COLUMNS, OCCUPANCY_VERSION, F.col("batch").cast("int"))


def batched_occupancy_load(
    spark: SparkSession,
    data_dir: str,
    n: int = 10_000,
    seed: int = BATCH_SEED,
    max_batches: int | None = None,
    run: str = "",
) -> DataFrame:
    """Load the report into the keyed target batch after batch, resumably.

    Each batch is written into a folder of its own, which is complete or
    counts as unloaded; a rerun (after a stop, or with ``max_batches``
    reached) continues with the first unloaded batch.  The batches are then
    merged by key once, so what is written grows with the report and not with
    the number of batches.  The later change time wins across batches, and the
    result equals a full reload whatever the batch size.  A load is identified
    by its input, ``n``, ``seed`` and ``run``; use a new ``run`` label to start
    over instead of resuming.
    """
    batches = assign_load_batches(spark, data_dir, n, seed)
    run = f"{fs.fingerprint(spark, *sources(data_dir, 'section_occupancy'))}-n{n}-s{seed}{'-' + run if run else ''}"
    path = table_dir(spark, "occupancy_batched", run, "target")
    loaded = table_dir(spark, "occupancy_batched", run, "loaded")
    last = batches.agg(F.max("batch")).first()[0]
    waiting = [b for b in range(0 if last is None else last + 1) if not fs.exists(spark, f"{loaded}/batch={b}/_SUCCESS")]
    # Conformed once for all batches, so that each takes little more than its own write.
    good, _ = inv.split_null_keys(inv.conform_occupancy(batches), OCCUPANCY_KEY)
    # One task takes each batch, so it keeps one row per key without a shuffle.
    latest = latest_occupancy(good.coalesce(1), "batch")
    for b in waiting[:max_batches]:
        latest.where(F.col("batch") == b).drop("batch").write.mode("overwrite").parquet(f"{loaded}/batch={b}")
    if waiting or keyed.rows_path(spark, path) is None:
        empty, _ = conformed_occupancy(batches.drop("batch").limit(0))
        rows = spark.read.schema(empty.schema).parquet(loaded).drop("batch") if fs.exists(spark, loaded) else empty
        size = fs.total_bytes(spark, loaded)
        # A key has a row from each batch at most, so its rows may meet in one task.
        rows = keyed.placed(rows, PARTITION_KEY, CLUSTERING, size)
        keyed.reload(latest_occupancy(rows, keyed.BUCKET), path, PARTITION_KEY, CLUSTERING, OCCUPANCY_VERSION, size)
    return keyed.read(spark, path, OCCUPANCY_COLUMNS)


#: Batches that carry only some columns: from which change time on, and which ones beside the key.
PATCHES = (("2016-01-01 00:00:00", ("etat",)), ("2016-04-01 00:00:00", ("etat", "etat_comm")))


def _changed_from(start: str):
    """Whether a row changed at or after a UTC time, whatever the session time zone."""
    return F.col(OCCUPANCY_VERSION) >= F.to_timestamp(F.lit(f"{start} +0000"), "yyyy-MM-dd HH:mm:ss Z")


def patch_section_occupancy(spark: SparkSession, data_dir: str, patches=PATCHES) -> DataFrame:
    """Merge batches that carry only some columns into the keyed occupancy target.

    The target is loaded with the rows changed before the first patch. Each
    patch then brings the rows changed until the next one, cut down to the
    key and its own columns; all other columns keep what they had.
    """
    report = _report_with_ids(spark, data_dir)
    path = table_dir(spark, "occupancy_patched", fs.fingerprint(spark, *sources(data_dir, "section_occupancy")))
    reload_occupancy_into(spark, report.where(~_changed_from(patches[0][0])), path)
    for (start, columns), (end, _) in zip(patches, [*patches[1:], (None, ())], strict=True):
        rows = report.where(_changed_from(start) & ~_changed_from(end)) if end else report.where(_changed_from(start))
        good, _ = conformed_occupancy(rows)
        batch = latest_occupancy(good).select(*OCCUPANCY_KEY, *columns, OCCUPANCY_VERSION)
        keyed.upsert(batch, path, PARTITION_KEY, CLUSTERING, OCCUPANCY_VERSION, batch_wins=True)
    return keyed.read(spark, path, OCCUPANCY_COLUMNS)


def occupancy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each occupancy record with the period in which it held.

    Versions that change nothing continue a state. The last state of each key
    has no end and is what a reload of the target keeps.
    """
    good, _ = conformed_occupancy(read_table(spark, data_dir, "section_occupancy"))
    # One row for each key and change time, combined before the shuffle.
    versions = inv.latest_per_key(good, [*OCCUPANCY_KEY, OCCUPANCY_VERSION], payload=inv.OCCUPANCY_PAYLOAD)
    in_order = Window.partitionBy(*OCCUPANCY_KEY).orderBy(OCCUPANCY_VERSION)
    state = F.struct(*inv.OCCUPANCY_PAYLOAD)
    starts = versions.withColumn("_before", F.lag(state).over(in_order)).where(~F.col("_before").eqNullSafe(state))
    return starts.select(*OCCUPANCY_COLUMNS, F.col(OCCUPANCY_VERSION).alias("valid_from"), F.lead(OCCUPANCY_VERSION).over(in_order).alias("valid_to"))


def reload_cable_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the keyed cable-section table: distinct, trimmed after the distinct, one row per key."""
    elements = read_table(spark, data_dir, "cable_elements")
    sections, rejected = inv.conform_cable_sections(elements)
    quarantined = Observation("cable-sections-rejected")
    _quarantine(rejected.observe(quarantined, F.count(F.lit(1)).alias("rows")), "cable_sections")
    path = table_dir(spark, "cable_sections_target")
    size = fs.total_bytes(spark, source_path(data_dir, "cable_elements"))
    target_rows = keyed.reload(sections, path, SECTION_KEY[0], SECTION_KEY[1:], size_bytes=size)
    # The source is counted from Parquet metadata.
    write_load_report(spark, path, elements.count(), quarantined.get["rows"], target_rows)
    return keyed.read(spark, path, SECTION_COLUMNS)


def extract_cable_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct extract of the thirteen element columns."""
    return inv.distinct_extract(read_table(spark, data_dir, "cable_elements"), ELEMENT_COLUMNS)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and target row counts of both inventory loads."""
    occ = reload_section_occupancy(spark, data_dir)
    sec = reload_cable_sections(spark, data_dir)
    return inv.row_counts(
        {
            "section_occupancy": read_table(spark, data_dir, "section_occupancy"),
            "occupancy_target": occ,
            "cable_elements": read_table(spark, data_dir, "cable_elements"),
            "cable_sections_target": sec,
        }
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# source tables registered as views under their own names.

_KEY_SQL = ", ".join(OCCUPANCY_KEY)
_LATEST_ORDER = ", ".join(["maj_ts DESC"] + [f"{c} DESC NULLS LAST" for c in inv.OCCUPANCY_PAYLOAD])
_OCC_SELECT = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" if c in ("niv_occ", "voie") else c for c in OCCUPANCY_COLUMNS)

RELOAD_SECTION_OCCUPANCY_SQL = f"""
WITH c AS (SELECT {_OCC_SELECT}, maj_ts FROM section_occupancy
           WHERE {' AND '.join(f'{k} IS NOT NULL' for k in OCCUPANCY_KEY)})
SELECT {', '.join(OCCUPANCY_COLUMNS)} FROM c
QUALIFY row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY {_LATEST_ORDER}) = 1"""



def _latest_sql(changed: str) -> str:
    """The rows to load among those changed at certain times."""
    return RELOAD_SECTION_OCCUPANCY_SQL.replace("FROM section_occupancy", f"FROM (SELECT * FROM section_occupancy WHERE {changed})")


def _patched_sql(stored: str, batch: str, columns: tuple[str, ...]) -> str:
    cells = {c: f"CASE WHEN b.cable IS NULL THEN t.{c} ELSE b.{c} END" for c in columns} | {c: f"coalesce(t.{c}, b.{c})" for c in OCCUPANCY_KEY}
    same = " AND ".join(f"t.{k} = b.{k}" for k in OCCUPANCY_KEY)
    return f"SELECT {', '.join(f'{cells.get(c, f't.{c}')} AS {c}' for c in OCCUPANCY_COLUMNS)} FROM {stored} t FULL JOIN ({batch}) b ON {same}"


PATCH_SECTION_OCCUPANCY_SQL = f"""
WITH t0 AS ({_latest_sql("maj_ts < TIMESTAMPTZ '2016-01-01 00:00:00+00'")}),
t1 AS ({_patched_sql("t0", _latest_sql("maj_ts >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND maj_ts < TIMESTAMPTZ '2016-04-01 00:00:00+00'"), ("etat",))})
{_patched_sql("t1", _latest_sql("maj_ts >= TIMESTAMPTZ '2016-04-01 00:00:00+00'"), ("etat", "etat_comm"))}"""

OCCUPANCY_HISTORY_SQL = f"""
WITH c AS (SELECT {_OCC_SELECT}, maj_ts FROM section_occupancy WHERE {' AND '.join(f'{k} IS NOT NULL' for k in OCCUPANCY_KEY)}),
v AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY {_KEY_SQL}, maj_ts ORDER BY {_LATEST_ORDER}) = 1),
s AS (SELECT *, row({', '.join(inv.OCCUPANCY_PAYLOAD)}) AS state, maj_ts AS valid_from FROM v),
n AS (SELECT *, lag(state) OVER k AS before, row_number() OVER k AS number FROM s WINDOW k AS (PARTITION BY {_KEY_SQL} ORDER BY maj_ts))
SELECT {', '.join(OCCUPANCY_COLUMNS)}, valid_from, lead(valid_from) OVER (PARTITION BY {_KEY_SQL} ORDER BY valid_from) AS valid_to
FROM (SELECT * FROM n WHERE number = 1 OR before IS DISTINCT FROM state)"""

_BLANKS = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_SECTION_OTHERS = [c for c in SECTION_COLUMNS if c not in SECTION_KEY]

RELOAD_CABLE_SECTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT {', '.join(SECTION_COLUMNS)} FROM cable_elements),
t AS (SELECT {', '.join(f"regexp_replace({c}, {_BLANKS}, '', 'g') AS {c}" for c in SECTION_COLUMNS)} FROM d)
SELECT * FROM t WHERE cable IS NOT NULL AND troncon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cable, troncon
                           ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in _SECTION_OTHERS)}) = 1"""

EXTRACT_CABLE_ELEMENTS_SQL = f"SELECT DISTINCT {', '.join(ELEMENT_COLUMNS)} FROM cable_elements"

LOAD_ROW_COUNTS_SQL = f"""
SELECT 'section_occupancy' AS table_name, count(*) AS row_count FROM section_occupancy
UNION ALL SELECT 'occupancy_target', count(*) FROM ({RELOAD_SECTION_OCCUPANCY_SQL})
UNION ALL SELECT 'cable_elements', count(*) FROM cable_elements
UNION ALL SELECT 'cable_sections_target', count(*) FROM ({RELOAD_CABLE_SECTIONS_SQL})"""


# Warehouse extracts ------------------------------------------------------

# Extract specs: name -> (source table, columns).  The load time of the
# warehouse rows is left out, so rows loaded again count once.
DEFAULT_EXTRACTS = {
    "cable_sections": ("cable_elements", SECTION_COLUMNS),
    "cable_elements": ("cable_elements", ELEMENT_COLUMNS),
    "link_impacts": (
        "link_impacts",
        [
            *("idvrsass", "cdfonctint", "lien", "typ_dico_a", "client_dico_a", "typ_dico_b", "client_dico_b", "cat"),
            *("typ_lien", "typ_reseau_lien", "domaine", "nomprod", "topologie", "typ_topologie", "protection", "etat"),
            *("entite_sup", "typ_eqptl_a", "nom_nat_a", "typ_eqptl_b", "nom_nat_b", "nom_tit", "nom_a", "nom_b"),
            *("ref_article", "lib_article", "typ_client", "gtr", "etat_comm"),
        ],
    ),
    "link_ids": ("link_ids", ["idglobal", "famille", "nomeqptla", "nomeqptlb"]),
    "dsl_references": ("dsl_references", ["cat", "nd", "nomeqptl_acl", "nomeqptl_src"]),
    "service_guarantees": ("service_guarantees", ["numpres", "gtr"]),
    "cable_occupations": ("cable_occupations", ["idsupport", "idvrssupte", "niv_occ", "voie"]),
}


def link_extracts(spark: SparkSession, data_dir: str, specs: dict | None = None) -> DataFrame:
    """Distinct extracts of warehouse tables.

    Each extract is written as Parquet below the work folder; the result has
    one row per extract with its row count.
    """
    specs = specs or DEFAULT_EXTRACTS
    counts = {}
    for name, (table, columns) in specs.items():
        rows = inv.distinct_extract(read_table(spark, data_dir, table), columns)
        path = table_dir(spark, "extracts", name, fs.fingerprint(spark, *sources(data_dir, table)))
        rows.write.mode("overwrite").parquet(path)
        counts[name] = spark.read.parquet(path)
    return inv.row_counts(counts).withColumnRenamed("table_name", "extract").withColumnRenamed("row_count", "rows")


LINK_EXTRACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS extract, count(*) AS rows FROM (SELECT DISTINCT {', '.join(columns)} FROM {table})"
    for name, (table, columns) in DEFAULT_EXTRACTS.items()
)
