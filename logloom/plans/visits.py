"""Jobs over the prepared visit exports (``visit_rows``: one raw ``;`` row per line).

The exports are loaded once into a typed table partitioned by site; the
reports then read only the partitions they need.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import fs
from logloom.operators import prepare as prep
from logloom.operators import traffic
from logloom.plans.common import sources
from logloom.schemas import VISIT_HEADER, VISIT_SCHEMA
from logloom.session import table_dir
from logloom.sinks import files, tables
from logloom.sources.lines import read_lines
from logloom.sources.delimited import parse_visit_rows, positional_fields
from logloom.sources.tables import read_table

VISIT_COLUMNS = [f.name for f in VISIT_SCHEMA.fields]
REPAIRED_NAMES = ["client_ip", "domain", "remote_user", "period", "request", "status", "bytes_sent", "referer", "user_agent"]


def _read_visits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VISIT_SCHEMA).parquet(path).select(*VISIT_COLUMNS)


def visit_table_path(spark: SparkSession, data_dir: str, rebuild: bool = False) -> str:
    """Folder of the typed visit table built from ``data_dir`` (built when missing)."""
    path = table_dir(spark, "visits", fs.fingerprint(spark, *sources(data_dir, "visit_rows")))
    if rebuild or not fs.exists(spark, f"{path}/_SUCCESS"):
        typed = parse_visit_rows(read_table(spark, data_dir, "visit_rows"))
        files.write_partitioned(typed, path, ["domain"])
    return path


def load_visit_table(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """Typed visit table (explicit schema), stored as Parquet partitioned by site.

    Header and empty rows are skipped; fields are split without quoting,
    stripped, and typed (see :func:`logloom.sources.delimited.parse_visit_rows`).
    The table is built once per version of the exports and then reused.
    """
    return _read_visits(spark, visit_table_path(spark, data_dir, rebuild))


def unique_visitors_by_month(spark: SparkSession, data_dir: str, domain: str = "www.demo.example", limit: int = 10) -> DataFrame:
    """Flagship: distinct client addresses per period of one site, the earliest ``limit`` periods."""
    return traffic.unique_visitors(load_visit_table(spark, data_dir), domain=domain, limit=limit)


def unique_visitors_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client addresses per period over every site, all periods ascending."""
    return traffic.unique_visitors(load_visit_table(spark, data_dir), domain=None)


def approx_unique_visitors_by_month(spark: SparkSession, data_dir: str, domain: str = "www.demo.example") -> DataFrame:
    """Sketch-based distinct addresses per period of one site (exact for small periods)."""
    return traffic.approx_unique_visitors(load_visit_table(spark, data_dir), domain=domain)


def rank_periods_by_visitors(spark: SparkSession, data_dir: str, domain: str = "www.demo.example", ascending: bool = False) -> DataFrame:
    """All periods of one site by unique visitors, busiest (or quietest) first."""
    return traffic.unique_visitors(load_visit_table(spark, data_dir), domain=domain, order="quietest" if ascending else "busiest")


def visitor_period_pairs(spark: SparkSession, data_dir: str, domain: str = "www.demo.example") -> DataFrame:
    """Distinct (period, client) pairs of one site."""
    return traffic.visitor_period_pairs(load_visit_table(spark, data_dir), domain)


def hits_per_period(spark: SparkSession, data_dir: str, domain: str = "www.demo.example") -> DataFrame:
    """Requests per period of one site, latest first."""
    return traffic.hits_per_period(load_visit_table(spark, data_dir), domain)


def hits_per_client(spark: SparkSession, data_dir: str, domain: str = "www.demo.example") -> DataFrame:
    """Requests per client of one site, busiest first."""
    return traffic.hits_per_client(load_visit_table(spark, data_dir), domain)


def hits_per_page(spark: SparkSession, data_dir: str, domain: str = "www.demo.example", strip_query: bool = True) -> DataFrame:
    """Requests per page of one site."""
    return traffic.hits_per_page(load_visit_table(spark, data_dir), domain, strip_query)


def top_pages(spark: SparkSession, data_dir: str, domain: str = "www.demo.example", k: int = 10) -> DataFrame:
    """The ``k`` most requested pages of one site."""
    return traffic.top_pages(load_visit_table(spark, data_dir), domain, k)


def lookup_visits(
    spark: SparkSession,
    data_dir: str,
    domain: str = "www.demo.example",
    period: str = "2015-11",
    client_ip: str = "172.20.14.9",
    status: int = 200,
    bytes_sent: int = 0,
) -> DataFrame:
    """Whole visit rows equal to all five values; only the site's partition is read."""
    return traffic.lookup(
        load_visit_table(spark, data_dir),
        domain=domain, period=period, client_ip=client_ip, status=status, bytes_sent=bytes_sent,
    )


def visits_for_domain(spark: SparkSession, data_dir: str, domain: str = "www.demo.test") -> DataFrame:
    """All visit rows of one site (a partition read)."""
    return traffic.for_domain(load_visit_table(spark, data_dir), domain)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` visit rows by (file, row number)."""
    return load_visit_table(spark, data_dir).orderBy("file_name", "row_no").limit(n)


def hits_per_client_by_marker(spark: SparkSession, data_dir: str, marker: str = "www.demo.test") -> DataFrame:
    """Requests per client among raw rows that mention ``marker`` anywhere."""
    return traffic.hits_per_client_by_marker(read_table(spark, data_dir, "visit_rows"), marker)


def unique_visitors_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-less unique visitors: field 3 is the period, field 0 the visitor, as raw text."""
    rows = read_table(spark, data_dir, "visit_rows").where(F.col("row") != VISIT_HEADER)
    picked = positional_fields(rows, {"visitor": 0, "period": 3}).where(F.col("n_fields") >= 4)
    return picked.groupBy("period").agg(F.count_distinct("visitor").alias("total")).orderBy("period")


def overlong_visit_rows(spark: SparkSession, data_dir: str, width: int = 9) -> DataFrame:
    """Raw rows with more than ``width`` fields (unquoted agents add separators)."""
    return prep.overlong_rows(read_table(spark, data_dir, "visit_rows"), width)


def repair_visit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows cut at the first ``(``, split into nine text fields, long rows dropped."""
    rows = read_table(spark, data_dir, "visit_rows").where(F.col("row_no") != 1)
    fixed = prep.repair_rows(rows, 9)
    return fixed.select("file_name", "row_no", *[F.col(f"f{i}").alias(n) for i, n in enumerate(REPAIRED_NAMES)])


def _copy(spark: SparkSession, data_dir: str, name: str, write, read) -> DataFrame:
    src = load_visit_table(spark, data_dir)
    path = table_dir(spark, name)
    write(src, path)
    return read(path).select(*VISIT_COLUMNS)


def copy_visits_compressed_text(spark: SparkSession, data_dir: str, codec: str = "snappy") -> DataFrame:
    """Copy the visit table to ``;``-delimited text compressed with ``codec`` and read it back."""
    return _copy(
        spark, data_dir, "visits_text",
        lambda df, p: files.write_delimited(df, p, sep=";", codec=codec),
        lambda p: files.read_delimited_exact(spark, p, VISIT_SCHEMA),
    )


def copy_visits_avro(spark: SparkSession, data_dir: str, codec: str = "snappy") -> DataFrame:
    """Copy the visit table to Avro with compressed blocks (site as an ordinary column)."""
    return _copy(
        spark, data_dir, "visits_avro",
        lambda df, p: files.write_avro(df, p, codec),
        lambda p: files.read_avro(spark, p, VISIT_SCHEMA),
    )


def copy_visits_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the visit table to a Parquet table and read it back."""
    return _copy(
        spark, data_dir, "visits_parquet",
        lambda df, p: files.write_parquet(df, p),
        lambda p: spark.read.schema(VISIT_SCHEMA).parquet(p),
    )


def load_visit_partition(
    spark: SparkSession,
    data_dir: str,
    file_name: str = "visits/w00a/data-2016-01.csv",
    partition: str = "www.demo.fr",
) -> DataFrame:
    """Append one export file into the named site partition of a partitioned visit table.

    The table begins as a copy of the loaded visit table and then only grows;
    a file that was already loaded into the partition is skipped, and one whose
    load was stopped half-way is put in place of what it left.  The
    appended rows take the partition value whatever their own site.  Returns
    that partition afterwards.
    """
    folder = table_dir(spark, "visits_by_load", fs.fingerprint(spark, *sources(data_dir, "visit_rows")))
    path = f"{folder}/table"
    visits = load_visit_table(spark, data_dir)
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        files.write_partitioned(visits.withColumn("load", F.lit("first")), path, ["domain", "load"])
    load = hashlib.sha1(file_name.encode()).hexdigest()
    loaded = f"{folder}/loaded/{hashlib.sha1(partition.encode()).hexdigest()}-{load}"
    if not fs.exists(spark, loaded):
        one_file = visits.where(F.col("file_name") == F.lit(file_name)).drop("domain")
        files.load_partition(one_file, path, {"domain": partition, "load": load})
        fs.write_marker(spark, loaded, file_name)
    return _read_visits(spark, path).where(F.col("domain") == F.lit(partition))


def visitor_retention(spark: SparkSession, folder: str, domain: str = "www.demo.example") -> DataFrame:
    """Monthly visitor cohorts of one site, from its export files in and below ``folder``."""
    rows = read_lines(spark, folder, recursive=True).select(F.col("line").alias("row"))
    return traffic.visitor_retention(parse_visit_rows(rows), domain)


def refresh_visit_table(spark: SparkSession, data_dir: str, name: str = "visit_table") -> DataFrame:
    """Register the partitioned visit table in the catalog and refresh its file listing.

    After another process writes files or partition folders under the table's
    location, this makes them visible to queries.
    """
    path = visit_table_path(spark, data_dir)
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in VISIT_SCHEMA.fields)
    if spark.catalog.tableExists(name) and tables.location(spark, name).rstrip("/") != path.rstrip("/"):
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet PARTITIONED BY (domain) LOCATION '{path}'")
    tables.refresh_table(spark, name, partitioned=True)
    return spark.table(name).select(*VISIT_COLUMNS)


def run_sql_views(spark: SparkSession, data_dir: str, domain: str = "www.demo.example", sql: str | None = None, sql_path: str | None = None) -> DataFrame:
    """Run SQL over the visit table through chained temporary views.

    Without SQL of its own, it answers the flagship report through three
    views: all visits, one site's visits, and the distinct (period, client)
    pairs behind the count.
    """
    visits = load_visit_table(spark, data_dir)
    if sql is None and sql_path is None:
        sql = (
            f"CREATE OR REPLACE TEMP VIEW site_visits AS SELECT * FROM visits WHERE domain = '{domain}';\n"
            "CREATE OR REPLACE TEMP VIEW site_pairs AS SELECT DISTINCT period, client_ip FROM site_visits "
            "WHERE period IS NOT NULL;\n"
            "SELECT period, count(client_ip) AS total FROM site_pairs GROUP BY period ORDER BY period LIMIT 10"
        )
    return tables.run_sql(spark, sql, sql_path, views={"visits": visits})


def bulk_load_visits_sql(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "visit_rows_repaired",
    batch_size: int = 300_000,
) -> DataFrame:
    """Create a relational table and bulk-load the repaired rows in large blocks.

    Replace mode: a rerun leaves the same rows.  Without ``url`` an embedded
    in-memory Derby database private to this application is used.
    """
    from logloom.sinks import jdbc

    url = url or jdbc.private_database_url(spark)
    rows = repair_visit_rows(spark, data_dir).select(*REPAIRED_NAMES)
    jdbc.bulk_load(rows, url, table, batch_size=batch_size, mode="overwrite")
    return jdbc.read_table(spark, url, table, split_col="period").select(*REPAIRED_NAMES)


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# source tables registered as views under their own names.

_BLANKS = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def _strip_sql(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, {_BLANKS}, '', 'g'), '')"


def _int_sql(expr: str, typ: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {typ}) END"


LOAD_VISIT_TABLE_SQL = f"""
SELECT file_name, row_no,
       CASE WHEN f1 <> 'null' THEN f1 END AS client_ip, f2 AS domain, f3 AS remote_user,
       f4 AS period, f5 AS url, {_int_sql('f6', 'INTEGER')} AS status,
       {_int_sql('f7', 'BIGINT')} AS bytes_sent, f8 AS referer, f9 AS user_agent
FROM (
  SELECT file_name, row_no, {', '.join(f"{_strip_sql(f'p[{i}]')} AS f{i}" for i in range(1, 10))}
  FROM (SELECT file_name, row_no, string_split("row", ';') AS p FROM visit_rows
        WHERE "row" <> '' AND "row" <> '{VISIT_HEADER}')
)
"""

_VISITS = f"WITH visits AS ({LOAD_VISIT_TABLE_SQL})"

UNIQUE_VISITORS_BY_MONTH_SQL = f"""{_VISITS}
SELECT period, count(DISTINCT client_ip) AS total FROM visits
WHERE domain = 'www.demo.example' AND period IS NOT NULL
GROUP BY period ORDER BY period LIMIT 10"""

UNIQUE_VISITORS_ALL_SITES_SQL = f"""{_VISITS}
SELECT period, count(DISTINCT client_ip) AS total FROM visits
WHERE period IS NOT NULL GROUP BY period ORDER BY period"""

RANK_PERIODS_BY_VISITORS_SQL = f"""{_VISITS}
SELECT period, count(DISTINCT client_ip) AS total FROM visits
WHERE domain = 'www.demo.example' AND period IS NOT NULL
GROUP BY period ORDER BY total DESC, period"""

VISITOR_PERIOD_PAIRS_SQL = f"""{_VISITS}
SELECT DISTINCT period, client_ip FROM visits
WHERE domain = 'www.demo.example' AND period IS NOT NULL AND client_ip IS NOT NULL"""

HITS_PER_PERIOD_SQL = f"""{_VISITS}
SELECT period, count(*) AS hits FROM visits
WHERE domain = 'www.demo.example' AND period IS NOT NULL GROUP BY period ORDER BY period DESC"""

HITS_PER_CLIENT_SQL = f"""{_VISITS}
SELECT client_ip, count(*) AS hits FROM visits
WHERE domain = 'www.demo.example' AND client_ip IS NOT NULL GROUP BY client_ip ORDER BY hits DESC, client_ip"""

_PAGES = f"""{_VISITS}, pages AS (
  SELECT split_part(url, '?', 1) AS page FROM visits WHERE domain = 'www.demo.example')"""

HITS_PER_PAGE_SQL = f"""{_PAGES}
SELECT page, count(*) AS hits FROM pages WHERE page IS NOT NULL GROUP BY page"""

TOP_PAGES_SQL = f"""{_PAGES}
SELECT page, count(*) AS hits FROM pages WHERE page IS NOT NULL GROUP BY page
ORDER BY hits DESC, page LIMIT 10"""

LOOKUP_VISITS_SQL = f"""{_VISITS}
SELECT * FROM visits WHERE domain = 'www.demo.example' AND period = '2015-11'
AND client_ip = '172.20.14.9' AND status = 200 AND bytes_sent = 0"""

VISITS_FOR_DOMAIN_SQL = f"""{_VISITS}
SELECT * FROM visits WHERE domain = 'www.demo.test'"""

PREVIEW_ROWS_SQL = f"""{_VISITS}
SELECT * FROM visits ORDER BY file_name, row_no LIMIT 5"""

HITS_PER_CLIENT_BY_MARKER_SQL = """
SELECT split_part("row", ';', 1) AS client, count(*) AS hits FROM visit_rows
WHERE contains("row", 'www.demo.test') GROUP BY client ORDER BY hits DESC, client"""

UNIQUE_VISITORS_POSITIONAL_SQL = f"""
SELECT p[4] AS period, count(DISTINCT p[1]) AS total
FROM (SELECT string_split("row", ';') AS p FROM visit_rows WHERE "row" <> '{VISIT_HEADER}')
WHERE len(p) >= 4 GROUP BY period ORDER BY period"""

OVERLONG_VISIT_ROWS_SQL = """
SELECT file_name, row_no, CAST(len(string_split("row", ';')) AS INTEGER) AS n_fields FROM visit_rows
WHERE len(string_split("row", ';')) > 9"""

REPAIR_VISIT_ROWS_SQL = """
SELECT file_name, row_no, p[1] AS client_ip, p[2] AS domain, p[3] AS remote_user, p[4] AS period,
       p[5] AS request, p[6] AS status, p[7] AS bytes_sent, p[8] AS referer, p[9] AS user_agent
FROM (
  SELECT file_name, row_no, string_split(
           CASE WHEN strpos("row", '(') > 1 THEN substr("row", 1, strpos("row", '(') - 1) ELSE "row" END,
           ';') AS p
  FROM visit_rows WHERE row_no <> 1)
WHERE len(p) <= 9"""

BULK_LOAD_VISITS_SQL_SQL = f"""
SELECT client_ip, domain, remote_user, period, request, status, bytes_sent, referer, user_agent
FROM ({REPAIR_VISIT_ROWS_SQL})"""

LOAD_VISIT_PARTITION_SQL = f"""{_VISITS}
SELECT file_name, row_no, client_ip, 'www.demo.fr' AS domain, remote_user, period, url, status,
       bytes_sent, referer, user_agent
FROM visits WHERE file_name = 'visits/w00a/data-2016-01.csv'
UNION ALL
SELECT * FROM visits WHERE domain = 'www.demo.fr'"""
