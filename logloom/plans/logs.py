"""Jobs over raw access-log lines (``log_lines``: one row per line of a daily file).

The grammar runs once per version of the input: a snapshot stores every line
with its outcome (``good``, ``unparsed``, ``bad_time``) as Parquet partitioned
by outcome, so the parsed table and its quarantine come from one scan, and
later jobs reuse the snapshot instead of parsing again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from logloom import fs
from logloom.functions.time import date_from_file_name, period
from logloom.operators import parse, prepare, traffic
from logloom.plans.common import materialized, sources
from logloom.schemas import PARSED_SCHEMA, PREPARED_SCHEMA
from logloom.session import table_dir
from logloom.sinks import files
from logloom.sources.lines import below_folder, read_daily_logs, with_file_date
from logloom.sources.tables import read_table

PARSED_COLUMNS = [f.name for f in PARSED_SCHEMA.fields]
PREPARED_COLUMNS = [f.name for f in PREPARED_SCHEMA.fields]
REJECT_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]

# Defaults of the main preparation: the brand token is replaced in site
# names, one month is left out, referer and agent are blanked with "-".
DEFAULT_ALIASES = {"snapwise": "demo"}
DEFAULT_EXCLUDED = ("2015-12",)
TELEMETRY_MARKER = "stats.snapwise.example"

SNAPSHOT_SCHEMA = StructType(
    PARSED_SCHEMA.fields
    + [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("outcome", StringType()),
    ]
)
#: What is known of a line by the file it came from.
LOG_FILE = StructType([StructField("file_name", StringType()), StructField("log_date", DateType())])
DAILY_SCHEMA = StructType(
    [f if f.name != "url" else StructField("request", StringType()) for f in PREPARED_SCHEMA.fields]
)


def _output(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job writes its result, apart for each version of the input, so that a result read earlier stays."""
    return table_dir(spark, name, fs.fingerprint(spark, *sources(data_dir, "log_lines")))


def parsed_snapshot(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """Every line once, with its parsed fields and outcome, stored as Parquet."""

    def build(path: str) -> None:
        lines = read_table(spark, data_dir, "log_lines")
        parse.with_outcome(lines).write.mode("overwrite").partitionBy("outcome").parquet(path)

    return materialized(
        spark, "parsed_logs", sources(data_dir, "log_lines"), build,
        lambda p: spark.read.schema(SNAPSHOT_SCHEMA).parquet(p), rebuild,
    )


def parse_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed nine-field records for every line that fits the log grammar."""
    return parsed_snapshot(spark, data_dir).where(F.col("outcome") == "good").select(*PARSED_COLUMNS)


def materialize_parsed_logs(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """Parsed records read from the stored snapshot; ``rebuild`` parses again."""
    return parsed_snapshot(spark, data_dir, rebuild).where(F.col("outcome") == "good").select(*PARSED_COLUMNS)


def split_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: lines that do not parse (``unparsed``) or carry an impossible time (``bad_time``)."""
    snap = parsed_snapshot(spark, data_dir)
    return snap.where(F.col("outcome") != "good").select(
        "line_id", "file_name", "line_no", "line", F.col("outcome").alias("reason")
    )


def split_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """method, uri and protocol of each parsed request with exactly three tokens."""
    return prepare.with_request_parts(parse_access_lines(spark, data_dir))


def prepare_monthly_logs(
    spark: SparkSession,
    data_dir: str,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
    excluded: Sequence[str] = DEFAULT_EXCLUDED,
    token: str = "-",
) -> DataFrame:
    """Main preparation: parsed lines to the monthly, anonymised ``;``-delimited visit table.

    Rejected lines stay in the snapshot's quarantine.  The prepared rows are
    written as delimited text (replacing earlier output) and read back with
    an explicit schema.
    """
    prepared = prepare.prepare_monthly(parse_access_lines(spark, data_dir), aliases, excluded, token)
    path = _output(spark, data_dir, "prepared_monthly")
    files.write_delimited(prepared, path, sep=";")
    return files.read_delimited_exact(spark, path, PREPARED_SCHEMA)


def checked_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the daily log files below ``folder``, plain or gzip, with their file, its day and their outcome.

    The files are read once for each version of the folder.  Spark packs many
    small ones into each task.  Rejected lines keep their text.
    """

    def checked() -> DataFrame:
        lines = read_daily_logs(spark, folder)
        name = F.regexp_replace(below_folder(F.col("file_name"), folder), r"\.gz$", "")
        # What identifies a line here is its file.
        return parse.with_outcome(lines.select(F.struct(name.alias("file_name"), "log_date").alias("line_id"), "line"))

    schema = StructType([StructField("line_id", LOG_FILE), *[f for f in SNAPSHOT_SCHEMA.fields if f.name not in ("line_id", "file_name", "line_no")]])
    return materialized(
        spark, "log_files", [folder], lambda path: checked().write.mode("overwrite").partitionBy("outcome").parquet(path),
        lambda path: spark.read.schema(schema).parquet(path),
    )


def prepare_log_files(
    spark: SparkSession,
    folder: str,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
    excluded: Sequence[str] = DEFAULT_EXCLUDED,
    token: str = "-",
) -> DataFrame:
    """Main preparation from the daily log files themselves: each row keeps its file and the file's day.

    The visit table is written as ``;``-delimited text and read back;
    :func:`rejected_log_lines` gives the lines that are not in it.
    """
    good = checked_log_files(spark, folder).where("outcome = 'good'")
    prepared = prepare.prepare_monthly(good, aliases, excluded, token).select("line_id.*", *PREPARED_COLUMNS[1:])
    path = table_dir(spark, "prepared_log_files", fs.fingerprint(spark, folder))
    files.write_delimited(prepared, path, sep=";")
    return files.read_delimited_exact(spark, path, StructType([*LOG_FILE.fields, *PREPARED_SCHEMA.fields[1:]]))


def rejected_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of :func:`prepare_log_files`: file, its day, line and reason."""
    rejected = checked_log_files(spark, folder).where("outcome <> 'good'")
    return rejected.select("line_id.*", "line", F.col("outcome").alias("reason"))


def log_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which days each server lacks a log file for, by month, and how many lines were fetched more than once.

    Only files dated in their name count. A month without any file between a
    server's first and last day is listed too.
    """
    lines = read_table(spark, data_dir, "log_lines").withColumn("day", F.when(F.col("file_name").endswith(".log"), date_from_file_name(F.col("file_name"))))
    lines = lines.where("day IS NOT NULL")
    # Copies of a line are combined before they meet.
    distinct = lines.groupBy("file_name", "day", "line_no", F.sha2("line", 256).alias("text")).agg(F.count("*").alias("n"))
    per_file = distinct.groupBy("file_name", "day").agg(F.count("*").alias("lines"), (F.sum("n") - F.count("*")).alias("repeated"))
    server = F.regexp_extract("file_name", r"(?s)^(.*)/", 1)
    per_day = per_file.withColumn("server", server).groupBy("server", F.trunc("day", "month").alias("month"), "day").agg(*[F.sum(c).alias(c) for c in ("lines", "repeated")], F.count("*").alias("files"))
    months = per_day.groupBy("server", "month").agg(F.collect_set("day").alias("days"), *[F.sum(c).alias(c) for c in ("files", "lines", "repeated")])
    spans = per_day.groupBy("server").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    step = F.expr("INTERVAL 1 MONTH")
    every = spans.select("*", F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), step)).alias("month"))
    wanted = F.sequence(F.greatest("first", "month"), F.least("last", F.last_day("month")))
    missing = F.sort_array(F.array_except(wanted, F.coalesce("days", F.array().cast("array<date>"))))
    counts = [F.coalesce(c, F.lit(0)).alias(a) for c, a in (("lines", "lines"), ("repeated", "repeated_lines"))]
    found = every.join(months, ["server", "month"], "left")
    return found.select("server", F.date_format("month", "yyyy-MM").alias("month"), F.coalesce("files", F.lit(0)).alias("files"), missing.alias("missing_days"), *counts).orderBy("server", "month")


def prepare_daily_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second preparation: IPv4 clients only, UTC day, fields unchanged, one delimited file.

    The export is a single ``;``-delimited file with one header line, quoted
    where a field holds the separator or quotes, replacing earlier output.
    The log grammar takes no line break into a field, so many tasks read it back.
    """
    daily = prepare.prepare_daily(parse_access_lines(spark, data_dir))
    path = _output(spark, data_dir, "prepared_daily")
    files.export_single_file(daily, path, sep=";", header=True)
    return files.read_delimited_exact(spark, path, DAILY_SCHEMA, header=True, line_breaks=False)


def visitors_end_to_end(
    spark: SparkSession,
    data_dir: str,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
    excluded: Sequence[str] = DEFAULT_EXCLUDED,
) -> DataFrame:
    """Raw lines to unique visitors per site and month.

    Prepare (quarantining rejected lines), store the prepared rows partitioned
    by site, then count distinct clients per (site, month).
    """
    prepared = prepare.prepare_monthly(parse_access_lines(spark, data_dir), aliases, excluded)
    path = _output(spark, data_dir, "prepared_by_site")
    files.write_partitioned(prepared, path, ["domain"])
    stored = spark.read.schema(PREPARED_SCHEMA).parquet(path)
    return traffic.unique_visitors(stored, by=["domain"])


def unique_visitors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients per site and UTC day, from the daily preparation."""
    daily = prepare.prepare_daily(parse_access_lines(spark, data_dir))
    return traffic.unique_visitors(daily, by=["domain"])


def unique_visitors_by_month_name(
    spark: SparkSession, data_dir: str, domain: str = "www.snapwise.example", ascending: bool = True
) -> DataFrame:
    """Distinct clients per month of one site straight from raw logs, months named (``April 2016``).

    Periods are UTC months labelled with the English month name and year;
    the report is ordered by visitors, quietest first (``ascending=False``
    for busiest first), ties by label.
    """
    parsed = parse_access_lines(spark, data_dir)
    labelled = parsed.select("domain", "client_ip", period(F.col("log_ts"), "month_name").alias("period"))
    return traffic.unique_visitors(labelled, domain=domain, order="quietest" if ascending else "busiest")


def visit_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client to each site, with their first and last request.

    A line that was stored twice is one hit.  Late lines count at their own
    time, whatever file they came in.
    """
    return traffic.visit_sessions(_single_hits(spark, data_dir), gap_minutes)


def _single_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "log_lines").groupBy("file_name", "line_no", "line").agg(F.min("line_id").alias("line_id"))
    return parse.parse_access_logs(lines)


def traffic_sources(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Which hosts send visitors to each site, by month: each visit counts for the referer it began with."""
    return traffic.traffic_sources(traffic.visit_sessions(_single_hits(spark, data_dir), gap_minutes, with_referer=True))


def date_lines_from_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date each line by the day in its file name; lines are stored partitioned by that day."""
    dated = with_file_date(read_table(spark, data_dir, "log_lines"))
    path = _output(spark, data_dir, "lines_by_day")
    files.write_partitioned(dated, path, ["log_date"])
    schema = StructType(
        [
            StructField("line_id", LongType()),
            StructField("file_name", StringType()),
            StructField("line_no", IntegerType()),
            StructField("line", StringType()),
            StructField("log_date", DateType()),
        ]
    )
    return spark.read.schema(schema).parquet(path).select("line_id", "file_name", "log_date")


def scrub_telemetry_lines(
    spark: SparkSession,
    data_dir: str,
    marker: str = TELEMETRY_MARKER,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    """Drop telemetry lines, rename the brand token in the rest; one output folder per source day."""
    lines = read_table(spark, data_dir, "log_lines").select("line_id", "file_name", "line")
    kept = prepare.scrub_lines(lines, marker, aliases).withColumn("day", date_from_file_name(F.col("file_name")))
    path = _output(spark, data_dir, "scrubbed_lines")
    files.write_partitioned(kept, path, ["day"], spread=["line_id"])
    return spark.read.schema(kept.schema).parquet(path).select("line_id", "file_name", "line")


def filter_lines_containing(spark: SparkSession, data_dir: str, text: str = "/download/", keep: bool = True) -> DataFrame:
    """Lines containing ``text`` anywhere (or, with ``keep=False``, the others)."""
    lines = read_table(spark, data_dir, "log_lines").select("line_id", "file_name", "line")
    return prepare.filter_lines(lines, text, keep)


def traffic_split(spark: SparkSession, data_dir: str, marker: str = TELEMETRY_MARKER) -> DataFrame:
    """Lines with and without the telemetry marker, and their ratio."""
    return traffic.traffic_split(read_table(spark, data_dir, "log_lines").select("line"), marker)


def cumulative_traffic_split(spark: SparkSession, data_dir: str, marker: str = TELEMETRY_MARKER) -> DataFrame:
    """The traffic split after each month of daily files, as running totals."""
    lines = read_table(spark, data_dir, "log_lines").select("file_name", "line")
    month = F.date_format(date_from_file_name(F.col("file_name")), "yyyy-MM")
    return traffic.cumulative_traffic_split(lines.withColumn("month", month), marker)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated token over all lines."""
    return traffic.word_counts(read_table(spark, data_dir, "log_lines").select("line"))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# source tables registered as views under their own names.  The grammar is
# spelled with Java's meanings of "non-space" and "any character".

_NS = r"[^ \t\n\x0B\f\r]"
_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"
LOG_PATTERN_SQL = (
    rf"(\d{{1,3}}\.\d{{1,3}}\.\d{{1,3}}\.\d{{1,3}})? ({_NS}+) ({_NS}+) \[({_ANY}+?)\] "
    rf'"({_ANY}*?)" (\d{{3}}) ({_NS}+) "({_ANY}*?)" "({_ANY}*?)"'
)

_MATCHED = f"""m AS (
  SELECT line_id, file_name, line_no, line,
         coalesce(regexp_matches(line, '{LOG_PATTERN_SQL}'), false) AS matched,
         regexp_extract(line, '{LOG_PATTERN_SQL}',
           ['client_ip', 'domain', 'remote_user', 'log_time', 'request', 'status', 'bytes', 'referer', 'user_agent']) AS g
  FROM log_lines),
t AS (SELECT *, CASE WHEN matched THEN try_strptime(g.log_time, '%d/%b/%Y:%H:%M:%S %z') END AS log_ts FROM m)"""

_PARSED = f"""WITH {_MATCHED},
parsed AS (
  SELECT line_id, nullif(g.client_ip, '') AS client_ip, g.domain AS domain, g.remote_user AS remote_user,
         log_ts, g.request AS request, CAST(g.status AS INTEGER) AS status,
         CASE WHEN regexp_full_match(g.bytes, '[+-]?[0-9]+') THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes_sent,
         g.referer AS referer, g.user_agent AS user_agent
  FROM t WHERE matched AND log_ts IS NOT NULL)"""

PARSE_ACCESS_LINES_SQL = f"{_PARSED}\nSELECT * FROM parsed"

SPLIT_MALFORMED_LINES_SQL = f"""WITH {_MATCHED}
SELECT line_id, file_name, line_no, line, CASE WHEN matched THEN 'bad_time' ELSE 'unparsed' END AS reason
FROM t WHERE NOT matched OR log_ts IS NULL"""

SPLIT_REQUEST_FIELDS_SQL = f"""{_PARSED}
SELECT line_id,
       CASE WHEN len(p) = 3 THEN p[1] END AS method,
       CASE WHEN len(p) = 3 THEN p[2] END AS uri,
       CASE WHEN len(p) = 3 THEN p[3] END AS protocol
FROM (SELECT line_id, string_split(rtrim(request, ' '), ' ') AS p FROM parsed)"""

_MONTHLY = f"""{_PARSED},
u1 AS (SELECT *, CASE WHEN starts_with(request, 'GET') THEN CASE WHEN length(request) >= 4 THEN substr(request, 5) END
                      WHEN starts_with(request, 'POST') THEN CASE WHEN length(request) >= 5 THEN substr(request, 6) END
                      ELSE request END AS s1 FROM parsed),
u2 AS (SELECT *, CASE WHEN strpos(s1, '?') > 1 THEN substr(s1, 1, strpos(s1, '?') - 1) ELSE s1 END AS s2 FROM u1),
u3 AS (SELECT *, CASE WHEN strpos(s2, ';') > 1 THEN substr(s2, 1, strpos(s2, ';') - 1) ELSE s2 END AS s3 FROM u2),
monthly AS (
  SELECT line_id, client_ip, replace(domain, 'snapwise', 'demo') AS domain, remote_user,
         strftime(log_ts AT TIME ZONE 'UTC', '%Y-%m') AS period,
         CASE WHEN ends_with(s3, '1.1') THEN CASE WHEN length(s3) >= 9 THEN substr(s3, 1, length(s3) - 9) END ELSE s3 END AS url,
         status, bytes_sent, '-' AS referer, '-' AS user_agent
  FROM u3 WHERE strftime(log_ts AT TIME ZONE 'UTC', '%Y-%m') <> '2015-12')"""

PREPARE_MONTHLY_LOGS_SQL = f"{_MONTHLY}\nSELECT * FROM monthly"

VISITORS_END_TO_END_SQL = f"""{_MONTHLY}
SELECT domain, period, count(DISTINCT client_ip) AS total FROM monthly
GROUP BY domain, period ORDER BY domain, period"""

_DAILY = f"""{_PARSED},
daily AS (
  SELECT line_id, client_ip, domain, remote_user, strftime(log_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS period,
         request, status, bytes_sent, referer, user_agent
  FROM parsed WHERE client_ip IS NOT NULL)"""

PREPARE_DAILY_LOGS_SQL = f"{_DAILY}\nSELECT * FROM daily"

UNIQUE_VISITORS_BY_DAY_SQL = f"""{_DAILY}
SELECT domain, period, count(DISTINCT client_ip) AS total FROM daily
GROUP BY domain, period ORDER BY domain, period"""

_FILE_DATE = r"CAST(try_strptime(regexp_extract(file_name, '(\d{2}-\d{2}-\d{4})\.log$', 1), '%d-%m-%Y') AS DATE)"

DATE_LINES_FROM_FILE_NAMES_SQL = f"SELECT line_id, file_name, {_FILE_DATE} AS log_date FROM log_lines"

SCRUB_TELEMETRY_LINES_SQL = """
SELECT line_id, file_name, replace(line, 'snapwise', 'demo') AS line FROM log_lines
WHERE NOT contains(line, 'stats.snapwise.example')"""

FILTER_LINES_CONTAINING_SQL = """
SELECT line_id, file_name, line FROM log_lines WHERE contains(line, '/download/')"""

TRAFFIC_SPLIT_SQL = """
SELECT stats, www, CASE WHEN www = 0 THEN NULL ELSE stats / www END AS ratio
FROM (SELECT CAST(count_if(contains(line, 'stats.snapwise.example')) AS BIGINT) AS stats,
             CAST(count_if(NOT contains(line, 'stats.snapwise.example')) AS BIGINT) AS www FROM log_lines)"""

CUMULATIVE_TRAFFIC_SPLIT_SQL = f"""
WITH m AS (
  SELECT strftime({_FILE_DATE}, '%Y-%m') AS month,
         CAST(count_if(contains(line, 'stats.snapwise.example')) AS BIGINT) AS s,
         CAST(count_if(NOT contains(line, 'stats.snapwise.example')) AS BIGINT) AS w
  FROM log_lines WHERE {_FILE_DATE} IS NOT NULL GROUP BY month),
r AS (SELECT month, CAST(sum(s) OVER (ORDER BY month) AS BIGINT) AS stats,
             CAST(sum(w) OVER (ORDER BY month) AS BIGINT) AS www FROM m)
SELECT month, stats, www, CASE WHEN www = 0 THEN NULL ELSE stats / www END AS ratio FROM r ORDER BY month"""

WORD_COUNTS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM log_lines)
GROUP BY word"""

UNIQUE_VISITORS_BY_MONTH_NAME_SQL = f"""{_PARSED}
SELECT strftime(log_ts AT TIME ZONE 'UTC', '%B %Y') AS period, count(DISTINCT client_ip) AS total
FROM parsed WHERE domain = 'www.snapwise.example'
GROUP BY period ORDER BY total, period"""

_VISITS = f"""
WITH hits AS (
  SELECT p.* FROM ({PARSE_ACCESS_LINES_SQL}) p
  WHERE client_ip IS NOT NULL
    AND line_id IN (SELECT min(line_id) FROM log_lines GROUP BY file_name, line_no, line)),
marked AS (
  SELECT *, CASE WHEN log_ts - lag(log_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM hits WINDOW w AS (PARTITION BY client_ip, domain ORDER BY log_ts, line_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY client_ip, domain ORDER BY log_ts, line_id ROWS UNBOUNDED PRECEDING) AS visit
  FROM marked)"""

VISIT_SESSIONS_SQL = f"""{_VISITS}
SELECT client_ip, domain, min(log_ts) AS started, max(log_ts) AS ended, count(*) AS hits,
       CAST(sum(bytes_sent) AS BIGINT) AS bytes_sent,
       first(request ORDER BY log_ts, line_id) AS entry_request, last(request ORDER BY log_ts, line_id) AS exit_request
FROM numbered GROUP BY client_ip, domain, visit"""

TRAFFIC_SOURCES_SQL = f"""{_VISITS},
visits AS (
  SELECT client_ip, domain, strftime(min(log_ts), '%Y-%m') AS period, arg_min_null(referer, (log_ts, line_id)) AS referer
  FROM numbered GROUP BY client_ip, domain, visit),
hosts AS (
  SELECT *, split_part(split_part(split_part(split_part(substr(referer, strpos(referer, '://') + 3), '/', 1), '?', 1), '#', 1), ':', 1) AS host
  FROM visits)
SELECT domain, period, CASE WHEN contains(referer, '://') AND host <> '' THEN lower(host) ELSE 'direct' END AS source,
       count(*) AS visits, count(DISTINCT client_ip) AS clients
FROM hosts GROUP BY ALL ORDER BY domain, period, visits DESC, source"""

_FILE_DAY = r"CAST(try_strptime(nullif(regexp_extract(file_name, '(\d{2}-\d{2}-\d{4})\.log$', 1), ''), '%d-%m-%Y') AS DATE)"

LOG_FILE_COVERAGE_SQL = f"""
WITH l AS (SELECT *, {_FILE_DAY} AS day, regexp_extract(file_name, '^(.*)/', 1, 's') AS server FROM log_lines),
d AS (SELECT *, date_trunc('month', day) AS month FROM l WHERE day IS NOT NULL),
m AS (SELECT server, month, count(DISTINCT file_name) AS files, count(DISTINCT (file_name, line_no, line)) AS lines, count(*) AS n FROM d GROUP BY ALL),
s AS (SELECT server, min(day) AS first, max(day) AS last FROM d GROUP BY server),
days AS (SELECT server, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS day FROM s),
e AS (SELECT server, date_trunc('month', day) AS month,
             coalesce(list(day ORDER BY day) FILTER ((server, day) NOT IN (SELECT (server, day) FROM d)), []) AS missing_days
      FROM days GROUP BY ALL)
SELECT server, strftime(month, '%Y-%m') AS month, coalesce(files, 0) AS files, missing_days, coalesce(lines, 0) AS lines, coalesce(n - lines, 0) AS repeated_lines
FROM e LEFT JOIN m USING (server, month) ORDER BY server, month"""
