"""Jobs over database-profiler documents (``profile_ops``) and storage statistics
(``collection_sizes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import profiler as prof
from logloom.sources.tables import read_table


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_ops")


def operations_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of operations of each type."""
    return prof.operations_by_type(_profile(spark, data_dir))


def latencies_slowest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execution times of all operations, slowest first."""
    return prof.latencies(_profile(spark, data_dir), ascending=False)


def latencies_fastest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execution times of all operations, fastest first."""
    return prof.latencies(_profile(spark, data_dir), ascending=True)


def average_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean execution time over all operations."""
    return prof.average_latency(_profile(spark, data_dir))


def slowest_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole documents without id and update payload, slowest first."""
    return prof.slowest_operations(_profile(spark, data_dir))


def lock_wait_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execution time beside lock-wait time per operation, slowest first."""
    return prof.lock_wait_report(_profile(spark, data_dir))


def count_slow_operations(spark: SparkSession, data_dir: str, min_ms: float = 100) -> DataFrame:
    """Operations whose time without lock waiting is at least ``min_ms``."""
    return prof.count_slow_operations(_profile(spark, data_dir), min_ms)


def slow_operations(spark: SparkSession, data_dir: str, min_ms: float = 100) -> DataFrame:
    """Ids, total and net time of slow operations, slowest net first."""
    return prof.slow_operations(_profile(spark, data_dir), min_ms)


def slow_queries(spark: SparkSession, data_dir: str, min_ms: float = 100) -> DataFrame:
    """Slow operations of type ``query`` only."""
    return prof.slow_operations(_profile(spark, data_dir), min_ms, op="query")


def average_lock_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over operations of the percentage of time spent waiting for locks."""
    return prof.average_lock_share(_profile(spark, data_dir))


def scan_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query text beside documents returned and examined, per query operation."""
    return prof.scan_efficiency(_profile(spark, data_dir))


def operations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations per UTC calendar day (``dd/MM/yyyy``)."""
    return prof.operations_per_day(_profile(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 execution time per operation type."""
    return prof.approx_latency_quantiles(_profile(spark, data_dir))


def storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data and index gigabytes per collection, per database and overall."""
    return prof.storage_report(read_table(spark, data_dir, "collection_sizes"))


def collection_index_size(
    spark: SparkSession, data_dir: str, database: str = "tenant_000000", collection: str = "orders"
) -> DataFrame:
    """Index gigabytes of one collection."""
    return prof.collection_index_size(read_table(spark, data_dir, "collection_sizes"), database, collection)


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# source tables registered as views under their own names.

_OPS = """WITH ops AS (
  SELECT * FROM profile_ops QUALIFY row_number() OVER (PARTITION BY op_id ORDER BY op_id) = 1),
timed AS (
  SELECT *, (lock_stats.time_acquiring_micros.r + lock_stats.time_acquiring_micros.w) / 1000.0 AS wait_ms
  FROM ops),
netted AS (SELECT *, millis - wait_ms AS net_ms,
                  CASE WHEN millis = 0 THEN NULL ELSE wait_ms * 100.0 / millis END AS share FROM timed)"""

OPERATIONS_BY_TYPE_SQL = "SELECT op, count(DISTINCT op_id) AS operations FROM profile_ops GROUP BY op"
LATENCIES_SLOWEST_FIRST_SQL = f"{_OPS}\nSELECT millis FROM ops ORDER BY millis DESC"
LATENCIES_FASTEST_FIRST_SQL = f"{_OPS}\nSELECT millis FROM ops ORDER BY millis"
AVERAGE_LATENCY_SQL = f"{_OPS}\nSELECT avg(millis) AS avg_millis FROM ops"
SLOWEST_OPERATIONS_SQL = f"""{_OPS}
SELECT op, ns, ts, millis, nreturned, nscanned, query, lock_stats FROM ops ORDER BY millis DESC"""
LOCK_WAIT_REPORT_SQL = f"""{_OPS}
SELECT millis AS execution_ms, wait_ms AS lock_wait_ms FROM netted ORDER BY execution_ms DESC"""
COUNT_SLOW_OPERATIONS_SQL = f"""{_OPS}
SELECT CAST(count_if(net_ms >= 100) AS BIGINT) AS slow_operations FROM netted"""
SLOW_OPERATIONS_SQL = f"""{_OPS}
SELECT op_id, millis AS total_ms, net_ms FROM netted WHERE net_ms >= 100 ORDER BY net_ms DESC, op_id"""
SLOW_QUERIES_SQL = f"""{_OPS}
SELECT op_id, millis AS total_ms, net_ms FROM netted WHERE op = 'query' AND net_ms >= 100
ORDER BY net_ms DESC, op_id"""
AVERAGE_LOCK_SHARE_SQL = f"{_OPS}\nSELECT avg(share) AS avg_share FROM netted"
SCAN_EFFICIENCY_SQL = f"{_OPS}\nSELECT query, nreturned, nscanned FROM ops WHERE op = 'query'"
OPERATIONS_PER_DAY_SQL = """
SELECT strftime(ts AT TIME ZONE 'UTC', '%d/%m/%Y') AS day, count(DISTINCT op_id) AS operations
FROM profile_ops GROUP BY day"""
STORAGE_REPORT_SQL = """
WITH s AS (SELECT DISTINCT ON (database, collection) * FROM collection_sizes)
SELECT CASE grouping(database, collection) WHEN 0 THEN 'collection' WHEN 1 THEN 'database' ELSE 'total' END AS level,
       database, collection,
       sum(data_bytes) / 1073741824.0 AS data_gb, sum(index_bytes) / 1073741824.0 AS index_gb
FROM s GROUP BY ROLLUP (database, collection)"""
COLLECTION_INDEX_SIZE_SQL = """
SELECT max(index_bytes) / 1073741824.0 AS index_gb FROM collection_sizes
WHERE database = 'tenant_000000' AND collection = 'orders'"""
