"""Reports over database-profiler documents and storage statistics.

Profiler exports can repeat a document; all reports first reduce the input to
one row per ``op_id`` (the copies are identical).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.profiler import gigabytes, lock_share, lock_wait_ms, net_ms
from logloom.functions.time import utc_wall_clock


def operations(profile: DataFrame) -> DataFrame:
    """One row per profiled operation (exported copies removed)."""
    return profile.dropDuplicates(["op_id"])


def with_lock_times(ops: DataFrame) -> DataFrame:
    """Add ``wait_ms``, ``net_ms`` and ``share`` (percentage of time waiting)."""
    wait = lock_wait_ms(F.col("lock_stats"))
    return (
        ops.withColumn("wait_ms", wait)
        .withColumn("net_ms", net_ms(F.col("millis"), F.col("wait_ms")))
        .withColumn("share", lock_share(F.col("wait_ms"), F.col("millis")))
    )


def operations_by_type(profile: DataFrame) -> DataFrame:
    """Number of distinct operations per ``op``."""
    return profile.groupBy("op").agg(F.count_distinct("op_id").alias("operations"))


def latencies(profile: DataFrame, ascending: bool = False) -> DataFrame:
    """``millis`` of every operation, slowest (or fastest) first."""
    ops = operations(profile).select("millis")
    return ops.orderBy(F.asc("millis") if ascending else F.desc("millis"))


def average_latency(profile: DataFrame) -> DataFrame:
    """One row: mean ``millis`` over operations (NULL with none)."""
    return operations(profile).agg(F.avg(F.col("millis").cast("double")).alias("avg_millis"))


def slowest_operations(profile: DataFrame) -> DataFrame:
    """Whole documents without id and update payload, slowest first."""
    return operations(profile).drop("op_id", "updateobj").orderBy(F.desc("millis"))


def lock_wait_report(profile: DataFrame) -> DataFrame:
    """Execution time beside lock-wait time, slowest first."""
    return (
        with_lock_times(operations(profile))
        .select(F.col("millis").alias("execution_ms"), F.col("wait_ms").alias("lock_wait_ms"))
        .orderBy(F.desc("execution_ms"))
    )


def count_slow_operations(profile: DataFrame, min_ms: float = 100) -> DataFrame:
    """One row: operations whose net time (without lock waits) is at least ``min_ms``."""
    return with_lock_times(operations(profile)).agg(
        F.count_if(F.col("net_ms") >= F.lit(float(min_ms))).alias("slow_operations")
    )


def slow_operations(profile: DataFrame, min_ms: float = 100, op: str | None = None) -> DataFrame:
    """Id, total and net time of operations with net time >= ``min_ms``, slowest net first."""
    # Copies of an operation are identical, so other types can go before they are compared.
    wanted = profile if op is None else profile.where(F.col("op") == F.lit(op))
    return (
        with_lock_times(operations(wanted))
        .where(F.col("net_ms") >= F.lit(float(min_ms)))
        .select("op_id", F.col("millis").alias("total_ms"), "net_ms")
        .orderBy(F.desc("net_ms"), F.asc("op_id"))
    )


def average_lock_share(profile: DataFrame) -> DataFrame:
    """One row: mean of per-operation lock-wait percentages (a mean of ratios)."""
    return with_lock_times(operations(profile)).agg(F.avg("share").alias("avg_share"))


def scan_efficiency(profile: DataFrame) -> DataFrame:
    """Query text beside documents returned and examined, for query operations."""
    return operations(profile.where(F.col("op") == "query")).select("query", "nreturned", "nscanned")


def filter_fields(query: Column) -> Column:
    """Names directly inside a query document's ``filter`` object, in text order and joined by commas.

    Empty for an empty filter; NULL when the text is not a JSON object or has no such object.
    """
    parsed = F.from_json(query, "filter MAP<STRING, STRING>", {"allowSingleQuotes": "false"})
    names = F.array_sort(F.array_distinct(F.map_keys(parsed["filter"])))
    # A list of documents would be read as its first one.
    return F.when(query.rlike(r"^\s*\{"), F.array_join(names, ","))


def index_candidates(profile: DataFrame) -> DataFrame:
    """Collections and filter fields whose queries examine more documents than they return.

    One row per collection and set of filter fields, the greatest excess first.
    Query texts can be long, so only their fields' names are shuffled.
    """
    queries = profile.where(F.col("op") == "query").select(
        "op_id", "ns", filter_fields(F.col("query")).alias("fields"), "nreturned", "nscanned", "millis"
    )
    total = {"returned": "nreturned", "scanned": "nscanned", "total_ms": "millis"}
    return (
        operations(queries)
        .groupBy("ns", "fields")
        .agg(F.count(F.lit(1)).alias("queries"), *[F.sum(F.coalesce(c, F.lit(0))).alias(n) for n, c in total.items()])
        .withColumn("scan_ratio", F.try_divide(F.col("scanned").cast("double"), F.col("returned")))
        .select("ns", "fields", "queries", "returned", "scanned", "total_ms", "scan_ratio")
        .orderBy(F.desc(F.col("scanned") - F.col("returned")))
    )


def operations_per_day(profile: DataFrame, fmt: str = "dd/MM/yyyy") -> DataFrame:
    """Distinct operations per UTC calendar day, labelled ``dd/MM/yyyy``."""
    day = F.date_format(utc_wall_clock(F.col("ts")), fmt)
    return profile.groupBy(day.alias("day")).agg(F.count_distinct("op_id").alias("operations"))


def approx_latency_quantiles(profile: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of ``millis`` per operation type.

    ``percentile_approx`` keeps a bounded sketch per group, so a type holding
    most operations costs no more memory than a small one.
    """
    q = F.percentile_approx("millis", [0.5, 0.95, 0.99], accuracy)
    return (
        operations(profile)
        .groupBy("op")
        .agg(q.alias("_q"))
        .select("op", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])
    )


def storage_report(sizes: DataFrame) -> DataFrame:
    """Data and index gigabytes per collection, per database and overall.

    A rollup over (database, collection); ``level`` names the grouping.
    Gigabytes are taken after summing bytes; a sum over only NULLs is NULL.
    """
    sizes = sizes.dropDuplicates(["database", "collection"])
    g = F.grouping_id("database", "collection")
    return (
        sizes.rollup("database", "collection")
        .agg(F.sum("data_bytes").alias("_data"), F.sum("index_bytes").alias("_index"), g.alias("_g"))
        .select(
            F.when(F.col("_g") == 0, "collection").when(F.col("_g") == 1, "database").otherwise("total").alias("level"),
            "database",
            "collection",
            gigabytes(F.col("_data")).alias("data_gb"),
            gigabytes(F.col("_index")).alias("index_gb"),
        )
    )


def collection_index_size(sizes: DataFrame, database: str, collection: str) -> DataFrame:
    """One row: index gigabytes of one collection (NULL when absent or unknown)."""
    one = sizes.where((F.col("database") == F.lit(database)) & (F.col("collection") == F.lit(collection)))
    return one.agg(gigabytes(F.max("index_bytes")).alias("index_gb"))
