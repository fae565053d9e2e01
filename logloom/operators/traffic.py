"""Traffic reports over prepared visit rows and raw lines.

All aggregates are exact unless named ``approx``.  Distinct counts plan as
two hash aggregates with map-side combining, so a client that makes a large
share of all requests collapses to one row per period per task before the
shuffle.  Orderings always break ties on the key, so results are stable.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import tokens
from logloom.functions.time import period


def for_domain(df: DataFrame, domain: str | None, col: str = "domain") -> DataFrame:
    """Rows of one site by exact match (a partition filter on partitioned tables)."""
    return df if domain is None else df.where(F.col(col) == F.lit(domain))


def unique_visitors(
    visits: DataFrame,
    domain: str | None = None,
    limit: int | None = None,
    order: str = "period",
    period_col: str = "period",
    ip_col: str = "client_ip",
    by: list[str] | None = None,
) -> DataFrame:
    """Distinct client addresses per period (``total``), never approximate.

    ``domain`` keeps one site; ``None`` counts every site together, so an
    address seen on two sites in a period counts once.  ``by`` adds grouping
    columns in front of the period (e.g. ``["domain"]``).  ``order`` is
    ``period`` (ascending), ``busiest`` or ``quietest``; ``limit`` keeps the
    first rows of that order (a top-k, planned without a full sort).
    """
    keys = [*(by or []), period_col]
    base = for_domain(visits, domain).where(F.col(period_col).isNotNull())
    out = base.groupBy(*keys).agg(F.count_distinct(F.col(ip_col)).alias("total"))
    if order == "period":
        out = out.orderBy(*keys)
    elif order == "busiest":
        out = out.orderBy(F.desc("total"), *keys)
    elif order == "quietest":
        out = out.orderBy(F.asc("total"), *keys)
    else:
        raise ValueError(f"unknown order {order!r}")
    return out.limit(limit) if limit else out


def approx_unique_visitors(
    visits: DataFrame, domain: str | None = None, rsd: float = 0.01, exact_below: int = 100
) -> DataFrame:
    """HyperLogLog++ distinct addresses per period, for very large logs.

    Every period gets a fixed-size sketch (relative standard deviation
    ``rsd``).  Periods whose estimate is under twice ``exact_below`` are then
    counted exactly by a second, semi-joined pass over just their rows, so
    small periods are exact while large ones never need the (period, client)
    shuffle.
    """
    base = for_domain(visits, domain).where(F.col("period").isNotNull()).select("period", "client_ip")
    est = base.groupBy("period").agg(F.approx_count_distinct("client_ip", rsd).alias("approx"))
    small = est.where(F.col("approx") < 2 * exact_below).select("period")
    exact = (
        base.join(small, "period", "left_semi")
        .groupBy("period")
        .agg(F.count_distinct("client_ip").alias("exact"))
    )
    return (
        est.join(exact, "period", "left")
        .select("period", F.coalesce("exact", "approx").alias("total"))
        .orderBy("period")
    )


def visitor_period_pairs(visits: DataFrame, domain: str | None = None) -> DataFrame:
    """Distinct (period, client) pairs, the intermediate behind the visitor report."""
    return (
        for_domain(visits, domain)
        .where(F.col("period").isNotNull() & F.col("client_ip").isNotNull())
        .select("period", "client_ip")
        .distinct()
    )


def hits_per_period(visits: DataFrame, domain: str | None = None) -> DataFrame:
    """Requests per period, latest period first."""
    return (
        for_domain(visits, domain)
        .where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("hits"))
        .orderBy(F.desc("period"))
    )


def hits_per_client(visits: DataFrame, domain: str | None = None, client_col: str = "client_ip") -> DataFrame:
    """Requests per client address, busiest first, ties by address."""
    return (
        for_domain(visits, domain)
        .where(F.col(client_col).isNotNull())
        .groupBy(client_col)
        .agg(F.count(F.lit(1)).alias("hits"))
        .orderBy(F.desc("hits"), F.asc(client_col))
    )


def hits_per_client_by_marker(rows: DataFrame, marker: str, row_col: str = "row") -> DataFrame:
    """Requests per client from raw rows mentioning ``marker`` anywhere.

    The client is the text before the first ``;`` (the whole row without one),
    untrimmed.
    """
    return (
        rows.where(F.col(row_col).contains(marker))
        .select(F.substring_index(F.col(row_col), ";", 1).alias("client"))
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("hits"))
        .orderBy(F.desc("hits"), F.asc("client"))
    )


def hits_per_page(visits: DataFrame, domain: str | None = None, strip_query: bool = True) -> DataFrame:
    """Requests per page; ``strip_query`` cuts the URL before its first ``?``."""
    page = F.substring_index(F.col("url"), "?", 1) if strip_query else F.col("url")
    return (
        for_domain(visits, domain)
        .select(page.alias("page"))
        .where(F.col("page").isNotNull())
        .groupBy("page")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def top_pages(visits: DataFrame, domain: str | None = None, k: int = 10, strip_query: bool = True) -> DataFrame:
    """The ``k`` most requested pages, ties broken by page text."""
    return hits_per_page(visits, domain, strip_query).orderBy(F.desc("hits"), F.asc("page")).limit(k)


def lookup(df: DataFrame, **equals) -> DataFrame:
    """Rows equal to every given value (NULL never matches); pushed to the scan."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def traffic_split(lines: DataFrame, marker: str, line_col: str = "line") -> DataFrame:
    """One row: lines with the marker (``stats``), without (``www``) and their ratio."""
    hit = F.col(line_col).contains(marker)
    return lines.agg(
        F.count_if(hit).alias("stats"), F.count_if(~hit).alias("www")
    ).select("stats", "www", F.try_divide(F.col("stats").cast("double"), F.col("www")).alias("ratio"))


def cumulative_traffic_split(lines: DataFrame, marker: str, month_col: str = "month", line_col: str = "line") -> DataFrame:
    """Running totals of the traffic split after each month, ascending.

    Lines are first counted per month (a small table, one row per month);
    only that summary is ordered into running sums.
    """
    hit = F.col(line_col).contains(marker)
    monthly = (
        lines.where(F.col(month_col).isNotNull())
        .groupBy(month_col)
        .agg(F.count_if(hit).alias("m_stats"), F.count_if(~hit).alias("m_www"))
    )
    w = Window.orderBy(month_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly.select(
            month_col,
            F.sum("m_stats").over(w).alias("stats"),
            F.sum("m_www").over(w).alias("www"),
        )
        .withColumn("ratio", F.try_divide(F.col("stats").cast("double"), F.col("www")))
        .orderBy(month_col)
    )


def word_counts(lines: DataFrame, line_col: str = "line", by: list[str] | None = None) -> DataFrame:
    """Occurrences of each space-separated token (case-sensitive, exact text).

    Trailing spaces are removed first; empty tokens between adjacent spaces are
    kept, and an empty line counts one empty token.  ``by`` adds grouping
    columns (for per-file or per-batch counts).
    """
    keys = [*(by or [])]
    return (
        lines.select(*keys, F.explode(tokens(F.col(line_col))).alias("word"))
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def visit_sessions(hits: DataFrame, gap_minutes: int = 30, with_referer: bool = False) -> DataFrame:
    """Visits of each client to each site: hits at most ``gap_minutes`` apart, in order of time.

    Needs ``client_ip``, ``domain``, ``log_ts``, ``line_id`` (orders hits of one
    instant), ``request`` and ``bytes_sent``; hits without a client are left out.
    ``with_referer`` adds the ``referer`` of each visit's first hit.

    Hits within one stretch of the clock as long as the gap always belong
    together, so they are combined first, before any shuffle.  Only those
    stretches are then put in order, at most 48 a day for each client and
    site however many hits it makes.
    """
    gap = gap_minutes * 60
    seen = F.struct("log_ts", "line_id")
    entry = ["request", "referer"] if with_referer else ["request"]
    stretches = (
        hits.where(F.col("client_ip").isNotNull())
        .groupBy("client_ip", "domain", F.floor(F.unix_seconds("log_ts") / gap).alias("_stretch"))
        .agg(
            F.min("log_ts").alias("started"),
            F.max("log_ts").alias("ended"),
            F.count(F.lit(1)).alias("hits"),
            F.sum("bytes_sent").alias("bytes_sent"),
            F.max_by("request", seen).alias("exit_request"),
            *[F.min_by(c, seen).alias(f"entry_{c}") for c in entry],
        )
    )
    order = Window.partitionBy("client_ip", "domain").orderBy("_stretch")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(order))
    starts = F.coalesce(pause > gap * 1_000_000, F.lit(True)).cast("int")
    return (
        stretches.withColumn("_starts", starts)
        .withColumn("_visit", F.sum("_starts").over(order))
        .groupBy("client_ip", "domain", "_visit")
        .agg(
            F.max_by("exit_request", "started").alias("exit_request"),
            *[F.min_by(f"entry_{c}", "started").alias(f"entry_{c}") for c in entry],
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("hits").alias("hits"),
            F.sum("bytes_sent").alias("bytes_sent"),
        )
        .select("client_ip", "domain", "started", "ended", "hits", "bytes_sent", "entry_request", "exit_request", *[f"entry_{c}" for c in entry[1:]])
    )


def traffic_sources(visits: DataFrame) -> DataFrame:
    """How many visits, and by how many clients, each referring host began, per site and month.

    Takes visits with ``entry_referer``.  The host is what stands between ``://``
    and the next ``/``, ``?``, ``#`` or ``:``; a visit without one is ``direct``.
    Clients are counted once each after their visits were added up, so a source
    that begins most visits is combined before it is shuffled.
    """
    host = F.regexp_extract("entry_referer", "://([^/?#:]*)", 1)
    lower = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    source = F.coalesce(F.nullif(lower, F.lit("")), F.lit("direct")).alias("source")
    clients = visits.groupBy("domain", period(F.col("started")).alias("period"), source, "client_ip").agg(F.count("*").alias("visits"))
    totals = clients.groupBy("domain", "period", "source").agg(F.sum("visits").alias("visits"), F.count("*").alias("clients"))
    return totals.orderBy("domain", "period", F.desc("visits"), "source")


def visitor_retention(visits: DataFrame, domain: str) -> DataFrame:
    """Monthly cohorts of a site's clients: how many first seen in a month return in each later one.

    Each client is brought down to the set of its months, which is small
    however many requests it made. Periods that aren't written YYYY-MM are
    left out.
    """
    seen = for_domain(visits, domain).where(F.col("client_ip").isNotNull() & F.col("period").rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"))
    clients = seen.groupBy("client_ip").agg(F.collect_set("period").alias("months"))
    returns = clients.select(F.array_min("months").alias("cohort"), F.explode("months").alias("period"))
    counts = returns.groupBy("cohort", "period").agg(F.count("*").alias("visitors"))
    sizes = counts.where("cohort = period").select("cohort", F.col("visitors").alias("size"))

    def month(c: str) -> Column:
        return 12 * F.substring(c, 1, 4).cast("int") + F.substring(c, 6, 2).cast("int")

    later = (month("period") - month("cohort")).alias("months_later")
    return counts.join(sizes, "cohort").select("cohort", "period", later, "visitors", (F.col("visitors") / F.col("size")).alias("share")).orderBy("cohort", "period")
