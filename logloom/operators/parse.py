"""Access-log grammar: parse raw lines and separate the ones that do not fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.time import parse_log_time

# Combined log format, matched anywhere in the line (earliest match wins):
# optional IPv4, vhost, user, [date-time], "request", status, bytes, "referer", "agent".
# Bracketed and quoted parts are reluctant (shortest text).
LOG_PATTERN = (
    r"(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) \[(.+?)\] "
    r'"(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"'
)
_GROUPS = ["client_ip", "domain", "remote_user", "log_time", "request", "status", "bytes", "referer", "user_agent"]


# One-pass form: the whole line as (shortest) anything, the grammar, then the
# rest.  ``(?s:...)`` lets only the prefix and suffix cross line terminators,
# so the grammar keeps its own rules and the earliest match still wins.
_WHOLE_LINE = r"^(?s:.*?)" + LOG_PATTERN + r"(?s:.*)$"
_SEP = "\u0000"
_GROUPS_JOINED = _SEP.join(f"${i}" for i in range(1, len(_GROUPS) + 1))


def _split_line(line: Column) -> Column:
    """The grammar's nine groups as an array of text; NULL or an array of another size when the line does not match.

    A single ``regexp_replace`` rewrites a matching line to its groups joined
    by NUL, which a split reads back: one regular-expression pass per line
    instead of one per group.  A line that itself holds a NUL character takes
    the group-by-group path, so every line gets exactly the same answer.
    """
    fast = F.split(F.regexp_replace(line, _WHOLE_LINE, _GROUPS_JOINED), _SEP, -1)
    slow = F.array(*[F.regexp_extract(line, LOG_PATTERN, i + 1) for i in range(len(_GROUPS))])
    return F.when(F.instr(line, _SEP) > 0, F.when(line.rlike(LOG_PATTERN), slow)).otherwise(fast)


def with_log_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the grammar's nine groups (as text), ``matched`` and ``log_ts``.

    The groups go through a one-element array: Spark cannot move a later filter
    below an ``explode``, where each of its conditions would match the line anew.
    """
    parts = F.when(F.size("_parts") == len(_GROUPS), F.col("_parts"))
    return (
        lines.withColumn("_parts", F.explode(F.array(_split_line(F.col(line_col)))))
        .withColumn("_parts", parts)
        .withColumn("matched", F.col("_parts").isNotNull())
        .withColumns({f"_{g}": F.col("_parts")[i] for i, g in enumerate(_GROUPS)})
        .withColumn("log_ts", parse_log_time(F.col("_log_time")))
        .drop("_parts")
    )


def _parsed_columns(lines: DataFrame):
    """The typed fields, after the line's id where the input has one."""
    return [
        *[F.col(c) for c in lines.columns if c == "line_id"],
        F.nullif(F.col("_client_ip"), F.lit("")).alias("client_ip"),
        F.col("_domain").alias("domain"),
        F.col("_remote_user").alias("remote_user"),
        F.col("log_ts"),
        F.col("_request").alias("request"),
        F.col("_status").cast("int").alias("status"),
        F.col("_bytes").try_cast("bigint").alias("bytes_sent"),
        F.col("_referer").alias("referer"),
        F.col("_user_agent").alias("user_agent"),
    ]


def parse_access_logs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed nine-field records for the lines that fit the grammar.

    Lines that do not match, or whose bracketed time is not a valid
    ``dd/MMM/yyyy:HH:mm:ss Z``, are left out (see :func:`split_malformed`).
    A line starting with a host name or IPv6 address still parses, with a
    NULL ``client_ip``.  ``bytes_sent`` is NULL when not an integer (``-``).
    """
    f = with_log_fields(lines, line_col)
    return f.where(F.col("matched") & F.col("log_ts").isNotNull()).select(*_parsed_columns(lines))


def with_outcome(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input line with its parsed fields and ``outcome``.

    ``outcome`` is ``good``, ``unparsed`` or ``bad_time``.  Good rows carry the
    typed fields and no raw text; rejected rows keep their original columns.
    One pass of the grammar serves both sides, so a job can store the parsed
    table and its quarantine with a single scan.
    """
    f = with_log_fields(lines, line_col)
    ok = F.col("matched") & F.col("log_ts").isNotNull()
    outcome = F.when(ok, "good").when(F.col("matched"), "bad_time").otherwise("unparsed")
    raw = [F.when(~ok, F.col(c)).alias(c) for c in lines.columns if c != "line_id"]
    return f.select(*_parsed_columns(lines), *raw, outcome.alias("outcome"))


def split_malformed(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(good, rejected): parsed records, and the other lines with a ``reason``.

    ``reason`` is ``unparsed`` when the grammar does not match (empty lines
    included) and ``bad_time`` when it matches with an impossible date-time.
    Together the two outputs cover every input line exactly once.
    """
    f = with_log_fields(lines, line_col)
    good = f.where(F.col("matched") & F.col("log_ts").isNotNull()).select(*_parsed_columns(lines))
    keep = [c for c in lines.columns]
    rejected = f.where(~F.col("matched") | F.col("log_ts").isNull()).select(
        *keep,
        F.when(F.col("matched"), F.lit("bad_time")).otherwise(F.lit("unparsed")).alias("reason"),
    )
    return good, rejected
