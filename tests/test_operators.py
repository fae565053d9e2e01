"""Edge cases of the column functions and operators, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logloom.functions.text import normalize_url, split_request
from logloom.operators import parse, profiler, traffic


def _one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize(
    "request_line, expected",
    [
        ("GET /a HTTP/1.1", "/a"),
        ("POST /a?x=1 HTTP/1.1", "/a"),
        ("GET /a;sid=9 HTTP/1.0", "/a"),
        ("GET /a HTTP/1.0", "/a HTTP/1.0"),
        ("HEAD /a HTTP/1.1", "HEAD /a"),
        ("GET ?x=1 HTTP/1.1", "?x=1"),
        ("GET /download/v1.1?x HTTP/1.1", "/down"),
        ("GET", None),
        ("GET ", ""),
    ],
)
def test_url_cleaning(spark, request_line, expected):
    got = _one_col(spark, [request_line]).select(normalize_url(F.col("s")).alias("u")).first()["u"]
    assert got == expected


def test_request_split_needs_three_tokens(spark):
    df = _one_col(spark, ["GET /a b HTTP/1.1", "GET /a HTTP/1.1  ", "GET  /a"])
    rows = df.select(split_request(F.col("s")).alias("p")).collect()
    assert rows[0]["p"] == (None, None, None)
    assert rows[1]["p"] == ("GET", "/a", "HTTP/1.1")
    assert rows[2]["p"] == ("GET", "", "/a")


# Invented log lines for the grammar tests.
GOOD = '192.0.2.7 www.shop.example - [30/Apr/2016:10:15:00 +0200] "GET /cart?id=3 HTTP/1.1" 200 512 "-" "Probe/1.0 (X11; Linux)"'
HOST_FIRST = 'proxy.example www.shop.example - [30/Apr/2016:10:15:00 +0000] "GET / HTTP/1.1" 200 - "-" "a"'
BAD_DAY = '192.0.2.7 www.shop.example - [31/Feb/2016:10:15:00 +0200] "GET / HTTP/1.1" 200 5 "-" "a"'


def test_grammar_and_quarantine_cover_every_line(spark):
    lines = spark.createDataFrame(
        [(1, GOOD), (2, HOST_FIRST), (3, BAD_DAY), (4, ""), (5, "junk \x01 line"), (6, None)],
        "line_id bigint, line string",
    )
    good, rejected = parse.split_malformed(lines)
    g = {r["line_id"]: r for r in good.collect()}
    r = {x["line_id"]: x["reason"] for x in rejected.collect()}
    assert set(g) == {1, 2}
    assert r == {3: "bad_time", 4: "unparsed", 5: "unparsed", 6: "unparsed"}
    assert g[1]["client_ip"] == "192.0.2.7" and g[1]["bytes_sent"] == 512 and g[1]["status"] == 200
    assert g[1]["user_agent"] == "Probe/1.0 (X11; Linux)"
    assert g[2]["client_ip"] is None and g[2]["bytes_sent"] is None


def test_visitor_on_two_sites_counts_once_and_null_ip_not(spark):
    visits = spark.createDataFrame(
        [("1.1.1.1", "a", "2016-01"), ("1.1.1.1", "b", "2016-01"), (None, "a", "2016-01"), (None, "a", "2016-02")],
        "client_ip string, domain string, period string",
    )
    got = {r["period"]: r["total"] for r in traffic.unique_visitors(visits).collect()}
    assert got == {"2016-01": 1, "2016-02": 0}


def _profile(spark, rows):
    return spark.createDataFrame(
        rows,
        "op_id string, op string, millis bigint, lock_stats struct<time_acquiring_micros: struct<r: bigint, w: bigint>>",
    )


def test_slow_operations_use_net_time_at_least_threshold(spark):
    p = _profile(spark, [("1", "query", 101, ((600, 400),)), ("2", "query", 99, ((0, 0),)), ("3", "query", 500, None)])
    assert profiler.count_slow_operations(p, 100).first()[0] == 1


def test_lock_share_is_a_mean_of_ratios(spark):
    p = _profile(spark, [("1", "q", 10, ((5000, 0),)), ("2", "q", 100, ((10000, 0),)), ("3", "q", 0, ((0, 0),)), ("3", "q", 0, ((0, 0),))])
    assert profiler.average_lock_share(p).first()[0] == pytest.approx(30.0)


def test_global_aggregates_return_one_row_on_empty_input(spark):
    p = _profile(spark, [("1", "q", 10, None)]).where("false")
    assert profiler.average_latency(p).collect()[0][0] is None
    assert profiler.count_slow_operations(p).collect()[0][0] == 0


def test_running_traffic_split(spark):
    rows = [("2016-01", "x stats"), ("2016-01", "www"), ("2016-01", "www"), ("2016-01", "www"), ("2016-01", "www")]
    rows += [("2016-02", "stats"), ("2016-02", "stats"), ("2016-02", "stats"), ("2016-02", "w"), ("2016-02", "w")]
    lines = spark.createDataFrame(rows, "month string, line string")
    got = [(r["stats"], r["www"], r["ratio"]) for r in traffic.cumulative_traffic_split(lines, "stats").collect()]
    assert got == [(1, 4, 0.25), (4, 6, pytest.approx(4 / 6))]


def test_word_counts_keep_empty_tokens(spark):
    lines = _one_col(spark, ["a b a", "a  c  ", ""], "line")
    got = {r["word"]: r["count"] for r in traffic.word_counts(lines).collect()}
    assert got == {"a": 3, "b": 1, "c": 1, "": 2}


def test_top_pages_break_ties_by_page(spark):
    visits = spark.createDataFrame(
        [("d", "/b?x"), ("d", "/a"), ("d", "/b"), ("d", "/a"), ("d", "/c")], "domain string, url string"
    )
    got = [(r["page"], r["hits"]) for r in traffic.top_pages(visits, "d", k=2).collect()]
    assert got == [("/a", 2), ("/b", 2)]


def test_one_pass_grammar_equals_group_by_group(spark):
    # Invented lines, some holding NUL, CR or U+2028 characters.
    lines = [
        GOOD,
        HOST_FIRST,
        "x\x00" + GOOD,
        GOOD.replace("Probe", "Pro\x00be"),
        "lead\r" + GOOD + "\rtrail",
        GOOD.replace('"GET', '"G ET'),
        'a b c [d] "e" 200 - "f" "g" "h" 1.2.3.4 x y [z] "q" 999 1 "r" "s"',
        "",
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    fast = {r["line_id"]: tuple(r)[1:] for r in parse.with_log_fields(df).select(
        "line_id", "matched", *[f"_{g}" for g in parse._GROUPS]).collect()}
    line = F.col("line")
    slow_df = df.select(
        "line_id",
        F.coalesce(line.rlike(parse.LOG_PATTERN), F.lit(False)).alias("matched"),
        *[F.when(line.rlike(parse.LOG_PATTERN), F.regexp_extract(line, parse.LOG_PATTERN, i + 1)) for i in range(9)],
    )
    slow = {r["line_id"]: tuple(r)[1:] for r in slow_df.collect()}
    assert fast == slow


def test_fields_of_a_query_filter(spark):
    from logloom.operators.profiler import filter_fields

    texts = {
        '{"find": "c", "filter": {"b": {"$gt": 1}, "a": [1, 2]}, "limit": 3}': "a,b",
        '{"filter": {}}': "",
        '{"filter": "{\\"a\\": 1}"}': None,
        '{"filter": [{"a": 1}]}': None,
        '[{"filter": {"a": 1}}]': None,
        '{"sort": {"a": 1}}': None,
        "not json": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "query string")
    assert {r[0]: r[1] for r in rows.select("query", filter_fields(F.col("query"))).collect()} == texts


def test_a_pause_of_exactly_the_gap_keeps_a_visit_together(spark):
    from logloom.operators.traffic import visit_sessions

    hits = spark.sql("""
        SELECT '1.1.1.1' AS client_ip, 'site' AS domain, id AS line_id, CAST(NULL AS BIGINT) AS bytes_sent,
               timestamp_seconds(t) AS log_ts, concat('r', id) AS request
        FROM VALUES (1, 1700), (2, 1700), (3, 3500), (4, 5301), (5, 100) AS v(id, t)""")
    got = visit_sessions(hits).orderBy("started").collect()
    assert [(r["hits"], r["bytes_sent"], r["entry_request"], r["exit_request"]) for r in got] == [(4, None, "r5", "r3"), (1, None, "r4", "r4")]
