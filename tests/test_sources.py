"""Readers over small files written here."""

from __future__ import annotations

import gzip
import os
import tempfile

from logloom.schemas import VISIT_SCHEMA
from logloom.sinks import files, tables
from logloom.sources.delimited import parse_visit_rows, read_delimited, read_light_log


def _write(path: str, text: str, gz: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if gz:
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        with open(path, "w") as f:
            f.write(text)


def test_visit_rows_typed_with_header_and_padding(spark):
    # Invented export rows.
    rows = spark.createDataFrame(
        [
            (1, "clientIpAddress;domainName;remoteUser;monthDate;request;httpStatusCode;bytesSent;referer;userAgent"),
            (2, " null ;\tsite ;-;2016-01;/a;200;-"),
            (3, "1.2.3.4;site;-;2016-01;/b;2x0;12;r;A (X; Y)"),
            (4, ""),
        ],
        "row_no int, row string",
    )
    got = {r["row_no"]: r for r in parse_visit_rows(rows).collect()}
    assert set(got) == {2, 3}
    assert got[2]["client_ip"] is None and got[2]["domain"] == "site" and got[2]["bytes_sent"] is None
    assert got[2]["referer"] is None and got[2]["status"] == 200
    assert got[3]["status"] is None and got[3]["bytes_sent"] == 12 and got[3]["user_agent"] == "A (X"


def test_delimited_round_trip_keeps_nulls_empties_and_separators(spark):
    root = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame(
        [("f", 1, None, "", " x ", "2016", 'say "hi"; bye', 200, None, "-", "a;b"),
         ("g", 2, "line\nbreak", "cr\rhere", "\\N?", "", "", None, 5, "\t", "")],
        VISIT_SCHEMA
    )
    files.write_delimited(df, f"{root}/t", codec="gzip")
    back = files.read_delimited_exact(spark, f"{root}/t", VISIT_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_unquoted_reader_and_light_csv(spark):
    root = tempfile.mkdtemp(prefix="run-")
    _write(f"{root}/v/x.csv", 'a;"b;c\n')
    got = read_delimited(spark, f"{root}/v", "p string, q string, r string").first()
    assert tuple(got) == ("a", '"b', "c")
    _write(f"{root}/l/visits.csv", "clientIpAddress;domainName;date;url\n1.1.1.1,s,2016-01,GET /a \n")
    light = read_light_log(spark, f"{root}/l").collect()
    assert [(r["client_ip"], r["url"]) for r in light] == [("1.1.1.1", "GET /a ")]


def test_declared_table_load_and_drop(spark):
    root = tempfile.mkdtemp(prefix="run-")
    tables.create_table(spark, "people_test", "firstname STRING, lastname STRING", "orc", f"{root}/people")
    tables.load_table(spark, "people_test", spark.createDataFrame([("a", "b")], "firstname string, lastname string"))
    assert spark.table("people_test").count() == 1
    tables.drop_table(spark, "people_test")
    assert not spark.catalog.tableExists("people_test")


def test_fingerprint_follows_content_and_lists_no_files(spark):
    from logloom import fs

    root = tempfile.mkdtemp(prefix="run-")
    spark.range(5).write.parquet(f"{root}/t")
    before = fs.fingerprint(spark, f"{root}/t")
    assert before == fs.fingerprint(spark, f"{root}/t") and fs.total_bytes(spark, f"{root}/t") > 0
    spark.range(5).write.mode("append").parquet(f"{root}/t")
    assert before != fs.fingerprint(spark, f"{root}/t")
    assert fs.total_bytes(spark, f"{root}/none") == 0


def test_sql_file_with_chained_views_and_quoted_semicolons(spark):
    root = tempfile.mkdtemp(prefix="run-")
    _write(
        f"{root}/q.sql",
        "CREATE OR REPLACE TEMP VIEW v1 AS SELECT 'a;b' AS s, 1 AS n;\n"
        "CREATE OR REPLACE TEMP VIEW v2 AS SELECT s, n + 1 AS n FROM v1;\n"
        "SELECT * FROM v2\n",
    )
    got = tables.run_sql(spark, path=f"{root}/q.sql").collect()
    assert [tuple(r) for r in got] == [("a;b", 2)]


def test_command_line_runs_a_job(spark, capsys):
    import os

    from logloom.__main__ import main
    from tests.conftest import data_root

    out = tempfile.mkdtemp(prefix="run-") + "/result"
    main(["top_pages", os.path.join(data_root(), "sf0.001"), "--output", out, "--param", "k=3"])
    assert spark.read.parquet(out).count() == 3
