"""Jobs without a fixed result, checked against brute-force answers and laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from logloom.plans import inventory, profiler, visits
from logloom.schemas import OCCUPANCY_COLUMNS
from tests.oracle import compare, rows_of_spark


def test_approx_visitors_within_bounds(spark, sf001):
    approx = {r["period"]: r["total"] for r in visits.approx_unique_visitors_by_month(spark, sf001).collect()}
    exact = {r["period"]: r["total"] for r in visits.rank_periods_by_visitors(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for p, n in exact.items():
        assert approx[p] == n if n < 100 else abs(approx[p] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    ops = spark.read.parquet(f"{sf001}/profile_ops.parquet").dropDuplicates(["op_id"])
    by_op = {}
    for r in ops.select("op", "millis").collect():
        by_op.setdefault(r["op"], []).append(r["millis"])
    for r in profiler.approx_latency_quantiles(spark, sf001).collect():
        vals = sorted(by_op[r["op"]])
        n = len(vals)
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= got <= vals[hi - 1]


def test_batched_load_resumes_and_matches_reload(spark, sf001):
    import uuid

    run = uuid.uuid4().hex[:8]
    full = rows_of_spark(inventory.reload_section_occupancy(spark, sf001))
    partial = inventory.batched_occupancy_load(spark, sf001, n=300, seed=5, max_batches=2, run=run)
    assert partial.count() < len(full)
    resumed = rows_of_spark(inventory.batched_occupancy_load(spark, sf001, n=300, seed=5, run=run))
    assert compare(resumed, full) is None
    assert compare(rows_of_spark(inventory.batched_occupancy_load(spark, sf001, n=300, seed=5, run=run)), full) is None


def test_sample_of_the_report(spark, sf001):
    total = spark.read.parquet(f"{sf001}/section_occupancy.parquet").count()
    s = inventory.sample_occupancy_rows(spark, sf001, n=1000, seed=9)
    assert abs(s.count() - 1000) <= 4 * math.sqrt(1000)
    assert s.columns == [*OCCUPANCY_COLUMNS, "maj_ts"]
    assert inventory.sample_occupancy_rows(spark, sf001, n=0).count() == total


def test_flagship_plan_reads_one_partition_and_uses_top_k(spark, sf001):
    df = visits.unique_visitors_by_month(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(domain" in plan and "www.demo.example" in plan
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan


def test_lookup_prunes_to_the_domain_partition(spark, sf001):
    plan = visits.lookup_visits(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "PushedFilters" in plan


def test_copies_keep_the_flagship_answer(spark, sf001):
    base = rows_of_spark(visits.unique_visitors_by_month(spark, sf001))
    for copy in (visits.copy_visits_avro, visits.copy_visits_compressed_text, visits.copy_visits_parquet):
        from logloom.operators.traffic import unique_visitors

        got = rows_of_spark(unique_visitors(copy(spark, sf001), domain="www.demo.example", limit=10))
        assert got == base


def test_prepared_text_is_really_compressed(spark, sf001):
    from logloom import fs
    from logloom.session import table_dir

    visits.copy_visits_compressed_text(spark, sf001)
    names = [f for f, _, _ in fs.list_files(spark, table_dir(spark, "visits_text"))]
    assert names and all(f.endswith(".snappy") for f in names)
    visits.copy_visits_avro(spark, sf001)
    meta = spark.read.format("binaryFile").load(table_dir(spark, "visits_avro")).select(F.col("content")).first()[0]
    assert b"avro.codec" in bytes(meta) and b"snappy" in bytes(meta)


def test_reload_records_source_and_target_counts(spark, sf001):
    target = inventory.reload_section_occupancy(spark, sf001).count()
    report = inventory.load_report(spark, inventory.occupancy_target_path(spark, sf001))
    src = spark.read.parquet(f"{sf001}/section_occupancy.parquet")
    assert report == {"source_rows": src.count(), "rejected_rows": report["rejected_rows"], "target_rows": target}
    assert report["rejected_rows"] == src.where("paire IS NULL OR niv_occ IS NULL OR voie IS NULL OR lien IS NULL").count()


def test_daily_export_is_one_file_with_one_header_and_quoted_fields(spark, sf001):
    from logloom import fs
    from logloom.plans import logs

    daily = logs.prepare_daily_logs(spark, sf001)
    rows = daily.count()
    parts = [f for f, _, _ in fs.list_files(spark, daily.inputFiles()[0].rpartition("/")[0], ".csv")]
    assert len(parts) == 1
    text = spark.read.text(parts[0], wholetext=True).first()[0]
    lines = text.split("\n")
    assert lines[0] == "line_id;client_ip;domain;remote_user;period;request;status;bytes_sent;referer;user_agent"
    assert sum(1 for ln in lines if ln.startswith("line_id;")) == 1
    assert any('"' in ln and ";" in ln.split('"')[1] for ln in lines[1:] if '"' in ln)
    assert rows > 0


def test_link_extracts_cover_every_warehouse_table(spark, sf001):
    from logloom.plans import inventory

    rows = {r.extract: r.rows for r in inventory.link_extracts(spark, sf001).collect()}
    tables = {"link_impacts", "link_ids", "dsl_references", "service_guarantees", "cable_occupations"}
    assert rows.keys() == tables | {"cable_sections", "cable_elements"} and all(rows.values())
