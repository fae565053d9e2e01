"""Laws of the loading operators: keyed upserts, batches, samples, ids, tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logloom import fs
from logloom.operators import inventory
from logloom.sinks import keyed, tables


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_latest_version_wins_even_with_null_values(spark):
    df = spark.createDataFrame([("k", 1, "x"), ("k", 2, None), ("j", 1, "y")], "k string, v int, val string")
    got = {r["k"]: (r["v"], r["val"]) for r in inventory.latest_per_key(df, ["k"], ["v"]).collect()}
    assert got == {"k": (2, None), "j": (1, "y")}


def test_ties_go_to_the_greatest_other_columns(spark):
    df = spark.createDataFrame([("k", 1, None, "z"), ("k", 1, "a", None), ("k", 1, "a", "b")], "k string, v int, p string, q string")
    row = inventory.latest_per_key(df, ["k"], ["v"]).first()
    assert (row["p"], row["q"]) == ("a", "b")


def _rows(spark, data):
    import datetime as dt

    return spark.createDataFrame(
        [(p, c, v, dt.datetime(2016, 1, t)) for p, c, v, t in data], "part string, clus string, val string, ts timestamp"
    )


def test_upsert_replaces_adds_and_is_idempotent(spark):
    path = os.path.join(_tmp(), "target")
    keyed.reload(_rows(spark, [("p1", "10", "old", 1), ("p1", "2", "keep", 1), ("p2", "1", "other", 1)]), path, "part", ["clus"], "ts")
    batch = _rows(spark, [("p1", "10", "new", 2), ("p3", "5", "added", 2)])
    keyed.upsert(batch, path, "part", ["clus"], "ts")
    first = sorted(tuple(r) for r in keyed.read(spark, path, ["part", "clus", "val"]).collect())
    keyed.upsert(batch, path, "part", ["clus"], "ts")
    second = sorted(tuple(r) for r in keyed.read(spark, path, ["part", "clus", "val"]).collect())
    assert first == second == [("p1", "10", "new"), ("p1", "2", "keep"), ("p2", "1", "other"), ("p3", "5", "added")]


def test_rows_are_ordered_by_clustering_key_as_text(spark):
    path = os.path.join(_tmp(), "target")
    keyed.reload(_rows(spark, [("p", c, "v", 1) for c in ["2", "10", "1", "03"]]), path, "part", ["clus"], "ts")
    files = sorted(f for f, _, _ in fs.list_files(spark, path, ".parquet"))
    order = [r["clus"] for f in files for r in spark.read.parquet(f).collect()]
    assert order == ["03", "1", "10", "2"]


def test_batches_are_disjoint_complete_and_sized(spark):
    df = spark.range(20000).withColumn("payload", F.col("id") % 7)
    out = inventory.assign_batches(df, 5000, 20000, seed=7, id_cols=[F.col("id")])
    counts = {r["batch"]: r["count"] for r in out.groupBy("batch").count().collect()}
    assert set(counts) == {0, 1, 2, 3}
    assert sum(counts.values()) == 20000
    for b in (0, 1, 2):
        assert abs(counts[b] - 5000) <= 4 * 5000**0.5
    again = inventory.assign_batches(df, 5000, 20000, seed=7, id_cols=[F.col("id")])
    assert out.exceptAll(again).count() == 0


def test_sample_size_and_repeatability(spark):
    df = spark.range(50000)
    s1 = inventory.sample_rows(df, 1000, 50000, seed=3, id_cols=[F.col("id")])
    s2 = inventory.sample_rows(df.repartition(7), 1000, 50000, seed=3, id_cols=[F.col("id")])
    n = s1.count()
    assert abs(n - 1000) <= 4 * 1000**0.5
    assert sorted(r[0] for r in s1.collect()) == sorted(r[0] for r in s2.collect())
    assert inventory.sample_rows(df, 0, 50000, 3, [F.col("id")]).count() == 50000


def test_update_and_compact_bucketed_table(spark):
    name = "t_bucketed_test"
    path = os.path.join(_tmp(), name)
    df = spark.createDataFrame([(f"ip{i}", ["x", "y", "z"][i % 3]) for i in range(60)], "client_ip string, domain string")
    tables.save_bucketed(df.limit(10), name, path, 2, ["domain"])
    for i in range(1, 6):
        tables.append_rows(df.where(F.col("client_ip").isin([f"ip{j}" for j in range(i * 10, i * 10 + 10)])), name)
    before = len(fs.list_files(spark, tables.location(spark, name)))
    tables.compact_table(spark, name)
    after = len(fs.list_files(spark, tables.location(spark, name)))
    assert after < before and after <= 2
    assert sorted(spark.table(name).collect()) == sorted(df.collect())
    tables.update_where(spark, name, F.col("domain") == "x", {"domain": F.lit("w")})
    got = spark.table(name)
    assert got.count() == 60 and got.where("domain = 'x'").count() == 0 and got.where("domain = 'w'").count() == 20
    assert tables.bucket_spec(spark, name) == (2, ["domain"])


def test_files_loaded_into_a_partition_add_up(spark, odd):
    from pyspark.sql import functions as F

    from logloom.plans import visits

    names = [r[0] for r in visits.load_visit_table(spark, odd).groupBy("file_name").count().orderBy(F.desc("count")).limit(2).collect()]
    partition = "www.loads.example"
    sizes = [visits.load_visit_partition(spark, odd, name, partition).count() for name in names]
    wanted = [visits.load_visit_table(spark, odd).where(F.col("file_name") == name).count() for name in names]
    assert sizes == [wanted[0], sum(wanted)] and all(wanted)
    # A file that was loaded before is skipped.
    assert visits.load_visit_partition(spark, odd, names[0], partition).count() == sum(wanted)


def _failing(df, column):
    """The same rows, except that computing the last one stops the job."""
    return df.withColumn(column, F.when(F.col(column) == "bad", F.raise_error(F.lit("made up for the test"))).otherwise(F.col(column)))


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_a_failed_load_leaves_the_old_rows(spark, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        path = os.path.join(_tmp(), "target")
        keyed.reload(_rows(spark, [("p", "1", "old", 1)]), path, "part", ["clus"], "ts")
        bad = _failing(_rows(spark, [("p", "1", "new", 2), ("q", "2", "bad", 2)]), "val")
        for load in (keyed.reload, keyed.upsert):
            with pytest.raises(Exception, match="made up"):
                load(bad, path, "part", ["clus"], "ts")
            assert [r["val"] for r in keyed.read(spark, path).collect()] == ["old"]
        keyed.reload(_rows(spark, [("p", "1", "new", 2)]), path, "part", ["clus"], "ts")
        assert [r["val"] for r in keyed.read(spark, path).collect()] == ["new"]

        name = f"t_failing_{adaptive}"
        df = spark.createDataFrame([("a", "x"), ("bad", "y")], "client_ip string, domain string")
        tables.save_bucketed(df, name, os.path.join(_tmp(), name), 2, ["domain"])
        with pytest.raises(Exception, match="made up"):
            stop = F.when(F.col("client_ip") == "bad", F.raise_error(F.lit("made up for the test")).cast("string"))
            tables.update_where(spark, name, F.lit(True), {"client_ip": stop})
        assert sorted(map(tuple, spark.table(name).collect())) == [("a", "x"), ("bad", "y")]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_a_batch_with_some_columns_leaves_the_others(spark):
    path = os.path.join(_tmp(), "target")
    stored = _rows(spark, [("p", "1", "a", 1), ("p", "2", "b", 1), ("q", "1", "c", 1)]).withColumn("note", F.concat(F.lit("note "), "val"))
    keyed.reload(stored, path, "part", ["clus"], "ts")
    batch = _rows(spark, [("p", "1", "older", 2), ("p", "1", None, 3), ("p", "9", "new", 2)])
    for _ in range(2):
        keyed.upsert(batch, path, "part", ["clus"], "ts")
        got = {(r["part"], r["clus"]): (r["val"], r["note"]) for r in keyed.read(spark, path).collect()}
        assert got == {("p", "1"): (None, "note a"), ("p", "2"): ("b", "note b"), ("q", "1"): ("c", "note c"), ("p", "9"): ("new", None)}


def test_an_empty_target_can_be_read_and_filled(spark):
    path = os.path.join(_tmp(), "target")
    keyed.reload(_rows(spark, []), path, "part", ["clus"], "ts")
    assert keyed.read(spark, path).count() == 0
    keyed.upsert(_rows(spark, [("p", "1", "a", 1)]), path, "part", ["clus"], "ts")
    assert [tuple(r) for r in keyed.read(spark, path, ["part", "clus", "val"]).collect()] == [("p", "1", "a")]


def test_the_warehouse_report_loads_into_the_keyed_target(spark, odd):
    from logloom.plans import inventory as plans
    from logloom.plans import warehouse

    report = warehouse.build_occupancy_report(spark, odd)
    path = os.path.join(_tmp(), "target")
    plans.reload_occupancy_into(spark, report, path)
    keys = report.dropna(subset=plans.OCCUPANCY_KEY).select(*plans.OCCUPANCY_KEY).distinct().count()
    assert keyed.read(spark, path).count() == keys > 0


def test_a_stopped_batched_load_resumes(spark, odd):
    from logloom.plans import inventory as plans

    whole = sorted(map(str, plans.reload_section_occupancy(spark, odd).collect()))
    part = plans.batched_occupancy_load(spark, odd, n=300, max_batches=2, run="stopped").count()
    assert 0 < part < len(whole)
    assert sorted(map(str, plans.batched_occupancy_load(spark, odd, n=300, run="stopped").collect())) == whole


def test_a_batched_load_conforms_its_rows_once_for_all_batches(spark, tmp_path, monkeypatch):
    from logloom.plans import inventory as plans

    columns = [f"concat('v', id % 90) AS {c}" for c in plans.OCCUPANCY_COLUMNS]
    report = spark.range(100).selectExpr(*columns, f"timestamp_seconds(id) AS {plans.OCCUPANCY_VERSION}")
    report.write.parquet(f"{tmp_path}/section_occupancy.parquet")
    conform, calls = plans.inv.conform_occupancy, []
    monkeypatch.setattr(plans.inv, "conform_occupancy", lambda rows: calls.append(1) or conform(rows))
    made = []
    for n in (50, 20):
        calls.clear()
        assert plans.batched_occupancy_load(spark, str(tmp_path), n=n).count() == 90
        made.append(len(calls))
    assert made[0] == made[1]


def test_batches_are_merged_by_one_shuffle(spark, tmp_path):
    from logloom.plans import inventory as plans

    # A section with most rows, a key with many copies, equal times, and NULL in keys and other columns.
    cells = {c: "if(id % 7 = 0, null, concat('v', id % 11))" for c in plans.OCCUPANCY_COLUMNS}
    cells |= {c: "if(id % 3 = 0, 'k', concat('k', id % 50))" for c in plans.OCCUPANCY_KEY} | {"troncon": "if(id % 5 = 0, concat('t', id), 't')"}
    cells["lien"] = "if(id % 13 = 0, null, 'k')"
    report = spark.range(400).selectExpr(*[f"{x} AS {c}" for c, x in cells.items()], f"timestamp_seconds(id % 20) AS {plans.OCCUPANCY_VERSION}")
    report.write.parquet(f"{tmp_path}/section_occupancy.parquet")
    whole = sorted(map(str, plans.reload_section_occupancy(spark, str(tmp_path)).collect()))
    assert 0 < len(whole) < 400
    assert sorted(map(str, plans.batched_occupancy_load(spark, str(tmp_path), n=60).collect())) == whole

    good, _ = plans.conformed_occupancy(report)
    merged = plans.latest_occupancy(keyed.placed(good, plans.PARTITION_KEY, plans.CLUSTERING, 0), keyed.BUCKET)
    laid = merged.sortWithinPartitions(keyed.BUCKET, *plans.OCCUPANCY_KEY)
    plan = laid._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_a_partition_load_that_is_repeated_replaces_its_own_rows(spark, tmp_path):
    from logloom.sinks import files

    path, rows = f"{tmp_path}/table", spark.createDataFrame([(1,), (2,)], "n int")
    for load in ("first", "second", "second"):
        files.load_partition(rows, path, {"site": "a/b=c", "load": load})
    assert sorted((r["n"], r["site"], r["load"]) for r in spark.read.parquet(path).collect()) == [
        (n, "a/b=c", load) for n in (1, 2) for load in ("first", "second")
    ]
