"""File readers and writers: exact round trips on files built here, and refusal to overwrite."""

from __future__ import annotations

import os
import sqlite3
import urllib.parse

import pytest
from pyspark.sql import functions as F

from pkgledger import jobs
from pkgledger.sources import exports as EXP
from pkgledger.sources import files as SF
from pkgledger.sources import snapshots as SNAP
from pkgledger.tables import Tables
from tests.compare import rows_of


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_catalog_files_round_trip(spark, scratch):
    rows = {7: [("foo", "https://aur.archlinux.org/foo.git", "PKGBUILD"), ("Bär baz ", "ssh://x/y.git", "a/PKGBUILD")],
            12: [("q", "https://github.com/o/r.git", "q/PKGBUILD")]}
    for cid, pk in rows.items():
        folder = os.path.join(_local(scratch), f"catalog_id={cid}")
        os.makedirs(folder)
        con = sqlite3.connect(os.path.join(folder, "catalog.db"))
        con.execute("CREATE TABLE packages (name TEXT NOT NULL PRIMARY KEY, git_url TEXT NOT NULL, "
                    "pkgbuild_path TEXT NOT NULL)")
        con.executemany("INSERT INTO packages VALUES (?, ?, ?)", pk)
        con.commit()
        con.close()
    got = sorted(tuple(r) for r in SF.read_catalog_files(spark, scratch).collect())
    assert got == sorted((cid, *r) for cid, pk in rows.items() for r in pk)


def test_lock_dumps(spark, scratch):
    folder = os.path.join(_local(scratch), "catalog_id=3")
    os.makedirs(folder)
    with open(os.path.join(folder, "status.txt"), "w") as fh:
        fh.write("+3f2a9c foo (heads/master)\n 77aa bar\n-0b0b baz (v1)\nUcafe qux\n\n")
    got = sorted(tuple(r) for r in SF.read_locks(spark, scratch).collect())
    assert got == [(3, "bar", "77aa"), (3, "baz", "0b0b"), (3, "foo", "3f2a9c"), (3, "qux", "cafe")]


def test_tree_export_round_trip(spark, scratch):
    files = [
        ("https://github.com/o/r.git", "abc", "pkgs/x/PKGBUILD", "pkgname=x\r\npkgver=1\n"),
        ("https://github.com/o/r.git", "abc", ".SRCINFO", "pkgbase = x\n"),
        ("ssh://h/p q.git", "def", "_private/notes.md", "naïve ünïcode\n"),
        ("ssh://h/p q.git", "def", "PKGBUILD", ""),
    ]
    for url, rev, path, content in files:
        full = os.path.join(_local(scratch), urllib.parse.quote(url, safe=""), rev, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(content.encode("utf-8"))
    got = sorted(tuple(r) for r in SF.read_trees(spark, scratch).collect())
    assert got == sorted(files)


def test_snapshot_refuses_existing_target(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    first = jobs.write_snapshot(spark, d, target=scratch)
    assert first.count() > 0
    with pytest.raises(FileExistsError):
        jobs.write_snapshot(spark, d, target=scratch)
    history = SNAP.read_snapshot_history(spark, scratch)
    assert history.count() == history.distinct().count()


def test_store_refuses_existing_target(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    jobs.init_catalog_store(spark, d, store_dir=scratch).collect()
    with pytest.raises(FileExistsError):
        jobs.init_catalog_store(spark, d, store_dir=scratch)


def test_host_plans_replace_only_hosts_in_run(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from pkgledger.sources.exports import export_host_plans
    plans = spark.createDataFrame([(1, "a", "build", "build"), (2, "b", "install", "install")],
                                  "host_id long, name string, plan string, action string")
    export_host_plans(spark, plans, scratch).collect()
    again = spark.createDataFrame([(1, "c", "remove", "drop")], "host_id long, name string, plan string, action string")
    export_host_plans(spark, again, scratch).collect()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/plans").select("host_id", "name").collect())
    assert got == [(1, "c"), (2, "b")]
    manifest = {r.host_id: r.n_rows for r in spark.read.parquet(f"{scratch}/manifest").select("host_id", "n_rows").collect()}
    assert manifest == {1: 1, 2: 1}
    assert spark.read.parquet(f"{scratch}/plans").where(F.col("host_id") == 2).count() == 1


def test_host_folders_are_shared_out_among_tasks(spark, scratch):
    from pkgledger.sources.exports import export_host_plans
    plans = spark.range(500).selectExpr("id % 250 AS host_id", "string(id) AS name", "'build' AS plan", "'build' AS action")
    export_host_plans(spark, plans, scratch)
    for part in ("plans", "manifest"):
        files = spark.read.parquet(f"{scratch}/{part}").select("host_id", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")).distinct()
        assert files.count() == 250
        assert files.select("task").distinct().count() == 3


def test_host_plans_clear_finished_plans(spark, scratch):
    from pkgledger.sources.exports import export_host_plans
    schema = "host_id long, name string, plan string, action string"
    export_host_plans(spark, spark.createDataFrame([(1, "a", "build", "build"), (2, "b", "install", "install"), (3, "c", "build", "build")], schema), scratch)
    again = spark.createDataFrame([(2, "d", "remove", "drop")], schema)
    rows = export_host_plans(spark, again, scratch, spark.createDataFrame([(1,), (2,)], "host_id long")).collect()
    assert [tuple(r) for r in rows] == [(2, "d", "remove", "drop")]
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/plans").select("host_id", "name").collect())
    assert got == [(1, None), (2, "d"), (3, "c")]
    manifest = {r.host_id: r.n_rows for r in spark.read.parquet(f"{scratch}/manifest").select("host_id", "n_rows").collect()}
    assert manifest == {1: 0, 2: 1, 3: 1}


def test_registry_takes_only_strings_from_whole_replies(spark):
    from pkgledger.sources.registry import read_registry
    reply = '{"results":[{"PackageBase":%s},{"PackageBase":"later"}]}'
    odd = [reply % v for v in ("123", "true", '{"a":1}', "null", '""', "'base'")]
    odd += [None, "", "[]", "1", '{"results":[]}', '{"results":7}', reply % '"base"' + " more", reply % '"base"' + ",{}", (reply % '"base"')[:-3]]
    rows = [(str(k), r, "t") for k, r in enumerate(odd)] + [("good", reply % '"base"', "t")]
    got = read_registry(spark.createDataFrame(rows, "name string, response string, fetched_at string")).collect()
    assert [tuple(r) for r in got] == [("good", "base", "t")]


def test_runs_upsert_is_idempotent(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    first = sorted(tuple(r) for r in jobs.ingest_build_runs(spark, d, runs_dir=scratch).collect())
    second = sorted(tuple(r) for r in jobs.ingest_build_runs(spark, d, runs_dir=scratch).collect())
    assert first == second


def test_dump_files_parse_like_the_table(spark, scratch):
    from pkgledger.sources.host_dumps import read_built, read_dump_files, read_installed
    folder = os.path.join(_local(scratch), "host_id=4")
    os.makedirs(folder)
    with open(os.path.join(folder, "sync.txt"), "w") as fh:
        fh.write("custom foo 1.0-1 [installed]\nextra bar 2-1\nwarning: stale db\n")
    with open(os.path.join(folder, "local.txt"), "w") as fh:
        fh.write("foo 1.0-1\r\n\nbar 2-1\n")
    dumps = read_dump_files(spark, scratch)
    hosts = spark.createDataFrame([(4, "h", 1, "custom", "x86_64")], "host_id long, hostname string, catalog_id long, "
                                  "repo_name string, arch string")
    assert sorted(tuple(r) for r in read_built(hosts, dumps).collect()) == [(4, "foo", "1.0-1")]
    assert sorted(tuple(r) for r in read_installed(dumps).collect()) == [(4, "bar", "2-1"), (4, "foo", "1.0-1")]


def test_add_and_update_record_their_changes(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from pkgledger.tables import read_table
    d = os.path.join(data_root, "sf0.01")
    log = read_table(spark, d, "change_log")
    last = {r.catalog_id: r.m for r in log.groupBy("catalog_id").agg(F.max("seq").alias("m")).collect()}

    plan = jobs.add_packages(spark, d, snapshot_dir=f"{scratch}/add")
    added = {(r.catalog_id, r.name): r.rev for r in plan.where(F.col("outcome") == "added").collect()}
    cat = {(r.catalog_id, r.name): r.locked_rev for r in SNAP.read_catalog(spark, f"{scratch}/add/packages").collect()}
    assert all(cat[k] == v for k, v in added.items())
    hist = SNAP.read_snapshot_history(spark, f"{scratch}/add")
    new = [r for r in hist.collect() if r.seq > last.get(r.catalog_id, 0)]
    assert sorted((r.catalog_id, r.name) for r in new) == sorted(added)
    assert all(r.action == "add" for r in new)

    upd = jobs.update_packages(spark, d, snapshot_dir=f"{scratch}/update")
    moved = {(r.catalog_id, r.name): r.new_rev for r in upd.where(F.col("outcome") == "recipe_updated").collect()}
    cat = {(r.catalog_id, r.name): r.locked_rev for r in SNAP.read_catalog(spark, f"{scratch}/update/packages").collect()}
    assert all(cat[k] == v for k, v in moved.items())
    rows = [r for r in SNAP.read_snapshot_history(spark, f"{scratch}/update").collect() if r.seq > last.get(r.catalog_id, 0)]
    assert sorted((r.catalog_id, r.name) for r in rows) == sorted(moved)
    assert len({(r.catalog_id, r.seq) for r in rows}) == len(rows)


def test_reports_in_several_deliveries_give_the_runs_of_one(spark, data_root, scratch):
    runs = Tables(spark, f"{data_root}/odd").build_runs.dropDuplicates()
    part = F.abs(F.hash("run_id", "finished_at", "log")) % 3
    for k in (2, 0, 1, 0):
        EXP.upsert_runs(spark, runs.where(part == k), f"{scratch}/parts")
    whole = EXP.upsert_runs(spark, runs, f"{scratch}/whole")
    want = rows_of(whole)
    assert rows_of(EXP.read_runs(spark, f"{scratch}/parts")) == want
    assert max(n for *_, n in want) > 1


def test_a_delivery_writes_only_what_is_new(spark, scratch):
    at = "TIMESTAMP_NTZ'2026-01-01'"
    fields = f"7L AS host_id, 'p' AS name, {at} AS started_at, array('p.zst') AS package_files"
    early = spark.sql(f"SELECT 1L AS run_id, {fields}, CAST(NULL AS TIMESTAMP_NTZ) AS finished_at, CAST(NULL AS INT) AS exit_code, 'long text' AS log")
    longer = early.withColumn("log", F.lit("a longer text")).withColumn("name", F.lit("q"))
    done = early.withColumns({"finished_at": F.expr(at), "exit_code": F.lit(3), "log": F.lit("x")})
    found = []
    for rows in (longer, early, early.union(early), done, longer):
        run = EXP.upsert_runs(spark, rows, scratch).first()
        found.append((run.name, run.status, run.exit_code, run.n_reports))
    assert found == [("q", "running", None, 1), ("q", "running", None, 2), ("q", "running", None, 3), ("p", "finished", 3, 4), ("p", "finished", 3, 4)]
    written = [spark.read.parquet(f"{scratch}/changes={k}").count() for k in range(5)]
    assert written == [1, 1, 1, 1, 0]
