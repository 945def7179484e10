"""Shared builds, merged catalogs, the nightly run, and what is read out of recipes; recipe texts are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pkgledger import jobs
from pkgledger.operators.inventory import recipe_licenses
from pkgledger.operators.tampering import checksums, download_hosts
from pkgledger.sources import exports as EXP
from pkgledger.sources import snapshots as SNAP
from pkgledger.tables import Tables
from tests.compare import rows_of


def read_out(spark, value, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, content string").orderBy("k").select(value.alias("v")).collect()
    return [r.v for r in rows]


def test_licenses_of_a_recipe(spark):
    got = read_out(spark, recipe_licenses(), "license=('MIT')", "license=(old)\nlicense=(\n  'GPL 2' # not 'BSD'\n  \"MIT\" MIT\n  custom:x)\n", " license=(MIT)", "", "license=()")
    assert got == [["MIT"], ["GPL 2", "MIT", "custom:x"], [], [], []]


def test_hosts_and_checksums_of_a_recipe(spark):
    text = "https://User@Example.org:8443/a?b git+ssh://git@h.example.net:x ftp://$host) '://' \"http://example.org\""
    assert [sorted(v) for v in read_out(spark, download_hosts(F.col("content")), text)] == [["$host", "example.org", "h.example.net"]]
    sums = ["a" * 32, "B" * 64, "0" * 128, "1" * 40, "2" * 31, "3" * 129]
    assert read_out(spark, checksums(F.col("content")), " ".join(sums)) == [[s.lower() for s in sums[:3]]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_builds_cover_all_waiting_hosts_evenly(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    place = {r.host_id: (r.catalog_id, r.arch) for r in Tables(spark, data_dir).hosts.collect()}
    waiting = Counter((*place[r.host_id], r.name, r.target_version) for r in jobs.reusable_builds(spark, data_dir).collect()
                      if r.n_donors == 0 and r.target_version is not None)
    plan = jobs.shared_build_plan(spark, data_dir).collect()
    assert {(r.catalog_id, r.arch, r.name, r.target_version): r.n_hosts for r in plan} == waiting and len(plan) == len(waiting)
    work = defaultdict(Counter)
    for r in plan:
        assert place[r.builder_host_id] == (r.catalog_id, r.arch)
        work[r.catalog_id, r.arch][r.builder_host_id] += 1
    for group, built in work.items():
        each = [built[h] for h, p in place.items() if p == group]
        assert max(each) - min(each) <= 1


def test_merged_catalogs_are_a_snapshot(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    merged = jobs.merge_catalogs(spark, data_dir, merged_id=5, snapshot_dir=f"{scratch}/all")
    stored = SNAP.read_catalog(spark, f"{scratch}/all/packages")
    want = merged.where("outcome <> 'conflict'").select(F.lit(5).alias("catalog_id"), "name", "git_url", "pkgbuild_path", "locked_rev")
    assert rows_of(stored) == rows_of(want)
    assert SNAP.read_snapshot_history(spark, f"{scratch}/all").count() == 0
    with pytest.raises(FileExistsError):
        jobs.merge_catalogs(spark, data_dir, snapshot_dir=f"{scratch}/all")
    one = stored.sparkSession.read.parquet(f"{data_dir}/packages.parquet").first().catalog_id
    alone = jobs.merge_catalogs(spark, data_dir, catalogs=[one])
    assert {(r.outcome, r.n_catalogs) for r in alone.collect()} == {("same", 1)}


def test_nightly_run_agrees_with_its_parts_and_repeats(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    first = rows_of(jobs.nightly_fleet_run(spark, data_dir, f"{scratch}/fleet"))
    runs = rows_of(EXP.read_runs(spark, f"{scratch}/fleet/runs"))
    assert rows_of(jobs.nightly_fleet_run(spark, data_dir, f"{scratch}/fleet")) == first
    assert rows_of(EXP.read_runs(spark, f"{scratch}/fleet/runs")) == runs
    t = Tables(spark, data_dir)
    known = {r.host_id for df in (t.hosts, t.host_dumps, t.build_runs) for r in df.select("host_id").distinct().collect()}
    per_host = {r[0]: r[1:] for r in jobs.nightly_fleet_run(spark, data_dir).collect()}
    count = lambda rows: Counter(r.host_id for r in rows)
    bad = Counter()
    for r in jobs.ingest_host_dumps(spark, data_dir).where("kind = 'bad'").collect():
        bad[r.host_id] += r.n
    plans = jobs.export_host_plans(spark, data_dir, f"{scratch}/plans").collect()
    parts = [bad, count(jobs.failure_streaks(spark, data_dir).collect()), *[count(r for r in plans if r.plan == p) for p in ("build", "install", "remove")],
             count(jobs.host_plan_diff(spark, data_dir).collect())]
    assert per_host == {h: tuple(p[h] for p in parts) for h in known}
