"""Hand-derived cases for the parsing and decision rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pkgledger.operators import builds as B
from pkgledger.operators import catalog as C
from pkgledger.operators import drift as DR
from pkgledger.operators import fleet as FL
from pkgledger.operators import graph as G
from pkgledger.operators import recipes as R
from pkgledger.plans import hosts as PH
from pkgledger.sources.host_dumps import read_built, read_installed
from pkgledger.tables import SCHEMAS

G_URL = "https://github.com/o/r"


def df(spark, table, rows):
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.mark.parametrize("spec,is_aur,base,path,hint", [
    ("Foo", True, "Foo", "PKGBUILD", ""),
    ("foo!bar", True, "foo", "PKGBUILD", "bar"),
    ("http://github.com/o/r", True, "http://github.com/o/r", "PKGBUILD", ""),
    ("git@github.com:o/r.git", True, "git@github.com:o/r.git", "PKGBUILD", ""),
    (G_URL, False, G_URL, "PKGBUILD", ""),
    (G_URL + ".git#", False, G_URL + ".git", "PKGBUILD", ""),
    (G_URL + "#/a/b/", False, G_URL, "a/b/PKGBUILD", ""),
    (G_URL + "#a/v1.0/PKGBUILD", False, G_URL, "a/v1.0/PKGBUILD", ""),
    (G_URL + "#a/PKGBUILD/", False, G_URL, "a/PKGBUILD/PKGBUILD", ""),
    (G_URL + "#myPKGBUILD", False, G_URL, "my/PKGBUILD", ""),
    (G_URL + "#a!x!y", False, G_URL, "a!x/PKGBUILD", "x!y"),
    (G_URL + "!x#a", False, G_URL, "PKGBUILD", "x#a"),
    (G_URL + "#a!", False, G_URL, "a/PKGBUILD", ""),
])
def test_request_syntax(spark, spec, is_aur, base, path, hint):
    req = df(spark, "requests", [{"catalog_id": 1, "seq": 1, "spec": spec}])
    r = R.normalize_requests(req).first()
    assert (r.is_aur, r.base, r.pkgbuild_path, r.name_hint) == (is_aur, base, path, hint)


@pytest.mark.parametrize("text,value", [
    ("pkgname=foo", "foo"),
    ("_pkgname=foo", ""),
    ("# pkgname=foo", ""),
    ("pkgname=", ""),
    ('pkgname="foo"', '"foo"'),
    ("pkgname=foo # c", "foo "),
    ("pkgname=(a b)", "(a b)"),
    ("_pkgname=a; pkgname=b", "a; pkgname=b"),
    ("pkgname=a\npkgname=b", "a\nb"),
    ("pkgname=$_p", "$_p"),
    ("pkgname=foo\r\n", "foo\r"),
])
def test_recipe_variable(spark, text, value):
    tf = df(spark, "tree_files", [{"git_url": "u", "rev": "r", "path": "PKGBUILD", "content": text}])
    got = {r.var: r.value for r in R.extract_recipe_vars(tf).collect()}
    assert got["pkgname"] == value


def _version_case(spark, recipe, built, probes=()):
    entries = spark.createDataFrame([(1, "foo", "u", "PKGBUILD", "lock")],
                                    "catalog_id long, name string, git_url string, pkgbuild_path string, locked_rev string")
    tf = df(spark, "tree_files", [{"git_url": "u", "rev": "lock", "path": "PKGBUILD", "content": recipe}])
    vp = df(spark, "version_probes", [{"catalog_id": 1, "name": "foo", "version": v} for v in probes])
    versions = R.recipe_versions(entries, tf, vp)
    hosts = df(spark, "hosts", [{"host_id": 10, "catalog_id": 1, "repo_name": "custom"}])
    b = spark.createDataFrame([(10, "foo", v) for v in ([built] if built else [])], "host_id long, name string, version string")
    return DR.stale_builds(hosts, versions, b).first()


@pytest.mark.parametrize("recipe,built,target,state", [
    ("pkgver=1.0\npkgrel=1\n", "1.0-1", "1.0-1", "current"),
    ("epoch=2\npkgver='1.0'\npkgrel=1\n", "1.0-1", "2:1.0-1", "stale"),
    ("epoch=0\npkgver=1.0\npkgrel=1\n", "1.0-1", "0:1.0-1", "stale"),
    ("pkgver=1.0\npkgrel=1\n", "2.0-1", "1.0-1", "stale"),
    ("pkgver=1.0\npkgrel=1\n", None, "1.0-1", "not_built"),
    ("pkgver=$_v\npkgrel=1\n", "1.0-1", None, "unknown"),
    ("  pkgver=9\npkgver=\"1.0\" # note\npkgrel=1\r\n", "1.0-1", "1.0-1", "current"),
])
def test_versions_and_state(spark, recipe, built, target, state):
    r = _version_case(spark, recipe, built)
    assert (r.target_version, r.state) == (target, state)


def test_computed_version_uses_probe(spark):
    r = _version_case(spark, "pkgver=$(date)\npkgrel=1\n", "7-1", probes=["7-1"])
    assert (r.target_version, r.state) == ("7-1", "current")


def test_status_report_labels(spark):
    hosts = df(spark, "hosts", [{"host_id": 1, "catalog_id": 5, "repo_name": "custom"},
                                {"host_id": 2, "catalog_id": None, "repo_name": "custom"}])
    entries = spark.createDataFrame([
        (5, "foo", "https://aur.archlinux.org/foo.git", "PKGBUILD", "a"),
        (5, "bar", "https://github.com/o/r.git", "PKGBUILD", "a"),
        (5, "baz", "ssh://example.org/x.git", "PKGBUILD", "a")],
        "catalog_id long, name string, git_url string, pkgbuild_path string, locked_rev string")
    built = spark.createDataFrame([(1, "foo", "1.0-2"), (1, "bar", "2-1"), (1, "other", "1-1")],
                                  "host_id long, name string, version string")
    inst = spark.createDataFrame([(1, "foo", "1.0-1"), (1, "baz", "3-1"), (1, "other", "1-1")],
                                 "host_id long, name string, version string")
    got = {r.name: (r.origin, r.built_version, r.installed_version)
           for r in FL.status_report(hosts, entries, built, inst).collect()}
    assert got == {"foo": ("AUR", "1.0-2", "1.0-1"), "bar": ("Github (o/r)", "2-1", "Not installed"),
                   "baz": ("Git (ssh://example.org/x.git)", "Not built", "3-1")}


def test_host_dump_parsing(spark):
    hosts = df(spark, "hosts", [{"host_id": 1, "repo_name": "custom"}])
    dumps = df(spark, "host_dumps", [
        {"host_id": 1, "source": "sync", "line": "custom foo 1.0-1 [installed]"},
        {"host_id": 1, "source": "sync", "line": "custom foo 1.0-2\r"},
        {"host_id": 1, "source": "sync", "line": "extra bar 2-1"},
        {"host_id": 1, "source": "sync", "line": "warning: something"},
        {"host_id": 2, "source": "sync", "line": "custom lost 1-1"},
        {"host_id": 1, "source": "local", "line": "  foo 1.0-1  "},
        {"host_id": 1, "source": "local", "line": ""},
        {"host_id": 2, "source": "local", "line": "zed 3-1 extra"},
    ])
    assert sorted(tuple(r) for r in read_built(hosts, dumps).collect()) == [(1, "foo", "1.0-2")]
    assert sorted(tuple(r) for r in read_installed(dumps).collect()) == [(1, "foo", "1.0-1"), (2, "zed", "3-1")]


@pytest.mark.parametrize("stored,match", [
    ("foo-1.0-1-x86_64.pkg.tar.zst", "exact"),
    ("foo-1:2.0-3-x86_64.pkg.tar.zst", "exact"),
    ("foo-bar-1.0-1-x86_64.pkg.tar.zst", "glob_only"),
    ("foo-1.0-1-any.pkg.tar.zst", None),
    ("foo-1.0-1-x86_64.pkg.tar.zst.sig", None),
])
def test_artifact_matching(spark, stored, match):
    outs = spark.createDataFrame([(1, "foo", "foo-1.0-1-x86_64.pkg.tar.zst")], "host_id long, name string, output string")
    files = spark.createDataFrame([(1, stored)], "host_id long, file_name string")
    got = [r.match for r in B.match_artifacts(outs, files).collect()]
    assert got == ([match] if match else [])


def test_recipe_folder_limits_changes(spark):
    entries = spark.createDataFrame([(1, "a", "u", "a/PKGBUILD", "l"), (1, "root", "v", "PKGBUILD", "l")],
                                    "catalog_id long, name string, git_url string, pkgbuild_path string, locked_rev string")
    heads = df(spark, "repo_heads", [{"git_url": "u", "head_rev": "h"}, {"git_url": "v", "head_rev": "h"}])
    tf = df(spark, "tree_files", [
        {"git_url": "u", "rev": "l", "path": "a/PKGBUILD", "content": "x"},
        {"git_url": "u", "rev": "h", "path": "a/PKGBUILD", "content": "x"},
        {"git_url": "u", "rev": "l", "path": "a-b/x", "content": "1"},
        {"git_url": "u", "rev": "h", "path": "a-b/x", "content": "2"},
        {"git_url": "v", "rev": "l", "path": "PKGBUILD", "content": "x"},
        {"git_url": "v", "rev": "h", "path": "PKGBUILD", "content": "x"},
        {"git_url": "v", "rev": "l", "path": "README.md", "content": "1"},
        {"git_url": "v", "rev": "h", "path": "README.md", "content": "2"},
    ])
    got = sorted(tuple(r) for r in DR.upstream_changes(entries, heads, tf).collect())
    assert got == [(1, "root", "README.md", "modified")]


def test_vcs_update_after_declined_recipe_change(spark):
    stale = spark.createDataFrame([(10, 1, "foo-git", "stale")], "host_id long, catalog_id long, name string, state string")
    updates = spark.createDataFrame([(1, "foo-git", "lock", "head", False, True)],
                                    "catalog_id long, name string, locked_rev string, head_rev string, "
                                    "recipe_ok boolean, vcs_ok boolean")
    r = PH.plan_update(stale, updates).first()
    assert (r.outcome, r.new_rev) == ("vcs_updated", "lock")


def _runs(spark, rows):
    base = dt.datetime(2026, 1, 1)
    out = []
    for i, (host, name, code) in enumerate(rows):
        out.append({"run_id": i + 1, "host_id": host, "name": name, "started_at": base + dt.timedelta(hours=i),
                    "finished_at": base + dt.timedelta(hours=i, minutes=5), "exit_code": code, "log": "",
                    "package_files": []})
    return df(spark, "build_runs", out)


def test_build_gate_and_upgrade(spark):
    plan = spark.createDataFrame([(1, "a", "skip"), (1, "b", "build"), (2, "a", "build"), (2, "b", "build")],
                                 "host_id long, name string, action string")
    runs = _runs(spark, [(1, "b", 0), (2, "a", 0), (2, "b", 1)])
    gate = {r.host_id: (r.verdict, r.may_install) for r in PH.build_gate(plan, runs).collect()}
    assert gate == {1: ("all_built", True), 2: ("partial", False)}
    upd = spark.createDataFrame([(2, "a", "recipe_updated"), (2, "b", "vcs_updated"), (2, "c", "no_change")],
                                "host_id long, name string, outcome string")
    got = {r.name: (r.outcome, r.host_failed) for r in PH.upgrade_plan(upd, runs).collect()}
    assert got == {"a": ("installed", True), "b": ("build_failed", True), "c": ("not_updated", True)}


def test_remove_unmanaged_installed_package(spark):
    hosts = df(spark, "hosts", [{"host_id": 1, "catalog_id": 5}])
    empty = "catalog_id long, name string, git_url string, pkgbuild_path string, locked_rev string"
    targets = spark.createDataFrame([(5, "foo")], "catalog_id long, name string")
    built = spark.createDataFrame([], "host_id long, name string, version string")
    inst = spark.createDataFrame([(1, "foo", "1-1")], "host_id long, name string, version string")
    matches = spark.createDataFrame([], "host_id long, name string, file_name string, match string")
    r = PH.remove_plan(hosts, spark.createDataFrame([], empty), targets, built, inst, matches).first()
    assert (r.outcome, r.uninstall, r.files) == ("not_present", True, [])


def test_removal_cascade_cycle(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a")], "name string, depends_on string")
    inst = spark.createDataFrame([(1, "a", "1"), (1, "b", "1")], "host_id long, name string, version string")
    targets = spark.createDataFrame([(1, "a")], "host_id long, name string")
    got = sorted(tuple(r) for r in G.removal_cascade(targets, edges, inst).collect())
    assert got == [(1, "a", 0), (1, "b", 1)]


def test_closure_cycles_and_levels(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "b"), ("d", "d"), ("e", "a")],
                                  "name string, depends_on string")
    closure = G.dependency_closure(edges)
    got = {(r.name, r.depends_on): r.depth for r in closure.collect()}
    assert got[("a", "c")] == 2 and got[("b", "b")] == 2 and got[("d", "d")] == 1 and got[("e", "c")] == 3
    cyc = sorted(tuple(r) for r in G.dependency_cycles(closure).collect())
    assert cyc == [("b", "b", 2), ("c", "b", 2), ("d", "d", 1)]
    entries = spark.createDataFrame([(1, n, "u", "PKGBUILD", "l") for n in "abcdex"],
                                    "catalog_id long, name string, git_url string, pkgbuild_path string, locked_rev string")
    lv = {r.name: r.level for r in G.build_levels(entries, edges).collect()}
    assert lv == {"a": None, "b": None, "c": None, "d": 0, "e": None, "x": 0}


def test_keyring_last_operation_wins(spark):
    log = df(spark, "change_log", [
        {"catalog_id": 1, "seq": 3, "ts": dt.datetime(2026, 1, 3), "action": "key_delete", "fingerprint": "K1"},
        {"catalog_id": 1, "seq": 1, "ts": dt.datetime(2026, 1, 1), "action": "key_import", "fingerprint": "K1", "armored": "x"},
        {"catalog_id": 1, "seq": 2, "ts": dt.datetime(2026, 1, 2), "action": "key_import", "fingerprint": "K2", "armored": "y"},
        {"catalog_id": 1, "seq": 2, "ts": dt.datetime(2026, 1, 2), "action": "key_import", "fingerprint": "K2", "armored": "y"},
    ])
    assert sorted(tuple(r) for r in C.merge_keyring(log).collect()) == [(1, "K2", "y", 2)]


def test_remove_beats_late_add_in_replay(spark):
    log = df(spark, "change_log", [
        {"catalog_id": 1, "seq": 2, "ts": dt.datetime(2026, 1, 2), "action": "remove", "name": "foo"},
        {"catalog_id": 1, "seq": 1, "ts": dt.datetime(2026, 1, 3), "action": "add", "name": "foo", "rev": "r"},
    ])
    assert C.catalog_as_of(log).count() == 0


def test_select_targets_needs_exactly_one_mode(spark):
    hosts = df(spark, "hosts", [{"host_id": 1, "catalog_id": 5}])
    entries = spark.createDataFrame([], "catalog_id long, name string, git_url string, pkgbuild_path string, locked_rev string")
    with pytest.raises(ValueError):
        FL.select_targets(hosts, entries, all=False, names=None)
    names = spark.createDataFrame([(1, "b"), (1, "B"), (1, "a")], "host_id long, name string")
    with pytest.raises(ValueError):
        FL.select_targets(hosts, entries, all=True, names=names)
    got = [(r.seq, r.name, r.known) for r in FL.select_targets(hosts, entries, all=False, names=names).orderBy("seq").collect()]
    assert got == [(1, "B", False), (2, "a", False), (3, "b", False)]


def test_positions_match_row_number(spark):
    from pyspark.sql import Window

    from pkgledger.operators.ordering import positions
    d = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("k"))
    got = positions(d, ["g"], ["k"]).select("g", "k", "seq")
    want = d.select("g", "k", F.row_number().over(Window.partitionBy("g").orderBy("k")).cast("long").alias("seq"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_shadowed_packages(spark):
    hosts = df(spark, "hosts", [{"host_id": 1, "repo_name": "custom"}, {"host_id": 2, "repo_name": "fleet"}])
    dumps = df(spark, "host_dumps", [
        {"host_id": 1, "source": "sync", "line": "custom foo 1.0-1"},
        {"host_id": 1, "source": "sync", "line": "extra foo 1.1-1 [installed]"},
        {"host_id": 1, "source": "sync", "line": "extra bar 2-1"},
        {"host_id": 2, "source": "sync", "line": "fleet bar 2-2"},
        {"host_id": 2, "source": "sync", "line": "error: could not open"},
    ])
    from pkgledger.operators.reports import shadowed_packages
    assert sorted(tuple(r) for r in shadowed_packages(hosts, dumps).collect()) == [(1, "foo", "1.0-1", "extra", "1.1-1")]


def test_build_time_estimate(spark):
    from pkgledger.operators.reports import build_time_estimate
    plan = spark.createDataFrame([(1, "a", "build"), (1, "b", "build"), (1, "c", "skip"), (2, "z", "build")],
                                 "host_id long, name string, action string")
    durations = spark.createDataFrame([("a", 3, 10.0, 20.0, 30.0), ("b", 5, 5.0, 6.0, 7.0), ("c", 1, 1.0, 1.0, 1.0)],
                                      "name string, n_runs long, p50 double, p90 double, p99 double")
    got = sorted(tuple(r) for r in build_time_estimate(plan, durations).collect())
    assert got == [(1, 2, 0, 15.0, 26.0), (2, 1, 1, 0.0, 0.0)]


def test_replay_by_commit_number(spark):
    log = df(spark, "change_log", [
        {"catalog_id": 1, "seq": 1, "ts": dt.datetime(2026, 1, 1), "action": "add", "name": "foo", "rev": "a"},
        {"catalog_id": 1, "seq": 2, "ts": dt.datetime(2026, 1, 2), "action": "update", "name": "foo", "rev": "b"},
        {"catalog_id": 1, "seq": 3, "ts": dt.datetime(2026, 1, 3), "action": "remove", "name": "foo"},
    ])
    assert [r.locked_rev for r in C.catalog_as_of(log, seq=1).collect()] == ["a"]
    assert [r.locked_rev for r in C.catalog_as_of(log, seq=2).collect()] == ["b"]
    assert C.catalog_as_of(log, seq=3).count() == 0
    assert [r.locked_rev for r in C.catalog_as_of(log, as_of="2026-01-02 12:00:00").collect()] == ["b"]


def test_validation_report_beside_snapshot(spark, data_root, scratch):
    import os

    from pkgledger import jobs
    d = os.path.join(data_root, "odd")
    jobs.write_snapshot(spark, d, target=scratch)
    report = jobs.validate_catalog(spark, d, snapshot_dir=scratch)
    assert report.count() == spark.read.parquet(f"{scratch}/validation").count() > 0
