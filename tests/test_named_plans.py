"""Plans for named packages, summaries and plans from stored files, against the whole-catalog plans they follow from."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pkgledger import jobs
from pkgledger.operators import catalog as C
from pkgledger.operators import fleet as FL
from pkgledger.sources import host_dumps as HD
from pkgledger.sources import snapshots as SNAP
from pkgledger.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    found = os.path.join(data_root, request.param)
    return found if os.path.isdir(found) else os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)


def by_key(df, *columns):
    return {(r.host_id, r.name): tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


@pytest.fixture(scope="module")
def plans(spark, data_dir):
    t = Tables(spark, data_dir)
    return {
        "build": by_key(jobs.build_plan(spark, data_dir), "action"),
        "update": by_key(jobs.update_packages(spark, data_dir), "outcome"),
        "upgrade": by_key(jobs.upgrade_plan(spark, data_dir), "outcome"),
        "built": by_key(jobs.read_built(spark, data_dir), "version"),
        "installed": by_key(jobs.read_installed(spark, data_dir), "version"),
        "catalog": dict(t.hosts.select("host_id", "catalog_id").collect()),
        "entries": {(r.catalog_id, r.name) for r in C.catalog_entries(t.packages).collect()},
    }


def expected(plans, host, name):
    to, have = plans["built"].get((host, name)), plans["installed"].get((host, name))
    install = "unavailable" if to is None else "install" if have is None else "replace" if to != have else "skip"
    listed = to is not None or (plans["catalog"].get(host), name) in plans["entries"]
    return {"install": install, "remove": "removed" if listed else "not_present",
            **{c: plans[c].get((host, name), "not_found") for c in ("build", "update", "upgrade")}}


def outcomes(df):
    found = defaultdict(dict)
    for r in df.collect():
        assert r.command not in found[r.host_id, r.name]
        found[r.host_id, r.name][r.command] = r.outcome
    return dict(found)


def test_installed_packages(spark, data_dir, plans):
    got = outcomes(jobs.named_package_plans(spark, data_dir))
    keys = {k for k in plans["installed"] if k[0] in plans["catalog"]}
    assert got == {k: expected(plans, *k) for k in keys}


def test_names_do_not_influence_each_other(spark, data_dir, plans):
    """A few names, unknown ones and unknown hosts included, come to the same as among all others."""
    hosts = sorted(plans["catalog"])
    wanted = sorted(plans["build"])[::97] + sorted(plans["installed"])[::89] + [(hosts[0], "no such package"), (-5, "x")]
    wanted += [(h, n) for h in hosts if plans["catalog"][h] is None for n in ("x", next(iter(plans["entries"]))[1])][:4]
    names = spark.createDataFrame(wanted + wanted[:3], "host_id long, name string")
    assert outcomes(jobs.named_package_plans(spark, data_dir, names)) == {k: expected(plans, *k) for k in set(wanted)}
    for job, column in ((jobs.build_plan, "action"), (jobs.update_packages, "outcome"), (jobs.upgrade_plan, "outcome")):
        command = {jobs.build_plan: "build", jobs.update_packages: "update", jobs.upgrade_plan: "upgrade"}[job]
        assert by_key(job(spark, data_dir, names=names), column) == {k: plans[command][k] for k in wanted if k in plans[command]}
    removed = by_key(jobs.remove_plan(spark, data_dir, names=names), "outcome")
    assert removed == {k: expected(plans, *k)["remove"] for k in set(wanted)}


def test_update_of_named_packages_keeps_the_other_locks(spark, data_dir, plans, scratch):
    moved = {k for k, v in plans["update"].items() if v == "recipe_updated"}
    if not moved:
        pytest.skip("no approved recipe change")
    host, name = min(moved)
    jobs.update_packages(spark, data_dir, snapshot_dir=scratch, names=spark.createDataFrame([(host, name)], "host_id long, name string"))
    before = {(r.catalog_id, r.name): r.locked_rev for r in C.catalog_entries(Tables(spark, data_dir).packages).collect()}
    after = {(r.catalog_id, r.name): r.locked_rev for r in SNAP.read_catalog(spark, f"{scratch}/packages").collect()}
    assert {k for k in before if before[k] != after[k]} == {(plans["catalog"][host], name)} and before.keys() == after.keys()


def test_summaries(spark, data_dir, plans):
    want = defaultdict(list)
    for command in ("update", "upgrade"):
        for (host, name), outcome in plans[command].items():
            want[host, command, outcome].append(name)
    for r in jobs.remove_plan(spark, data_dir).collect():
        want[r.host_id, "remove", r.outcome].append(r.name)
    got = {(r.host_id, r.command, r.outcome): (r.n, r.names) for r in jobs.command_summaries(spark, data_dir).collect()}
    assert got == {k: (len(v), sorted(v, key=str.encode)) for k, v in want.items()}


def test_add_and_install(spark, data_dir, plans, scratch):
    rows = jobs.add_and_install(spark, data_dir, snapshot_dir=scratch).collect()
    added = {(r.catalog_id, r.name): r for r in jobs.add_packages(spark, data_dir, any_host=True).where("outcome = 'added'").collect()}
    assert not jobs.add_packages(spark, data_dir, any_host=True).where("outcome = 'unsupported_host'").count()
    stored = {(r.catalog_id, r.name): r.locked_rev for r in SNAP.read_catalog(spark, f"{scratch}/packages").collect()}
    assert all(stored[k] == r.rev for k, r in added.items())
    followers = [(h, c) for h, c in plans["catalog"].items() if c is not None]
    assert {(r.host_id, r.catalog_id, r.name, r.rev) for r in rows} == {(h, c, n, r.rev) for h, c in followers for (k, n), r in added.items() if k == c}
    for r in rows:
        built = plans["built"].get((r.host_id, r.name))
        state = "not_built" if built is None else "unknown" if r.target_version is None else "current" if built == r.target_version else "stale"
        assert (r.state, r.action) == (state, "skip" if state == "current" else "build")


def split(file_name):
    """Name, version and suffix of a package file name, or None."""
    if not file_name.endswith((".pkg.tar.zst", ".pkg.tar.xz")) or file_name.count("-") < 3:
        return None
    name, ver, rel, suffix = file_name.rsplit("-", 3)
    return (name, f"{ver}-{rel}", suffix) if ver and rel else None


def test_reusable_builds(spark, data_dir, plans):
    t = Tables(spark, data_dir)
    arch = dict(t.hosts.select("host_id", "arch").collect())
    held = defaultdict(set)
    for r in HD.repository_files(t.host_dumps).collect():
        if (parts := split(r.file_name)) and plans["catalog"].get(r.host_id) is not None:
            held[plans["catalog"][r.host_id], parts[0], parts[1]].add((r.host_id, parts[2].split(".")[0], r.file_name))
    target = by_key(jobs.stale_builds(spark, data_dir), "target_version")
    rows = jobs.reusable_builds(spark, data_dir).collect()
    assert {(r.host_id, r.name) for r in rows} == {k for k, v in plans["build"].items() if v == "build"}
    for r in rows:
        assert r.target_version == target[r.host_id, r.name]
        fitting = {(h, f) for h, a, f in held[r.catalog_id, r.name, r.target_version] if h != r.host_id and a in (arch[r.host_id], "any")}
        assert r.n_donors == len({h for h, _ in fitting})
        assert (r.donor_host_id, r.file_name) in fitting if fitting else (r.donor_host_id, r.file_name) == (None, None)


def test_rollback(spark, data_dir, plans):
    t = Tables(spark, data_dir)
    past = {(r.catalog_id, r.name) for r in jobs.catalog_as_of(spark, data_dir).collect()}
    files = defaultdict(set)
    for r in HD.repository_files(t.host_dumps).collect():
        if parts := split(r.file_name):
            files[r.host_id].add(parts[:2])
    rows = jobs.rollback_plan(spark, data_dir).collect()
    followers = [(h, c) for h, c in plans["catalog"].items() if c is not None]
    back = {(h, n) for h, c in followers for k, n in past if k == c}
    gone = {(h, n) for h, n in plans["installed"] if (c := plans["catalog"].get(h)) is not None and (c, n) in plans["entries"] - past}
    assert len(rows) == len(back | gone) and {(r.host_id, r.name) for r in rows if r.action == "uninstall"} == gone
    for r in rows:
        assert r.installed_version == plans["installed"].get((r.host_id, r.name))
        if r.action == "uninstall":
            assert r.target_version is None
            continue
        known = r.target_version is not None
        assert r.action == ("unknown" if not known else "keep" if r.target_version == r.installed_version
                            else "install" if (r.name, r.target_version) in files[r.host_id] else "rebuild")
    # Versions of packages that are locked as they were then are today's, except where those come from a probe.
    static = {(r.catalog_id, r.name): r.target_version for r in jobs.recipe_versions(spark, data_dir).where("version_source = 'static'").collect()}
    today = C.catalog_entries(t.packages).select("catalog_id", "name", "git_url", "pkgbuild_path", "locked_rev")
    same = {(r.catalog_id, r.name) for r in jobs.catalog_as_of(spark, data_dir).select(today.columns).intersect(today).collect()}
    for r in rows:
        if (r.catalog_id, r.name) in same and r.action != "uninstall":
            assert r.target_version == static.get((r.catalog_id, r.name))


def test_shared_approvals(spark, data_dir):
    t = Tables(spark, data_dir)
    waiting = {(r.catalog_id, r.name) for r in jobs.upstream_changes(spark, data_dir).where("change <> 'unknown'").collect()}
    heads = dict(t.repo_heads.select("git_url", "head_rev").collect())
    approved = defaultdict(dict)
    for r in t.change_log.where(F.col("action").isin("add", "update")).collect():
        if r.rev is not None:
            by = approved[r.git_url, r.pkgbuild_path, r.rev]
            by[r.catalog_id] = min(r.ts, by.get(r.catalog_id, r.ts))
    want = set()
    for e in C.catalog_entries(t.packages).collect():
        others = {c: ts for c, ts in approved.get((e.git_url, e.pkgbuild_path, heads.get(e.git_url)), {}).items() if c != e.catalog_id}
        if others and (e.catalog_id, e.name) in waiting:
            want.add((e.catalog_id, e.name, heads[e.git_url], len(others), min(others.values())))
    assert {tuple(r) for r in jobs.shared_approvals(spark, data_dir).collect()} == want


def test_targets_of_unknown_hosts(spark):
    hosts = spark.createDataFrame([(1, 7), (2, None)], "host_id long, catalog_id long")
    names = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, "a")], "host_id long, name string")
    assert {tuple(r) for r in FL.named_targets(hosts, names).collect()} == {(1, 7, "a"), (2, None, "a"), (3, None, "a")}


def test_differences_lead_to_the_plan_now(spark, data_dir, scratch):
    rows = jobs.host_plan_diff(spark, data_dir, diff_dir=scratch).collect()
    exported = Tables(spark, data_dir).exported_plans.collect()
    last = {r.host_id: max(x.exported_at for x in exported if x.host_id == r.host_id) for r in exported}
    followed = {r.host_id for r in Tables(spark, data_dir).hosts.where("catalog_id IS NOT NULL").collect()}
    plan = {(r.host_id, r.name, r.plan): r.action for r in exported if r.exported_at == last[r.host_id] and r.name and r.host_id in followed}
    for r in rows:
        key = r.host_id, r.name, r.plan
        assert plan.get(key) == r.old_action != r.new_action
        plan[key] = r.new_action
    now = {(r.host_id, r.name, r.plan): r.action for r in jobs.export_host_plans(spark, data_dir, export_dir=f"{scratch}-export").collect()}
    assert {k: v for k, v in plan.items() if v} == now
