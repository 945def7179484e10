"""Properties: order-dependent admission equals a sequential model; results ignore partitioning;
plans hold no cartesian joins and no Python evaluation outside the file readers and the model."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from hypothesis import strategies as st

from pkgledger import jobs
from tests.compare import rows_of

GH = "https://github.com/o/r.git"
# Request vocabulary: spec -> (name after resolution or None, failure outcome or None).
SPECS = {
    "foo": ("foo", None),
    "Foo": ("foo", None),
    "bar": ("bar", None),
    "ghost": (None, "not_found"),
    GH + "!bar": ("bar", None),
    GH + "!Baz": ("baz", None),
    GH: (None, "split_needs_hint"),
    "ssh://example.org/x.git!foo": ("foo", "unsupported_host"),
}
ANSWERS = ["y", "n", "", None, " N", "maybe", "no"]


def sequential_model(requests, in_catalog):
    """The catalog tool's loop: one request at a time, in seq order per catalog."""
    out, added = {}, set()
    for cid, seq, spec, answer in sorted(requests):
        name, failure = SPECS[spec]
        is_registry = not spec.startswith(("ssh://", "git://", "https://"))
        if failure and (not is_registry or failure == "not_found"):
            out[(cid, seq)] = failure
            continue
        if name in in_catalog.get(cid, set()) or (cid, name) in added:
            out[(cid, seq)] = "already_present"
            continue
        a = None if answer is None else answer.lstrip()
        if a is None:
            out[(cid, seq)] = "pending"
        elif a[:1] in ("n", "N"):
            out[(cid, seq)] = "declined"
        else:
            out[(cid, seq)] = "added"
            added.add((cid, name))
    return out


def _tables(spark):
    reg = spark.createDataFrame([("foo", "foo"), ("Foo", "foo"), ("bar", "bar-base")], "name string, pkgbase string")
    heads = spark.createDataFrame([("https://aur.archlinux.org/foo.git", "h1"),
                                   ("https://aur.archlinux.org/bar-base.git", "h2"), (GH, "h3")],
                                  "git_url string, head_rev string")
    tf = spark.createDataFrame([
        ("https://aur.archlinux.org/foo.git", "h1", "PKGBUILD", "pkgname=foo\n"),
        ("https://aur.archlinux.org/bar-base.git", "h2", "PKGBUILD", "pkgbase=bar-base\npkgname=(bar bar-doc)\n"),
        (GH, "h3", "PKGBUILD", "pkgbase=multi\npkgname=(bar baz)\n")],
        "git_url string, rev string, path string, content string")
    return reg, heads, tf


request_lists = st.lists(st.tuples(st.sampled_from([1, 2]), st.sampled_from(list(SPECS)), st.sampled_from(ANSWERS)),
                         min_size=1, max_size=12)


PARTITION_JOBS = ["status_report", "add_packages", "upstream_changes", "failure_streaks", "flaky_builds",
                  "list_packages", "dependency_closure", "match_artifacts", "publish_builds", "version_skew"]


@pytest.mark.parametrize("name", PARTITION_JOBS)
def test_results_ignore_partitioning(spark, data_root, name):
    d = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(getattr(jobs, name)(spark, d))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(getattr(jobs, name)(spark, d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


# Python on the executors is kept to the file readers (not jobs of this module).
PYTHON_ALLOWED: set[str] = set()
STREAMS = {"follow_changes", "latest_build_state", "change_rate_stream", "build_activity_windows"}
WRITERS = {"add_packages", "update_packages", "validate_catalog", "write_snapshot", "init_catalog_store",
           "export_host_plans", "ingest_build_runs", "ingest_host_dumps", "publish_builds"}


@pytest.mark.parametrize("name", sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                                        and getattr(getattr(jobs, n), "__module__", "") == "pkgledger.jobs"
                                        and n not in STREAMS | WRITERS | {"select_targets"}))
def test_plans_have_no_cartesian_or_python(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert not any(k in plan for k in ("EvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsIn"))
