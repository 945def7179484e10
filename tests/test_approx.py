"""Approximate and learned jobs checked against exact answers and held-out data."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import duckdb
from pyspark.sql import functions as F

from pkgledger import jobs
from pkgledger.operators import risk as RISK
import pytest

from pkgledger.operators import similarity as SIM
from pkgledger.tables import SCHEMAS


def test_duration_quantiles_within_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r.name: r for r in jobs.build_duration_quantiles(spark, d).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW build_runs AS SELECT * FROM read_parquet('{d}/build_runs.parquet')")
    exact = con.execute("""
        WITH chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY
               (finished_at IS NOT NULL) DESC, finished_at DESC NULLS LAST, exit_code DESC NULLS LAST,
               length(log) DESC) AS rk FROM build_runs) WHERE rk = 1 AND finished_at IS NOT NULL)
        SELECT name, list(epoch_us(finished_at) - epoch_us(started_at) ORDER BY 1) FROM chosen GROUP BY name
    """).fetchall()
    assert set(got) == {n for n, _ in exact}
    for name, ds in exact:
        ds = sorted(x / 1e6 for x in ds)
        n = len(ds)
        r = got[name]
        assert r.n_runs == n
        e = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            k = math.ceil(q * n)
            lo, hi = max(1, k - e), min(n, k + e)
            assert ds[lo - 1] - 1e-6 <= v <= ds[hi - 1] + 1e-6, (name, q, v)


def test_reach_estimates_within_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    got = {r.name: (r.approx_hosts, r.approx_versions) for r in jobs.package_reach_approx(spark, d).collect()}
    exact = {r.name: (r.h, r.v) for r in jobs.read_installed(spark, d).groupBy("name").agg(
        F.countDistinct("host_id").alias("h"), F.countDistinct("version").alias("v")).collect()}
    assert set(got) == set(exact)
    for name, (h, v) in exact.items():
        for est, true in zip(got[name], (h, v)):
            assert abs(est - true) <= (2 if true < 100 else 0.03 * true), (name, est, true)


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_similar_catalogs_against_brute_force(spark, seed):
    rnd = random.Random(seed)
    universe = [f"p{i}" for i in range(400)]
    sets = {}
    base = rnd.sample(universe, 120)
    for c in range(12):
        keep = rnd.uniform(0.2, 0.95)
        s = {x for x in base if rnd.random() < keep} | set(rnd.sample(universe, rnd.randint(5, 80)))
        sets[c] = s
    rows = [(c, n, "u", "PKGBUILD", "l") for c, s in sets.items() for n in sorted(s)]
    entries = spark.createDataFrame(rows, "catalog_id long, name string, git_url string, pkgbuild_path string, locked_rev string")
    got = {(r.catalog_a, r.catalog_b): r.jaccard for r in SIM.similar_catalogs(entries).collect()}
    for a in sets:
        for b in sets:
            if a < b:
                j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
                assert ((a, b) in got) == (j >= 0.3)
                if (a, b) in got:
                    assert j >= 0.25 and abs(got[(a, b)] - j) <= 0.05


def test_failure_risk_learns_predictable_failures(spark):
    # Made-up history: some host-package pairs fail most of the time, the rest rarely.
    rnd = random.Random(11)
    rows, rid = [], 0
    start = dt.datetime(2026, 1, 1)
    for host in range(20):
        for pkg in range(10):
            bad = (host + pkg) % 4 == 0
            for k in range(24):
                rid += 1
                t = start + dt.timedelta(days=k * 15 + rnd.random(), hours=host)
                fail = rnd.random() < (0.8 if bad else 0.05)
                rows.append((rid, host, f"pkg{pkg}", t, t + dt.timedelta(minutes=3), 1 if fail else 0, "log", []))
    runs_raw = spark.createDataFrame(rows, SCHEMAS["build_runs"])
    runs = RISK.runs_table(runs_raw)
    targets = spark.createDataFrame([(h, 1, f"pkg{p}") for h in range(20) for p in range(10)],
                                    "host_id long, catalog_id long, name string")
    scored, auc = RISK.failure_risk(runs, targets, dt.datetime(2026, 5, 1), dt.datetime(2026, 8, 1),
                                    dt.datetime(2027, 1, 1))
    assert auc > 0.8
    risk = {(r.host_id, r.name): r.risk for r in scored.collect()}
    bad = [v for (h, n), v in risk.items() if (h + int(n[3:])) % 4 == 0]
    good = [v for (h, n), v in risk.items() if (h + int(n[3:])) % 4 != 0]
    assert min(bad) > max(good)


def test_failure_risk_of_pairs_never_built(spark):
    # Made-up history: one package always fails, the other never; host 99 has built neither.
    start = dt.datetime(2026, 1, 1)
    rows = [(1000 * h + 100 * p + k, h, f"pkg{p}", start + dt.timedelta(days=15 * k), start + dt.timedelta(days=15 * k, hours=1), p, "log", [])
            for h in range(6) for p in range(2) for k in range(20)]
    runs = RISK.runs_table(spark.createDataFrame(rows, SCHEMAS["build_runs"]))
    targets = spark.createDataFrame([(99, 1, "pkg0"), (99, 1, "pkg1")], "host_id long, catalog_id long, name string")
    times = dt.datetime(2026, 5, 1), dt.datetime(2026, 8, 1), dt.datetime(2027, 1, 1)
    risk = {r.name: r.risk for r in RISK.failure_risk(runs, targets, *times)[0].collect()}
    assert risk["pkg0"] < risk["pkg1"]

    scored, auc = RISK.failure_risk(runs.limit(0), targets, *times)
    assert [r.risk for r in scored.collect()] == [0.0, 0.0] and math.isnan(auc)


def test_failure_risk_job_scores_every_target(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    out = jobs.build_failure_risk(spark, d)
    rows = out.collect()
    assert rows and all(0.0 <= r.risk <= 1.0 for r in rows)
    assert out.count() == jobs.stale_builds(spark, d).count()
