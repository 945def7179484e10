"""Hand-derived cases of locks over time, keys in recipes and plan differences, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pkgledger.operators import keys as K
from pkgledger.operators import locks as L
from pkgledger.plans import hosts as PH
from pkgledger.tables import SCHEMAS


def df(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def day(n, hour=0):
    return dt.datetime(2026, 3, 1, hour) + dt.timedelta(days=n)


def lock(seq, at, rev, action="update", name="p", catalog=1):
    return {"catalog_id": catalog, "seq": seq, "ts": day(at), "action": action, "name": name, "rev": rev}


def run(host, at, name="p", run_id=None, code=0):
    return {"run_id": run_id or 100 * host + at, "host_id": host, "name": name, "started_at": day(at), "finished_at": day(at, 1) if code is not None else None,
            "exit_code": code, "log": "", "package_files": []}


def ages(spark, log, runs, hosts=8):
    table = df(spark, "hosts", [{"host_id": h, "catalog_id": 1} for h in range(1, hosts)] + [{"host_id": 9}])
    found = L.stale_build_age(table, df(spark, "build_runs", runs), df(spark, "change_log", log), "2026-03-31 00:00:00").collect()
    return {(r.host_id, r.name): (r.built_rev, r.locked_rev, r.stale_since, r.stale_days) for r in found}


def test_stale_since_the_lock_after_the_built_one(spark):
    log = [lock(1, 0, "a", "add"), lock(2, 5, "b"), lock(2, 5, "b"), lock(3, 10, "a"), lock(4, 15, "c"), lock(5, 20, "d")]
    # Built at the time of a lock, between locks, before the first one, from the last one, unsuccessfully, and on a host without catalog.
    runs = [run(1, 5), run(2, 7), run(3, -1), run(4, 20), run(5, 1), run(5, 22, code=1), run(6, 1), run(6, 21, code=None), run(7, 12), run(9, 1)]
    got = ages(spark, log, runs)
    assert got == {
        (1, "p"): ("b", "d", day(10), 20.0), (2, "p"): ("b", "d", day(10), 20.0), (3, "p"): (None, "d", day(0), 30.0),
        # Locked to "a" twice: stale since the lock after the second time.
        (5, "p"): ("a", "d", day(15), 15.0), (6, "p"): ("a", "d", day(15), 15.0), (7, "p"): ("a", "d", day(15), 15.0)}


def test_relocked_removed_and_early_stamped(spark):
    log = [lock(1, 0, "a", "add"), lock(2, 5, "b"), lock(3, 9, "a")]
    log += [lock(4, 0, "a", "add", "gone"), lock(5, 5, "b", name="gone"), lock(6, 9, None, "remove", "gone")]
    # The greatest number wins, although its stamp is earlier.
    log += [lock(7, 6, "x", "add", "early"), lock(8, 4, "y", name="early"), lock(9, 12, "z", name="early")]
    log += [lock(10, 0, None, "add", "null"), lock(11, 5, "b", name="null")]
    got = ages(spark, log, [run(1, 1), run(1, 6, "gone"), run(1, 7, "early"), run(1, 2, "null"), run(1, 2, "never locked", run_id=1)])
    assert got == {(1, "early"): ("y", "z", day(12), 18.0), (1, "null"): (None, "b", day(5), 25.0)}


def test_as_of_join_matches_a_loop(spark):
    """Many events and changes of few keys, dealt over several partitions, with equal times."""
    rng = random.Random(6)
    events = [(rng.randrange(3), rng.randrange(60), i) for i in range(500)]
    changes = [(rng.randrange(3), rng.randrange(60), i) for i in range(300)]
    e = spark.createDataFrame(events, "k int, at int, n int")
    c = spark.createDataFrame(changes, "k int, at int, s int").select("k", "at", F.struct("s").alias("change"))
    got = {r.n: r.latest and r.latest.s for r in L.latest_as_of(e, c, ["k"]).collect()}
    assert got == {n: max((s for k2, t2, s in changes if k2 == k and t2 <= t), default=None) for k, t, n in events}


def test_keys_in_recipes(spark):
    a, b, c, d, e = (x * 40 for x in "aBc1f")
    text = f"""# validpgpkeys=({e})
pkgname=x
validpgpkeys=('{a}'  # first (the author)
  "{b}" # {e} is retired
  '{c}0' X{d}X
)
  validpgpkeys=({e})
source=(x)
validpgpkeys=({a.upper()} {d})
validpgpkeys=({e}
"""
    rows = spark.createDataFrame([(1, text), (2, "pkgname=x"), (3, "validpgpkeys=()"), (4, f"validpgpkeys=({a})")], "n int, content string")
    got = {r.n: r.k and sorted(r.k) for r in rows.select("n", K.recipe_keys().alias("k")).collect()}
    assert got == {1: sorted([a.upper(), b.upper(), d]), 2: None, 3: [], 4: [a.upper()]}


def test_plan_differences(spark):
    hosts = df(spark, "hosts", [{"host_id": h, "catalog_id": 1} for h in (1, 2, 3, 4)] + [{"host_id": 5}])
    row = lambda h, at, name=None, plan=None, action=None: {"host_id": h, "exported_at": day(at), "name": name, "plan": plan, "action": action}
    exported = df(spark, "exported_plans", [
        row(1, 1, "old", "build", "build"), row(1, 2, "a", "install", "install"), row(1, 2, "a", "build", "build"), row(1, 2, "b", "remove", "drop"),
        row(2, 1, "a", "build", "build"), row(2, 2), row(5, 1, "a", "build", "build"), row(6, 1, "a", "build", "build"), row(4, 1, "a", "build", "build")])
    now = spark.createDataFrame([(1, "a", "install", "replace"), (1, "a", "build", "build"), (2, "a", "build", "build"), (3, "c", "build", "build")], "host_id long, name string, plan string, action string")
    got = {tuple(r) for r in PH.plan_diff(hosts, PH.last_exported(exported), now).collect()}
    assert got == {(1, "a", "install", "changed", "install", "replace"), (1, "b", "remove", "removed", "drop", None), (2, "a", "build", "added", None, "build"),
                   (3, "c", "build", "added", None, "build"), (4, "a", "build", "removed", "build", None)}
