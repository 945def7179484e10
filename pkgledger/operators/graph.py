"""Dependency graph: closures, reverse counts, cycles, build levels, host walks.

Every walk is a loop of DataFrame joins: the rows found in the last round are
joined to the edge table (breadth-first walks per host) or to all pairs found
so far (path doubling for the all-pairs closure), rows already known are
removed with an anti-join, and the new rows are checkpointed to the shared
checkpoint folder (``DataFrame.checkpoint``), which both materialises them and
cuts the lineage so the plan does not grow with the number of rounds.  A round
that finds nothing new ends the loop; because each row can be found only once
the loop always ends, cycles and self-edges included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.context import checkpoint_counted


def distinct_edges(depends: DataFrame) -> DataFrame:
    """``(name, depends_on)`` with repeats removed."""
    return depends.select("name", "depends_on").distinct()


def _materialize(df: DataFrame, rnd: int = 0) -> tuple[DataFrame, int]:
    """One round's rows, checkpointed to the shared folder, and their count."""
    return checkpoint_counted(df)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the shared folder, for reuse across rounds and steps."""
    return _materialize(df)[0]


def _frontier_loop(start: DataFrame, step, keys: list[str]) -> DataFrame:
    """Run a breadth-first walk; ``step(frontier) -> candidates`` with a ``depth`` column.

    All rows of a round share one depth, so the first round that reaches a
    row gives its shortest depth.  Returns every reached row.
    """
    frontier, n = _materialize(start)
    reached = frontier
    rnd = 0
    while n > 0:
        rnd += 1
        nxt = step(frontier).join(reached.select(*keys), keys, "left_anti").distinct()
        frontier, n = _materialize(nxt, rnd)
        reached = reached.unionByName(frontier)
    return reached


def dependency_closure(edges: DataFrame) -> DataFrame:
    """Every ``(name, depends_on)`` reachable by one or more edges, with the shortest depth.

    Path doubling: after round ``k`` every pair within ``2**k`` edges is known
    with its shortest depth.  A pair first reachable in ``(2**(k-1), 2**k]``
    edges splits at its midpoint into two known pairs, the longer of them
    found in the previous round, so each round joins only the newest pairs
    (the delta) with all known pairs, on both sides.  Rounds grow with the
    logarithm of the longest shortest path instead of the path itself.
    """
    known, n = _materialize(edges.select("name", "depends_on", F.lit(1).alias("depth")).distinct())
    delta = known
    rnd = 0
    while n > 0:
        rnd += 1
        k = known.select(F.col("name").alias("k_name"), F.col("depends_on").alias("k_dep"),
                         F.col("depth").alias("k_depth"))
        d = delta.select(F.col("name").alias("d_name"), F.col("depends_on").alias("d_dep"),
                         F.col("depth").alias("d_depth"))
        right = (d.join(k, F.col("d_dep") == F.col("k_name"), "inner")
                 .select(F.col("d_name").alias("name"), F.col("k_dep").alias("depends_on"),
                         (F.col("d_depth") + F.col("k_depth")).alias("depth")))
        left = (k.join(d, F.col("k_dep") == F.col("d_name"), "inner")
                .select(F.col("k_name").alias("name"), F.col("d_dep").alias("depends_on"),
                        (F.col("k_depth") + F.col("d_depth")).alias("depth")))
        fresh = (right.unionByName(left)
                 .join(known.select("name", "depends_on"), ["name", "depends_on"], "left_anti")
                 .groupBy("name", "depends_on").agg(F.min("depth").alias("depth")))
        delta, n = _materialize(fresh, rnd)
        known = known.unionByName(delta)
    return known.select("name", "depends_on", F.col("depth").cast("int").alias("depth"))


def all_names(edges: DataFrame) -> DataFrame:
    return edges.select("name").union(edges.select(F.col("depends_on").alias("name"))).distinct()


def reverse_dependency_counts(edges: DataFrame, closure: DataFrame) -> DataFrame:
    """Per name in the graph: distinct direct and transitive dependents, itself excluded."""
    direct = (edges.where(F.col("name") != F.col("depends_on"))
              .groupBy(F.col("depends_on").alias("name")).agg(F.count(F.lit(1)).alias("n_direct")))
    trans = (closure.where(F.col("name") != F.col("depends_on"))
             .groupBy(F.col("depends_on").alias("name")).agg(F.count(F.lit(1)).alias("n_transitive")))
    return (all_names(edges).join(direct, "name", "left").join(trans, "name", "left")
            .select("name", F.coalesce("n_direct", F.lit(0)).cast("long").alias("n_direct"),
                    F.coalesce("n_transitive", F.lit(0)).cast("long").alias("n_transitive")))


def dependency_cycles(closure: DataFrame) -> DataFrame:
    """Strongly connected groups of two or more names, and names depending on themselves.

    A name is on a cycle exactly when it reaches itself; two such names share a
    group when each reaches the other.  Only the closure rows between cyclic
    names take part in the mutual-reachability join.
    """
    cyclic = closure.where(F.col("name") == F.col("depends_on")).select("name")
    inner = (closure.join(cyclic, "name", "left_semi")
             .join(cyclic.select(F.col("name").alias("depends_on")), "depends_on", "left_semi")
             .select("name", "depends_on"))
    back = inner.select(F.col("depends_on").alias("name"), F.col("name").alias("depends_on"))
    mutual = inner.join(back, ["name", "depends_on"], "inner")
    return (mutual.groupBy("name")
            .agg(F.min("depends_on").alias("cycle_id"), F.count(F.lit(1)).alias("size"))
            .select("name", "cycle_id", F.col("size").cast("long").alias("size")))


def build_levels(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """Build level of each catalog entry: 0 without in-catalog dependencies, else 1 + deepest one.

    Only edges between two entries of the same catalog count, self-edges
    excluded.  Levels are settled round by round: an entry is settled once all
    its dependencies are; entries on or behind a cycle never settle and get
    a null level.
    """
    names = entries.select("catalog_id", "name")
    dep_names = names.select("catalog_id", F.col("name").alias("depends_on"))
    e = (edges.where(F.col("name") != F.col("depends_on"))
         .join(names, "name", "inner").join(dep_names, ["catalog_id", "depends_on"], "inner")
         .select("catalog_id", "name", "depends_on"))
    e, _ = _materialize(e)
    out_degree = e.groupBy("catalog_id", "name").agg(F.count(F.lit(1)).alias("deg"))
    level0 = (names.join(out_degree, ["catalog_id", "name"], "left_anti")
              .select("catalog_id", "name", F.lit(0).alias("level")))
    settled, n = _materialize(level0)
    rnd = 0
    while n > 0:
        rnd += 1
        lv = settled.select("catalog_id", F.col("name").alias("depends_on"), "level")
        ready = (e.join(settled.select("catalog_id", "name"), ["catalog_id", "name"], "left_anti")
                 .join(lv, ["catalog_id", "depends_on"], "left")
                 .groupBy("catalog_id", "name")
                 .agg(F.count(F.lit(1)).alias("deg"), F.count("level").alias("done"), F.max("level").alias("top"))
                 .where(F.col("deg") == F.col("done"))
                 .select("catalog_id", "name", (F.col("top") + 1).alias("level")))
        frontier, n = _materialize(ready, rnd)
        settled = settled.unionByName(frontier)
    return (names.join(settled, ["catalog_id", "name"], "left")
            .select("catalog_id", "name", F.col("level").cast("int").alias("level")))


def missing_dependencies(pairs: DataFrame, edges: DataFrame, installed: DataFrame) -> DataFrame:
    """Per host: dependencies of its targets it lacks, walked until installed packages.

    ``pairs`` is ``(host_id, name)`` of the targets.  Targets are always
    expanded; a reached package that is installed is neither reported nor
    expanded.  A target reached from another target is reported at that depth.
    """
    inst, _ = _materialize(installed.select("host_id", "name"))
    edges, _ = _materialize(edges.select("name", "depends_on"))
    e = edges.select(F.col("name").alias("node"), "depends_on")

    def expand(frontier: DataFrame) -> DataFrame:
        return (frontier.join(e, frontier["name"] == e["node"], "inner")
                .select("host_id", F.col("depends_on").alias("name"), (F.col("depth") + 1).alias("depth"))
                .join(inst, ["host_id", "name"], "left_anti"))

    targets = pairs.select("host_id", "name", F.lit(0).alias("depth"))
    first = expand(targets).distinct()
    reached = _frontier_loop(first, expand, ["host_id", "name"])
    return reached.select("host_id", "name", F.col("depth").cast("int").alias("depth"))


def unobtainable_dependencies(targets: DataFrame, edges: DataFrame, installed: DataFrame, listed: DataFrame) -> DataFrame:
    """Dependencies of each target that its host neither has nor can get: ``(host_id, name, dependency)``.

    ``targets`` is ``(host_id, name)``.  Installed packages end the walk, those
    that a repository of the host lists are followed, and others are reported.
    """
    inst = checkpointed(installed.select("host_id", F.col("name").alias("dependency")))
    known = checkpointed(listed.select("host_id", F.col("name").alias("dependency"), F.lit(True).alias("listed")))
    e = checkpointed(edges.select(F.col("name").alias("node"), F.col("depends_on").alias("next")))
    keys = ["host_id", "name", "dependency"]

    def step(frontier: DataFrame) -> DataFrame:
        found = (frontier.where("listed").join(e, F.col("dependency") == F.col("node"))
                 .where(F.col("next") != F.col("name"))
                 .select("host_id", "name", F.col("next").alias("dependency")).distinct())
        return (found.join(inst, ["host_id", "dependency"], "left_anti").join(known, ["host_id", "dependency"], "left")
                .select(*keys, F.coalesce("listed", F.lit(False)).alias("listed")))

    start = targets.select("host_id", "name", F.col("name").alias("dependency"), F.lit(True).alias("listed"))
    return _frontier_loop(start, step, keys).where(~F.col("listed")).select(*keys)


def removal_cascade(targets: DataFrame, edges: DataFrame, installed: DataFrame) -> DataFrame:
    """Per host: installed packages depending, directly or not, on a removed one.

    ``targets`` is ``(host_id, name)`` of installed packages being removed
    (depth 0); edges are walked backwards through installed packages only.
    """
    inst, _ = _materialize(installed.select("host_id", "name"))
    edges, _ = _materialize(edges.select("name", "depends_on"))
    back = edges.select(F.col("depends_on").alias("node"), F.col("name").alias("dependent"))

    def step(frontier: DataFrame) -> DataFrame:
        return (frontier.join(back, frontier["name"] == back["node"], "inner")
                .select("host_id", F.col("dependent").alias("name"), (F.col("depth") + 1).alias("depth"))
                .join(inst, ["host_id", "name"], "left_semi"))

    start = targets.select("host_id", "name", F.lit(0).alias("depth")).distinct()
    return _frontier_loop(start, step, ["host_id", "name"]).select(
        "host_id", "name", F.col("depth").cast("int").alias("depth"))


def update_impact(hosts: DataFrame, changed: DataFrame, installed: DataFrame, closure: DataFrame) -> DataFrame:
    """Per changed entry: hosts with it installed and installed packages depending on it.

    ``changed`` is ``(catalog_id, name, n_files)``.
    """
    h = hosts.where(F.col("catalog_id").isNotNull()).select("host_id", "catalog_id")
    inst = installed.select("host_id", "name").join(h, "host_id", "inner")
    n_hosts = (inst.join(changed.select("catalog_id", "name"), ["catalog_id", "name"], "inner")
               .groupBy("catalog_id", "name").agg(F.count(F.lit(1)).alias("n_hosts")))
    reach = (closure.where(F.col("name") != F.col("depends_on"))
             .select(F.col("name").alias("dependent"), F.col("depends_on").alias("name"))
             .join(changed.select("name").distinct(), "name", "left_semi"))
    deps = (inst.select("host_id", "catalog_id", F.col("name").alias("dependent"))
            .join(reach, "dependent", "inner")
            .join(changed.select("catalog_id", "name"), ["catalog_id", "name"], "left_semi")
            .groupBy("catalog_id", "name").agg(F.count(F.lit(1)).alias("n_dependents")))
    return (changed.join(n_hosts, ["catalog_id", "name"], "left").join(deps, ["catalog_id", "name"], "left")
            .select("catalog_id", "name", F.col("n_files").cast("long").alias("n_files"),
                    F.coalesce("n_hosts", F.lit(0)).cast("long").alias("n_hosts"),
                    F.coalesce("n_dependents", F.lit(0)).cast("long").alias("n_dependents")))


def host_classes(hosts: DataFrame, installed: DataFrame) -> DataFrame:
    """``(host_id, rep_id)``: hosts with the same catalog and the same installed names share a representative.

    The installed set is summarised by two XOR-folded 64-bit hashes of the
    names and their count - partial aggregates, so no host's list is ever
    collected.  Per-host walks depend only on the catalog and the installed
    set, so they run once per representative; fleets built from common images
    have far fewer classes than hosts.
    """
    sig = installed.groupBy("host_id").agg(
        F.bit_xor(F.xxhash64("name")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("installed-set"), F.col("name"))).alias("h2"),
        F.count(F.lit(1)).alias("n"))
    h = (hosts.where(F.col("catalog_id").isNotNull()).select("host_id", "catalog_id")
         .join(sig, "host_id", "left").fillna(0, ["h1", "h2", "n"]))
    keys = ["catalog_id", "h1", "h2", "n"]
    reps = h.groupBy(*keys).agg(F.min("host_id").alias("rep_id"))
    return h.join(reps, keys, "inner").select("host_id", "rep_id")


def for_representatives(classes: DataFrame, walk) -> DataFrame:
    """Run ``walk(rep_ids)`` (a DataFrame of ``rep_id``) and give each member host its class's rows."""
    classes, _ = _materialize(classes)
    reps = classes.select("rep_id").distinct()
    rows = walk(reps)
    return (rows.withColumnRenamed("host_id", "rep_id")
            .join(classes, "rep_id", "inner")
            .select("host_id", *[c for c in rows.columns if c != "host_id"]))
