"""One function per named job: ``job(spark, data_dir, **params) -> DataFrame``.

Each job reads the input tables of ``data_dir`` (see ``pkgledger.tables``),
composes operators into one lazy plan and returns it; nothing is collected to
the driver.  Jobs that must also write (snapshots, plan folders, streaming
replicas) write under the session's shared folder (``pkgledger.context``) and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgledger import context
from pkgledger.functions import files as FN
from pkgledger.operators import approvals as AP
from pkgledger.operators import builds as B
from pkgledger.operators import catalog as C
from pkgledger.operators import drift as DR
from pkgledger.operators import fleet as FL
from pkgledger.operators import graph as G
from pkgledger.operators import inventory as INV
from pkgledger.operators import keys as K
from pkgledger.operators import locks as L
from pkgledger.operators import recipes as R
from pkgledger.operators import reports as RP
from pkgledger.operators import risk as RISK
from pkgledger.operators import similarity as SIM
from pkgledger.operators import tampering as TA
from pkgledger.plans import add as ADD
from pkgledger.plans import hosts as PH
from pkgledger.plans import named as PN
from pkgledger.plans import preflight as PF
from pkgledger.plans import stored as PS
from pkgledger.sources import exports as EXP
from pkgledger.sources import host_dumps as HD
from pkgledger.sources import registry as REG
from pkgledger.sources import snapshots as SNAP
from pkgledger.streaming import replicas as ST
from pkgledger.tables import Tables, table_path

DEFAULT_AS_OF = "2026-07-01 00:00:00"
DEFAULT_CHANGES_SINCE = "2026-10-01 00:00:00"
DEFAULT_SNAPSHOT_BEFORE = "2026-04-01 00:00:00"
DEFAULT_SNAPSHOT_AFTER = "2026-10-01 00:00:00"
DEFAULT_AGE_AT = "2027-01-01 00:00:00"


def _entries(t: Tables) -> DataFrame:
    return C.catalog_entries(t.packages)


# -- catalog ---------------------------------------------------------------

def list_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog's entries numbered in binary name order (the processing order)."""
    return C.list_packages(_entries(Tables(spark, data_dir)))


def source_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries per source repository."""
    return C.source_usage(_entries(Tables(spark, data_dir)))


def classify_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin, VCS flag, recipe folder and recipe address of every entry."""
    return FL.classify_sources(_entries(Tables(spark, data_dir)))


def catalog_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, seq: int | None = None) -> DataFrame:
    """Catalogs and locks replayed from the change history up to a time (and/or commit number)."""
    return C.catalog_as_of(Tables(spark, data_dir).change_log, as_of, seq)


def apply_changes(spark: SparkSession, data_dir: str, since=DEFAULT_CHANGES_SINCE) -> DataFrame:
    """Stored catalogs with recent history applied."""
    t = Tables(spark, data_dir)
    return C.apply_changes(_entries(t), t.change_log, since)


def merge_keyring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted signing keys per catalog after every import and delete."""
    return C.merge_keyring(Tables(spark, data_dir).change_log)


def snapshot_diff(spark: SparkSession, data_dir: str, before=DEFAULT_SNAPSHOT_BEFORE,
                  after=DEFAULT_SNAPSHOT_AFTER) -> DataFrame:
    """Packages added, removed, moved or relocked between two past times."""
    log = Tables(spark, data_dir).change_log
    return C.snapshot_diff(C.catalog_as_of(log, before), C.catalog_as_of(log, after))


def stale_build_age(spark: SparkSession, data_dir: str, as_of=DEFAULT_AGE_AT) -> DataFrame:
    """How long each host's build of a package has lagged behind its moved lock."""
    t = Tables(spark, data_dir)
    return L.stale_build_age(t.hosts, t.build_runs, t.change_log, as_of)


def breaking_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locked revisions under which a package's builds fail more often than under the one before."""
    t = Tables(spark, data_dir)
    return L.breaking_updates(t.hosts, t.build_runs, t.change_log)


def merge_catalogs(spark: SparkSession, data_dir: str, catalogs: list[int] | None = None, merged_id: int = 0,
                   snapshot_dir: str | None = None) -> DataFrame:
    """Merge ``catalogs`` (default all) into one; returns a row per name with what came of it.

    Everything but the source conflicts is written as catalog ``merged_id`` of a
    new snapshot (``snapshot_dir`` or a fresh shared folder), which starts
    without a history; an existing snapshot is refused.
    """
    t = Tables(spark, data_dir)
    target = snapshot_dir or context.new_run_dir(spark, "snapshots")
    SNAP.refuse_existing(spark, target)
    entries = _entries(t) if catalogs is None else _entries(t).where(F.col("catalog_id").isin(catalogs))
    merged = SNAP.stage(C.merge_catalogs(entries, t.change_log), f"{target}/merge")
    catalog = merged.where(F.col("outcome") != "conflict").withColumn("catalog_id", F.lit(merged_id).cast("long"))
    SNAP.write_snapshot(spark, catalog, t.change_log.where(F.lit(False)), target, checked=True)
    return merged


def signing_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signing keys that each catalog's locked recipes need, against those it trusts."""
    t = Tables(spark, data_dir)
    return K.signing_key_audit(_entries(t), t.tree_files, C.merge_keyring(t.change_log))


def lock_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when each lock is recorded, and whether the head moved past it."""
    t = Tables(spark, data_dir)
    return C.lock_age(_entries(t), t.repo_heads, t.change_log)


# -- host state -------------------------------------------------------------

def read_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's own repository listing as ``(host_id, name, version)``."""
    t = Tables(spark, data_dir)
    return HD.read_built(t.hosts, t.host_dumps)


def read_installed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's installed packages as ``(host_id, name, version)``."""
    return HD.read_installed(Tables(spark, data_dir).host_dumps)


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog package on every host with its origin, built and installed versions."""
    t = Tables(spark, data_dir)
    dumps = t.host_dumps
    return FL.status_report(t.hosts, _entries(t), HD.read_built(t.hosts, dumps), HD.read_installed(dumps))


def validate_catalog(spark: SparkSession, data_dir: str, report_dir: str | None = None,
                     snapshot_dir: str | None = None) -> DataFrame:
    """Catalog rows a keyed, not-null store would reject, written next to the snapshot.

    The report is written as Parquet to ``report_dir``, else to
    ``<snapshot_dir>/validation``. Without either, a snapshot of the valid
    entries is written to a fresh shared folder and the report beside it. The
    report is returned as read back.
    """
    t = Tables(spark, data_dir)
    report = C.validate_catalog(t.packages)
    if not (report_dir or snapshot_dir):
        snapshot_dir = context.new_run_dir(spark, "validated_snapshots")
        SNAP.write_catalog(_entries(t), f"{snapshot_dir}/packages")
    target = report_dir or f"{snapshot_dir.rstrip('/')}/validation"
    report.write.mode("errorifexists").parquet(target)
    return spark.read.schema(report.schema).parquet(target)


# -- requests and recipes ------------------------------------------------------

def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every add request split into flag, source, recipe path and name hint."""
    return R.normalize_requests(Tables(spark, data_dir).requests)


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base package of each name the registry answered for."""
    return REG.read_registry(Tables(spark, data_dir).registry_responses)


def resolve_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The git repository of each add request's recipe."""
    t = Tables(spark, data_dir)
    r = R.resolve_sources(R.normalize_requests(t.requests), REG.read_registry(t.registry_responses))
    return r.select("catalog_id", "seq", "git_url", "error")


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The package name of each add request, or why it has none."""
    t = Tables(spark, data_dir)
    r = R.resolve_sources(R.normalize_requests(t.requests), REG.read_registry(t.registry_responses))
    return R.resolve_names(r, t.repo_heads, t.tree_files).select("catalog_id", "seq", "name", "error")


def extract_recipe_vars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw assignments of the recipe variables in every recipe file."""
    return R.extract_recipe_vars(Tables(spark, data_dir).tree_files)


def recipe_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version each locked recipe would build."""
    t = Tables(spark, data_dir)
    return R.recipe_versions(_entries(t), t.tree_files, t.version_probes)


def recipe_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in locked recipes that block static versioning, naming or building."""
    t = Tables(spark, data_dir)
    return R.recipe_lint(_entries(t), t.tree_files)


def apply_decisions(spark: SparkSession, data_dir: str, stage: str = "review") -> DataFrame:
    """Every catalog entry approved, declined or pending for one stage."""
    t = Tables(spark, data_dir)
    return AP.apply_decisions(_entries(t), t.decisions, stage)


def _add_plan(t: Tables, any_host: bool = False) -> DataFrame:
    return ADD.plan_add(t.requests, _entries(t), REG.read_registry(t.registry_responses),
                        t.repo_heads, t.tree_files, any_host)


def _record_added(t: Tables, snapshot_dir: str | None, any_host: bool) -> DataFrame:
    """Decide every add request, write the snapshot with the admitted packages, and return the decisions as stored."""
    target = snapshot_dir or context.new_run_dir(t.spark, "snapshots")
    SNAP.refuse_existing(t.spark, target)
    plan = SNAP.stage(_add_plan(t, any_host), f"{target}/requests")
    catalog = _entries(t).unionByName(ADD.added_packages(plan))
    SNAP.write_next_snapshot(t.spark, catalog, ADD.added_changes(plan, t.change_log),
                             table_path(t.data_dir, "change_log"), target)
    return plan


def add_packages(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None,
                 any_host: bool = False) -> DataFrame:
    """Decide every add request and record the admitted packages.

    The admitted packages are added to the catalogs and a new snapshot (the
    catalogs plus the history with one ``add`` row per admitted package) is
    written to ``snapshot_dir`` (a fresh folder under the shared folder by
    default), refusing to overwrite an existing one; the decisions are kept
    beside it (``requests``).  With ``any_host``, packages may come from any
    git host.  Returns one row per request.
    """
    return _record_added(Tables(spark, data_dir), snapshot_dir, any_host).drop("requested_at")


def add_and_install(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Add the requested packages from any git host and plan their first build on every host.

    Records the admitted packages as ``add_packages`` does.  Returns a row per
    added package and host of its catalog: the locked revision, the version it
    builds, and whether the host must build it.
    """
    t = Tables(spark, data_dir)
    added = ADD.added_packages(_record_added(t, snapshot_dir, any_host=True))
    versions = R.recipe_versions(added, t.tree_files, t.version_probes)
    stale = DR.stale_builds(t.hosts, versions, HD.read_built(t.hosts, t.host_dumps))
    plan = DR.build_plan(stale).join(versions, ["catalog_id", "name"])
    revs = added.select("catalog_id", "name", F.col("locked_rev").alias("rev"))
    return plan.join(revs, ["catalog_id", "name"]).select(
        "host_id", "catalog_id", "name", "rev", "target_version", "state", "action")


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add requests counted and listed per catalog and outcome, in request order."""
    return ADD.batch_summary(_add_plan(Tables(spark, data_dir)))


def write_snapshot(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write all catalogs and their history to a new folder; returns the catalog read back."""
    t = Tables(spark, data_dir)
    return SNAP.write_snapshot(spark, _entries(t), t.change_log, target or context.new_run_dir(spark, "snapshots"))


# -- drift -------------------------------------------------------------------------

class _Fleet:
    """Shared intermediate results of one job run, built lazily from the tables.

    With ``names`` (``host_id, name``), everything is limited to these targets
    before any plan is joined.  ``dumps`` are the dump lines to read instead of
    the raw ones.
    """

    def __init__(self, spark: SparkSession, data_dir: str, names: DataFrame | None = None, dumps: DataFrame | None = None):
        self.t = Tables(spark, data_dir)
        self.targets = None if names is None else context.checkpointed(FL.named_targets(self.t.hosts, names))
        self.spark = spark
        self._cache: dict[str, DataFrame] = {} if dumps is None else {"dumps": dumps}

    def _get(self, key, make):
        if key not in self._cache:
            self._cache[key] = make()
        return self._cache[key]

    def _wanted(self, rows: DataFrame, owner: str) -> DataFrame:
        """``rows`` of the targets' names, per host or catalog."""
        if self.targets is None:
            return rows
        return rows.join(self.targets.select(owner, "name").distinct(), [owner, "name"], "left_semi")

    def keep(self, name: str) -> None:
        """Compute a result once for several reads."""
        self._cache[name] = context.checkpointed(getattr(self, name))

    @property
    def entries(self) -> DataFrame:
        return self._get("entries", lambda: self._wanted(C.catalog_entries(self.t.packages), "catalog_id"))

    @property
    def dumps(self) -> DataFrame:
        return self._get("dumps", lambda: self.t.host_dumps)

    @property
    def built(self) -> DataFrame:
        return self._get("built", lambda: self._wanted(HD.read_built(self.t.hosts, self.dumps), "host_id"))

    @property
    def installed(self) -> DataFrame:
        return self._get("installed", lambda: self._wanted(HD.read_installed(self.dumps), "host_id"))

    @property
    def versions(self) -> DataFrame:
        return self._get("versions", lambda: R.recipe_versions(self.entries, self.t.tree_files, self.t.version_probes))

    @property
    def stale(self) -> DataFrame:
        return self._get("stale", lambda: DR.stale_builds(self.t.hosts, self.versions, self.built, self.targets))

    @property
    def changes(self) -> DataFrame:
        return self._get("changes", lambda: DR.upstream_changes(self.entries, self.t.repo_heads, self.t.tree_files))

    @property
    def updates(self) -> DataFrame:
        return self._get("updates", lambda: PH.catalog_updates(self.entries, self.changes, self.t.decisions,
                                                               self.t.repo_heads))

    @property
    def update_plan(self) -> DataFrame:
        return self._get("update_plan", lambda: PH.plan_update(self.stale, self.updates))

    @property
    def keyring(self) -> DataFrame:
        return self._get("keyring", lambda: C.merge_keyring(self.t.change_log))

    def matches(self) -> DataFrame:
        """Stored files of each host matched to its catalog entries' recipe outputs."""
        def make():
            h = FL.followed_hosts(self.t.hosts)
            outputs = (self.t.build_runs.select("host_id", "name", "package_files")
                       .join(h, "host_id", "inner")
                       .join(self.entries.select("catalog_id", "name"), ["catalog_id", "name"], "left_semi")
                       .select("host_id", "name", F.explode("package_files").alias("output"))
                       .distinct())
            return B.match_artifacts(outputs, HD.repository_files(self.dumps))
        return self._get("matches", make)

    def remove_plan(self) -> DataFrame:
        def make():
            targets = PH.removal_targets(self.t.change_log) if self.targets is None else self.targets
            return PH.remove_plan(self.t.hosts, self.entries, targets, self.built, self.installed, self.matches())
        return self._get("remove_plan", make)


def stale_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and catalog entry: built version against the locked recipe's version."""
    return _Fleet(spark, data_dir).stale


def upstream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files changed upstream inside each entry's recipe folder since its lock."""
    return _Fleet(spark, data_dir).changes


def review_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines added and removed in each changed recipe-folder file."""
    t = Tables(spark, data_dir)
    return DR.review_diff(_entries(t), t.repo_heads, t.tree_files)


def suspicious_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipe updates with new download hosts, replaced checksums or dropped signing keys."""
    f = _Fleet(spark, data_dir)
    return TA.suspicious_updates(f.entries, f.t.repo_heads, f.t.tree_files, f.changes)


def build_plan(spark: SparkSession, data_dir: str, mode: str = "check", names: DataFrame | None = None) -> DataFrame:
    """Skip, build or rebuild per host and catalog entry, or only those of ``names`` (``host_id, name``)."""
    return DR.build_plan(_Fleet(spark, data_dir, names).stale, mode)


def install_plan(spark: SparkSession, data_dir: str, force: bool = False, names: DataFrame | None = None) -> DataFrame:
    """Install, replace, skip, reinstall or unavailable per host and catalog entry, or only those of ``names``."""
    f = _Fleet(spark, data_dir, names)
    return DR.install_plan(f.t.hosts, f.entries, f.built, f.installed, force, f.targets)


def named_package_plans(spark: SparkSession, data_dir: str, names: DataFrame | None = None) -> DataFrame:
    """What build, install, update, upgrade and remove come to for packages named per host.

    ``names`` is ``(host_id, name)``, by default each known host's installed
    packages.  Names that the host's catalog lacks are ``not_found``.
    """
    if names is None:
        t = Tables(spark, data_dir)
        names = HD.read_installed(t.host_dumps).join(t.hosts, "host_id", "left_semi")
    f = _Fleet(spark, data_dir, names)
    f.keep("stale")
    return PN.named_outcomes(f.targets, DR.build_plan(f.stale), PH.upgrade_plan(f.update_plan, f.t.build_runs),
                             f.built, f.installed)


def command_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packages per host and outcome of its update, upgrade and remove commands."""
    f = _Fleet(spark, data_dir)
    f.keep("update_plan")
    return PN.command_summaries(f.update_plan, PH.upgrade_plan(f.update_plan, f.t.build_runs), f.remove_plan())


def reusable_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned builds that another host's stored package file can replace."""
    f = _Fleet(spark, data_dir)
    return PS.reusable_builds(f.t.hosts, DR.build_plan(f.stale), f.versions, HD.repository_files(f.dumps))


def shared_build_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packages that no host has stored yet, each built by one host per catalog and architecture."""
    return PS.shared_build_plan(Tables(spark, data_dir).hosts, reusable_builds(spark, data_dir))


def build_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """What will make each host's planned builds fail: recipes, signing keys and dependencies."""
    f = _Fleet(spark, data_dir)
    return PF.build_preflight(f.t.hosts, DR.build_plan(f.stale), f.entries, f.t.tree_files, f.keyring,
                              G.distinct_edges(f.t.depends), f.installed, HD.listed_names(f.dumps))


def rollback_plan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What takes every host back to its catalog as it stood at a past time."""
    f = _Fleet(spark, data_dir)
    past = C.catalog_as_of(f.t.change_log, as_of)
    return PS.rollback_plan(f.t.hosts, past, f.entries, f.t.tree_files, f.t.version_probes, f.installed,
                            HD.repository_files(f.dumps))


def update_packages(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None,
                    ts: str = "2027-01-01 00:00:00", names: DataFrame | None = None) -> DataFrame:
    """Decide per host and entry (or only those of ``names``) whether an upstream or VCS change is taken, and move locks.

    Each approved recipe change moves its entry's lock once; the catalogs with
    the moved locks and one new ``update`` row of history per moved lock are
    written as a new snapshot (``snapshot_dir`` or a fresh shared folder),
    with the per-host decisions beside it (``update_plan``).
    """
    f = _Fleet(spark, data_dir, names)
    target = snapshot_dir or context.new_run_dir(spark, "snapshots")
    SNAP.refuse_existing(spark, target)
    f.keep("updates")
    plan = SNAP.stage(f.update_plan, f"{target}/update_plan")
    moved = PH.moved_locks(f.t.hosts, f.updates)
    SNAP.write_next_snapshot(spark, PH.relocked_catalog(_entries(f.t), moved),
                             PH.update_changes(f.entries, moved, f.t.change_log, ts),
                             table_path(data_dir, "change_log"), target)
    return plan.select("host_id", "catalog_id", "name", "outcome", "new_rev")


def build_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: whether its build batch was fully built and may be installed."""
    f = _Fleet(spark, data_dir)
    return PH.build_gate(DR.build_plan(f.stale, "check"), f.t.build_runs)


def upgrade_plan(spark: SparkSession, data_dir: str, names: DataFrame | None = None) -> DataFrame:
    """Per host: install what the update step changed and built (of ``names`` only, if given); report failures."""
    f = _Fleet(spark, data_dir, names)
    return PH.upgrade_plan(f.update_plan, f.t.build_runs)


def remove_plan(spark: SparkSession, data_dir: str, names: DataFrame | None = None) -> DataFrame:
    """Per host and removed package: what to drop, which files go, what to uninstall.

    By default packages whose last recorded change is a removal, else those of ``names`` (``host_id, name``).
    """
    return _Fleet(spark, data_dir, names).remove_plan()


def match_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored files of each host that belong to a catalog entry's recipe outputs."""
    return _Fleet(spark, data_dir).matches()


def _host_plans(f: _Fleet) -> DataFrame:
    return PH.host_plans(DR.build_plan(f.stale, "check"), DR.install_plan(f.t.hosts, f.entries, f.built, f.installed),
                         f.remove_plan())


def host_plan_diff(spark: SparkSession, data_dir: str, diff_dir: str | None = None) -> DataFrame:
    """What changed in each host's plan since it was last exported.

    The differences are written to ``diff_dir`` (a fresh shared folder by
    default), one folder per host, and returned.
    """
    f = _Fleet(spark, data_dir)
    return _write_plan_diff(f, _host_plans(f), diff_dir or context.new_run_dir(spark, "host_plan_diffs"))


def _write_plan_diff(f: _Fleet, plans: DataFrame, target: str) -> DataFrame:
    spark = f.spark
    diff = PH.plan_diff(f.t.hosts, PH.last_exported(f.t.exported_plans), plans)
    # Returned from a few large files: listing and opening one per host takes far longer.
    staged = SNAP.stage(diff, context.new_run_dir(spark, "host_plan_diff_runs"))
    EXP.write_host_folders(staged, target, staged.select("host_id").distinct().count())
    return staged


def export_host_plans(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Write each host's build, install and remove plan to its own folder.

    Only the folders of hosts in this run are replaced (dynamic partition
    overwrite); a manifest with row counts per host is written beside them.
    Returns every row written.
    """
    f = _Fleet(spark, data_dir)
    plans = _host_plans(f)
    target = export_dir or f"{context.shared_dir(spark)}/pkgledger/host_plans"
    staged = SNAP.stage(plans, context.new_run_dir(spark, "host_plan_runs"))
    return EXP.export_host_plans(spark, staged, target, f.t.hosts.where("catalog_id IS NOT NULL"))


# -- builds ------------------------------------------------------------------------

def ingest_build_runs(spark: SparkSession, data_dir: str, runs_dir: str | None = None) -> DataFrame:
    """One current row per build run; upserted into a runs table keyed by run id."""
    t = Tables(spark, data_dir)
    target = runs_dir or context.new_run_dir(spark, "runs")
    return EXP.upsert_runs(spark, t.build_runs, target)


def triage_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: succeeded, and whether its log shows an untrusted signing key."""
    return B.triage_builds(Tables(spark, data_dir).build_runs)


def build_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package: how often builds fail and how many show a missing key."""
    return B.failure_rates(Tables(spark, data_dir).build_runs)


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed builds grouped by their masked first error line."""
    return B.failure_signatures(Tables(spark, data_dir).build_runs)


def missing_pgp_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog, keys failed builds asked for that its keyring lacks."""
    f = _Fleet(spark, data_dir)
    return B.missing_pgp_keys(f.t.hosts, f.t.build_runs, f.keyring)


def flaky_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host-package pairs whose builds keep switching between success and failure."""
    return B.flaky_builds(Tables(spark, data_dir).build_runs)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host-package pairs whose latest build failed, with the streak."""
    return B.failure_streaks(Tables(spark, data_dir).build_runs)


def publish_builds(spark: SparkSession, data_dir: str, listing_dir: str | None = None) -> DataFrame:
    """New repository listing per host after publishing the latest successful builds.

    The listing is written (``listing_dir`` or a fresh shared folder) and
    returned as read back.
    """
    f = _Fleet(spark, data_dir)
    listing = B.publish_builds(f.built, f.t.build_runs)
    return EXP.write_listing(spark, listing, listing_dir or context.new_run_dir(spark, "listings"))


def build_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 build seconds per package."""
    return B.duration_quantiles(Tables(spark, data_dir).build_runs)


def orphan_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package files no longer referenced by the host's repository listing."""
    f = _Fleet(spark, data_dir)
    files = HD.repository_files(f.dumps).where(FN.is_package_file("file_name"))
    return B.orphan_artifacts(files, f.built)


def foreign_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installed packages that no repository the host knows lists."""
    f = _Fleet(spark, data_dir)
    return RP.foreign_installs(f.installed, HD.listed_names(f.dumps))


def ingest_host_dumps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every distinct dump line; write clean tables and quarantine the rest."""
    t = Tables(spark, data_dir)
    classified = HD.classify_lines(t.hosts, t.host_dumps)
    return EXP.write_ingested(spark, classified, out_dir or context.new_run_dir(spark, "ingest"))


# -- nightly -----------------------------------------------------------------------

def nightly_fleet_run(spark: SparkSession, data_dir: str, fleet_dir: str | None = None) -> DataFrame:
    """From raw dumps and build reports to exported plans, with a report row per host.

    ``fleet_dir`` (a fresh shared folder by default) keeps what outlives a
    night: the table of runs, the catalogs' replica and the hosts' plans. Each
    run's clean tables, quarantined lines and plan differences get their own
    folder below ``fleet_dir/nights``.
    """
    base = fleet_dir or context.new_run_dir(spark, "fleet")
    night = f"{base}/nights/{uuid.uuid4().hex}"
    lines = ingest_host_dumps(spark, data_dir, f"{night}/dumps")
    f = _Fleet(spark, data_dir, dumps=lines)
    # Each plan reads both, so the dumps are parsed once for all.
    f.keep("built")
    f.keep("installed")
    ingest_build_runs(spark, data_dir, f"{base}/runs")
    follow_changes(spark, data_dir, f"{base}/replica", f"{base}/replica-checkpoint")
    plans = SNAP.stage(_host_plans(f), f"{night}/plans")
    EXP.export_host_plans(spark, plans, f"{base}/host_plans", f.t.hosts.where("catalog_id IS NOT NULL"))
    changed = _write_plan_diff(f, plans, f"{night}/plan_diffs")
    return RP.nightly_report(f.t.hosts, f.t.host_dumps, f.t.build_runs, lines, failure_streaks(spark, data_dir), plans, changed)


# -- fleet reports -----------------------------------------------------------------

def host_bill_of_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything installed on each host with its origin, source revision and licences."""
    f = _Fleet(spark, data_dir)
    return INV.host_bill_of_materials(f.t.hosts, f.entries, f.versions, f.t.tree_files, f.built, f.installed, HD.listed_names(f.dumps))


def fleet_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog: host-package pairs per build state."""
    return RP.fleet_drift_summary(_Fleet(spark, data_dir).stale)


def catalog_drift_between_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts with a package built that their catalog's hosts have in several versions."""
    f = _Fleet(spark, data_dir)
    return RP.catalog_drift_between_hosts(f.t.hosts, f.entries, f.built)


def shared_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waiting recipe updates whose new revision other catalogs have approved."""
    f = _Fleet(spark, data_dir)
    return RP.shared_approvals(f.entries, f.changes, f.t.repo_heads, f.t.change_log)


def version_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog entry: installed versions in use across the catalog's hosts."""
    f = _Fleet(spark, data_dir)
    return RP.version_skew(f.t.hosts, f.entries, f.versions, f.installed)


def host_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: how much of its catalog is built and installed at target."""
    f = _Fleet(spark, data_dir)
    return RP.host_compliance(f.t.hosts, f.entries, f.versions, f.built, f.installed)


def package_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct hosts and versions per installed package."""
    return RP.package_reach_approx(_Fleet(spark, data_dir).installed)


def pending_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with upstream changes still waiting for review or merge."""
    f = _Fleet(spark, data_dir)
    return RP.pending_approvals(f.t.hosts, f.entries, f.changes, f.t.decisions)


def init_catalog_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Create the shared catalog store with each catalog's entries and trusted keys."""
    f = _Fleet(spark, data_dir)
    return EXP.init_catalog_store(spark, f.entries, f.keyring, store_dir or context.new_run_dir(spark, "store"))


# -- dependency graph --------------------------------------------------------------

def dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every package's transitive dependencies with the shortest path length."""
    return G.dependency_closure(G.distinct_edges(Tables(spark, data_dir).depends))


def reverse_dependency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package in the graph: how many packages depend on it, directly and transitively."""
    edges = G.distinct_edges(Tables(spark, data_dir).depends)
    return G.reverse_dependency_counts(edges, G.dependency_closure(edges))


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of packages that all reach each other, and self-dependent packages."""
    return G.dependency_cycles(G.dependency_closure(G.distinct_edges(Tables(spark, data_dir).depends)))


def build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build level of every catalog entry within its catalog."""
    t = Tables(spark, data_dir)
    return G.build_levels(_entries(t), G.distinct_edges(t.depends))


def missing_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: transitive dependencies of its catalog packages that it lacks.

    Walked once per class of hosts with the same catalog and installed set.
    """
    f = _Fleet(spark, data_dir)
    installed = G.checkpointed(f.installed)
    classes = G.host_classes(f.t.hosts, installed)
    edges = G.distinct_edges(f.t.depends)

    def walk(reps: DataFrame) -> DataFrame:
        rep_hosts = reps.withColumnRenamed("rep_id", "host_id")
        pairs = (FL.host_pairs(f.t.hosts.join(rep_hosts, "host_id", "left_semi"), f.entries.select("catalog_id", "name"))
                 .select("host_id", "name"))
        return G.missing_dependencies(pairs, edges, installed.join(rep_hosts, "host_id", "left_semi"))

    return G.for_representatives(classes, walk)


def removal_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: installed packages depending on a package being removed.

    Walked once per class of hosts with the same catalog and installed set.
    """
    f = _Fleet(spark, data_dir)
    installed = G.checkpointed(f.installed)
    classes = G.host_classes(f.t.hosts, installed)
    edges = G.distinct_edges(f.t.depends)
    removed = PH.removal_targets(f.t.change_log)

    def walk(reps: DataFrame) -> DataFrame:
        rep_hosts = reps.withColumnRenamed("rep_id", "host_id")
        inst = installed.join(rep_hosts, "host_id", "left_semi")
        targets = (FL.followed_hosts(f.t.hosts).join(rep_hosts, "host_id", "left_semi")
                   .join(removed, "catalog_id", "inner")
                   .join(inst.select("host_id", "name"), ["host_id", "name"], "left_semi")
                   .select("host_id", "name"))
        return G.removal_cascade(targets, edges, inst)

    return G.for_representatives(classes, walk)


def update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entry changed upstream: hosts with it installed and installed dependents."""
    f = _Fleet(spark, data_dir)
    changed = DR.file_change_counts(f.changes)
    closure = G.dependency_closure(G.distinct_edges(f.t.depends))
    return G.update_impact(f.t.hosts, changed, f.installed, closure)


# -- streams -----------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, kind: str, out_dir: str | None, checkpoint_dir: str | None):
    base = context.new_run_dir(spark, kind)
    return out_dir or f"{base}/state", checkpoint_dir or f"{base}/checkpoint"


def follow_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   checkpoint_dir: str | None = None) -> DataFrame:
    """Replica of every catalog kept current from the change history read as a stream.

    Pass the same ``out_dir`` and ``checkpoint_dir`` again to resume.
    """
    out, chk = _stream_dirs(spark, "follow_changes", out_dir, checkpoint_dir)
    ST.follow_changes(ST.stream_table(spark, data_dir, "change_log"), out, chk)
    return ST.replica(spark, out)


def latest_build_state(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       checkpoint_dir: str | None = None) -> DataFrame:
    """Newest build run and its status per host and package, from build reports as a stream."""
    out, chk = _stream_dirs(spark, "latest_build_state", out_dir, checkpoint_dir)
    ST.latest_build_state(ST.stream_table(spark, data_dir, "build_runs"), out, chk)
    return ST.build_state(spark, out)


def change_rate_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       checkpoint_dir: str | None = None) -> DataFrame:
    """Catalog changes per catalog, day and action, late rows included."""
    out, chk = _stream_dirs(spark, "change_rate", out_dir, checkpoint_dir)
    ST.change_rate(ST.stream_table(spark, data_dir, "change_log"), out, chk)
    return ST.change_rate_result(spark, out)


def build_activity_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           checkpoint_dir: str | None = None) -> DataFrame:
    """Hourly finished and failed builds per package, late reports included."""
    out, chk = _stream_dirs(spark, "build_activity", out_dir, checkpoint_dir)
    ST.build_activity(ST.stream_table(spark, data_dir, "build_runs"), out, chk)
    return ST.build_activity_result(spark, out)


# -- targets, similarity, risk -------------------------------------------------------

def all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host targets of a whole-catalog command."""
    return select_targets(spark, data_dir, all=True)


def select_targets(spark: SparkSession, data_dir: str, all: bool | None = None,
                   names: DataFrame | str | None = None) -> DataFrame:
    """Per-host targets of a whole-catalog command (``all``) or of per-host name lists.

    ``names`` is a ``(host_id, name)`` DataFrame, or ``"installed"`` for each
    host's installed packages.  Exactly one of ``all`` and ``names`` must be
    given.
    """
    f = _Fleet(spark, data_dir)
    if isinstance(names, str):
        if names != "installed":
            raise ValueError("names must be a DataFrame of (host_id, name) or 'installed'")
        names = f.installed.select("host_id", "name")
    return FL.select_targets(f.t.hosts, f.entries, all=all, names=names)


def similar_catalogs(spark: SparkSession, data_dir: str, threshold: float = SIM.THRESHOLD) -> DataFrame:
    """Pairs of catalogs whose entry names overlap strongly."""
    return SIM.similar_catalogs(_entries(Tables(spark, data_dir)), threshold)


def build_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and catalog entry, the modelled chance that its next build fails.

    The model is trained on the history up to the median finish time, checked
    on the builds after the upper quartile (``heldout_auc``), and applied to
    the whole history.
    """
    f = _Fleet(spark, data_dir)
    runs = G.checkpointed(RISK.runs_table(f.t.build_runs))
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', finished_at)")
    q = runs.agg(F.percentile_approx(micros, [0.5, 0.75], 10000).alias("q"), F.max(micros).alias("mx")).first()
    epoch = dt.datetime(1970, 1, 1)
    marks = (q["q"][0], q["q"][1], q["mx"] + 1) if q["mx"] is not None else (0, 0, 0)
    at = [epoch + dt.timedelta(microseconds=int(v)) for v in marks]
    targets = FL.host_pairs(f.t.hosts, f.entries.select("catalog_id", "name")).select("host_id", "catalog_id", "name")
    scored, held_out = RISK.failure_risk(runs, targets, at[0], at[1], at[2])
    return scored.select("host_id", "catalog_id", "name", "risk",
                         F.lit(held_out).cast("double").alias("heldout_auc"))


def shadowed_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packages of each host's own repository that another repository also lists."""
    t = Tables(spark, data_dir)
    return RP.shadowed_packages(t.hosts, t.host_dumps)


def build_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: packages its check-mode build plan builds and their expected build time."""
    f = _Fleet(spark, data_dir)
    return RP.build_time_estimate(DR.build_plan(f.stale, "check"), B.duration_quantiles(f.t.build_runs))
