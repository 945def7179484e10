"""Streams give the full replay's result in any arrival order, with re-deliveries and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pkgledger import statements
from pkgledger.streaming import replicas as ST
from pkgledger.tables import SCHEMAS
from tests.compare import diff

SQL = statements.all_sql()


def _split(spark, data_dir: str, table: str, target: str, parts: int, seed: int, repeat: float = 0.0,
           event: str | None = None, late_days: int = 0):
    """Write ``table`` as ``parts`` files, re-delivering a share of rows.

    Without ``event`` the rows are spread over the files at random (any
    arrival order).  With ``event`` they arrive in event-time order, a tenth
    of them up to ``late_days`` late.
    """
    src = spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
    if repeat:
        src = src.unionByName(src.sample(fraction=repeat, seed=seed))
    h = F.abs(F.xxhash64(*src.columns, F.lit(seed)))
    if event is None:
        shuffled = src.withColumn("_part", (h % parts).cast("int"))
    else:
        delay = F.when(h % 10 == 0, (h % (late_days * 86400)).cast("long")).otherwise(F.lit(0))
        arrival = F.coalesce(F.unix_micros(F.col(event).cast("timestamp")), F.lit(0)) + delay * 1000000
        shuffled = src.withColumn("_part", F.ntile(parts).over(Window.orderBy(arrival)) - 1)
    for p in range(parts):
        (shuffled.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.parquet(f"{target}/batch-{p:03d}"))
    return [f"{target}/batch-{p:03d}" for p in range(parts)]


def _stage(spark, folders: list[str], inbox: str):
    """Move finished files into the stream's input folder one folder at a time (as new arrivals)."""
    import glob
    import shutil
    os.makedirs(inbox, exist_ok=True)
    for f in folders:
        for i, path in enumerate(sorted(glob.glob(f[len("file:"):] + "/*.parquet" if f.startswith("file:") else f + "/*.parquet"))):
            shutil.copy(path, os.path.join(inbox, f"{os.path.basename(f)}-{i}.parquet"))


# name, table, runner, result reader, arrival (None: any order; else event column and days late)
CASES = [
    ("follow_changes", "change_log", ST.follow_changes, ST.replica, None),
    ("latest_build_state", "build_runs", ST.latest_build_state, ST.build_state, None),
    ("change_rate_stream", "change_log", ST.change_rate, ST.change_rate_result, None),
    ("build_activity_windows", "build_runs", ST.build_activity, ST.build_activity_result, None),
]


def test_change_rate_counts_rows_months_late(spark, scratch):
    """Three deliveries, the last 92 days behind, then the first again."""
    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    days = ["2026-06-01", "2026-06-02", "2026-03-01", "2026-06-01"]
    for k, day in enumerate(days):
        rows = spark.sql(f"SELECT 1L AS catalog_id, {k % 3}L AS seq, TIMESTAMP_NTZ'{day} 10:00:00' AS ts, 'add' AS action")
        rows.write.parquet(f"{scratch}/parts/{k}")
        _stage(spark, [f"{scratch}/parts/{k}"], f"{local}/inbox")
        ST.change_rate(ST.read_stream(spark, f"{local}/inbox", "change_log", max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/checkpoint")
    got = sorted((str(r.day), r.n) for r in ST.change_rate_result(spark, f"{scratch}/out").collect())
    assert got == [("2026-03-01", 1), ("2026-06-01", 1), ("2026-06-02", 1)]
