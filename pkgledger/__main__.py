"""Run one job and write its result: ``python -m pkgledger JOB DATA_DIR OUTPUT [--format parquet]``.

``python -m pkgledger --list`` prints the job names.  The session comes from
the environment (``spark-submit`` settings or a local default), and the output
folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pkgledger import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m pkgledger", description="Run one pkgledger job and write its result.")
    p.add_argument("job", nargs="?", help="job name (see --list)")
    p.add_argument("data_dir", nargs="?", help="folder with one <table>.parquet per input table")
    p.add_argument("output", nargs="?", help="folder to write the result to (must not exist)")
    p.add_argument("--format", default="parquet", help="output format (default parquet)")
    p.add_argument("--list", action="store_true", help="print the job names and exit")
    a = p.parse_args(argv)
    if a.list:
        print("\n".join(job_names()))
        return 0
    if not (a.job and a.data_dir and a.output):
        p.error("job, data_dir and output are required")
    if a.job not in job_names():
        p.error(f"unknown job {a.job!r}; see --list")
    spark = SparkSession.builder.appName(f"pkgledger-{a.job}").getOrCreate()
    getattr(jobs, a.job)(spark, a.data_dir).write.mode("errorifexists").format(a.format).save(a.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
