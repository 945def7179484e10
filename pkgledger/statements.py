"""DuckDB statements of what the jobs return, kept beside the code they check.

Each ``<job>.sql`` file in the package states one job's result over the input
tables registered as views under their table names.  Tests run both and
compare.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
