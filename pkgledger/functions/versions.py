"""Package versions ``[epoch:]pkgver-pkgrel``.

Versions are compared for string equality only; any difference, downgrades
included, means a rebuild.  Ordering versions is never attempted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pkgledger.functions.text import col

NOT_BUILT = "not_built"
UNKNOWN = "unknown"
CURRENT = "current"
STALE = "stale"


def full_version(epoch: str | Column, pkgver: str | Column, pkgrel: str | Column) -> Column:
    """``epoch:pkgver-pkgrel`` when epoch is non-empty (``0`` included), else ``pkgver-pkgrel``."""
    e, v, r = col(epoch), col(pkgver), col(pkgrel)
    base = F.concat(v, F.lit("-"), r)
    return F.when(e.isNotNull() & (e != ""), F.concat(e, F.lit(":"), base)).otherwise(base)


def build_state(built_version: str | Column, target_version: str | Column) -> Column:
    """``not_built``, ``unknown``, ``current`` or ``stale``; two missing versions are never current."""
    b, t = col(built_version), col(target_version)
    return (F.when(b.isNull(), F.lit(NOT_BUILT))
            .when(t.isNull(), F.lit(UNKNOWN))
            .when(b == t, F.lit(CURRENT))
            .otherwise(F.lit(STALE)))
