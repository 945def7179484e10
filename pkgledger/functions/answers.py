"""Reading a reviewer's typed answer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pkgledger.functions.text import col

APPROVED = "approved"
DECLINED = "declined"
PENDING = "pending"


def decision(answer: str | Column) -> Column:
    """``approved``, ``declined`` or ``pending`` for a typed answer.

    Only an answer whose first non-blank character is ``n`` or ``N`` declines;
    an empty answer (just pressing enter) approves.  A missing answer is
    pending, which never counts as approval.
    """
    a = F.regexp_replace(col(answer), r"^\s+", "")
    return (F.when(a.isNull(), F.lit(PENDING))
            .when(a.rlike("^[nN]"), F.lit(DECLINED))
            .otherwise(F.lit(APPROVED)))


def approves(answer: str | Column) -> Column:
    """True only when the answer approves; never null."""
    return decision(answer) == APPROVED
