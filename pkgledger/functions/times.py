"""Spans between time stamps without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_between(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end``, fractions included; every day has 24 hours in whatever zone the session is."""
    span = end - start
    part = lambda unit: F.extract(F.lit(unit), span)
    return (part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")).cast("double") / 86400
