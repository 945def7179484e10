"""Saved replies of the package registry's info endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = "$[0].results[0].PackageBase"


def read_registry(registry_responses: DataFrame) -> DataFrame:
    """Base package of each requested name: ``(name, pkgbase, fetched_at)``.

    Text that is not one JSON document, error replies, empty results and a
    ``PackageBase`` that is missing, empty or not a string give no row. Later
    results are ignored.
    """
    # Inside brackets, text behind the reply makes the whole invalid or a second element.
    reply = F.try_parse_json(F.concat(F.lit("["), "response", F.lit("]")))
    base = F.when(F.schema_of_variant(F.try_variant_get(reply, _BASE, "variant")) == "STRING", F.try_variant_get(reply, _BASE, "string"))
    single = F.try_variant_get(reply, "$[1]", "variant").isNull()
    return (registry_responses
            .select("name", F.when(single, base).alias("pkgbase"), "fetched_at")
            .where(F.col("pkgbase").isNotNull() & (F.col("pkgbase") != "")))
