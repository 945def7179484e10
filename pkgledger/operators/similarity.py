"""Catalogs with strongly overlapping package sets (Jaccard similarity of names).

Names are put in one order for all catalogs, those that few catalogs list
first. Two sets can only reach the threshold if they share a name among their
first ones, so joining on these finds every pair; names that most catalogs
list lie behind and bring no candidates. Candidates are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 0.3


def candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of catalogs, with their sizes, that share one of their first names and whose sizes allow the threshold."""
    ranked = sets.join(sets.groupBy("name").agg(F.count(F.lit(1)).alias("catalogs")), "name")
    own = Window.partitionBy("catalog_id")
    place = F.row_number().over(own.orderBy("catalogs", "name"))
    size = F.count(F.lit(1)).over(own)
    # The small allowance keeps rounding from shortening the prefix.
    first = (ranked.select("catalog_id", "name", place.alias("place"), size.alias("size"))
             .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * F.lit(threshold) - 1e-9) + 1))
    a = first.select(F.col("catalog_id").alias("catalog_a"), "name", F.col("size").alias("size_a"))
    b = first.select(F.col("catalog_id").alias("catalog_b"), "name", F.col("size").alias("size_b"))
    close = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * threshold - 1e-9
    return (a.join(b, "name").where((F.col("catalog_a") < F.col("catalog_b")) & close)
            .select("catalog_a", "catalog_b", "size_a", "size_b").distinct())


def similar_catalogs(entries: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """All pairs ``catalog_a < catalog_b`` with exact Jaccard similarity of entry names >= ``threshold``."""
    sets = entries.select("catalog_id", "name").distinct()
    inter = (candidate_pairs(sets, threshold)
             .join(sets.withColumnRenamed("catalog_id", "catalog_a"), "catalog_a", "inner")
             .join(sets.withColumnRenamed("catalog_id", "catalog_b"), ["catalog_b", "name"], "left_semi")
             .groupBy("catalog_a", "catalog_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("inter")))
    jac = F.col("inter") / (F.col("size_a") + F.col("size_b") - F.col("inter"))
    return inter.select("catalog_a", "catalog_b", jac.cast("double").alias("jaccard")).where(F.col("jaccard") >= threshold)
