"""Reviewer answers per package and approval stage (``review``, ``merge``, ``vcs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.functions.answers import decision

STAGES = ("review", "merge", "vcs")


def stage_answers(decisions: DataFrame, stage: str) -> DataFrame:
    """``(catalog_id, name, answer)`` of one stage; at most one row per package."""
    if stage not in STAGES:
        raise ValueError(f"unknown approval stage {stage!r}; expected one of {STAGES}")
    return (decisions.where(F.col("stage") == stage)
            .groupBy("catalog_id", "name").agg(F.max("answer").alias("answer")))


def apply_decisions(entries: DataFrame, decisions: DataFrame, stage: str = "review") -> DataFrame:
    """Each catalog entry marked ``approved``, ``declined`` or ``pending`` for one stage."""
    return (entries.select("catalog_id", "name")
            .join(stage_answers(decisions, stage), ["catalog_id", "name"], "left")
            .select("catalog_id", "name", "answer", decision("answer").alias("decision")))


def stage_decisions(decisions: DataFrame, stages=STAGES) -> DataFrame:
    """One row per package with a decision column per stage (``<stage>_decision``).

    A single pivot-style aggregate reads the decisions once for all stages.
    """
    aggs = [F.max(F.when(F.col("stage") == s, F.col("answer"))).alias(f"{s}_answer") for s in stages]
    flags = [F.max(F.when(F.col("stage") == s, F.lit(1))).alias(f"{s}_seen") for s in stages]
    g = decisions.where(F.col("stage").isin(list(stages))).groupBy("catalog_id", "name").agg(*aggs, *flags)
    return g.select("catalog_id", "name", *[decision(f"{s}_answer").alias(f"{s}_decision") for s in stages])
