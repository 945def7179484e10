"""Which upcoming builds are likely to fail: a logistic model over build history.

Features of a host-package pair are computed from its finished runs before a
cut-off time: run count, failure rates of the pair (overall and in the last
30 days), of the package fleet-wide and of the host, the outcome of the last
run, hours since it, the share of untrusted-key failures and whether the
package tracks a VCS head.  Sparse rates are smoothed toward the fleet's
overall rate.  The label is whether the pair's first finished run after the
cut-off failed.  The model is fitted with Spark ML at one cut-off and
evaluated at a later one, so its quality is measured on builds it has not
seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgledger.functions.sources import is_vcs
from pkgledger.operators.builds import finished_runs, needs_pgp_key

FEATURES = ["log_runs", "pair_fail_rate", "recent_fail_rate", "last_failed", "name_fail_rate",
            "host_fail_rate", "log_hours_since", "pgp_rate", "is_vcs"]
# Pseudo-runs that pull a sparse failure rate toward the fleet's overall rate.
PRIOR_RUNS = 5.0


def _ts(value) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def runs_table(build_runs: DataFrame) -> DataFrame:
    """Finished runs with what the features need; log flags are taken before the report dedupe."""
    return finished_runs(build_runs, pgp=needs_pgp_key()).select(
        "host_id", "name", "run_id", "started_at", "finished_at", "failed", "pgp")


def _smooth(failed: str, runs: str, base: float) -> Column:
    return (F.coalesce(F.col(failed), F.lit(0)) + F.lit(base * PRIOR_RUNS)) / (
        F.coalesce(F.col(runs), F.lit(0)) + F.lit(PRIOR_RUNS))


def features_at(runs: DataFrame, cutoff, base_rate: float, pairs: DataFrame | None = None, start=None) -> DataFrame:
    """Features per ``(host_id, name)`` from the runs finished before ``cutoff``.

    With ``pairs``, one row for each of them: a pair never built has its package's
    and host's rates, and counts as last built at ``start``, when the history begins.
    """
    c = _ts(cutoff)
    past = runs.where(F.col("finished_at") < c)
    recent = F.col("finished_at") >= c - F.expr("INTERVAL 30 DAYS")
    pair = past.groupBy("host_id", "name").agg(
        F.count(F.lit(1)).alias("pair_runs"), F.count_if("failed").alias("pair_failed"),
        F.max_by(F.col("failed").cast("double"), F.struct("finished_at", "run_id")).alias("last_failed"),
        F.count_if(recent).alias("recent_runs"), F.count_if(recent & F.col("failed")).alias("recent_failed"),
        F.max("finished_at").alias("last_at"), F.avg(F.col("pgp").cast("double")).alias("pgp_rate"))
    if pairs is not None:
        pair = pairs.select("host_id", "name").join(pair, ["host_id", "name"], "left").withColumn(
            "last_at", F.coalesce("last_at", _ts(start)))
    by_name = past.groupBy("name").agg(F.count(F.lit(1)).alias("nr"), F.count_if("failed").alias("nf"))
    by_host = past.groupBy("host_id").agg(F.count(F.lit(1)).alias("hr"), F.count_if("failed").alias("hf"))
    hours = F.greatest(F.lit(0.0), (F.unix_micros(c.cast("timestamp")) - F.unix_micros(F.col("last_at").cast("timestamp")))
                       / F.lit(3.6e9))
    return (pair.join(by_name, "name", "left").join(by_host, "host_id", "left")
            .select("host_id", "name",
                    F.log1p(F.coalesce("pair_runs", F.lit(0)).cast("double")).alias("log_runs"),
                    _smooth("pair_failed", "pair_runs", base_rate).alias("pair_fail_rate"),
                    _smooth("recent_failed", "recent_runs", base_rate).alias("recent_fail_rate"),
                    F.coalesce("last_failed", F.lit(base_rate)).alias("last_failed"),
                    _smooth("nf", "nr", base_rate).alias("name_fail_rate"),
                    _smooth("hf", "hr", base_rate).alias("host_fail_rate"),
                    F.log1p(hours).alias("log_hours_since"),
                    F.coalesce("pgp_rate", F.lit(0.0)).alias("pgp_rate"),
                    is_vcs("name").cast("double").alias("is_vcs")))


def labels_after(runs: DataFrame, cutoff, until=None) -> DataFrame:
    """Whether each pair's first finished run after ``cutoff`` (and before ``until``) failed."""
    after = runs.where(F.col("finished_at") >= _ts(cutoff))
    if until is not None:
        after = after.where(F.col("finished_at") < _ts(until))
    return (after.groupBy("host_id", "name")
            .agg(F.min_by(F.col("failed").cast("double"), F.struct("finished_at", "run_id")).alias("label")))


def base_rate(runs: DataFrame, cutoff) -> float:
    """Overall failure share before ``cutoff`` (one scalar)."""
    v = runs.where(F.col("finished_at") < _ts(cutoff)).agg(F.avg(F.col("failed").cast("double"))).first()[0]
    return float(v) if v is not None else 0.0


def fit(train: DataFrame) -> PipelineModel:
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])
    return pipe.fit(train)


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    return (model.transform(feats)
            .select("host_id", "name", vector_to_array("probability")[1].alias("risk")))


def auc(model: PipelineModel, labelled: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return float(ev.evaluate(model.transform(labelled)))


def failure_risk(runs: DataFrame, targets: DataFrame, train_cutoff, test_cutoff, score_at) -> tuple[DataFrame, float]:
    """Fit at ``train_cutoff``, measure AUC at ``test_cutoff``, score ``targets`` at ``score_at``.

    ``targets`` is ``(host_id, catalog_id, name)``, one row per host and name.
    Returns the scored targets and the held-out AUC.  Without builds to learn
    from, every target has the fleet's failure rate and the AUC is not a number.
    """
    b_now = base_rate(runs, score_at)
    b_train = base_rate(runs, train_cutoff)
    train = features_at(runs, train_cutoff, b_train).join(labels_after(runs, train_cutoff, test_cutoff),
                                                          ["host_id", "name"], "inner")
    if train.isEmpty():
        return targets.select("host_id", "name", F.lit(b_now).alias("risk"), "catalog_id"), float("nan")
    model = fit(train)
    b_test = base_rate(runs, test_cutoff)
    test = features_at(runs, test_cutoff, b_test).join(labels_after(runs, test_cutoff), ["host_id", "name"], "inner")
    held_out = auc(model, test) if not test.isEmpty() else float("nan")
    start = runs.agg(F.min("finished_at")).first()[0]
    scored = score(model, features_at(runs, score_at, b_now, targets, start))
    return scored.join(targets.select("host_id", "name", "catalog_id"), ["host_id", "name"]), held_out
