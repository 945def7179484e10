"""Commands run on a list of packages, and what each host's commands came to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.operators.drift import install_actions

NOT_FOUND = "not_found"


def named_outcomes(targets: DataFrame, build: DataFrame, upgrade: DataFrame, built: DataFrame,
                   installed: DataFrame) -> DataFrame:
    """Outcome of build, install, update, upgrade and remove per row of ``targets``.

    ``build`` and ``upgrade`` are those plans for the targets; a target they
    lack is no catalog entry of its host and ``not_found``.  Installing needs
    only a built package, and removing one that is built or in the catalog.
    """
    planned = (build.select("host_id", "name", F.col("action").alias("build"))
               .join(upgrade.select("host_id", "name", "update_outcome", "outcome"), ["host_id", "name"]))
    install = install_actions(targets, built, installed)
    j = install.join(planned, ["host_id", "name"], "left")
    listed = F.col("to_version").isNotNull() | F.col("build").isNotNull()
    outcomes = {"build": F.coalesce("build", F.lit(NOT_FOUND)), "install": F.col("action"),
                "update": F.coalesce("update_outcome", F.lit(NOT_FOUND)), "upgrade": F.coalesce("outcome", F.lit(NOT_FOUND)),
                "remove": F.when(listed, F.lit("removed")).otherwise(F.lit("not_present"))}
    rows = F.array(*[F.struct(F.lit(k).alias("command"), v.alias("outcome")) for k, v in outcomes.items()])
    return j.select("host_id", "name", F.inline(rows))


def command_summaries(update: DataFrame, upgrade: DataFrame, remove: DataFrame) -> DataFrame:
    """Packages per host, command and outcome: how many, and their names in processing order."""
    plans = {"update": update, "upgrade": upgrade, "remove": remove}
    rows = [p.select("host_id", F.lit(c).alias("command"), "outcome", "name") for c, p in plans.items()]
    return (rows[0].unionByName(rows[1]).unionByName(rows[2])
            .groupBy("host_id", "command", "outcome")
            .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("name")).alias("names")))
