"""Tables kept by their changes read as the last state of every key."""

from __future__ import annotations

import random

from pyspark.sql import types as T

from pkgledger.streaming import sinks

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_changes_removals_retries_and_merges(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_AFTER", 3)
    rng, want = random.Random(5), {}
    for batch in range(9):
        rows = {rng.choice([None, *range(6)]): rng.choice(["a", "b", None, "gone"]) for _ in range(3)}
        df = spark.createDataFrame([(k, v, v == "gone") for k, v in rows.items()], "k long, v string, _gone boolean")
        for _ in range(1 + (batch % 4 == 3)):
            sinks.write_changes(df, batch, scratch, SCHEMA, ["k"])
        before = {r.k: r.v for r in sinks.read_table(spark, scratch, SCHEMA, ["k"], before=batch).collect()}
        assert before == want
        want |= rows
        want = {k: v for k, v in want.items() if v != "gone"}
        assert {r.k: r.v for r in sinks.read_table(spark, scratch, SCHEMA, ["k"]).collect()} == want
    assert sinks.next_batch(spark, scratch) == 9
    assert [k for _, k in sinks._folders(spark, scratch, None)][0] == sinks.WHOLE
