"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgledger.context import new_run_dir

#: Name of the column that numbers rows; ids may be missing or repeat, row numbers don't.
ROW = "_row_number"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def text_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Inside, Spark hands texts to Python in batches of fewer rows: the default of 10,000 long texts takes much memory on both sides."""
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` computed once, written to a fresh shared folder and read back.

    The returned plan is a plain scan: nothing upstream runs again, whichever
    executors are lost later.  With Zstandard, token ids take a
    third less room than with Spark's default codec.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, kind)
    with text_batches(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame], kind: str) -> DataFrame:
    """``docs`` without the rows whose number ``dropped`` returns, as its first column, for the numbered rows.

    The numbered rows are stored first, so each keeps its number whatever runs again.
    """
    rows = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), kind)
    gone = dropped(rows)
    return rows.join(gone.select(F.col(gone.columns[0]).alias(ROW)), ROW, "left_anti").select(docs.columns)


def filtered_by_text(docs: DataFrame, text_col: str, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Rows of ``docs`` for whose texts ``keep`` gives true; no row leaves its partition."""
    place = docs.columns.index(text_col)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                part = b.slice(at, 1000)
                yield part.filter(pa.array(keep(part.column(place)), pa.bool_()))
    return docs.mapInArrow(choose, docs.schema)
