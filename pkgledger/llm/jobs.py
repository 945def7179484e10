"""One function per job over a data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgledger.llm import decontaminate, exact_dedup, html_text, license_scan, near_vectors, packing, quality, secret_scan, similar_sets, token_files
from pkgledger.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every document with an identical text elsewhere."""
    return exact_dedup.exact_copies(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, judged by its labelled neighbours."""
    return quality.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the test items."""
    hits = decontaminate.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return decontaminate.hit_summary(hits)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; a source owns its documents and keeps a repository per language."""
    return secret_scan.secrets(_table(spark, data_dir, "documents"), F.concat_ws("/", "source", "lang"), F.col("source"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.licenses(_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return html_text.main_texts(_table(spark, data_dir, "pages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent or more."""
    return similar_sets.similar_documents(_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors that point nearly the same way."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return packing.packed_documents(_table(spark, data_dir, "documents")).drop("ids")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list its documents as read back from them."""
    path = token_files.write_token_files(_table(spark, data_dir, "documents"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
