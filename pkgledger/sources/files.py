"""Readers for catalog data kept as files: database files, lock dumps, recipe trees.

All three are read by Spark file sources and parsed on the executors; the
driver only lists files.  Folder names carry keys (``catalog_id=<id>``, the
URL-encoded repository), so keys come from each row's file path.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pkgledger.functions.text import field, fields

CATALOG_FILE_SCHEMA = T.StructType([
    T.StructField("catalog_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("git_url", T.StringType()), T.StructField("pkgbuild_path", T.StringType()),
])
CATALOG_ID_IN_PATH = r"catalog_id=([0-9]+)/"


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Every ``catalog_id=<id>/*.db`` file under ``path`` read into one catalog table.

    Each file is a single-table database ``packages(name, git_url,
    pkgbuild_path)``; files are read as binary rows and opened in memory with
    the standard library on the executors, which hand back Arrow batches.
    Text is kept exactly as stored.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, names, urls, paths = [], [], [], []
            for catalog_id, content in zip(batch.column("catalog_id").to_pylist(), batch.column("content").to_pylist()):
                con = sqlite3.connect(":memory:")
                try:
                    con.deserialize(bytes(content))
                    for name, git_url, pkgbuild_path in con.execute(
                            "SELECT name, git_url, pkgbuild_path FROM packages"):
                        ids.append(catalog_id)
                        names.append(name)
                        urls.append(git_url)
                        paths.append(pkgbuild_path)
                finally:
                    con.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(names, pa.string()), pa.array(urls, pa.string()),
                 pa.array(paths, pa.string())], names=["catalog_id", "name", "git_url", "pkgbuild_path"])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.db")
             .option("recursiveFileLookup", "true").load(path)
             .select(F.regexp_extract("path", CATALOG_ID_IN_PATH, 1).cast("long").alias("catalog_id"), "content"))
    return files.mapInArrow(rows, CATALOG_FILE_SCHEMA)


def read_locks(spark: SparkSession, path: str) -> DataFrame:
    """Submodule status dumps under ``path/catalog_id=<id>/`` as ``(catalog_id, name, locked_rev)``.

    A line is ``<marker><revision> <name> [(<ref>)]``; the marker is a space,
    ``+``, ``-`` or ``U`` and is not part of the revision.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select(F.regexp_extract("_metadata.file_path", CATALOG_ID_IN_PATH, 1).cast("long").alias("catalog_id"),
                     fields("value").alias("f"))
             .where(F.size("f") >= 2))
    return lines.select("catalog_id", field(F.col("f"), 2).alias("name"),
                        F.regexp_replace(field(F.col("f"), 1), r"^[+U-]", "").alias("locked_rev"))


TREE_SCHEMA = T.StructType([
    T.StructField("git_url", T.StringType()), T.StructField("rev", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("content", T.StringType()),
])


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the file system spells it in file listings (scheme included)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders directly under ``root`` (one per exported repository)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory()]


def _read_skipped_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Files under ``folders`` that Spark's file sources do not return, read on the executors.

    Spark's listing leaves out names starting with ``.`` or ``_`` (and
    everything below such folders), and its scans skip empty files.  Each
    task walks one repository folder through ``pyarrow.fs`` and returns just
    those files, so the rest of the tree is read by the binary file source and
    only folder names pass through the driver.
    """
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())])

    def open_raw(p: str):
        # File names may contain percent signs, so the path is passed as is
        # instead of as a URI (which would be percent-decoded).
        from urllib.parse import urlsplit

        from pyarrow import fs as pafs
        if p.startswith("file:"):
            local = p[len("file:"):]
            return pafs.LocalFileSystem(), local[2:] if local.startswith("//") else local
        sp = urlsplit(p)
        f, _ = pafs.FileSystem.from_uri(f"{sp.scheme}://{sp.netloc}/")
        inner = sp.netloc + sp.path if sp.scheme in ("s3", "s3a", "gs", "gcs") else sp.path
        return f, inner

    def skipped_by_spark(name: str) -> bool:
        # Names Spark's file listing leaves out: hidden, temporary or metadata files and folders.
        return (name.startswith("_") and "=" not in name) or name.startswith(".") or name.endswith("._COPYING_")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs
        for b in batches:
            paths, contents = [], []
            for folder in b.column("folder").to_pylist():
                f, inner = open_raw(folder)
                for info in f.get_file_info(pafs.FileSelector(inner, recursive=True)):
                    if info.type != pafs.FileType.File:
                        continue
                    rel = info.path[len(inner):].lstrip("/")
                    if info.size and not any(skipped_by_spark(part) for part in rel.split("/")):
                        continue
                    with f.open_input_stream(info.path) as fh:
                        contents.append(fh.read())
                    paths.append(folder.rstrip("/") + "/" + rel)
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(contents, pa.binary())],
                                             names=["path", "content"])

    n = max(1, min(len(folders), spark.sparkContext.defaultParallelism))
    return (spark.createDataFrame([(d,) for d in folders], "folder string").repartition(n)
            .mapInArrow(walk, schema))


def read_trees(spark: SparkSession, root: str) -> DataFrame:
    """Exported repository trees ``<url-encoded git_url>/<rev>/<path>`` as tree_files rows.

    Ordinary files are listed and read by Spark's binary file source; the
    files it leaves out (``.SRCINFO``, anything under a ``_``-folder, empty
    files) are found and read per repository folder on the executors, so
    every exported file comes back.  File listings spell names as stored, so
    only the repository folder is URL-decoded.  File bytes are decoded as
    UTF-8; carriage returns and non-ASCII text are kept, and bytes that are not
    UTF-8 become replacement characters.
    """
    prefix = qualified(spark, root) + "/"
    folders = list_folders(spark, root)
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())])
    if not folders:
        raw = spark.createDataFrame([], schema)
    else:
        raw = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
               .select("path", "content")
               .unionByName(_read_skipped_files(spark, folders)))
    parts = F.split(F.substring("path", len(prefix) + 1, 1 << 30), "/", -1)
    return raw.select(
        F.url_decode(F.get(parts, 0)).alias("git_url"),
        F.get(parts, 1).alias("rev"),
        F.array_join(F.slice(parts, 3, 1 << 30), "/").alias("path"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"))
