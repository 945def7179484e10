"""Package file names: ``<name>-<pkgver>-<pkgrel>-<arch><ext>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pkgledger.functions.text import col

# stem, version (pkgver-pkgrel) and suffix (arch plus extension) of a package file.
FILE_NAME_PATTERN = r"^(?s)(.*)-([^-]+-[^-]+)-([^-]*)\z"
PACKAGE_EXTENSIONS = (".pkg.tar.zst", ".pkg.tar.xz")


def splits(file_name: str | Column) -> Column:
    return col(file_name).rlike(FILE_NAME_PATTERN)


def stem(file_name: str | Column) -> Column:
    """Package name part; null when the name does not split."""
    c = col(file_name)
    return F.when(splits(c), F.regexp_extract(c, FILE_NAME_PATTERN, 1))


def version(file_name: str | Column) -> Column:
    c = col(file_name)
    return F.when(splits(c), F.regexp_extract(c, FILE_NAME_PATTERN, 2))


def suffix(file_name: str | Column) -> Column:
    c = col(file_name)
    return F.when(splits(c), F.regexp_extract(c, FILE_NAME_PATTERN, 3))


def is_package_file(file_name: str | Column) -> Column:
    c = col(file_name)
    ext = F.lit(False)
    for e in PACKAGE_EXTENSIONS:
        ext = ext | c.endswith(e)
    return ext & splits(c)
