"""Where a catalog package comes from: origin label, VCS flag, recipe location."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pkgledger.functions.text import ascii_lower, col

# Suffixes of package names that track a version-control head instead of a release.
VCS_NAME_PATTERN = r"-(bzr|git|hg|svn)\z"

AUR_HOST = "aur.archlinux.org"
GITHUB_HOST = "github.com"
AUR_RECIPE_PREFIX = "https://aur.archlinux.org/cgit/aur.git/plain/PKGBUILD?h="
GITHUB_RAW_PREFIX = "https://raw.githubusercontent.com/"
AUR_URL_PATTERN = r"aur\.archlinux\.org/.+\.git"
GITHUB_URL_PATTERN = r"github\.com/.+\.git"


def origin(git_url: str | Column) -> Column:
    """Human label of a package's source.

    The host test ignores ASCII case while the ``owner/repo`` offset uses the
    case-sensitive position of ``github.com`` (0 when absent), exactly as the
    catalog's listing query does: the URL less its last four characters, from
    1-based position ``p + 11``.
    """
    u = col(git_url)
    low = ascii_lower(u)
    p = F.instr(u, GITHUB_HOST)
    head = u.substr(F.lit(1), F.greatest(F.length(u) - 4, F.lit(0)))
    owner_repo = head.substr(p + 11, F.lit(2147483647))
    return (F.when(u.isNull(), F.lit(None).cast("string"))
            .when(low.contains(AUR_HOST), F.lit("AUR"))
            .when(low.contains(GITHUB_HOST), F.concat(F.lit("Github ("), owner_repo, F.lit(")")))
            .otherwise(F.concat(F.lit("Git ("), u, F.lit(")"))))


def is_vcs(name: str | Column) -> Column:
    """True for packages built from a version-control head."""
    return col(name).rlike(VCS_NAME_PATTERN)


def recipe_dir(pkgbuild_path: str | Column) -> Column:
    """Folder of the recipe: the path less its last ``/`` and what follows, ``.`` without one."""
    p = col(pkgbuild_path)
    return F.when(F.instr(p, "/") == 0, F.lit(".")).otherwise(
        F.regexp_extract(p, r"^(?s)(.*)/[^/]*\z", 1))


def _between_first_and_last(u: Column, first: str, last: str) -> Column:
    return F.regexp_extract(u, r"^(?s).*?" + first.replace(".", r"\.") + r"(.*)" + last.replace(".", r"\."), 1)


def recipe_url(git_url: str | Column, pkgbuild_path: str | Column) -> Column:
    """Public web address of the recipe text, for registry and GitHub sources only."""
    u = col(git_url)
    p = col(pkgbuild_path)
    aur = F.concat(F.lit(AUR_RECIPE_PREFIX), _between_first_and_last(u, AUR_HOST + "/", ".git"))
    gh = F.concat(F.lit(GITHUB_RAW_PREFIX), _between_first_and_last(u, GITHUB_HOST + "/", ".git"),
                  F.lit("/master/"), p)
    return (F.when(u.rlike(AUR_URL_PATTERN), aur)
            .when(u.rlike(GITHUB_URL_PATTERN), gh))


def supported_host(git_url: str | Column) -> Column:
    """Recipes can be fetched only from the registry and from GitHub."""
    u = col(git_url)
    return u.rlike(AUR_URL_PATTERN) | u.rlike(GITHUB_URL_PATTERN)
