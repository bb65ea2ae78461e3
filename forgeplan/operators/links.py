"""Tracker repository links: selection by VCS, existence checks, mismatches and health.

Every "url OR root_url" condition of the original job is written as an equi-join on
the exploded pair of paths, so that no plan contains a Cartesian or nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.functions.paths import blank, link_paths, norm_dir
from forgeplan.session import spread

GIT = "Git"
MERCURIAL = "Mercurial"
VCS_SPELLINGS = {GIT: (GIT, "Repository::Git"), MERCURIAL: (MERCURIAL, "Repository::Mercurial")}
# Link types the tracker knows, each also valid with the 'Repository::' prefix.
KNOWN_TYPES = ("Git", "Mercurial", "Subversion", "Filesystem", "Bazaar", "Cvs", "Darcs")


class IncompleteInventory(RuntimeError):
    """The file inventory misses folders that must exist, as when a disk is not mounted."""


def require_folders(fs_entries: DataFrame, repo_paths: DataFrame | None = None, base: str | None = None) -> None:
    """Fail if the inventory has no folder, or none below ``base`` although ``repo_paths`` has
    repositories there: every link would look broken."""
    dirs = fs_entries.filter(F.col("kind") == "dir")
    if base is not None:
        dirs = dirs.filter(F.col("path").startswith(base.rstrip("/") + "/"))
    if dirs.isEmpty() and (repo_paths is None or not repo_paths.filter(F.col("path").isNotNull()).isEmpty()):
        raise IncompleteInventory(f"the inventory has no folder below {base or '/'}")


def vcs_of(type_col) -> F.Column:
    """'Git' or 'Mercurial' for either spelling of the type, else NULL (exact case, no trimming)."""
    expr = None
    for vcs, spellings in VCS_SPELLINGS.items():
        cond = type_col.isin(*spellings)
        expr = F.when(cond, F.lit(vcs)) if expr is None else expr.when(cond, F.lit(vcs))
    return expr


def links_by_vcs(links: DataFrame, vcs: str | None = None) -> DataFrame:
    """Links of one VCS (or of both when ``vcs`` is None) with a ``vcs`` column; repeats kept."""
    out = links.select(vcs_of(F.col("type")).alias("vcs"), "id", "project_id", "url", "root_url", "type")
    if vcs is None:
        return out.filter(F.col("vcs").isNotNull())
    return out.filter(F.col("vcs") == vcs)


def existing_dirs(fs_entries: DataFrame, distinct: bool = True) -> DataFrame:
    """Normalised paths of directories in the inventory (distinct unless only tested for existence)."""
    dirs = fs_entries.filter(F.col("kind") == "dir").select(norm_dir(F.col("path")).alias("dir_key"))
    return dirs.distinct() if distinct else dirs


def probe_paths(links: DataFrame, repo_paths: DataFrame | None = None) -> DataFrame:
    """Every path the jobs test: non-empty link paths, each also with '/.hg', and forge repository paths."""
    raw = links.select(F.explode(link_paths(F.col("url"), F.col("root_url"))).alias("path"))
    probes = raw.select(F.explode(F.array(F.col("path"), F.concat(F.col("path"), F.lit("/.hg")))).alias("path"))
    if repo_paths is not None:
        probes = probes.unionByName(repo_paths.select("path").filter(F.col("path").isNotNull()))
    return probes.distinct()


def probe_dirs(paths: DataFrame, fs_entries: DataFrame) -> DataFrame:
    """(path, exists) for each distinct path, comparing normalised paths case-sensitively."""
    dirs = existing_dirs(fs_entries)
    probed = paths.select("path").distinct().withColumn("dir_key", norm_dir(F.col("path")))
    return probed.join(spread(dirs.withColumn("exists", F.lit(True))), "dir_key", "left").select(
        "path", F.coalesce(F.col("exists"), F.lit(False)).alias("exists")
    )


def broken_links(links: DataFrame, fs_entries: DataFrame, vcs: str) -> DataFrame:
    """Ids of links of ``vcs`` for which neither url nor root_url is present.

    Git tests the path itself, Mercurial tests '<path>/.hg'. NULL and empty paths are
    never present. Two anti/semi joins on the normalised path; no OR condition.
    """
    chosen = links_by_vcs(links, vcs).select("id", "url", "root_url")
    suffix = "/.hg" if vcs == MERCURIAL else ""
    candidates = chosen.select("id", F.explode(link_paths(F.col("url"), F.col("root_url"))).alias("path")).select(
        "id", norm_dir(F.concat(F.col("path"), F.lit(suffix))).alias("dir_key")
    )
    present = candidates.join(spread(existing_dirs(fs_entries, distinct=False)), "dir_key", "left_semi").select("id")
    return chosen.select("id").distinct().join(spread(present), "id", "left_anti")


def link_path_keys(links: DataFrame) -> DataFrame:
    """(id, project_id, path_key): each non-NULL url and root_url of a link, lower-cased."""
    return links.select(
        "id",
        "project_id",
        F.explode(F.filter(F.array("url", "root_url"), lambda p: p.isNotNull())).alias("path"),
    ).select("id", "project_id", F.lower("path").alias("path_key"))


def mismatched_links(links: DataFrame, projects: DataFrame, repos: DataFrame) -> DataFrame:
    """Ids of links whose url or root_url is a repository's path (ignoring case) while the
    linked project's name differs from the repository's name (ignoring case).

    ``repos`` has columns ``path`` and ``name``. A link whose project row is missing is
    never listed; a link matching several repositories is listed if any one differs.
    """
    repo_keys = repos.filter(F.col("path").isNotNull()).select(
        F.lower("path").alias("path_key"), F.lower("name").alias("repo_name_key")
    ).distinct()
    project_names = projects.select(F.col("id").alias("project_id"), F.lower("name").alias("project_name_key"))
    hits = link_path_keys(links).join(spread(repo_keys), "path_key").join(spread(project_names), "project_id")
    return hits.filter(~F.col("project_name_key").eqNullSafe(F.col("repo_name_key"))).select("id").distinct()


def without_linked(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Candidates (project_id, path, ...) whose project has no link and whose path (ignoring case)
    no link uses as url or root_url. NULL link values match nothing."""
    linked_projects = links.select("project_id").filter(F.col("project_id").isNotNull())
    used_paths = link_path_keys(links).select("path_key")
    return (
        candidates.join(spread(linked_projects), "project_id", "left_anti")
        .withColumn("path_key", F.lower("path"))
        .join(spread(used_paths), "path_key", "left_anti")
        .drop("path_key")
    )


def paths_linked_twice(links: DataFrame) -> DataFrame:
    """Normalised link paths (lower case, single '/', no trailing '/') used by two or more projects."""
    keyed = links.select(
        "id", "project_id", F.explode(link_paths(F.col("url"), F.col("root_url"))).alias("path")
    ).select("id", "project_id", norm_dir(F.lower("path")).alias("path"))
    grouped = keyed.groupBy("path").agg(
        F.array_sort(F.collect_set("project_id")).alias("project_ids"),
        F.array_sort(F.collect_set("id")).alias("link_ids"),
    )
    return grouped.select(
        "path", F.size("project_ids").cast("bigint").alias("n_projects"), "project_ids", "link_ids"
    ).filter(F.col("n_projects") >= 2)


def repos_without_links(repo_paths: DataFrame, links: DataFrame) -> DataFrame:
    """Forge repositories (forge, repo_id, path) whose path no link uses, ignoring case."""
    used = link_path_keys(links).select("path_key")
    return (
        repo_paths.filter(F.col("path").isNotNull())
        .select("forge", "repo_id", "path")
        .dropDuplicates(["forge", "repo_id"])
        .withColumn("path_key", F.lower("path"))
        .join(used, "path_key", "left_anti")
        .drop("path_key")
    )


def known_type(type_col) -> F.Column:
    names = list(KNOWN_TYPES) + [f"Repository::{t}" for t in KNOWN_TYPES]
    return type_col.isin(*names)


def validate_links(links: DataFrame, projects: DataFrame) -> DataFrame:
    """Every link row with its first problem, or NULL when valid.

    Problems, in order: 'no_path' (url and root_url both NULL or empty),
    'unknown_project', 'unknown_type', 'duplicate_id' (another row has the id).
    The id multiplicity comes from an aggregate joined back, not a window, so a hot id
    is counted with map-side partial aggregation.
    """
    ids = projects.select(F.col("id").alias("project_id"), F.lit(True).alias("_known")).distinct()
    counts = links.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    joined = links.join(ids, "project_id", "left").join(counts, "id", "left")
    reason = (
        F.when(blank(F.col("url")) & blank(F.col("root_url")), F.lit("no_path"))
        .when(F.col("_known").isNull(), F.lit("unknown_project"))
        .when(~F.coalesce(known_type(F.col("type")), F.lit(False)), F.lit("unknown_type"))
        .when(F.col("_n") > 1, F.lit("duplicate_id"))
    )
    return joined.select(*links.columns, reason.alias("reason"))


def link_churn(before: DataFrame, after: DataFrame) -> DataFrame:
    """What came and went between two link snapshots, by project and path.

    Links whose id is in both snapshots are left out, even if edited. A project's path (root_url,
    else url, in lower case; NULL without either) is 're-added' if links to it were both removed
    and added, else 'removed' or 'added'.
    """
    path = F.lower(F.coalesce(F.nullif("root_url", F.lit("")), F.nullif("url", F.lit(""))))

    def only(links: DataFrame, other: DataFrame, gone: bool) -> DataFrame:
        fresh = links.join(other.select("id"), "id", "left_anti")
        return fresh.select("project_id", path.alias("path"), "id", F.lit(gone).alias("gone"))

    def ids(gone: bool) -> F.Column:
        return F.array_sort(F.collect_set(F.when(F.col("gone") == gone, F.col("id"))))

    moved = only(before, after, True).unionByName(only(after, before, False))
    change = F.when(F.size("added_ids") == 0, "removed").when(F.size("removed_ids") == 0, "added").otherwise("re-added")
    return (
        moved.groupBy("project_id", "path")
        .agg(ids(True).alias("removed_ids"), ids(False).alias("added_ids"))
        .select("project_id", "path", change.alias("change"), "removed_ids", "added_ids")
    )


def links_without_authority(links: DataFrame, repo_paths: DataFrame, accounts: DataFrame, authorized: DataFrame) -> DataFrame:
    """Links to catalogued repositories none of whose owners holds an allowed role in the project.

    ``repo_paths`` is (forge, repo_id, path) and ``accounts`` (forge, repo_id, user_id). The
    reason is 'no_account' if no owner has a tracker account, else 'no_role'.
    """
    repos = repo_paths.select("forge", "repo_id", F.lower("path").alias("path_key")).distinct()
    owners = link_path_keys(links).join(repos, "path_key").join(accounts, ["forge", "repo_id"], "left")
    judged = owners.join(authorized.withColumn("_ok", F.lit(True)), ["user_id", "project_id"], "left")
    return (
        judged.groupBy(F.col("id").alias("link_id"), "project_id")
        .agg(F.count("_ok").alias("_ok"), F.count("user_id").alias("_accounts"))
        .filter(F.col("_ok") == 0)
        .select("link_id", "project_id", F.when(F.col("_accounts") == 0, "no_account").otherwise("no_role").alias("reason"))
    )
