"""Jobs over forge catalogues, tracker identities and repository links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.operators import forge
from forgeplan.operators import links as L
from forgeplan.operators.candidates import candidate_repos
from forgeplan.operators.conflicts import resolve_conflicts
from forgeplan.operators.members import authorized_members as _authorized
from forgeplan.plans import reconcile as R
from forgeplan.session import fresh_dir
from forgeplan.sinks.snapshots import split_valid_links
from forgeplan.sources.tables import Tables


def hashed_repo_paths(spark: SparkSession, root: str) -> DataFrame:
    return forge.hashed_repo_paths(Tables(spark, root).forge_repos)


def named_repo_paths(spark: SparkSession, root: str) -> DataFrame:
    return forge.named_repo_paths(Tables(spark, root).forge_repos)


def repo_owner_emails(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forge.repo_owner_emails(t.forge_repos, t.forge_users)


def resolve_owner_accounts_hashed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forge.resolve_owner_accounts_hashed(t.forge_repos, t.forge_users, t.email_addresses, t.tracker_users)


def resolve_owner_accounts_named(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forge.resolve_owner_accounts_named(t.forge_repos, t.forge_users, t.email_addresses, t.tracker_users)


def match_repo_projects_hashed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forge.match_repo_projects_hashed(t.forge_repos, t.projects)


def match_repo_projects_named(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forge.match_repo_projects_named(t.forge_repos, t.projects)


def authorized_members(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _authorized(t.members, t.tracker_roles)


def link_candidates_hashed(spark: SparkSession, root: str) -> DataFrame:
    return R.hashed_candidates(Tables(spark, root))


def link_candidates_named(spark: SparkSession, root: str) -> DataFrame:
    return R.named_candidates(Tables(spark, root))


def links_by_vcs(spark: SparkSession, root: str) -> DataFrame:
    return L.links_by_vcs(Tables(spark, root).repo_links)


def probe_repo_dirs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    repo_paths = forge.hashed_repo_paths(t.forge_repos).select("path").unionByName(
        forge.named_repo_paths(t.forge_repos).select("path")
    )
    L.require_folders(t.fs_entries)
    return L.probe_dirs(L.probe_paths(t.repo_links, repo_paths), t.fs_entries)


def broken_git_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.broken_links(t.repo_links, t.fs_entries, L.GIT)


def broken_hg_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.broken_links(t.repo_links, t.fs_entries, L.MERCURIAL)


def mismatched_links_hashed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.mismatched_hashed(t.repo_links, t)


def mismatched_links_named(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.mismatched_named(t.repo_links, t)


def unlinked_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.without_linked(R.hashed_candidates(t), t.repo_links)


def resolve_link_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolve_conflicts(L.without_linked(R.hashed_candidates(t), t.repo_links))


def paths_linked_twice(spark: SparkSession, root: str) -> DataFrame:
    return L.paths_linked_twice(Tables(spark, root).repo_links)


def repos_without_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    paths = forge.hashed_repo_paths(t.forge_repos).select(F.lit(forge.HASHED).alias("forge"), "repo_id", "path").unionByName(
        forge.named_repo_paths(t.forge_repos).select(F.lit(forge.NAMED).alias("forge"), "repo_id", "path")
    )
    return L.repos_without_links(paths, t.repo_links)


def ambiguous_repo_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    matches = forge.match_repo_projects_hashed(t.forge_repos, t.projects)
    names = forge.forge_rows(t.forge_repos, forge.HASHED).select("repo_id", "repo_name").dropDuplicates(["repo_id"])
    grouped = matches.groupBy("repo_id").agg(F.array_sort(F.collect_set("project_id")).alias("project_ids"))
    return (
        grouped.select("repo_id", F.size("project_ids").cast("bigint").alias("n_projects"), "project_ids")
        .filter(F.col("n_projects") >= 2)
        .join(names, "repo_id")
        .select("repo_id", "repo_name", "n_projects", "project_ids")
    )


def email_collisions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    defaults = t.email_addresses.filter((F.col("is_default") == 1) & F.col("address").isNotNull())
    grouped = defaults.groupBy(F.lower("address").alias("address")).agg(F.array_sort(F.collect_set("user_id")).alias("user_ids"))
    return grouped.select("address", F.size("user_ids").cast("bigint").alias("n_users"), "user_ids").filter(F.col("n_users") >= 2)


def unmatched_forge_owners(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    owned = t.forge_repos.filter(F.col("owner_id").isNotNull()).groupBy("forge", F.col("owner_id").alias("user_id")).agg(
        F.countDistinct("repo_id").alias("n_repos")
    )
    users = t.forge_users.select("forge", "user_id", "email").dropDuplicates(["forge", "user_id"])
    kinds = (
        t.email_addresses.filter(F.col("address").isNotNull())
        .join(t.tracker_users.select(F.col("id").alias("user_id"), "type"), "user_id", "left")
        .groupBy(F.lower("address").alias("email_key"))
        .agg(F.bool_or((F.col("is_default") == 1) & F.coalesce(F.col("type") == "User", F.lit(False))).alias("_usable"))
    )
    joined = users.join(owned, ["forge", "user_id"]).withColumn("email_key", F.lower("email")).join(kinds, "email_key", "left")
    reason = (
        F.when(F.col("email").isNull(), F.lit("no_email"))
        .when(F.col("_usable").isNotNull(), F.lit("non_default"))
        .otherwise(F.lit("unknown"))
    )
    return joined.filter(~F.coalesce(F.col("_usable"), F.lit(False))).select(
        "forge", "user_id", "email", "n_repos", reason.alias("reason")
    )


def unowned_linked_projects(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    n_links = t.repo_links.groupBy("project_id").agg(F.countDistinct("id").alias("n_links"))
    owned = _authorized(t.members, t.tracker_roles).select("project_id").distinct()
    return (
        t.projects.select(F.col("id").alias("project_id"), "identifier", "status")
        .join(n_links, "project_id")
        .join(owned, "project_id", "left_anti")
    )


def link_health_by_project(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    links = t.repo_links
    broken = L.broken_links(links, t.fs_entries, L.GIT).unionByName(L.broken_links(links, t.fs_entries, L.MERCURIAL)).distinct()
    mismatched = R.mismatched_hashed(links, t).unionByName(R.mismatched_named(links, t)).distinct()
    flagged = (
        links.select("id", "project_id", "type")
        .join(broken.withColumn("_b", F.lit(True)), "id", "left")
        .join(mismatched.withColumn("_m", F.lit(True)), "id", "left")
        .groupBy("project_id", "id")
        .agg(
            F.bool_or(F.coalesce(F.col("_b"), F.lit(False))).alias("b"),
            F.bool_or(F.coalesce(F.col("_m"), F.lit(False))).alias("m"),
            F.bool_or(~F.coalesce(F.col("type").isin(*L.VCS_SPELLINGS[L.GIT], *L.VCS_SPELLINGS[L.MERCURIAL]), F.lit(False))).alias("u"),
        )
    )
    per_project = flagged.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count(F.when(F.col("b"), 1)).alias("n_broken"),
        F.count(F.when(~F.col("b") & F.col("m"), 1)).alias("n_mismatched"),
        F.count(F.when(F.col("u"), 1)).alias("n_unchecked"),
    )
    known = t.projects.select(F.col("id").alias("project_id"), F.lit(True).alias("_k"))
    return per_project.join(known, "project_id", "left").select(
        "project_id", F.coalesce(F.col("_k"), F.lit(False)).alias("known_project"), "n_links", "n_broken", "n_mismatched", "n_unchecked"
    )


def candidate_blockers_hashed(spark: SparkSession, root: str) -> DataFrame:
    """For each hashed repository, the first step of the reconciliation that stops it, or 'accepted'."""
    t = Tables(spark, root)
    repos = t.forge_repos
    hashed = forge.forge_rows(repos, forge.HASHED).select("repo_id").distinct()
    owners = forge.repo_owner_emails(forge.forge_rows(repos, forge.HASHED), t.forge_users).select("repo_id").distinct()
    accounts = forge.resolve_owner_accounts_hashed(repos, t.forge_users, t.email_addresses, t.tracker_users)
    projects = forge.match_repo_projects_hashed(repos, t.projects)
    authorized = _authorized(t.members, t.tracker_roles)
    with_role = accounts.join(projects, "repo_id").join(authorized, ["user_id", "project_id"], "left_semi").select("repo_id").distinct()
    paths = forge.hashed_repo_paths(repos).filter(F.col("path").isNotNull()).select("repo_id", "path").distinct()
    candidates = R.hashed_candidates(t)
    unlinked = L.without_linked(candidates, t.repo_links)
    accepted = resolve_conflicts(unlinked)

    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("repo_id").distinct().withColumn(name, F.lit(True))

    flags = (
        hashed.join(flag(owners, "_owner"), "repo_id", "left")
        .join(flag(accounts, "_account"), "repo_id", "left")
        .join(flag(projects, "_project"), "repo_id", "left")
        .join(flag(with_role, "_role"), "repo_id", "left")
        .join(flag(candidate_repos(unlinked, paths), "_unlinked"), "repo_id", "left")
        .join(flag(candidate_repos(accepted, paths), "_accepted"), "repo_id", "left")
    )
    outcome = (
        F.when(F.col("_owner").isNull(), "no_owner")
        .when(F.col("_account").isNull(), "no_account")
        .when(F.col("_project").isNull(), "no_project")
        .when(F.col("_role").isNull(), "no_role")
        .when(F.col("_unlinked").isNull(), "linked")
        .when(F.col("_accepted").isNull(), "conflict")
        .otherwise("accepted")
    )
    return flags.select("repo_id", outcome.alias("outcome"))


def validate_repo_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link row with its first problem (NULL when valid); valid rows are written to a
    clean snapshot and the others, with their reason, to a quarantine table."""
    t = Tables(spark, root)
    clean, quarantine = split_valid_links(L.validate_links(t.repo_links, t.projects), fresh_dir(spark, "validated-links"))
    return clean.select("id", "project_id", F.lit(None).cast("string").alias("reason")).unionByName(
        quarantine.select("id", "project_id", "reason")
    )
