"""Reviews of owners, accounts, links and mounts that people act on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.operators import forge, links as L, people
from forgeplan.operators.members import authorized_members
from forgeplan.operators.mounts import mount_check
from forgeplan.queries.reconcile import run_both
from forgeplan.session import fresh_dir, spread
from forgeplan.sources.tables import Tables


def repo_accounts(t: Tables) -> DataFrame:
    """(forge, repo_id, user_id): the tracker accounts of each repository's owner."""
    args = (t.forge_repos, t.forge_users, t.email_addresses, t.tracker_users)
    hashed = forge.resolve_owner_accounts_hashed(*args).withColumn("forge", F.lit(forge.HASHED))
    return hashed.unionByName(forge.resolve_owner_accounts_named(*args).withColumn("forge", F.lit(forge.NAMED)))


def repo_projects(t: Tables) -> DataFrame:
    """(forge, repo_id, project_id): the tracker projects of each repository's name."""
    hashed = forge.match_repo_projects_hashed(t.forge_repos, t.projects).withColumn("forge", F.lit(forge.HASHED))
    return hashed.unionByName(forge.match_repo_projects_named(t.forge_repos, t.projects).withColumn("forge", F.lit(forge.NAMED)))


def forge_mount_check(spark: SparkSession, root: str) -> DataFrame:
    """Per forge: whether its repository folder is mounted, and the links at risk if not."""
    t = Tables(spark, root)
    return mount_check(t.forge_repos, t.named_settings, t.fs_entries, t.repo_links)


def forge_owner_link_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per forge account that owns repositories: how many are linked after the nightly run,
    have no tracker account or project, lack a role, or lost their place to another link."""
    t = Tables(spark, root)
    key = ["forge", "repo_id"]
    final = run_both(t, fresh_dir(spark, "owner-coverage"))
    used = L.link_path_keys(final).select("path_key")
    linked = forge.all_repo_paths(t.forge_repos).withColumn("path_key", F.lower("path")).join(spread(used), "path_key", "left_semi")
    pairs = repo_accounts(t).join(spread(repo_projects(t)), key)
    allowed = pairs.join(spread(authorized_members(t.members, t.tracker_roles)), ["user_id", "project_id"], "left_semi")

    users = t.forge_users.select("forge", "user_id", "email").dropDuplicates(["forge", "user_id"])
    owned = t.forge_repos.select("forge", "repo_id", F.col("owner_id").alias("user_id")).distinct().join(spread(users), ["forge", "user_id"])
    for name, repos in (("_linked", linked), ("_matched", pairs), ("_allowed", allowed)):
        owned = owned.join(spread(repos.select(*key).distinct().withColumn(name, F.lit(True))), key, "left")
    outcome = (
        F.when(F.col("_linked"), "linked")
        .when(F.col("_matched").isNull(), "unmatched")
        .when(F.col("_allowed").isNull(), "no_role")
        .otherwise("displaced")
    )
    counts = [
        F.count(F.when(F.col("_outcome") == name, 1)).alias(f"n_{name}") for name in ("linked", "no_role", "unmatched", "displaced")
    ]
    return owned.withColumn("_outcome", outcome).groupBy("forge", "user_id", "email").agg(F.count(F.lit(1)).alias("n_repos"), *counts)


def link_churn_between_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Links that came, went, or were deleted and added again since the snapshot before."""
    t = Tables(spark, root)
    return L.link_churn(t.repo_links_prior, t.repo_links)


def links_without_authority(spark: SparkSession, root: str) -> DataFrame:
    """Links that the repository's owner would not be granted today."""
    t = Tables(spark, root)
    return L.links_without_authority(
        t.repo_links, forge.all_repo_paths(t.forge_repos), repo_accounts(t), authorized_members(t.members, t.tracker_roles)
    )


def person_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Tracker and forge accounts grouped by the person who holds them."""
    t = Tables(spark, root)
    return people.person_accounts(t.tracker_users, t.email_addresses, t.forge_users)


def single_person_projects(spark: SparkSession, root: str) -> DataFrame:
    """Projects that only one person can look after, to find a successor in time."""
    t = Tables(spark, root)
    persons = people.person_accounts(t.tracker_users, t.email_addresses, t.forge_users)
    return people.single_person_projects(t.projects, t.repo_links, t.tracker_users, authorized_members(t.members, t.tracker_roles), persons)
