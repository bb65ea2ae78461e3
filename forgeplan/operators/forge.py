"""Forge catalogues: repository paths, owners, and their matches in the tracker.

Names and e-mails are compared ignoring letter case only (``lower`` on both sides),
so accents and trailing spaces stay significant. Each comparison is an equi-join
on the lower-cased value, which Spark can hash-partition or broadcast as sizes allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.functions.paths import last_segment
from forgeplan.session import spread

HASHED = "hashed"
NAMED = "named"
HASHED_BASE = "/var/forge/repositories"
NAMED_BASE = "/srv/named"
GIT_TYPE = "Repository::Git"
HG_TYPE = "Repository::Mercurial"


def single_base(base: str | list[str] | tuple[str, ...]) -> str:
    """The named forge's repository base; anything but exactly one configured value is an error."""
    if isinstance(base, str):
        return base
    values = list(base)
    if len(values) != 1:
        raise ValueError(f"exactly one named-forge base path must be configured, got {len(values)}")
    return values[0]


def forge_rows(df: DataFrame, forge: str) -> DataFrame:
    return df.filter(F.col("forge") == forge)


def hashed_repo_paths(forge_repos: DataFrame, base: str = HASHED_BASE) -> DataFrame:
    """Path '<base>/<hashed_path>.git' and link type of each hashed-forge repository row."""
    return forge_rows(forge_repos, HASHED).select(
        "repo_id",
        "repo_name",
        F.concat(F.lit(base + "/"), F.col("hashed_path"), F.lit(".git")).alias("path"),
        F.lit(GIT_TYPE).alias("type"),
    )


def named_repo_paths(forge_repos: DataFrame, base: str | list[str] = NAMED_BASE) -> DataFrame:
    """Path '<base>/<repo_name>', short name and tracker link type of each named-forge repository row."""
    root = single_base(base)
    rtype = F.col("repo_type")
    return forge_rows(forge_repos, NAMED).select(
        "repo_id",
        "repo_name",
        F.concat(F.lit(root + "/"), F.col("repo_name")).alias("path"),
        last_segment(F.col("repo_name")).alias("name"),
        F.when(rtype == "hg", F.lit(HG_TYPE)).when(rtype == "git", F.lit(GIT_TYPE)).otherwise(rtype).alias("type"),
    )


def all_repo_paths(forge_repos: DataFrame, hashed_base: str = HASHED_BASE, named_base: str = NAMED_BASE) -> DataFrame:
    """(forge, repo_id, path) of the repositories of both forges."""
    hashed = hashed_repo_paths(forge_repos, hashed_base).select(F.lit(HASHED).alias("forge"), "repo_id", "path")
    return hashed.unionByName(named_repo_paths(forge_repos, named_base).select(F.lit(NAMED).alias("forge"), "repo_id", "path"))


def configured_bases(named_settings: DataFrame) -> list[str]:
    """The repository folders that the named forge's own settings name; two are enough to know it's too many."""
    found = named_settings.filter((F.col("section") == "paths") & F.col("value").isNotNull())
    return [r.value.rstrip("/") for r in found.select("id", "value").distinct().limit(2).collect()]


def configured_base(named_settings: DataFrame) -> str | None:
    """The named forge's repository folder by its own settings; None unless exactly one is set."""
    bases = configured_bases(named_settings)
    return bases[0] if len(bases) == 1 else None


def hashed_repo_names(forge_repos: DataFrame) -> DataFrame:
    """(repo_id, name_key) of hashed-forge repositories."""
    return forge_rows(forge_repos, HASHED).select("repo_id", F.lower("repo_name").alias("name_key")).distinct()


def project_names(projects: DataFrame) -> DataFrame:
    """(project_id, name_key) of all projects that have a name."""
    return projects.filter(F.col("name").isNotNull()).select(F.col("id").alias("project_id"), F.lower("name").alias("name_key")).distinct()


def repo_owner_emails(forge_repos: DataFrame, forge_users: DataFrame) -> DataFrame:
    """Inner match of repositories to their owner account on the same forge (repeats multiply)."""
    r = forge_repos.alias("r")
    u = forge_users.alias("u")
    return r.join(u, (F.col("r.forge") == F.col("u.forge")) & (F.col("r.owner_id") == F.col("u.user_id")), "inner").select(
        F.col("r.forge").alias("forge"), "r.repo_id", "r.repo_name", "r.owner_id", F.col("u.email").alias("email")
    )


def default_user_addresses(email_addresses: DataFrame, tracker_users: DataFrame, active_only: bool) -> DataFrame:
    """(email_key, user_id) for default addresses of accounts of type 'User' (and status 1 if asked)."""
    users = tracker_users.filter(F.col("type") == "User")
    if active_only:
        users = users.filter(F.col("status") == 1)
    addresses = email_addresses.filter((F.col("is_default") == 1) & F.col("address").isNotNull()).select(
        F.lower("address").alias("email_key"), "user_id"
    )
    return addresses.join(spread(users.select(F.col("id").alias("user_id"))), "user_id", "left_semi")


def owner_accounts(
    forge_repos: DataFrame,
    forge_users: DataFrame,
    email_addresses: DataFrame,
    tracker_users: DataFrame,
    forge: str,
    active_only: bool,
) -> DataFrame:
    """Distinct (repo_id, user_id): the repository owner's e-mail is a default address of that account.

    Owners are resolved per forge account first, so a robot account that owns many
    repositories is matched once; the repository join that follows is on the owner
    id, where adaptive execution splits a hot owner's partition. Copies of rows are
    removed once, at the end.
    """
    users = forge_rows(forge_users, forge).filter(F.col("email").isNotNull())
    addresses = default_user_addresses(email_addresses, tracker_users, active_only).withColumnRenamed("user_id", "tracker_user_id")
    account_of = (
        users.select("user_id", F.lower("email").alias("email_key"))
        .join(spread(addresses), "email_key")
        .select(F.col("user_id").alias("owner_id"), "tracker_user_id")
    )
    repos = forge_rows(forge_repos, forge).select("repo_id", "owner_id").filter(F.col("owner_id").isNotNull())
    return repos.join(spread(account_of), "owner_id").select("repo_id", F.col("tracker_user_id").alias("user_id")).distinct()


def resolve_owner_accounts_hashed(forge_repos, forge_users, email_addresses, tracker_users) -> DataFrame:
    """Every tracker account of type 'User', any status, whose default address is the owner's e-mail."""
    return owner_accounts(forge_repos, forge_users, email_addresses, tracker_users, HASHED, active_only=False)


def resolve_owner_accounts_named(forge_repos, forge_users, email_addresses, tracker_users) -> DataFrame:
    """The lowest-id active 'User' account whose default address is the owner's e-mail; one per repository."""
    matches = owner_accounts(forge_repos, forge_users, email_addresses, tracker_users, NAMED, active_only=True)
    return matches.groupBy("repo_id").agg(F.min("user_id").alias("user_id"))


def match_repo_projects_hashed(forge_repos: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct (repo_id, project_id) where the repository name equals the project name, ignoring case."""
    return hashed_repo_names(forge_repos).join(spread(project_names(projects)), "name_key").select("repo_id", "project_id").distinct()


def match_repo_projects_named(forge_repos: DataFrame, projects: DataFrame, base: str | list[str] = NAMED_BASE) -> DataFrame:
    """(repo_id, project_id): the lowest-id active project whose name equals the repository's short name.

    Projects are reduced to one row per lower-cased name before the join, so the
    join never multiplies rows.
    """
    repos = named_repo_paths(forge_repos, base).select("repo_id", F.lower("name").alias("name_key")).distinct()
    first_project = (
        projects.filter((F.col("status") == 1) & F.col("name").isNotNull())
        .groupBy(F.lower("name").alias("name_key"))
        .agg(F.min("id").alias("project_id"))
    )
    return repos.join(spread(first_project), "name_key").select("repo_id", "project_id")
