"""Candidate links between forge repositories and tracker projects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.session import spread


def link_candidates(repo_projects: DataFrame, repo_accounts: DataFrame, authorized: DataFrame, repo_paths: DataFrame) -> DataFrame:
    """Distinct (project_id, path, type) where a repository R matches the project, R's owner
    resolves to a tracker user, and that user holds an allowed role in the project.

    ``repo_projects`` is (repo_id, project_id), ``repo_accounts`` (repo_id, user_id),
    ``authorized`` (user_id, project_id) and ``repo_paths`` (repo_id, path, type).
    The role check is a semi-join on (user_id, project_id), all joins are equi-joins.
    """
    paths = repo_paths.filter(F.col("path").isNotNull()).select("repo_id", "path", "type")
    pairs = repo_projects.join(spread(repo_accounts), "repo_id").join(spread(authorized), ["user_id", "project_id"], "left_semi")
    return pairs.select("repo_id", "project_id").join(spread(paths), "repo_id").select("project_id", "path", "type").distinct()


def owned_name_candidates(
    repo_names: DataFrame, repo_accounts: DataFrame, authorized: DataFrame, project_names: DataFrame, repo_paths: DataFrame
) -> DataFrame:
    """The same where a repository matches every project of its name.

    ``repo_names`` is (repo_id, name_key) and ``project_names`` (project_id, name_key). Users are
    given the names of the projects they are authorized in, and repositories the names their owners
    use, so the join is on user and name at once: a name that very many projects and repositories
    share is paired only where a role allows a link.
    """
    grants = authorized.join(spread(project_names), "project_id").select("user_id", "name_key", "project_id")
    owned = repo_accounts.join(spread(repo_names), "repo_id").select("user_id", "name_key", "repo_id")
    paths = repo_paths.filter(F.col("path").isNotNull()).select("repo_id", "path", "type")
    pairs = owned.join(spread(grants), ["user_id", "name_key"]).select("repo_id", "project_id").distinct()
    return pairs.join(spread(paths), "repo_id").select("project_id", "path", "type").distinct()


def candidate_repos(candidates: DataFrame, repo_paths: DataFrame) -> DataFrame:
    """(repo_id) of repositories whose path appears among ``candidates``."""
    return repo_paths.select("repo_id", "path").join(candidates.select("path").distinct(), "path", "left_semi").select("repo_id").distinct()
