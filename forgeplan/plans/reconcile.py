"""Reconciliation of tracker repository links with a forge catalogue.

Each job returns a change set ``(action, reason, link_id, project_id, path, type)``:
first deletes of broken links, then deletes of mismatched links among the rest, then
inserts of new links, one per project and path, accepted first-come. Nothing is
modified until a sink applies the change set.

Hashed forge: Git links are checked, any user and project status qualifies, every
hashed repository can trigger a mismatch, inserts are Git links.
Named forge: Mercurial links are checked, users and projects must be active and
resolve to the lowest id, only resolvable repositories trigger mismatches, inserts
take the repository's own type.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.operators import forge
from forgeplan.operators.candidates import link_candidates, owned_name_candidates
from forgeplan.operators.conflicts import resolve_conflicts
from forgeplan.operators.links import GIT, MERCURIAL, broken_links, mismatched_links, require_folders, without_linked
from forgeplan.operators.members import ALLOWED_ROLES, authorized_members
from forgeplan.session import fresh_dir, materialize, spread
from forgeplan.sources.tables import Tables

CHANGE_COLUMNS = ["action", "reason", "link_id", "project_id", "path", "type"]


def _deletes(links: DataFrame, ids: DataFrame, reason: str) -> DataFrame:
    return (
        links.join(spread(ids), "id", "left_semi")
        .select(
            F.lit("delete").alias("action"),
            F.lit(reason).alias("reason"),
            F.col("id").alias("link_id"),
            "project_id",
            F.col("url").alias("path"),
            "type",
        )
        .distinct()
    )


def _inserts(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        F.lit("insert").alias("action"),
        F.lit("new").alias("reason"),
        F.lit(None).cast("bigint").alias("link_id"),
        "project_id",
        "path",
        "type",
    )


@dataclass
class Rules:
    """How one forge judges links: ids of broken and of mismatched ones, and all candidate links."""

    broken: Callable[[DataFrame], DataFrame]
    mismatched: Callable[[DataFrame], DataFrame]
    candidates: DataFrame


def deletes_of(links: DataFrame, rules: Rules) -> DataFrame:
    """Deletes of broken links, then of mismatched ones among the rest; each link is judged by its own rows."""
    broken_ids = materialize(rules.broken(links), fresh_dir(links.sparkSession, "broken"))
    survivors = links.join(spread(broken_ids), "id", "left_anti")
    return _deletes(links, broken_ids, "broken").unionByName(_deletes(survivors, rules.mismatched(survivors), "mismatched"))


def inserts_of(candidates: DataFrame, links: DataFrame, deletes: DataFrame, work_dir: str) -> DataFrame:
    """The conflict-free inserts among candidates not linked by a link that survives ``deletes``."""
    remaining = links.join(spread(deletes.select(F.col("link_id").alias("id"))), "id", "left_anti")
    return _inserts(resolve_conflicts(without_linked(candidates, remaining), work_dir=work_dir))


def changes_of(links: DataFrame, rules: Rules) -> DataFrame:
    """The change set over ``links``. Deletes are written once, since the inserts depend on them."""
    base = fresh_dir(links.sparkSession, "reconcile")
    deletes = materialize(deletes_of(links, rules), f"{base}/deletes")
    return deletes.unionByName(inserts_of(rules.candidates, links, deletes, f"{base}/conflicts")).select(*CHANGE_COLUMNS)


def hashed_candidates(t: Tables, base: str = forge.HASHED_BASE, allowed: Iterable[str] = ALLOWED_ROLES) -> DataFrame:
    repos = t.forge_repos
    return owned_name_candidates(
        forge.hashed_repo_names(repos),
        forge.resolve_owner_accounts_hashed(repos, t.forge_users, t.email_addresses, t.tracker_users),
        authorized_members(t.members, t.tracker_roles, allowed),
        forge.project_names(t.projects),
        forge.hashed_repo_paths(repos, base),
    )


def named_resolution(t: Tables, base=forge.NAMED_BASE) -> tuple[DataFrame, DataFrame]:
    repos = t.forge_repos
    accounts = forge.resolve_owner_accounts_named(repos, t.forge_users, t.email_addresses, t.tracker_users)
    projects = forge.match_repo_projects_named(repos, t.projects, base)
    return accounts, projects


def named_candidates(t: Tables, base=forge.NAMED_BASE, allowed: Iterable[str] = ALLOWED_ROLES) -> DataFrame:
    accounts, projects = named_resolution(t, base)
    return link_candidates(
        projects, accounts, authorized_members(t.members, t.tracker_roles, allowed), forge.named_repo_paths(t.forge_repos, base)
    )


def resolvable_named_repos(t: Tables, base=forge.NAMED_BASE) -> DataFrame:
    """(path, name) of named repositories whose owner and project both resolve; no role needed."""
    accounts, projects = named_resolution(t, base)
    ok = accounts.select("repo_id").join(spread(projects.select("repo_id")), "repo_id").distinct()
    return forge.named_repo_paths(t.forge_repos, base).join(spread(ok), "repo_id", "left_semi").select("path", "name")


def mismatched_hashed(links: DataFrame, t: Tables, base: str = forge.HASHED_BASE) -> DataFrame:
    repos = forge.hashed_repo_paths(t.forge_repos, base).select("path", F.col("repo_name").alias("name"))
    return mismatched_links(links, t.projects, repos)


def mismatched_named(links: DataFrame, t: Tables, base=forge.NAMED_BASE) -> DataFrame:
    return mismatched_links(links, t.projects, resolvable_named_repos(t, base))


def hashed_rules(t: Tables, base: str = forge.HASHED_BASE, allowed: Iterable[str] = ALLOWED_ROLES) -> Rules:
    require_folders(t.fs_entries, forge.hashed_repo_paths(t.forge_repos, base), base)
    return Rules(
        lambda links: broken_links(links, t.fs_entries, GIT),
        lambda links: mismatched_hashed(links, t, base),
        hashed_candidates(t, base, allowed),
    )


def named_rules(t: Tables, base=forge.NAMED_BASE, allowed: Iterable[str] = ALLOWED_ROLES) -> Rules:
    base = forge.single_base(base)
    require_folders(t.fs_entries, forge.named_repo_paths(t.forge_repos, base), base)
    return Rules(
        lambda links: broken_links(links, t.fs_entries, MERCURIAL),
        lambda links: mismatched_named(links, t, base),
        named_candidates(t, base, allowed),
    )


def reconcile_hashed(
    t: Tables,
    links: DataFrame | None = None,
    base: str = forge.HASHED_BASE,
    allowed: Iterable[str] = ALLOWED_ROLES,
) -> DataFrame:
    """Change set of the hashed-forge reconciliation over ``links`` (default: the snapshot's)."""
    return changes_of(t.repo_links if links is None else links, hashed_rules(t, base, allowed))


def reconcile_named(
    t: Tables,
    links: DataFrame | None = None,
    base=forge.NAMED_BASE,
    allowed: Iterable[str] = ALLOWED_ROLES,
) -> DataFrame:
    """Change set of the named-forge reconciliation; ``base`` must be exactly one path."""
    return changes_of(t.repo_links if links is None else links, named_rules(t, base, allowed))


def apply_changes(links: DataFrame, changes: DataFrame) -> DataFrame:
    """The link table after a change set: deleted ids removed, inserts appended with
    id = highest existing id + project_id + 1 (unique, since a project gets one insert)."""
    deleted = changes.filter(F.col("action") == "delete").select(F.col("link_id").alias("id")).distinct()
    kept = links.join(spread(deleted), "id", "left_anti").select(*links.columns)
    top = links.select(F.max("id")).scalar()
    inserted = changes.filter(F.col("action") == "insert").select(
        (F.coalesce(top, F.lit(0)) + F.col("project_id") + 1).cast("bigint").alias("id"),
        "project_id",
        F.col("path").alias("url"),
        F.col("path").alias("root_url"),
        "type",
        F.lit("").alias("path_encoding"),
        F.lit(1).alias("is_default"),
        F.lit(None).cast("string").alias("identifier"),
        F.lit(None).cast("timestamp").alias("created_on"),
    )
    return kept.unionByName(inserted.select(*links.columns))
