"""Reconciliation jobs and their sinks."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.operators import links as L
from forgeplan.operators.conflicts import resolve_conflicts
from forgeplan.operators.forge import HASHED, HASHED_BASE, NAMED, configured_bases, hashed_repo_paths, single_base
from forgeplan.operators.mounts import mount_check, require_mounts
from forgeplan.plans import reconcile as R
from forgeplan.plans.docs import DocPlan
from forgeplan.plans.incremental import compare_changes, update_changes
from forgeplan.plans.restore import judge_lost_links, with_restored
from forgeplan.session import checkpoint_root, fresh_dir, materialize, step
from forgeplan.sinks import snapshots as S
from forgeplan.sources.tables import Tables


def reconcile_hashed_forge(spark: SparkSession, root: str) -> DataFrame:
    """The written change set, after it was applied as a new link snapshot."""
    return run_hashed(Tables(spark, root), fresh_dir(spark, "reconcile-hashed"))[0]


def reconcile_named_forge(spark: SparkSession, root: str) -> DataFrame:
    """The written change set, after it was applied as a new link snapshot."""
    return run_named(Tables(spark, root), fresh_dir(spark, "reconcile-named"))[0]


def run_hashed(t: Tables, out: str, links: DataFrame | None = None, allow_all: bool = False) -> tuple[DataFrame, DataFrame]:
    links = t.repo_links if links is None else links
    return S.apply_link_changes(links, lambda: R.reconcile_hashed(t, links), out, allow_all)


def run_named(t: Tables, out: str, links: DataFrame | None = None, allow_all: bool = False) -> tuple[DataFrame, DataFrame]:
    """Reconcile the links with the named forge, below the one folder that its settings name."""
    links = t.repo_links if links is None else links
    base = single_base(configured_bases(t.named_settings))
    return S.apply_link_changes(links, lambda: R.reconcile_named(t, links, base), out, allow_all)


def run_both(t: Tables, out: str, allow_all: bool = False) -> DataFrame:
    """Hashed reconciliation applied first, then named reconciliation on its result.

    Each step keeps its change set and snapshot under ``out``; a rerun after a stop
    resumes at the first unfinished step. Nothing is done unless both forges' repository
    folders are mounted.
    """
    require_mounts(mount_check(t.forge_repos, t.named_settings, t.fs_entries, t.repo_links))
    _, first = run_hashed(t, f"{out}/hashed", allow_all=allow_all)
    _, final = run_named(t, f"{out}/named", links=first, allow_all=allow_all)
    return final


def apply_link_changes_hashed(spark: SparkSession, root: str) -> DataFrame:
    return run_hashed(Tables(spark, root), fresh_dir(spark, "apply-hashed"))[1]


def apply_link_changes_named(spark: SparkSession, root: str) -> DataFrame:
    return run_named(Tables(spark, root), fresh_dir(spark, "apply-named"))[1]


def reconcile_both_forges(spark: SparkSession, root: str) -> DataFrame:
    return run_both(Tables(spark, root), fresh_dir(spark, "nightly"))


def delete_links(spark: SparkSession, root: str) -> DataFrame:
    """The link table without broken Git links, written as a new snapshot."""
    return run_deletes(Tables(spark, root), fresh_dir(spark, "delete-links"))


def run_deletes(t: Tables, out: str, allow_all: bool = False) -> DataFrame:
    """Refuses to judge links while the hashed forge's folders are missing from the inventory."""
    L.require_folders(t.fs_entries, hashed_repo_paths(t.forge_repos), HASHED_BASE)
    return S.delete_links(t.repo_links, L.broken_links(t.repo_links, t.fs_entries, L.GIT), out, allow_all)


def insert_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    accepted = resolve_conflicts(L.without_linked(R.hashed_candidates(t), t.repo_links))
    return S.insert_links(t.repo_links, accepted, fresh_dir(spark, "insert-links"))


def decision_log(t: Tables) -> DataFrame:
    """One row per reconciliation change and per documentation decision."""

    def changes(df: DataFrame, job: str) -> DataFrame:
        return df.select(
            F.lit(job).alias("job"), F.col("path").alias("subject"), F.col("action").alias("decision"), F.col("reason").alias("detail")
        )

    plan = DocPlan(t).plan.select(
        F.lit("docs").alias("job"), F.col("identifier").alias("subject"), F.col("status").alias("decision"), F.col("tag").alias("detail")
    )
    named = R.reconcile_named(t, base=single_base(configured_bases(t.named_settings)))
    return changes(R.reconcile_hashed(t), "hashed").unionByName(changes(named, "named")).unionByName(plan)


def link_decision_log(spark: SparkSession, root: str) -> DataFrame:
    """This run's decisions on the tables below ``root``, added to the log of all runs."""
    run = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return S.log_run(spark, lambda: decision_log(Tables(spark, root)), f"{checkpoint_root(spark)}/forgeplan/decision-log", run)


def restore_lost_links(spark: SparkSession, root: str) -> DataFrame:
    """What became of the links that are gone since last night; good ones return in a new snapshot."""
    t = Tables(spark, root)
    out = fresh_dir(spark, "restore")
    judged = materialize(judge_lost_links(t, t.repo_links_prior, t.repo_links), f"{out}/judged")
    materialize(with_restored(t.repo_links_prior, t.repo_links, judged), f"{out}/repo_links")
    return judged


def nightly_run(spark: SparkSession, root: str) -> DataFrame:
    """The night's work on links and documentation, and what the link changes do to the documentation."""
    return run_night(Tables(spark, root), fresh_dir(spark, "night"))


def run_night(t: Tables, out: str) -> DataFrame:
    """Reconcile both forges, then plan the documentation on the new links, in steps below ``out``.

    Returns each identifier's documentation status before and after, with the new plan's project,
    repository and tag. A rerun after a stop resumes at the first unfinished step.
    """
    links = run_both(t, f"{out}/links")
    plan = step(t.spark, f"{out}/plan", lambda: DocPlan(t.with_table("repo_links", links)).plan.distinct())
    before = DocPlan(t).plan.select("identifier", F.col("status").alias("status_before")).distinct()
    return before.join(plan, "identifier", "full").select("identifier", "project_id", "root_url", "tag", "status_before", "status")


def link_changes_since_last_night(spark: SparkSession, root: str) -> DataFrame:
    """Planned link changes that came or went with the links edited since last night, for both forges."""
    t = Tables(spark, root)
    out = fresh_dir(spark, "since-last-night")
    found = []
    for name, rules in ((HASHED, R.hashed_rules(t)), (NAMED, R.named_rules(t))):
        rules = replace(rules, candidates=materialize(rules.candidates, f"{out}/{name}/candidates"))
        planned = materialize(R.changes_of(t.repo_links_prior, rules), f"{out}/{name}/planned")
        updated = materialize(update_changes(t.repo_links_prior, planned, t.repo_links, rules), f"{out}/{name}/updated")
        found.append(compare_changes(planned, updated).select(F.lit(name).alias("forge"), "status", *R.CHANGE_COLUMNS))
    return found[0].unionByName(found[1])


def reconcile_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per forge, action and reason: how many changes the nightly reconciliation would make
    and how many projects they touch, for review before applying them."""
    t = Tables(spark, root)
    both = R.reconcile_hashed(t).withColumn("job", F.lit("hashed")).unionByName(
        R.reconcile_named(t).withColumn("job", F.lit("named"))
    )
    return both.groupBy("job", "action", "reason").agg(
        F.count(F.lit(1)).alias("n_changes"), F.countDistinct("project_id").alias("n_projects")
    )
