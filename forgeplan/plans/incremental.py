"""Bring a planned change set up to date with edited links, without judging all links again.

A link is deleted for what its own rows say, so only edited links are judged anew. Inserts depend
on which projects and paths have a link. An edit can change that only for the projects and paths
that the edited links name, and conflicts spread only within groups of candidates that share
projects or paths. All other groups keep the inserts planned before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.operators.conflicts import with_groups
from forgeplan.operators.links import link_path_keys
from forgeplan.plans.reconcile import CHANGE_COLUMNS, Rules, deletes_of, inserts_of
from forgeplan.session import fresh_dir, materialize, spread

JUDGED = ["id", "project_id", "url", "root_url", "type"]


def only_in_one(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct rows that only one of two sets has; ``_new`` if that is ``after``. NULL equals NULL."""
    both = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    found = both.groupBy(*before.columns).agg(F.min("_new").alias("_new"), F.max("_new").alias("_last"))
    return found.filter(F.col("_new") == F.col("_last")).drop("_last")


def edited_links(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of either snapshot that the other lacks, by the columns that links are judged by."""
    return only_in_one(before.select(*JUDGED), after.select(*JUDGED)).drop("_new")


def update_changes(before: DataFrame, planned: DataFrame, after: DataFrame, rules: Rules) -> DataFrame:
    """The change set over the links ``after``, given the one ``planned`` over ``before``.

    Equal to the full change set if nothing but the links was edited.
    """
    base = fresh_dir(after.sparkSession, "update")
    edited = materialize(edited_links(before, after), f"{base}/edited")
    ids = spread(edited.select("id").distinct())

    old_deletes = planned.filter(F.col("action") == "delete").join(ids.withColumnRenamed("id", "link_id"), "link_id", "left_anti")
    new_deletes = deletes_of(after.join(ids, "id", "left_semi"), rules)
    deletes = materialize(old_deletes.unionByName(new_deletes).select(*CHANGE_COLUMNS), f"{base}/deletes")

    # all rows of an edited link may have gained or lost their place, not only the edited ones
    moved = edited.unionByName(before.join(ids, "id", "left_semi").select(*JUDGED)).unionByName(
        after.join(ids, "id", "left_semi").select(*JUDGED)
    )
    candidates = rules.candidates.filter(F.col("project_id").isNotNull() & F.col("path").isNotNull())
    grouped = materialize(with_groups(candidates.withColumn("path_key", F.lower("path"))), f"{base}/candidates")
    touched = (
        grouped.join(spread(moved.select("project_id")), "project_id", "left_semi").select("_group")
        .unionByName(grouped.join(spread(link_path_keys(moved).select("path_key")), "path_key", "left_semi").select("_group"))
        .distinct()
    )
    open_again = materialize(grouped.join(spread(touched), "_group", "left_semi"), f"{base}/open")
    kept = planned.filter(F.col("action") == "insert").join(spread(open_again.select("project_id")), "project_id", "left_anti")
    inserts = inserts_of(open_again.select("project_id", "path", "type"), after, deletes, f"{base}/conflicts")
    return deletes.unionByName(kept.select(*CHANGE_COLUMNS)).unionByName(inserts.select(*CHANGE_COLUMNS))


def compare_changes(planned: DataFrame, updated: DataFrame) -> DataFrame:
    """Changes that are only in one of two sets: 'new' in ``updated``, 'settled' in ``planned``."""
    status = F.when(F.col("_new"), "new").otherwise("settled").alias("status")
    return only_in_one(planned, updated).select(status, *planned.columns)
