"""Bring back links that a night deleted although today's rules would keep them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.operators.links import GIT, MERCURIAL, broken_links, link_path_keys
from forgeplan.plans.reconcile import mismatched_hashed, mismatched_named
from forgeplan.sources.tables import Tables


def judge_lost_links(t: Tables, before: DataFrame, now: DataFrame) -> DataFrame:
    """(link_id, project_id, outcome) of every link of ``before`` whose id ``now`` lacks.

    The outcome is the first that applies: 'no_project' if its project is gone, 'linked_again' if a
    link of ``now`` uses one of its paths (ignoring letter case), 'broken' or 'mismatched' if either
    forge's rules would delete it, else 'restored'. Only lost links are judged.
    """
    lost = before.join(now.select("id"), "id", "left_anti")
    paths = link_path_keys(lost).filter(F.col("path_key") != "")
    marks = {
        "_again": paths.join(link_path_keys(now).select("path_key"), "path_key", "left_semi").select("id"),
        "_broken": broken_links(lost, t.fs_entries, GIT).unionByName(broken_links(lost, t.fs_entries, MERCURIAL)),
        "_mismatched": mismatched_hashed(lost, t).unionByName(mismatched_named(lost, t)),
        "_known": lost.join(t.projects.select(F.col("id").alias("project_id")), "project_id", "left_semi").select("id"),
    }
    judged = lost.groupBy("id").agg(F.min("project_id").alias("project_id"))
    for name, ids in marks.items():
        judged = judged.join(ids.distinct().withColumn(name, F.lit(True)), "id", "left")
    outcome = (
        F.when(F.col("_known").isNull(), "no_project")
        .when(F.col("_again"), "linked_again")
        .when(F.col("_broken"), "broken")
        .when(F.col("_mismatched"), "mismatched")
        .otherwise("restored")
    )
    return judged.select(F.col("id").alias("link_id"), "project_id", outcome.alias("outcome"))


def with_restored(before: DataFrame, now: DataFrame, judged: DataFrame) -> DataFrame:
    """``now`` and the restored links exactly as ``before`` has them, repeated rows included."""
    ids = judged.filter(F.col("outcome") == "restored").select(F.col("link_id").alias("id"))
    return now.unionByName(before.join(ids, "id", "left_semi").select(*now.columns))
