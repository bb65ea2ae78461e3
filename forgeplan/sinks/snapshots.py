"""Snapshot writers with the safety checks of the original jobs.

An incomplete input (a missing mount, a failed query) makes every link look broken
and every documentation set look orphaned. The writers therefore refuse a change
that removes everything unless told to, write each result to a new path, and keep
the change set they applied next to the snapshot they produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.plans.reconcile import apply_changes
from forgeplan.session import completed_attempts, spread, step


class UnsafeChange(RuntimeError):
    """A change would remove every row of a non-empty table."""


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist yet, and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def check_not_all(table: DataFrame, key: str, removed_keys: DataFrame, what: str, allow_all: bool = False) -> None:
    """Raise ``UnsafeChange`` when ``removed_keys`` covers every key of a non-empty ``table``.

    One aggregate job: distinct keys left-joined with the removed ones.
    """
    if allow_all:
        return
    marked = removed_keys.select(F.col(key).alias(key)).distinct().withColumn("_gone", F.lit(1))
    stats = table.select(key).distinct().join(spread(marked), key, "left").agg(
        F.count(F.lit(1)).alias("n"), F.count("_gone").alias("gone")
    ).first()
    if stats["n"] > 0 and stats["gone"] == stats["n"]:
        raise UnsafeChange(f"refusing to remove all {stats['n']} {what}; pass allow_all=True to force it")


def delete_links(links: DataFrame, ids: DataFrame, out: str, allow_all: bool = False) -> DataFrame:
    """Write ``links`` without the ids in ``ids`` (column ``id``) as a new snapshot."""
    check_not_all(links, "id", ids, "links", allow_all)
    return write_new(links.join(spread(ids.select("id").distinct()), "id", "left_anti").select(*links.columns), out)


def insert_links(links: DataFrame, accepted: DataFrame, out: str) -> DataFrame:
    """Write ``links`` plus one new link per accepted candidate (project_id, path, type)."""
    changes = accepted.select(
        F.lit("insert").alias("action"), F.lit("new").alias("reason"), F.lit(None).cast("bigint").alias("link_id"),
        "project_id", "path", "type",
    )
    return write_new(apply_changes(links, changes), out)


def apply_link_changes(links: DataFrame, changes_factory, out: str, allow_all: bool = False) -> tuple[DataFrame, DataFrame]:
    """Record the change set as step ``out/changes``, then write the new link table as step
    ``out/repo_links``. Finished steps are reused, so a rerun after a stop applies the same
    change set. Returns (changes, links)."""
    spark = links.sparkSession
    changes = step(spark, f"{out}/changes", changes_factory)

    def new_links() -> DataFrame:
        deleted = changes.filter(F.col("action") == "delete").select(F.col("link_id").alias("id"))
        check_not_all(links, "id", deleted, "links", allow_all)
        return apply_changes(links, changes)

    return changes, step(spark, f"{out}/repo_links", new_links)


def log_run(spark: SparkSession, rows_factory, path: str, run: str) -> DataFrame:
    """Add the rows of one run to the log at ``path`` and return them.

    Each run has a folder of its own and is written once: the same decision in two runs is logged
    twice, and a run that is resumed after a stop adds nothing to what it had finished.
    """
    return step(spark, f"{path}/run={run}", rows_factory)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all finished runs, with the ``run`` that logged them."""
    done = completed_attempts(spark, f"{path}/run=*")
    if not done:
        raise FileNotFoundError(f"no run has been logged at {path}")
    return spark.read.option("basePath", path).parquet(*done).withColumn("run", F.col("run").cast("string")).drop("attempt")


def split_valid_links(checked: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write rows of a validated link table (with a ``reason`` column) to ``out/clean``
    (reason NULL, link columns only) and ``out/quarantine`` (with the reason)."""
    link_columns = [c for c in checked.columns if c != "reason"]
    clean = write_new(checked.filter(F.col("reason").isNull()).select(*link_columns), f"{out}/clean")
    quarantine = write_new(checked.filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    return clean, quarantine


def write_tag_listings(new_listings: DataFrame, out: str, previous: str | None = None) -> DataFrame:
    """Write the deduplicated tag table to ``out``: the raw ``new_listings`` folded into the
    table written earlier at ``previous`` (if any). Each run writes a new folder."""
    from forgeplan.operators.releases import dedupe_tag_listings, merge_tag_listings

    spark = new_listings.sparkSession
    if previous is None:
        return write_new(dedupe_tag_listings(new_listings), out)
    return write_new(merge_tag_listings(spark.read.parquet(previous), new_listings), out)
