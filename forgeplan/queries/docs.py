"""Jobs of the documentation refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.operators import docs as D
from forgeplan.operators import releases as REL
from forgeplan.plans.docs import DocPlan, build_trees, prepare_doc_inputs as _prepare
from forgeplan.plans.refresh import checked_plan, doc_refresh_run as refresh_run
from forgeplan.plans.refresh import publish_store, published_pages, store_manifest, store_rows
from forgeplan.session import fresh_dir
from forgeplan.sinks.snapshots import write_new
from forgeplan.sources.tables import Tables


def read_doc_markers(spark: SparkSession, root: str) -> DataFrame:
    return D.read_doc_markers(Tables(spark, root).fs_entries)


def doc_targets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.doc_targets(t.repo_links, t.projects, t.enabled_modules)


def primary_doc_target(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.primary_doc_target(D.doc_targets(t.repo_links, t.projects, t.enabled_modules))


def stale_docs(spark: SparkSession, root: str) -> DataFrame:
    return DocPlan(Tables(spark, root)).stale.select("link_id", "project_id", "identifier", "tag", "marker", "status")


def orphan_docs(spark: SparkSession, root: str) -> DataFrame:
    return checked_plan(Tables(spark, root)).orphans


def plan_doc_builds(spark: SparkSession, root: str) -> DataFrame:
    """The written refresh plan; builds whose markers were committed are no longer in it."""
    return write_new(checked_plan(Tables(spark, root)).plan, fresh_dir(spark, "doc-plan"))


def doc_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return checked_plan(Tables(spark, root)).plan.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def stale_doc_lag(spark: SparkSession, root: str) -> DataFrame:
    p = DocPlan(Tables(spark, root))
    return D.stale_doc_lag(p.stale, REL.release_tags(p.t.repo_tags))


def artifact_names(spark: SparkSession, root: str) -> DataFrame:
    return D.artifact_names(checked_plan(Tables(spark, root)).plan).select("identifier", "work_name", "title", "pdf_name", "footer")


def prepare_doc_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Generator inputs per planned build; the plan and the converted texts are written to a
    new folder first, so each is computed once."""
    run = fresh_dir(spark, "doc-inputs")
    p = checked_plan(Tables(spark, root))
    p.plan = write_new(p.plan, f"{run}/plan")
    return _prepare(p, texts_dir=f"{run}/texts")


def commit_doc_markers(spark: SparkSession, root: str) -> DataFrame:
    """Markers after a refresh in which every planned build was published."""
    p = checked_plan(Tables(spark, root))
    return write_new(D.committed_markers(p.markers, p.plan, p.orphans), fresh_dir(spark, "markers"))


def publish_doc_store(spark: SparkSession, root: str) -> DataFrame:
    """The store inventory after publishing every planned build whose tree is loaded."""
    run = fresh_dir(spark, "store")
    t = Tables(spark, root)
    p = checked_plan(t)
    p.plan = write_new(p.plan, f"{run}/plan")
    trees = build_trees(p, texts_dir=f"{run}/texts")
    orphans = p.plan.filter(F.col("status") == "orphan").select(F.col("identifier").alias("entry"))
    store = publish_store(store_rows(t.fs_entries), published_pages(trees), p.builds(), orphans)
    return write_new(store, f"{run}/store")


def doc_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    return refresh_run(Tables(spark, root), fresh_dir(spark, "doc-refresh"))


def orphan_store_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per orphaned store entry: files and bytes it holds and when it last changed, to size
    the clean-up before the refresh removes it."""
    t = Tables(spark, root)
    p = checked_plan(t)
    held = store_rows(t.fs_entries).join(p.orphans, "entry", "left_semi")
    return p.orphans.join(
        held.groupBy("entry").agg(
            F.count(F.when(F.col("kind") == "file", 1)).alias("n_files"),
            F.coalesce(F.sum(F.when(F.col("kind") == "file", F.col("size"))), F.lit(0)).cast("bigint").alias("n_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        ),
        "entry",
        "left",
    ).select(
        "entry",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
        "last_modified_at",
    )


def doc_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Per project that wants documentation: the first reason why none is published or current."""
    t = Tables(spark, root)
    return D.doc_blockers(t.projects, t.enabled_modules, DocPlan(t).stale, t.fs_entries)


def doc_build_backlog_age(spark: SparkSession, root: str) -> DataFrame:
    """How long each planned build has been due, to order the build queue."""
    p = checked_plan(Tables(spark, root))
    return D.build_backlog_age(p.builds(), p.t.repo_tags)


def doc_store_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every file the store must hold after a refresh, for mirrors and to notice an incomplete
    publish. It is written to a new folder, beside the builds that have nothing to publish."""
    run = fresh_dir(spark, "store-manifest")
    p = checked_plan(Tables(spark, root))
    p.plan = write_new(p.plan, f"{run}/plan")
    orphans = p.plan.filter(F.col("status") == "orphan").select(F.col("identifier").alias("entry"))
    manifest, failed = store_manifest(p.t.fs_entries, p.t.source_files, p.builds(), orphans)
    write_new(failed, f"{run}/failed")
    return write_new(manifest, f"{run}/manifest")


def replay_nightly_doc_builds(spark: SparkSession, root: str) -> DataFrame:
    """Documentation builds that each night of the tag history would have run."""
    t = Tables(spark, root)
    return D.replayed_builds(D.primary_doc_target(D.doc_targets(t.repo_links, t.projects, t.enabled_modules)), t.repo_tags)


def moved_release_tags(spark: SparkSession, root: str) -> DataFrame:
    """Releases whose tag was moved to another commit, and the documentation this outdates."""
    p = DocPlan(Tables(spark, root))
    return D.outdated_by_moves(REL.moved_releases(p.t.repo_tags), p.plan, p.t.fs_entries)
