"""Publishing of documentation by content: a night writes only the files whose bytes changed.

``<store>/run=<id>`` holds what one run added: ``changes`` (what happens to each path),
``contents`` (the bytes of new and changed files) and ``manifest`` (every published path, its
digest and the run that holds its bytes). A run counts once its manifest is complete, so readers
see the old documentation or the new one, never a mixture. Mirrors copy the new run's folder
only. A file that the new documentation lacks is missing from the manifest; its old bytes stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.functions.encoding import decoded
from forgeplan.functions.text import insert_after_marker
from forgeplan.operators import corpus
from forgeplan.operators.docs import DOC_ROOT
from forgeplan.plans.docs import TreeInputs
from forgeplan.session import completed_attempts, fresh_dir, materialize, step

MANIFEST_SCHEMA = "path string, sha256 string, held_by string"


def documentation_files(trees: TreeInputs, doc_root: str = DOC_ROOT) -> DataFrame:
    """(path, original, content) of every file in the folders of the trees' title pages.

    ``path`` is its place in the store. ``content`` is the file as published: pages with the tree's
    README, patched style sheets, other texts in UTF-8, and all else as it is. The table of trees is
    written first; Spark sends it to the files' tasks if it is small, so contents stay where they are.
    """
    shown = trees.files.filter(corpus.visible(F.col("rel_path")))
    folders = corpus.title_folders(shown.select("identifier", "rel_path"))
    readmes = corpus.readme_fragments(trees.rendered)
    trees_table = materialize(folders.join(readmes, "identifier", "left"), fresh_dir(shown.sparkSession, "title-folders"))
    page, folder = F.col("rel_path"), F.col("_folder")
    files = corpus.distinct_files(shown).join(trees_table, "identifier").filter(page.startswith(folder))
    text = F.col("_text")
    new = (
        F.when(page.endswith(".css"), corpus.patched_stylesheet(text))
        .when(page.endswith("index.html"), insert_after_marker(text, F.col("_frag"), corpus.CONTENTS_MARKER))
        .otherwise(text)
    )
    return files.withColumn("_text", decoded(F.col("content"), trees.fallbacks).getField("text")).select(
        F.concat(F.lit(doc_root.rstrip("/") + "/"), "identifier", F.lit("/html/"), F.substring(page, F.length(folder) + 1, F.length(page))).alias("path"),
        F.col("content").alias("original"),
        F.coalesce(F.encode(new, "UTF-8"), F.col("content")).alias("content"),
    )


def _run(folder: str) -> str:
    return folder.split("/run=")[-1].split("/")[0]


def published_manifest(spark: SparkSession, store: str, before: str | None = None) -> DataFrame:
    """(path, sha256, held_by) of the latest complete run, or of the latest one before run ``before``."""
    done = sorted(completed_attempts(spark, f"{store}/run=*/manifest"), key=_run)
    done = [folder for folder in done if before is None or _run(folder) < before]
    return spark.read.parquet(done[-1]) if done else spark.createDataFrame([], MANIFEST_SCHEMA)


def publish_files(files: DataFrame, store: str, run: str) -> DataFrame:
    """Publish ``files`` (path, content; one row per path) as ``run`` and return its changes.

    Changes are (path, sha256, action): 'write' for new or changed bytes, 'keep' for equal ones,
    'remove' for paths that ``files`` lacks, with the digest they had. Runs follow each other in the
    order of their names, such as dates. A rerun after a stop goes on at the first unfinished step.
    Only digests are compared; contents are read again for the files to be written.
    """
    spark, folder = files.sparkSession, f"{store}/run={run}"
    before = published_manifest(spark, store, before=run)

    def compare() -> DataFrame:
        new = files.select("path", F.sha2("content", 256).alias("sha256"))
        old = before.select("path", F.col("sha256").alias("_old"), "held_by")
        action = F.when(F.col("sha256").isNull(), "remove").when(F.col("sha256") == F.col("_old"), "keep").otherwise("write")
        return new.join(old, "path", "full").select("path", F.coalesce("sha256", "_old").alias("sha256"), action.alias("action"), "held_by")

    changes = step(spark, f"{folder}/changes", compare)
    due = changes.filter("action = 'write'").select("path")
    written = step(spark, f"{folder}/contents", lambda: files.select("path", "content").join(due, "path", "left_semi"))

    def manifest() -> DataFrame:
        fresh = written.select("path", F.sha2("content", 256).alias("sha256"), F.lit(run).alias("held_by"))
        return changes.filter("action = 'keep'").select("path", "sha256", "held_by").unionByName(fresh)

    step(spark, f"{folder}/manifest", manifest)
    return changes.select("path", "sha256", "action")


def read_published(spark: SparkSession, store: str) -> DataFrame:
    """(path, content) of all files of the latest complete run."""
    contents = completed_attempts(spark, f"{store}/run=*/contents")
    if not contents:
        raise FileNotFoundError(f"nothing has been published at {store}")
    held = spark.read.parquet(*contents).select("path", "content", F.regexp_extract(F.col("_metadata.file_path"), "/run=([^/]+)/contents/", 1).alias("held_by"))
    return held.join(published_manifest(spark, store).select("path", "held_by"), ["path", "held_by"], "left_semi").select("path", "content")
