"""The documentation refresh as a resumable sequence of written steps.

plan -> generator inputs and converted texts -> patched pages -> published store ->
committed markers. Each step writes its result under the run folder and is reused
when a rerun finds it complete, so a stop anywhere resumes at the first unfinished
step. Markers are committed last and only for builds whose pages were published, so
a build that failed keeps its old marker and stays stale. The generators themselves
(Doxygen, Valadoc, LaTeX) run outside Spark; the published pages are the tree's HTML
with the README fragment injected and its style sheets patched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.operators import corpus, docs
from forgeplan.plans.docs import DocPlan, TreeInputs, build_trees, prepare_doc_inputs
from forgeplan.session import step
from forgeplan.sinks.snapshots import UnsafeChange
from forgeplan.sources.tables import Tables

STORE_COLUMNS = ["path", "kind", "size", "modified_at", "text"]


def store_rows(fs_entries: DataFrame, doc_root: str = docs.DOC_ROOT) -> DataFrame:
    """Inventory rows under the store root, with the top-level entry each belongs to."""
    prefix = doc_root.rstrip("/") + "/"
    return fs_entries.filter(F.col("path").startswith(prefix)).dropDuplicates(["path"]).withColumn(
        "entry", F.substring_index(F.substring(F.col("path"), F.lit(len(prefix) + 1), F.length("path")), "/", 1)
    )


def published_pages(trees: TreeInputs) -> DataFrame:
    """(identifier, rel_path, size, text) of every file that each tree publishes.

    That is the whole folder of the tree's title page, so the page lands at the top; pages get
    the README and style sheets are patched. Other files are kept as they are (``text`` is
    NULL if they are no text). A tree without a title page publishes nothing.
    """
    page = F.col("rel_path")
    folders = corpus.title_folders(trees.texts)
    patched = trees.pages().select("identifier", "rel_path", F.col("html").alias("_new")).unionByName(
        corpus.patch_stylesheets(trees.texts).withColumnRenamed("text", "_new")
    )
    files = trees.texts.join(folders, "identifier").filter(page.startswith(F.col("_folder")))
    text = F.coalesce("_new", "text")
    return files.join(patched, ["identifier", "rel_path"], "left").select(
        "identifier",
        F.substring(page, F.length("_folder") + 1, F.length(page)).alias("rel_path"),
        F.coalesce(F.octet_length(text).cast("bigint"), F.col("size")).alias("size"),
        text.alias("text"),
    )


def untouched(store: DataFrame, rebuilt: DataFrame, orphans: DataFrame, root: str) -> DataFrame:
    """Store rows that a publish leaves as they are: all but orphaned entries and the folders,
    pages and tags of rebuilt projects."""
    entry = F.concat(F.lit(root + "/"), F.col("entry"))
    html = F.concat(entry, F.lit("/html"))
    replaced = F.col("path").isin(entry, html, F.concat(entry, F.lit("/tag"))) | F.col("path").startswith(F.concat(html, F.lit("/")))
    built = rebuilt.select(F.col("identifier").alias("entry")).distinct().withColumn("_built", F.lit(True))
    return store.join(orphans.select("entry"), "entry", "left_anti").join(built, "entry", "left").filter(F.col("_built").isNull() | ~replaced)


def store_manifest(
    fs_entries: DataFrame, source_files: DataFrame, builds: DataFrame, orphans: DataFrame, doc_root: str = docs.DOC_ROOT
) -> tuple[DataFrame, DataFrame]:
    """(path, origin) of every file the store must hold after a refresh, and the builds that
    have no documentation to publish, whose old files stay.

    A build's documentation is the whole folder of its title page, as ``published_pages`` takes it.
    """
    root = doc_root.rstrip("/")
    files = corpus.visible_files(source_files.join(builds.select("identifier"), "identifier", "left_semi"))
    page = F.col("rel_path")
    titles = corpus.title_folders(files)
    html = files.join(titles, "identifier").filter(page.startswith(F.col("_folder"))).select(
        "identifier", F.concat(F.lit("html/"), F.substring(page, F.length("_folder") + 1, F.length(page))).alias("file")
    )
    new = html.unionByName(titles.select("identifier", F.lit("tag").alias("file")))
    kept = untouched(store_rows(fs_entries, doc_root), titles, orphans, root).filter(F.col("kind") == "file")
    manifest = new.select(F.concat_ws("/", F.lit(root), "identifier", "file").alias("path"), F.lit("new").alias("origin"))
    return manifest.unionByName(kept.select("path", F.lit("kept").alias("origin"))), builds.join(titles, "identifier", "left_anti")


def publish_store(store: DataFrame, pages: DataFrame, builds: DataFrame, orphans: DataFrame, doc_root: str = docs.DOC_ROOT) -> DataFrame:
    """The store after publishing: pages and tags of rebuilt projects replaced by the new
    ones, orphaned entries dropped, everything else kept unchanged."""
    root = doc_root.rstrip("/")
    rebuilt = builds.join(pages.select("identifier").distinct(), "identifier", "left_semi").select("identifier", "tag")
    kept = untouched(store, rebuilt, orphans, root).select(*STORE_COLUMNS)
    now = F.current_timestamp()
    folders = rebuilt.select(F.explode(F.array(
        F.concat(F.lit(root + "/"), F.col("identifier")), F.concat(F.lit(root + "/"), F.col("identifier"), F.lit("/html"))
    )).alias("path")).select("path", F.lit("dir").alias("kind"), F.lit(4096).cast("bigint").alias("size"), now.alias("modified_at"), F.lit(None).cast("string").alias("text"))
    tags = rebuilt.select(
        F.concat(F.lit(root + "/"), F.col("identifier"), F.lit("/tag")).alias("path"), F.lit("file").alias("kind"),
        F.octet_length(F.concat(F.col("tag"), F.lit("\n"))).cast("bigint").alias("size"), now.alias("modified_at"),
        F.concat(F.col("tag"), F.lit("\n")).alias("text"),
    )
    files = pages.join(rebuilt.select("identifier"), "identifier", "left_semi").select(
        F.concat(F.lit(root + "/"), F.col("identifier"), F.lit("/html/"), F.col("rel_path")).alias("path"), F.lit("file").alias("kind"),
        "size", now.alias("modified_at"), "text",
    )
    return kept.unionByName(folders).unionByName(tags).unionByName(files)


def check_orphans(markers: DataFrame, orphans: DataFrame, allow_all: bool = False) -> None:
    """Refuse to drop every store entry: that happens when the target query came back empty."""
    if allow_all:
        return
    stats = markers.filter(~F.col("entry").startswith(".")).join(
        orphans.withColumn("_o", F.lit(1)), "entry", "left"
    ).agg(F.count(F.lit(1)).alias("n"), F.count("_o").alias("o")).first()
    if stats["n"] > 0 and stats["o"] == stats["n"]:
        raise UnsafeChange(f"refusing to orphan all {stats['n']} documentation entries; pass allow_all=True to force it")


def doc_refresh_run(t: Tables, out: str, doc_root: str = docs.DOC_ROOT, allow_all: bool = False) -> DataFrame:
    """Run (or resume) a refresh under ``out``; returns one row per plan row with its outcome."""
    spark = t.spark
    p = DocPlan(t, doc_root)
    plan = p.plan = step(spark, f"{out}/plan", lambda: p.plan)  # a rerun keeps to the recorded plan
    builds = plan.filter(F.col("status") == "build")
    orphans = plan.filter(F.col("status") == "orphan").select(F.col("identifier").alias("entry"))
    check_orphans(p.markers, orphans, allow_all)

    trees = build_trees(p, texts_dir=f"{out}/texts")
    step(spark, f"{out}/inputs", lambda: prepare_doc_inputs(p, texts_dir=f"{out}/texts"))
    pages = step(spark, f"{out}/pages", lambda: published_pages(trees))
    step(spark, f"{out}/store", lambda: publish_store(store_rows(t.fs_entries, doc_root), pages, builds, orphans, doc_root))
    published = builds.join(pages.select("identifier").distinct(), "identifier", "left_semi")
    step(spark, f"{out}/markers", lambda: docs.committed_markers(p.markers, published, orphans))
    done = published.select("identifier").withColumn("_pub", F.lit(True))
    outcome = (
        F.when(F.col("status") == "orphan", F.lit("removed"))
        .when((F.col("status") == "build") & F.col("_pub").isNotNull(), F.lit("published"))
        .when((F.col("status") == "build") & F.col("_tree").isNotNull(), F.lit("page_missing"))
        .when(F.col("status") == "build", F.lit("tree_missing"))
        .otherwise(F.lit("skipped"))
    )
    loaded = trees.texts.select("identifier").distinct().withColumn("_tree", F.lit(True))
    return plan.join(done, "identifier", "left").join(loaded, "identifier", "left").select("identifier", "status", "tag", outcome.alias("outcome"))


def checked_plan(t: Tables, doc_root: str = docs.DOC_ROOT) -> DocPlan:
    """The documentation plan, refused if it would orphan the whole store."""
    p = DocPlan(t, doc_root)
    check_orphans(p.markers, p.orphans)
    return p
