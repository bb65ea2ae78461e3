"""Documentation refresh planning and input preparation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.functions.encoding import DEFAULT_FALLBACKS
from forgeplan.operators import corpus, docs, releases
from forgeplan.session import step
from forgeplan.sources.tables import Tables


class DocPlan:
    """The intermediate tables of one documentation plan, built once and shared."""

    def __init__(self, t: Tables, doc_root: str = docs.DOC_ROOT, module: str = docs.DOC_MODULE):
        self.t = t
        self.markers = docs.read_doc_markers(t.fs_entries, doc_root)
        self.targets = docs.doc_targets(t.repo_links, t.projects, t.enabled_modules, module)
        self.primary = docs.primary_doc_target(self.targets)
        self.latest = releases.latest_release(t.repo_tags)
        self.stale = docs.stale_docs(self.primary, self.latest, self.markers)
        self.orphans = docs.orphan_docs(self.markers, self.targets)
        self.plan = docs.plan_rows(self.stale, self.orphans)

    def builds(self) -> DataFrame:
        return self.plan.filter(F.col("status") == "build")


def plan_doc_builds(t: Tables, doc_root: str = docs.DOC_ROOT, module: str = docs.DOC_MODULE) -> DataFrame:
    return DocPlan(t, doc_root, module).plan


class TreeInputs:
    """Decoded release trees and the generator inputs derived from them."""

    def __init__(
        self,
        source_files: DataFrame,
        projects: DataFrame,
        fallbacks: Sequence[str] = DEFAULT_FALLBACKS,
        texts: DataFrame | None = None,
    ):
        """``texts`` may be an already written copy of the decoded files, so that decoding
        runs once however many outputs are derived from it."""
        self.files = source_files
        self.fallbacks, self.written = fallbacks, texts
        self.texts = self.texts_of(source_files)
        self.manifests = corpus.parse_manifests(self.texts_of(source_files.filter(F.col("rel_path") == corpus.MANIFEST)))
        self.readmes = corpus.pick_readme(source_files)
        self.readme_texts = self.texts_of(corpus.root_readmes(source_files))
        self.rendered = corpus.render_readmes(self.readmes, self.readme_texts)
        self.generators = corpus.choose_generator(source_files)
        self.projects = projects

    def texts_of(self, files: DataFrame) -> DataFrame:
        """Decoded texts of ``files`` alone, or the written copy of all texts."""
        return self.written if self.written is not None else corpus.transcode(files, self.fallbacks)

    def vala_sources(self) -> DataFrame:
        return corpus.vala_sources(self.files, self.manifests)

    def pages(self) -> DataFrame:
        pages = self.texts_of(self.files.filter(F.col("rel_path").endswith("index.html")))
        return corpus.inject_fragments(pages, self.rendered)


def build_trees(plan: DocPlan, fallbacks: Sequence[str] = DEFAULT_FALLBACKS, texts_dir: str | None = None) -> TreeInputs:
    """Release trees of the planned builds only: the file table is semi-joined with the
    build identifiers before any content is decoded. With ``texts_dir`` the decoded texts
    are written there once (the converted files the generators read) and reused."""
    wanted = plan.builds().select("identifier").distinct()
    files = plan.t.source_files.join(wanted, "identifier", "left_semi")
    texts = None
    if texts_dir is not None:
        texts = step(plan.t.spark, texts_dir, lambda: corpus.transcode(files, fallbacks))
    return TreeInputs(files, plan.t.projects, fallbacks, texts)


def prepare_doc_inputs(plan: DocPlan, fallbacks: Sequence[str] = DEFAULT_FALLBACKS, texts_dir: str | None = None) -> DataFrame:
    """Everything the generator needs for each planned build whose tree is loaded."""
    builds = plan.builds()
    trees = build_trees(plan, fallbacks, texts_dir)
    names = docs.artifact_names(builds).select("identifier", "title", "pdf_name")
    n_sources = trees.vala_sources().groupBy("identifier").agg(F.count(F.lit(1)).alias("n_sources"))
    return (
        builds.select("identifier")
        .join(trees.generators, "identifier")
        .join(trees.manifests.select("identifier", "basedir", "pkg_args"), "identifier", "left")
        .join(n_sources, "identifier", "left")
        .join(names, "identifier", "left")
        .join(trees.rendered.select("identifier", F.col("html").alias("readme_html")), "identifier", "left")
        .select(
            "identifier", "generator", "make_pdf", "basedir", "pkg_args",
            F.coalesce(F.col("n_sources"), F.lit(0)).cast("bigint").alias("n_sources"),
            "title", "pdf_name", "readme_html",
        )
    )

