"""Jobs over release trees stored as a table of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.operators import corpus as C
from forgeplan.operators.search import word_index, write_index
from forgeplan.plans.docs import TreeInputs
from forgeplan.session import fresh_dir
from forgeplan.sources.tables import Tables


def _trees(spark: SparkSession, root: str) -> TreeInputs:
    t = Tables(spark, root)
    return TreeInputs(t.source_files, t.projects)


def visible_files(spark: SparkSession, root: str) -> DataFrame:
    return C.visible_files(Tables(spark, root).source_files)


def transcode_utf8(spark: SparkSession, root: str) -> DataFrame:
    return _trees(spark, root).texts.select("identifier", "rel_path", "encoding", "text")


def file_encoding_census(spark: SparkSession, root: str) -> DataFrame:
    return C.encoding_census(_trees(spark, root).texts)


def parse_valadoc_manifest(spark: SparkSession, root: str) -> DataFrame:
    return _trees(spark, root).manifests


def valadoc_package_usage(spark: SparkSession, root: str) -> DataFrame:
    pkgs = _trees(spark, root).manifests.select("identifier", F.explode("pkgs").alias("package")).distinct()
    return pkgs.groupBy("package").agg(F.count(F.lit(1)).alias("n_trees"))


def select_vala_sources(spark: SparkSession, root: str) -> DataFrame:
    return _trees(spark, root).vala_sources()


def choose_generator(spark: SparkSession, root: str) -> DataFrame:
    return C.choose_generator(Tables(spark, root).source_files)


def pick_readme(spark: SparkSession, root: str) -> DataFrame:
    return C.pick_readme(Tables(spark, root).source_files)


def render_readme_html(spark: SparkSession, root: str) -> DataFrame:
    return _trees(spark, root).rendered


def readme_link_inventory(spark: SparkSession, root: str) -> DataFrame:
    trees = _trees(spark, root)
    return C.readme_links(trees.readmes, trees.readme_texts)


def rewrite_doxygen_settings(spark: SparkSession, root: str) -> DataFrame:
    trees = _trees(spark, root)
    return C.rewrite_doxyfiles(trees.texts_of(trees.files.filter(F.col("rel_path") == "Doxyfile")), trees.projects)


def strip_css_blocks(spark: SparkSession, root: str) -> DataFrame:
    trees = _trees(spark, root)
    return C.patch_stylesheets(trees.texts_of(trees.files.filter(F.col("rel_path").endswith(".css"))))


def inject_readme_fragment(spark: SparkSession, root: str) -> DataFrame:
    return _trees(spark, root).pages()


def doc_search_index(spark: SparkSession, root: str) -> DataFrame:
    """The word index over all release trees, written in the order of its words."""
    return write_index(word_index(_trees(spark, root).texts), fresh_dir(spark, "word-index"))
