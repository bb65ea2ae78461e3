"""Release trees as tables of files: visibility, decoding, manifests, READMEs and the
text patches applied around the documentation generator.

A tree is all ``source_files`` rows of one identifier. Rows equal in (identifier,
rel_path) are copies, so each file is taken once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeplan.functions.encoding import DEFAULT_FALLBACKS, decoded
from forgeplan.functions.text import (
    insert_after_marker,
    link_runs,
    manifest_values,
    render_links_and_breaks,
    replace_first_per_line,
    replace_whole_line,
    replace_words,
    set_keys,
    strip_blocks,
)
from forgeplan.session import fresh_dir, materialize

MANIFEST = "valadoc_env"
CONTENTS_MARKER = '<div class="contents">'

# Doxygen settings forced by the documentation job, in the order it applies them;
# PROJECT_NAME (name-tag of the tree) is set first.
DOXYGEN_OVERRIDES = (
    ("OUTPUT_LANGUAGE", "English"),
    ("BUILTIN_STL_SUPPORT", "YES"),
    ("EXTRACT_ALL", "YES"),
    ("EXTRACT_PRIVATE", "YES"),
    ("EXTRACT_STATIC", "YES"),
    ("EXTRACT_LOCAL_METHODS", "YES"),
    ("EXTRACT_ANON_NSPACES", "YES"),
    ("FORCE_LOCAL_INCLUDES", "YES"),
    ("SHOW_DIRECTORIES", "YES"),
    ("RECURSIVE", "YES"),
    ("SOURCE_BROWSER", "YES"),
    ("VERBATIM_HEADERS", "NO"),
    ("REFERENCED_BY_RELATION", "YES"),
    ("REFERENCED_RELATION", "YES"),
    ("GENERATE_LATEX", "YES"),
    ("HAVE_DOT", "YES"),
    ("UML_LOOK", "YES"),
    ("TEMPLATE_RELATIONS", "YES"),
    ("CALL_GRAPH", "YES"),
    ("CALLER_GRAPH", "YES"),
    ("EXCLUDE_PATTERNS", ".hg .git"),
    ("HTML_FOOTER", "footer.html"),
    ("EXTRA_PACKAGES", "babel"),
)

# Style-sheet patch: one selector line narrowed, then two rule blocks removed.
BROADCAST_ROWS = 500_000  # row positions, some 20 MB

CSS_SELECTOR_LINE = ("body, table, div, p, dl {", "table, p, dl {")
CSS_BLOCKS = (("h1.groupheader {", "}"), ("a {", "}"))

# LaTeX patches before the PDF build: run pdflatex in batch mode (whole word, every
# occurrence) and load babel with the Russian option (first occurrence per line).
LATEX_MAKEFILE_WORD = ("pdflatex", "pdflatex -interaction batchmode")
LATEX_BABEL = ("\\usepackage{babel}", "\\usepackage[russian]{babel}")


def distinct_files(source_files: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """One row per (identifier, rel_path); copies collapse.

    Only names and row positions are shuffled to find the copies: the first row by file and position
    stays, the others are taken out while the contents are read. Beyond ``broadcast_rows`` copies,
    or for a table that is not read from files, whole rows are shuffled.
    """
    key = ["identifier", "rel_path"]
    if "_metadata" not in source_files._jdf.queryExecution().analyzed().metadataOutput().mkString(","):
        return source_files.dropDuplicates(key)
    meta = source_files.metadataColumn("_metadata")
    placed = source_files.select("*", F.xxhash64(meta["file_path"]).alias("_file"), meta["row_index"].alias("_row"))
    place = F.struct("_file", "_row")
    names = placed.select(*key, place.alias("_place"))
    repeated = names.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first")).filter("_n > 1")
    copies = names.join(repeated, key).filter(F.col("_place") != F.col("_first")).select("_place.*")
    copies = materialize(copies, fresh_dir(source_files.sparkSession, "file-copies"))
    copies = F.broadcast(copies) if copies.count() <= broadcast_rows else copies.hint("merge")
    return placed.join(copies, ["_file", "_row"], "left_anti").select(*source_files.columns)


def visible(rel_path) -> F.Column:
    """No '/'-separated segment starts with '.'."""
    return ~F.concat(F.lit("/"), rel_path).contains("/.")


def visible_files(source_files: DataFrame) -> DataFrame:
    return source_files.filter(visible(F.col("rel_path"))).select("identifier", "rel_path").distinct()


def transcode(source_files: DataFrame, fallbacks: Sequence[str] = DEFAULT_FALLBACKS) -> DataFrame:
    """(identifier, rel_path, tag, size, encoding, text) for each visible file."""
    files = distinct_files(source_files.filter(visible(F.col("rel_path"))))
    return files.withColumn("_d", decoded(F.col("content"), fallbacks)).select(
        "identifier", "rel_path", "tag", "size", F.col("_d.encoding").alias("encoding"), F.col("_d.text").alias("text")
    )


def encoding_census(texts: DataFrame) -> DataFrame:
    return texts.groupBy("encoding").agg(F.count(F.lit(1)).alias("n_files"), F.sum("size").cast("bigint").alias("n_bytes"))


def parse_manifests(texts: DataFrame) -> DataFrame:
    """(identifier, basedir, pkgs, pkg_args) from each tree's root 'valadoc_env'.

    basedir is the first qualifying BASEDIR value; pkgs are the names of every
    qualifying PKGS line in order, empty names dropped. A file that cannot be decoded has neither.
    """
    manifests = texts.filter(F.col("rel_path") == MANIFEST).withColumn("text", F.coalesce("text", F.lit("")))
    pkgs = F.filter(
        F.flatten(F.transform(manifest_values(F.col("text"), "PKGS"), lambda v: F.split(v, " ", -1))), lambda p: p != ""
    )
    return manifests.select(
        "identifier",
        F.try_element_at(manifest_values(F.col("text"), "BASEDIR"), F.lit(1)).alias("basedir"),
        pkgs.alias("pkgs"),
    ).select(
        "identifier", "basedir", "pkgs", F.array_join(F.transform("pkgs", lambda p: F.concat(F.lit("--pkg="), p)), " ").alias("pkg_args")
    )


def vala_sources(source_files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Files ending '.vala' or '.vapi' under each manifest's base directory, any depth, hidden included."""
    bases = manifests.filter(F.col("basedir").isNotNull()).select("identifier", "basedir")
    files = source_files.filter(F.col("rel_path").endswith(".vala") | F.col("rel_path").endswith(".vapi")).select(
        "identifier", "rel_path"
    ).distinct()
    under = (F.col("basedir") == ".") | F.col("rel_path").startswith(F.concat(F.col("basedir"), F.lit("/")))
    return files.join(bases, "identifier").filter(under).select("identifier", "rel_path")


def choose_generator(source_files: DataFrame) -> DataFrame:
    """Per tree: 'valadoc' with a root 'valadoc_env', else 'doxygen'; PDF when a root 'Makefile' exists."""
    return source_files.groupBy("identifier").agg(
        F.bool_or(F.col("rel_path") == MANIFEST).alias("_vala"),
        F.bool_or(F.col("rel_path") == "Makefile").alias("make_pdf"),
    ).select(
        "identifier", F.when(F.col("_vala"), F.lit("valadoc")).otherwise(F.lit("doxygen")).alias("generator"), "make_pdf"
    )


def root_readmes(source_files: DataFrame) -> DataFrame:
    """Files at the root of a tree whose name starts with 'readme' in any ASCII case."""
    return source_files.filter(~F.col("rel_path").contains("/") & F.col("rel_path").rlike("^(?i:readme)"))


def pick_readme(source_files: DataFrame) -> DataFrame:
    """Per tree, the smallest rel_path of its root READMEs."""
    return root_readmes(source_files).groupBy("identifier").agg(F.min("rel_path").alias("rel_path"))


def render_readmes(readmes: DataFrame, texts: DataFrame) -> DataFrame:
    """(identifier, rel_path, html) of each chosen README with decoded text."""
    chosen = texts.join(readmes, ["identifier", "rel_path"], "left_semi").filter(F.col("text").isNotNull())
    return chosen.select("identifier", "rel_path", render_links_and_breaks(F.col("text")).alias("html"))


def readme_links(readmes: DataFrame, texts: DataFrame) -> DataFrame:
    chosen = texts.join(readmes, ["identifier", "rel_path"], "left_semi").filter(F.col("text").isNotNull())
    runs = chosen.select("identifier", F.explode(link_runs(F.col("text"))).alias("url")).distinct()
    return runs.groupBy("url").agg(F.count(F.lit(1)).alias("n_trees"))


def rewrite_doxyfiles(texts: DataFrame, projects: DataFrame) -> DataFrame:
    """Root 'Doxyfile' of each tree with the job's setting overrides applied."""
    names = projects.select("identifier", F.col("name").alias("_name")).dropDuplicates(["identifier"])
    doxy = texts.filter((F.col("rel_path") == "Doxyfile") & F.col("text").isNotNull()).join(names, "identifier", "left")
    project_name = F.concat(F.coalesce(F.col("_name"), F.lit("")), F.lit("-"), F.col("tag"))
    settings = [("PROJECT_NAME", project_name)] + list(DOXYGEN_OVERRIDES)
    return doxy.select("identifier", set_keys(F.col("text"), settings).alias("text"))


def patched_stylesheet(text: Column) -> Column:
    text = replace_whole_line(text, *CSS_SELECTOR_LINE)
    for start, end in CSS_BLOCKS:
        text = strip_blocks(text, start, end)
    return text


def patch_stylesheets(texts: DataFrame) -> DataFrame:
    sheets = texts.filter(F.col("rel_path").endswith(".css") & F.col("text").isNotNull())
    return sheets.select("identifier", "rel_path", patched_stylesheet(F.col("text")).alias("text"))


def patch_latex(texts: DataFrame) -> DataFrame:
    """The LaTeX Makefile and main document of each tree, patched for an unattended PDF build."""
    makefiles = texts.filter(F.col("rel_path").endswith("latex/Makefile") & F.col("text").isNotNull()).select(
        "identifier", "rel_path", replace_words(F.col("text"), *LATEX_MAKEFILE_WORD).alias("text")
    )
    documents = texts.filter(F.col("rel_path").endswith("latex/refman.tex") & F.col("text").isNotNull()).select(
        "identifier", "rel_path", replace_first_per_line(F.col("text"), *LATEX_BABEL).alias("text")
    )
    return makefiles.unionByName(documents)


def readme_fragments(rendered: DataFrame) -> DataFrame:
    """(identifier, _frag): each tree's rendered README, ending with a line feed."""
    html = F.col("html")
    return rendered.select("identifier", F.when(html.endswith("\n"), html).otherwise(F.concat(html, F.lit("\n"))).alias("_frag"))


def title_folders(files: DataFrame) -> DataFrame:
    """(identifier, _folder): the folder of each tree's title page, '' or ending with '/'.

    The title page is the 'index.html' nearest to the tree's root, then the first by name.
    Trees without one are absent. ``files`` holds the visible files.
    """
    page = F.col("rel_path")
    nearest = F.struct(F.size(F.split(page, "/")).alias("depth"), page.alias("page"))
    titles = files.filter((page == "index.html") | page.endswith("/index.html")).groupBy("identifier").agg(F.min(nearest).alias("_t"))
    return titles.select("identifier", F.regexp_replace("_t.page", r"index\.html\z", "").alias("_folder"))


def inject_fragments(texts: DataFrame, rendered: DataFrame, marker: str = CONTENTS_MARKER) -> DataFrame:
    """Each 'index.html' page with its tree's README fragment after every marker line."""
    pages = texts.filter(F.col("rel_path").endswith("index.html") & F.col("text").isNotNull())
    return pages.join(readme_fragments(rendered), "identifier", "left").select(
        "identifier", "rel_path", insert_after_marker(F.col("text"), F.col("_frag"), marker).alias("html")
    )
