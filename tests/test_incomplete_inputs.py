"""Inputs that would delete or orphan everything are refused; texts end where they end."""

import pytest
from pyspark.sql import functions as F

from forgeplan.functions.versions import nat_key
from forgeplan.operators.corpus import parse_manifests
from forgeplan.operators.docs import read_doc_markers
from forgeplan.operators.links import IncompleteInventory, require_folders
from forgeplan.plans.reconcile import reconcile_named
from forgeplan.plans.refresh import checked_plan, publish_store, published_pages
from forgeplan.sinks.snapshots import UnsafeChange, log_run, read_log
from forgeplan.sources.tables import Tables


class Changed:
    """The tables of a folder, some of them replaced."""

    def __init__(self, tables, **changed):
        self.tables, self.changed = tables, changed

    def __getattr__(self, name):
        return self.changed[name] if name in self.changed else getattr(self.tables, name)


def test_unmounted_forge_is_refused(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    without = t.fs_entries.filter(~F.col("path").startswith("/srv/named"))
    with pytest.raises(IncompleteInventory):
        reconcile_named(Changed(t, fs_entries=without))
    with pytest.raises(IncompleteInventory):
        require_folders(t.fs_entries.limit(0))


def test_orphaning_the_whole_store_is_refused(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    checked_plan(t)
    with pytest.raises(UnsafeChange):
        checked_plan(Changed(t, enabled_modules=t.enabled_modules.limit(0)))


def test_digit_runs_of_any_length(spark):
    runs = ["9" * 150, "1" * 999, "1" * 1000, "2" * 1000]
    rows = spark.createDataFrame([(r,) for r in runs[::-1]], "tag string")
    assert [r.tag for r in rows.orderBy(nat_key(F.col("tag"))).collect()] == runs


def test_marker_keeps_inner_newlines(spark):
    rows = [("/d/a", "dir", None), ("/d/a/tag", "file", "1.0.0\n\r"), ("/d/b", "dir", None), ("/d/b/tag", "file", "2\n\n")]
    entries = spark.createDataFrame(rows, "path string, kind string, text string")
    assert {r.entry: r.marker for r in read_doc_markers(entries, "/d").collect()} == {"a": "1.0.0\n\r", "b": "2"}


def test_manifest_that_cannot_be_decoded_has_a_row(spark):
    texts = spark.createDataFrame([("p", "valadoc_env", None)], "identifier string, rel_path string, text string")
    assert [tuple(r) for r in parse_manifests(texts).collect()] == [("p", None, [], "")]


def test_the_log_keeps_every_run_once(spark, scratch):
    rows = spark.createDataFrame([("a", None), ("b", "x"), ("b", "x")], "subject string, detail string")
    for run in ("monday", "tuesday", "tuesday"):  # the second run is resumed after it had finished
        assert sorted(r.subject for r in log_run(spark, lambda: rows, f"{scratch}/log", run).collect()) == ["a", "b", "b"]
    logged = sorted((r.run, r.subject) for r in read_log(spark, f"{scratch}/log").collect())
    assert logged == [(run, s) for run in ("monday", "tuesday") for s in "abb"]


class Trees:
    """Decoded release trees as the refresh hands them over."""

    def __init__(self, texts):
        self.texts = texts

    def pages(self):
        return self.texts.filter(F.col("rel_path").endswith("index.html")).select("identifier", "rel_path", F.lit("new").alias("html"))


def test_the_whole_folder_of_the_title_page_is_published(spark):
    files = [
        ("p", "doc/html/index.html"), ("p", "doc/html/a.css"), ("p", "doc/html/sub/index.html"), ("p", "doc/html/logo.png"),
        ("p", "doc/html/latex/x.html"), ("p", "doc/latex/refman.tex"), ("p", "main.c"), ("q", "only.css"),
    ]
    rows = [(i, path, 7, None if path.endswith("png") else "old") for i, path in files]
    pages = published_pages(Trees(spark.createDataFrame(rows, "identifier string, rel_path string, size bigint, text string")))
    store_rows = [(f"/var/doc/tracker/{i}/{f}", "file", 1, None, "v0", i) for i in "pq" for f in ("tag", "html/index.html", "html/gone.html")]
    store = spark.createDataFrame(store_rows, "path string, kind string, size bigint, modified_at timestamp, text string, entry string")
    builds = spark.createDataFrame([("p", "v1"), ("q", "v1")], "identifier string, tag string")
    none = spark.createDataFrame([], "entry string")
    found = {r.path.removeprefix("/var/doc/tracker/"): (r.size, r.text) for r in publish_store(store, pages, builds, none).collect() if r.kind == "file"}
    assert found == {
        "p/tag": (3, "v1\n"), "p/html/index.html": (3, "new"), "p/html/a.css": (3, "old"), "p/html/sub/index.html": (3, "new"),
        "p/html/logo.png": (7, None), "p/html/latex/x.html": (3, "old"), "q/tag": (1, "v0"), "q/html/index.html": (1, "v0"), "q/html/gone.html": (1, "v0"),
    }
