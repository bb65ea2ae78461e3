"""Publishing by content, and the word index over release trees."""

import hashlib
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from forgeplan.operators.search import search, word_index, write_index
from forgeplan.plans.docs import TreeInputs
from forgeplan.schemas import PROJECTS, SOURCE_FILES
from forgeplan.sinks.doc_files import documentation_files, publish_files, published_manifest, read_published


def published(spark, store):
    return {r.path: bytes(r.content) for r in read_published(spark, store).collect()}


def test_only_changed_files_are_written(spark, scratch):
    def publish(run, files):
        rows = [(path, data) for path, data in files.items()]
        changes = publish_files(spark.createDataFrame(rows, "path string, content binary"), scratch, run).collect()
        return {r.path: r.action for r in changes}

    first = {"a": b"1", "b": b"", "c": b"3"}
    assert publish("2030-01-01", first) == dict.fromkeys("abc", "write")
    second = {"a": b"1", "b": b"new", "d": b"3"}
    assert publish("2030-01-02", second) == {"a": "keep", "b": "write", "c": "remove", "d": "write"}
    assert published(spark, scratch) == second
    assert spark.read.parquet(f"{scratch}/run=2030-01-02/contents/attempt=*").count() == 2
    assert publish("2030-01-03", second) == dict.fromkeys("abd", "keep")
    assert published(spark, scratch) == second
    assert publish("2030-01-02", second)["c"] == "remove"  # a finished run is not done again
    assert published_manifest(spark, scratch).count() == 3


def test_a_stopped_run_is_unseen_until_it_is_completed(spark, scratch):
    old = spark.createDataFrame([("a", b"1"), ("b", b"2")], "path string, content binary")
    publish_files(old, scratch, "1")
    new = spark.createDataFrame([("a", b"9"), ("b", b"2")], "path string, content binary")
    broken = new.withColumn("content", F.when(F.col("path") == "a", F.raise_error(F.lit("stop")).cast("binary")).otherwise(F.col("content")))
    with pytest.raises(Exception, match="stop"):
        publish_files(broken, scratch, "2")
    assert published(spark, scratch) == {"a": b"1", "b": b"2"}
    publish_files(new, scratch, "2")
    assert published(spark, scratch) == {"a": b"9", "b": b"2"}


def test_documentation_is_the_folder_of_the_title_page(spark):
    files = {
        "deep/er/index.html": b"no", "www/index.html": b'<div class="contents">\nx', "www/a.css": b"a {\nq\n}\ny\n", "www/logo.png": b"\x98\xff",
        "www/.hidden": b"h", "www/sub/t.txt": b"\xcf\xf0\xe8", "zzz/index.html": b"no", "README": b"read me", "main.c": b"int",
    }
    rows = [("p", "v1", path, len(data), data) for path, data in files.items()] * 2 + [("q", "v1", "main.c", 3, b"int")]
    trees = TreeInputs(spark.createDataFrame(rows, SOURCE_FILES), spark.createDataFrame([], PROJECTS))
    found = {r.path.removeprefix("/var/doc/tracker/p/html/"): (bytes(r.original), bytes(r.content)) for r in documentation_files(trees).collect()}
    assert {path: new for path, (_, new) in found.items()} == {
        "index.html": b'<div class="contents">\nread me<br>\nx', "a.css": b"y\n", "logo.png": b"\x98\xff", "sub/t.txt": "При".encode(),
    }
    assert all(old == files[f"www/{path}"] for path, (old, _) in found.items())


TEXTS = [
    ("p", "a", "Map_2 map-2\nÄpfel äpfel été"), ("p", "b", ""), ("p", "c", None), ("p", "d", "--\n\n"),
    ("q", "a", "<b>Привет</b>\r\nпривет map " + "map " * 500 + "\n٣ x²"),
]


def test_word_index_equals_a_plain_count(spark, scratch):
    texts = spark.createDataFrame(TEXTS, "identifier string, rel_path string, text string")
    index = write_index(word_index(texts), f"{scratch}/index")
    want = {}
    for identifier, path, text in TEXTS:
        spots = [(word.lower(), number) for number, line in enumerate((text or "").split("\n"), 1) for word in regex.findall(r"[\p{L}\p{M}\p{Nd}_]+", line)]
        for word, n in Counter(word for word, _ in spots).items():
            want[word, identifier, path] = (n, min(number for found, number in spots if found == word))
    assert {(r.word, r.identifier, r.rel_path): (r.n, r.first_line) for r in index.collect()} == want
    assert [tuple(r) for r in search(index, ["MAP", "привет"]).collect()] == [("q", "a", 503, 1)]
    assert search(index, []).isEmpty() and search(index, ["map", "nowhere"]).isEmpty()
    assert "PushedFilters: [In(word" in search(index, ["map", "x"])._jdf.queryExecution().toString()


def test_digests_are_those_of_the_bytes(spark, scratch):
    files = spark.createDataFrame([("a", b"\x00\xff")], "path string, content binary")
    assert publish_files(files, scratch, "1").first().sha256 == hashlib.sha256(b"\x00\xff").hexdigest()
