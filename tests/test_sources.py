"""Folder readers and delimited exports, on small trees and files the tests build."""

import os

import pandas as pd
import pytest

from forgeplan.schemas import REPO_LINKS
from forgeplan.session import materialize
from forgeplan.sources import inventory as sources_inventory
from forgeplan.sources.delimited import PIPE_NO_HEADER, TAB_WITH_HEADER, read_delimited
from forgeplan.sources.files import scan_doc_store, scan_release_files
from forgeplan.sources.inventory import scan_inventory


def make(root, rel, data=b""):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_scan_release_files_keeps_hidden_and_empty(spark, scratch):
    files = {
        "p1/README": b"hello\n",
        "p1/.hg/store/x": b"\x00\x01",
        "p1/_d/y": b"y",
        "p1/empty": b"",
        "p1/src/__init__.py": b"",
        "p2/.git/HEAD": b"ref",
    }
    for rel, data in files.items():
        make(scratch, rel, data)
    got = {(r.identifier, r.rel_path): (r.size, bytes(r.content)) for r in scan_release_files(spark, scratch).collect()}
    want = {tuple(rel.split("/", 1)): (len(d), d) for rel, d in files.items()}
    assert got == want


def test_scan_release_files_rejects_stray_root_file(spark, scratch):
    make(scratch, "p1/a", b"a")
    make(scratch, "stray.txt", b"x")
    with pytest.raises(Exception):
        scan_release_files(spark, scratch).collect()


def inventory(spark, root, **kw):
    return {r.path: (r.kind, r.size, r.text) for r in scan_inventory(spark, root, **kw).collect()}


@pytest.mark.parametrize("walk_entries", [1, 20_000])  # one folder a round, or all in one
def test_inventory_of_live_folders(spark, scratch, walk_entries):
    for rel, data in {"srv/a/.hg/x": b"12", "srv/.keep": b"", "doc/p/tag": "v1 ё\n".encode(), "doc/q/tag": b"", "far/repo/.hg/y": b"1"}.items():
        make(scratch, rel, data)
    os.makedirs(os.path.join(scratch, "srv/Empty"))
    os.symlink(os.path.join(scratch, "far/repo"), os.path.join(scratch, "srv/linked"))
    os.symlink(os.path.join(scratch, "srv"), os.path.join(scratch, "srv/a/up"))  # leads back
    os.symlink("nowhere", os.path.join(scratch, "srv/dangling"))
    found = inventory(spark, scratch, walk_entries=walk_entries)
    folders = ["srv", "srv/a", "srv/a/.hg", "srv/a/up", "srv/Empty", "srv/linked", "srv/linked/.hg", "doc", "doc/p", "doc/q", "far", "far/repo", "far/repo/.hg"]
    assert found == {f"/{f}": ("dir", 0, None) for f in folders} | {
        "/srv/a/.hg/x": ("file", 2, None), "/srv/.keep": ("file", 0, None), "/srv/linked/.hg/y": ("file", 1, None),
        "/far/repo/.hg/y": ("file", 1, None), "/doc/p/tag": ("file", 6, "v1 ё\n"), "/doc/q/tag": ("file", 0, ""),
    }
    part = inventory(spark, scratch, folders=["/doc/p", "/srv/Empty/"])
    assert set(part) == {"/doc/p", "/doc/p/tag", "/srv/Empty"}


def test_many_small_folders_take_few_batches_and_rounds(spark, scratch, monkeypatch):
    for i in range(300):
        os.makedirs(os.path.join(scratch, f"r{i}", "in"))
    batches = list(sources_inventory._walk(scratch, 10_000)(iter([pd.DataFrame({"path": [""]})])))
    assert [len(b) for b in batches] == [600]

    written = []
    monkeypatch.setattr(sources_inventory, "materialize", lambda df, path: written.append(path) or materialize(df, path))
    assert len(inventory(spark, scratch, walk_entries=1)) == 600
    assert len(written) < 20


def test_inventory_fails_on_what_cannot_be_read(spark, scratch):
    with pytest.raises(Exception, match="No such file"):
        inventory(spark, scratch, folders=["/absent"])
    os.symlink("loop", os.path.join(scratch, "loop"))  # exists, but cannot be followed
    with pytest.raises(Exception, match="Too many levels"):
        inventory(spark, scratch)


def test_scan_doc_store(spark, scratch):
    make(scratch, ".keep")
    make(scratch, "a/tag", b"v1.0.0\n\n")
    make(scratch, "a/html/index.html", b"<html>")
    make(scratch, "b/tag", b"")
    os.makedirs(os.path.join(scratch, "c"))
    got = {r.entry: r.marker for r in scan_doc_store(spark, scratch).collect()}
    assert got == {".keep": None, "a": "v1.0.0", "b": "", "c": None}


def test_scan_doc_store_missing_root_fails(spark, scratch):
    with pytest.raises(Exception):
        scan_doc_store(spark, os.path.join(scratch, "absent")).collect()


HEADER = "\t".join(f.name for f in REPO_LINKS.fields)


def test_tab_export_with_header_escapes_and_quarantine(spark, scratch):
    lines = [
        HEADER,
        "1\t10\t/srv/a b\t/srv/a b\tRepository::Git\t\t1\tмой\t2024-01-02 03:04:05.123456",
        "2\t11\tNULL\t/srv/x\\ty\tGit\tNULL\t0\t\tNULL",
        "3\t12\ttoo\tfew",
        "x\t13\t/a\t/a\tGit\t\t1\t\tNULL",
    ]
    make(scratch, "f1.tsv", ("\n".join(lines[:3]) + "\n").encode())
    make(scratch, "f2.tsv", ("\n".join([HEADER] + lines[3:]) + "\n").encode())
    rows, bad = read_delimited(spark, scratch, REPO_LINKS, TAB_WITH_HEADER)
    got = {r.id: r for r in rows.collect()}
    assert set(got) == {1, 2}
    assert got[1].url == "/srv/a b" and got[1].path_encoding == "" and got[1].identifier == "мой"
    assert str(got[1].created_on) == "2024-01-02 03:04:05.123456"
    assert got[2].url is None and got[2].root_url == "/srv/x\ty" and got[2].path_encoding is None and got[2].identifier == ""
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["bad_value", "field_count"]


def test_pipe_export_without_header(spark, scratch):
    make(scratch, "dump.txt", "5|50|/p|/p|Mercurial||1||NULL\n".encode())
    rows, bad = read_delimited(spark, scratch, REPO_LINKS, PIPE_NO_HEADER)
    r = rows.first()
    assert (r.id, r.type, r.path_encoding, r.identifier, r.created_on) == (5, "Mercurial", "", "", None)
    assert bad.count() == 0
