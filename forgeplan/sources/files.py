"""Release trees and the documentation store read straight from folders.

Spark's file sources skip hidden files, names starting with '_' and some empty files,
which would make hidden folders and Mercurial stores invisible. These readers list
folders themselves, on executors, over a file system mounted at the same path on
every node: the root is listed by one task, each tree is walked by the task that owns
it after a shuffle on the tree name, and contents are read in size-bounded batches.
Any I/O error fails the task (and, after retries, the job); nothing is skipped.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from forgeplan.session import local_path

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES = 64 << 20


def _raise(err: OSError) -> None:
    raise err


def _list_root(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for root in batch["root"]:
            with os.scandir(local_path(root)) as it:
                entries = [(e.name, e.is_dir(follow_symlinks=False)) for e in it]
            yield pd.DataFrame({
                "root": [root] * len(entries),
                "name": [n for n, _ in entries],
                "is_dir": [d for _, d in entries],
            })


def list_entries(spark: SparkSession, root: str) -> DataFrame:
    """(root, name, is_dir) for every top-level entry of ``root``, dot-names included."""
    seed = spark.createDataFrame([(root,)], "root string")
    return seed.mapInPandas(_list_root, "root string, name string, is_dir boolean")


def _walk_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for root, name, is_dir in zip(batch["root"], batch["name"], batch["is_dir"]):
            if not is_dir:
                raise ValueError(f"not a release tree folder: {name}")
            top = os.path.join(local_path(root), name)
            rows = []
            for folder, _dirs, files in os.walk(top, onerror=_raise):
                for f in files:
                    full = os.path.join(folder, f)
                    if os.path.isfile(full):
                        rows.append((name, os.path.relpath(full, top).replace(os.sep, "/"), full))
            yield pd.DataFrame(rows, columns=["identifier", "rel_path", "full_path"])


def _read_contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out, size = [], 0
        for ident, rel, full in zip(batch["identifier"], batch["rel_path"], batch["full_path"]):
            with open(full, "rb") as fh:
                data = fh.read()
            out.append((ident, rel, len(data), data))
            size += len(data)
            if size >= BATCH_BYTES:
                yield pd.DataFrame(out, columns=["identifier", "rel_path", "size", "content"])
                out, size = [], 0
        if out:
            yield pd.DataFrame(out, columns=["identifier", "rel_path", "size", "content"])


def scan_release_files(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """One row (identifier, rel_path, size, content) per regular file under ``root/<identifier>/``.

    Every top-level entry of ``root`` must be a tree folder; a stray top-level file is an
    error rather than a silently skipped row.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    files = list_entries(spark, root).repartition(n, "name").mapInPandas(_walk_trees, "identifier string, rel_path string, full_path string")
    return files.repartition(n).mapInPandas(_read_contents, "identifier string, rel_path string, size bigint, content binary")


def _read_markers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for root, name, is_dir in zip(batch["root"], batch["name"], batch["is_dir"]):
            marker = None
            if is_dir:
                tag = os.path.join(local_path(root), name, "tag")
                try:
                    with open(tag, "rb") as fh:
                        marker = fh.read().decode("utf-8").rstrip("\n")
                except FileNotFoundError:
                    marker = None
            out.append((name, marker))
        yield pd.DataFrame(out, columns=["entry", "marker"])


def scan_doc_store(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """(entry, marker) for each top-level entry of the store; marker is the entry's 'tag'
    file without trailing newlines, NULL when there is none. An unlistable root fails."""
    n = partitions or spark.sparkContext.defaultParallelism
    return list_entries(spark, root).repartition(n, "name").mapInPandas(_read_markers, "entry string, marker string")
