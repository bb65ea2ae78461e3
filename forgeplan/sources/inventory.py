"""An inventory of live folders, with one row for every folder and file below them.

Every link check and documentation plan relies on such an inventory, so it must not miss
anything: a folder that cannot be read fails the job, where a folder that is gone is simply absent.

Folders are walked in rounds. A task walks what it gets until it has seen ``WALK_ENTRIES`` entries,
or a task's share of all that is known if that is more, and leaves the folders it has not entered to
the next round, which deals them to all tasks again. So neither a deep tree nor one with very many
folders is left to one task, and a large inventory takes few rounds. Sizes, times and the
contents of tag files are read afterwards, again by all tasks; that also splits a single folder of
very many files. The folders must be mounted at the same path on every node.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.session import fresh_dir, local_path, materialize

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WALK_ENTRIES = 20_000
BATCH_ROWS = 10_000
TAG_FILE = "tag"


def leads_back(folder: str) -> bool:
    """Whether a link to a folder points at one of the folders on its own path."""
    target, above = os.path.realpath(folder), os.path.dirname(folder)
    while os.path.realpath(above) != target:
        if above == os.path.dirname(above):
            return False
        above = os.path.dirname(above)
    return True


def _walk(root: str, most: int):
    def list_folder(folder: str) -> Iterator[tuple[str, str, bool]]:
        try:
            with os.scandir(root + folder) as entries:
                for entry in entries:
                    path = f"{folder}/{entry.name}"
                    if entry.is_dir():
                        yield path, "dir", not (entry.is_symlink() and leads_back(root + path))
                    elif entry.is_file():
                        yield path, "file", False
        except FileNotFoundError:
            return  # removed since its parent was listed

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, str, bool]]:
        waiting, seen = [], 0
        for batch in batches:
            for given in batch["path"]:
                waiting.append(given)
                while waiting and seen < most:
                    seen += 1
                    for path, kind, enter in list_folder(waiting.pop()):
                        seen += 1
                        yield path, kind, False
                        if enter and seen < most:
                            waiting.append(path)
                        elif enter:
                            yield path, kind, True
                yield from ((path, "dir", True) for path in waiting)
                waiting.clear()

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = steps(batches)
        while some := list(islice(rows, BATCH_ROWS)):
            yield pd.DataFrame(some, columns=["path", "kind", "open"])

    return walk


def _describe(root: str):
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, kind in zip(batch["path"], batch["kind"]):
                text = None
                try:
                    state = os.stat(root + path)
                    if kind == "file" and os.path.basename(path) == TAG_FILE:
                        with open(root + path, "rb") as file:
                            text = file.read().decode("utf-8", "replace")
                except FileNotFoundError:
                    continue  # removed since its folder was listed
                rows.append((path, kind, state.st_size if kind == "file" else 0, state.st_mtime_ns // 1000, text))
            yield pd.DataFrame(rows, columns=["path", "kind", "size", "modified", "text"])

    return describe


def scan_inventory(spark: SparkSession, root: str, folders: Iterable[str] = ("",), walk_entries: int = WALK_ENTRIES) -> DataFrame:
    """(path, kind, size, modified_at, text) of every folder and file below ``folders``.

    ``folders`` are absolute paths below the mount ``root``, which paths don't repeat; by default
    all of ``root`` is walked. Hidden and empty entries count. ``size`` is 0 for folders, ``text`` the
    content of files named 'tag'. A link to a folder counts as a folder and is walked, unless it leads
    back to a folder above it; a link to nothing is left out. A folder of ``folders`` that is missing,
    and anything that exists but cannot be read, fails the job.
    """
    root, folders = local_path(root).rstrip("/"), [f.rstrip("/") for f in folders]
    out, tasks = fresh_dir(spark, "inventory"), spark.sparkContext.defaultParallelism
    seeds = spark.createDataFrame([(f,) for f in folders], "path string")
    found = seeds.mapInPandas(_seeds(root), "path string, kind string, open boolean")
    rounds, known = [materialize(found, f"{out}/round=0")], 0
    while not (waiting := rounds[-1].filter("open")).isEmpty():
        known += rounds[-1].count()
        walk = _walk(root, max(walk_entries, known // tasks))
        walked = waiting.select("path").repartition(tasks).mapInPandas(walk, "path string, kind string, open boolean")
        rounds.append(materialize(walked, f"{out}/round={len(rounds)}"))
    entries = rounds[0].filter("path <> ''")
    for walked in rounds[1:]:
        entries = entries.unionByName(walked.filter("NOT open"))
    entries = entries.select("path", "kind").distinct().repartition(tasks)
    described = entries.mapInPandas(_describe(root), "path string, kind string, size bigint, modified bigint, text string")
    return described.select("path", "kind", "size", F.timestamp_micros("modified").alias("modified_at"), "text")


def _seeds(root: str):
    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                os.scandir(f"{root}{path}/").close()  # fails unless the folder is there and can be read
            yield pd.DataFrame({"path": batch["path"], "kind": "dir", "open": True})

    return seeds


def write_inventory(spark: SparkSession, root: str, out: str, folders: Iterable[str] = ("",)) -> DataFrame:
    """Write the inventory as a new snapshot at ``out`` and return it."""
    return materialize(scan_inventory(spark, root, folders), out)
