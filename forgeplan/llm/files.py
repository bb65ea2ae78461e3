"""Binary files that tasks write to and read from the shared storage."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeplan.llm.cuts import minimax_starts
from forgeplan.llm.tables import filled

# Ranges of small tables are this small, so that several tasks share the work.
LEAST_RANGE = 4 << 20
SPREAD = 32


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it (``file:``, ``hdfs:``, ``s3:`` ...)."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def committed_file(folder: str, name: str):
    """A stream to a new file that gets its name only when it is complete.

    A task that runs twice writes the same bytes under two temporary names; the later
    rename replaces the file by an equal one.
    """
    storage, path = open_storage(folder)
    storage.create_dir(path, recursive=True)
    temporary = f"{path}/.{name}.{uuid.uuid4().hex}.tmp"
    with storage.open_output_stream(temporary) as stream:
        yield stream
    storage.move(temporary, f"{path}/{name}")


def order_key(column: Column) -> Column:
    """A sort key for ids whose values are never too far apart to subtract; NULL is last."""
    return F.shiftright(filled(column), 1)


def range_starts(rows: DataFrame, range_bytes: int) -> list[int]:
    """First keys of ranges of near equal size over ``key`` and ``size``, the same in every run."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    parts = max(-(-total // range_bytes), min(SPREAD, -(-total // LEAST_RANGE)), 1)
    return minimax_starts(rows, parts, cells=max(16384, 4 * parts))


def to_ranges(rows: DataFrame, starts: list[int], key: Column, order: list[str]) -> DataFrame:
    """Send each range of keys to a task of its own, sorted, with its number in ``range``."""
    bounds = np.array(starts, np.int64)

    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right"))

    numbered = rows.withColumn("range", number(key))
    return numbered.repartitionById(len(starts) + 1, F.col("range")).sortWithinPartitions("range", *order)
