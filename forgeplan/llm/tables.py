"""Stored intermediate tables and row identities shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.session import fresh_dir, materialize

# Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

ROW_ID = ["row_file", "row_index"]
NO_ID = 2**63 - 1  # stands for a missing id in pandas, and sorts last
# Row ids up to this number are broadcast (some 50 MB); more go through a shuffled join.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back."""
    return materialize(df, fresh_dir(df.sparkSession, name))


def with_row_id(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Select ``columns`` plus ``row_file`` and ``row_index``, which tell every row apart.

    Rows of a table read from files are known by file and position, so a second read, or a
    task that runs again, gives the same ids. Any other DataFrame is stored first; use
    ``readable`` where several selections must agree.
    """
    df = readable(df)
    meta = df.metadataColumn("_metadata")
    return df.select(
        *[c.alias(n) for n, c in columns.items()],
        F.xxhash64(meta["file_path"]).alias(ROW_ID[0]),
        meta["row_index"].alias(ROW_ID[1]),
    )


def filled(column: Column) -> Column:
    """An id with ``NO_ID`` for NULL: pandas would turn a column with NULLs into inexact floats."""
    return F.coalesce(column, F.lit(NO_ID))


def emptied(name: str) -> Column:
    """The reverse of ``filled``."""
    return F.nullif(F.col(name), F.lit(NO_ID)).alias(name)


def readable(df: DataFrame) -> DataFrame:
    """``df`` itself if it is a plain file table, else a stored copy of it."""
    plain = df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    return df if plain else stored(df, "rows")


def matched(ids: DataFrame) -> DataFrame:
    """A stored table of row ids, marked for a broadcast if it is small enough to hold in memory.

    A larger one is joined by a shuffle.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids.hint("merge")


def keep_rows(df: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``df`` (a ``readable`` table) whose row id is in ``kept``, columns unchanged.

    If ``kept`` has a column ``copies``, each row is repeated so many times. The row ids get
    names that no column of ``df`` has, so extra columns never clash.
    """
    copies = F.col("copies") if "copies" in kept.columns else F.lit(1)
    ids = stored(kept.where(copies > 0).select(*ROW_ID, copies.cast("int").alias("copies")), "kept")
    rows = with_row_id(df, {"row": F.struct(*[df[f"`{c}`"] for c in df.columns])}).join(matched(ids), ROW_ID)
    if "copies" in kept.columns:
        rows = rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return rows.select("row.*")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def small_table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """A table of a few rows; it goes to Spark as it is, without Python workers."""
    values = zip(*rows) if rows else [()] * len(columns)
    return spark.createDataFrame(pa.table({name: pa.array(v, kind) for (name, kind), v in zip(columns.items(), values)}))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")
