"""Typed snapshots of the tracker tables with per-table counts for validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.schemas import TABLES, TRACKER_TABLES
from forgeplan.sources.tables import read_table


def table_counts(name: str, df: DataFrame) -> DataFrame:
    """(table_name, n_rows, n_ids, n_null_ids) where ids are the first column's values."""
    key = df.columns[0]
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(key).alias("n_ids"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("n_null_ids"),
    ).select(F.lit(name).alias("table_name"), "n_rows", "n_ids", "n_null_ids")


def load_snapshot(spark: SparkSession, source_root: str, out: str, tables: Iterable[str] = TRACKER_TABLES) -> DataFrame:
    """Copy each table, cast to its declared schema, to ``out/<name>`` (a new folder) and
    return the counts of what was written. Unreadable input fails the job."""
    counts = None
    for name in tables:
        path = f"{out}/{name}"
        read_table(spark, source_root, name, TABLES[name]).write.mode("errorifexists").parquet(path)
        written = table_counts(name, spark.read.parquet(path))
        counts = written if counts is None else counts.unionByName(written)
    return counts
