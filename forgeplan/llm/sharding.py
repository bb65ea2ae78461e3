"""Sharding of a corpus into contiguous runs of atomic groups with the smallest largest shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeplan.llm.cuts import minimax_starts, part_of
from forgeplan.llm.tables import ROW_ID, stored, with_row_id

# Rows of a shard are numbered in this many independent runs, so no task sorts a whole shard.
RUNS = 1024


def shard_rows(df: DataFrame, columns: dict[str, Column], group: Column, size: Column, shards: int) -> DataFrame:
    """Give every row of ``df`` a ``shard`` and a ``slot`` within it.

    Rows with equal ``group`` stay together. Groups are ordered by a hash of ``group`` and
    cut into ``shards`` contiguous runs whose largest sum of ``size`` is as small as any such
    cut allows; below that limit the shares are kept near equal. ``slot`` counts each shard's
    rows from 0 without gaps.

    Returns ``columns``, ``size``, ``shard`` and ``slot``. A NULL group is a group of its own;
    repeated rows each keep a slot; an empty table gives an empty result. Groups that share a
    hash are placed together, which never splits a group.
    """
    wanted = {**columns, "size": size, "key": F.shiftright(F.xxhash64(group), 1)}
    rows = stored(with_row_id(df, wanted), "shard-rows")
    starts = minimax_starts(rows, shards)
    placed = rows.withColumn("shard", part_of(F.col("key"), starts)).withColumn(
        "run", F.pmod(F.xxhash64(*ROW_ID), F.lit(RUNS))
    )
    counts = placed.groupBy("shard", "run").count()
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    # shards * RUNS rows at most, whatever the size of the corpus
    offsets = counts.select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "run").orderBy(*ROW_ID)
    return (
        placed.withColumn("nth", F.row_number().over(within))
        .join(F.broadcast(offsets), ["shard", "run"])
        .select(*columns, "size", "shard", (F.col("offset") + F.col("nth") - 1).alias("slot"))
    )
