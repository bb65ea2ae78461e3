"""Positions of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeplan.session import fresh_dir, materialize


def numbered(rows: DataFrame, group: list[str], order: list[str], descending: bool = False) -> DataFrame:
    """Add each row's ``position`` in its group, from 0 by ``order``, and the group's ``size``.

    All rows are sorted together over all tasks, so a large group is spread over many: each task
    numbers its own rows and adds how many of the group the earlier tasks hold. NULL is a group of
    its own; in ``order`` it comes first, or last if ``descending``.
    """
    ordered = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    ranges = rows.repartitionByRange(*[F.col(c) for c in group], *ordered).withColumn("_part", F.spark_partition_id())
    parts = materialize(ranges, fresh_dir(rows.sparkSession, "numbered"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy("_part", *group).count()
    offsets = counts.select(
        F.col("_part").alias("_of_part"),
        *[F.col(c).alias(f"_of_{c}") for c in group],
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("count").over(whole).alias("size"),
    )
    same = F.col("_part") == F.col("_of_part")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    nth = F.row_number().over(Window.partitionBy("_part", *group).orderBy(*ordered))
    return (
        parts.withColumn("_nth", nth)
        .join(offsets, same)
        .select(*rows.columns, (F.col("_offset") + F.col("_nth") - 1).alias("position"), "size")
    )
