"""Tracker tables read straight from the tracker's database over JDBC.

The read is split into ``num_partitions`` ranges of the id column, so each executor
pulls one slice; the bounds come from one MIN/MAX query. Bounds only set the stride:
rows outside them are still read. Column types are then conformed to the declared
schema, so a flag stored as TINYINT or BOOLEAN reads the same way. Needs the
database's JDBC driver on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forgeplan.schemas import TABLES
from forgeplan.sources.tables import conform


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType | None = None,
    partition_column: str = "id",
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    schema = schema if schema is not None else TABLES[table]
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return conform(spark.read.jdbc(url, table, properties=props), schema)
    parts = num_partitions or spark.sparkContext.defaultParallelism
    df = spark.read.jdbc(
        url, table, column=partition_column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=parts, properties=props,
    )
    return conform(df, schema)
