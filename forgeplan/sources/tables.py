"""Typed snapshot reader for the tables the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forgeplan.schemas import TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types where they differ.

    Timestamps stored without a zone are read as UTC instants.

    A missing column fails the job at analysis time instead of reading as empty.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for f in schema.fields:
        c = f"`{f.name}`"
        if have.get(f.name) == f.dataType:
            exprs.append(c)
        elif isinstance(have.get(f.name), T.TimestampNTZType) and isinstance(f.dataType, T.TimestampType):
            # Stored wall-clock times are UTC: rebuild the instant in UTC, whatever the session zone.
            exprs.append(
                f"make_timestamp(year({c}), month({c}), day({c}), hour({c}), minute({c}), date_part('SECOND', {c}), 'UTC') AS {c}"
            )
        else:
            exprs.append(f"CAST({c} AS {f.dataType.simpleString()}) AS {c}")
    return df.selectExpr(*exprs)


_READ_CACHE: dict[tuple, DataFrame] = {}


def _version(spark: SparkSession, path: str) -> tuple:
    """Modification time and length of a file or folder, through its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return (status.getModificationTime(), status.getLen())


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    The typed DataFrame (a plan, not data) is reused by later jobs of the same session
    while the file is unchanged, which saves the footer read and analysis per job.
    """
    schema = schema if schema is not None else TABLES[name]
    path = f"{root.rstrip('/')}/{name}.parquet"
    key = (id(spark), path, schema.json(), _version(spark, path))
    if key not in _READ_CACHE:
        _READ_CACHE[key] = conform(spark.read.parquet(path), schema)
    return _READ_CACHE[key]


class Tables:
    """Lazily loaded, typed tables of one snapshot folder.

    ``Tables(spark, root).repo_links`` reads ``root/repo_links.parquet``; each table
    is read once per instance so that jobs which use a table twice share one scan
    definition (Spark reuses the exchange where the plans coincide).
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A view of the same snapshot with one table replaced (e.g. links after a change set)."""
        copy = Tables(self.spark, self.root, self._cache)
        copy._cache[name] = df
        return copy

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.get(name)
