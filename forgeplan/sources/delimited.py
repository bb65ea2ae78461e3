"""Delimited text exports of tracker tables, read into typed rows.

Two layouts are common: a database client's batch output (tab-separated, one header
line per file, NULL written as the word NULL, tab, newline and backslash escaped with
a backslash) and a plain pipe-separated dump without header or escapes. Lines are
split by Spark as text, so a line with the wrong number of fields is quarantined with
a reason instead of shifting values into the wrong columns, and an empty field stays
an empty string.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stand-in for an escaped backslash while the other escapes are undone; a private-use
# code point that exported text does not contain.
_BACKSLASH_HOLD = "\ue000"


@dataclass(frozen=True)
class Layout:
    sep: str
    header: bool
    null_token: str = "NULL"
    escaped: bool = False


TAB_WITH_HEADER = Layout(sep="\t", header=True, escaped=True)
PIPE_NO_HEADER = Layout(sep="|", header=False)


def _unescape(c: Column) -> Column:
    c = F.replace(c, F.lit("\\\\"), F.lit(_BACKSLASH_HOLD))
    c = F.replace(c, F.lit("\\t"), F.lit("\t"))
    c = F.replace(c, F.lit("\\n"), F.lit("\n"))
    c = F.replace(c, F.lit("\\0"), F.lit("\x00"))
    return F.replace(c, F.lit(_BACKSLASH_HOLD), F.lit("\\"))


def escape_field(c: Column) -> Column:
    """Inverse of the batch-output escaping, for writing such exports."""
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit("\t"), F.lit("\\t"))
    c = F.replace(c, F.lit("\n"), F.lit("\\n"))
    return F.replace(c, F.lit("\x00"), F.lit("\\0"))


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.ArrayType):
        return F.from_json(raw, dtype)
    return raw.try_cast(dtype)


def read_delimited(spark: SparkSession, paths: str | list[str], schema: T.StructType, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Read exports into (rows, quarantine).

    ``rows`` has ``schema``; ``quarantine`` has (file, line, reason) for lines with a wrong
    field count ('field_count') or a value that does not convert ('bad_value').
    """
    names = [f.name for f in schema.fields]
    lines = spark.read.text(paths, lineSep="\n").select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    if layout.header:
        lines = lines.filter(F.col("line") != layout.sep.join(names))
    parts = lines.withColumn("_f", F.split(F.col("line"), re.escape(layout.sep), -1))
    good_count = F.size("_f") == len(names)
    fields = []
    checks = []
    for i, f in enumerate(schema.fields):
        raw = F.try_element_at(F.col("_f"), F.lit(i + 1))
        value = F.when(raw == layout.null_token, F.lit(None).cast("string")).otherwise(_unescape(raw) if layout.escaped else raw)
        typed = _typed(value, f.dataType)
        fields.append(typed.alias(f.name))
        checks.append(value.isNull() | typed.isNotNull())
    ok_values = F.lit(True)
    for c in checks:
        ok_values = ok_values & c
    reason = F.when(~good_count, F.lit("field_count")).when(~ok_values, F.lit("bad_value"))
    staged = parts.select("line", "file", reason.alias("reason"), *fields)
    rows = staged.filter(F.col("reason").isNull()).select(*names)
    quarantine = staged.filter(F.col("reason").isNotNull()).select("file", "line", "reason")
    return rows, quarantine
