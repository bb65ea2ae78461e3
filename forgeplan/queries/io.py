"""Loading jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgeplan.session import fresh_dir
from forgeplan.sources.snapshot import load_snapshot


def load_tracker_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Typed copies of the tracker tables in a new folder, with per-table counts."""
    return load_snapshot(spark, root, fresh_dir(spark, "tracker-snapshot"))
