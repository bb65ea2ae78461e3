"""Streaming jobs over the tag listings of a snapshot folder.

The tag table is read as a file stream; results and stream checkpoints go to a new
folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.plans.docs import DocPlan
from forgeplan.operators.docs import TAGGED_TYPES
from forgeplan.session import fresh_dir
from forgeplan.sources.tables import Tables
from forgeplan.streaming import releases as S


def tag_source(root: str) -> str:
    """The tag table as a stream source (a glob, since a stream reads a folder or a pattern)."""
    return f"{root.rstrip('/')}/repo_tags.parquet*"


def stream_latest_release(spark: SparkSession, root: str) -> DataFrame:
    run = fresh_dir(spark, "stream-latest")
    return S.stream_latest_release(spark, tag_source(root), f"{run}/out", f"{run}/checkpoint")


def stream_daily_new_releases(spark: SparkSession, root: str) -> DataFrame:
    run = fresh_dir(spark, "stream-daily")
    return S.stream_daily_new_releases(spark, tag_source(root), f"{run}/out", f"{run}/checkpoint")


def stream_build_queue(spark: SparkSession, root: str) -> DataFrame:
    run = fresh_dir(spark, "stream-queue")
    p = DocPlan(Tables(spark, root))
    targets = p.primary.filter(F.col("type").isin(*TAGGED_TYPES))
    return S.stream_build_queue(spark, tag_source(root), targets, p.markers, f"{run}/out", f"{run}/checkpoint")
