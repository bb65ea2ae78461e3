"""Release jobs kept current as tag listings arrive.

Each job is a streaming aggregation whose state lives in the state store under the
query's checkpoint folder. Micro-batch results are written by ``foreachBatch`` to
``<out>/batch_id=<n>/attempt=<id>``; a batch replayed after a restart is skipped when
one of its attempts completed, and only completed attempts are read: no loss, no double
counting, and nothing written earlier is ever removed. The current result is the max or
min of each key over the batches. Once enough batches are finished, that result is written
as a base in ``<out>/upto=<n>``; readers switch to it when it is complete and read only the
batches after it.

Late rows need no watermark: the state is one row per repository (or per
repository and tag), which grows with the catalogue, not with time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.functions.dates import utc_date
from forgeplan.functions.versions import with_version_key
from forgeplan.operators import releases as REL
from forgeplan.schemas import REPO_TAGS
from forgeplan.session import completed_attempts, glob_exists, step


def tag_stream(spark: SparkSession, source: str, files_per_batch: int = 100) -> DataFrame:
    """Tag listings arriving as Parquet files under ``source`` (a folder or a glob)."""
    return spark.readStream.schema(REPO_TAGS).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out}/batch_id={batch_id}"
        if glob_exists(batch.sparkSession, f"{folder}/attempt=*/_SUCCESS"):
            return
        batch.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")

    return write


def run_to_end(updates: DataFrame, out: str, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now, then stop; a rerun resumes from ``checkpoint``."""
    query = (
        updates.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(out))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _number(folder: str) -> int:
    """The number in '<name>=<number>/attempt=<id>'."""
    return int(folder.rsplit("/", 2)[1].split("=")[1])


def _finished(spark: SparkSession, out: str) -> tuple[list[str], list[str]]:
    """The latest complete base, if any, and the finished batches after it, in order."""
    base = sorted(completed_attempts(spark, f"{out}/upto=*"), key=_number)[-1:]
    upto = _number(base[0]) if base else -1
    return base, sorted((b for b in completed_attempts(spark, f"{out}/batch_id=*") if _number(b) > upto), key=_number)


@dataclass(frozen=True)
class Fold:
    """How batches of one job are put together: the ``pick`` (max or min) of ``value`` for each key."""

    keys: tuple[str, ...]
    value: str
    pick: Callable[[str], Column]

    def current(self, spark: SparkSession, out: str) -> DataFrame:
        base, batches = _finished(spark, out)
        return spark.read.parquet(*base, *batches).groupBy(*self.keys).agg(self.pick(self.value).alias(self.value))

    def rebase(self, spark: SparkSession, out: str, least: int) -> None:
        """Write a new base if at least ``least`` batches came after the last one."""
        batches = _finished(spark, out)[1]
        if len(batches) >= least:
            step(spark, f"{out}/upto={_number(batches[-1])}", lambda: self.current(spark, out))


LATEST = Fold(("root_url",), "best", F.max)
FIRSTS = Fold(("root_url", "tag"), "released_at", F.min)
QUEUE = Fold(("identifier", "root_url"), "best", F.max)
FOLD_AFTER = 50  # batches


def latest_release_updates(tags: DataFrame) -> DataFrame:
    keyed = with_version_key(REL.release_rows(tags).select("root_url", "tag"), "tag", "_k")
    return keyed.groupBy("root_url").agg(F.max("_k").alias("best"))


def latest_release_result(spark: SparkSession, out: str) -> DataFrame:
    return LATEST.current(spark, out).select("root_url", F.col("best.tag").alias("tag"))


def stream_latest_release(spark: SparkSession, source: str, out: str, checkpoint: str, fold_after: int = FOLD_AFTER) -> DataFrame:
    run_to_end(latest_release_updates(tag_stream(spark, source)), out, checkpoint)
    LATEST.rebase(spark, out, fold_after)
    return latest_release_result(spark, out)


def first_release_updates(tags: DataFrame) -> DataFrame:
    return REL.release_rows(tags).groupBy("root_url", "tag").agg(F.min("tagged_at").alias("released_at"))


def daily_release_result(spark: SparkSession, out: str) -> DataFrame:
    return FIRSTS.current(spark, out).groupBy(utc_date(F.col("released_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_tags"), F.countDistinct("root_url").alias("n_repos")
    )


def stream_daily_new_releases(spark: SparkSession, source: str, out: str, checkpoint: str, fold_after: int = FOLD_AFTER) -> DataFrame:
    """Per UTC day: release tags first tagged that day and the repositories releasing.

    The state keeps each (repository, tag)'s earliest tag time, so a late listing with an
    earlier time moves the pair to its true day.
    """
    run_to_end(first_release_updates(tag_stream(spark, source)), out, checkpoint)
    FIRSTS.rebase(spark, out, fold_after)
    return daily_release_result(spark, out)


def build_queue_updates(tags: DataFrame, tagged_targets: DataFrame) -> DataFrame:
    """Latest release per documentation target, from a stream-static join on root_url."""
    targets = tagged_targets.select("identifier", "root_url")
    keyed = with_version_key(REL.release_rows(tags).select("root_url", "tag").join(targets, "root_url"), "tag", "_k")
    return keyed.groupBy("identifier", "root_url").agg(F.max("_k").alias("best"))


def build_queue_result(spark: SparkSession, out: str, markers: DataFrame) -> DataFrame:
    queued = QUEUE.current(spark, out).select("identifier", "root_url", F.col("best.tag").alias("tag")).join(
        markers.withColumnRenamed("entry", "identifier"), "identifier", "left"
    )
    return queued.filter(~F.col("marker").eqNullSafe(F.col("tag"))).select("identifier", "root_url", "tag")


def stream_build_queue(
    spark: SparkSession, source: str, tagged_targets: DataFrame, markers: DataFrame, out: str, checkpoint: str, fold_after: int = FOLD_AFTER
) -> DataFrame:
    """Documentation builds queued as tags arrive: one row per target whose latest release
    differs from its stored marker; a newer tag replaces an older queued one."""
    run_to_end(build_queue_updates(tag_stream(spark, source), tagged_targets), out, checkpoint)
    QUEUE.rebase(spark, out, fold_after)
    return build_queue_result(spark, out, markers)
