"""Session helpers: shared scratch space and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh folder of its own, because a machine-local folder is
    not visible to the executors of a real cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="forgeplan-ckpt-")
        sc.setCheckpointDir(folder)
        return (sc.getCheckpointDir() or folder).rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for iterative and streaming jobs")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/forgeplan/{name}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python code on executors can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches a Hadoop glob pattern."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return found is not None and len(found) > 0


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def materialize(df, path: str):
    """Write ``df`` as Parquet to a new ``path`` and return the written copy.

    Used for intermediate results that later steps read more than once: the work runs
    once, the plans that follow stay small, and a lost executor recomputes from the copy.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df):
    """``df`` as a side of a join that shuffles both sides, however small they seem.

    Spark would collect a side of a few MB in its driver and copy it to every executor. For tables
    that grow with the data, that adds up over the many joins of a reconciliation.
    """
    return df.hint("merge")


def completed_attempts(spark: SparkSession, path: str) -> list[str]:
    """One finished write (``<step>/attempt=<id>``) of each step that ``path``, a glob pattern, matches."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    first: dict[str, str] = {}
    for attempt in sorted(str(f.getPath().getParent().toString()) for f in found or []):
        first.setdefault(attempt.rsplit("/", 1)[0], attempt)
    return list(first.values())


def completed_attempt(spark: SparkSession, path: str) -> str | None:
    """The folder of a finished write of step ``path``, if any."""
    return next(iter(completed_attempts(spark, path)), None)


def read_step(spark: SparkSession, path: str):
    """Read the finished write of step ``path``; fail if the step never finished."""
    done = completed_attempt(spark, path)
    if done is None:
        raise FileNotFoundError(f"step {path} has no finished write")
    return spark.read.parquet(done)


def step(spark: SparkSession, path: str, factory):
    """Reuse the finished write of step ``path``, or build ``factory()`` and write it.

    Each try writes to its own ``attempt=<id>`` folder, so a stop in the middle of a
    write leaves an unfinished attempt that is ignored (and never deleted) and the rerun
    resumes with a new one.
    """
    done = completed_attempt(spark, path)
    if done is not None:
        return spark.read.parquet(done)
    return materialize(factory(), f"{path}/attempt={uuid.uuid4().hex}")


def apply_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


__all__ = [
    "RECOMMENDED_CONF",
    "apply_recommended",
    "checkpoint_root",
    "completed_attempts",
    "fresh_dir",
    "glob_exists",
    "is_complete",
    "local_path",
    "materialize",
    "read_step",
    "spread",
    "step",
    "path_exists",
]
