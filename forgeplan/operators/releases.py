"""Release tags: selection, version order, latest release and release statistics.

The hot shared repository (a tenth of all rows, nightly tags) never reaches a
single task un-reduced: nightly tags are filtered out before any shuffle, latest-tag
selection is a partial (map-side) aggregate, and per-(root_url, tag) statistics
shuffle on both columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeplan.functions.dates import utc_month
from forgeplan.functions.versions import is_release_tag, with_version_key
from forgeplan.operators.ranking import numbered

DAY_MICROS = 86_400 * 1_000_000


def release_rows(repo_tags: DataFrame) -> DataFrame:
    """All tag rows whose tag looks like a release (repeats kept)."""
    return repo_tags.filter(is_release_tag(F.col("tag")))


def release_tags(repo_tags: DataFrame) -> DataFrame:
    """Distinct (root_url, tag) of release tags, values exact."""
    return release_rows(repo_tags).select("root_url", "tag").distinct()


def version_order(tags: DataFrame) -> DataFrame:
    """Rank each repository's distinct release tags; rank 1 is the greatest in version order.

    A repository with very many tags is ranked by several tasks.
    """
    keyed = with_version_key(tags.select("root_url", "tag").distinct(), "tag", "_k")
    return numbered(keyed, ["root_url"], ["_k"], descending=True).select("root_url", "tag", (F.col("position") + 1).alias("rank"))


def latest_release(repo_tags: DataFrame) -> DataFrame:
    """(root_url, tag): each repository's greatest release tag.

    ``max`` over the version key struct is a partial aggregate: every map task keeps
    one candidate per repository before the shuffle.
    """
    keyed = with_version_key(release_rows(repo_tags).select("root_url", "tag"), "tag", "_k")
    best = keyed.groupBy("root_url").agg(F.max("_k").alias("_k"))
    return best.select("root_url", F.col("_k.tag").alias("tag"))


def dedupe_tag_listings(repo_tags: DataFrame) -> DataFrame:
    """One row per exact (root_url, tag): first and last listing, listing count, and the
    commit and tag time of the earliest listing (ties: smallest commit_id, then earliest tagged_at)."""
    first = F.min(F.struct("listed_at", "commit_id", "tagged_at"))
    return repo_tags.groupBy("root_url", "tag").agg(
        first.alias("_first"),
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
        F.count(F.lit(1)).alias("n_listings"),
    ).select(
        "root_url", "tag", F.col("_first.commit_id").alias("commit_id"), F.col("_first.tagged_at").alias("tagged_at"),
        "first_listed_at", "last_listed_at", "n_listings",
    )


def merge_tag_listings(existing: DataFrame, new_listings: DataFrame) -> DataFrame:
    """Fold new raw listings into a deduplicated table; the result equals deduplicating everything."""
    fresh = dedupe_tag_listings(new_listings)
    both = existing.select(*fresh.columns).unionByName(fresh)
    first = F.min(F.struct(F.col("first_listed_at").alias("listed_at"), "commit_id", "tagged_at"))
    return both.groupBy("root_url", "tag").agg(
        first.alias("_first"),
        F.min("first_listed_at").alias("first_listed_at"),
        F.max("last_listed_at").alias("last_listed_at"),
        F.sum("n_listings").cast("bigint").alias("n_listings"),
    ).select(
        "root_url", "tag", F.col("_first.commit_id").alias("commit_id"), F.col("_first.tagged_at").alias("tagged_at"),
        "first_listed_at", "last_listed_at", "n_listings",
    )


def release_first_times(repo_tags: DataFrame) -> DataFrame:
    """(root_url, tag, released_at): each distinct release tag at its earliest tagged_at."""
    return release_rows(repo_tags).groupBy("root_url", "tag").agg(F.min("tagged_at").alias("released_at"))


def release_history(repo_tags: DataFrame) -> DataFrame:
    """Per repository with a release: release count, first and last release time, latest release."""
    per_tag = release_rows(repo_tags).groupBy("root_url", "tag").agg(
        F.min("tagged_at").alias("_first"), F.max("tagged_at").alias("_last")
    )
    return with_version_key(per_tag, "tag", "_vk").groupBy("root_url").agg(
        F.count(F.lit(1)).alias("n_releases"),
        F.min("_first").alias("first_tagged_at"),
        F.max("_last").alias("last_tagged_at"),
        F.max("_vk").alias("_k"),
    ).select("root_url", "n_releases", "first_tagged_at", "last_tagged_at", F.col("_k.tag").alias("latest_tag"))


def release_cadence(repo_tags: DataFrame) -> DataFrame:
    """Per repository with two or more releases: count, mean and median gap in days.

    Gaps come from a window over release times; the median is read off a second,
    sorted window (both windows share the root_url partitioning, so one shuffle),
    which spills instead of holding a hot repository's gaps in memory.
    """
    times = release_first_times(repo_tags).withColumn("_t", F.unix_micros("released_at"))
    by_time = Window.partitionBy("root_url").orderBy("_t", "tag")
    gaps = times.withColumn("gap", (F.col("_t") - F.lag("_t").over(by_time)) / F.lit(float(DAY_MICROS)))
    summary = times.groupBy("root_url").agg(
        F.count(F.lit(1)).alias("n_releases"), F.min("_t").alias("_first"), F.max("_t").alias("_last")
    ).filter(F.col("n_releases") >= 2)
    ranked = gaps.filter(F.col("gap").isNotNull()).withColumn(
        "_r", F.row_number().over(Window.partitionBy("root_url").orderBy("gap"))
    ).withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy("root_url")))
    middle = ranked.filter(
        (F.col("_r") == F.floor((F.col("_m") + 1) / 2)) | (F.col("_r") == F.ceil((F.col("_m") + 1) / 2))
    ).groupBy("root_url").agg(F.avg("gap").alias("median_gap_days"))
    return summary.join(middle, "root_url").select(
        "root_url",
        "n_releases",
        ((F.col("_last") - F.col("_first")) / F.lit(float(DAY_MICROS)) / (F.col("n_releases") - 1)).alias("mean_gap_days"),
        "median_gap_days",
    )


def forge_of(root_url) -> F.Column:
    return (
        F.when(root_url.startswith("/var/forge/repositories/"), F.lit("hashed"))
        .when(root_url.startswith("/srv/named/"), F.lit("named"))
        .otherwise(F.lit("other"))
    )


def monthly_release_counts(repo_tags: DataFrame) -> DataFrame:
    """Per (month, forge): distinct release tags first tagged that month, and distinct repositories."""
    firsts = release_first_times(repo_tags)
    return firsts.groupBy(
        utc_month(F.col("released_at")).alias("month"), forge_of(F.col("root_url")).alias("forge")
    ).agg(F.count(F.lit(1)).alias("n_tags"), F.countDistinct("root_url").alias("n_repos"))


def approx_monthly_active_repos(repo_tags: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month of tagged_at: HyperLogLog++ estimate of repositories with a release tag.

    One pass with no distinct shuffle; repeated rows cannot change a sketch.
    """
    return release_rows(repo_tags).groupBy(utc_month(F.col("tagged_at")).alias("month")).agg(
        F.approx_count_distinct("root_url", rsd).cast("double").alias("n_repos_est")
    )


def moved_releases(repo_tags: DataFrame) -> DataFrame:
    """Release tags that were pointed at another commit: how many commits, the first and the last
    one, and since when all listings name the last one (``moved_at``).

    Listings count in the order of time, then commit. Each tag is reduced to one row per commit
    before its commits meet; only moved tags are looked up in the listings again.
    """
    listings = release_rows(repo_tags)
    tag = ["root_url", "tag"]
    commits = listings.groupBy(*tag, "commit_id").agg(F.min("listed_at").alias("_from"), F.max("listed_at").alias("_to"))
    moved = commits.groupBy(*tag).agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.min(F.struct("_from", "commit_id")).getField("commit_id").alias("first_commit"),
        F.max(F.struct("_to", "commit_id")).getField("commit_id").alias("last_commit"),
    ).filter("n_commits > 1")
    others = commits.join(moved, tag).filter("commit_id != last_commit").groupBy(*tag, "n_commits", "first_commit", "last_commit").agg(
        F.max(F.struct("_to", "commit_id")).alias("_other")
    )
    later = F.struct(F.col("listed_at").alias("_to"), "commit_id") > F.col("_other")
    return listings.join(others, tag).filter(later).groupBy(*tag, "n_commits", "first_commit", "last_commit").agg(
        F.min("listed_at").alias("moved_at")
    )
