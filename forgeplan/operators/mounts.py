"""Whether the forges' repository folders are mounted, before links are judged by them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.functions.paths import norm_dir
from forgeplan.operators import forge
from forgeplan.operators.links import GIT, MERCURIAL, IncompleteInventory, broken_links, existing_dirs
from forgeplan.session import spread


def mount_check(forge_repos: DataFrame, named_settings: DataFrame, fs_entries: DataFrame, links: DataFrame) -> DataFrame:
    """(forge, base_path, n_repos, n_present, n_links_lost, state) of both forges.

    'no_base' without exactly one configured folder, 'unmounted' if none of the forge's
    repositories is in the inventory, else 'ok'. ``n_links_lost`` counts the links below the
    folder that would be deleted as broken.
    """
    bases = {forge.HASHED: forge.HASHED_BASE, forge.NAMED: forge.configured_base(named_settings)}
    paths = forge.all_repo_paths(forge_repos, named_base=bases[forge.NAMED] or "")
    found = paths.withColumn("dir_key", norm_dir(F.col("path"))).join(spread(existing_dirs(fs_entries)), "dir_key", "left_semi")
    present = found.groupBy("forge").agg(F.countDistinct("repo_id").alias("_present"))
    repos = forge_repos.groupBy("forge").agg(F.countDistinct("repo_id").alias("_repos"))

    broken = broken_links(links, fs_entries, GIT).unionByName(broken_links(links, fs_entries, MERCURIAL)).distinct()
    lost = links.join(spread(broken), "id", "left_semi")
    below = [
        F.when(F.col("url").startswith(f"{base}/") | F.col("root_url").startswith(f"{base}/"), F.lit(name))
        for name, base in bases.items()
        if base is not None
    ]
    lost = lost.select("id", F.explode(F.array_compact(F.array(*below))).alias("forge"))
    lost = lost.groupBy("forge").agg(F.countDistinct("id").alias("_lost"))

    def count(name: str) -> F.Column:
        return F.when(F.col("base_path").isNull(), 0).otherwise(F.coalesce(name, F.lit(0))).cast("bigint")

    state = (
        F.when(F.col("base_path").isNull(), "no_base")
        .when((F.col("n_repos") > 0) & (F.col("n_present") == 0), "unmounted")
        .otherwise("ok")
    )
    return (
        forge_repos.sparkSession.createDataFrame(list(bases.items()), "forge string, base_path string")
        .join(repos, "forge", "left")
        .join(present, "forge", "left")
        .join(lost, "forge", "left")
        .select(
            "forge", "base_path", F.coalesce("_repos", F.lit(0)).cast("bigint").alias("n_repos"),
            count("_present").alias("n_present"), count("_lost").alias("n_links_lost"),
        )
        .withColumn("state", state)
    )


def require_mounts(checked: DataFrame) -> None:
    """Fail unless every forge's state is 'ok'."""
    bad = [f"{r.forge} ({r.state}, {r.n_links_lost} links at risk)" for r in checked.filter("state <> 'ok'").collect()]
    if bad:
        raise IncompleteInventory("repository folders are not available: " + ", ".join(sorted(bad)))
