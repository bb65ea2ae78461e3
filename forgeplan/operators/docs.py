"""Documentation planning: targets, store markers, staleness, orphans and artefact names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeplan.functions.dates import DAY_MICROS, utc_date
from forgeplan.functions.paths import blank, last_segment, norm_dir
from forgeplan.functions.versions import with_version_key
from forgeplan.operators.links import MERCURIAL, VCS_SPELLINGS, existing_dirs
from forgeplan.operators.releases import release_first_times

DOC_ROOT = "/var/doc/tracker"
# Tracker module whose projects get embedded documentation.
DOC_MODULE = "redmine_embedded"
TAGGED_TYPES = VCS_SPELLINGS["Git"] + VCS_SPELLINGS["Mercurial"]


def read_doc_markers(fs_entries: DataFrame, root: str = DOC_ROOT) -> DataFrame:
    """(entry, marker): top-level store entries and the tag each was last built from.

    The marker is the text of '<root>/<entry>/tag' without trailing newlines; NULL when
    that file or its text is missing. Names compare exactly.
    """
    prefix = root.rstrip("/") + "/"
    under = fs_entries.filter(F.col("path").startswith(prefix)).select(
        F.substring(F.col("path"), F.lit(len(prefix) + 1), F.length("path")).alias("rel"), "kind", "text"
    )
    entries = under.filter(~F.col("rel").contains("/") & (F.col("rel") != "")).select(F.col("rel").alias("entry")).distinct()
    markers = (
        under.filter((F.col("kind") == "file") & F.col("rel").endswith("/tag"))
        .select(F.regexp_extract("rel", r"^([^/]+)/tag$", 1).alias("entry"), "text")
        .filter(F.col("entry") != "")
        .groupBy("entry")
        .agg(F.max(F.regexp_replace("text", r"\n+\z", "")).alias("marker"))
    )
    return entries.join(markers, "entry", "left")


def doc_targets(links: DataFrame, projects: DataFrame, enabled_modules: DataFrame, module: str = DOC_MODULE) -> DataFrame:
    """Links of projects that enable the documentation module, with identifier and name."""
    enabled = enabled_modules.filter(F.col("name") == module).select("project_id").distinct()
    names = projects.select(F.col("id").alias("project_id"), "identifier", "name")
    return (
        links.select("id", "project_id", "type", "root_url")
        .join(enabled, "project_id", "left_semi")
        .join(names, "project_id")
        .select(F.col("id").alias("link_id"), "project_id", "identifier", "name", "type", "root_url")
        .distinct()
    )


def primary_doc_target(targets: DataFrame) -> DataFrame:
    """Each project's lowest-id link; the top-1 window is limited per map task before the shuffle."""
    w = Window.partitionBy("project_id").orderBy("link_id")
    return targets.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def stale_docs(primary: DataFrame, latest: DataFrame, markers: DataFrame) -> DataFrame:
    """Primary targets with their latest release tag, stored marker and status.

    'no_tag' without a release tag (or for a type that has no tags), 'up_to_date' when
    the marker equals the tag, otherwise 'build' (a newer or empty marker included).
    """
    tagged = primary.join(latest.withColumnRenamed("root_url", "_root"), (F.col("root_url") == F.col("_root")) & F.col("type").isin(*TAGGED_TYPES), "left").drop("_root")
    with_marker = tagged.join(markers.withColumnRenamed("entry", "identifier"), "identifier", "left")
    status = (
        F.when(F.col("tag").isNull(), F.lit("no_tag"))
        .when(F.col("marker").eqNullSafe(F.col("tag")), F.lit("up_to_date"))
        .otherwise(F.lit("build"))
    )
    return with_marker.withColumn("status", status)


def orphan_docs(markers: DataFrame, targets: DataFrame) -> DataFrame:
    """Store entries (not starting with '.') that equal no target identifier, exactly."""
    owned = targets.select(F.col("identifier").alias("entry")).filter(F.col("entry").isNotNull()).distinct()
    return markers.select("entry").filter(~F.col("entry").startswith(".")).join(owned, "entry", "left_anti")


def plan_rows(stale: DataFrame, orphans: DataFrame) -> DataFrame:
    """The refresh plan: one row per primary target plus one 'orphan' row per orphaned entry."""
    cols = ["identifier", "project_id", "name", "type", "root_url", "tag", "status"]
    orphan_rows = orphans.select(
        F.col("entry").alias("identifier"),
        F.lit(None).cast("bigint").alias("project_id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("string").alias("root_url"),
        F.lit(None).cast("string").alias("tag"),
        F.lit("orphan").alias("status"),
    )
    return stale.select(*cols).unionByName(orphan_rows)


def artifact_names(plan: DataFrame) -> DataFrame:
    """Working name, title, PDF name and footer of each planned build; values are literal."""
    builds = plan.filter(F.col("status") == "build")
    work = F.when(F.col("type").isin(*VCS_SPELLINGS["Mercurial"]), last_segment(F.col("root_url"))).otherwise(F.col("identifier"))
    named = builds.select("identifier", work.alias("work_name"), "name", "tag")
    pdf = F.concat(F.col("work_name"), F.lit("-"), F.col("tag"), F.lit(".pdf"))
    return named.select(
        "identifier",
        "work_name",
        F.concat(F.col("name"), F.lit("-"), F.col("tag")).alias("title"),
        pdf.alias("pdf_name"),
    ).withColumn(
        "footer", F.concat(F.lit('<hr /><a href="'), F.col("pdf_name"), F.lit('">'), F.col("pdf_name"), F.lit("</a>"))
    )


def stale_doc_lag(stale: DataFrame, tags: DataFrame) -> DataFrame:
    """For stale targets with a marker: how many distinct release tags of the repository are
    newer than the marker in version order (the marker need not be one of them).

    The comparison is an inner join on root_url (so adaptive execution can split a hot
    repository's tags across tasks) followed by a count; targets with no newer tag are
    added back with 0.
    """
    behind = stale.filter((F.col("status") == "build") & F.col("marker").isNotNull()).select(
        "identifier", "marker", "tag", "root_url"
    )
    marked = with_version_key(behind.select("identifier", "root_url", "marker"), "marker", "_mk")
    keyed = with_version_key(tags.select("root_url", F.col("tag").alias("_t")).distinct(), "_t", "_tk")
    newer = (
        keyed.join(marked, "root_url")
        .filter(F.col("_tk") > F.col("_mk"))
        .groupBy("identifier")
        .agg(F.count(F.lit(1)).alias("n_newer"))
    )
    return behind.join(newer, "identifier", "left").select(
        "identifier", "marker", "tag", F.coalesce(F.col("n_newer"), F.lit(0)).cast("bigint").alias("n_newer")
    )


def committed_markers(markers: DataFrame, plan: DataFrame, orphans: DataFrame) -> DataFrame:
    """Markers after a refresh whose builds succeeded: builds set their tag, orphans lose
    theirs, every other entry keeps its marker."""
    built = plan.filter(F.col("status") == "build").select(F.col("identifier").alias("entry"), F.col("tag").alias("marker"))
    kept = (
        markers.filter(F.col("marker").isNotNull())
        .join(orphans.select("entry"), "entry", "left_anti")
        .join(built.select("entry"), "entry", "left_anti")
    )
    return kept.select("entry", "marker").unionByName(built)


def doc_blockers(projects: DataFrame, enabled_modules: DataFrame, stale: DataFrame, fs_entries: DataFrame, root: str = DOC_ROOT, module: str = DOC_MODULE) -> DataFrame:
    """(project_id, identifier, outcome): why a project that wants documentation has none that
    is current, by the first reason that applies, or 'published'."""
    wanting = enabled_modules.filter(F.col("name") == module).select(F.col("project_id").alias("id"))
    wanted = projects.join(wanting, "id", "left_semi").select(F.col("id").alias("project_id"), "identifier")
    folder = F.when(F.col("type").isin(*VCS_SPELLINGS[MERCURIAL]), F.concat("root_url", F.lit("/.hg"))).otherwise(F.col("root_url"))
    primary = stale.select("project_id", "type", "status", F.when(~blank(F.col("root_url")), norm_dir(folder)).alias("dir_key"))
    dirs = existing_dirs(fs_entries).withColumn("_dir", F.lit(True))
    pages = fs_entries.filter((F.col("kind") == "file") & F.col("path").startswith(root + "/") & F.col("path").endswith("/html/index.html"))
    pages = pages.select("path").distinct().withColumn("_page", F.lit(True))
    page = F.concat(F.lit(root + "/"), F.col("identifier"), F.lit("/html/index.html"))
    outcome = (
        F.when(F.col("status").isNull(), "no_link")
        .when(~F.coalesce(F.col("type").isin(*TAGGED_TYPES), F.lit(False)), "wrong_type")
        .when(F.col("_dir").isNull(), "repository_missing")
        .when(F.col("status") == "no_tag", "no_release")
        .when(F.col("status") == "build", "build_due")
        .when(F.col("_page").isNull(), "page_missing")
        .otherwise("published")
    )
    return (
        wanted.join(primary, "project_id", "left")
        .join(dirs, "dir_key", "left")
        .withColumn("path", page)
        .join(pages, "path", "left")
        .select("project_id", "identifier", outcome.alias("outcome"))
    )


def build_backlog_age(builds: DataFrame, repo_tags: DataFrame) -> DataFrame:
    """When each planned build's release was first tagged, and how many days before the latest
    listing of any tag that was. The machine's clock plays no part, so reruns agree."""
    wanted = builds.select("root_url", "tag").distinct()
    tagged = repo_tags.join(wanted, ["root_url", "tag"], "left_semi").groupBy("root_url", "tag").agg(F.min("tagged_at").alias("tagged_at"))
    latest = repo_tags.select(F.max("listed_at")).scalar()
    age = (F.unix_micros(latest) - F.unix_micros("tagged_at")) / F.lit(float(DAY_MICROS))
    return builds.join(tagged, ["root_url", "tag"]).select("identifier", "project_id", "tag", "tagged_at", age.alias("age_days"))


def replayed_builds(primary: DataFrame, repo_tags: DataFrame) -> DataFrame:
    """Per day, the builds that a refresh at the end of each UTC day would have run.

    A target is built on the days on which its greatest release tag changes. Tags are reduced to
    the greatest of each day before the window, so a repository has one row a day at most.
    """
    targets = primary.filter(F.col("type").isin(*TAGGED_TYPES)).groupBy("root_url").agg(F.count(F.lit(1)).alias("_n"))
    firsts = release_first_times(repo_tags.join(targets, "root_url", "left_semi"))
    daily = with_version_key(firsts.withColumn("day", utc_date(F.col("released_at"))), "tag", "_k").groupBy("root_url", "day").agg(F.max("_k").alias("_k"))
    earlier = Window.partitionBy("root_url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    built = daily.withColumn("_before", F.max("_k").over(earlier)).filter(F.col("_before").isNull() | (F.col("_k") > F.col("_before")))
    return built.join(targets, "root_url").groupBy("day").agg(
        F.sum("_n").alias("n_builds"), F.coalesce(F.sum(F.when(F.col("_before").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_first")
    )


def outdated_by_moves(moved: DataFrame, plan: DataFrame, fs_entries: DataFrame, root: str = DOC_ROOT) -> DataFrame:
    """``moved`` release tags with ``outdated``: the documentation that was built from the tag
    before it moved, although its marker looks current. Identifiers ascend; none gives an empty list."""
    built = fs_entries.filter((F.col("kind") == "file") & F.col("path").startswith(root + "/") & F.col("path").endswith("/tag"))
    built = built.groupBy("path").agg(F.min("modified_at").alias("_built"))
    current = plan.filter(F.col("status") == "up_to_date").select("root_url", "tag", "identifier")
    current = current.withColumn("path", F.concat(F.lit(root + "/"), F.col("identifier"), F.lit("/tag"))).join(built, "path")
    hit = moved.select("root_url", "tag", "moved_at").join(current, ["root_url", "tag"]).filter("_built < moved_at")
    names = hit.groupBy("root_url", "tag").agg(F.array_sort(F.collect_set("identifier")).alias("outdated"))
    return moved.join(names, ["root_url", "tag"], "left").withColumn("outdated", F.coalesce("outdated", F.array().cast("array<string>")))
