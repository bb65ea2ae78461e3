"""Joins of tables that grow with the data copy neither side through Spark's driver, even if it is small."""

import pytest
from pyspark.sql import functions as F

from forgeplan.operators import forge
from forgeplan.operators import links as L
from forgeplan.plans import reconcile as R
from forgeplan.plans.incremental import compare_changes, edited_links
from forgeplan.queries import reviews
from forgeplan.schemas import TABLES
from forgeplan.session import materialize
from forgeplan.sources.tables import Tables


@pytest.fixture()
def t(spark, scratch):
    """Small stored tables of three rows each, made up for the test."""

    def value(kind):
        if kind.simpleString().startswith("array"):
            return F.array("id").cast(kind)
        return F.col("id").cast("string").try_cast(kind)

    def stored(name):
        rows = spark.range(3).select(*[value(f.dataType).alias(f.name) for f in TABLES[name].fields])
        return materialize(rows, f"{scratch}/{name}")

    used = ["projects", "tracker_users", "email_addresses", "members", "tracker_roles", "repo_links", "repo_links_prior"]
    return Tables(spark, scratch, {name: stored(name) for name in [*used, "forge_repos", "forge_users", "fs_entries"]})


def broadcasts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def test_links_are_judged_without_broadcasts(t):
    links = t.repo_links
    assert broadcasts(L.broken_links(links, t.fs_entries, L.GIT)) == 0
    assert broadcasts(R.mismatched_hashed(links, t)) == 0
    assert broadcasts(R.mismatched_named(links, t)) == 0
    paths = forge.hashed_repo_paths(t.forge_repos).selectExpr("repo_id AS project_id", "path", "type")
    assert broadcasts(L.without_linked(paths, links)) == 0
    assert broadcasts(edited_links(t.repo_links_prior, links)) == 0


def test_only_the_roles_are_broadcast_for_candidates(t):
    assert broadcasts(R.hashed_candidates(t)) <= 1
    assert broadcasts(R.named_candidates(t)) <= 1


def test_owners_are_matched_without_broadcasts(t):
    assert broadcasts(reviews.repo_accounts(t)) == 0
    assert broadcasts(reviews.repo_projects(t)) == 0


def test_changes_in_one_set_only(spark):
    kind = "action string, path string"
    planned = spark.createDataFrame([("delete", None), ("delete", "/a"), ("delete", "/a")], kind)
    updated = spark.createDataFrame([("delete", None), ("insert", "/b"), ("insert", "/b")], kind)
    found = compare_changes(planned, updated)
    assert sorted(map(tuple, found.collect())) == [("new", "insert", "/b"), ("settled", "delete", "/a")]
