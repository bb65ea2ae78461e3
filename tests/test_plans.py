"""With broadcasts switched off, the OR conditions of the link checks still plan as equi-joins."""

import re

import pytest

from forgeplan.operators import links as L
from forgeplan.operators.corpus import distinct_files
from forgeplan.plans import reconcile as R
from forgeplan.sources.tables import Tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_link_checks_have_no_nested_loops(no_broadcast, data_dir):
    t = Tables(no_broadcast, f"{data_dir}/sf0.001")
    plans = [
        L.broken_links(t.repo_links, t.fs_entries, L.GIT),
        L.broken_links(t.repo_links, t.fs_entries, L.MERCURIAL),
        R.mismatched_hashed(t.repo_links, t),
        R.mismatched_named(t.repo_links, t),
        L.without_linked(R.hashed_candidates(t), t.repo_links),
        L.paths_linked_twice(t.repo_links),
    ]
    for df in plans:
        text = physical(df)
        assert not any(op in text for op in FORBIDDEN), text


def test_scans_prune_columns(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    text = physical(L.broken_links(t.repo_links, t.fs_entries, L.GIT))
    assert "ReadSchema: struct<id:bigint,url:string,root_url:string,type:string>" in text
    assert "ReadSchema: struct<path:string,kind:string>" in text


def test_names_are_paired_only_where_a_role_allows_it(no_broadcast, data_dir):
    text = physical(R.hashed_candidates(Tables(no_broadcast, f"{data_dir}/sf0.001")))
    keys = re.findall(r"Join \[([^\]]*)\]", text)
    assert any("name_key" in k and "user_id" in k for k in keys)
    assert not any(re.fullmatch(r"name_key#\d+", k) for k in keys)


def test_file_contents_are_not_shuffled(spark, data_dir):
    files = Tables(spark, f"{data_dir}/odd").source_files
    found = distinct_files(files)
    text = physical(found)
    assert "BroadcastExchange" in text and not re.search(r"(?<!Broadcast)Exchange|Sort", text)
    names = found.select("identifier", "rel_path")
    assert names.count() == names.distinct().count() == files.select("identifier", "rel_path").distinct().count() < files.count()
    assert sorted(map(hash, found.collect())) == sorted(map(hash, distinct_files(files, broadcast_rows=0).collect()))
