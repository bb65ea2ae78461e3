"""Snapshot sinks: safety checks, resumption, the second-run property and typed loading."""

import os

import pytest
from pyspark.sql import functions as F

from forgeplan.plans import reconcile as R
from forgeplan.queries.reconcile import run_hashed
from forgeplan.schemas import REPO_LINKS, TRACKER_TABLES
from forgeplan.sinks import snapshots as S
from forgeplan.sources.snapshot import load_snapshot
from forgeplan.sources.tables import Tables
from tests.compare import duck_rows


def small_links(spark):
    rows = [(1, 10, "/a", "/a", "Git", "", 1, None, None), (2, 11, "/b", "/b", "Git", "", 1, None, None)]
    return spark.createDataFrame(rows, REPO_LINKS)


def test_refuses_to_delete_every_link(spark, scratch):
    links = small_links(spark)
    ids = links.select("id")
    with pytest.raises(S.UnsafeChange):
        S.delete_links(links, ids, f"{scratch}/out")
    assert S.delete_links(links, ids, f"{scratch}/forced", allow_all=True).count() == 0
    assert S.delete_links(links, ids.filter("id = 1"), f"{scratch}/one").count() == 1
    assert S.delete_links(links, ids.filter("id = 99"), f"{scratch}/none").count() == 2


def test_snapshot_is_never_overwritten(spark, scratch):
    links = small_links(spark)
    S.write_new(links, f"{scratch}/snap")
    with pytest.raises(Exception):
        S.write_new(links, f"{scratch}/snap")


def test_apply_resumes_with_recorded_change_set(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    changes, links = run_hashed(t, f"{scratch}/run")
    again_changes, again_links = run_hashed(t, f"{scratch}/run")
    assert sorted(map(tuple, changes.collect())) == sorted(map(tuple, again_changes.collect()))
    assert sorted(map(tuple, links.collect())) == sorted(map(tuple, again_links.collect()))


def test_second_run_only_deletes_links_broken_again(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.01")
    _, first = run_hashed(t, f"{scratch}/first")
    second = R.reconcile_hashed(t, links=first)
    reasons = {r.reason for r in second.filter(F.col("action") == "delete").select("reason").distinct().collect()}
    assert reasons <= {"broken"}
    broken_again = {r.link_id for r in second.filter(F.col("action") == "delete").collect()}
    surviving = [r for r in first.collect() if r.id not in broken_again]
    surviving_projects = {r.project_id for r in surviving}
    surviving_paths = {p.lower() for r in surviving for p in (r.url, r.root_url) if p is not None}
    for row in second.filter(F.col("action") == "insert").collect():
        assert row.project_id not in surviving_projects
        assert row.path.lower() not in surviving_paths


def test_load_snapshot_round_trip(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    counts = {r.table_name: (r.n_rows, r.n_ids, r.n_null_ids) for r in load_snapshot(spark, root, f"{scratch}/snap").collect()}
    assert set(counts) == set(TRACKER_TABLES)
    for name in TRACKER_TABLES:
        key = Tables(spark, root).get(name).columns[0]
        want = duck_rows(root, f"SELECT count(*), count(DISTINCT {key}), count(*) - count({key}) FROM {name}")[0]
        assert counts[name] == want
        written = spark.read.parquet(f"{scratch}/snap/{name}")
        assert written.schema == Tables(spark, root).get(name).schema
        assert written.exceptAll(Tables(spark, root).get(name)).count() == 0
        assert Tables(spark, root).get(name).exceptAll(written).count() == 0


def test_tag_listings_merge_equals_full_dedupe(spark, data_dir, scratch):
    from forgeplan.operators.releases import dedupe_tag_listings

    tags = Tables(spark, f"{data_dir}/odd").repo_tags
    cut = tags.agg(F.percentile_approx("listed_at", 0.5)).first()[0]
    S.write_tag_listings(tags.filter(F.col("listed_at") <= cut), f"{scratch}/v1")
    merged = S.write_tag_listings(tags.filter(F.col("listed_at") > cut), f"{scratch}/v2", previous=f"{scratch}/v1")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, dedupe_tag_listings(tags).collect()))


def test_validated_links_split(spark, data_dir, scratch):
    from forgeplan.operators.links import validate_links

    t = Tables(spark, f"{data_dir}/odd")
    checked = validate_links(t.repo_links, t.projects)
    clean, quarantine = S.split_valid_links(checked, f"{scratch}/v")
    assert clean.count() + quarantine.count() == t.repo_links.count()
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    assert clean.columns == t.repo_links.columns


def test_nightly_run_resumes_at_second_step(spark, data_dir, scratch):
    from forgeplan.queries.reconcile import run_both, run_hashed

    t = Tables(spark, f"{data_dir}/sf0.001")
    run_hashed(t, f"{scratch}/n/hashed")
    resumed = run_both(t, f"{scratch}/n")
    fresh = run_both(t, f"{scratch}/m")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, fresh.collect()))


def test_unfinished_step_is_ignored_on_rerun(spark, scratch):
    from forgeplan.session import step

    links = small_links(spark)
    # An attempt folder without its _SUCCESS marker stands for a write stopped midway.
    links.limit(1).write.parquet(f"{scratch}/s/attempt=stopped")
    os.remove(f"{scratch}/s/attempt=stopped/_SUCCESS")
    first = step(spark, f"{scratch}/s", lambda: links)
    again = step(spark, f"{scratch}/s", lambda: links.limit(0))
    assert first.count() == 2 and again.count() == 2
