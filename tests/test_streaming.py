"""Streaming jobs equal their batch versions, also across a restart with new files."""

import os

from pyspark.sql import functions as F
from forgeplan.operators import releases as REL
from forgeplan.plans.docs import DocPlan
from forgeplan.operators.docs import TAGGED_TYPES
from forgeplan.sources.tables import Tables
from forgeplan.streaming import releases as S


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def feed(t, source, part):
    """Append the tag rows of one half (by listing time) as new files of the stream source."""
    cut = t.repo_tags.agg(F.percentile_approx("listed_at", 0.5)).first()[0]
    half = t.repo_tags.filter(F.col("listed_at") <= cut) if part == 0 else t.repo_tags.filter(F.col("listed_at") > cut)
    half.repartitionByRange(3, "listed_at").write.mode("append").parquet(source)


def test_results_survive_a_fold_into_a_base(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/odd")
    src, latest, daily = f"{scratch}/src", f"{scratch}/latest", f"{scratch}/daily"
    for part in (0, 1):
        feed(t, src, part)
        found = S.stream_latest_release(spark, src, latest, f"{scratch}/ck1", fold_after=1)
        S.stream_daily_new_releases(spark, src, daily, f"{scratch}/ck2", fold_after=part + 1)
    assert rows(found) == rows(REL.latest_release(t.repo_tags))
    whole = rows(S.daily_release_result(spark, daily))
    # A stop in the middle of writing a base leaves a folder that readers pass over.
    REL.latest_release(t.repo_tags).limit(0).write.parquet(f"{latest}/upto=999/attempt=stopped")
    os.remove(f"{latest}/upto=999/attempt=stopped/_SUCCESS")
    assert rows(S.latest_release_result(spark, latest)) == rows(found)
    base, after = S._finished(spark, latest)
    assert base and not after
    again = S.stream_daily_new_releases(spark, src, daily, f"{scratch}/ck2", fold_after=1)
    assert rows(again) == whole


def test_build_queue_matches_plan(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    src = f"{scratch}/src"
    feed(t, src, 0)
    p = DocPlan(t)
    targets = p.primary.filter(F.col("type").isin(*TAGGED_TYPES))
    S.stream_build_queue(spark, src, targets, p.markers, f"{scratch}/q", f"{scratch}/ck")
    feed(t, src, 1)
    queue = S.stream_build_queue(spark, src, targets, p.markers, f"{scratch}/q", f"{scratch}/ck")
    want = p.plan.filter(F.col("status") == "build").select("identifier", "root_url", "tag")
    assert rows(queue) == rows(want)
