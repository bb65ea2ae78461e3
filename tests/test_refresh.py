"""The documentation refresh: resumable steps, markers only for published builds, store contents."""

from pyspark.sql import functions as F

from forgeplan.operators.docs import DOC_ROOT
from forgeplan.plans.docs import DocPlan
from forgeplan.plans.refresh import doc_refresh_run
from forgeplan.session import read_step
from forgeplan.sources.tables import Tables


def test_refresh_commits_published_builds_and_resumes(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.01")
    out = f"{scratch}/run"
    first = sorted(tuple(r) for r in doc_refresh_run(t, out).collect())
    again = sorted(tuple(r) for r in doc_refresh_run(t, out).collect())
    assert first == again

    outcome = {r[0]: (r[1], r[2], r[3]) for r in first}
    markers = {r.entry: r.marker for r in read_step(spark, f"{out}/markers").collect()}
    before = {r.entry: r.marker for r in DocPlan(t).markers.collect()}
    published = {i for i, (_, _, o) in outcome.items() if o == "published"}
    orphans = {i for i, (s, _, _) in outcome.items() if s == "orphan"}
    assert published and orphans
    for ident in published:
        assert markers[ident] == outcome[ident][1]
    for ident in orphans:
        assert ident not in markers
    for entry, marker in before.items():
        if entry not in published and entry not in orphans and marker is not None:
            assert markers[entry] == marker
    not_built = {i for i, (s, _, o) in outcome.items() if s == "build" and o != "published"}
    for ident in not_built:
        assert markers.get(ident) == before.get(ident)

    store = read_step(spark, f"{out}/store")
    entries = store.select(F.regexp_extract("path", f"^{DOC_ROOT}/([^/]+)", 1).alias("e")).distinct()
    assert not ({r.e for r in entries.collect()} & orphans)
    tags = {r.path: r.text for r in store.filter(F.col("path").endswith("/tag")).collect()}
    for ident in published:
        assert tags[f"{DOC_ROOT}/{ident}/tag"] == outcome[ident][1] + "\n"
