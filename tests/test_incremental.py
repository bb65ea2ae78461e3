"""Change sets brought up to date equal full ones after random edits of the links."""

import random

import pytest

from forgeplan.operators.forge import configured_bases, single_base
from forgeplan.operators.links import IncompleteInventory
from forgeplan.plans import reconcile as R
from forgeplan.plans.incremental import compare_changes, edited_links, update_changes
from forgeplan.queries.reconcile import run_deletes, run_named
from forgeplan.schemas import NAMED_SETTINGS, REPO_LINKS
from forgeplan.session import fresh_dir, materialize
from forgeplan.sources.tables import Tables
from pyspark.sql import functions as F


def edited(spark, t, seed):
    """The links with some removed, moved to another project or path, or linked anew (made up for the test)."""
    draw = random.Random(seed)
    links = [tuple(r) for r in t.repo_links.collect()]
    out = []
    for row in links:
        row, change = list(row), draw.random()
        if change < 0.1:
            continue
        if change < 0.2:
            row[1] = draw.choice(links)[1]
        elif change < 0.3:
            row[2] = row[3] = draw.choice(links)[2]
        elif change < 0.35:
            row[4] = draw.choice(["Git", "Repository::Mercurial"])
        out.append(tuple(row))
    return materialize(spark.createDataFrame(out, REPO_LINKS), fresh_dir(spark, "edited"))


@pytest.mark.parametrize("rules", [R.hashed_rules, R.named_rules])
def test_updated_changes_equal_a_full_run(spark, data_dir, rules):
    t = Tables(spark, f"{data_dir}/sf0.001")
    links, rules = edited(spark, t, 3), rules(t)
    planned = materialize(R.changes_of(t.repo_links, rules), fresh_dir(spark, "planned"))
    found = sorted(map(tuple, update_changes(t.repo_links, planned, links, rules).collect()), key=repr)
    full = sorted(map(tuple, R.changes_of(links, rules).collect()), key=repr)
    assert found == full and found != sorted(map(tuple, planned.collect()), key=repr)


def test_equal_snapshots_have_no_edits(spark, data_dir):
    links = Tables(spark, f"{data_dir}/odd").repo_links
    assert edited_links(links, links.union(links)).isEmpty()
    changes = spark.createDataFrame([("delete", None)], "action string, path string")
    assert compare_changes(changes, changes).isEmpty()


def test_the_named_forge_needs_one_configured_folder(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    rows = [(1, "paths", "/", "/srv/named"), (2, "paths", "/x", "/srv/other")]
    for settings in (rows, []):
        with pytest.raises(ValueError):
            run_named(t.with_table("named_settings", spark.createDataFrame(settings, NAMED_SETTINGS)), scratch)
    assert single_base(configured_bases(spark.createDataFrame(rows[1:], NAMED_SETTINGS))) == "/srv/other"


def test_an_unmounted_forge_keeps_its_links(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    gone = t.fs_entries.filter(~F.col("path").startswith("/var/forge"))
    with pytest.raises(IncompleteInventory):
        run_deletes(t.with_table("fs_entries", gone), f"{scratch}/out")
