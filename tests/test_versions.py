"""Version order: the documented example order and agreement with a direct comparator."""

import functools
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgeplan.operators.releases import version_order
from forgeplan.functions.versions import is_release_tag, version_key

EXAMPLE_ORDER = [
    "1.0.0~rc1", "1.0.0", "1.0.0.beta", "1.0.0a", "1.0.0-rc1", "1.0.0-rc2", "1.0.0-rc10",
    "1.0.0.1", "1.9.0", "1.10.0", "2.0.0", "99999999999999999999.0.0", "v0.1.0",
]


def _order(c):
    if c == "":
        return 0
    if c.isdigit():
        return 0
    if c.isascii() and c.isalpha():
        return ord(c)
    if c == "~":
        return -1
    return ord(c) + 256


def verrevcmp(a: str, b: str) -> int:
    """Piecewise comparison: non-digit runs by character class, digit runs by value."""
    i = j = 0
    while i < len(a) or j < len(b):
        while (i < len(a) and not a[i].isdigit()) or (j < len(b) and not b[j].isdigit()):
            ac = _order(a[i] if i < len(a) and not a[i].isdigit() else "")
            bc = _order(b[j] if j < len(b) and not b[j].isdigit() else "")
            if ac != bc:
                return -1 if ac < bc else 1
            i += 1
            j += 1
        while i < len(a) and a[i] == "0":
            i += 1
        while j < len(b) and b[j] == "0":
            j += 1
        first = 0
        while i < len(a) and a[i].isdigit() and j < len(b) and b[j].isdigit():
            if not first:
                first = (a[i] > b[j]) - (a[i] < b[j])
            i += 1
            j += 1
        if i < len(a) and a[i].isdigit():
            return 1
        if j < len(b) and b[j].isdigit():
            return -1
        if first:
            return first
    return 0


def stem(s: str) -> str:
    return re.sub(r"(\.[A-Za-z~][A-Za-z0-9~]*)*$", "", s)


def compare(a: str, b: str) -> int:
    return verrevcmp(stem(a), stem(b)) or verrevcmp(a, b) or (a > b) - (a < b)


def spark_sorted(spark, tags):
    df = spark.createDataFrame([(t,) for t in tags], "tag string")
    return [r.tag for r in df.orderBy(version_key(F.col("tag"))).collect()]


def test_example_order(spark):
    shuffled = EXAMPLE_ORDER[:]
    random.Random(7).shuffle(shuffled)
    assert spark_sorted(spark, shuffled) == EXAMPLE_ORDER


def test_direct_comparator_agrees_on_example():
    assert sorted(EXAMPLE_ORDER, key=functools.cmp_to_key(compare)) == EXAMPLE_ORDER


piece = st.one_of(
    st.text(alphabet="0123456789", min_size=1, max_size=4),
    st.sampled_from([".", "-", "~", "a", "b", "rc", "beta", "v", "_", "+", "Z", "é", ".x1", "~rc"]),
)
tags = st.lists(piece, min_size=1, max_size=7).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(tags, min_size=2, max_size=40, unique=True))
def test_key_order_matches_comparator(spark, values):
    assert spark_sorted(spark, values) == sorted(values, key=functools.cmp_to_key(compare))


def test_release_pattern(spark):
    cases = {"1.2.3": True, "v1.2.3-rc1": True, "1.2.3.4": True, "1.2": False, "V1.2.3": False, " 1.2.3": False, "tip": False}
    df = spark.createDataFrame([(k,) for k in cases], "tag string")
    got = {r.tag: r.ok for r in df.select("tag", is_release_tag(F.col("tag")).alias("ok")).collect()}
    assert got == cases


def test_a_repository_is_ranked_by_several_tasks(spark):
    tags = [(url, f"{i}.{i % 7}.0") for url, n in (("/r/hot", 3000), ("/r/b", 2), (None, 3)) for i in range(n)]
    rows = spark.createDataFrame(tags, "root_url string, tag string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = version_order(rows)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranks = {(r.root_url, r.tag): r["rank"] for r in found.collect()}
    size = {"/r/hot": 3000, "/r/b": 2, None: 3}
    assert ranks == {(url, tag): size[url] - int(tag.split(".")[0]) for url, tag in tags}


def test_moved_tags_and_the_documentation_they_outdate(spark):
    from datetime import datetime

    from forgeplan.operators.docs import outdated_by_moves
    from forgeplan.operators.releases import moved_releases
    from forgeplan.schemas import FS_ENTRIES, REPO_TAGS

    def day(n):
        return datetime(2030, 1, n)

    # made-up commits: 'r' moves on day 3 and is listed again, 's' moves away and back, 't' stays
    listings = [("r", "a", 1), ("r", "b", 3), ("r", "b", 9), ("s", "a", 1), ("s", "b", 2), ("s", "a", 2), ("s", "a", 5), ("t", "a", 1), ("t", "a", 8)]
    tags = spark.createDataFrame([(url, "v1.0.0", commit, day(1), day(n)) for url, commit, n in listings * 2], REPO_TAGS)
    moved = moved_releases(tags)
    plan = [("z", "r", "up_to_date"), ("b", "r", "up_to_date"), ("late", "r", "up_to_date"), ("due", "r", "build"), ("t", "t", "up_to_date")]
    plan = spark.createDataFrame([(i, url, "v1.0.0", status) for i, url, status in plan], "identifier string, root_url string, tag string, status string")
    store = [(f"/var/doc/tracker/{i}/tag", "file", 7, day(4 if i == "late" else 2), "v1.0.0") for i in ("z", "b", "late", "due", "t")]
    found = outdated_by_moves(moved, plan, spark.createDataFrame(store, FS_ENTRIES))
    assert {r.root_url: (r.n_commits, r.first_commit, r.last_commit, r.moved_at, r.outdated) for r in found.collect()} == {
        "r": (2, "a", "b", day(3), ["b", "z"]), "s": (2, "a", "a", day(5), []),
    }
