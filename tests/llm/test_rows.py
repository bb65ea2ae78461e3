"""Operators over small tables with NULLs, repeated rows, ties, clashing names and no rows."""

import hashlib
import random
import re
import zlib

import pytest

from forgeplan.operators.components import components
from forgeplan.llm.cuts import minimax_starts
from forgeplan.llm.exact_dedup import drop_copies, find_copies
from forgeplan.llm.mixing import capped_targets, min_cost_flow, mix_rows, mixed
from forgeplan.llm.near_dedup import drop_near_copies, find_near_copies
from forgeplan.llm.sharding import shard_rows
from forgeplan.llm.tables import readable, word_count
from forgeplan.llm.vector_search import top_products
from forgeplan.llm.warc import read_warc, write_warc
from forgeplan.session import fresh_dir
from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, source string"
# made up for the tests: copies, blanks, NULLs, a repeated row and a very long text
ROWS = [
    (4, "one two three", "a"),
    (2, "one  two\nthree", "b"),
    (3, "one two three", "b"),
    (3, "one two three", "b"),
    (None, "one two three four", None),
    (7, None, "a"),
    (8, "", "c"),
    (9, " \t", "c"),
    (10, "word " * 30_000, "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return readable(spark.createDataFrame(ROWS, DOCS))


@pytest.fixture(scope="module")
def no_docs(spark):
    return readable(spark.createDataFrame([], DOCS))


def clashing(docs):
    """The same rows with extra columns named like those that operators use inside."""
    return docs.selectExpr("*", "1 as row_file", "2 as row_index", "3 as copies", "4 as kept", "5 as `row`")


def best_cut(sizes, parts):
    """Smallest largest part of all contiguous cuts, by trying every capacity."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, load = 1, 0
        for s in sizes:
            used, load = (used, load + s) if load + s <= capacity else (used + 1, s)
        if used <= parts:
            return capacity


@pytest.mark.parametrize("seed", range(6))
def test_cuts_are_minimax(spark, seed):
    draw = random.Random(seed)
    keys = sorted({draw.randrange(-(2**62), 2**62) for _ in range(60)})
    sizes = [draw.choice([1, 2, 5, 40 if seed % 2 else 3]) for _ in keys]
    rows = spark.createDataFrame(list(zip(keys, sizes)), "key bigint, size bigint")
    starts = minimax_starts(rows, 5, cells=8)
    parts = [0] * 5
    for k, s in zip(keys, sizes):
        parts[sum(k >= at for at in starts)] += s
    assert max(parts) == best_cut(sizes, 5)


def test_shards(docs, no_docs):
    def shards(table):
        text = F.coalesce(table["text"], F.lit(""))
        return shard_rows(table, {"doc_id": table["doc_id"]}, text, (F.octet_length(text) + 1).cast("bigint"), 3)

    found = shards(docs).collect()
    assert len(found) == len(ROWS)
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in found if r.doc_id in (3, 4)}) == 1
    assert shards(no_docs).count() == 0


def test_exact_copies(docs, no_docs):
    found = find_copies(docs).collect()
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t, _ in ROWS]
    for r in found:
        assert r.group_size == sum(hashlib.sha256(b.encode()).hexdigest() == r.text_sha256 for b in bare)
    assert {r.doc_id: r.keep_id for r in found} == {4: 2, 2: 2, 3: 2, None: None, 7: 9, 8: 9, 9: 9, 10: 10}
    assert sum(r.kept for r in found) == len(set(bare))
    left = drop_copies(clashing(docs))
    assert left.columns == clashing(docs).columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 2, 9, 10]
    assert drop_copies(no_docs).count() == 0


def test_repeated_rows_leave_one(spark):
    rows = readable(spark.createDataFrame([(1, "x", "s")] * 5, DOCS))
    assert find_copies(rows).where("kept").count() == 1
    assert drop_copies(rows).count() == 1


def test_near_copies(spark, no_docs):
    draw = random.Random(5)
    base = [str(draw.random()) for _ in range(200)]
    changed = base[:100] + ["other"] + base[101:]
    twice = changed[:30] + ["more"] + changed[31:]
    rows = [(5, " ".join(base), "a"), (6, " ".join(changed), "a"), (3, " ".join(twice).upper(), "b")]
    rows += [(1, " ".join(base[:90]), "a"), (7, "one two", "a"), (None, "One  Two", "a"), (8, None, "a"), (9, "", "a")]
    table = readable(spark.createDataFrame(rows, DOCS))
    found = {r.doc_id: r for r in find_near_copies(table, width=4).collect()}
    assert [found[i].component_id for i in (5, 6, 3, 1, 7, None, 8, 9)] == [3, 3, 3, 1, 7, 7, 8, 9]
    assert [found[i].n_shingles for i in (5, 7, 8)] == [197, 1, 0]
    assert {i for i, r in found.items() if r.kept} == {3, 1, 7, 8, 9}
    assert drop_near_copies(clashing(table)).count() == 5
    assert find_near_copies(no_docs).count() == 0


def test_large_groups_of_near_copies_are_compared_in_blocks(spark, monkeypatch):
    import forgeplan.llm.near_dedup as near

    monkeypatch.setattr(near, "BLOCK", 8)
    draw = random.Random(1)
    base = [str(draw.random()) for _ in range(150)]
    rows = [(i, " ".join(w if j != 3 * i else f"x{i}" for j, w in enumerate(base)), "a") for i in range(45)]
    rows += [(100 + i, f"{i} of another kind, {i * i} in all", "a") for i in range(20)]
    found = find_near_copies(readable(spark.createDataFrame(rows, DOCS))).collect()
    assert all(r.component_id == (0 if r.doc_id < 45 else r.doc_id) for r in found)


def test_components(spark):
    chain = [(i, i + 1) for i in range(20)] + [(50, 40), (40, 50), (60, 60), (45, 50)]
    found = {r.id: r.root for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(21)} | {40: 40, 45: 40, 50: 40}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_targets_and_flow():
    assert [float(t) for t in capped_targets([10, 100, 100], [5, 2, 1], 210, 3)] == [30, 120, 60]
    # 10 words belong to both sources; the flow uses them before it repeats any
    assert min_cost_flow([10, 10, 10], [[0], [1], [0, 1]], [15, 15], 3) == [10, 10, 10]
    assert min_cost_flow([10, 10], [[0], [1]], [25, 5], 3) == [25, 5]


def test_mix(docs, no_docs, spark):
    rows = [(i, "w " * (i % 7 + 1), "big" if i % 3 else "small") for i in range(600)]
    table = readable(spark.createDataFrame(rows, DOCS))
    found = mix_rows(table, word_count(table["text"]), F.array("source")).collect()
    assert found == mix_rows(table, word_count(table["text"]), F.array("source")).collect()
    for source in ("big", "small"):
        own = [r for r in found if r.sources == [source]]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 1
        assert max(r.copies for r in own) <= 3
    assert mixed(table, word_count(table["text"]), F.array("source")).count() == sum(r.copies for r in found)
    every = mix_rows(docs, word_count(docs["text"]), F.array("source")).collect()
    assert len(every) == len(ROWS) and max(r.copies for r in every) <= 3
    assert mixed(no_docs, word_count(no_docs["text"]), F.array("source")).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_mix_passes_over_rows_that_do_not_fit(spark, seed):
    # one row holds 60 % of the words of `a`, which is to give about a quarter of them
    rows = [(0, "w " * 6000, "a")] + [(i, "w " * 40, "a") for i in range(1, 101)] + [(1000 + i, "w " * 50, "b") for i in range(100)]
    table = readable(spark.createDataFrame(rows, DOCS))
    found = mix_rows(table, word_count(table["text"]), F.array("source"), weights=(1, 5), seed=seed).collect()
    for source in ("a", "b"):
        own = [r for r in found if r.sources == [source]]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 25


def test_search_equals_all_products(spark):
    draw = random.Random(2)
    rows = [(i, [draw.randint(-300, 300) for _ in range(20)]) for i in range(300)]
    rows += [(900, rows[0][1]), (900, rows[0][1]), (None, rows[0][1]), (901, None), (902, [1, 2])]
    table = readable(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>"))
    found = top_products(table, table["vector"], table["vec_id"] % 50 == 0, 5).collect()
    for q in range(0, 300, 50):
        scores = [(-sum(a * b for a, b in zip(v, rows[q][1])), i is None, i or 0) for j, (i, v) in enumerate(rows) if j != q and v and len(v) == 20]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert own == [(n, None if missing else i, -s) for n, (s, missing, i) in enumerate(sorted(scores)[:5], 1)]
    assert top_products(table, table["vector"], table["vec_id"] % 50 == 0, 5).count() == len(found)
    assert top_products(table.limit(0), F.col("vector"), F.col("vec_id") == 0, 5).count() == 0


def test_warc_round_trip(spark):
    long = "<p>" + "ж" * 200
    rows = [(5, "http://a/x y", long), (3, None, long), (None, "u", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folders = [fresh_dir(spark, "warc-test") for _ in range(2)]
    manifests = [write_warc(readable(pages), f, file_bytes=150).collect() for f in folders]
    assert [r.sha256 for r in sorted(manifests[0])] == [r.sha256 for r in sorted(manifests[1])]
    assert len(manifests[0]) > 1  # files are rolled by size
    found = {r.page_id: r for r in read_warc(spark, folders[0], with_payload=True).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        5: ("revisit", 3), 3: ("response", None), None: ("revisit", 3), 1: ("response", None), 2: ("response", None), 4: ("response", None),
    }
    for i, _, html in rows:
        assert found[i].payload_digest == hashlib.sha256((html or "").encode()).hexdigest()
        assert found[i].payload_bytes == len((html or "").encode())
        assert found[i].payload == (None if found[i].record_type == "revisit" else html or "")
    empty = fresh_dir(spark, "warc-test")
    write_warc(pages.limit(0), empty)
    assert read_warc(spark, empty).count() == 0


def test_crc_is_of_utf8():
    assert zlib.crc32("ж".encode()) == 0xFFFFFFFF & zlib.crc32(b"\xd0\xb6")
