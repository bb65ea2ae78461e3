"""Near-duplicate documents by an LSH forest of MinHash signatures, confirmed on full sets.

1. Every document becomes a set of word shingles with a MinHash signature. Documents with
   equal sets are one class from here on.
2. Each tree of the forest orders the classes by another run of signature values. Classes
   that share a prefix of that order form a region. A region that is too large for one task
   is divided by longer prefixes, where its members are more alike, and its first members
   are compared with all parts.
3. Similar signatures within a region link classes to candidate groups. The threshold lies
   far below the one asked for, so that a true link is hardly ever missed.
4. The full shingle sets of each candidate group are compared exactly. Classes that are known
   to be connected need no comparison, so a group of near copies costs about one pass over
   its sets and not one for each pair. A group too large for one task is compared in blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.llm.characters import slices
from forgeplan.operators.components import components
from forgeplan.llm.tables import ROW_ID, emptied, filled, keep_rows, matched, readable, stored, with_row_id

TREES = 24
LEVELS = 8  # signature values in a tree's order
FIRST_DEPTH = 4  # shared values that make a region
SIGNATURE = TREES * 4  # values of a signature; trees start at every fourth one
BLOCK = 1000  # members of a region, or of a candidate group, that one task compares
MARGIN = 0.2  # five standard errors of a signature's estimate

_WORDS = re.compile(rb"[^\x20\x09-\x0d]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of all texts, and each text's number of words."""
    lists = [_WORDS.findall((t or "").encode("utf-8", "surrogatepass").translate(_LOWER)) for t in texts]
    words = pd.Series([w for x in lists for w in x], dtype=object)
    codes, distinct = pd.factorize(words)
    hashes = pd.util.hash_array(np.array([w.decode("latin-1") for w in distinct], dtype=object), categorize=False)
    return hashes[codes] if len(codes) else np.empty(0, np.uint64), np.array([len(x) for x in lists], np.int64)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words (of all words, if fewer)."""
    hashes, counts = word_hashes(texts)
    sets, at = [], 0
    with np.errstate(over="ignore"):
        for n in counts:
            own = hashes[at : at + n]
            at += n
            k = min(width, n)
            runs = np.full(n - k + 1 if n else 0, k, np.uint64)
            for i in range(k):
                runs = _mixed(runs * _ODD + own[i : n - k + 1 + i])
            sets.append(np.unique(runs))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures, one row for each non-empty set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), SIGNATURE), np.uint32)
    with np.errstate(over="ignore"):
        factors = _mixed(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
        for i, factor in enumerate(factors):
            out[:, i] = np.minimum.reduceat(((joined * factor) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def _sign(width: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].tolist()):
                rows = batch.iloc[part]
                sets = shingle_sets(rows["text"].tolist(), width)
                full = [x for x in sets if len(x)]
                marks = iter(signatures(full)) if full else iter(())
                with np.errstate(over="ignore"):
                    sums = [(int(x.sum()), int(_mixed(x).sum())) if len(x) else (0, 0) for x in sets]
                yield pd.DataFrame(
                    {
                        "row_file": rows["row_file"].to_numpy(),
                        "row_index": rows["row_index"].to_numpy(),
                        "doc_id": rows["doc_id"].to_numpy(),
                        "n_shingles": [len(x) for x in sets],
                        "set_hash": [f"{a:016x}{b:016x}" for a, b in sums],
                        "signature": [next(marks).tobytes() if len(x) else None for x in sets],
                    }
                )

    return sign


def _regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each class and tree, hashes of its prefixes from the first depth to the last."""
    for batch in batches:
        marks = np.frombuffer(b"".join(batch["signature"]), np.uint32).reshape(-1, SIGNATURE).astype(np.uint64)
        with np.errstate(over="ignore"):
            for tree in range(TREES):
                prefix, depths = np.full(len(batch), tree, np.uint64), []
                for level in range(LEVELS):
                    prefix = _mixed(prefix * _ODD + marks[:, (tree * 4 + level) % SIGNATURE])
                    if level >= FIRST_DEPTH - 1:
                        depths.append(prefix.astype(np.int64))
                yield pd.DataFrame({"id": batch["id"], "prefix": list(np.stack(depths, axis=1))})


def _similar(marks: np.ndarray, least: float) -> np.ndarray:
    """For each signature, the root of its group under signature similarity.

    Every member outside the largest group found so far is compared with all others, so no
    similar pair stays apart.
    """
    root, done = np.arange(len(marks)), np.zeros(len(marks), bool)
    while True:
        sizes = np.bincount(root, minlength=len(marks))
        rest = np.flatnonzero(~done & (root != sizes.argmax()))
        if not len(rest) and done.any() or len(marks) == 1:
            return root
        i = rest[0] if len(rest) else 0
        done[i] = True
        near = np.flatnonzero((marks == marks[i]).mean(axis=1) >= least)
        root = np.where(np.isin(root, root[near]), root[near].min(), root)


def _link_regions(least: float):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        marks = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(-1, SIGNATURE)
        ids = rows["id"].to_numpy()
        root = _similar(marks, least)
        own = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[own], "b": ids[root[own]]})

    return link


def candidate_links(classes: DataFrame, least: float) -> DataFrame:
    """Links ``a``, ``b`` between classes (``id``, ``signature``) that may be similar."""
    prefixes = stored(classes.mapInPandas(_regions, "id bigint, prefix array<bigint>"), "prefixes")
    open_rows, found = prefixes, []
    for depth in range(LEVELS - FIRST_DEPTH + 1):
        key = F.col("prefix")[depth]
        sizes = open_rows.groupBy(key.alias("region")).agg(F.count("*").alias("members"), F.min("id").alias("hub"))
        sizes = stored(sizes.where("members > 1"), "regions")
        rows = open_rows.withColumn("region", key).join(sizes, "region")
        found.append(rows.where(F.col("members") <= BLOCK).select("id", "region"))
        large = sizes.where(F.col("members") > BLOCK)
        if large.isEmpty():
            break
        rows = stored(rows.where(F.col("members") > BLOCK), "large-regions")
        # parts of a large region meet in its first member, and at the last depth in blocks
        part = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK))
        blocks = rows.select("id", F.xxhash64("region", part).alias("region"))
        hubs = large.select(F.col("hub").alias("id"), "region", F.explode(F.sequence(F.lit(0), F.ceil(F.col("members") / BLOCK) - 1)).alias("part"))
        found += [blocks, hubs.select("id", F.xxhash64("region", "part").alias("region"))]
        open_rows = rows.select("id", "prefix")
    regions = found[0]
    for more in found[1:]:
        regions = regions.unionByName(more)
    # the same members often meet in many trees: one meeting is enough
    regions = stored(regions.distinct(), "region-members")
    met = regions.groupBy("region").agg(F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"), F.count("*").alias("n"))
    once = met.groupBy("who", "n").agg(F.min("region").alias("region")).select("region")
    members = regions.join(once, "region", "left_semi").join(classes, "id")
    return members.groupBy("region").applyInPandas(_link_regions(least), "a bigint, b bigint").distinct()


def _linked_to(sets: list[np.ndarray], joined: np.ndarray, starts: np.ndarray, i: int, percent: int) -> np.ndarray:
    """Members whose set has at least ``percent`` similarity with that of member ``i``."""
    own = sets[i]
    place = np.minimum(np.searchsorted(own, joined), len(own) - 1)
    common = np.add.reduceat(own[place] == joined, starts, dtype=np.int64)
    union = np.diff(starts, append=len(joined)) + len(own) - common
    return np.flatnonzero(100 * common >= percent * union)


def _confirm(width: int, percent: int):
    """Exact links within a block of a candidate group, as stars to the members asked for.

    Without ``asks`` every member outside the largest component is compared with all others.
    """

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        sets = shingle_sets(rows["text"].tolist(), width)
        joined, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
        asks = rows["asks"].to_numpy()
        root, todo = np.arange(len(ids)), (asks.copy() if asks.any() else np.ones(len(ids), bool))
        while todo.any():
            outside = todo & (root != np.bincount(root).argmax()) if not asks.any() else todo
            if not outside.any():
                break
            i = int(np.flatnonzero(outside)[0])
            todo[i] = False
            near = _linked_to(sets, joined, starts, i, percent)
            root = np.where(np.isin(root, root[near]), root[near].min(), root)
        own = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[own], "b": ids[root[own]]})

    return confirm


def confirmed_links(texts: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact links among the members of each candidate group.

    ``texts`` has ``id`` and ``text``, ``groups`` has ``id`` and ``root``. Groups of up to
    ``BLOCK`` members are settled in one task. In larger ones, a few members are compared
    with all; whatever is not connected to the largest component then is compared with all
    members too, block by block.
    """
    sizes = groups.groupBy("root").agg(F.count("*").alias("members"))
    sized = stored(groups.join(sizes, "root"), "candidate-groups")
    confirm, links = _confirm(width, percent), "a bigint, b bigint"
    whole = sized.where(F.col("members") <= BLOCK).select("id", F.col("root").alias("block"), F.lit(False).alias("asks"))
    found = stored(_blocks(texts, whole).groupBy("block").applyInPandas(confirm, links), "links-whole")
    large = sized.where(F.col("members") > BLOCK)
    if large.isEmpty():
        return found
    parts = F.ceil(F.col("members") / BLOCK)
    spread = large.select("id", F.xxhash64("root", F.pmod(F.xxhash64("id"), parts)).alias("block"), F.lit(False).alias("asks"))

    def compared_with_all(asking: DataFrame) -> DataFrame:
        """Links of the asking members, themselves in blocks, with every member of their group."""
        turns = F.ceil(F.col("asking") / 64)
        count = asking.groupBy("root").agg(F.count("*").alias("asking"))
        asking = asking.join(count, "root").withColumn("turn", F.pmod(F.xxhash64("id", F.lit(1)), turns))
        every = asking.select("id", "turn", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "root")
        asked = every.select("id", F.xxhash64(F.xxhash64("root", "part"), "turn").alias("block"), F.lit(True).alias("asks"))
        rounds = large.select("root", "id").join(count, "root").withColumn("turn", F.explode(F.sequence(F.lit(0), turns - 1)))
        members = spread.join(rounds.select("id", "turn"), "id").select("id", F.xxhash64("block", "turn").alias("block"), "asks")
        both = asked.unionByName(members).groupBy("id", "block").agg(F.max("asks").alias("asks"))
        return stored(_blocks(texts, both).groupBy("block").applyInPandas(confirm, links), "links-blocks")

    hubs = large.where(F.pmod(F.xxhash64("id", F.lit(2)), F.ceil(F.col("members") / 32)) == 0)
    first = compared_with_all(hubs)
    joined = large.join(components(first).withColumnRenamed("root", "known"), "id", "left")
    joined = joined.withColumn("known", F.coalesce("known", "id"))
    counts = joined.groupBy("root", "known").count()
    largest = counts.groupBy("root").agg(F.max_by("known", F.struct("count", "known")).alias("known"))
    rest = stored(joined.join(largest, ["root", "known"], "left_anti").select("id", "root", "members"), "unconnected")
    found = found.unionByName(first)
    return found if rest.isEmpty() else found.unionByName(compared_with_all(rest))


def _blocks(texts: DataFrame, members: DataFrame) -> DataFrame:
    return texts.join(members, "id")


def find_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose shingle sets are similar.

    Words are runs of characters other than blanks, with A-Z lower-cased. A row's set holds
    its distinct runs of ``width`` words; of a shorter text it holds all words as one run; a
    text without words, or NULL, has an empty set and is linked with nothing. Rows are linked
    if their sets share at least ``percent`` % of their union, and groups are what links
    connect. The row with the smallest ``doc_id`` (NULL last), then the first row read, stays.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (that smallest ``doc_id``), ``kept``
    and the row ids. An empty table gives an empty result.
    """
    docs = readable(docs)
    rows = with_row_id(docs, {"doc_id": filled(docs["doc_id"]), "text": docs["text"]})
    schema = "row_file bigint, row_index bigint, doc_id bigint, n_shingles bigint, set_hash string, signature binary"
    signed = stored(rows.mapInPandas(_sign(width), schema), "signatures")

    # one class for each distinct set, named by a hash of its first row
    order = F.struct("doc_id", *ROW_ID)
    full = signed.where("n_shingles > 0")
    classes = full.groupBy("set_hash").agg(F.min(order).alias("first"), F.first("signature").alias("signature"))
    classes = stored(classes.withColumn("id", F.xxhash64("set_hash")), "classes")

    candidates = candidate_links(classes.select("id", "signature"), percent / 100 - MARGIN)
    groups = stored(components(candidates), "candidate-roots")
    readers = classes.join(groups, "id").select("id", "first.row_file", "first.row_index")
    texts = rows.drop("doc_id").join(matched(stored(readers, "readers")), ROW_ID).select("id", "text")
    roots = components(confirmed_links(stored(texts, "texts"), groups, width, percent))

    named = classes.select("set_hash", "id", "first").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    best = named.groupBy("root").agg(F.min("first").alias("best"))
    named = stored(named.join(best, "root").select("set_hash", "best"), "near-groups")
    result = signed.drop("signature").join(named, "set_hash", "left")
    alone = F.col("best").isNull()
    first = (F.col("best.row_file") == F.col("row_file")) & (F.col("best.row_index") == F.col("row_index"))
    smallest = F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id"))
    result = result.select("doc_id", "n_shingles", smallest.alias("component_id"), (alone | first).alias("kept"), *ROW_ID)
    return result.withColumns({c: emptied(c) for c in ("doc_id", "component_id")})


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns unchanged."""
    docs = readable(docs)
    return keep_rows(docs, find_near_copies(docs, width, percent).where("kept"))
