"""Digest trees over the rows of a table, with a proof for every row.

Each group of rows (a source, say) has a tree of its own; the trees' roots are the leaves of one
more tree. Every node above the leaves is the digest of up to 16 nodes below.

Digests travel through the trees in the order of time: a node's label is its level and place, and
a priority queue ordered by the receiver's label delivers the digests of the nodes below, so every
node has all it needs when its turn comes. The queue is external: a task sweeps through a block of
consecutive nodes with a queue of its own, and what leaves the block goes, sorted by label, through
a shuffle to the next round. A second sweep runs through the labels in reverse and delivers to
each node the part of the proof that lies above it.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeplan.llm.tables import ROW_ID, stored, with_row_id

FAN = 16

Label = tuple[int, int]  # level and place, both counted within the block
PROOF = "places array<int>, siblings array<string>"


def fields_digest(*fields: Column) -> Column:
    """SHA-256 of all fields, each as its length in bytes, a colon and its value, or ``-`` for NULL."""
    texts = [f.cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def joined_digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def climb(digests: list[str], levels: int | None = None) -> tuple[dict[Label, list[str]], str]:
    """The digests that each node above ``digests`` receives, by the node's label, and the last digest.

    Climbs until one node is left, or exactly ``levels`` levels.
    """
    queue = [((1, i // FAN), i, digest) for i, digest in enumerate(digests)]  # sorted, so already a heap
    received: dict[Label, list[str]] = {}
    while len(queue) > 1 or (levels and queue[0][0][0] <= levels):
        label, run = queue[0][0], []
        while queue and queue[0][0] == label:
            run.append(heappop(queue)[2])
        received[label] = run
        level, place = label
        heappush(queue, ((level + 1, place // FAN), place, joined_digest(run)))
    return received, queue[0][2]


def descend(received: dict[Label, list[str]], places: list[int], siblings: list[str]) -> list[tuple[list[int], list[str]]]:
    """The proofs of all leaves below a node with the proof ``places`` and ``siblings``.

    A proof names for each level, from below, the node's place in its run and the joined digests
    of the others.
    """
    if not received:
        return [(places, siblings)]
    order = sorted(received, reverse=True)
    delivered = {order[0]: (places, siblings)}
    leaves: dict[int, tuple[list[int], list[str]]] = {}
    for level, place in order:
        run, (above, others) = received[level, place], delivered.pop((level, place))
        for i in range(len(run)):
            proof = ([i, *above], ["".join(run[:i] + run[i + 1 :]), *others])
            if level > 1:
                delivered[level - 1, place * FAN + i] = proof
            else:
                leaves[place * FAN + i] = proof
    return [leaves[i] for i in range(len(leaves))]


class Forest:
    """The rounds in which all trees are climbed; a task takes blocks of nodes, ``levels`` levels high."""

    def __init__(self, nodes: DataFrame, levels: int):
        self.levels, self.block = levels, FAN**levels
        # ``nodes``, then what is left of all trees after each round; a node of ``size`` 1 is a root
        self.rounds = [nodes]
        while len(self.rounds) == 1 or self.open(len(self.rounds) - 1).limit(1).count():
            rest = self.open(len(self.rounds) - 1).select("tree", "position", "size", "digest")
            blocks = rest.groupBy("tree", F.expr(f"position div {self.block}"))
            found = blocks.applyInArrow(_climb_block(levels), "tree bigint, position bigint, size bigint, digest string")
            self.rounds.append(stored(found, "merkle-nodes"))

    def open(self, i: int) -> DataFrame:
        """The nodes of a round that are still to be climbed from."""
        return self.rounds[0] if i == 0 else self.rounds[i].where("size > 1")

    def roots(self) -> DataFrame:
        """The root of each tree, and the round that reached it."""
        found = [r.where("size = 1").select("tree", "digest", F.lit(i).alias("round")) for i, r in enumerate(self.rounds) if i]
        return reduce(DataFrame.unionByName, found)

    def proofs(self, tops: DataFrame) -> DataFrame:
        """All rows of the first round with the proofs from them to beyond their tree's root.

        ``tops`` has for each tree the ``round`` that reached its root, the proof from there, and ``top``.
        """
        lower = None
        for i in range(len(self.rounds) - 2, -1, -1):
            nodes = self.open(i)
            above = tops.where(F.col("round") == i + 1).select(
                "tree", F.lit(0).cast("bigint").alias("position"), "top", "places", "siblings"
            )
            if lower is not None:
                above = above.unionByName(lower.select(*above.columns))
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
            lower = (
                nodes.groupBy("tree", F.expr(f"position div {self.block}"))
                .cogroup(above.groupBy("tree", "position"))
                .applyInArrow(_descend_block(self.levels), f"{fields}, top string, {PROOF}")
            )
        return lower


def _climb_nodes(nodes: pa.Table, levels: int) -> tuple[dict[Label, list[str]], str]:
    """A tree of one block is climbed to its root, a larger one by so many levels."""
    return climb(nodes["digest"].to_pylist(), None if nodes["size"][0].as_py() <= FAN**levels else levels)


def _climb_block(levels: int):
    block = FAN**levels

    def up(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        tree, position, size = (nodes[c][0].as_py() for c in ("tree", "position", "size"))
        digest = _climb_nodes(nodes, levels)[1]
        return pa.table({"tree": [tree], "position": [position // block], "size": [-(-size // block)], "digest": [digest]})

    return up


def _descend_block(levels: int):
    def down(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        top, places, siblings = (above[c][0].as_py() for c in ("top", "places", "siblings"))
        places, siblings = zip(*descend(_climb_nodes(nodes, levels)[0], places, siblings))
        return (
            nodes.append_column("top", pa.array([top] * len(nodes), pa.string()))
            .append_column("places", pa.array(places, pa.list_(pa.int32())))
            .append_column("siblings", pa.array(siblings, pa.list_(pa.string())))
        )

    return down


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its group, from 0 by ``order``, and the group's ``size``.

    Rows are sorted over all tasks, so that no task holds a whole group.
    """
    sorted_rows = rows.repartitionByRange(*[F.col(c) for c in [*group, *order]]).withColumn("part", F.spark_partition_id())
    parts = stored(sorted_rows, "numbered")
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy("part", *group).count()
    offsets = counts.select(
        F.col("part").alias("of_part"),
        *[F.col(c).alias(f"of_{c}") for c in group],
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"),
        F.sum("count").over(whole).alias("size"),
    )
    same = F.col("part") == F.col("of_part")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"of_{c}"))
    nth = F.row_number().over(Window.partitionBy("part", *group).orderBy(*order))
    return (
        parts.withColumn("nth", nth)
        .join(offsets, same)
        .select(*rows.columns, (F.col("offset") + F.col("nth") - 1).alias("position"), "size")
    )


def prove_rows(df: DataFrame, group: Column, order: Column, leaf: Column, columns: dict[str, Column], levels: int = 3) -> DataFrame:
    """The digest tree over all rows of ``df``, whose digests are ``leaf``, with a proof for each row.

    The leaves of a group's tree ascend by ``order``, the groups in the tree of roots by ``group``;
    NULL comes first in both and is a group of its own. Rows that tie are ordered by ``leaf``, so the
    result doesn't depend on where rows are stored. No rows give no tree. A task holds at most
    16 to the power of ``levels`` nodes and their proofs at a time.

    Returns ``columns``, ``leaf``, ``subroot`` (the group's root), ``root`` and the proof:
    ``places`` and ``siblings`` as ``fold_proof`` takes them.
    """
    wanted = {"group": group, "sort": order, "digest": leaf, **{f"given_{n}": c for n, c in columns.items()}}
    leaves = stored(with_row_id(df, wanted), "merkle-leaves")
    ordered = numbered(leaves, ["group"], ["sort", "digest", *ROW_ID])
    ordered = stored(ordered.drop("sort", *ROW_ID), "merkle-ordered")
    groups = numbered(ordered.where("position = 0").select("group"), [], ["group"])
    groups = stored(groups.select(F.col("group").alias("of_group"), F.col("position").alias("tree")), "merkle-groups")
    named = ordered.join(groups, F.col("group").eqNullSafe(F.col("of_group"))).drop("group", "of_group")
    trees = Forest(named, levels)
    roots = stored(trees.roots(), "merkle-roots")
    whole = {"tree": F.lit(0), "position": F.col("tree"), "size": F.lit(roots.count())}
    top_tree = Forest(roots.select(*[c.cast("bigint").alias(n) for n, c in whole.items()], "digest", "round"), levels)
    none = [F.array().cast("array<int>").alias("places"), F.array().cast("array<string>").alias("siblings")]
    top = top_tree.roots().select("tree", "round", F.col("digest").alias("top"), *none)
    tops = stored(
        top_tree.proofs(top).select(
            F.col("position").alias("tree"), "round", F.col("digest").alias("top"), F.col("top").alias("root"), "places", "siblings"
        ),
        "merkle-tops",
    )
    root = tops.select("root").first()  # one digest
    proofs = trees.proofs(tops)
    return proofs.select(
        *[F.col(f"given_{n}").alias(n) for n in columns],
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        F.lit(root[0] if root else None).cast("string").alias("root"),
        "places",
        "siblings",
    )


def fold_proof(leaf: Column, places: Column, siblings: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""

    def up(digest: Column, run: Column) -> Column:
        left = 64 * run["places"]
        others = run["siblings"]
        return F.sha2(F.concat(F.substring(others, F.lit(1), left), digest, F.substring(others, left + 1, F.length(others))), 256)

    return F.reduce(F.arrays_zip(places.alias("places"), siblings.alias("siblings")), leaf, up)
