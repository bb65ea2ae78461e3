"""Mixing of overlapping sources to target weights by a min-cost flow.

Documents are summed up by the set of sources that hold them. A flow network sends words
from these sets to the sources' quotas; every further repetition of a word costs more than
the one before, so quotas are filled from fresh documents first and repetitions spread
evenly. The network has one node for each source and each set that occurs, whatever the
number of documents. Each set then takes its words from its documents in a seeded order.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import defaultdict
from fractions import Fraction
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeplan.llm.tables import ROW_ID, keep_rows, matched, readable, small_table, stored, with_row_id

# The order of selection is summed up in so many steps; only one step of each set is ranked.
STEPS = 1024


def capped_targets(sizes: list[int], weights: list[int], total: int, most: int) -> list[Fraction]:
    """Shares of ``total`` by weight, none above ``most`` times its size; the excess is reshared."""
    targets, free = [Fraction(0)] * len(sizes), set(range(len(sizes)))
    left = Fraction(min(total, most * sum(sizes)))
    while free:
        weight = sum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] > most * sizes[i] * weight}
        for i in over or free:
            targets[i] = Fraction(most * sizes[i]) if over else left * weights[i] / weight
        if not over:
            break
        left -= sum(targets[i] for i in over)
        free -= over
    return targets


def min_cost_flow(supply: list[int], members: list[list[int]], quotas: list[int], most: int) -> list[int]:
    """Words to take from each set so that the quotas are filled at the least cost.

    Set ``i`` holds ``supply[i]`` words that may go to the sources ``members[i]``; the n-th
    taking of its words costs n. Successive shortest paths (Dijkstra with potentials) give
    an optimal flow; a quota that cannot be filled is filled as far as possible.
    """
    sets, end = len(supply), len(supply) + len(quotas) + 1
    arcs: list[list] = []  # target, capacity left, cost
    out = defaultdict(list)

    def arc(a: int, b: int, capacity: int, cost: int) -> None:
        out[a].append(len(arcs))
        arcs.append([b, capacity, cost])
        out[b].append(len(arcs))
        arcs.append([a, 0, -cost])

    for i, words in enumerate(supply):
        for n in range(1, most + 1):
            arc(0, i + 1, words, n)
        for s in members[i]:
            arc(i + 1, sets + 1 + s, most * words, 0)
    for s, quota in enumerate(quotas):
        arc(sets + 1 + s, end, quota, 0)

    height = defaultdict(int)
    while True:
        reach, via, heap = {0: 0}, {}, [(0, 0)]
        while heap:
            far, a = heapq.heappop(heap)
            if far > reach[a]:
                continue
            for e in out[a]:
                b, capacity, cost = arcs[e]
                to = far + cost + height[a] - height[b]
                if capacity and (b not in reach or to < reach[b]):
                    reach[b], via[b] = to, e
                    heapq.heappush(heap, (to, b))
        if end not in reach:
            break
        for a in range(end + 1):
            height[a] += min(reach.get(a, reach[end]), reach[end])
        path, a = [], end
        while a:
            path.append(via[a])
            a = arcs[via[a] ^ 1][0]
        amount = min(arcs[e][1] for e in path)
        for e in path:
            arcs[e][1] -= amount
            arcs[e ^ 1][1] += amount
    taken = [0] * sets
    for e in out[0]:
        if e % 2 == 0:
            taken[arcs[e][0] - 1] += arcs[e + 1][1]
    return taken


def plan_mix(groups: list[tuple[list[str | None], int]], weights: tuple[int, ...], most: int) -> tuple[dict, list[int]]:
    """Targets by source and the words to take from each set of sources.

    ``groups`` lists sets of sources with the words that they hold. Sources in the order of
    their names (code points, None last) get ``weights`` in turn.
    """
    sources = sorted({s for names, _ in groups for s in names}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(sources)}
    sizes = [0] * len(sources)
    for names, words in groups:
        for s in names:
            sizes[place[s]] += words
    turn = [weights[i % len(weights)] for i in range(len(sources))]
    targets = capped_targets(sizes, turn, sum(words for _, words in groups), most)
    marks = [0, *(round(x) for x in accumulate(targets))]  # whole quotas with an unchanged sum
    quotas = [b - a for a, b in zip(marks, marks[1:])]
    taken = min_cost_flow([w for _, w in groups], [[place[s] for s in names] for names, _ in groups], quotas, most)
    return {s: (sizes[i], float(targets[i])) for s, i in place.items()}, taken


def mix_rows(
    docs: DataFrame,
    size: Column,
    sources: Column,
    weights: tuple[int, ...] = (5, 2, 1),
    most: int = 3,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    ``sources`` is an array of the sources that hold a row (a NULL array or element counts as
    the source NULL), ``size`` its words. Together the sources take as many words as there
    are, shared by weight, and no row is taken more than ``most`` times. Rows are taken whole,
    in an order that depends on ``seed``, ``doc_id`` and the text only. Rows that are larger than
    what is missing are passed over until no row left fits; then one more row is taken if that
    comes nearer to the target. Repeated rows are taken one by one.

    Returns ``doc_id``, ``size``, ``sources``, ``source_size`` and ``target`` (of the first of
    the row's sources), ``copies`` and the row ids. An empty table gives an empty result.
    """
    docs = readable(docs)
    names = F.coalesce(F.array_sort(F.array_distinct(sources)), F.array(F.lit(None).cast("string")))
    wanted = {
        "doc_id": docs["doc_id"],
        "size": size.cast("bigint"),
        "sources": F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(None).cast("string"))),
        "draw": F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]),
    }
    key = F.to_json(F.struct("sources"), {"ignoreNullFields": "false"})
    steps = {"step": F.pmod("draw", F.lit(STEPS)).cast("int"), "set": key}
    rows = stored(with_row_id(docs, wanted).withColumns(steps), "mix-rows")
    found = rows.groupBy("set", "sources").agg(F.sum("size")).collect()
    groups = [(names, words) for _, names, words in found]
    if not groups:
        return _result(rows.withColumns({"source_size": F.lit(0), "target": F.lit(0.0), "copies": F.lit(0)}))
    by_source, taken = plan_mix(groups, weights, most)

    # all rows of a set are taken `whole` times, and some of them once more
    plan, missing = [], {}
    for (key, names, words), take in zip(found, taken):
        whole, missing[key] = divmod(take, words) if words else (1, 0)
        plan.append((key, whole, *by_source[names[0]]))
    rule = small_table(docs.sparkSession, plan, set=pa.string(), whole=pa.int32(), source_size=pa.int64(), target=pa.float64())
    chosen = left = _take(rows.join(F.broadcast(rule), "set"), missing)  # one rule for each set of sources
    later = []
    while True:
        gaps = F.broadcast(small_table(docs.sparkSession, list(missing.items()), set=pa.string(), gap=pa.int64()))
        left = left.where("not more").select("set", "size", "draw", "step", *ROW_ID)
        left = left.join(gaps, "set").where("size > 0 and size < 2 * gap")
        if left.where("size <= gap").isEmpty():
            break
        left = _take(left.drop("gap"), missing)
        later.append(left.where("more").select(*ROW_ID))
    # one more row of each set, of the size that best fits what is missing
    fit = F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "draw", *ROW_ID)
    later.append(left.groupBy("set").agg(F.min(fit).alias("last")).select("last.row_file", "last.row_index"))
    more = stored(reduce(DataFrame.unionByName, later).withColumn("closing", F.lit(1)), "mix-more")
    copies = F.col("whole") + F.col("more").cast("int") + F.coalesce("closing", F.lit(0))
    return _result(chosen.join(matched(more), ROW_ID, "left").withColumn("copies", copies))


def _take(rows: DataFrame, missing: dict[str, int]) -> DataFrame:
    """Mark by ``more`` the rows to take of each set, in the seeded order, as long as they fit.

    Rows that are larger than what is ``missing`` of their set, and those without words, are passed over. The words
    taken are subtracted from ``missing``.
    """
    spark = rows.sparkSession
    gaps = F.broadcast(small_table(spark, list(missing.items()), set=pa.string(), gap=pa.int64()))
    steps = defaultdict(lambda: [0] * STEPS)
    for key, step, words in rows.join(gaps, "set").where("size <= gap").groupBy("set", "step").agg(F.sum("size")).collect():
        steps[key][step] = words
    plan = []
    for key, gap in missing.items():
        ends = [0, *accumulate(steps[key])]
        step = bisect_right(ends, gap) - 1
        plan.append((key, gap, step, gap - ends[step]))
    rule = small_table(spark, plan, set=pa.string(), gap=pa.int64(), last_step=pa.int32(), words_left=pa.int64())
    ruled = rows.join(F.broadcast(rule), "set")
    # only the rows of the step that the point falls into are ranked
    edge = (F.col("step") == F.col("last_step")) & F.col("size").between(1, F.col("gap"))
    upto = F.sum("size").over(Window.partitionBy("set").orderBy("draw", *ROW_ID))
    ranked = ruled.where(edge).withColumn("more", upto <= F.col("words_left"))
    plain = ruled.where(~edge).withColumn("more", (F.col("step") < F.col("last_step")) & F.col("size").between(1, F.col("gap")))
    marked = stored(plain.unionByName(ranked).drop("gap", "last_step", "words_left"), "mix-taken")
    for key, words in marked.where("more").groupBy("set").agg(F.sum("size")).collect():
        missing[key] -= words
    return marked


def _result(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", "size", "sources", "source_size", "target", "copies", *ROW_ID)


def mixed(docs: DataFrame, size: Column, sources: Column, **options) -> DataFrame:
    """The rows of the mix, columns unchanged, repeated as often as they are taken."""
    docs = readable(docs)
    return keep_rows(docs, mix_rows(docs, size, sources, **options))
