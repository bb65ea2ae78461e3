"""Minimax cuts of an ordered sequence of groups into contiguous parts.

Groups are the distinct values of a 64-bit key, each weighing the sum of its rows' sizes.
The cut minimises the largest part exactly, whatever the number of groups: Spark sums the
sizes in ranges of keys ("cells"), a binary search over capacities walks the cells greedily,
and only cells that a cut would have to split are summed again in finer ranges. The driver
sees at most ``cells`` sums at a time and never a list of groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Cell = tuple[int, int, int]  # first key, last key, sum of sizes


def minimax_starts(rows: DataFrame, parts: int, cells: int = 16384) -> list[int]:
    """First keys of the parts after the first; fewer where parts stay empty.

    ``rows`` has bigint columns ``key`` (its values at most 2**63 - 1 apart, not NULL) and
    ``size`` (not negative). No rows give no cuts.
    """
    low, high = rows.agg(F.min("key"), F.max("key")).first()
    if low is None:
        return []
    width = (high - low) // cells + 1
    frame = rows.select("key", "size", F.expr(f"(key - {low}L) div {width}L").alias("top"))
    found = {(top, 0): cell for (top, _), cell in _sums(frame.withColumn("part", F.lit(0))).items()}
    while True:
        order = sorted(found, key=lambda c: found[c][0])
        line = [found[c] for c in order]
        capacity = least_capacity(line, parts)
        wanted = _cells_to_split(line, capacity, parts)
        if not wanted:
            return [line[i][0] for i in even_cuts(line, capacity, parts)]
        fan = max(2, cells // 4 // len(wanted))
        split = {order[i]: found.pop(order[i]) for i in wanted}
        found |= _sums(_split(frame, split, fan, 1 + max(part for _, part in [*found, *split])))


def _sums(frame: DataFrame) -> dict[tuple[int, int], Cell]:
    found = frame.groupBy("top", "part").agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    return {(r[0], r[1]): (r[2], r[3], r[4]) for r in found}


def _split(frame: DataFrame, split: dict[tuple[int, int], Cell], fan: int, first: int) -> DataFrame:
    """Only the rows of the given cells, each divided into ``fan`` equal key ranges, numbered from ``first``."""
    rows = ", ".join(
        f"({top}L, {low}L, {high}L, {(high - low) // fan + 1}L, {first + i * fan}L)"
        for i, ((top, _), (low, high, _)) in enumerate(split.items())
    )
    ranges = frame.sparkSession.sql(f"SELECT * FROM VALUES {rows} AS t(of_top, low, high, width, base)")
    inside = (F.col("top") == F.col("of_top")) & F.col("key").between(F.col("low"), F.col("high"))
    return frame.join(F.broadcast(ranges), inside).select("key", "size", "top", F.expr("base + (key - low) div width").alias("part"))


def _walk(ends: list[int], line: list[Cell], capacity: int, parts: int, whole: bool) -> list[int] | None:
    """Cells that greedy cuts fall into, or None if ``parts`` do not suffice.

    A cut lands before a cell of one key. A cell of several keys may be cut anywhere
    unless ``whole``; that makes the capacity found a lower bound.
    """
    at, hit = 0, []
    for _ in range(parts):
        if at + capacity >= ends[-1]:
            return hit
        i = bisect_right(ends, at + capacity)
        if whole or line[i][0] == line[i][1]:
            start = ends[i] - line[i][2]
            if start <= at and ends[i] > at + capacity:
                return None
            at = start
        else:
            hit.append(i)
            at += capacity
    return None


def least_capacity(line: list[Cell], parts: int) -> int:
    """Binary search for the smallest capacity with which the greedy walk needs ``parts`` at most."""
    ends = list(accumulate(c[2] for c in line))
    low, high = -(-ends[-1] // parts), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _walk(ends, line, middle, parts, whole=False) is None:
            low = middle + 1
        else:
            high = middle
    return low


def _cells_to_split(line: list[Cell], capacity: int, parts: int) -> list[int]:
    """Cells of several keys that a cut falls into, with near ones that it may move to."""
    ends = list(accumulate(c[2] for c in line))
    if _walk(ends, line, capacity, parts, whole=True) is not None:
        return []
    hit = _walk(ends, line, capacity, parts, whole=False) or []
    near = {j for i in hit for j in range(i - 1, i + 4) if 0 <= j < len(line)}
    return sorted(j for j in near if line[j][0] != line[j][1])


def even_cuts(line: list[Cell], capacity: int, parts: int) -> list[int]:
    """Cells that start the parts after the first: near equal shares, none above ``capacity``."""
    ends = [0, *accumulate(c[2] for c in line)]
    total = ends[-1]
    # the earliest point from which so many parts can still take all that follows
    latest = [len(line)]
    for _ in range(parts):
        latest.append(bisect_left(ends, ends[latest[-1]] - capacity))
    cuts, at = [], 0
    for left in range(parts, 1, -1):
        fair = ends[at] + (total - ends[at]) / left
        i = bisect_left(ends, fair)
        if i > at and fair - ends[i - 1] < ends[i] - fair:
            i -= 1
        most = bisect_right(ends, ends[at] + capacity) - 1
        at = min(max(i, latest[left - 1], at), most)
        if at < len(line):
            cuts.append(at)
    return cuts


def part_of(key: Column, starts: list[int]) -> Column:
    """The part a key falls into, as a sum of comparisons; meant for tens of parts."""
    part = F.lit(0)
    for start in starts:
        part = part + (key >= F.lit(start)).cast("int")
    return part
