"""Connected components of large graphs, by rounds of joins on stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.session import fresh_dir, materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: columns ``id`` and ``root``.

    ``links`` has two columns ``a`` and ``b`` of one type with an order, such as bigint or
    string; direction, repeats and self-links don't matter. Each round hooks every id to the
    smallest neighbour it knows of and then links the rest of its neighbours to that one, so
    the paths shorten by half or more. An id of very many links is summed up by partial
    aggregates, never gathered in one task. Rounds end when no link changes.
    """
    both = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = _stored(both.distinct())
    before = _state(links)
    while before[0]:
        links = _stored(_small_star(_large_star(links)))
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("id"), "root").distinct())


def _stored(links: DataFrame) -> DataFrame:
    return materialize(links, fresh_dir(links.sparkSession, "links"))


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum that changes with them."""
    mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), mark).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the id's smallest neighbour (or to itself)."""
    ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of an id, and the id itself, to its smallest neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
