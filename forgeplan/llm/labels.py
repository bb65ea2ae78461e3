"""Labelled documents to learn from, and folds that are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; -1 without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text`` and ``label`` of up to ``most`` labelled documents, each distinct text once.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1, NULL is ignored). Documents are chosen by
    a hash of their id, so the same tables give the same sample.
    """
    chosen = labels.where("label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return rows.groupBy("text").agg(F.max("label").alias("label"))
