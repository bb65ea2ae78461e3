"""From raw documents to training pieces, in stages that are written and read again.

Toxic documents go first, then exact copies, then near copies. What is left is mixed to the
sources' weights and encoded. All stages but the last return the columns of their input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.llm.exact_dedup import drop_copies
from forgeplan.llm.mixing import mixed
from forgeplan.llm.near_dedup import drop_near_copies
from forgeplan.llm.piece_dropout import encode_pieces
from forgeplan.llm.tables import read_table, stored, word_count
from forgeplan.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't score as toxic by what the labelled ones show."""
    return drop_toxic(docs, read_table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label")))


def remove_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose texts are equal but for blanks."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents taken by the mix of sources, repeated as often as it takes them."""
    return mixed(docs, word_count(docs["text"]), F.array(docs["source"]))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of every document; repetitions of a document are cut in different ways."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model, most_words=100_000)  # the stages before leave less memory free


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("mix", mix_sources),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"stage-{name.replace(' ', '-')}")
    return docs
