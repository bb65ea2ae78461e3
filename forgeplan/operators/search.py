"""A word index over the texts of release trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeplan.functions.text import lines

WORD = r"[\p{L}\p{M}\p{Nd}_]+"  # letters, combining marks, decimal digits and '_'


def words(text: Column) -> Column:
    """All words of a text in lower case, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower)


def word_index(texts: DataFrame) -> DataFrame:
    """(word, identifier, rel_path, n, first_line): how often each word stands in each file, and
    the first line that holds it, counted from 1.

    Files without text or words are absent. Words are counted per file before the shuffle, and a
    frequent word is dealt by file, so no task holds all its files.
    """
    by_line = texts.select("identifier", "rel_path", F.posexplode(lines(F.col("text"))).alias("line", "_text"))
    found = by_line.select("identifier", "rel_path", "line", F.explode(words(F.col("_text"))).alias("word"))
    return found.groupBy("word", "identifier", "rel_path").agg(
        F.count(F.lit(1)).alias("n"), (F.min("line") + 1).cast("bigint").alias("first_line")
    )


def write_index(index: DataFrame, path: str) -> DataFrame:
    """Write the index in the order of its words to a new folder, and read it back.

    A filter on ``word`` then skips all files and row groups whose range of words lacks it.
    """
    index.orderBy("word", "identifier", "rel_path").write.mode("errorifexists").parquet(path)
    return index.sparkSession.read.parquet(path)


def search(index: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Files that hold all ``wanted`` words in any letter case: (identifier, rel_path, n, first_line),
    where ``n`` counts all their occurrences. No words find nothing."""
    keys = sorted({word.lower() for word in wanted})
    hits = index.filter(F.col("word").isin(keys)).groupBy("identifier", "rel_path")
    found = hits.agg(F.count(F.lit(1)).alias("_words"), F.sum("n").alias("n"), F.min("first_line").alias("first_line"))
    return found.filter(F.col("_words") == len(keys)).drop("_words")
