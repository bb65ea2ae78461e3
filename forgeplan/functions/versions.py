"""Release tags and the version order of the documentation job.

The order is that of a reversed GNU version sort: tags compare by ``nat(stem)``, then
``nat(tag)``, then code points. ``stem`` drops a trailing run of file-like suffixes.
``nat`` compares pieces (a non-digit run followed by a digit run): within a non-digit
run '~' sorts before the end of the run, the end before ASCII letters, letters before
every other character; digit runs compare as numbers of any length.

``nat_key`` encodes that comparison as a string whose binary order is the version
order, so sorting, ranking and max-by stay plain JVM expressions:

* each non-digit character becomes ``0`` for '~', ``2c`` for a letter ``c`` and
  ``3c`` for any other ``c``;
* the end of the run becomes ``1``;
* the digit run becomes its length without leading zeros (ten places) and its digits;
* the whole key ends with ``1`` (end of string counts as end of run).

Run i pairs with digit run i; a trailing non-digit run pairs with an empty digit run,
which counts as zero, and the empty string is one such piece, so '' equals '0'.

Nothing is cast to a number, so very long digit runs cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tags that look like releases: optional lower-case 'v', then three dot-separated
# numbers; nothing anchors the end, so '1.2.3-rc1' and '1.2.3.4' pass.
RELEASE_TAG_PATTERN = r"^v?[0-9]+\.[0-9]+\.[0-9]+"

# Trailing suffixes removed to form the stem: '.' then a letter or '~', then letters, digits or '~'.
SUFFIX_PATTERN = r"(\.[A-Za-z~][A-Za-z0-9~]*)*\z"


def is_release_tag(tag: Column) -> Column:
    return tag.rlike(RELEASE_TAG_PATTERN)


def _encode_non_digits(run: Column) -> Column:
    marked = F.regexp_replace(run, "([^A-Za-z~])", "3$1")
    marked = F.regexp_replace(marked, "([A-Za-z])", "2$1")
    full = F.replace(marked, F.lit("~"), F.lit("0"))
    # The runs of release tags are nearly always '' or '.', which need no regex.
    return F.when(run == "", F.lit("")).when(run == ".", F.lit("3.")).otherwise(full)


def nat_key(s: Column) -> Column:
    """Pieces pair the non-digit runs (``split`` on digit runs) with the digit runs; a string
    ending in a non-digit run has one more run than digit runs, and that last piece gets an
    empty digit run, which counts as zero. Each sub-expression appears once, so Spark
    evaluates it once per row."""
    runs = F.split(F.regexp_replace(s, r"[0-9]+\z", ""), "[0-9]+", -1)
    digits = F.regexp_extract_all(s, F.lit("([0-9]+)"), 1)

    def piece_key(run: Column, d: Column) -> Column:
        value = F.ltrim(F.coalesce(d, F.lit("")), F.lit("0"))
        return F.concat(_encode_non_digits(run), F.lit("1"), F.lpad(F.length(value).cast("string"), 10, "0"), value)

    return F.concat(F.array_join(F.zip_with(runs, digits, piece_key), ""), F.lit("1"))


def version_stem(tag: Column) -> Column:
    return F.regexp_replace(tag, SUFFIX_PATTERN, "")


def version_key(tag: Column) -> Column:
    """Struct whose natural order is the version order (ascending)."""
    return F.struct(
        nat_key(version_stem(tag)).alias("stem_key"),
        nat_key(tag).alias("tag_key"),
        tag.alias("tag"),
    )


def with_version_key(df: DataFrame, tag: str = "tag", name: str = "version_key") -> DataFrame:
    """Add ``name``, the version key of column ``tag``, computing the tag's key once.

    Most tags have no suffix, so their stem is the tag itself and its key is reused.
    The two projections stay apart because Spark does not merge a projection whose
    costly expression would then be evaluated twice.
    """
    staged = df.withColumn("_vk_tag", nat_key(F.col(tag))).withColumn("_vk_stem", version_stem(F.col(tag)))
    stem_key = F.when(F.col("_vk_stem") == F.col(tag), F.col("_vk_tag")).otherwise(nat_key(F.col("_vk_stem")))
    return staged.withColumn(
        name, F.struct(stem_key.alias("stem_key"), F.col("_vk_tag").alias("tag_key"), F.col(tag).alias("tag"))
    ).drop("_vk_tag", "_vk_stem")
