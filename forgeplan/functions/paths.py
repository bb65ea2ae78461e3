"""Path expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank(c: Column) -> Column:
    """True for NULL or the empty string: such a path never names a directory."""
    return c.isNull() | (c == "")


def norm_dir(c: Column) -> Column:
    """Collapse runs of '/' into one and drop a trailing '/', so 'a//b/' and 'a/b' compare equal."""
    return F.regexp_replace(F.regexp_replace(c, "/+", "/"), r"/\z", "")


def strip_one_slash(c: Column) -> Column:
    """Remove a single trailing '/'."""
    return F.regexp_replace(c, r"/\z", "")


def last_segment(c: Column) -> Column:
    """The part after the last '/', once one trailing '/' is removed: 'grp/app/' gives 'app'."""
    return F.substring_index(strip_one_slash(c), "/", -1)


def link_paths(url: Column, root_url: Column) -> Column:
    """Both paths of a link as an array, NULL and empty values left out."""
    return F.filter(F.array(url, root_url), lambda p: ~blank(p))
