"""Detect a file's encoding and decode it to text.

Rules, first that decodes wins: a UTF-8 byte-order mark ('utf-8-bom'), a UTF-16
little- or big-endian mark ('utf-16le', 'utf-16be'), valid UTF-8 ('utf-8'), then each
fallback encoding in order (by default 'windows-1251'). A mark is not part of the
text. If nothing decodes, encoding and text are NULL.

Valid UTF-8 without a mark, the common case, is decoded inside the JVM; only the
other files are sent, Arrow-batched, to a vectorised Python function.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_FALLBACKS = ("windows-1251",)

_MARKS = (
    (b"\xef\xbb\xbf", "utf-8", "utf-8-bom"),
    (b"\xff\xfe", "utf-16-le", "utf-16le"),
    (b"\xfe\xff", "utf-16-be", "utf-16be"),
)

# Ship this module's code with the function, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODED = T.StructType([T.StructField("encoding", T.StringType()), T.StructField("text", T.StringType())])


def detect_and_decode(data: bytes | None, fallbacks: Sequence[str] = DEFAULT_FALLBACKS) -> tuple[str | None, str | None]:
    """Plain-Python form of the rules, used on executors for the files that are not plain UTF-8."""
    if data is None:
        return None, None
    for mark, codec, name in _MARKS:
        if data.startswith(mark):
            try:
                return name, data[len(mark):].decode(codec)
            except UnicodeDecodeError:
                pass
    try:
        return "utf-8", data.decode("utf-8")
    except UnicodeDecodeError:
        pass
    for codec in fallbacks:
        try:
            return codec, data.decode(codec)
        except (UnicodeDecodeError, LookupError):
            continue
    return None, None


def _decoder(fallbacks: Sequence[str]):
    chosen = tuple(fallbacks)

    @F.pandas_udf(DECODED)
    def decode_other(content: pd.Series) -> pd.DataFrame:
        pairs = [detect_and_decode(None if v is None else bytes(v), chosen) for v in content]
        return pd.DataFrame({"encoding": [p[0] for p in pairs], "text": [p[1] for p in pairs]})

    # kept as one step: Spark would otherwise copy it into every filter on its result
    return decode_other.asNondeterministic()


def plain_utf8(content: Column) -> Column:
    """Valid UTF-8 that starts with none of the byte-order marks."""
    head3 = F.substring(content, 1, 3)
    head2 = F.substring(content, 1, 2)
    has_mark = (head3 == F.lit(b"\xef\xbb\xbf")) | (head2 == F.lit(b"\xff\xfe")) | (head2 == F.lit(b"\xfe\xff"))
    return F.is_valid_utf8(content) & ~has_mark


def decoded(content: Column, fallbacks: Sequence[str] = DEFAULT_FALLBACKS) -> Column:
    """Struct (encoding, text) of a binary column."""
    fast = plain_utf8(content)
    slow = _decoder(fallbacks)(F.when(fast, F.lit(None).cast("binary")).otherwise(content))
    return F.when(content.isNull(), F.lit(None).cast(DECODED)).when(
        fast, F.struct(F.lit("utf-8").alias("encoding"), F.decode(content, "UTF-8").alias("text"))
    ).otherwise(slow)
