"""Exact deduplication by an exchange of compressed fingerprints.

1. Every document is digested where it is read: SHA-256 of its text without blanks, and a
   short fingerprint.
2. Each run of documents sends its sorted distinct fingerprints, Golomb-Rice coded, to the
   owners of the fingerprint ranges. An owner sees a fingerprint once per run, however many
   copies there are, and answers with one bit for each: seen elsewhere or not.
3. Only documents with a set bit are suspects. Their texts are grouped by all their bytes
   (copies merge before the shuffle), which confirms or refutes each suspicion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeplan.llm.tables import BLANKS, ROW_ID, keep_rows, matched, readable, stored, with_row_id

FINGERPRINT_BITS = 48
RUN_ROWS = 1_000_000


def rice_encode(values: np.ndarray) -> bytes:
    """Code sorted distinct non-negative integers by their gaps."""
    gaps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    shift = max(0, int(np.log2(max(1.0, 0.69 * gaps.mean()))))
    quotients = gaps >> shift
    ends = np.cumsum(quotients + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    rests = (gaps[:, None] >> np.arange(shift)) & 1
    head = np.array([len(values), shift, len(unary)], np.int64).tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rests.astype(np.uint8).ravel()).tobytes()


def rice_decode(code: bytes) -> np.ndarray:
    count, shift, length = np.frombuffer(code, np.int64, 3)
    body = np.frombuffer(code, np.uint8, offset=24)
    cut = -(-int(length) // 8)
    ends = np.flatnonzero(np.unpackbits(body[:cut], count=int(length)))
    quotients = np.diff(ends, prepend=-1) - 1
    rests = np.unpackbits(body[cut:], count=int(count * shift)).reshape(count, shift).astype(np.int64)
    return np.cumsum((quotients << shift) + (rests << np.arange(shift)).sum(axis=1))


def _send(owners: int):
    """Code each run of rows for the owners; keep the row ids beside the codes, in code order."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("fingerprint", kind="stable")
        prints = rows["fingerprint"].to_numpy()
        owner = prints * owners >> FINGERPRINT_BITS
        out = []
        for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(owner)) + 1):
            own, place, times = np.unique(prints[part], return_inverse=True, return_counts=True)
            ids = rows.iloc[part]
            out.append(
                {
                    "run_file": rows["row_file"].iat[0],
                    "run_index": rows["row_index"].iat[0],
                    "owner": int(owner[part[0]]),
                    "codes": rice_encode(own),
                    "repeated": np.packbits(times > 1).tobytes(),
                    "places": place.astype(np.int32),
                    "files": ids["row_file"].to_numpy(),
                    "indexes": ids["row_index"].to_numpy(),
                }
            )
        return pd.DataFrame(out)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= RUN_ROWS:
                yield run(pd.concat(held))
                held, count = [], 0
        if count:
            yield run(pd.concat(held))

    return send


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """For each run, one bit per fingerprint: whether another run has it too."""
    lists = [rice_decode(c) for c in rows["codes"]]
    _, place, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = np.split(times[place] > 1, np.cumsum([len(x) for x in lists])[:-1])
    return rows[["run_file", "run_index", "owner"]].assign(shared=[np.packbits(x).tobytes() for x in shared])


def _pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Row ids whose fingerprint is repeated in their run or shared with another."""
    for batch in batches:
        for row in batch.itertuples():
            bits = np.frombuffer(row.repeated, np.uint8) | np.frombuffer(row.shared, np.uint8)
            hit = np.unpackbits(bits)[row.places] > 0
            yield pd.DataFrame({"row_file": row.files[hit], "row_index": row.indexes[hit]})


def suspects(digests: DataFrame) -> DataFrame:
    """Row ids of the digests whose fingerprint occurs more than once."""
    owners = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = stored(
        digests.select("fingerprint", *ROW_ID).mapInPandas(
            _send(owners),
            "run_file bigint, run_index bigint, owner bigint, codes binary, repeated binary, "
            "places array<int>, files array<bigint>, indexes array<bigint>",
        ),
        "fingerprints",
    )
    run = ["run_file", "run_index", "owner"]
    answers = (
        sent.select(*run, "codes")
        .groupBy("owner")
        .applyInPandas(_answer, "run_file bigint, run_index bigint, owner bigint, shared binary")
    )
    return sent.drop("codes").join(answers, run).mapInPandas(_pick, "row_file bigint, row_index bigint")


def find_copies(docs: DataFrame) -> DataFrame:
    """Decide for every row of ``docs`` (``doc_id``, ``text``) which row of its group stays.

    Texts are equal if they are identical without spaces, tabs, line feeds, vertical tabs,
    form feeds and returns; NULL counts as empty. Of equal texts the one with the most code
    points stays, then the smallest ``doc_id`` (NULL last), then the first row read.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the row
    ids. An empty table gives an empty result. Two texts with one SHA-256 stop the job.
    """
    docs = readable(docs)
    text = F.coalesce(docs["text"], F.lit(""))

    def bare(column: Column) -> Column:
        return F.translate(F.coalesce(column, F.lit("")), BLANKS, "")

    digests = with_row_id(
        docs,
        {"doc_id": docs["doc_id"], "points": F.char_length(text), "text_sha256": F.sha2(bare(docs["text"]).cast("binary"), 256)},
    )
    digests = stored(
        digests.withColumn("fingerprint", F.shiftrightunsigned(F.xxhash64("text_sha256"), 64 - FINGERPRINT_BITS)),
        "digests",
    )
    suspected = matched(stored(suspects(digests), "suspects"))

    texts = with_row_id(docs, {"text": docs["text"]}).join(suspected, ROW_ID, "left_semi")
    checked = (
        texts.groupBy(bare(texts["text"]).alias("bare"))
        .agg(F.count("*").alias("copies"))
        .select(F.sha2(F.col("bare").cast("binary"), 256).alias("text_sha256"), "copies")
        .groupBy("text_sha256")
        .agg(F.count("*").alias("texts"), F.sum("copies").alias("group_size"))
        .where("group_size > 1")
    )
    # complements turn "smallest" into "largest" without overflow; NULL sorts last
    order = F.struct("points", *[F.bitwise_not(c).alias(c) for c in ("doc_id", *ROW_ID)])
    best = digests.join(suspected, ROW_ID, "left_semi").groupBy("text_sha256").agg(F.max(order).alias("best"))
    groups = best.join(checked, "text_sha256").select(
        "text_sha256",
        F.when(F.col("texts") == 1, F.col("group_size"))
        .otherwise(F.raise_error(F.lit("two different texts have the same SHA-256")).cast("bigint"))
        .alias("group_size"),
        *[F.bitwise_not(f"best.{c}").alias(f"keep_{c}") for c in ("doc_id", *ROW_ID)],
    )
    # stored, so that Spark can split the rows of a group of many copies in the join below
    groups = stored(groups, "copy-groups")
    alone = F.col("group_size").isNull()
    first = (F.col("keep_row_file") == F.col("row_file")) & (F.col("keep_row_index") == F.col("row_index"))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        (alone | first).alias("kept"),
        "text_sha256",
        *ROW_ID,
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    docs = readable(docs)
    return keep_rows(docs, find_copies(docs).where("kept"))
