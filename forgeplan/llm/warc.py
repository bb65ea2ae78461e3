"""Deterministic WARC archives of web pages, written and read by many tasks.

Pages are cut into ranges of near equal bytes by page id and sorted within each. A task
writes its range to one or more ``.warc.gz`` files, starting a new one when the compressed
size reaches the limit. Headers, record ids and digests are made from the page alone, so the
same pages always give the same files. A file gets its name when it is complete, and the
manifest, written last, lists the files that belong to the archive.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeplan.llm.files import committed_file, open_storage, order_key, range_starts, to_ranges
from forgeplan.llm.tables import NO_ID, ROW_ID, filled, readable, stored, with_row_id
from forgeplan.session import materialize

DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records bigint, bytes bigint, sha256 string, first_page bigint, last_page bigint"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def _record_id(page_id: int | None, digest: str) -> str:
    name = hashlib.sha256(f"{page_id} {digest}".encode()).hexdigest()
    return f"<urn:uuid:{name[:8]}-{name[8:12]}-5{name[13:16]}-a{name[17:20]}-{name[20:32]}>"


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One response or revisit record; a revisit leaves the payload out."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": DATE,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if revisit else None,
        "X-Page-ID": page_id,
        "X-Refers-To-Page-ID": refers_to,
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def decode_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record whose digests hold; ValueError otherwise."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    payload = block.partition(b"\r\n\r\n")[2]
    whole = fields["WARC-Type"] == "revisit" or f"sha256:{hashlib.sha256(payload).hexdigest()}" == fields["WARC-Payload-Digest"]
    if not whole or f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["WARC-Block-Digest"]:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return fields, payload


def _gzip(data: bytes, level: int) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _write(folder: str, file_bytes: int, level: int):
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int | None, bytes]]:
        note = None
        for batch in batches:
            batch["url"] = batch["url"].astype(object).where(batch["url"].notna(), None)
            for row in batch.itertuples(index=False):
                if row.note:
                    note = row
                    continue
                revisit = note is not None and (note.row_file, note.row_index) == (row.row_file, row.row_index)
                page, first = (None if i == NO_ID else int(i) for i in (row.page_id, note.refers_to if revisit else NO_ID))
                yield row.range, page, _gzip(encode_record(page, row.url, row.html.encode(), first, revisit), level)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = records(batches)
        last, number, item = None, 0, next(found, None)
        while item is not None:
            at = item[0]
            number = number + 1 if at == last else 0
            name, size, pages, digest = f"part-{at:06d}-{number:05d}.warc.gz", 0, [], hashlib.sha256()
            with committed_file(folder, name) as stream:
                while item is not None and item[0] == at and (size < file_bytes):
                    stream.write(item[2])
                    digest.update(item[2])
                    size += len(item[2])
                    pages = [*pages[:1], item[1]]
                    last, count = at, (count + 1 if size > len(item[2]) else 1)
                    item = next(found, None)
            row = {"file": name, "records": count, "bytes": size, "sha256": digest.hexdigest()}
            yield pd.DataFrame([row | {"first_page": pages[0], "last_page": pages[-1]}]).astype(
                {"first_page": "Int64", "last_page": "Int64"}
            )

    return write


def find_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Row ids of the pages whose payload an earlier page has, with that page's id.

    Of equal payloads the page with the smallest id (NULL last), then the first row read, is
    the one referred to. Payloads under ``least_bytes`` are never compared.
    """
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    known = with_row_id(pages, {"page_id": filled(pages["page_id"]), "size": F.octet_length(payload), "digest": F.sha2(payload, 256)})
    known = stored(known.where(F.col("size") >= least_bytes).drop("size"), "payload-digests")
    order = F.struct("page_id", *ROW_ID)
    first = known.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    other = (F.col("first.row_file") != F.col("row_file")) | (F.col("first.row_index") != F.col("row_index"))
    return known.join(first, "digest").where(other).select("page_id", *ROW_ID, F.col("first.page_id").alias("refers_to"))


def write_warc(
    pages: DataFrame,
    folder: str,
    range_bytes: int = 1 << 30,
    file_bytes: int = 256 << 20,
    revisit_bytes: int = 100,
    level: int = 4,
) -> DataFrame:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    A NULL ``html`` is an empty payload, and a NULL id or url leaves its header out. Repeated
    rows each get a record. Returns the manifest, one row per file; an empty table gives
    an empty manifest and no files.
    """
    pages = readable(pages)
    html = F.coalesce(pages["html"], F.lit(""))
    sizes = pages.select(order_key(pages["page_id"]).alias("key"), (F.octet_length(html) + 1).cast("bigint").alias("size"))
    starts = range_starts(sizes, range_bytes)
    rows = with_row_id(pages, {"page_id": filled(pages["page_id"]), "url": pages["url"], "html": html})
    rows = rows.withColumns({"refers_to": F.lit(NO_ID), "note": F.lit(False)})
    # what is known of a revisit travels to the page's range as a row just before the page
    notes = find_revisits(pages, revisit_bytes).withColumn("note", F.lit(True))
    mixed = rows.unionByName(notes, allowMissingColumns=True).withColumn("after", ~F.col("note"))
    ranged = to_ranges(mixed, starts, order_key(F.col("page_id")), ["page_id", *ROW_ID, "after"])
    return materialize(ranged.mapInPandas(_write(f"{folder}/records", file_bytes, level), MANIFEST), f"{folder}/manifest")


def _members(stream) -> Iterator[bytes]:
    """The gzip members of a file, one record each, unpacked."""
    packed, parts, unpacker = stream.read(1 << 18), [], zlib.decompressobj(31)
    while packed:
        parts.append(unpacker.decompress(packed))
        packed = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            parts, unpacker = [], zlib.decompressobj(31)
        packed = packed or stream.read(1 << 18)
    if parts:
        raise ValueError("the file ends within a record")


def read_warc(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """The records of every file in the manifest; ``payload`` only on request (NULL for revisits)."""
    manifest = spark.read.parquet(f"{folder}/manifest").select("file")

    def number(name: str) -> int | None:
        return None if name is None else int(name)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, path = open_storage(f"{folder}/records")
        for name in (x for batch in batches for x in batch["file"]):
            rows, size = [], 0
            with storage.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for fields, payload in map(decode_record, _members(stream)):
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append(
                        (
                            number(fields.get("X-Page-ID")),
                            fields.get("WARC-Target-URI"),
                            fields["WARC-Type"],
                            number(fields.get("X-Refers-To-Page-ID")),
                            int(fields["X-Payload-Length"]) if revisit else len(payload),
                            fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                            *([None if revisit else payload.decode()] if with_payload else []),
                        )
                    )
                    size += len(payload) * with_payload + 200
                    if size > 16 << 20:
                        yield _frame(rows, with_payload)
                        rows, size = [], 0
            yield _frame(rows, with_payload)

    schema = RECORD + ", payload string" * with_payload
    return manifest.repartition(max(1, manifest.count())).mapInPandas(read, schema)


def _frame(rows: list[tuple], with_payload: bool) -> pd.DataFrame:
    names = [c.split()[0] for c in RECORD.split(", ")] + ["payload"] * with_payload
    columns = dict(zip(names, map(list, zip(*rows)))) if rows else {n: [] for n in names}
    return pd.DataFrame(columns | {n: pd.array(columns[n], "Int64") for n in ("page_id", "refers_to")})
