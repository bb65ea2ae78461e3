"""Alignment of the tokens of two vocabularies over the same texts.

Both vocabularies spell out the same bytes, so tokens correspond where their bytes do. After a text
is tokenized twice, places where a token of either side starts with a space at the same byte are
sure to be shared ends; they cut the text into windows, a word each as a rule. What a window's ids
align to doesn't depend on the text around it, so each pair of id tuples is aligned once in a section.

Documents are taken in sections. A section lists its distinct windows and links once, and its
documents name windows by number. Sections wait in files while Spark counts their links over the
whole corpus; only links and counts go through shuffles, not the documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeplan.llm.characters import slices, spans
from forgeplan.llm.files import committed_file, open_storage
from forgeplan.llm.piece_dropout import PieceEncoder
from forgeplan.llm.tables import readable, stored
from forgeplan.llm.token_files import WordTokenizer
from forgeplan.session import fresh_dir

SECTION = 4 << 20  # characters


class Spelling:
    """The bytes of every token of one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.spaced = np.array([t[:1] == b" " for t in tokens])

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return self.data[spans(self.start[ids], self.length[ids])]


def byte_level_spelling(tokenizer) -> Spelling:
    """Byte-level vocabularies write a byte as its Latin-1 character if that is visible, else as one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    value = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    names = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return Spelling([bytes(value[c] for c in name) for name in names])


def windows_of(a: np.ndarray, b: np.ndarray, spelled_a: Spelling, spelled_b: Spelling) -> tuple[np.ndarray, np.ndarray]:
    """First tokens of all windows on both sides, for ids that spell out the same bytes.

    A window starts where tokens of both sides start with a space at the same byte, as every text does.
    """
    at_a, at_b = (np.cumsum(s.length[i]) - s.length[i] for s, i in ((spelled_a, a), (spelled_b, b)))
    spaced = np.zeros(int(at_b.max(initial=0) + 1 + at_a.max(initial=0)), bool)
    spaced[at_a[spelled_a.spaced[a]]] = True
    begin = np.flatnonzero(spelled_b.spaced[b] & spaced[at_b])
    return np.searchsorted(at_a, at_b[begin]), begin


def groups_of(a: np.ndarray, b: np.ndarray, spelled_a: Spelling, spelled_b: Spelling) -> tuple[np.ndarray, np.ndarray]:
    """First tokens on both sides of the smallest groups that cover the same bytes."""
    at_a, at_b = (np.cumsum(s.length[i]) - s.length[i] for s, i in ((spelled_a, a), (spelled_b, b)))
    _, begin_a, begin_b = np.intersect1d(at_a, at_b, assume_unique=True, return_indices=True)
    return begin_a, begin_b


def distinct_tuples(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Number equal rows of ids: an example of each distinct row, and every row's number.

    Each part gives all ids, and where each row starts and how long it is; a row is what it has in
    all parts. Hashes find equal rows, and all ids are compared; should two different rows share a
    hash, the second gets a number of its own.
    """
    total = np.zeros(len(parts[0][1]), np.uint64)
    rows = np.arange(len(total))
    with np.errstate(over="ignore"):
        for ids, begin, size in parts:
            place = np.arange(len(ids), dtype=np.uint64) - np.repeat(begin.astype(np.uint64), size)
            mixed = (ids.astype(np.uint64) + np.uint64(1)) * (place * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0xD6E8FEB86659FD93))
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            total = total * np.uint64(0x100000001B3) + np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), begin)
    _, example, number = np.unique(total, return_index=True, return_inverse=True)
    equal = np.ones(len(total), bool)
    for ids, begin, size in parts:
        twin = example[number]
        equal &= size == size[twin]
        checked = np.flatnonzero(equal)
        wrong = ids[spans(begin[checked], size[checked])] != ids[spans(begin[twin[checked]], size[checked])]
        equal[np.repeat(rows[checked], size[checked])[wrong]] = False
    other = np.flatnonzero(~equal)
    number[other] = len(example) + np.arange(len(other))
    return np.concatenate([example, other]), number


def _bounds(count: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(count)]).astype(np.int64)


def _lists(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values if isinstance(values, pa.Array) else pa.array(values))


class Aligner:
    """Aligns the tokens of texts, a section at a time."""

    def __init__(self, definition: str, model: bytes):
        self.tokenizer = WordTokenizer(definition, most_words=200_000, plain=True)
        self.encoder = PieceEncoder(model, rate=0.0)
        self.a = byte_level_spelling(self.tokenizer.tokenizer)
        pieces = zip(self.encoder.surface_start, self.encoder.surface_length)
        self.b = Spelling([self.encoder.surface[s : s + n].tobytes() for s, n in pieces])

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of both sides; none for a text that a side doesn't spell out byte for byte."""
        # a text with the library's own sign for a space doesn't come back from its pieces
        usable = [t if t and "▁" not in t else "" for t in texts]
        found_a = self.tokenizer.encode([" " + t if t else "" for t in usable])
        found_b = self.encoder.encode(usable, np.zeros(len(usable), np.int64))
        for i, text in enumerate(usable):
            spelled = (" " + text).encode("utf-8", "surrogatepass") if text else b""
            if self.a.bytes_of(found_a[i]).tobytes() != spelled or self.b.bytes_of(found_b[i]).tobytes() != spelled:
                found_a[i], found_b[i] = found_a[i][:0], found_b[i][:0]
        return found_a, found_b

    def section(self, found_a: list[np.ndarray], found_b: list[np.ndarray]) -> tuple[dict[str, pa.Array], ...]:
        """The columns of all texts of a section, the lists that their windows refer to, and the links."""
        n_a, n_b = (np.array([len(f) for f in found], np.int64) for found in (found_a, found_b))
        ids_a, ids_b = (np.concatenate([np.empty(0, np.int64), *found]).astype(np.int64) for found in (found_a, found_b))
        begin_a, begin_b = windows_of(ids_a, ids_b, self.a, self.b)
        size_a, size_b = np.diff(begin_a, append=len(ids_a)), np.diff(begin_b, append=len(ids_b))
        example, window = distinct_tuples([(ids_a, begin_a, size_a), (ids_b, begin_b, size_b)])
        count = np.diff(np.searchsorted(begin_a, _bounds(n_a)))

        # every distinct window is aligned once
        own_a, own_b = ids_a[spans(begin_a[example], size_a[example])], ids_b[spans(begin_b[example], size_b[example])]
        group_a, group_b = groups_of(own_a, own_b, self.a, self.b)
        first_group = np.searchsorted(group_a, _bounds(size_a[example]))
        in_a, in_b = np.diff(group_a, append=len(own_a)), np.diff(group_b, append=len(own_b))
        group = np.repeat(np.arange(len(in_a)), in_a * in_b)
        i, j = np.divmod(np.arange(len(group)) - _bounds(in_a * in_b)[group], in_b[group])
        width = len(self.b.length)
        pairs, link = np.unique(own_a[group_a[group] + i] * width + own_b[group_b[group] + j], return_inverse=True)
        first_link = _bounds(in_a * in_b)[first_group]

        # each text counts once for every link it holds
        text, held = np.divmod(np.unique(np.repeat(np.arange(len(count)), count) * len(example) + window), max(len(example), 1))
        links = np.diff(first_link)[held]
        held = np.unique(np.repeat(text, links) * len(pairs) + link[spans(first_link[held], links)])
        documents = np.bincount(held % max(len(pairs), 1), minlength=len(pairs))

        sides = [
            pc.binary_join(_lists(np.append(begin, len(own)), pa.array(own).cast(pa.string())), ",")
            for begin, own in ((group_a, own_a), (group_b, own_b))
        ]
        labels = pc.binary_join(_lists(first_group, pc.binary_join_element_wise(*sides, "|")), ";")
        counted = [pa.array(x.astype(np.int32)) for x in (pairs // width, pairs % width, documents)]
        texts = {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "windows": _lists(_bounds(count), window.astype(np.int32))}
        lists = {
            "labels": labels,
            "groups": pa.array(np.diff(first_group).astype(np.int32)),
            "links": pa.array(link.astype(np.int32)),
            "ends": pa.array(first_link[1:]),
        }
        lists = {name: _lists(np.array([0, len(values)]), values) for name, values in lists.items()}
        return texts, lists, dict(zip(("pair", "a", "b", "documents"), [pa.array(np.arange(len(pairs), dtype=np.int32)), *counted]))


_aligners: dict[int, Aligner] = {}  # kept while a Python worker lives


def _stored_schema() -> pa.Schema:
    numbers = pa.list_(pa.int32())
    texts = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("windows", numbers)]
    return pa.schema([*texts, ("labels", pa.list_(pa.string())), ("groups", numbers), ("links", numbers), ("ends", pa.list_(pa.int64()))])


def _write_section(folder: str, section: int, rows: list[dict[str, pa.Array]]) -> None:
    schema, packed = _stored_schema(), pa.ipc.IpcWriteOptions(compression="zstd")
    with committed_file(folder, f"{section}.arrow") as stream, pa.ipc.new_stream(stream, schema, options=packed) as out:
        for columns in rows:
            size = len(next(iter(columns.values())))
            out.write_batch(pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema))


def _read_section(folder: str, section: int) -> pa.Table:
    storage, path = open_storage(folder)
    with storage.open_input_stream(f"{path}/{section}.arrow", compression=None) as stream:
        return pa.ipc.open_stream(stream).read_all()


def _sections(definition: str, model: bytes, folder: str):
    def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(model, zlib.crc32(definition.encode()))
        if key not in _aligners:
            _aligners[key] = Aligner(definition, model)
        aligner, section = _aligners[key], TaskContext.get().partitionId() << 32
        doc_ids, found_a, found_b, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            texts, lists, links = aligner.section(found_a, found_b)
            _write_section(folder, section, [{**texts, "doc_id": pa.concat_arrays(doc_ids)}, lists])
            if not len(links["pair"]):  # a section without links needs a row too
                links = {name: pa.nulls(1, pa.int32()) for name in links}
            rows = {"section": pa.array(np.full(len(links["pair"]), section)), **links}
            return pa.RecordBatch.from_arrays(list(rows.values()), names=list(rows))

        for batch in batches:
            texts = batch.column(1).to_pylist()
            for rows in slices(texts):
                for all_ids, ids in zip((found_a, found_b), aligner.tokens(texts[rows])):
                    all_ids += ids
                doc_ids.append(batch.column(0).slice(rows.start, len(found_a) - sum(map(len, doc_ids))))
                size += sum(len(t or "") for t in texts[rows])
                if size >= SECTION:
                    yield close()
                    section += 1
                    doc_ids, found_a, found_b, size = [], [], [], 0
        if doc_ids:
            yield close()

    return sections


def _describe(folder: str):
    def describe(counts: pa.Table) -> pa.Table:
        """Sums over the links and the groups of all documents of a section."""
        rows = _read_section(folder, counts["section"][0].as_py())
        listed = rows.filter(pc.is_valid(rows["labels"])).combine_chunks()
        rows = rows.filter(pc.is_valid(rows["windows"])).combine_chunks()
        labels, groups, links, ends = (listed[c].chunk(0).flatten() for c in ("labels", "groups", "links", "ends"))
        counts = counts.filter(pc.is_valid(counts["pair"]))
        count, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
        pair = counts["pair"].to_numpy()
        count[pair], best[pair] = counts["documents"].to_numpy(), counts["best"].to_numpy()
        links, bounds = links.to_numpy(), np.concatenate([[0], ends.to_numpy()])

        def each(values: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[at])

        held = rows["windows"].chunk(0)
        windows, at = held.flatten().to_numpy(), _bounds(pc.list_value_length(held).to_numpy())
        of_window = {
            "n_groups": groups.to_numpy(),
            "n_links": np.diff(bounds),
            "n_best": each(best[links], bounds),
            "count_sum": each(count[links], bounds),
        }
        out = rows.select(["doc_id", "n_a", "n_b"])
        for name, values in of_window.items():
            out = out.append_column(name, pa.array(each(values[windows], at).astype(np.int64)))
        return out.append_column("groups", pc.binary_join(_lists(at, labels.take(pa.array(windows))), ";"))

    return describe


def align_documents(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Align the tokens of two vocabularies for every text of ``docs`` (``doc_id``, ``text``).

    ``tokenizer_file`` is a byte-level definition of the ``tokenizers`` library (side a), which gets
    a space before the text; ``model_file`` is a SentencePiece BPE model (side b), which adds one
    itself. Both are read here and sent to the tasks. Names of special tokens are plain text.

    Tokens are grouped at every byte where tokens of both sides end. All tokens of a group are linked
    across the sides. A link's count is the number of documents in which its two ids are linked.

    Returns ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    whose count is the highest of their id of side a, ties included), ``count_sum`` (over all links) and
    ``groups``, written as ``a1,a2|b1;a3|b2``. A text that is NULL or empty, or that either side
    doesn't spell out byte for byte, has zeros and no groups. Repeated rows count once each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    with open(model_file, "rb") as file:
        model = file.read()
    docs = readable(docs)
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"])
    folder = fresh_dir(docs.sparkSession, "alignment")
    links = "section bigint, pair int, a int, b int, documents int"
    pairs = stored(texts.mapInArrow(_sections(definition, model, folder), links), "alignment-links")
    totals = pairs.groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    highest = F.max("documents").over(Window.partitionBy("a"))  # at most one row for each id of side b
    totals = totals.withColumn("best", (F.col("documents") == highest).cast("int"))
    counts = pairs.drop("documents").join(totals, ["a", "b"], "left").select("section", "pair", "documents", "best")
    result = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint,
        count_sum bigint, groups string"""
    return counts.groupBy("section").applyInArrow(_describe(folder), result)
